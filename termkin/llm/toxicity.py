"""Score toxicity from the k nearest labelled examples, which are also returned as evidence.

Texts are compared on all their words. That alone would match examples on language and topic rather
than on abusive content, so terms that the labels associate with toxic text are upweighted. The
examples are a bounded sample and are broadcast, so scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termkin.llm.near_duplicates import near_duplicate_groups
from termkin.llm.ragged import RaggedArray
from termkin.llm.tables import repartition_if_small, unique_column_name
from termkin.llm.telling_terms import select_discriminative_terms
from termkin.llm.term_space import TermCounts, TermVocabulary, split_normalized_words
from termkin.llm.texts import (
    blockwise_udf,
    rebatch_by_size,
    share,
    to_struct_array,
    sanitize_text,
)
from termkin.llm.toxicity_votes import KNNClassifier, fit_platt_scaling
from termkin.sources.scratch import materialize, scratch_scope

# Texts above this fraction of the byte budget are sampled last so they don't crowd out the others.
_LARGE_FRACTION = 1 / 64

_PREDICTION_SCHEMA = """score double, terms array<string>,
              neighbors array<struct<doc_id: long, is_toxic: boolean, cosine: double>>"""


@dataclass(frozen=True)
class ToxicityModel:
    """A broadcast `KNNClassifier` and its calibration curve; scores any DataFrame with `text`."""

    jury: Broadcast
    curve: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        k: int = 15,
        max_examples: int = 10_000,
        max_example_bytes: int = 2**24,
    ) -> ToxicityModel:
        """Fit the model on (doc_id, text) and (doc_id, toxic), where 1 marks a toxic document.

        For each class, up to `max_examples` untruncated texts totalling at most `max_example_bytes`
        are sampled by id hash, with exact and near duplicates removed. All their terms are indexed.
        Inverse document frequencies are computed over all of `docs`. Scores are calibrated on
        leave-one-out predictions for the examples.

        Null labels and labels without a document are ignored, and a document with several labels is
        toxic if any of them is. Without examples every score is 0.5. Other columns are ignored.
        """
        spark = docs.sparkSession
        docs = repartition_if_small(
            docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        )
        with scratch_scope(spark):
            sample = _sample_examples(docs, labels, max_examples, max_example_bytes)
            classifier_bc = share(spark, _build_knn_classifier(sample, docs, k))

            def predict_leave_one_out(texts: pa.Array, ids: pa.Array) -> pa.Array:
                return pa.array(
                    classifier_bc.value.votes_of_others(texts, ids.to_numpy())
                )

            log_odds = blockwise_udf(predict_leave_one_out, "double")("text", "doc_id")
            predictions = sample.select(
                "doc_id", log_odds, "is_toxic", "weight"
            ).toArrow()
        return cls(
            classifier_bc,
            fit_platt_scaling(
                *map(np.array, predictions.sort_by("doc_id").columns[1:])
            ),
        )

    def score(self, docs: DataFrame, output_col: str = "toxicity") -> DataFrame:
        """Add or replace a struct column with `score` and the supporting `terms` and `neighbors`.

        The score, from 0 to 1, depends only on the full text, so duplicate rows and null ids are
        preserved, and an empty input stays empty. A null or empty text scores the same as one that
        shares no term with any example. Neighbors are sorted by descending similarity, then by id.
        """
        classifier_bc, curve = self.jury, self.curve
        predict_udf = blockwise_udf(
            lambda texts: classifier_bc.value.judge(texts, curve), _PREDICTION_SCHEMA
        )
        return repartition_if_small(docs).withColumn(
            output_col, predict_udf(sanitize_text())
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return the rows that score below the threshold, unchanged."""
        temp_col = unique_column_name(docs, "toxicity")
        return (
            self.score(docs, temp_col)
            .filter(F.col(temp_col)["score"] < threshold)
            .drop(temp_col)
        )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int, max_bytes: int
) -> DataFrame:
    """Sample (doc_id, text, is_toxic, n_bytes, weight); a class's weights sum to its label count."""
    labelled = materialize(
        labels.filter("toxic IS NOT NULL")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.expr("any(int(toxic) = 1) AS is_toxic"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    toxic, clean = (
        labelled.filter(condition).orderBy(F.xxhash64("doc_id")).limit(max_per_class)
        for condition in ("is_toxic", "NOT is_toxic")
    )
    deduplicated = materialize(
        docs.join(F.broadcast(toxic.union(clean)), "doc_id")
        .groupBy("doc_id", "is_toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text", "is_toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("n_bytes", F.octet_length("text"))
    )
    is_large = F.col("n_bytes") > _LARGE_FRACTION * max_bytes
    sampling_window = Window.partitionBy("is_toxic").orderBy(
        is_large, F.xxhash64("doc_id")
    )
    representatives = (
        deduplicated.join(near_duplicate_groups(deduplicated), "doc_id")
        .groupBy("component_id", "is_toxic")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min_by("n_bytes", "doc_id").alias("n_bytes"),
        )
        .withColumn("so_far", F.sum("n_bytes").over(sampling_window))
        .filter(F.col("so_far") <= max_bytes)
    )
    sample = materialize(
        deduplicated.join(
            F.broadcast(representatives.select("doc_id")), "doc_id", "semi"
        )
    )
    label_counts, sample_counts = (
        dict(df.groupBy("is_toxic").count().collect()) for df in (labelled, sample)
    )
    toxic_weight, clean_weight = (
        label_counts.get(label, 0) / sample_counts.get(label, 1)
        for label in (True, False)
    )
    return sample.withColumn(
        "weight", F.when(F.col("is_toxic"), toxic_weight).otherwise(clean_weight)
    )


def _build_knn_classifier(sample: DataFrame, docs: DataFrame, k: int) -> KNNClassifier:
    vocabulary = _build_vocabulary(sample)
    vocabulary_bc = share(docs.sparkSession, vocabulary)

    def count_terms(texts: pa.Array) -> pa.Array:
        terms, term_freqs = vocabulary_bc.value.count(texts)
        return to_struct_array(
            terms=terms.to_binary(),
            times=RaggedArray(term_freqs, terms.offsets).to_binary(),
        )

    with_counts = sample.withColumn(
        "counts", blockwise_udf(count_terms, "terms binary, times binary")("text")
    )
    examples = (
        with_counts.select("doc_id", "is_toxic", "counts.*").toArrow().sort_by("doc_id")
    )
    terms, term_freqs = (
        RaggedArray.from_binary(examples[name], np.int32) for name in ("terms", "times")
    )
    weights = vocabulary.term_weights(
        _document_frequencies(docs, vocabulary_bc, len(vocabulary.terms)), docs.count()
    )
    doc_ids, is_toxic = (examples[name].to_numpy() for name in ("doc_id", "is_toxic"))
    return KNNClassifier(
        vocabulary, weights, doc_ids, is_toxic, TermCounts(terms, term_freqs.values), k
    )


def _build_vocabulary(sample: DataFrame) -> TermVocabulary:
    """Build a vocabulary of the discriminative words and stems, then all other example words."""

    def extract_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches):
            yield pa.record_batch({"word": split_normalized_words(block["text"])[0]})

    discriminative_terms = select_discriminative_terms(
        sample, sample.selectExpr("avg(int(is_toxic))").first()[0] or 0
    )
    words = (
        sample.mapInArrow(extract_words, "word string")
        .distinct()
        .toArrow()
        .sort_by("word")
    )
    return TermVocabulary(
        pa.concat_arrays([discriminative_terms, *words["word"].chunks]).unique(),
        len(discriminative_terms),
    )


def _document_frequencies(
    docs: DataFrame, vocabulary_bc: Broadcast, n_terms: int
) -> np.ndarray:
    """Return the number of documents that contain each term."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_docs = np.zeros(n_terms, np.int64)
        for block in rebatch_by_size(batches):
            term_ids = vocabulary_bc.value.count(block["text"]).terms.values
            n_docs += np.bincount(term_ids, minlength=n_terms)[:n_terms]
        yield pa.record_batch(
            {"term": np.flatnonzero(n_docs), "n_docs": n_docs[n_docs > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "term long, n_docs long"
    )
    terms, doc_freqs = partial_counts.groupBy("term").sum("n_docs").toArrow().columns
    return np.bincount(terms.to_numpy(), doc_freqs.to_numpy(), n_terms)
