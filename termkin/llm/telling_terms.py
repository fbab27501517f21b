"""Select the words and stems that indicate toxicity in labeled examples, with no limit on count."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termkin.llm.hashes import splitmix64
from termkin.llm.term_space import TermCounts, TermVocabulary, count_words_and_stems
from termkin.llm.texts import rebatch_by_size, share
from termkin.sources.scratch import materialize

# A discriminative term is at least this many times as frequent in toxic examples as in clean ones.
_MIN_LIFT = 10

# Long texts contain rare words by chance, so full presence weight requires this term density.
_BYTES_PER_OCCURRENCE = 1000

# Critical value of the likelihood-ratio statistic at p = 0.01.
_SIGNIFICANCE_THRESHOLD = 6.63

# A term's weight in a toxic example is multiplied by this factor for each stronger term present.
_EXPLAINED_FRACTION = 0.9

# Presence weights are summed as fixed-point integers so results do not depend on the partitioning.
_FIXED_POINT_SCALE = 1000


def select_discriminative_terms(examples: DataFrame, toxic_fraction: float) -> pa.Array:
    """Select terms significantly more frequent in the toxic rows of (doc_id, text, is_toxic).

    Each term is scored on the residual evidence that stronger terms leave unexplained, so ordinary
    words that merely co-occur with insults are not selected.
    """
    if not 0 < toxic_fraction < 1:
        return pa.array([], pa.string())
    candidates = _candidates(examples, toxic_fraction)
    terms = candidates["term"].combine_chunks()
    vocabulary_bc = share(examples.sparkSession, TermVocabulary(terms, len(terms)))
    clean_presence = candidates["clean"].to_numpy()

    def find_occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches):
            counts = vocabulary_bc.value.count(block["text"])
            matches = np.flatnonzero(counts.terms.values < len(clean_presence))
            term_ids = counts.terms.values[matches]
            doc_ids = block["doc_id"].take(counts.terms.owners)
            columns = [
                doc_ids.take(matches),
                term_ids,
                clean_presence[term_ids],
                _presence_weights(counts, block)[matches],
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "number", "clean", "presence"]
            )

    schema = "doc_id long, number int, clean long, presence long"
    occurrences = materialize(
        examples.filter("is_toxic").mapInArrow(find_occurrences, schema)
    )
    n_stronger = F.row_number().over(Window.partitionBy("doc_id").orderBy("number")) - 1
    smoothed_lift = (
        F.expr(f"toxic / (clean + {_FIXED_POINT_SCALE})")
        * (1 - toxic_fraction)
        / toxic_fraction
    )
    significant_terms = (
        occurrences.withColumn(
            "unexplained",
            F.floor(F.col("presence") * F.pow(_EXPLAINED_FRACTION, n_stronger)),
        )
        .groupBy("number", "clean")
        .agg(F.sum("unexplained").alias("toxic"))
        .filter(_likelihood_ratio_statistic(toxic_fraction) >= _SIGNIFICANCE_THRESHOLD)
        .select("number", (smoothed_lift >= _MIN_LIFT).alias("is_sure"))
    )
    occurrences = occurrences.select("doc_id", "number").toArrow()
    return terms.take(
        _drop_redundant_terms(
            occurrences.join(significant_terms.toArrow(), "number", None, "inner")
        )
    )


def _drop_redundant_terms(occurrences: pa.Table) -> np.ndarray:
    """Return the term ids in (doc_id, number, is_sure) rows, except redundant low-confidence ones.

    A term is standalone if it is the only term of some example. Any other low-confidence term is
    redundant if every example that contains it also contains a standalone term.
    """
    doc_ids, term_ids, is_confident = (
        occurrences[name].to_numpy() for name in ("doc_id", "number", "is_sure")
    )
    _, example_idx, n_terms = np.unique(
        doc_ids, return_inverse=True, return_counts=True
    )
    is_standalone = np.isin(term_ids, term_ids[n_terms[example_idx] == 1])
    is_needed = ~np.isin(example_idx, example_idx[is_standalone])
    return np.unique(term_ids[is_confident | is_standalone | is_needed])


def _candidates(examples: DataFrame, toxic_fraction: float) -> pa.Table:
    """Return (term, clean, strength) for the individually significant terms, strongest first.

    Terms that occur in exactly the same examples, such as a word and its stem, are deduplicated.
    """

    def compute_term_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches):
            terms, counts = count_words_and_stems(block["text"])
            doc_idx, term_ids = counts.terms.owners, counts.terms.values
            presence = _presence_weights(counts, block)
            is_toxic = block["is_toxic"].to_numpy(zero_copy_only=False)[doc_idx]
            toxic, clean = (
                np.bincount(term_ids, presence * class_mask, len(terms)).astype(
                    np.int64
                )
                for class_mask in (is_toxic, ~is_toxic)
            )
            doc_set_hashes = np.zeros(len(terms), np.int64)
            np.add.at(
                doc_set_hashes,
                term_ids,
                (splitmix64(block["doc_id"].to_numpy()) >> 26).view("i8")[doc_idx],
            )
            sums = {"toxic": toxic, "clean": clean, "holders": doc_set_hashes}
            yield pa.record_batch({"term": terms, **sums})

    best_term = F.expr(
        f"max(struct(toxic / (clean + {_FIXED_POINT_SCALE}), length(term), term, clean, strength))"
    )
    return (
        examples.mapInArrow(
            compute_term_stats, "term string, toxic long, clean long, holders long"
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in ("toxic", "clean", "holders")))
        .withColumn("strength", _likelihood_ratio_statistic(toxic_fraction))
        .filter(
            f"toxic > {_FIXED_POINT_SCALE} AND strength >= {_SIGNIFICANCE_THRESHOLD}"
        )
        .groupBy("holders")
        .agg(best_term.alias("first"))
        .select("first.term", "first.clean", "first.strength")
        .toArrow()
        .sort_by([("strength", "descending"), ("term", "ascending")])
    )


def _presence_weights(counts: TermCounts, block: pa.RecordBatch) -> np.ndarray:
    """Return a fixed-point weight per (text, term) pair: the scaled term density, capped at 1."""
    density = counts.times / block["n_bytes"].to_numpy()[counts.terms.owners]
    return np.ceil(
        _FIXED_POINT_SCALE * np.minimum(density * _BYTES_PER_OCCURRENCE, 1)
    ).astype(np.int64)


def _likelihood_ratio_statistic(toxic_fraction: float) -> Column:
    """Compute the G-test statistic of the `toxic` and `clean` columns; 0 if the lift is too low."""
    toxic, clean = (
        F.col(name) / _FIXED_POINT_SCALE + 1e-9 for name in ("toxic", "clean")
    )
    toxic_rate = toxic / toxic_fraction
    clean_rate = clean / (1 - toxic_fraction)
    total = toxic + clean
    log_likelihood_ratio = toxic * F.log(toxic_rate / total) + clean * F.log(
        clean_rate / total
    )
    return F.when(
        toxic_rate >= _MIN_LIFT * clean_rate, 2 * log_likelihood_ratio
    ).otherwise(0.0)
