"""Unigram language model with add-one smoothing, used as a baseline for other language models.

A text is tokenized into its words, with A-Z lowercased, plus one end-of-text token. The vocabulary
is kept in a DataFrame. The most frequent words, which account for most tokens and all the hot keys,
are broadcast within a fixed size budget; the remaining words are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termkin.llm.tables import most_frequent_within_budget, deduplicate_by_id
from termkin.llm.texts import rebatch_by_size, share, split_words, sanitize_text
from termkin.sources.scratch import materialize, materialize_result

_BLOCK_BYTES = 2**23
_ENTRY_BYTES = 12
_PARTIAL_COUNTS_SCHEMA = (
    "doc_id long, word string, n_tokens long, n_known long, log_counts double"
)


@dataclass(frozen=True)
class UnigramModel:
    """Corpus `counts` (word, count); `n_tokens` and `n_distinct` include the end-of-text token."""

    counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(cls, docs: DataFrame) -> UnigramModel:
        """Count the tokens in the `text` column, treating null as an empty text."""

        def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_size(batches, size=_BLOCK_BYTES):
                vocabulary, words = split_words(batch["text"])
                counts = np.bincount(words.values, minlength=len(vocabulary))
                yield pa.record_batch({"word": vocabulary, "count": counts}).filter(
                    counts > 0
                )

        partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
            count_words, "word string, count long"
        )
        counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        n_words, n_distinct = counts.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()
        n_texts = docs.count()
        return cls(counts, n_texts, n_words + n_texts, n_distinct + (n_texts > 0))

    def score(self, docs: DataFrame, broadcast_bytes: int = 2**23) -> DataFrame:
        """Return `n_tokens`, `n_known` (in-vocabulary tokens) and the log10 `score` per doc_id.

        Null text is treated as empty. Rows with a null id are dropped, and duplicate ids are
        resolved by keeping the greatest text. `broadcast_bytes` does not affect the result.
        """
        return materialize_result(
            docs.sparkSession, lambda: self._score(docs, broadcast_bytes)
        )

    def _score(self, docs: DataFrame, broadcast_bytes: int) -> DataFrame:
        entry_size = F.octet_length("word") + _ENTRY_BYTES
        frequent_words = (
            most_frequent_within_budget(
                self.counts, "word", entry_size, broadcast_bytes
            )
            .toArrow()
            .combine_chunks()
        )
        broadcast_words = share(docs.sparkSession, frequent_words)

        def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_size(batches, size=_BLOCK_BYTES):
                yield from _compute_partial_counts(batch, broadcast_words.value)

        docs = deduplicate_by_id(
            docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        )
        partial_counts = materialize(
            docs.mapInArrow(count_tokens, _PARTIAL_COUNTS_SCHEMA)
        )
        rare_counts = partial_counts.join(self.counts, "word").selectExpr(
            "doc_id", "0L", "n_tokens", "n_tokens * log10(count + 1)"
        )
        by_doc = (
            partial_counts.filter("word IS NULL")
            .drop("word")
            .union(rare_counts)
            .groupBy("doc_id")
        )
        n_tokens = F.sum("n_tokens") + 1
        log_counts = F.sum("log_counts") + math.log10(self.n_texts + 1)
        log_denominator = math.log10(self.n_tokens + self.n_distinct + 1)
        return by_doc.agg(
            n_tokens.alias("n_tokens"),
            (F.sum("n_known") + int(self.n_texts > 0)).alias("n_known"),
            (log_counts - n_tokens * log_denominator).alias("score"),
        )


def _compute_partial_counts(
    batch: pa.RecordBatch, frequent_words: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield one row per text aggregating its frequent words, and one per (text, rare word)."""
    vocabulary, words = split_words(batch["text"])
    counts = (
        frequent_words["count"]
        .take(pc.index_in(vocabulary, frequent_words["word"]))
        .fill_null(0)
        .to_numpy()
    )
    rare_words = words.filter((counts == 0)[words.values])
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "word": pa.nulls(len(words), vocabulary.type),
            "n_tokens": words.lengths,
            "n_known": words.lengths - rare_words.lengths,
            "log_counts": words.sums(np.log10(counts + 1)[words.values]),
        }
    )
    packed_keys, n_tokens = np.unique(
        rare_words.owners << 32 | rare_words.values, return_counts=True
    )
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(packed_keys >> 32),
            "word": vocabulary.take(packed_keys & 0xFFFFFFFF),
            "n_tokens": n_tokens,
            "n_known": pa.nulls(len(packed_keys), pa.int64()),
            "log_counts": pa.nulls(len(packed_keys), pa.float64()),
        }
    )
