"""Approximate statistics for a corpus and its similarity graph, at a cost linear in corpus size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termkin.functions.hashing import hash_bucket
from termkin.functions.text import Tokenizer, on_spaces
from termkin.operators.joins import lookup_join, split_by_frequency
from termkin.operators.pairs import score_pairs
from termkin.operators.sizing import MAX_HOT_KEYS, get_setting, spread
from termkin.operators.tfidf import tokens
from termkin.session import session_settings
from termkin.sources.scratch import materialize

# Force a streaming sort aggregate that reuses the earlier sort of narrow rows instead of re-sorting.
_SORT_AGGREGATE_CONF = {
    "spark.sql.execution.useObjectHashAggregateExec": "false",
    "spark.sql.optimizer.excludedRules": "org.apache.spark.sql.catalyst.optimizer.EliminateSorts",
}


def estimate_frequent_terms(
    corpus: DataFrame, one_in: int = 1000, tokenizer: Tokenizer = on_spaces
) -> DataFrame:
    """Return (term, cf_estimate, n_tokens) for terms making up at least 1 / `one_in` of all tokens.

    Each task keeps one frequent-items sketch, so the vocabulary is never shuffled. The sketch
    never undercounts, and overcounts by less than half of the frequency threshold.
    """
    summary = tokens(corpus, tokenizer).agg(
        F.expr(f"approx_top_k(term, {2 * one_in}, {10 * one_in}) AS leaders"),
        F.count("*").alias("n_tokens"),
    )
    terms = summary.selectExpr("inline(leaders) AS (term, cf_estimate)", "n_tokens")
    return terms.filter(f"cf_estimate >= n_tokens / {one_in}")


def estimate_neighbor_counts(vectors: DataFrame, precision: int = 11) -> DataFrame:
    """Return (doc_id, n_neighbors), the approximate number of other documents sharing a term.

    Builds a HyperLogLog sketch of each term's documents, then unions the sketches of each
    document's terms. The standard error is 1.04 / sqrt(2 ** precision); small counts are exact.

    The most frequent terms have the largest sketches and the most documents. Their sketches are
    broadcast and joined last to avoid shuffling or sorting copies of them.
    """
    terms = materialize(vectors.select("doc_id", "term"))
    sketches = terms.groupBy("term").agg(
        F.hll_sketch_agg(F.xxhash64("doc_id"), precision).alias("sketch"),
        F.count("*").alias("n_docs"),
    )
    sketches = materialize(sketches.filter("n_docs > 1"))
    limit = min(get_setting(terms, "broadcastTerms"), MAX_HOT_KEYS)
    common, rare = split_by_frequency(sketches, "n_docs", limit)
    common_rows, other_rows = (
        terms.join(F.broadcast(common.select("term")), "term", how)
        for how in ("semi", "anti")
    )
    rare_rows = lookup_join(other_rows, rare, ["term"], fact_rows="n_docs").select(
        "doc_id", "sketch"
    )
    merged = (
        spread(common_rows.unionByName(rare_rows, allowMissingColumns=True), "doc_id")
        .sortWithinPartitions("doc_id")
        .join(
            F.broadcast(common.selectExpr("term", "sketch AS common")), "term", "left"
        )
        .selectExpr("doc_id", "coalesce(sketch, common) AS sketch")
        .groupBy("doc_id")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    # The estimate of an unmerged sketch depends on insertion order. Merging it with itself
    # makes the estimate use only the registers, which are deterministic.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    with session_settings(terms.sparkSession, _SORT_AGGREGATE_CONF):
        return materialize(merged.select("doc_id", (estimate - 1).alias("n_neighbors")))


def estimate_similarity_quantiles(
    postings: DataFrame,
    percents: Sequence[int] = (50, 90, 99),
    sample_size: int = 300_000,
) -> DataFrame:
    """Return (pct, similarity), the cosine similarity quantiles over pairs that share a term.

    Each term's documents are hashed into the same number of buckets, and a pair is sampled when
    it collides in a bucket. A pair can collide once per shared term, so it is weighted by the
    inverse of its shared term count. A small corpus uses a single bucket, which covers every pair.
    """
    term_counts = postings.groupBy("term").count()
    n_pairs = term_counts.selectExpr(
        "coalesce(sum((count - 1) / 2 * count), 0)"
    ).first()[0]
    n_buckets = max(1, math.ceil(n_pairs / sample_size))
    bucketed = postings.withColumn("bucket", hash_bucket(n_buckets, "term", "doc_id"))
    queries = bucketed.selectExpr(
        "term", "bucket", "doc_id AS query_id", "n_terms AS q_terms"
    )
    sample = (
        queries.join(bucketed, ["term", "bucket"])
        .filter("q_terms < n_terms OR (q_terms = n_terms AND query_id < doc_id)")
        .groupBy("query_id", "doc_id")
        .agg(F.count("*").alias("n_drawn"))
    )
    scored = score_pairs(sample, postings, postings).selectExpr(
        "floor(similarity * 1e9 + 0.5D) / 1e9 AS similarity",
        "ceil(1e9 * n_drawn / n_shared) AS weight",
    )
    quantiles = scored.agg(
        F.percentile(
            "similarity", [pct / 100 for pct in percents], F.col("weight")
        ).alias("at")
    )
    return quantiles.select(
        F.inline(F.arrays_zip(F.lit(list(percents)), "at")).alias("pct", "similarity")
    )
