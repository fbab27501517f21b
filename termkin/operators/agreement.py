"""Evaluate document pairs against attributes that are independent of their text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termkin.functions.term_bits import (
    TERM_BLOOM_COLUMNS,
    might_contain_term,
    term_bloom_aggregates,
)
from termkin.operators.corpus import distinct_keys
from termkin.operators.joins import fanout_join, lookup_join
from termkin.sources.scratch import materialize


def compare_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return one row per distinct (query_id, doc_id) pair and attribute `kind` both documents have.

    `attributes` has rows (doc_id, kind, value); nulls and duplicates are ignored. `agrees` is true
    if the two documents share a value. Values of the document with fewer of them are looked up in
    the other, so a bestseller's readers are not scanned for every book it is paired with.
    Most pairs skip the lookup: their minimum values are equal, or Bloom filters rule out a match.
    """
    attributes = distinct_keys(attributes, "doc_id", "kind", "value")
    attributes = materialize(attributes.withColumnRenamed("value", "term"))
    aggregates = {
        "count": F.count("*"),
        "least": F.min("term"),
        **term_bloom_aggregates(),
    }
    doc_stats = attributes.groupBy("doc_id", "kind").agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    doc_stats = materialize(doc_stats)
    query_stats = doc_stats.toDF(
        "query_id", "kind", *(f"query_{name}" for name in aggregates)
    )
    with_query_stats = lookup_join(pairs, query_stats, ["query_id"])
    key_cols = [*pairs.columns, "kind"]
    comparable_pairs = materialize(
        lookup_join(with_query_stats, doc_stats, ["doc_id", "kind"]).selectExpr(
            *key_cols,
            "query_count < count AS is_lesser",
            "query_least = least AS agrees",
            *(f"{name} & query_{name} AS {name}" for name in TERM_BLOOM_COLUMNS),
        )
    )
    needs_lookup = ~F.col("agrees") & F.expr(
        " AND ".join(f"{name} != 0" for name in TERM_BLOOM_COLUMNS)
    )
    candidates = comparable_pairs.filter(needs_lookup).selectExpr(
        *key_cols, *TERM_BLOOM_COLUMNS, "if(is_lesser, query_id, doc_id) AS lesser"
    )
    matches = (
        fanout_join(
            candidates,
            attributes.withColumnRenamed("doc_id", "lesser"),
            ["lesser", "kind"],
        )
        .filter(might_contain_term())
        .selectExpr(
            *key_cols, "term", "if(lesser = query_id, doc_id, query_id) AS greater"
        )
        .join(
            attributes.withColumnRenamed("doc_id", "greater"),
            ["greater", "kind", "term"],
            "semi",
        )
        .selectExpr(*key_cols, "true AS agrees")
    )
    match_flags = matches.union(candidates.selectExpr(*key_cols, "false"))
    checked_pairs = match_flags.groupBy(*key_cols).agg(
        F.bool_or("agrees").alias("agrees")
    )
    return checked_pairs.union(
        comparable_pairs.filter(~needs_lookup).select(*key_cols, "agrees")
    )
