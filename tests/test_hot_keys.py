"""Skew-aware joins and windows must match native Spark while spreading hot keys across partitions."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from termkin.operators import nearest
from termkin.operators.joins import fanout_join, lookup_join, repeated_join
from termkin.operators.pairs import similarity_pairs, term_contributions
from termkin.operators.tfidf import vectorize
from termkin.operators.windows import (
    RunningAggregate,
    running_aggregates_by_window,
    with_rank,
    with_running_aggregates,
    with_group_totals,
)
from termkin.session import session_settings
from termkin.sources.scratch import materialize
from tests.support import create_corpus_df, to_sorted_rows


def create_skewed_df(spark, n_rows: int, value_col: str = "n"):
    """Create a DataFrame of (key, value) rows in which about a third have key 0."""
    return spark.range(n_rows).selectExpr(
        "if(id % 3 = 0, 0, id % 101) AS key", f"id AS {value_col}"
    )


def max_partition_fraction(rows) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in rows.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_native_join(spark, either_route, how):
    facts_df = create_skewed_df(spark, 300).union(
        spark.range(50).selectExpr("NULL", "id")
    )
    facts_df = facts_df.union(spark.range(50).selectExpr("999", "id"))
    lookup_df = spark.range(60).selectExpr("id % 50 AS key", "id AS value")
    expected = to_sorted_rows(facts_df.join(lookup_df, "key", how))
    assert to_sorted_rows(lookup_join(facts_df, lookup_df, ["key"], how)) == expected


def test_fanout_join_matches_native_join(spark, either_route):
    left = create_skewed_df(spark, 150)
    right = create_skewed_df(spark, 90, "m")
    assert to_sorted_rows(fanout_join(left, right, ["key"], ["n"])) == to_sorted_rows(
        left.join(right, "key")
    )


def test_repeated_join_matches_native_join_and_shuffles_facts_once(spark, as_if_huge):
    facts_df = create_skewed_df(spark, 900)
    with repeated_join(facts_df, "key") as join:
        for step in range(2):
            lookup_df = spark.range(50).selectExpr("id AS key", f"id + {step} AS value")
            joined_df = join(lookup_df)
            assert to_sorted_rows(joined_df) == to_sorted_rows(
                facts_df.join(lookup_df, "key")
            )
            plan = joined_df._jdf.queryExecution().executedPlan().toString()
            assert "Exchange" not in plan.split("InMemoryTableScan")[0]


def test_fanout_join_balances_key_skewed_on_both_sides(spark, as_if_huge):
    left = create_skewed_df(spark, 900)
    right = create_skewed_df(spark, 900, "m")
    assert max_partition_fraction(left.join(right, "key")) > 0.9
    assert max_partition_fraction(fanout_join(left, right, ["key"])) < 0.3


def test_lookup_join_balances_duplicate_rows_with_null_key(spark, as_if_huge):
    facts_df = spark.range(3000).selectExpr("bigint(NULL) AS key")
    lookup_df = spark.range(5).selectExpr("id AS key")
    assert (
        max_partition_fraction(lookup_join(facts_df, lookup_df, ["key"], "left")) < 0.3
    )


def test_offers_of_hot_account_are_spread_across_partitions(spark, as_if_huge):
    vendors_df = spark.range(3000).selectExpr(
        "id AS doc_id", "'pizza' AS term", "1D AS weight"
    )
    offers_df = spark.range(3000).selectExpr(
        "if(id % 10 = 0, id, 0) AS account", "id AS query_id"
    )
    contributions_df = term_contributions(
        offers_df.toDF("doc_id", "query_id"), vendors_df, vendors_df
    )
    assert contributions_df.count() == 3000
    assert max_partition_fraction(contributions_df) < 0.3

    joins_by_keys = {}

    def spy_lookup_join(facts, table, keys):
        joins_by_keys[*keys] = lookup_join(facts, table, keys)
        return joins_by_keys[*keys]

    histories_df = (
        offers_df.select("account").distinct().selectExpr("account", "1L AS doc_id")
    )
    with patch.object(nearest, "lookup_join", spy_lookup_join):
        assert (
            nearest.nearest_neighbors_within_groups(
                offers_df, histories_df, vendors_df, ["account"]
            ).count()
            == 2999
        )
    assert max_partition_fraction(joins_by_keys["account", "term"]) < 0.3


def test_running_aggregates_match_native_windows(spark, either_route):
    df = create_skewed_df(spark, 300)
    columns = {
        f"{aggregate}_{span}": RunningAggregate(aggregate, "n", span)
        for aggregate in ("sum", "max", "bit_xor")
        for span in ("before", "all")
    }
    for keys in (["key"], []):
        expected_df = running_aggregates_by_window(df, keys, ["-n"], columns)
        assert to_sorted_rows(
            with_running_aggregates(df, keys, ["-n"], columns)
        ) == to_sorted_rows(expected_df)


def test_running_aggregate_window_frames(spark):
    columns = {span: RunningAggregate("sum", "id", span) for span in ("before", "all")}
    result_df = with_running_aggregates(spark.range(1, 4), [], ["id"], columns)
    assert to_sorted_rows(result_df) == [(1, 0, 6), (2, 1, 6), (3, 3, 6)]


def test_group_totals_match_native_window(spark, either_route):
    df = create_skewed_df(spark, 300).select("n", "key")
    expected = to_sorted_rows(df.selectExpr("*", "sum(n) OVER (PARTITION BY key)"))
    assert to_sorted_rows(with_group_totals(df, ["key"], total=F.sum("n"))) == expected


def test_global_rank_avoids_single_partition(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = materialize(with_rank(spark.range(1000), [], ["-id"]))
    assert to_sorted_rows(ranked_df) == [(n, 1000 - n) for n in range(1000)]
    assert max_partition_fraction(ranked_df) < 0.6


def test_similarity_pairs_partitions_small_corpus_by_output_size(spark):
    vectors_df = vectorize(
        create_corpus_df(spark, [(f"d{n}", f"the the w{n % 7}") for n in range(200)])
    )
    pairs_df = similarity_pairs(vectors_df, products_per_task=1000)
    assert max_partition_fraction(pairs_df) < 0.15
    assert to_sorted_rows(pairs_df) == to_sorted_rows(similarity_pairs(vectors_df))


def test_lookup_join_splits_small_key_exceeding_average_partition_size(spark):
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.termkin.smallInputBytes": "0",
    }
    facts_df = create_skewed_df(spark, 3000)
    counts_df = facts_df.groupBy("key").count()
    with session_settings(spark, shuffle_conf):
        joined_df = lookup_join(facts_df, counts_df, ["key"], fact_rows="count")
        assert max_partition_fraction(joined_df) < 0.15
        assert to_sorted_rows(joined_df) == to_sorted_rows(
            facts_df.join(counts_df, "key")
        )
