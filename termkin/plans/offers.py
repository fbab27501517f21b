"""Jobs that prepare offers and orders for the tag recommender and audit the excluded rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termkin.functions.text import composite_key
from termkin.operators.corpus import (
    PAIR,
    deduplicate_offers,
    distinct_keys,
    build_ordered_vendor_corpus,
)
from termkin.operators.joins import lookup_join
from termkin.plans.inputs import read_offers, read_orders
from termkin.sources.scratch import materialize
from termkin.sources.store import Store


def customer_vendor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate offers across locations and branches to one keyed row per customer and vendor."""
    pairs = deduplicate_offers(read_offers(spark, data_dir))
    return pairs.select(composite_key(*map(F.col, PAIR)).alias("pair_key"), "*")


def listed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that match an offer on customer and vendor, with the vendor's tags."""
    orders = read_orders(spark, data_dir).select("order_id", *PAIR)
    offer_tags = deduplicate_offers(read_offers(spark, data_dir)).drop("n_rows")
    return lookup_join(orders, offer_tags, PAIR).select(
        "order_id", *PAIR, "vendor_tag_name"
    )


def ordered_vendor_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one tag string per vendor that a customer was offered and ordered from."""
    corpus = build_ordered_vendor_corpus(
        read_offers(spark, data_dir), read_orders(spark, data_dir)
    )
    return Store(spark, output).publish(corpus)


def order_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows by day and outcome: kept for the tag corpus, or the reason for exclusion."""
    offers = materialize(
        read_offers(spark, data_dir)
        .groupBy(*PAIR)
        .agg(F.expr("count(vendor_tag_name) > 0 AS has_tags"))
    )
    received_day = F.col("received_at").cast("date").alias("received_day")
    order_counts = (
        read_orders(spark, data_dir)
        .groupBy(received_day, *PAIR)
        .count()
        .join(offers, PAIR, "left")
    )
    for key in PAIR:
        known_keys = distinct_keys(offers, key).withColumn(f"known_{key}", F.lit(True))
        order_counts = lookup_join(order_counts, known_keys, [key], "left")
    outcome_expr = """CASE WHEN customer_id IS NULL OR vendor_id IS NULL THEN 'null_key'
                      WHEN known_customer_id IS NULL THEN 'unknown_customer'
                      WHEN known_vendor_id IS NULL THEN 'unknown_vendor'
                      WHEN has_tags IS NULL THEN 'not_offered'
                      WHEN NOT has_tags THEN 'no_tags'
                      ELSE 'kept' END AS outcome"""
    return order_counts.groupBy("received_day", F.expr(outcome_expr)).agg(
        F.sum("count").alias("n_rows"), F.count_distinct("vendor_id").alias("n_vendors")
    )


def vendor_tag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendors with conflicting tags, whose recommendations depend on which row is kept."""
    vendor_tags = read_offers(spark, data_dir).selectExpr(
        "vendor_id", "vendor_tag_name AS text"
    )
    return (
        vendor_tags.filter("vendor_id IS NOT NULL")
        .groupBy("vendor_id", "text")
        .count()
        .groupBy("vendor_id")
        .agg(
            F.expr("count(text) AS n_texts"),
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(if(text IS NULL, count, 0)) AS n_null_rows"),
            F.expr("min(text) AS smallest_text"),
            F.expr("min(struct(text IS NULL, -count, text)).text AS commonest_text"),
        )
        .filter("n_texts + sign(n_null_rows) > 1")
    )
