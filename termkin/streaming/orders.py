"""Streaming jobs for food delivery orders.

Late orders must never be dropped, so no job sets a watermark. Jobs that deduplicate orders keep
every seen key in Spark's state store; use the RocksDB provider for long-running streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termkin.functions.text import on_commas
from termkin.operators.corpus import (
    PAIR,
    deduplicate_offers,
    drop_null_rows,
    distinct_keys,
    build_offered_vendor_corpus,
)
from termkin.operators.joins import lookup_join
from termkin.operators.nearest import nearest_neighbors_within_groups
from termkin.operators.postings import index_corpus
from termkin.operators.windows import top_k
from termkin.plans.inputs import read_offers, read_orders
from termkin.sources.scratch import materialize
from termkin.streaming.runner import StreamJob, catch_up

_ADDRESS = ["customer_id", "location_number"]
_PLACED_ORDER = ["order_id", *_ADDRESS, "vendor_id"]
_DATED_ORDER = ["order_id", "vendor_id", "created_at"]
_VISIT = [*PAIR, "created_at"]


def vendor_corpus_job(orders: DataFrame, offers: DataFrame) -> StreamJob:
    """Build a job that adds a vendor to the tag corpus when an order matches one of its offers."""
    tagged_offers = deduplicate_offers(offers.filter("vendor_tag_name IS NOT NULL"))
    tagged_offers = materialize(tagged_offers.drop("n_rows"))

    def join_offers(batch: DataFrame) -> DataFrame:
        return batch.join(tagged_offers, PAIR).selectExpr(
            "string(vendor_id) AS doc_id",
            "vendor_tag_name AS text",
            "1L AS n_customers",
        )

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy("doc_id").agg(
            F.min("text").alias("text"), F.sum("n_customers").alias("n_customers")
        )

    return StreamJob(distinct_keys(orders, *PAIR), join_offers, merge)


def order_suggestion_job(
    orders: DataFrame, offers: DataFrame, k: int = 10
) -> StreamJob:
    """Build a job that suggests the k most similar vendors for each distinct order.

    Only vendors that deliver to the order's location are considered.
    """
    postings = index_corpus(materialize(build_offered_vendor_corpus(offers)), on_commas)
    available_vendors = materialize(
        distinct_keys(offers, *_ADDRESS, "vendor_id").toDF(*_ADDRESS, "doc_id")
    )

    def suggest_vendors(batch: DataFrame) -> DataFrame:
        batch = batch.withColumn("query_id", F.col("vendor_id"))
        queries = batch.select(*_ADDRESS, "query_id").distinct()
        candidates = lookup_join(
            available_vendors, batch.select(*_ADDRESS).distinct(), _ADDRESS
        )
        neighbors = nearest_neighbors_within_groups(
            queries, candidates, postings, _ADDRESS, k
        )
        suggestions = lookup_join(batch, neighbors, [*_ADDRESS, "query_id"])
        return suggestions.select(*_PLACED_ORDER, "rank", "doc_id", "similarity")

    return StreamJob(distinct_keys(orders, *_PLACED_ORDER), suggest_vendors)


def daily_tag_demand_job(orders: DataFrame, offers: DataFrame) -> StreamJob:
    """Build a job that counts distinct orders by creation date and tag."""
    tag = F.explode(F.array_except(on_commas(F.col("text")), F.array(F.lit("")))).alias(
        "tag"
    )
    tags = materialize(
        build_offered_vendor_corpus(offers).select(
            F.col("doc_id").alias("vendor_id"), tag
        )
    )

    def count_orders(batch: DataFrame) -> DataFrame:
        order_day = F.col("created_at").cast("date").alias("order_day")
        vendor_counts = batch.groupBy(order_day, "vendor_id").agg(
            F.count("*").alias("n_orders")
        )
        return vendor_counts.join(tags, "vendor_id").drop("vendor_id")

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy("order_day", "tag").agg(F.sum("n_orders").alias("n_orders"))

    return StreamJob(distinct_keys(orders, *_DATED_ORDER), count_orders, merge)


def recent_vendor_job(orders: DataFrame, k: int = 10) -> StreamJob:
    """Build a job that maintains each customer's k most recent vendors.

    An evicted vendor can re-enter the top k only through a newer order, so the state is bounded
    to k rows per customer.
    """

    def merge(df: DataFrame) -> DataFrame:
        latest = df.groupBy(*PAIR).agg(
            F.max("last_ordered_at").alias("last_ordered_at")
        )
        ranked = top_k(
            latest, ["customer_id"], [F.desc("last_ordered_at"), F.asc("vendor_id")], k
        )
        return ranked.select("customer_id", "rank", "vendor_id", "last_ordered_at")

    def to_state_schema(batch: DataFrame) -> DataFrame:
        return batch.selectExpr(
            *PAIR, "created_at AS last_ordered_at", "bigint(NULL) AS rank"
        )

    return StreamJob(drop_null_rows(orders.select(*_VISIT)), to_state_schema, merge)


def stream_ordered_vendor_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the orders into a corpus of vendors with orders, including their customer counts."""
    orders = read_orders(spark, data_dir).select(*PAIR)
    offers = read_offers(spark, data_dir)
    return catch_up(orders, lambda stream: vendor_corpus_job(stream, offers), output)


def stream_order_suggestions(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 10
) -> DataFrame:
    """Stream the orders and suggest similar vendors that deliver to each order's location."""
    orders = read_orders(spark, data_dir).select(*_PLACED_ORDER)
    offers = read_offers(spark, data_dir)
    return catch_up(
        orders, lambda stream: order_suggestion_job(stream, offers, k), output
    )


def stream_daily_tag_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the orders into daily counts per tag, to show which tags are trending."""
    orders = read_orders(spark, data_dir).select(*_DATED_ORDER)
    offers = read_offers(spark, data_dir)
    return catch_up(orders, lambda stream: daily_tag_demand_job(stream, offers), output)


def stream_recent_vendors(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 10
) -> DataFrame:
    """Stream the orders into each customer's recent vendors, which seed real-time suggestions."""
    orders = read_orders(spark, data_dir).select(*_VISIT)
    return catch_up(orders, lambda stream: recent_vendor_job(stream, k), output)
