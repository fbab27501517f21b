"""Customer and vendor recommendations based on order history and vendor tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termkin.functions.scores import ranking_order
from termkin.functions.text import on_commas
from termkin.operators.corpus import PAIR, drop_null_rows, distinct_keys
from termkin.operators.joins import fanout_join, lookup_join
from termkin.operators.nearest import nearest_neighbors_within_groups
from termkin.operators.pairs import score_pairs
from termkin.operators.postings import index_corpus
from termkin.operators.profiles import sum_vectors
from termkin.operators.tfidf import TfIdf, normalize_vectors, vectorize
from termkin.operators.windows import top_k
from termkin.plans.inputs import (
    read_ordered_vendor_tags,
    read_offers,
    read_orders,
    read_vendor_tags,
)
from termkin.sources.scratch import materialize
from termkin.sources.store import Store

# Orders created on or after this date are held out to evaluate predictions from earlier orders.
EVALUATION_START = "2024-10-01"


def customer_restaurant_suggestions(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 10
) -> DataFrame:
    """Publish each customer's top k untried offers by similarity to a vendor they ordered from."""
    corpus = read_ordered_vendor_tags(spark, data_dir).selectExpr(
        "bigint(doc_id) AS doc_id", "text"
    )
    history = materialize(distinct_keys(read_orders(spark, data_dir), *PAIR))
    candidates = distinct_keys(read_offers(spark, data_dir), *PAIR).join(
        history, PAIR, "anti"
    )
    suggestions = suggest_offers(
        candidates, history, index_corpus(corpus, on_commas), k
    )
    return Store(spark, output).publish(suggestions)


def cold_customer_suggestions(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top k offers by vendor customer count for cold-start customers (no orders)."""
    orders = read_orders(spark, data_dir)
    active = distinct_keys(orders, "customer_id").withColumn("is_active", F.lit(True))
    offers = distinct_keys(read_offers(spark, data_dir), *PAIR)
    cold_start = lookup_join(offers, active, ["customer_id"], "left").filter(
        "is_active IS NULL"
    )
    popularity = (
        distinct_keys(orders, *PAIR)
        .groupBy("vendor_id")
        .agg(F.count("*").alias("n_customers"))
    )
    scored = lookup_join(cold_start, popularity, ["vendor_id"], "left").fillna(
        {"n_customers": 0}
    )
    ranked = top_k(
        scored, ["customer_id"], [F.desc("n_customers"), F.asc("vendor_id")], k
    )
    return ranked.select("customer_id", "rank", "vendor_id", "n_customers")


def customer_taste_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each customer's tag weights, averaged over their orders."""
    corpus = read_vendor_tags(spark, data_dir)
    orders = distinct_keys(read_orders(spark, data_dir), "order_id", *PAIR)
    order_counts = materialize(
        _filter_to_corpus_vendors(orders.groupBy(*PAIR).count(), corpus)
    )
    totals = order_counts.groupBy("customer_id").agg(F.sum("count").alias("all_orders"))
    weighted_sums = (
        lookup_join(order_counts, _tag_weights(corpus), ["vendor_id"])
        .groupBy("customer_id", "term")
        .agg(F.sum("count").alias("n_orders"), F.expr("sum(count * weight) AS weight"))
    )
    profiles = lookup_join(weighted_sums, totals, ["customer_id"]).selectExpr(
        "customer_id", "term", "n_orders", "weight / all_orders AS weight"
    )
    return Store(spark, output).publish(profiles)


def vendor_audiences(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each vendor's top k prospective customers by tag profile similarity.

    Prospects are customers who are offered the vendor but have not ordered from it.
    """
    corpus = read_vendor_tags(spark, data_dir)
    vendors = materialize(normalize_vectors(vectorize(corpus, on_commas)))
    history = distinct_keys(read_orders(spark, data_dir), *PAIR)
    profiles = normalize_vectors(
        sum_vectors(
            history.withColumnRenamed("vendor_id", "doc_id"), vendors, "customer_id"
        )
    )
    candidates = distinct_keys(read_offers(spark, data_dir), *PAIR).join(
        history, PAIR, "anti"
    )
    prospects = candidates.selectExpr("vendor_id AS query_id", "customer_id AS doc_id")
    ranked = top_k(
        score_pairs(prospects, vendors, profiles), ["query_id"], ranking_order(), k
    )
    return ranked.selectExpr(
        "query_id AS vendor_id", "rank", "doc_id AS customer_id", "similarity"
    )


def tags_for_untagged_vendors(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Suggest tags for untagged vendors based on the other vendors their customers order from.

    Tag weights are pre-aggregated per customer to avoid a self-join on each customer's vendors.
    """
    corpus = read_vendor_tags(spark, data_dir)
    tagged = corpus.selectExpr("doc_id AS vendor_id", "true AS is_tagged")
    history = distinct_keys(read_orders(spark, data_dir), *PAIR)
    history = materialize(lookup_join(history, tagged, ["vendor_id"], "left"))
    profiles = (
        lookup_join(history, _tag_weights(corpus), ["vendor_id"])
        .groupBy("customer_id", "term")
        .agg(F.sum("weight").alias("weight"))
    )
    scores = (
        fanout_join(history.filter("is_tagged IS NULL"), profiles, ["customer_id"])
        .groupBy("vendor_id", "term")
        .agg(F.sum("weight").alias("score"))
    )
    ranked = top_k(
        scores.filter("score > 0"), ["vendor_id"], ranking_order("score", "term"), k
    )
    return ranked.select("vendor_id", "rank", "term", "score")


def suggestion_hit_rate(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = EVALUATION_START,
    depths: Sequence[int] = (1, 5, 10),
) -> DataFrame:
    """Compute hit rate@k for each k in `depths`, using a temporal split at `cutoff`.

    Suggestions are based on orders before the cutoff. A customer counts as a hit if their top k
    include a vendor they first ordered from on or after it.
    """
    corpus = read_vendor_tags(spark, data_dir)
    first_orders = materialize(
        _filter_to_corpus_vendors(
            get_first_orders(read_orders(spark, data_dir)), corpus
        )
    )
    history = first_orders.filter(is_before(cutoff)).select(*PAIR)
    offers = distinct_keys(read_offers(spark, data_dir), *PAIR).join(
        first_orders, PAIR, "left"
    )
    candidates = materialize(offers.filter(~is_before(cutoff)))
    holdout = candidates.filter("first_order IS NOT NULL").select(*PAIR)
    customers = distinct_keys(holdout, "customer_id").join(
        distinct_keys(history, "customer_id"), "customer_id", "semi"
    )
    customers = materialize(customers)

    eval_offers = lookup_join(candidates.select(*PAIR), customers, ["customer_id"])
    ranked = suggest_offers(
        eval_offers, history, index_corpus(corpus, on_commas), max(depths)
    )
    best_ranks = (
        ranked.join(holdout, PAIR)
        .groupBy("customer_id")
        .agg(F.min("rank").alias("rank"))
    )
    hit_counts = customers.join(best_ranks, "customer_id", "left").selectExpr(
        "count(*) AS n_customers",
        f"map({', '.join(f'{k}, count_if(rank <= {k})' for k in depths)}) AS hits",
    )
    return hit_counts.selectExpr(
        "n_customers", "explode(hits) AS (k, n_hits)"
    ).selectExpr(
        "k", "n_customers", "n_hits", "try_divide(n_hits, n_customers) AS hit_rate"
    )


def with_closest_history_vendor(
    offers: DataFrame, history: DataFrame, postings: DataFrame
) -> DataFrame:
    """Add the most similar vendor in the customer's history (`because_of`) and its `similarity`.

    `offers` and `history` must contain distinct (customer_id, vendor_id) pairs. Offers with no
    similar vendor are dropped.
    """
    nearest = nearest_neighbors_within_groups(
        offers.selectExpr("customer_id", "vendor_id AS query_id"),
        history.selectExpr("customer_id", "vendor_id AS doc_id"),
        postings,
        by=["customer_id"],
        k=1,
    )
    return nearest.selectExpr(
        "customer_id", "query_id AS vendor_id", "doc_id AS because_of", "similarity"
    )


def suggest_offers(
    offers: DataFrame, history: DataFrame, postings: DataFrame, k: int
) -> DataFrame:
    """Return each customer's top k offers by maximum similarity to a vendor in their history."""
    scored = with_closest_history_vendor(offers, history, postings)
    ranked = top_k(scored, ["customer_id"], ranking_order(tie_break="vendor_id"), k)
    return ranked.select("customer_id", "rank", "vendor_id", "because_of", "similarity")


def get_first_orders(orders: DataFrame) -> DataFrame:
    """Return the earliest order timestamp per customer and vendor as `first_order`."""
    valid_orders = drop_null_rows(orders.select(*PAIR, "created_at"))
    return valid_orders.groupBy(*PAIR).agg(F.min("created_at").alias("first_order"))


def is_before(date: str, timestamp_col: str = "first_order") -> Column:
    """Check that `timestamp_col` is non-null and before the start of `date` (YYYY-MM-DD)."""
    return F.coalesce(
        F.col(timestamp_col) < F.lit(date).cast("timestamp_ntz"), F.lit(False)
    )


def _filter_to_corpus_vendors(rows: DataFrame, corpus: DataFrame) -> DataFrame:
    return lookup_join(rows, corpus.selectExpr("doc_id AS vendor_id"), ["vendor_id"])


def _tag_weights(corpus: DataFrame) -> DataFrame:
    weights = TfIdf.fit(corpus, on_commas).weights(corpus)
    return weights.selectExpr("doc_id AS vendor_id", "term", "weight")
