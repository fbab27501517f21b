"""Logistic regression model of the probability that a customer tries an offered vendor next.

To avoid leakage, the model must not see the period it predicts. It is trained on the preceding
period instead: features come from orders before that period, and labels from orders within it.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termkin.functions.term_bits import term_bloom_aggregates
from termkin.functions.text import on_commas
from termkin.operators.corpus import PAIR
from termkin.operators.joins import lookup_join
from termkin.operators.pairs import score_pairs
from termkin.operators.profiles import sum_vectors
from termkin.operators.tfidf import normalize_vectors, vectorize
from termkin.plans.customers import EVALUATION_START, get_first_orders, is_before
from termkin.plans.inputs import read_offers, read_orders, read_vendor_tags
from termkin.sources.scratch import materialize
from termkin.sources.store import Store

# SQL expressions over the columns joined in `build_offer_features`. Nulls are flagged or set to 0.
FEATURES = {
    "taste": "coalesce(similarity, 0)",
    "vendor_uptake": "ln((vendor_customers + 0.5) / (vendor_offers + 10))",
    "customer_uptake": "ln(customer_vendors / customer_offers)",
    "customer_choice": "ln(customer_offers)",
    "rating": "coalesce(rating, 0)",
    "is_unrated": "int(rating IS NULL)",
    "charge": "ln(1 + greatest(charge, 0))",
    "distance": "coalesce(least(distance, 1), 0)",
    "listings": "ln(n_listings)",
}


def order_propensity_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = EVALUATION_START,
    horizon_days: int = 92,
) -> DataFrame:
    """Train on orders before the cutoff, publish the model, and score the untried offers."""
    inputs = _load_inputs(spark, data_dir)
    train_cutoff = (
        date.fromisoformat(cutoff) - timedelta(days=horizon_days)
    ).isoformat()
    train_df = build_offer_features(*inputs, train_cutoff)
    coefficients = fit_propensity(
        train_df.withColumn("label", is_before(cutoff).cast("double"))
    )
    coefficients = Store(spark, output).publish(coefficients)

    scored = score_propensity(build_offer_features(*inputs, cutoff), coefficients)
    return scored.selectExpr(*PAIR, "first_order IS NOT NULL AS ordered_later", "score")


def order_propensity_scores(
    spark: SparkSession, data_dir: str, model_path: str, day: str
) -> DataFrame:
    """Use a published model to score the offers still untried as of `day` (YYYY-MM-DD)."""
    features = build_offer_features(*_load_inputs(spark, data_dir), day)
    return score_propensity(features, Store(spark, model_path).read()).select(
        *PAIR, "score"
    )


def build_offer_features(
    offers: DataFrame, first_orders: DataFrame, tag_vectors: DataFrame, day: str
) -> DataFrame:
    """Compute FEATURES for active customers' untried offers, as of the start of `day`."""
    history = first_orders.filter(is_before(day)).selectExpr(
        "customer_id", "vendor_id AS doc_id"
    )
    offer_counts = offers.groupBy("customer_id").agg(
        F.count("*").alias("customer_offers")
    )
    customer_stats = history.groupBy("customer_id").agg(
        F.count("*").alias("customer_vendors")
    )
    customer_stats = customer_stats.join(offer_counts, "customer_id")
    vendor_stats = offers.groupBy("vendor_id").agg(
        F.count("*").alias("vendor_offers"),
        F.count_if(is_before(day)).alias("vendor_customers"),
    )
    untried_offers = lookup_join(
        offers.filter(~is_before(day)), customer_stats, ["customer_id"]
    )
    profiles = materialize(
        normalize_vectors(sum_vectors(history, tag_vectors, "customer_id").drop("cf"))
    )
    bloom_filters = profiles.groupBy("doc_id").agg(
        *(agg.alias(name) for name, agg in term_bloom_aggregates().items())
    )
    pairs = offers.filter(~is_before(day)).select(*PAIR).toDF("doc_id", "query_id")
    similarities = score_pairs(
        lookup_join(pairs, bloom_filters, ["doc_id"]), tag_vectors, profiles
    ).selectExpr("doc_id AS customer_id", "query_id AS vendor_id", "similarity")
    return (
        lookup_join(untried_offers, vendor_stats, ["vendor_id"])
        .join(similarities, PAIR, "left")
        .selectExpr(
            *PAIR,
            "first_order",
            *(f"double({expr}) AS {name}" for name, expr in FEATURES.items()),
        )
    )


def fit_propensity(train_df: DataFrame) -> DataFrame:
    """Fit on rows with a `label`; return one row with the `intercept` and feature coefficients."""
    train_df = materialize(train_df.select("label", *FEATURES))
    n_rows, n_positive = train_df.selectExpr("count(*)", "count_if(label = 1)").first()
    if 0 < n_positive < n_rows:
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        vectors = assembler.transform(train_df)
        model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(vectors)
        values = [model.intercept, *model.coefficients]
    else:
        # Fitting needs both classes, so fall back to the smoothed base rate.
        values = [
            math.log((n_positive + 1) / (n_rows - n_positive + 1)),
            *[0] * len(FEATURES),
        ]
    names = ["intercept", *FEATURES]
    columns = (
        F.lit(float(value)).alias(name)
        for name, value in zip(names, values, strict=True)
    )
    return train_df.sparkSession.range(1, numPartitions=1).select(*columns)


def score_propensity(features: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Add a `score` column with the predicted probability (0 to 1) to the offer features."""
    model = coefficients.first()
    log_odds = sum(
        (F.col(name) * model[name] for name in FEATURES), F.lit(model.intercept)
    )
    return features.withColumn("score", 1 / (1 + F.exp(-log_odds)))


def _load_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the offers, first orders and tag vectors required by `build_offer_features`."""
    first_orders = materialize(get_first_orders(read_orders(spark, data_dir)))
    offers = materialize(
        _best_offer_terms(read_offers(spark, data_dir)).join(first_orders, PAIR, "left")
    )
    tag_vectors = materialize(
        normalize_vectors(vectorize(read_vendor_tags(spark, data_dir), on_commas))
    )
    return offers, first_orders, tag_vectors


def _best_offer_terms(offers: DataFrame) -> DataFrame:
    """Return the best rating, charge and distance per (customer, vendor).

    Aggregates over all customer locations and vendor branches.
    """
    distance = "hypot(latitude - vendor_latitude, longitude - vendor_longitude)"
    return (
        offers.filter("customer_id IS NOT NULL AND vendor_id IS NOT NULL")
        .groupBy(*PAIR)
        .agg(
            F.expr(
                "max(vendor_rating) FILTER (WHERE vendor_rating BETWEEN 0 AND 5) AS rating"
            ),
            F.expr(
                "min(delivery_charge) FILTER (WHERE abs(delivery_charge) < 1e9) AS charge"
            ),
            F.expr(f"min({distance}) AS distance"),
            F.count("*").alias("n_listings"),
        )
    )
