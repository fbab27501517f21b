"""Multinomial naive Bayes classifier that predicts a vendor's category from its tags.

The model is two tables derived from counts, so neither tags nor vendors need to fit in one process.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termkin.functions.hashing import is_held_out
from termkin.functions.scores import to_millionths
from termkin.functions.text import on_commas
from termkin.operators.joins import join_totals, lookup_join
from termkin.plans.inputs import read_offers
from termkin.sources.scratch import materialize
from termkin.sources.store import Store

# Sentinel tag added to every vendor to carry the class prior. Real tags never contain a comma.
_EVERY_VENDOR = ","


def vendor_category_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit on the labeled training split, publish the model, and predict for all vendors."""
    vendors = materialize(
        read_offers(spark, data_dir)
        .select("vendor_id", "vendor_tag_name", "vendor_category")
        .distinct()
        .groupBy("vendor_id")
        .agg(
            F.min("vendor_tag_name").alias("text"),
            F.min("vendor_category").alias("category"),
        )
        .filter("vendor_id IS NOT NULL AND text IS NOT NULL")
        .withColumn("is_held_out", is_held_out("vendor_id"))
    )
    train_df = vendors.filter("NOT is_held_out AND category IS NOT NULL")
    model = Store(spark, output).publish_all(**fit_category_model(train_df))
    predictions = predict_categories(vendors, **model)
    return vendors.drop("text").join(predictions, "vendor_id", "left")


def fit_category_model(
    train_df: DataFrame, smoothing: float = 0.5
) -> dict[str, DataFrame]:
    """Fit the `categories` and `evidence` tables on (text, category) rows.

    A category's log-likelihood is its `log_prior`, plus `per_tag` for each of a vendor's tags,
    plus the `gain` of each tag that was seen with the category in training.
    """
    counts = materialize(
        train_df.select(
            "category",
            F.explode(F.array_append(_normalized_tags(), _EVERY_VENDOR)).alias("tag"),
        )
        .groupBy("category", "tag")
        .count()
    )
    is_tag = F.col("tag") != _EVERY_VENDOR
    category_totals = counts.groupBy("category").agg(
        F.sum(F.when(~is_tag, F.col("count"))).alias("n_vendors"),
        F.sum(F.when(is_tag, F.col("count")).otherwise(0)).alias("n_tags"),
    )
    vocabulary_size = counts.agg(F.count_distinct("tag").alias("n_distinct"))
    return {
        "categories": join_totals(category_totals, vocabulary_size).selectExpr(
            "category",
            "ln(n_vendors) AS log_prior",
            f"ln({smoothing}D / (n_tags + {smoothing}D * n_distinct)) AS per_tag",
        ),
        "evidence": counts.filter(is_tag).selectExpr(
            "tag", "category", f"ln(1 + count / {smoothing}D) AS gain"
        ),
    }


def predict_categories(
    vendors: DataFrame, categories: DataFrame, evidence: DataFrame
) -> DataFrame:
    """Return (vendor_id, predicted) for (vendor_id, text) rows; empty if `categories` is empty."""
    features = vendors.select(
        "vendor_id",
        F.size(_normalized_tags()).alias("n_tags"),
        F.explode(F.array_append(_normalized_tags(), _EVERY_VENDOR)).alias("tag"),
    )
    priors = categories.selectExpr(
        f"'{_EVERY_VENDOR}' AS tag", "category", "log_prior AS gain", "per_tag"
    )
    weights = priors.unionByName(evidence.withColumn("per_tag", F.lit(0.0)))
    return (
        lookup_join(features, weights, ["tag"])
        .groupBy("vendor_id", "category")
        .agg(F.expr("sum(gain + n_tags * per_tag) AS likelihood"))
        .groupBy("vendor_id")
        .agg(
            F.min(F.struct(-to_millionths("likelihood"), "category")).category.alias(
                "predicted"
            )
        )
    )


def _normalized_tags() -> Column:
    """Lowercase, trim and deduplicate tags, since such variants carry the same information."""
    return F.array_distinct(
        F.transform(on_commas(F.lower("text")), lambda tag: F.trim(tag))
    )
