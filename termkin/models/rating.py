"""Baseline rating predictor: the global mean plus a reader bias and a book bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termkin.functions.hashing import is_held_out
from termkin.operators.joins import join_totals, lookup_join
from termkin.plans.readers import load_reading_history
from termkin.sources.scratch import materialize
from termkin.sources.store import Store

LOWEST, HIGHEST = 1, 10


def reader_rating_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit on the training split, publish the model, and predict the held-out ratings."""
    rated_history = load_reading_history(spark, data_dir).filter("score IS NOT NULL")
    ratings = materialize(
        rated_history.selectExpr(
            "reader_id", "doc_id AS isbn", "score AS rating"
        ).withColumn("is_held_out", is_held_out("reader_id", "isbn"))
    )
    model = Store(spark, output).publish_all(
        **fit_rating_model(ratings.filter("NOT is_held_out"))
    )
    return predict_ratings(ratings.filter("is_held_out").drop("is_held_out"), **model)


def fit_rating_model(
    ratings: DataFrame, shrinkage: float = 1.5, passes: int = 2
) -> dict[str, DataFrame]:
    """Fit the `overall`, `readers` and `books` tables on (reader_id, isbn, rating) rows.

    Reader and book biases are fitted alternately, each by ridge regression on the other's
    residuals. `shrinkage` is the number of average pseudo-ratings added to each reader and book.
    """
    global_mean = ratings.agg(
        F.coalesce(F.avg("rating"), F.lit((LOWEST + HIGHEST) / 2)).alias("mean")
    )
    overall = materialize(global_mean)
    residuals = ratings.withColumn("residual", F.col("rating") - overall.first().mean)

    def fit_biases(
        df: DataFrame, key: str, bias_col: str, fixed_bias_col: str
    ) -> DataFrame:
        bias = F.expr(
            f"sum(residual - {fixed_bias_col}) / (count(*) + {shrinkage}D) AS {bias_col}"
        )
        return materialize(df.groupBy(key).agg(bias))

    with_book_bias = residuals.withColumn("book_effect", F.lit(0.0))
    for _ in range(passes):
        readers = fit_biases(
            with_book_bias, "reader_id", "reader_effect", "book_effect"
        )
        with_reader_bias = lookup_join(residuals, readers, ["reader_id"])
        books = fit_biases(with_reader_bias, "isbn", "book_effect", "reader_effect")
        with_book_bias = lookup_join(residuals, books, ["isbn"])
    return {"overall": overall, "readers": readers, "books": books}


def predict_ratings(
    pairs: DataFrame, overall: DataFrame, readers: DataFrame, books: DataFrame
) -> DataFrame:
    """Add a `predicted` column to (reader_id, isbn) rows; unseen readers and books get no bias."""
    with_biases = lookup_join(
        lookup_join(pairs, readers, ["reader_id"], "left"), books, ["isbn"], "left"
    )
    raw_prediction = "mean + coalesce(reader_effect, 0) + coalesce(book_effect, 0)"
    return join_totals(with_biases, overall).selectExpr(
        *pairs.columns,
        f"least(greatest({raw_prediction}, {LOWEST}), {HIGHEST}) AS predicted",
    )
