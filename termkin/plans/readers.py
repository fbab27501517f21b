"""Book recommendations and rating estimates based on the titles each reader has rated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termkin.operators.corpus import distinct_keys
from termkin.operators.joins import lookup_join
from termkin.operators.nearest import nearest_neighbors_excluding
from termkin.operators.postings import index_corpus
from termkin.operators.profiles import profile_postings
from termkin.operators.ratings import estimate_weighted_scores
from termkin.operators.tfidf import vectorize
from termkin.plans.inputs import read_book_titles
from termkin.sources.scratch import materialize
from termkin.sources.store import Store
from termkin.sources.tables import read_table


def load_reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ratings to one row per reader and book (doc_id).

    `score` is the highest valid rating, or null if there is none. `is_unscored` flags books that
    were reported as read (rating 0) but have no valid rating.
    """
    return (
        read_table(spark, data_dir, "book_ratings")
        .filter("reader_id IS NOT NULL AND isbn IS NOT NULL")
        .groupBy("reader_id", F.col("isbn").alias("doc_id"))
        .agg(
            F.expr("max(rating) FILTER (WHERE rating BETWEEN 1 AND 10) AS score"),
            F.expr("any(rating <=> 0) AS is_unscored"),
        )
        .withColumn("is_unscored", F.expr("is_unscored AND score IS NULL"))
    )


def reader_book_suggestions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 10,
    liked_from: int = 8,
) -> DataFrame:
    """Publish the k unread books most similar to each reader's profile.

    A profile is the sum of the title vectors of the books the reader rated `liked_from` or higher.
    """
    history = materialize(load_reading_history(spark, data_dir))
    liked_books = history.filter(F.col("score") >= liked_from)
    title_index = index_corpus(read_book_titles(spark, data_dir))
    profiles, book_postings = profile_postings(liked_books, title_index, "reader_id")
    already_read = history.selectExpr("reader_id AS query_id", "doc_id")
    recommendations = nearest_neighbors_excluding(
        profiles, book_postings, already_read, k
    )
    return Store(spark, output).publish(
        recommendations.withColumnRenamed("query_id", "reader_id")
    )


def rating_estimates_from_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ratings for read but unrated books from the reader's ratings of similar titles."""
    corpus = read_book_titles(spark, data_dir)
    history = materialize(load_reading_history(spark, data_dir))
    unrated_books = history.filter("is_unscored").select("reader_id", "doc_id")
    estimates = estimate_weighted_scores(
        wanted=materialize(
            lookup_join(unrated_books, distinct_keys(corpus, "doc_id"), ["doc_id"])
        ),
        scores=history.filter("score IS NOT NULL").drop("is_unscored"),
        vectors=vectorize(corpus),
    )
    return estimates.selectExpr(
        "reader_id", "doc_id AS isbn", "n_neighbors", "estimate"
    )
