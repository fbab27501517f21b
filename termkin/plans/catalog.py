"""Jobs that profile, sample and shard the title corpus and publish its TF-IDF weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termkin.functions.text import on_spaces
from termkin.operators.joins import join_totals
from termkin.operators.sampling import assign_shards, sample_to_sizes
from termkin.operators.tfidf import (
    TfIdf,
    collection_frequencies,
    build_idf_table,
    term_frequencies,
)
from termkin.plans.inputs import read_book_titles, read_search_texts
from termkin.sources.scratch import write_table
from termkin.sources.store import Store
from termkin.sources.tables import read_table

_AS_BOOKS = {"doc_id": "isbn", "text": "title"}


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of summary statistics for profiling the title corpus before a run."""
    books = read_table(spark, data_dir, "books").selectExpr(
        "if(title IS NULL, NULL, isbn) AS isbn"
    )
    row_stats = (
        books.groupBy("isbn")
        .count()
        .selectExpr(
            "coalesce(sum(count) FILTER (WHERE isbn IS NOT NULL), 0) AS n_rows",
            "coalesce(sum(count) FILTER (WHERE isbn IS NULL), 0) AS n_dropped",
            "count(isbn) AS n_books",
            "min(isbn) AS example_id",
        )
    )
    term_stats = collection_frequencies(read_book_titles(spark, data_dir)).selectExpr(
        "coalesce(sum(cf), 0) AS n_tokens", "count(*) AS n_terms"
    )
    return join_totals(row_stats, term_stats).select(
        "n_rows", "n_dropped", "n_books", "n_tokens", "n_terms", "example_id"
    )


def sample_to_size(
    spark: SparkSession, data_dir: str, size: int = 3000, seed: int = 42
) -> DataFrame:
    """Draw a deterministic catalog sample, with replacement, of the given expected size."""
    sample = sample_to_sizes(read_book_titles(spark, data_dir), [size], seed)
    return sample.drop("target_size").withColumnsRenamed(_AS_BOOKS)


def corpus_shards(
    spark: SparkSession, data_dir: str, output: str | None = None, n_shards: int = 8
) -> DataFrame:
    """Write the title corpus, unchanged, to evenly sized `shard=<n>` partitions."""
    shards = assign_shards(
        read_book_titles(spark, data_dir).withColumnsRenamed(_AS_BOOKS), n_shards
    )
    with Store(spark, output).new_version() as version_dir:
        shards.write.partitionBy("shard").parquet(version_dir)
    return spark.read.schema(shards.schema).parquet(version_dir)


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per title token, with its position and the title's token count."""
    titles = read_book_titles(spark, data_dir).withColumn(
        "terms", on_spaces(F.col("text"))
    )
    tokenized = titles.selectExpr("doc_id AS isbn", "terms", "size(terms) AS n_tokens")
    return tokenized.selectExpr("isbn", "posexplode(terms) AS (pos, term)", "n_tokens")


def title_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and relative frequency of each term in each book's title."""
    return term_frequencies(read_book_titles(spark, data_dir)).withColumnsRenamed(
        _AS_BOOKS
    )


def title_tfidf_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return TF-IDF weights per title and term, publishing `idf` and `weights` in one version."""
    corpus = read_book_titles(spark, data_dir)
    with Store(spark, output).new_version() as version_dir:
        model = TfIdf(write_table(build_idf_table(corpus), f"{version_dir}/idf"))
        weights = model.weights(corpus).drop("cf").withColumnsRenamed(_AS_BOOKS)
        return write_table(weights, f"{version_dir}/weights")


def search_weights_from_stored_idf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the catalog's IDF table and use it to weight search queries.

    Out-of-vocabulary terms get a weight of 0.
    """
    model = TfIdf(
        Store(spark, output).publish(build_idf_table(read_book_titles(spark, data_dir)))
    )
    weights = model.weights(read_search_texts(spark, data_dir))
    return weights.selectExpr(
        "doc_id AS request_id", "term", "cf > 0 AS is_known", "idf", "weight"
    )
