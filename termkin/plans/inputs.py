"""Readers for the input tables and corpora shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termkin.operators.corpus import (
    build_offered_vendor_corpus,
    build_ordered_vendor_corpus,
    to_corpus,
)
from termkin.operators.sizing import is_small, spread
from termkin.sources.scratch import materialize
from termkin.sources.tables import read_table


def read_book_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog's titles as a corpus keyed by ISBN."""
    return to_corpus(read_table(spark, data_dir, "books"), "isbn", "title")


def read_search_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read search queries as a corpus keyed by request_id, dropping duplicate log entries."""
    requests = read_table(spark, data_dir, "book_requests")
    return to_corpus(requests, "request_id", "search_text").distinct()


def read_long_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the long documents as a corpus.

    Only a small table is repartitioned, since its few files would otherwise limit parallelism.
    """
    corpus = to_corpus(read_table(spark, data_dir, "documents"), "doc_id", "text")
    return spread(corpus, "doc_id") if is_small(corpus) else corpus


def read_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the vendors offered to each customer and location, renaming `id` to `vendor_id`."""
    return read_table(spark, data_dir, "candidates").withColumnRenamed(
        "id", "vendor_id"
    )


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery orders, one row per message received."""
    return read_table(spark, data_dir, "delivery_orders")


def read_vendor_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized tag corpus of all offered vendors, keyed by numeric id."""
    return materialize(build_offered_vendor_corpus(read_offers(spark, data_dir)))


def read_ordered_vendor_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag corpus of vendors a customer was offered and ordered from, keyed by string id."""
    return materialize(
        build_ordered_vendor_corpus(
            read_offers(spark, data_dir), read_orders(spark, data_dir)
        )
    )
