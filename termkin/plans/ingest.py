"""Ingest raw catalog and order lines into tables, quarantining invalid records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from termkin.operators.records import (
    LINE_KEY,
    infer_column_types,
    parse_catalog,
    parse_orders,
    skip_headers,
    split_titles,
)
from termkin.sources.scratch import materialize
from termkin.sources.store import Store
from termkin.sources.tables import read_table


def catalog_title_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the ISBN and title from each catalog line by splitting on commas.

    Publishes a `corpus` table and a `rejected` table of lines with too few fields to have a title.
    """
    lines = split_titles(skip_headers(read_table(spark, data_dir, "catalog_lines")))
    tables = Store(spark, output).publish_all(
        corpus=lines.filter("is_accepted").select(*LINE_KEY, "isbn", "title"),
        rejected=lines.filter("NOT is_accepted").select(*LINE_KEY, "line"),
    )
    return tables["corpus"]


def catalog_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest catalog lines as CSV, keeping quoted titles intact, and report each line's status."""
    lines = read_table(spark, data_dir, "catalog_lines")
    return ingest_new_lines(lines, parse_catalog, Store(spark, output)).drop(
        "image_url"
    )


def orders_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest order lines into typed columns and report each line's status."""
    lines = read_table(spark, data_dir, "order_csv_lines")
    return ingest_new_lines(lines, parse_orders, Store(spark, output))


def orders_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each order file's schema from all of its values to detect schema drift."""
    return infer_column_types(read_table(spark, data_dir, "order_csv_lines"))


def ingest_new_lines(
    lines: DataFrame, parse: Callable[[DataFrame], DataFrame], store: Store
) -> DataFrame:
    """Append lines not yet in the store and return all ingested lines with their status.

    Each load publishes one version with an `accepted` table and a `quarantine` table, which also
    retains the raw line. Loads are atomic and idempotent: neither a failed load nor reloading a
    file adds any rows.
    """
    if store.versions():
        lines = lines.join(read_ingested_lines(store), LINE_KEY, "anti")
    parsed = materialize(parse(lines))
    store.publish_all(
        accepted=parsed.filter("status = 'ok'").drop("line"),
        quarantine=parsed.filter("status != 'ok'"),
    )
    return read_ingested_lines(store)


def read_ingested_lines(store: Store) -> DataFrame:
    """Read the accepted and quarantined lines from all loads."""
    return store.read_all("accepted").unionByName(
        store.read_all("quarantine").drop("line")
    )
