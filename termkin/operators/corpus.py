"""Build a (doc_id, text) corpus from catalogs, offers and orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termkin.operators.joins import lookup_join, bloom_filter_rows
from termkin.operators.sizing import fits_broadcast
from termkin.sources.scratch import materialize

PAIR = ["customer_id", "vendor_id"]


def to_corpus(
    rows: DataFrame, doc_id: Column | str, text: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Select (by, doc_id, text) and drop rows with nulls. Duplicate rows and ids are kept."""
    doc_id, text = (F.col(c) if isinstance(c, str) else c for c in (doc_id, text))
    return drop_null_rows(rows.select(*by, doc_id.alias("doc_id"), text.alias("text")))


def drop_null_rows(rows: DataFrame) -> DataFrame:
    """Drop rows containing any null. Unlike `dropna`, the predicate is pushed down to the scan."""
    return rows.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in rows.columns))


def distinct_keys(rows: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct non-null combinations of the given columns."""
    return drop_null_rows(rows.select(*columns)).distinct()


def deduplicate_by_doc_id(corpus: DataFrame) -> DataFrame:
    """Keep the minimum text per doc_id, so that the result does not depend on row order."""
    # min() on strings needs a sort, so shrink its input with a hash-based distinct first.
    return corpus.distinct().groupBy("doc_id").agg(F.min("text").alias("text"))


def cast_ids_to_string(corpus: DataFrame) -> DataFrame:
    """Cast doc_id to string, so that ids sort lexicographically ('10' before '9')."""
    return corpus.withColumn("doc_id", F.col("doc_id").cast("string"))


def deduplicate_offers(offers: DataFrame) -> DataFrame:
    """Return one row per customer and vendor across locations, with minimum tags and `n_rows`."""
    return (
        offers.filter("customer_id IS NOT NULL AND vendor_id IS NOT NULL")
        .groupBy(*PAIR)
        .agg(
            F.min("vendor_tag_name").alias("vendor_tag_name"),
            F.count("*").alias("n_rows"),
        )
    )


def build_offered_vendor_corpus(offers: DataFrame) -> DataFrame:
    """Build the tag corpus for all vendors that have tags."""
    return deduplicate_by_doc_id(to_corpus(offers, "vendor_id", "vendor_tag_name"))


def build_ordered_vendor_corpus(offers: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the tag corpus, with string ids, from offers that have a matching order."""
    tagged = drop_null_rows(offers.select(*PAIR, "vendor_tag_name"))
    order_keys = distinct_keys(orders, *PAIR)
    if not fits_broadcast(order_keys):
        order_keys = materialize(order_keys)
    if (
        not fits_broadcast(order_keys)
        and order_keys.dtypes == tagged.select(*PAIR).dtypes
    ):
        # Most offers have no matching order, so prefilter them to avoid shuffling their tags.
        tagged = bloom_filter_rows(tagged, order_keys, PAIR)
    return cast_ids_to_string(
        build_offered_vendor_corpus(lookup_join(tagged, order_keys, PAIR))
    )
