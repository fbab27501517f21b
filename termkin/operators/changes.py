"""Apply a catalog change log that may contain late-arriving and duplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termkin.operators.corpus import to_corpus
from termkin.operators.joins import join_totals, lookup_join
from termkin.operators.tfidf import inverse_document_frequency, tokens
from termkin.operators.windows import top_k

CATALOG_ENTRY_COLUMNS = ("title", "author", "publication_year", "publisher")


def last_changes(changes: DataFrame) -> DataFrame:
    """Return the latest record per isbn by changed_at, then change_id; nulls count as oldest.

    Deletes are kept as tombstones so that a late-arriving older change cannot restore a book.
    Applying this incrementally to its own output plus new rows is equivalent to a full recompute.
    """
    newest_first = [F.desc_nulls_last("changed_at"), F.desc_nulls_last("change_id")]
    return top_k(changes, ["isbn"], newest_first, 1).drop("rank")


def build_initial_catalog(books: DataFrame) -> DataFrame:
    """Return one row per isbn in the change log schema, ordered before any real change."""
    entries = books.filter("isbn IS NOT NULL").select("isbn", *CATALOG_ENTRY_COLUMNS)
    deduped = top_k(
        entries, ["isbn"], [F.asc_nulls_last(name) for name in CATALOG_ENTRY_COLUMNS], 1
    )
    return deduped.selectExpr(
        "bigint(NULL) AS change_id",
        "isbn",
        "false AS is_deleted",
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        *CATALOG_ENTRY_COLUMNS,
    )


def get_changed_titles(changes: DataFrame, doc_id: str = "isbn") -> DataFrame:
    """Return a corpus of the inserted and updated titles."""
    return to_corpus(changes.filter("NOT is_deleted"), doc_id, "title")


def apply_corpus_changes(corpus: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes, replacing all rows of each changed isbn with its latest change."""
    latest = last_changes(
        changes.select("isbn", "changed_at", "change_id", "is_deleted", "title")
    )
    changed_ids = latest.selectExpr("isbn AS doc_id", "true AS is_changed")
    unchanged = lookup_join(corpus, changed_ids, ["doc_id"], "left").filter(
        "is_changed IS NULL"
    )
    return unchanged.drop("is_changed").unionByName(get_changed_titles(latest))


def count_tallies(corpus: DataFrame, sign: int = 1) -> DataFrame:
    """Return (term, cf) count deltas for adding these rows, or removing them if `sign` is -1.

    The null term tracks the row count. Use `sum_tallies` to combine deltas from several corpora.
    """
    terms = (
        tokens(corpus)
        .select("term")
        .unionByName(corpus.selectExpr("string(NULL) AS term"))
    )
    return terms.withColumn("cf", F.lit(sign).cast("long"))


def sum_tallies(tallies: DataFrame) -> DataFrame:
    """Sum count deltas per term. The null term holds the row count."""
    return tallies.groupBy("term").agg(F.sum("cf").alias("cf"))


def idf_from_counts(tallies: DataFrame) -> DataFrame:
    """Compute the (term, cf, idf) table from aggregated term counts."""
    doc_count = tallies.filter("term IS NULL").agg(F.sum("cf").alias("n_docs"))
    terms = join_totals(tallies.filter("term IS NOT NULL AND cf > 0"), doc_count)
    return terms.select("term", "cf", inverse_document_frequency().alias("idf"))
