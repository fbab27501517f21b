"""Jobs that apply the change log to the catalog and its derived tables.

Each job bootstraps an empty output from the base catalog and then applies the log. Applying
changes is idempotent, so the log can be replayed in full. Reports are published in the same
version as the tables they describe, and a run with no new changes returns the stored report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termkin.operators.changes import (
    CATALOG_ENTRY_COLUMNS,
    get_changed_titles,
    apply_corpus_changes,
    count_tallies,
    idf_from_counts,
    last_changes,
    build_initial_catalog,
    sum_tallies,
)
from termkin.operators.joins import lookup_join
from termkin.operators.matching import close_pairs
from termkin.operators.postings import index_corpus
from termkin.plans.inputs import read_book_titles
from termkin.sources.scratch import materialize
from termkin.sources.store import Store
from termkin.sources.tables import read_table

_TITLE_CHANGE = ("isbn", "changed_at", "change_id", "is_deleted", "title")


def catalog_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored catalog, keeping one row per book."""
    store = Store(spark, output)
    if not store.versions():
        store.publish(build_initial_catalog(read_table(spark, data_dir, "books")))
    changes = read_table(spark, data_dir, "book_changes")
    catalog = store.publish(last_changes(store.read().unionByName(changes)))
    return catalog.filter("NOT is_deleted").select(
        "isbn", *CATALOG_ENTRY_COLUMNS, "change_id"
    )


def idf_incremental_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update term counts from changed titles, and report the old and new counts.

    The output contains `tallies` (term counts), `applied` (latest change per ISBN) and `report`.
    """
    store = Store(spark, output)
    catalog = read_book_titles(spark, data_dir)
    changes = read_table(spark, data_dir, "book_changes").select(*_TITLE_CHANGE)
    if not store.versions():
        store.publish_all(
            tallies=sum_tallies(count_tallies(catalog)), applied=changes.limit(0)
        )
    old_counts = store.read("tallies")
    applied = store.read("applied")

    latest = materialize(last_changes(applied.unionByName(changes)))
    unapplied = latest.join(applied, "change_id", "anti")
    if store.has("report") and unapplied.isEmpty():
        return store.read("report")
    superseded = applied.join(latest, "change_id", "anti")
    first_changed_ids = latest.join(applied, "isbn", "anti").selectExpr(
        "isbn AS doc_id"
    )
    old_titles = lookup_join(catalog, first_changed_ids, ["doc_id"]).unionByName(
        get_changed_titles(superseded)
    )
    new_titles = get_changed_titles(unapplied)
    counts = old_counts.unionByName(count_tallies(new_titles)).unionByName(
        count_tallies(old_titles, sign=-1)
    )
    new_counts = materialize(sum_tallies(counts).filter("cf > 0"))

    old_term_counts = old_counts.filter("term IS NOT NULL").withColumnRenamed(
        "cf", "cf_before"
    )
    report = old_term_counts.join(
        idf_from_counts(new_counts), "term", "full"
    ).selectExpr(
        "term",
        "coalesce(cf_before, 0) AS cf_before",
        "coalesce(cf, 0) AS cf_after",
        "idf AS idf_after",
    )
    return store.publish_all(tallies=new_counts, applied=latest, report=report)[
        "report"
    ]


def close_pairs_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Refresh the stored near-duplicate title pairs, and report those added and removed.

    A change in the number of books affects every IDF, so pairs of unchanged books can also cross
    the threshold. Pairs are therefore recomputed over the entire updated catalog.

    The output contains `pairs`, `report` and `basis` (the corpus checksum and the threshold).
    """
    store = Store(spark, output)
    catalog = read_book_titles(spark, data_dir)
    if not store.versions():
        store.publish_all(pairs=close_pairs(index_corpus(catalog), threshold))
    new_catalog = materialize(
        apply_corpus_changes(catalog, read_table(spark, data_dir, "book_changes"))
    )
    fingerprint = new_catalog.selectExpr(
        "sum(xxhash64(doc_id, text)::decimal(28, 0)) AS checksum",
        f"{threshold}D AS threshold",
    )
    if store.has("report") and store.read("basis").first() == fingerprint.first():
        return store.read("report")
    old_pairs = store.read("pairs").withColumnRenamed("similarity", "old_similarity")
    new_pairs = materialize(close_pairs(index_corpus(new_catalog), threshold))
    report = (
        old_pairs.join(new_pairs, ["id1", "id2"], "full")
        .filter("old_similarity IS NULL OR similarity IS NULL")
        .selectExpr(
            "id1",
            "id2",
            "if(similarity IS NULL, 'removed', 'added') AS status",
            "coalesce(similarity, old_similarity) AS similarity",
        )
    )
    return store.publish_all(pairs=new_pairs, report=report, basis=fingerprint)[
        "report"
    ]
