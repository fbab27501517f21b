"""Streaming jobs for catalog changes, catalog files and book lookups.

Late data must never be dropped, so no job sets a watermark. Jobs that deduplicate by ID keep
every seen ID in Spark's state store; use the RocksDB provider for long-running streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termkin.functions.scores import to_millionths
from termkin.operators.changes import (
    CATALOG_ENTRY_COLUMNS,
    get_changed_titles,
    count_tallies,
    idf_from_counts,
    last_changes,
    sum_tallies,
)
from termkin.operators.copies import deduplicate_vectors
from termkin.operators.corpus import drop_null_rows, distinct_keys, to_corpus
from termkin.operators.joins import lookup_join
from termkin.operators.matching import close_matches
from termkin.operators.nearest import NeighborIndex
from termkin.operators.postings import index_corpus, to_postings
from termkin.operators.records import skip_headers, split_titles
from termkin.operators.tfidf import TfIdf
from termkin.plans.inputs import read_book_titles
from termkin.sources.scratch import materialize, new_scratch_path
from termkin.sources.store import Store
from termkin.sources.tables import read_table
from termkin.streaming.runner import StreamJob, catch_up


def catalog_upsert_job(changes: DataFrame) -> StreamJob:
    """Build a job that keeps the latest change for each book, including deletes."""
    return StreamJob(changes, contribute=lambda batch: batch, merge=last_changes)


def term_tally_job(lines: DataFrame) -> StreamJob:
    """Build a job that maintains the term counts and row count of catalog lines.

    Each new line changes every IDF, so the table stores counts and readers derive the IDF with
    `idf_from_counts`.
    """
    titles = to_corpus(
        split_titles(skip_headers(lines)).filter("is_accepted"), "isbn", "title"
    )
    return StreamJob(titles, contribute=count_tallies, merge=sum_tallies)


def book_lookup_job(requests: DataFrame, index: NeighborIndex) -> StreamJob:
    """Build a job that returns the book's nearest neighbors for each distinct request.

    A request with no neighbors gets a single row with rank 0.
    """

    def lookup_neighbors(batch: DataFrame) -> DataFrame:
        # Deduplicate query IDs so that a frequently requested book is searched once per batch.
        neighbors = index.neighbors(distinct_keys(batch, "query_id").toDF("doc_id"))
        results = lookup_join(batch, neighbors, ["query_id"], "left")
        return results.selectExpr(
            "request_id", "coalesce(rank, 0) AS rank", "doc_id", "similarity"
        )

    lookups = drop_null_rows(requests.selectExpr("request_id", "isbn AS query_id"))
    return StreamJob(lookups.dropDuplicates(["request_id"]), lookup_neighbors)


def duplicate_title_alert_job(
    changes: DataFrame, catalog: DataFrame, threshold: float = 0.8
) -> StreamJob:
    """Build a job that emits one alert per change whose title nearly duplicates another book's.

    Identical catalog vectors are deduplicated for the search, but each book counts as a match.
    """
    model = TfIdf.fit(catalog)
    unique_postings, canonical_ids = deduplicate_vectors(
        materialize(to_postings(model.vectors(catalog)))
    )
    group_stats = materialize(
        canonical_ids.groupBy(F.col("original").alias("doc_id")).agg(
            F.count("*").alias("n_copies"),
            F.expr("min(nullif(doc_id, original)) AS runner_up"),
        )
    )
    isbn_groups = canonical_ids.selectExpr("doc_id AS isbn", "original AS own_group")

    def build_alerts(batch: DataFrame) -> DataFrame:
        query_postings = materialize(
            to_postings(model.vectors(get_changed_titles(batch, "change_id")))
        )
        changed_books = batch.selectExpr("change_id AS query_id", "isbn")
        changed_books = lookup_join(changed_books, isbn_groups, ["isbn"], "left")
        matches = lookup_join(
            close_matches(query_postings, unique_postings, threshold),
            group_stats,
            ["doc_id"],
        )
        candidates = matches.join(changed_books, "query_id").select(
            F.col("query_id").alias("change_id"),
            "isbn",
            F.expr("n_copies - int(doc_id <=> own_group) AS n_others"),
            F.struct(
                -to_millionths("similarity"),
                F.expr("if(doc_id = isbn, runner_up, doc_id)").alias("doc_id"),
                "similarity",
            ).alias("best"),
        )
        return (
            candidates.filter("n_others > 0")
            .groupBy("change_id", "isbn")
            .agg(F.sum("n_others").alias("n_matches"), F.min("best").alias("best"))
            .select("change_id", "isbn", "n_matches", "best.doc_id", "best.similarity")
        )

    title_upserts = changes.filter("NOT is_deleted AND title IS NOT NULL")
    return StreamJob(title_upserts.dropDuplicates(["change_id"]), build_alerts)


def stream_catalog_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the change log into a table with the latest record for each changed book."""
    records = catch_up(
        read_table(spark, data_dir, "book_changes"), catalog_upsert_job, output
    )
    return records.select("isbn", "change_id", "is_deleted", *CATALOG_ENTRY_COLUMNS)


def stream_catalog_idf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the catalog files into term counts, and return the IDF table derived from them."""
    lines = read_table(spark, data_dir, "catalog_lines")
    return idf_from_counts(catch_up(lines, term_tally_job, output))


def stream_request_answers(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 10
) -> DataFrame:
    """Publish the catalog's neighbor index, then stream the logged book lookups against it."""
    output = output or new_scratch_path(spark)
    index = NeighborIndex.build(index_corpus(read_book_titles(spark, data_dir)), k)
    with Store(spark, f"{output}/index").new_version() as version_dir:
        index = index.write(version_dir)
    requests = read_table(spark, data_dir, "book_requests").select("request_id", "isbn")
    return catch_up(requests, lambda stream: book_lookup_job(stream, index), output)


def stream_known_title_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Stream the change log and flag near-duplicates of titles cataloged under another ISBN."""
    catalog = read_book_titles(spark, data_dir)
    changes = read_table(spark, data_dir, "book_changes")
    return catch_up(
        changes.select("change_id", "isbn", "is_deleted", "title"),
        lambda stream: duplicate_title_alert_job(stream, catalog, threshold),
        output,
    )
