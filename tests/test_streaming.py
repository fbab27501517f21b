"""Test that streams resume after a failure without losing or double-counting rows."""

from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from termkin.operators.changes import idf_from_counts
from termkin.operators.nearest import NeighborIndex
from termkin.operators.postings import index_corpus
from termkin.sources import store as store_module
from termkin.sources.folders import create_marker
from termkin.sources.store import Store
from termkin.sources.tables import read_table
from termkin.streaming import books, books_sql, orders, orders_sql
from termkin.streaming.runner import StreamJob, catch_up
from tests.support import (
    assert_same_table,
    create_corpus_df,
    to_sorted_rows,
    run_sql,
    create_df,
)


def stream(job_module, sql_module, name: str, table: str):
    job = getattr(job_module, name)
    definition = getattr(sql_module, name.upper())
    return pytest.param(job, definition, table, id=name)


STREAMS = [
    stream(books, books_sql, "stream_catalog_idf", "catalog_lines"),
    stream(orders, orders_sql, "stream_daily_tag_demand", "delivery_orders"),
    stream(books, books_sql, "stream_catalog_upsert", "book_changes"),
    stream(books, books_sql, "stream_request_answers", "book_requests"),
    stream(books, books_sql, "stream_known_title_alerts", "book_changes"),
    stream(orders, orders_sql, "stream_ordered_vendor_corpus", "delivery_orders"),
    stream(orders, orders_sql, "stream_order_suggestions", "delivery_orders"),
    stream(orders, orders_sql, "stream_recent_vendors", "delivery_orders"),
]


class IncrementalInput:
    """A copy of the input tables with one table as a directory, written incrementally in two files."""

    def __init__(self, source: str, input_dir: Path, table: str):
        shutil.copytree(
            source, input_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
        )
        self.folder = str(input_dir)
        self._table = input_dir / f"{table}.parquet"
        self._table.mkdir()
        self._rows = pq.read_table(f"{source}/{table}.parquet")
        self.deliver(0)

    def deliver(self, part_index: int, filename: str | None = None) -> None:
        pq.write_table(
            self._rows[part_index::2],
            self._table / (filename or f"{part_index}.parquet"),
        )


def fail_in_second_batch(batch_is_written: bool):
    def create_marker_or_fail(session, path, text):
        is_second_batch = "/table/00000001-" in path
        if batch_is_written or not is_second_batch:
            create_marker(session, path, text)
        if is_second_batch:
            raise OSError("stopped")

    return patch.object(store_module, "create_marker", create_marker_or_fail)


@pytest.mark.parametrize(("job", "definition", "table"), STREAMS)
def test_stream_resumes_after_failure_and_processes_new_files(
    spark, odd_dir, tmp_path, job, definition, table
):
    inputs = IncrementalInput(odd_dir, tmp_path / "in", table)
    output_dir = str(tmp_path / "out")
    with fail_in_second_batch(batch_is_written=False):
        with pytest.raises(StreamingQueryException, match="stopped"):
            job(spark, inputs.folder, output_dir)
    inputs.deliver(1)
    assert_same_table(
        job(spark, inputs.folder, output_dir).toArrow(), run_sql(definition, odd_dir)
    )
    assert sorted(Store(spark, f"{output_dir}/table").versions()) == list(range(6))


@pytest.mark.parametrize(
    ("job", "definition", "table"),
    [
        *STREAMS[:2],
        *(case._replace(marks=[pytest.mark.exhaustive]) for case in STREAMS[2:]),
    ],
)
def test_batch_committed_before_failure_is_applied_exactly_once(
    spark, odd_dir, tmp_path, job, definition, table
):
    with fail_in_second_batch(batch_is_written=True):
        with pytest.raises(StreamingQueryException, match="stopped"):
            job(spark, odd_dir, str(tmp_path))
    assert_same_table(
        job(spark, odd_dir, str(tmp_path)).toArrow(), run_sql(definition, odd_dir)
    )
    assert sorted(Store(spark, f"{tmp_path}/table").versions()) == [0, 1, 2]


@pytest.mark.parametrize(
    ("first", "second", "n_opened"), [(20, 2, 1), (2, 20, 4), (2, 2, 2)]
)
def test_compaction_interval_can_change_between_runs_and_limits_directories_read(
    spark, odd_dir, tmp_path, first, second, n_opened
):
    inputs = IncrementalInput(odd_dir, tmp_path / "in", "catalog_lines")

    def run_stream(compact_every: int):
        return catch_up(
            read_table(spark, inputs.folder, "catalog_lines"),
            lambda lines_df: replace(
                books.term_tally_job(lines_df), compact_every=compact_every
            ),
            str(tmp_path / "out"),
        )

    assert to_sorted_rows(run_stream(first)) == to_sorted_rows(run_stream(second))
    inputs.deliver(1)
    counts_df = run_stream(second)
    expected = run_sql(books_sql.STREAM_CATALOG_IDF, odd_dir)
    assert_same_table(idf_from_counts(counts_df).toArrow(), expected)
    assert len({path.rsplit("/", 1)[0] for path in counts_df.inputFiles()}) == n_opened

    inputs.deliver(1, "0.parquet")
    with pytest.raises(ValueError, match="0.parquet has changed"):
        run_stream(second)


def test_same_name_and_size_files_in_two_partitions_are_ingested_after_table_move(
    spark, tmp_path
):
    def write_and_ingest(table_path: str, days: list[int]) -> list[tuple]:
        for day in days:
            partition_dir = tmp_path / table_path / f"day={day}"
            partition_dir.mkdir(parents=True)
            pq.write_table(pa.table({"n": [day]}), partition_dir / "part-0.parquet")
        df = spark.read.parquet(str(tmp_path / table_path)).select("n")
        return to_sorted_rows(
            catch_up(
                df,
                lambda stream_df: StreamJob(stream_df, lambda batch_df: batch_df),
                str(tmp_path / "out"),
            )
        )

    assert write_and_ingest("first place", [1]) == [(1,)]
    assert write_and_ingest("second/place", [1, 2]) == [(1,), (2,)]


def test_requests_are_deduplicated_across_restarts(spark, tmp_path):
    titles_df = create_corpus_df(
        spark, [("a", "red fox"), ("b", "red owl"), ("c", "hen")]
    )
    schema = "request_id long, isbn string"
    input_dir = str(tmp_path / "inbox")
    index = NeighborIndex.build(index_corpus(titles_df))
    for requests in ([(1, "a"), (2, "c")], [(1, "a"), (3, "b"), (4, None)]):
        create_df(spark, requests, schema).write.mode("append").parquet(input_dir)
        job = books.book_lookup_job(
            spark.readStream.schema(schema).parquet(input_dir), index
        )
        responses_df = job.run(str(tmp_path / "out"))
    assert to_sorted_rows(responses_df.drop("similarity")) == [
        (1, 1, "b"),
        (2, 0, None),
        (3, 1, "a"),
    ]
