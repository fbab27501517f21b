"""Tests for atomic, idempotent output writes and intermediate tables in the checkpoint directory."""

from __future__ import annotations

import shutil
from pathlib import Path
from unittest.mock import MagicMock, patch
from urllib.parse import urlparse

import pytest

from termkin.plans import ingest_sql, updates_sql
from termkin.plans.ingest import catalog_csv_ingest
from termkin.plans.updates import (
    catalog_upsert,
    close_pairs_refresh,
    idf_incremental_update,
)
from termkin.sources import store as store_module
from termkin.sources.scratch import (
    checkpoint_iteration,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from termkin.sources.store import Store
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_same_table, to_sorted_rows, run_sql, write_tables


def fail_before_commit_marker():
    return patch.object(store_module, "create_marker", side_effect=OSError("stopped"))


def test_readers_see_latest_committed_version(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep")
    store = Store(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.read()

    store.publish(spark.range(2))
    with fail_before_commit_marker(), pytest.raises(OSError):
        store.publish(spark.range(5))
    assert store.read().count() == 2

    store.publish(spark.range(3))
    assert store.read().count() == 3
    assert unrelated_file.read_text() == "keep"

    latest_version = (
        spark.read.text(f"{tmp_path}/*.complete").selectExpr("max(value)").first()[0]
    )
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/{latest_version}")) == [
        (0,),
        (1,),
        (2,),
    ]
    assert [
        spark.read.parquet(version_dir).count() for version_dir in store.superseded()
    ] == [2]


def test_checkpoint_iteration_keeps_only_latest_state_and_preserves_input(
    spark, tmp_path
):
    state_df = initial_df = Store(spark, str(tmp_path)).publish(spark.range(1))
    with scratch_scope(spark):
        for _ in range(3):
            state_df = checkpoint_iteration(
                state_df, lambda df: materialize(df).selectExpr("id + 1 AS id")
            )
        table_dir = Path(urlparse(state_df.inputFiles()[0]).path).parent
        assert list(table_dir.parent.iterdir()) == [table_dir]
        assert to_sorted_rows(initial_df.union(state_df)) == [(0,), (3,)]


def test_intermediate_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        path = Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)
        assert path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not path.exists()
    assert outer_df.count() == 1


def test_checkpoint_dir_is_required_on_cluster():
    session = MagicMock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_incremental_csv_ingest_is_idempotent(spark, tmp_path, odd_dir):
    output_path = str(tmp_path / "out")
    first_batch_dir = write_tables(
        tmp_path / "early",
        catalog_lines=generate_edge_case_tables()["catalog_lines"][:45],
    )
    catalog_csv_ingest(spark, first_batch_dir, output_path)
    with fail_before_commit_marker(), pytest.raises(OSError):
        catalog_csv_ingest(spark, odd_dir, output_path)
    catalog_csv_ingest(spark, odd_dir, output_path)
    loaded_df = catalog_csv_ingest(spark, odd_dir, output_path)
    assert_same_table(
        loaded_df.toArrow(), run_sql(ingest_sql.CATALOG_CSV_INGEST, odd_dir)
    )

    quarantine_df = (
        Store(spark, output_path).read_all("quarantine").select("line", "status")
    )
    assert ("007", "malformed") in to_sorted_rows(quarantine_df)


@pytest.fixture
def split_log(spark, tmp_path):
    """Write two input directories, each with all books and an out-of-order half of the change log."""
    tables = generate_edge_case_tables()
    return [
        write_tables(
            tmp_path / str(n),
            books=tables["books"],
            book_changes=tables["book_changes"][n::2],
        )
        for n in (0, 1)
    ]


def test_catalog_upsert_handles_partial_late_and_replayed_changes(
    spark, tmp_path, odd_dir, split_log
):
    output_path = str(tmp_path / "out")
    after_first_batch = to_sorted_rows(catalog_upsert(spark, split_log[0], output_path))
    with fail_before_commit_marker(), pytest.raises(OSError):
        catalog_upsert(spark, split_log[1], output_path)
    assert (
        to_sorted_rows(catalog_upsert(spark, split_log[0], output_path))
        == after_first_batch
    )

    catalog_df = catalog_upsert(spark, split_log[1], output_path)
    assert_same_table(
        catalog_df.toArrow(), run_sql(updates_sql.CATALOG_UPSERT, odd_dir)
    )


def test_incremental_idf_matches_full_refit_and_retry_returns_same_report(
    spark, tmp_path, odd_dir, split_log
):
    _, report_df, retry_df = (
        idf_incremental_update(spark, input_dir, str(tmp_path / "out"))
        for input_dir in (*split_log, odd_dir)
    )
    assert not report_df.filter("cf_before != cf_after").isEmpty()
    assert to_sorted_rows(retry_df) == to_sorted_rows(report_df)
    refit_sql = (
        f"SELECT * EXCLUDE (cf_before) FROM ({updates_sql.IDF_INCREMENTAL_UPDATE})"
    )
    expected = run_sql(f"{refit_sql} WHERE cf_after > 0", odd_dir)
    assert_same_table(
        retry_df.filter("cf_after > 0").drop("cf_before").toArrow(), expected
    )


def test_close_pairs_refresh_is_idempotent(spark, tmp_path, odd_dir):
    store = Store(spark, str(tmp_path))
    report = to_sorted_rows(close_pairs_refresh(spark, odd_dir, store.path))
    refreshed_pairs = to_sorted_rows(store.read("pairs"))
    assert (
        to_sorted_rows(close_pairs_refresh(spark, odd_dir, store.path)) == report != []
    )
    assert to_sorted_rows(store.read("pairs")) == refreshed_pairs


@pytest.mark.parametrize("job", [close_pairs_refresh, idf_incremental_update])
def test_report_is_unchanged_after_old_versions_expire(spark, tmp_path, odd_dir, job):
    report = to_sorted_rows(job(spark, odd_dir, str(tmp_path / "all")))
    ignore_expired = shutil.ignore_patterns("00000001-*")
    shutil.copytree(tmp_path / "all", tmp_path / "kept", ignore=ignore_expired)
    assert not Store(spark, str(tmp_path / "kept")).superseded()
    assert to_sorted_rows(job(spark, odd_dir, str(tmp_path / "kept"))) == report != []
