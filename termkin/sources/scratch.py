"""Materialization of intermediate tables in the cluster's shared scratch directory.

Results that are reused or have a long lineage are written under `spark.checkpoint.dir`. They
then survive executor loss, and Spark plans downstream steps from their actual size. Each
application uses its own subdirectory, which is deleted on exit.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from termkin.session import session_settings
from termkin.sources.folders import locate

# Shuffle files are not needed once a table is written, so Spark can delete them immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_application_folders: dict[tuple[str, str], str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)
_materialized: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, which falls back to the system temp directory.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path, valid until the current scope or the application ends."""
    return (
        f"{_scoped_folder.get() or _get_application_folder(spark)}/{uuid.uuid4().hex}"
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows as Parquet and read them back. The path must not already exist."""
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to scratch storage and return them with their lineage truncated."""
    path = new_scratch_path(rows.sparkSession)
    table = write_table(rows, path)
    _materialized[table] = path
    return table


def release(table: DataFrame) -> None:
    """Delete a materialized table, which must not be read again. No-op for other DataFrames."""
    if table in _materialized:
        _delete_path(table.sparkSession, _materialized.pop(table))


def materialize_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize a job's result and delete the intermediate tables it created."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        table = write_table(job(), path)
    _materialized[table] = path
    return table


def checkpoint_iteration(
    state: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize the next iteration state and release the previous one to bound storage use."""
    next_state = materialize_result(state.sparkSession, lambda: step(state))
    release(state)
    return next_state


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized inside the block on exit, as long-running streams require."""
    scope_dir = new_scratch_path(spark)
    token = _scoped_folder.set(scope_dir)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        _delete_path(spark, scope_dir)


def _delete_path(spark: SparkSession, scratch_path: str) -> None:
    file_system, hadoop_path = locate(spark, scratch_path)
    file_system.delete(hadoop_path, True)


def _get_application_folder(spark: SparkSession) -> str:
    parent_dir = get_shared_folder(spark).rstrip("/")
    key = (spark.sparkContext.applicationId, parent_dir)
    if key not in _application_folders:
        app_dir = f"{parent_dir}/termkin-{uuid.uuid4().hex}"
        file_system, hadoop_path = locate(spark, app_dir)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        _application_folders[key] = app_dir
    return _application_folders[key]
