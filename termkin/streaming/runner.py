"""Write a stream to a table with exactly-once semantics.

Spark's checkpoint records which rows belong to each micro-batch and replays a batch on restart.
Each batch is written to a `Store` with its batch ID as the version, so writes are idempotent: a
replayed batch is skipped if already committed and otherwise rewritten to a new directory.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termkin.operators.joins import lookup_join
from termkin.operators.sizing import is_small, get_task_count
from termkin.session import session_settings
from termkin.sources.folders import create_marker, list_names
from termkin.sources.scratch import materialize, new_scratch_path, scratch_scope
from termkin.sources.store import Store

Transform = Callable[[DataFrame], DataFrame]

# Marker file for a version that holds a full table snapshot rather than one batch's rows.
_SNAPSHOT = "_SNAPSHOT"


@dataclass(frozen=True)
class StreamJob:
    """A streaming source with a per-batch transform (`contribute`) and an optional merge function.

    Without `merge` the table is append-only. With it the table is upserted: `merge` reduces rows
    to one state per key, and must give the same result whether applied at once or incrementally.
    Each batch writes only its own rows, which are merged on read. Every `compact_every` batches
    the table is compacted into a snapshot, so readers never open more than that many versions.
    """

    stream: DataFrame
    contribute: Transform
    merge: Transform | None = None
    compact_every: int = 20

    def start(self, output_path: str, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without an `interval` such as "1 minute", use availableNow."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._write_batch(
                batch_df, batch_id, Store(batch_df.sparkSession, f"{output_path}/table")
            )

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{output_path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def run(self, output_path: str) -> DataFrame:
        """Process all available input and return the output table."""
        self.start(output_path).awaitTermination()
        return self.read(output_path)

    def read(self, output_path: str) -> DataFrame:
        """Return the output table as of the last committed batch."""
        stored_df = self._stored_rows(
            Store(self.stream.sparkSession, f"{output_path}/table")
        )
        return self.merge(stored_df) if self.merge else stored_df

    def _write_batch(self, batch_df: DataFrame, batch_id: int, store: Store) -> None:
        with scratch_scope(batch_df.sparkSession):
            # Consuming the batch commits the streaming state, so materialize it even on a replay.
            batch_df = materialize(batch_df)
            if batch_id in store.versions():
                return
            output_df = self.contribute(batch_df)
            is_snapshot = (
                self.merge
                and batch_id - _latest_snapshot_version(store) >= self.compact_every
            )
            if is_snapshot:
                output_df = output_df.unionByName(self._stored_rows(store))
            with store.new_version(batch_id) as version_dir:
                (self.merge(output_df) if self.merge else output_df).write.parquet(
                    version_dir
                )
                if is_snapshot:
                    create_marker(store.spark, f"{version_dir}/{_SNAPSHOT}")

    def _stored_rows(self, store: Store) -> DataFrame:
        return store.read_all(
            since=_latest_snapshot_version(store) if self.merge else 0
        )


def catch_up(
    rows: DataFrame,
    job_factory: Callable[[DataFrame], StreamJob],
    output_path: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Run a streaming job over a table's unprocessed files and return the job's output table.

    `rows` is a projection of a Parquet table that only grows by adding files at new paths. New rows
    are staged in an inbox under `output_path`, in arbitrary order, and streamed in several batches.
    Calling again with the same output path resumes where the previous call stopped.
    """
    spark = rows.sparkSession
    output_path = output_path or new_scratch_path(spark)
    inbox = Store(spark, f"{output_path}/inbox")
    files_per_batch = 1 if is_small(rows) else get_task_count(rows)
    _publish_new_files(rows, inbox, n_batches * files_per_batch)
    version_names = ",".join(
        version_dir.rsplit("/", 1)[1] for version_dir in inbox.versions().values()
    )
    reader = spark.readStream.schema(rows.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    job = job_factory(reader.parquet(f"{inbox.path}/{{{version_names}}}/rows"))
    # AQE cannot coalesce state store partitions, so set the partition count explicitly.
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": str(get_task_count(rows))}
    ):
        query = job.start(output_path)
    query.awaitTermination()
    return job.read(output_path)


def _publish_new_files(rows: DataFrame, inbox: Store, n_partitions: int) -> None:
    """Publish rows from source files that are not yet in the inbox, and record those files."""
    metadata_cols = {
        "source_file": _relative_file_path(rows),
        "source_bytes": F.col("_metadata.file_size"),
    }
    rows = rows.withColumns(metadata_cols)
    files_df = rows.select("source_file", "source_bytes").distinct()
    if inbox.versions():
        seen_files_df = inbox.read_all("files")
        files_df = materialize(files_df.subtract(seen_files_df))
        modified_file = files_df.join(seen_files_df, "source_file", "semi").first()
        if modified_file:
            raise ValueError(
                f"{modified_file.source_file} has changed since it was streamed"
            )
        if files_df.isEmpty():
            return
        rows = lookup_join(rows, files_df, files_df.columns)
    inbox.publish_all(
        rows=rows.drop(*files_df.columns).repartition(n_partitions), files=files_df
    )


def _relative_file_path(rows: DataFrame) -> Column:
    """Return each row's file path relative to the table root, so that the table can be moved."""
    scan = rows._jdf.queryExecution().analyzed().collectLeaves().head()
    depth = scan.relation().location().rootPaths().head().depth()
    root_pattern = rf"^[^:]+:(//[^/]*)?(/[^/]+){{{depth}}}/?"
    relative_path = F.nullif(
        F.regexp_replace("_metadata.file_path", root_pattern, ""), F.lit("")
    )
    return F.coalesce(relative_path, "_metadata.file_name")


def _latest_snapshot_version(store: Store) -> int:
    """Return the version of the latest full snapshot, or 0 if there is none."""
    for version, version_dir in sorted(store.versions().items(), reverse=True):
        if _SNAPSHOT in list_names(store.spark, version_dir):
            return version
    return 0
