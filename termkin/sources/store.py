"""Versioned output directories with atomic commits.

Overwriting in place loses the previous result if a run fails partway. Instead, each run writes
a new numbered subdirectory and then creates a commit marker next to it:

    output/00000001-5f0c.../            data files of one version
    output/00000001-5f0c....complete    commit marker, created after all files are written

Readers use the latest committed version. Each marker contains its directory name, so any tool
can resolve it. For example, with plain Spark:

    name = spark.read.text(f"{output}/*.complete").selectExpr("max(value)").first()[0]
    spark.read.parquet(f"{output}/{name}")

Nothing is renamed, overwritten or deleted, so the layout also suits object stores. Each output
supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from termkin.sources.folders import create_marker, exists, list_names
from termkin.sources.scratch import new_scratch_path, write_table

_MARKER = re.compile(r"(?P<folder>(?P<number>\d+)-[0-9a-f]{32})\.complete")


class Store:
    """A versioned output directory. Defaults to a temporary path in shared scratch storage."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_scratch_path(spark)

    def versions(self) -> dict[int, str]:
        """Return the directory of each committed version, keyed by version number."""
        markers = filter(
            None, map(_MARKER.fullmatch, list_names(self.spark, self.path))
        )
        return {
            int(marker["number"]): f"{self.path}/{marker['folder']}"
            for marker in markers
        }

    def current(self) -> str:
        """Return the directory of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"no complete output in {self.path}")
        return versions[max(versions)]

    def superseded(self) -> list[str]:
        """Return the directories of older committed versions, for a retention job to expire."""
        return [version_dir for _, version_dir in sorted(self.versions().items())[:-1]]

    def has(self, table: str) -> bool:
        """Return whether the current version contains the named table."""
        return exists(self.spark, f"{self.current()}/{table}")

    def read(self, table: str = "") -> DataFrame:
        """Read the current version, or the named table within it."""
        return self.spark.read.parquet(f"{self.current()}/{table}")

    def read_all(self, table: str = "", since: int = 0) -> DataFrame:
        """Read all versions numbered `since` or higher. Intended for append-only outputs."""
        version_dirs = [
            path for version, path in self.versions().items() if version >= since
        ]
        if not version_dirs:
            raise FileNotFoundError(f"no complete output in {self.path}")
        return self.spark.read.parquet(*(f"{path}/{table}" for path in version_dirs))

    @contextmanager
    def new_version(self, version: int | None = None) -> Iterator[str]:
        """Yield a new version directory and commit it if the block exits without error."""
        if version is None:
            version = max(self.versions(), default=0) + 1
        dir_name = f"{version:08d}-{uuid.uuid4().hex}"
        yield f"{self.path}/{dir_name}"
        create_marker(self.spark, f"{self.path}/{dir_name}.complete", dir_name)

    def publish(self, rows: DataFrame) -> DataFrame:
        """Write the rows as a new version and read them back."""
        with self.new_version() as version_dir:
            return write_table(rows, version_dir)

    def publish_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write the named tables as a single new version and read them back."""
        with self.new_version() as version_dir:
            return {
                name: write_table(df, f"{version_dir}/{name}")
                for name, df in tables.items()
            }
