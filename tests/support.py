"""Shared test helpers."""

from __future__ import annotations

import os
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termkin.sources.tables import SCHEMAS

# Disable automatic broadcast joins and lower the hot-key thresholds so that tiny inputs exercise
# the same code paths as large ones.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.termkin.smallInputBytes": "0",
    "spark.termkin.hotGroupRows": "6",
    "spark.termkin.hotJoinRows": "12",
    "spark.termkin.broadcastTerms": "5",
}


def data_dir(name: str) -> str:
    """Return the path of the named dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted values are null."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def run_sql(query: str, input_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the input tables in a directory."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'")
        for name, table in extra_tables.items():
            conn.register(name, table)
        return conn.sql(query).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats to nine digits."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left, right, rtol=1e-9, atol=1e-14, err_msg=field.name
            )
        elif not left.equals(right):
            mismatch_idx = next(i for i in range(len(left)) if left[i] != right[i])
            assert (
                actual.slice(mismatch_idx, 1).to_pylist()
                == expected.slice(mismatch_idx, 1).to_pylist()
            )


def to_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, rounding floats to six decimal places."""
    rows = (
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in df.collect()
    )
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it needs no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def create_corpus_df(spark: SparkSession, rows: Iterable[tuple[str, str]]) -> DataFrame:
    """Create a corpus DataFrame with string document IDs."""
    return create_df(spark, rows, "doc_id string, text string")
