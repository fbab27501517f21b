"""Input table loading and DataFrame helpers shared by several operators."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termkin.operators.sizing import is_parquet_scan, is_small, spread
from termkin.operators.windows import top_k
from termkin.sources.scratch import materialize

# Counts are binned in log2 steps of 1/4, and each step is split by key hash into this many sub-bins.
_SUB_BINS_PER_STEP = 64


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id_bucket(n_buckets: int) -> Column:
    """Bucket rows by the CRC-32 of `doc_id` as a string, so any tool can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_buckets


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(
    rows: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Evaluate a struct once, and add or replace a column for each of the named fields."""
    struct_col = unique_column_name(rows, "fields")
    fields = {name: F.col(struct_col)[name] for name in field_names}
    return rows.withColumn(struct_col, struct).withColumns(fields).drop(struct_col)


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop null keys and deduplicate by `key`, keeping the row with the greatest `content` value."""
    rows = rows.filter(F.col(key).isNotNull())
    if rows.groupBy(key).count().filter("count > 1").count() == 0:
        return rows
    rank_col = unique_column_name(rows, "rank")
    order_by = [F.desc(content), F.to_json(F.struct("*"))]
    return materialize(top_k(rows, [key], order_by, 1, rank_col).drop(rank_col))


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small single-file scan that would run on one core; return others unchanged."""
    is_small_single_file = (
        is_parquet_scan(rows) and is_small(rows) and len(rows.inputFiles()) == 1
    )
    return spread(rows) if is_small_single_file else rows


def estimate_num_partitions(docs: DataFrame, bytes_per_partition: int) -> int:
    """Estimate the partition count from the total text size, with at least one per core."""
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    return max(n_cores, math.ceil(total_bytes / bytes_per_partition))


def most_frequent_within_budget(
    counts: DataFrame, key: str, size: Column, budget: int
) -> DataFrame:
    """Return the rows with the highest `count` whose total `size` fits within `budget`.

    The cutoff comes from a histogram of a few thousand bins, which avoids a global sort.
    """
    bin_expr = F.floor(4 * F.log2("count")) * _SUB_BINS_PER_STEP + F.pmod(
        F.xxhash64(key), _SUB_BINS_PER_STEP
    )
    for bin_id, bin_size in sorted(
        counts.groupBy(bin_expr).agg(F.sum(size)).collect(), reverse=True
    ):
        budget -= bin_size
        if budget < 0:
            return counts.filter(bin_expr > bin_id)
    return counts
