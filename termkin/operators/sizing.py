"""Size checks for choosing between a simple plan and one that handles data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termkin.sources.scratch import materialize

# Session settings and their defaults.
DEFAULT_THRESHOLDS = {
    # Inputs up to this size skip hot key detection.
    "spark.termkin.smallInputBytes": 64 * 2**20,
    # Groups with more rows than this are split across tasks.
    "spark.termkin.hotGroupRows": 100_000,
    # Join keys with more output rows than this, or than one task's share, are split across tasks.
    "spark.termkin.hotJoinRows": 250_000,
    # Maximum number of most frequent terms to broadcast when the full vocabulary is too large.
    "spark.termkin.broadcastTerms": 250_000,
    # A search broadcasts the widest vectors of each side, up to this many weights in total.
    "spark.termkin.broadcastWeights": 2**22,
}

# Maximum number of hot keys, which bounds the size of the broadcast key list. The heaviest keys
# are chosen, so no other key accounts for more than 1 / MAX_HOT_KEYS of the work.
MAX_HOT_KEYS = 50_000

_MIN_BYTES_PER_TASK = 2**16
_SAMPLES_PER_HOT_GROUP = 2_000


def get_setting(rows: DataFrame, name: str) -> int:
    """Return `spark.termkin.<name>` from the DataFrame's session config, or its default."""
    key = f"spark.termkin.{name}"
    return int(rows.sparkSession.conf.get(key, str(DEFAULT_THRESHOLDS[key])))


def source_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the plan's sources, counting repeated scans of a table once."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        {sources.apply(i).computeStats().sizeInBytes() for i in range(sources.size())}
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the source data is small enough that skew cannot overload a task."""
    return source_bytes(rows) <= get_setting(rows, "smallInputBytes")


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within `spark.sql.autoBroadcastJoinThreshold`; false if unknown."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def is_parquet_scan(rows: DataFrame) -> bool:
    """Return whether the plan reads directly from Parquet, with no join or aggregation."""
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "Generate"):
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def ensure_parquet_scan(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame if needed, so that it is cheap to re-read and has a known size."""
    return rows if is_parquet_scan(rows) else materialize(rows)


def counting_stride(rows: DataFrame) -> int:
    """Return N such that sampling one row in N is enough to detect hot groups."""
    return max(1, get_setting(rows, "hotGroupRows") // _SAMPLES_PER_HOT_GROUP)


def estimate_rows_per_key(
    rows: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Estimate row counts of frequent keys by sampling. Used for partitioning, never filtering."""
    stride = counting_stride(rows)
    sampled_keys = rows.select(*keys).sample(1 / stride, seed=0)
    return sampled_keys.groupBy(*keys).agg((F.count("*") * stride).alias(count_col))


def get_task_count(rows: DataFrame) -> int:
    """Return the task count for a stage whose cost Spark cannot infer from its input size."""
    spark = rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    if is_small(rows):
        return n_cores
    return max(2 * n_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(rows: DataFrame, *keys: str, least_tasks: int = 1) -> DataFrame:
    """Repartition by the keys with an explicit partition count, which AQE will not coalesce."""
    input_bytes = source_bytes(rows)
    if input_bytes > get_setting(rows, "smallInputBytes"):
        n_tasks = get_task_count(rows)
    else:
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_tasks = min(n_cores, 1 + input_bytes // _MIN_BYTES_PER_TASK)
    return rows.repartition(max(n_tasks, least_tasks), *keys)
