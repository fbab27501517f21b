"""Skew-aware window functions that avoid processing a hot key in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termkin.operators.joins import lookup_join
from termkin.operators.sizing import (
    MAX_HOT_KEYS,
    ensure_parquet_scan,
    is_small,
    estimate_rows_per_key,
    get_setting,
    spread,
    get_task_count,
)
from termkin.sources.scratch import materialize

# SQL templates that merge two partial aggregates. Zero is the identity for all of them, provided
# that `max` is only applied to non-negative values.
_MERGE_TEMPLATES = {"sum": "{} + {}", "max": "greatest({}, {})", "bit_xor": "{} ^ {}"}


class RunningAggregate(NamedTuple):
    """An aggregate of a SQL expression over the preceding rows or the entire group."""

    aggregate: Literal["sum", "max", "bit_xor"]
    value: str
    span: Literal["before", "all"] = "before"


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Return the top k rows per group, or overall if `keys` is empty, ranked from 1.

    Spark applies the limit in every task before the shuffle, for k up to
    `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    if not keys:
        rows = rows.orderBy(*order).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ranked = rows.withColumn(name, row_number).filter(f"{name} <= {k}")
    return ranked.withColumn(name, F.col(name).cast("long"))


def with_rank(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "rank"
) -> DataFrame:
    """Add a 1-based row number per group, sorted ascending by the SQL expressions in `order`."""
    numbered = with_running_aggregates(
        rows, keys, order, {name: RunningAggregate("sum", "1")}
    )
    return numbered.withColumn(name, F.col(name) + 1)


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row."""
    regular_rows, hot_rows = split_hot_groups(rows, keys)
    window = Window.partitionBy(*keys)
    result = spread(regular_rows, *keys).withColumns(
        {name: aggregate.over(window) for name, aggregate in aggregates.items()}
    )
    if hot_rows is None:
        return result
    totals = hot_rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return result.unionByName(lookup_join(hot_rows, totals, keys))


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates within each group, or over all rows if `keys` is empty.

    `order` contains SQL expressions that are sorted ascending and must not produce ties. An
    aggregate over an empty window frame is 0.
    """
    if not keys:
        return running_aggregates_by_range(rows, keys, order, columns)
    regular_rows, hot_rows = split_hot_groups(rows, keys)
    result = running_aggregates_by_window(
        spread(regular_rows, *keys), keys, order, columns
    )
    if hot_rows is None:
        return result
    return result.unionByName(
        running_aggregates_by_range(hot_rows, keys, order, columns)
    )


def split_hot_groups(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the regular rows and the hot-key rows (None if none). Keys must be non-null."""
    if is_small(rows):
        return rows, None
    threshold = get_setting(rows, "hotGroupRows")
    rows = ensure_parquet_scan(rows)
    key_counts = estimate_rows_per_key(rows, keys, "count").filter(
        F.col("count") > threshold
    )
    hot_keys = materialize(
        key_counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).drop("count")
    )
    if hot_keys.isEmpty():
        return rows, None
    regular, hot = (
        rows.join(F.broadcast(hot_keys), list(keys), how) for how in ("anti", "semi")
    )
    return regular.select(rows.columns), hot.select(rows.columns)


def window_clause(keys: Sequence[str], order: Sequence[str], span: str) -> str:
    """Build a SQL `OVER (...)` clause whose frame is the preceding rows or the entire group."""
    partition_by = f"PARTITION BY {', '.join(keys)}" if keys else ""
    end = "UNBOUNDED FOLLOWING" if span == "all" else "1 PRECEDING"
    order_by = ", ".join(order)
    return f"OVER ({partition_by} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND {end})"


def running_aggregates_by_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute running aggregates with a standard window. Each group must fit in one task."""
    return rows.selectExpr(
        "*",
        *(
            f"coalesce({aggregate}({value}) {window_clause(keys, order, span)}, 0) AS {name}"
            for name, (aggregate, value, span) in columns.items()
        ),
    )


def running_aggregates_by_range(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute running aggregates per range partition and merge in other partitions' subtotals."""
    repartitioned = rows.repartitionByRange(
        get_task_count(rows), *keys, *map(F.expr, order)
    )
    # Range boundaries are sampled, so materialize to give both passes the same partitioning.
    partitioned = materialize(
        repartitioned.withColumn("_slice", F.spark_partition_id())
    )
    partition_keys = [*keys, "_slice"]
    subtotals = partitioned.groupBy(*partition_keys).agg(
        *(
            F.expr(f"{c.aggregate}({c.value}) AS _own_{name}")
            for name, c in columns.items()
        )
    )
    offset_aggs = {
        f"_across_{name}": c._replace(value=f"_own_{name}")
        for name, c in columns.items()
    }
    # Small enough to broadcast: at most one row per partition plus one per hot key.
    offsets = F.broadcast(
        running_aggregates_by_window(subtotals, keys, ["_slice"], offset_aggs)
    )

    def merge_expr(name: str, spec: RunningAggregate) -> str:
        if spec.span == "all":
            return f"_across_{name} AS {name}"
        return (
            _MERGE_TEMPLATES[spec.aggregate].format(name, f"_across_{name}")
            + f" AS {name}"
        )

    partials = running_aggregates_by_window(
        partitioned, partition_keys, order, columns
    ).join(offsets, partition_keys)
    return partials.selectExpr(
        *rows.columns, *(merge_expr(*item) for item in columns.items())
    )
