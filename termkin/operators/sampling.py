"""Deterministic sampling with replacement, and balanced sharding."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termkin.functions.hashing import uniform_draw
from termkin.operators.sizing import get_task_count

_DRAW_STEP = 2.0**-32


def sample_to_sizes(
    corpus: DataFrame, sizes: Iterable[int], seed: int = 42
) -> DataFrame:
    """Draw one sample with replacement per expected size, identified by `target_size`.

    Each row is replicated a Poisson-distributed number of times, determined by its id and the
    seed. `DataFrame.sample` draws per partition, so its result would depend on the input layout.
    """
    sizes = sorted(set(sizes))
    if not sizes or sizes[0] <= 0:
        raise ValueError("give at least one size, and only positive ones")
    n_rows = max(corpus.count(), 1)
    draw = F.col("_draw")
    samples = [
        F.struct(
            F.lit(size).cast("long").alias("target_size"),
            poisson_quantile(draw, size / n_rows).alias("_copies"),
        )
        for size in sizes
    ]
    return (
        corpus.withColumn("_draw", uniform_draw("doc_id", seed))
        # Rows outside the largest sample are in no sample. This drops most of a large corpus early.
        .filter(draw >= math.exp(-sizes[-1] / n_rows))
        .select(*corpus.columns, F.inline(F.array(*samples)))
        .withColumn("_copy", F.expr("explode(array_repeat(0, _copies))"))
        .select("target_size", *corpus.columns)
    )


def poisson_quantile(draw: Column, mean: float) -> Column:
    """Return the smallest count whose Poisson CDF exceeds a uniform draw of 32-bit resolution."""
    offset, cdf_literals, cdf, count = 0, [], 0.0, 0
    while cdf <= 1 - _DRAW_STEP and count <= mean + 10 * math.sqrt(mean) + 20:
        # Compute the PMF in log space to avoid underflow for large means.
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        count += 1
        if cdf < _DRAW_STEP:
            offset = count
        else:
            cdf_literals.append(f"{cdf!r}D")
    cdf_index = F.size(
        F.filter(
            F.expr(f"array({', '.join(cdf_literals)})"),
            lambda threshold: threshold <= draw,
        )
    )
    return F.when(draw == 0, 0).otherwise(cdf_index + offset)


def assign_shards(rows: DataFrame, n_shards: int) -> DataFrame:
    """Add a `shard` number using round-robin partitioning, so duplicate rows also spread evenly."""
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    # Several tasks write each shard, so a low shard count does not limit parallelism.
    n_partitions = n_shards * math.ceil(get_task_count(rows) / n_shards)
    return rows.repartition(n_partitions).withColumn(
        "shard", F.spark_partition_id() % n_shards
    )
