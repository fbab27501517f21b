"""Skew-resistant equi-joins.

Adaptive query execution (AQE) only splits partitions that are large in bytes, and only in joins
between two plain shuffles. It misses joins against an aggregate and small partitions with a huge
output. These joins broadcast a side only if it is small enough, and otherwise salt the hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termkin.operators.sizing import (
    MAX_HOT_KEYS,
    ensure_parquet_scan,
    fits_broadcast,
    is_parquet_scan,
    estimate_rows_per_key,
    get_setting,
    spread,
    get_task_count,
)
from termkin.sources.scratch import materialize

_LEFT, _RIGHT = "_left_part", "_right_part"

# Below this tile size, the replication overhead outweighs the time saved.
_MIN_TILE_ROWS = 32

# Maximum size of a Bloom filter, in 64-bit words.
_BLOOM_FILTER_WORDS = 2**18


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    fact_rows: str | None = None,
) -> DataFrame:
    """Join a fact table to a lookup table with few rows per key; `how` is "inner" or "left".

    `fact_rows` optionally names a lookup table column with the approximate number of fact rows
    per key, which avoids counting them.
    """
    table = _materialize_if_large(table)
    if fits_broadcast(table):
        return facts.join(F.broadcast(table), list(keys), how)
    if fact_rows:
        key_counts = table.select(*keys, F.col(fact_rows).alias("n_left"))
    else:
        facts = ensure_parquet_scan(facts)
        if how == "inner" and fits_broadcast(facts):
            return F.broadcast(facts).join(table, list(keys))
        key_counts = estimate_rows_per_key(facts, keys, "n_left")
    return _salted_join(
        facts, table, keys, key_counts.withColumn("n_right", F.lit(1)), how
    )


def skewed_lookup_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    fact_rows: str,
    how: str = "inner",
) -> DataFrame:
    """Run a `lookup_join` where a few keys, such as common words, account for most fact rows.

    Lookup rows for those keys are broadcast, so only the remaining fact rows are shuffled.
    `facts` is evaluated twice.
    """
    table = _materialize_if_large(table)
    if fits_broadcast(table):
        return lookup_join(facts, table, keys, how)
    common, rare = split_by_frequency(
        table, fact_rows, get_setting(table, "broadcastTerms")
    )
    rare_facts = facts.join(F.broadcast(common.select(*keys)), list(keys), "anti")
    return facts.join(F.broadcast(common), list(keys)).unionByName(
        lookup_join(rare_facts, rare, keys, how, fact_rows)
    )


def split_by_frequency(
    table: DataFrame, frequency_col: str, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized table into at most `limit` of its most frequent rows and the rest."""
    log_bucket = F.expr(f"int(8 * log2(1 + {frequency_col}))")
    cutoff = -1
    for bucket, n_rows in sorted(
        table.groupBy(log_bucket).count().collect(), reverse=True
    ):
        limit -= n_rows
        if limit < 0:
            cutoff = bucket
            break
    return table.filter(log_bucket > cutoff), table.filter(log_bucket <= cutoff)


def bloom_filter_rows(
    rows: DataFrame, filter_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys are in `filter_keys`, plus false positives, without shuffling `rows`.

    The Bloom filter has a bounded size, so most rows pass once it holds many millions of keys.
    """
    return rows.join(*_build_bloom_filter(filter_keys, keys), "semi")


def with_bloom_filter_flag(
    rows: DataFrame, filter_keys: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row would pass `bloom_filter_rows`."""
    joined = rows.join(*_build_bloom_filter(filter_keys, keys), "left")
    return joined.select(*rows.columns, F.col("_word").isNotNull().alias(flag_col))


def join_totals(
    rows: DataFrame, totals: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Eagerly evaluate an aggregate, global or grouped on `by`, and add its columns to `rows`."""
    if by:
        return lookup_join(rows, materialize(totals), by)
    totals_row = totals.first()
    return rows.withColumns(
        {f.name: F.lit(totals_row[f.name]).cast(f.dataType) for f in totals.schema}
    )


def fanout_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = (),
    least_tasks: int = 1,
) -> DataFrame:
    """Run a many-to-many inner join that tolerates key skew on either or both sides.

    If the right side is broadcast, the left is first repartitioned by `spread_by`, which
    distributes the output across all cores and avoids a shuffle when grouping by those columns.
    Raise `least_tasks` for more partitions when the output is much larger than both inputs.
    """
    right = _materialize_if_large(right)
    if fits_broadcast(right):
        left = spread(left, *spread_by, least_tasks=least_tasks) if spread_by else left
        return left.join(F.broadcast(right), list(keys))
    left = ensure_parquet_scan(left)
    left_counts = estimate_rows_per_key(left, keys, "n_left")
    right_counts = estimate_rows_per_key(right, keys, "n_right")
    key_counts = left_counts.join(right_counts, list(keys), "full").fillna(
        1, ["n_left", "n_right"]
    )
    return _salted_join(left, right, keys, key_counts, "inner")


@contextmanager
def repeated_join(
    facts: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that joins a fixed fact table to a table with one row per key.

    A large fact table is salted, shuffled, sorted and persisted once, so each iteration shuffles
    only the lookup table. Partitions lost with an executor are recomputed from the materialized
    facts. Results must be materialized before the context exits.
    """
    facts = ensure_parquet_scan(facts)
    if fits_broadcast(facts):
        yield lambda table: table.join(F.broadcast(facts), key)
        return
    n_tasks = get_task_count(facts)
    join_keys = [key, _LEFT, _RIGHT]
    key_counts = estimate_rows_per_key(facts, [key], "n_left").withColumn(
        "n_right", F.lit(1)
    )
    hot_keys = _plan_salting(key_counts, [key], n_tasks)
    salted_facts = _salt_and_replicate(facts, hot_keys, [key], _LEFT, _RIGHT)
    cached_facts = (
        salted_facts.repartition(n_tasks, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def join(table: DataFrame) -> DataFrame:
        replicated = _salt_and_replicate(table, hot_keys, [key], _RIGHT, _LEFT)
        return cached_facts.join(replicated, join_keys).drop(_LEFT, _RIGHT)

    try:
        yield join
    finally:
        cached_facts.unpersist()


def _build_bloom_filter(
    filter_keys: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter table and a join condition matching at most one row."""
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in keys))
    word_index = F.pmod(F.shiftright(key_hash, 6), _BLOOM_FILTER_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, 64).cast("int")
    )
    bitset = materialize(
        filter_keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    return F.broadcast(bitset), (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )


def _materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a potentially large DataFrame so its size is known and rereading it is cheap."""
    return rows if fits_broadcast(rows) else ensure_parquet_scan(rows)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame,
    how: str,
) -> DataFrame:
    """Join with hot keys salted on both sides; each pair of salt buckets forms one tile."""
    n_tasks = max(get_task_count(left), get_task_count(right))
    hot_keys = _plan_salting(key_counts, keys, n_tasks)
    join_keys = list(keys)
    if not hot_keys.isEmpty():
        join_keys += [_LEFT, _RIGHT]
        left = _salt_and_replicate(left, hot_keys, keys, _LEFT, _RIGHT)
        right = _salt_and_replicate(right, hot_keys, keys, _RIGHT, _LEFT)
    left = left.repartition(n_tasks, *join_keys)
    right = right.repartition(n_tasks, *join_keys)
    return left.join(right, join_keys, how).drop(_LEFT, _RIGHT)


def _plan_salting(
    key_counts: DataFrame, keys: Sequence[str], n_tasks: int
) -> DataFrame:
    """Return the hot keys and their salt bucket counts per side, given `n_left` and `n_right`.

    A key is hot if its output row count exceeds `hotJoinRows` or one task's share of the join. The
    second limit shrinks as the cluster grows, so adding executors always shortens the longest task.
    """
    key_counts = key_counts.selectExpr("*", "double(n_left) * n_right AS load")
    rows_per_task = f"greatest(sum(load) / {n_tasks}, {_MIN_TILE_ROWS})"
    tile_rows = key_counts.selectExpr(
        f"least({rows_per_task}, {get_setting(key_counts, 'hotJoinRows')})"
    ).scalar()
    return materialize(
        key_counts.withColumn("tiles", F.ceil(F.col("load") / tile_rows))
        .filter("tiles > 1")
        .orderBy(F.desc("load"))
        .limit(MAX_HOT_KEYS)
        .withColumn("tiles", F.least("tiles", F.lit(4 * n_tasks)))
        # Near-square tiles minimize row replication.
        .selectExpr(
            "*", f"least(tiles, ceil(sqrt(tiles * n_right / n_left))) AS {_RIGHT}s"
        )
        .selectExpr(*keys, f"ceil(tiles / {_RIGHT}s) AS {_LEFT}s", f"{_RIGHT}s")
    )


def _salt_and_replicate(
    rows: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    other_salt_col: str,
) -> DataFrame:
    """Assign each row a salt bucket and replicate it across the other side's buckets."""
    renamed_hot_keys = hot_keys.withColumnsRenamed({key: f"_hot_{key}" for key in keys})
    join_condition = [F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in keys]
    return (
        rows.withColumn("_salt", _salt(rows))
        .join(F.broadcast(renamed_hot_keys), join_condition, "left")
        .select(
            *rows.columns,
            F.expr(f"pmod(_salt, coalesce({salt_col}s, 1))").alias(salt_col),
            F.expr(f"explode(sequence(0L, coalesce({other_salt_col}s, 1) - 1))").alias(
                other_salt_col
            ),
        )
    )


def _salt(rows: DataFrame) -> Column:
    """Return a salt that is stable across task retries and, in Parquet scans, splits duplicates."""
    if is_parquet_scan(rows):
        return F.xxhash64("_metadata.file_name", "_metadata.row_index")
    return F.xxhash64(*rows.columns)
