"""Mix sources to target weights by upsampling and downsampling documents, entirely in Spark SQL.

Each source is allocated part of the training token budget. Its sampling rate is that target divided
by its size. Each document is emitted floor(rate) times, plus once more with probability equal to
the fractional part of the rate. Sampling is hash-based, so reruns and retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termkin.llm.tables import unique_column_name
from termkin.llm.texts import WORD_PATTERN
from termkin.operators.joins import lookup_join
from termkin.operators.windows import with_rank
from termkin.sources.scratch import materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key None matches rows with a null source."""
    weight = F.lit(float(default))
    for source, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(source), float(value)).otherwise(
            weight
        )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked_df = with_rank(sources, [], ["isnull(source)", "source"])
        weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
        return ranked_df.withColumn(
            "weight", F.lit([float(w) for w in weights])[weight_index]
        ).drop("rank")

    return assign_weights


def word_count() -> Column:
    """Return the number of words in `text`, or 0 if it is null."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    token_count: Column,
    share: float = 1.0,
    max_rate: float = 3.0,
) -> DataFrame:
    """Return (source, source_size, weight, target, rate) for a mix `share` times the corpus size.

    `token_count` is the size of each document, such as `word_count()` or a stored count, with null
    treated as 0. Each target is capped at `max_rate` times the source size, and the excess is
    redistributed to the other sources by weight. If all sources are capped, the mix is smaller than
    requested. Null is treated as a separate source. Sources with no tokens or without a positive
    weight get a rate of 0.
    """
    if share < 0 or max_rate <= 0:
        raise ValueError("share must not be negative, and max_rate must be positive")
    source_size = F.coalesce(F.sum(token_count), F.lit(0)).alias("source_size")
    sizes_df = materialize(docs.groupBy("source").agg(source_size))
    sources = materialize(
        weighting(sizes_df).withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    max_target = F.col("source_size") * float(max_rate)
    target = F.least(
        max_target, F.col("weight") * _solve_size_per_weight(sources, max_target, share)
    )
    rate = F.least(
        F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0)), F.lit(max_rate)
    )
    return sources.select("*", target.alias("target"), rate.alias("rate"))


def sample_mix(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Resample `docs` at the per-source rates in `plan`, leaving row contents unchanged.

    Rows with the same source and id get the same sampling decision, and rows with a null id are
    hashed on all their columns. Sources missing from the plan are dropped, and empty input returns
    an empty DataFrame. The documents are only shuffled if there are too many sources to broadcast.
    """
    key_col, rate_col, copy_col = (
        unique_column_name(docs, name) for name in ("source_key", "rate", "copy")
    )
    # Null-safe join key: unlike `source`, it is never null.
    source_key = F.concat_ws(
        "", F.isnull("source").cast("string"), F.col("source").cast("string")
    )
    rates_df = materialize(
        plan.select(source_key.alias(key_col), F.col("rate").alias(rate_col))
    )
    row_key = F.coalesce(F.col("doc_id").cast("string"), F.to_json(F.struct("*")))
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source", row_key), 11) / 2**53
    )
    n_copies = F.floor(rate_col).cast("int") + (
        uniform_draw < F.col(rate_col) % 1
    ).cast("int")
    return (
        lookup_join(docs.withColumn(key_col, source_key), rates_df, [key_col])
        .withColumn(copy_col, F.array_repeat(F.lit(0), n_copies))
        .withColumn(copy_col, F.explode(copy_col))
        .drop(key_col, rate_col, copy_col)
    )


def _solve_size_per_weight(
    sources: DataFrame, max_target: Column, share: float
) -> float:
    """Find the target size per unit weight by water-filling, redistributing capped excess."""
    size_per_weight = 0.0
    while True:
        is_capped = max_target < F.col("weight") * size_per_weight
        remaining_budget = F.sum("source_size") * share - F.sum(
            F.when(is_capped, max_target).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        next_estimate = sources.agg(
            F.try_divide(remaining_budget, uncapped_weight)
        ).first()[0]
        if next_estimate is None or next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate
