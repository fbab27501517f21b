"""Tall-and-skinny matrices, stored as rows with a key and a fixed-width `values` array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termkin.operators.joins import lookup_join


def random_signs(key: str, width: int) -> Column:
    """Return a pseudorandom array of 1 and -1, derived deterministically from the key."""
    signs = (
        f"getbit(xxhash64({key}, {i // 64}), {i % 64}) * 2D - 1" for i in range(width)
    )
    return F.expr(f"array({', '.join(signs)})")


def normalize_rows(dense: DataFrame, width: int) -> DataFrame:
    """L2-normalize each row, dropping all-zero rows."""
    squared_norm = "aggregate(values, 0D, (total, x) -> total + x * x)"
    scaled = ", ".join(f"values[{i}] / _length" for i in range(width))
    with_norm = dense.selectExpr("*", f"sqrt({squared_norm}) AS _length").where(
        "_length > 0"
    )
    return with_norm.withColumn("values", F.expr(f"array({scaled})")).drop("_length")


def sparse_dense_multiply(
    sparse: DataFrame, dense: DataFrame, width: int, on: str, per: str
) -> DataFrame:
    """Compute the matrix product: join on `on`, then sum `values` * `weight` grouped by `per`."""
    sums = ", ".join(f"sum(values[{i}] * weight)" for i in range(width))
    return (
        lookup_join(sparse, dense, [on])
        .groupBy(per)
        .agg(F.expr(f"array({sums}) AS values"))
    )


def transform_rows(dense: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Multiply each row by a small local matrix."""

    @F.pandas_udf("array<double>")
    def multiply_by_matrix(values: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(values) @ matrix))

    return dense.withColumn("values", multiply_by_matrix("values"))


def gram_matrix(dense: DataFrame, width: int) -> np.ndarray:
    """Compute the Gram matrix, the pairwise dot products of the columns."""

    def compute_partial_gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            block = np.stack(batch["values"])
            total += block.T @ block
        yield pd.DataFrame({"cell": range(total.size), "part": total.ravel()})

    partials = dense.select("values").mapInPandas(
        compute_partial_gram, "cell long, part double"
    )
    gram = np.zeros((width, width))
    for flat_idx, value in partials.groupBy("cell").sum("part").collect():
        gram.flat[flat_idx] = value
    return gram
