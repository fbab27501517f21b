"""Arithmetic on sparse vectors stored as one `map<term, weight>` per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array, or 0 if it is empty."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot_product(left: Column, right: Column) -> Column:
    """Return the dot product of two sparse vectors."""
    products = F.map_zip_with(
        left, right, lambda _, a, b: F.coalesce(a * b, F.lit(0.0))
    )
    return array_sum(F.map_values(products))


def magnitude(vector: Column) -> Column:
    """Return the Euclidean (L2) norm of a vector."""
    return F.sqrt(
        array_sum(F.transform(F.map_values(vector), lambda weight: weight * weight))
    )


def cosine_similarity(left: Column, right: Column) -> Column:
    """Return the cosine similarity of two vectors, or NaN if either has zero norm."""
    norms = magnitude(left) * magnitude(right)
    return F.when(norms == 0, float("nan")).otherwise(dot_product(left, right) / norms)
