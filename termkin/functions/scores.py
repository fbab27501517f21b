"""Score comparisons that are robust to floating-point summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two scores that are equal when rounded to six decimals differ by less than this.
TIE_TOLERANCE = 1.001e-6


def to_millionths(score: str) -> Column:
    """Round a score to an integer number of millionths. Much cheaper than decimal rounding."""
    return F.expr(f"floor({score} * 1e6 + 0.5D)")


def meets_threshold(score: str, threshold: float) -> Column:
    """Return whether a score, rounded to six decimals, is at least the threshold."""
    return to_millionths(score) >= round(threshold * 1e6)


def ranking_order(score: str = "similarity", tie_break: str = "doc_id") -> list[Column]:
    """Return the sort order for all rankings: score to six decimals descending, then an id."""
    return [to_millionths(score).desc(), F.asc(tie_break)]


def round_significant(score: str, digits: int = 6) -> Column:
    """Round to `digits` significant digits, for scores that span many orders of magnitude."""
    return F.format_string(f"%.{digits - 1}e", score).cast("double")
