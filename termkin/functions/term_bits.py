"""A compact per-row Bloom filter over a set of terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TERM_BIT_EXPRS = {
    f"_term_bits{n}": f"shiftleft(1L, hash(term, {n}) & 63)" for n in range(2)
}

TERM_BLOOM_COLUMNS = tuple(_TERM_BIT_EXPRS)


def term_bloom_aggregates() -> dict[str, Column]:
    """Return named aggregates that hash non-null `term` values into TERM_BLOOM_COLUMNS."""
    return {
        name: F.expr(f"bit_or(if(term IS NULL, 0L, {bit}))")
        for name, bit in _TERM_BIT_EXPRS.items()
    }


def might_contain_term() -> Column:
    """Test `term` against the row's TERM_BLOOM_COLUMNS. Occasional false positives are possible."""
    return F.expr(
        " AND ".join(f"{name} & {bit} != 0" for name, bit in _TERM_BIT_EXPRS.items())
    )
