"""Deterministic sampling and bucketing by key hash, independent of partitioning and retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_digest(*parts: Column | str) -> Column:
    """Return the hex MD5 digest of the parts joined by colons."""
    return F.md5(F.concat_ws(":", *parts))


def uniform_draw(key: Column | str, seed: int) -> Column:
    """Return a uniform value in [0, 1) from the first 32 bits of the digest of seed and key."""
    return (
        F.conv(F.substring(key_digest(F.lit(seed), key), 1, 8), 16, 10).cast("long")
        / 2**32
    )


def is_held_out(*key: Column | str) -> Column:
    """Return whether the key is in the holdout set, the 3/16 of keys reserved for evaluation."""
    return F.substring(key_digest(*key), 1, 1).isin("0", "1", "2")


def hash_bucket(n_buckets: Column | int, *key: Column | str) -> Column:
    """Hash the key uniformly to a bucket in [0, n_buckets)."""
    return F.pmod(F.xxhash64(*key), F.lit(n_buckets))
