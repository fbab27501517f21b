"""Vectorized 64-bit hash functions that are deterministic across machines and runs."""

from __future__ import annotations

from collections.abc import Buffer, Iterable

import numpy as np
import xxhash

# An odd constant with well-distributed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def hash_byte_strings(items: Iterable[Buffer]) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each byte string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64)


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer (Steele et al., 2014)."""
    mixed = values.astype(np.uint64) + np.uint64(HASH_MULTIPLIER * (seed + 1) % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def scale_to_range(hashes: np.ndarray, limit: np.ndarray | int) -> np.ndarray:
    """Map hashes uniformly onto [0, limit), preserving order. `limit` must be below 2**32."""
    return ((hashes >> 32) * np.asarray(limit, np.uint64) >> 32).view(np.int64)


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a polynomial hash of each `width`-byte window. `width` must be a power of two >= 8."""
    if len(data) < width:
        return np.empty(0, np.uint64)
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * np.uint64(
        HASH_MULTIPLIER
    )
    hashes ^= hashes >> 32
    span = 8
    while span < width:
        hashes = (
            hashes[:-span] * np.uint64(pow(HASH_MULTIPLIER, span // 8, 2**64))
            + hashes[span:]
        )
        span *= 2
    hashes *= np.uint64(HASH_MULTIPLIER)
    return hashes
