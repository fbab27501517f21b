"""A minimal perfect hash function for 64-bit keys, using about 3.3 bits per key.

Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys are
rehashed into a smaller array at the next level. A key's slot is the rank of its bit, i.e. the
number of set bits before it. See Limasset et al., "Fast and Scalable Minimal Perfect Hashing for
Massive Key Sets" (2017).
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from termkin.llm.hashes import scale_to_range, splitmix64
from termkin.llm.ragged import lengths_to_offsets

# Each level allocates two bits per remaining key, so a lookup probes 1.6 levels on average.
_KEYS_PER_WORD = 32


class PerfectHash:
    """Maps the n keys it was built from one-to-one onto the slots 0 to n - 1."""

    def __init__(self, level_sizes: np.ndarray, words: np.ndarray):
        self._level_words = level_sizes
        self._words = words
        self._set_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function from distinct keys."""
        if len(np.unique(keys)) < len(keys):
            raise ValueError("keys must be distinct")
        levels = []
        while len(keys) or not levels:
            n_bits = 64 * (len(keys) // _KEYS_PER_WORD + 1)
            bit_idx = scale_to_range(splitmix64(keys, len(levels)), n_bits)
            has_single_key = np.bincount(bit_idx, minlength=n_bits) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
            keys = keys[~has_single_key[bit_idx]]
        return cls(np.array([len(level) for level in levels]), np.concatenate(levels))

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        """Deserialize the output of `to_bytes`."""
        raw_words = np.frombuffer(data, "<u8")
        level_sizes, words = np.split(raw_words[1:], [int(raw_words[0])])
        return cls(level_sizes.astype(np.int64), words)

    def to_bytes(self) -> bytes:
        """Serialize as little-endian 64-bit words: level count, level sizes in words, bit arrays."""
        header = np.array([len(self._level_words), *self._level_words], "<u8")
        return header.tobytes() + self._words.tobytes()

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to another key's slot, or to -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, end) in enumerate(
            pairwise(lengths_to_offsets(self._level_words))
        ):
            bit_idx = scale_to_range(
                splitmix64(keys[pending], level), 64 * (end - start)
            )
            word_idx = start + bit_idx // 64
            bit_mask = np.uint64(1) << (bit_idx % 64).astype(np.uint64)
            is_set = self._words[word_idx] & bit_mask != 0
            rank = self._set_before[word_idx] + np.bitwise_count(
                self._words[word_idx] & (bit_mask - 1)
            )
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
            if not len(pending):
                break
        return slots
