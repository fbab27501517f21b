"""Binary codes for vectors, with multi-index hashing for Hamming-distance search.

Each code is split into m substrings, each indexed in its own hash table. Two codes within Hamming
distance r differ by at most r / m bits in some substring, so probing every table to that radius
finds all matches. See Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index
Hashing" (2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from termkin.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

# Target bucket size for uniformly distributed codes. Sets the substring width, within these limits.
_ROWS_PER_BUCKET = 128
_MIN_SUBSTRING_BITS = 8
_MAX_SUBSTRING_BITS = 22


def learn_rotation(
    sample: np.ndarray, n_bits: int, seed: int, n_steps: int = 30
) -> np.ndarray:
    """Learn the rotation that minimizes binarization error, using iterative quantization (ITQ).

    See Gong and Lazebnik (2011). Vectors are not centered, so the codes still reflect the angles
    between them. The matrix has orthonormal rows or columns, whichever are fewer.
    """
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    initial = np.random.default_rng(seed).normal(size=(sample.shape[1], n_bits))
    rotation = _nearest_rotation(initial)
    for _ in range(n_steps):
        # A small multiple of the previous rotation regularizes directions the sample does not span.
        rotation = _nearest_rotation(
            sample.T @ np.sign(sample @ rotation) + 1e-6 * rotation
        )
    return rotation


class Rotations:
    """One rotation per vector dimension: learned if the sample has such vectors, else random."""

    def __init__(self, sample: RaggedArray, n_bits: int, seed: int):
        self.n_bits, self._seed = n_bits, seed
        self._by_width = {
            dim: learn_rotation(_vectors_to_matrix(sample, dim), n_bits, seed)
            for dim in np.unique(sample.lengths)
        }

    def encode(self, vectors: RaggedArray) -> np.ndarray:
        """Return the sign bits of each rotated vector, packed into a row of 64-bit words."""
        codes = np.empty((len(vectors), self.n_bits // 8), np.uint8)
        for dim in np.unique(vectors.lengths):
            matrix = _vectors_to_matrix(vectors, dim)
            if dim not in self._by_width:
                self._by_width[dim] = learn_rotation(
                    matrix[:0], self.n_bits, self._seed, 0
                )
            codes[vectors.lengths == dim] = np.packbits(
                matrix @ self._by_width[dim] > 0, axis=1
            )
        return codes.view("<i8")


@dataclass(frozen=True)
class SubstringLayout:
    """An even split of each of a code's `n_words` into `per_word` substrings, one per table."""

    n_words: int
    per_word: int

    @classmethod
    def for_rows(cls, n_rows: int, n_bits: int) -> SubstringLayout:
        """Choose a layout for `n_rows` codes. Larger inputs get fewer, wider substrings."""
        width = math.log2(max(n_rows / _ROWS_PER_BUCKET, 2**_MIN_SUBSTRING_BITS))
        return cls(n_bits // 64, math.ceil(64 / min(width, _MAX_SUBSTRING_BITS)))

    @cached_property
    def masks(self) -> list[tuple[int, int]]:
        """The word index and signed bitmask of each table's substring."""
        return [(word, int(flips[-1])) for word, flips in self._flips()]

    @property
    def n_buckets(self) -> int:
        """The total number of buckets across all tables."""
        return len(self._probing_order[0])

    def probes(self, codes: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return (query, table, bits) for buckets covering all codes within each query's radius."""
        min_radii, tables, flips = self._probing_order
        n_probes = np.searchsorted(min_radii, radii, side="right")
        query = np.repeat(np.arange(len(codes)), n_probes)
        probe = concat_ranges(0, n_probes)
        word, mask = np.array(self.masks)[tables[probe]].T
        return query, tables[probe], codes[query, word] & mask ^ flips[probe]

    @cached_property
    def _probing_order(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every bit-flip mask of every table, sorted by the minimum radius that must probe it.

        A code missed by all probes up to a given radius has a Hamming distance above that radius.
        """
        flips = [flips for _, flips in self._flips()]
        tables = np.repeat(np.arange(len(flips), dtype=np.int32), [*map(len, flips)])
        min_radii = (
            np.bitwise_count(np.concatenate(flips).view("u8")).astype("i4") * len(flips)
            + tables
        )
        order = np.argsort(min_radii, kind="stable")
        return min_radii[order], tables[order], np.concatenate(flips)[order]

    def _flips(self) -> list[tuple[int, np.ndarray]]:
        bounds = [64 * n // self.per_word for n in range(self.per_word + 1)]
        word_flips = [
            np.arange(2 ** (end - start)) << start for start, end in pairwise(bounds)
        ]
        return [(word, flips) for word in range(self.n_words) for flips in word_flips]


class LocalHashTables:
    """In-memory substring hash tables over the codes in a single task."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._substrings = SubstringLayout.for_rows(len(codes), 64 * codes.shape[1])
        word, mask = np.array(self._substrings.masks).T
        self._shifts = np.bitwise_count((mask & -mask).view("u8") - 1)
        buckets = self._bucket(np.arange(len(mask)), codes[:, word] & mask).ravel()
        self._rows = np.argsort(buckets) // len(mask)
        self._sizes = np.bincount(buckets, minlength=2 * self._substrings.n_buckets)
        self._starts = lengths_to_offsets(self._sizes)

    def within(self, code: np.ndarray, searched_radius: int, radius: int) -> np.ndarray:
        """Return the rows whose Hamming distance from `code` is in (searched_radius, radius]."""
        buckets = self._bucket(
            *self._substrings.probes(code[None], np.array([radius]))[1:]
        )
        is_candidate = np.zeros(len(self._codes), bool)
        is_candidate[
            self._rows.take(concat_ranges(self._starts[buckets], self._sizes[buckets]))
        ] = True
        candidates = np.flatnonzero(is_candidate)
        distance = np.bitwise_count((self._codes[candidates] ^ code).view("u8")).sum(
            axis=1, dtype=int
        )
        return candidates[(distance > searched_radius) & (distance <= radius)]

    def _bucket(self, table: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (bits.view("u8") >> self._shifts[table]).view("i8") * len(
            self._shifts
        ) + table


def _vectors_to_matrix(vectors: RaggedArray, dim: int) -> np.ndarray:
    return vectors.take(np.flatnonzero(vectors.lengths == dim)).values.reshape(-1, dim)


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt
