"""Compute and compare word shingles and their parity sketches within a single task.

Each shingle in a set is XORed into one part of a sketch, selected by its hash. Shingles common to
two sets cancel out, so the Hamming distance between their sketches, in parts or in bits, is at most
the size of their symmetric difference. Similar sets have a small difference, so by the pigeonhole
principle some parts of their sketches match, and those parts serve as equi-join keys.

Sketches are comparable within a size band: band b has enough parts for sets of up to 2**b
shingles. A pair is compared in the band of its larger set.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from termkin.llm.hashes import (
    HASH_MULTIPLIER,
    hash_byte_strings,
    scale_to_range,
    splitmix64,
)
from termkin.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from termkin.llm.shared_keys import to_records
from termkin.llm.texts import split_words

# One part of a document's sketch. The key's low bits encode the band. Any `n_spare` of a document's
# keys in that band can be dropped from the join, provided all documents use the same key ordering.
PART_DTYPE = np.dtype([("key", "i8"), ("doc_id", "i8"), ("n_spare", "i4")])
BAND_MASK = 31

_MIN_BAND = 4

# Sketch size: a multiple of the part count the pigeonhole principle requires, plus a fixed margin.
_PARTS_PER_DIFFERENCE = 1.4
_EXTRA_PARTS = 16


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted, distinct hashes of each text's `width`-word shingles.

    A non-blank text with fewer than `width` words yields a single shingle.
    """
    vocabulary, words = split_words(texts)
    word_hashes = hash_byte_strings(RaggedArray.from_binary(vocabulary).to_bytes())
    padded = RaggedArray(word_hashes[words.values], words.offsets).append(0, width)
    hashes = np.zeros(max(len(padded.values) - width, 0), np.uint64)
    for offset in range(width):
        hashes *= np.uint64(HASH_MULTIPLIER)
        hashes += padded.values[offset : offset + len(hashes)]
    n_shingles = np.maximum(words.lengths - width + 1, words.lengths > 0)
    shingles = splitmix64(hashes[concat_ranges(padded.offsets[:-1], n_shingles)])
    sets = RaggedArray(shingles, lengths_to_offsets(n_shingles))
    for row in sets:
        row.sort()
    return sets.filter(run_start_mask(sets.values) | run_start_mask(sets.owners))


class ParitySketches:
    """Sketching scheme that finds all pairs with Jaccard similarity at or above a threshold."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        self.shared, self.of = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )

    def is_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check the exact Jaccard similarity of two sorted, non-empty sets against the threshold."""
        n_intersection, n_union = _intersection_union_sizes(left, right)
        return self.of * n_intersection >= self.shared * n_union

    def parts(self, doc_ids: np.ndarray, sets: RaggedArray) -> np.ndarray:
        """Return `PART_DTYPE` records for every band in which a set could have a match.

        Empty parts, which no shingle hashes to, would collide across many sketches. They rank
        last and are emitted only as needed to make up for too few non-empty parts.
        """
        max_match_size = sets.lengths * self.of // self.shared
        min_band = _size_band(sets.lengths)
        n_bands = np.where(
            sets.lengths > 0, _size_band(max_match_size) - min_band + 1, 0
        )
        row = np.repeat(np.arange(len(sets)), n_bands)
        band = concat_ranges(min_band, n_bands)
        sets = sets.take(row)
        n_parts = self._n_parts(band)
        band_match_size = np.minimum(max_match_size[row], 1 << band)
        n_required = self._most_differences(sets.lengths + band_match_size) + 1

        sketches = RaggedArray(
            _compute_parities(sets, n_parts, sets.values), lengths_to_offsets(n_parts)
        )
        sketch_idx = sketches.owners
        is_nonempty = sketches.values != 0
        n_empty_before = lengths_to_offsets(~is_nonempty)
        n_nonempty = n_parts - np.diff(n_empty_before[sketches.offsets])
        empty_limit = n_empty_before[sketches.offsets[:-1]] + n_required - n_nonempty
        selected = np.flatnonzero(
            is_nonempty | (n_empty_before[:-1] < empty_limit[sketch_idx])
        )
        sketch_idx = sketch_idx[selected]
        keys = splitmix64(
            sketches.values[selected]
            ^ splitmix64(selected - sketches.offsets[sketch_idx])
        )
        return to_records(
            PART_DTYPE,
            key=keys.view(np.int64) & ~BAND_MASK | band[sketch_idx],
            doc_id=doc_ids[row][sketch_idx],
            n_spare=np.maximum(n_nonempty - n_required, 0)[sketch_idx],
        )

    def link_groups(self, tile: pa.Table) -> pa.Table:
        """Return enough root-to-root edges (id1, id2) to connect any groups with a similar pair."""
        sets = RaggedArray.from_binary(tile["shingles"], "u8")
        roots = tile["root"].to_numpy()
        group_ids, edges = roots.copy(), []
        for probe, candidate in self._candidates(tile, sets, group_ids):
            if group_ids[candidate] != group_ids[probe] and self.is_similar(
                sets[probe], sets[candidate]
            ):
                edges.append((roots[probe], roots[candidate]))
                group_ids[group_ids == group_ids[probe]] = group_ids[candidate]
        return _normalize_pair_order(edges)

    def link_all(self, tile: pa.Table) -> pa.Table:
        """Return all similar pairs (id1, id2, similarity) in a tile whose rows are all roots."""
        sets = RaggedArray.from_binary(tile["shingles"], "u8")
        roots = tile["root"].to_numpy()
        edges, similarities = [], []
        for probe, candidate in self._candidates(tile, sets, roots):
            if self.is_similar(sets[probe], sets[candidate]):
                edges.append((roots[probe], roots[candidate]))
                similarities.append(
                    np.divide(*_intersection_union_sizes(sets[probe], sets[candidate]))
                )
        return _normalize_pair_order(edges).append_column(
            "similarity", pa.array(similarities, "double")
        )

    def _candidates(
        self, tile: pa.Table, sets: RaggedArray, group_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield candidate row pairs from a tile (band, is_probe, keys), nearest first per probe.

        Each probe row is paired with the build-side rows that share a key with it and are still in
        a different group. Pairs whose bit sketches are too far apart in Hamming distance are pruned.
        """
        keys = RaggedArray.from_lists(tile["keys"])
        is_probe = tile["is_probe"].to_numpy()
        bit_masks = np.uint64(1) << (sets.values & 63)
        bit_sketches = _compute_parities(
            sets, self._n_parts(tile["band"].to_numpy()), bit_masks
        )
        bit_sketches = bit_sketches.reshape(len(sets), -1)
        build_side = keys.filter(~is_probe[keys.owners])
        order = np.argsort(build_side.values)
        build_keys = build_side.values[order]
        build_rows = build_side.owners[order]

        sizes = sets.lengths
        for probe in np.flatnonzero(is_probe):
            hit_starts = np.searchsorted(build_keys, keys[probe])
            n_hits = np.searchsorted(build_keys, keys[probe], side="right") - hit_starts
            matches = np.flatnonzero(
                np.bincount(build_rows[concat_ranges(hit_starts, n_hits)])
            )
            matches = matches[group_ids[matches] != group_ids[probe]]
            distance = np.bitwise_count(
                bit_sketches[matches] ^ bit_sketches[probe]
            ).sum(axis=1, dtype=np.int64)
            is_close = distance <= self._most_differences(sizes[matches] + sizes[probe])
            yield from (
                (probe, candidate)
                for candidate in matches[is_close][np.argsort(distance[is_close])]
            )

    def _most_differences(self, combined_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of two similar sets with this combined size."""
        return combined_size * (self.of - self.shared) // (self.of + self.shared)

    def _n_parts(self, band: np.ndarray) -> np.ndarray:
        max_differences = self._most_differences(2 << band.astype(np.int64))
        return (_PARTS_PER_DIFFERENCE * max_differences).astype(np.int64) + _EXTRA_PARTS


def _intersection_union_sizes(left: np.ndarray, right: np.ndarray) -> tuple[int, int]:
    """Return the intersection and union sizes of two sorted sets."""
    positions = np.minimum(np.searchsorted(left, right), len(left) - 1)
    n_intersection = np.count_nonzero(left[positions] == right)
    return n_intersection, len(left) + len(right) - n_intersection


def _normalize_pair_order(edges: list[tuple[int, int]]) -> pa.Table:
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"id1": endpoints.min(axis=1), "id2": endpoints.max(axis=1)})


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(sizes - 1)[1], _MIN_BAND).astype(np.int64)


def _compute_parities(
    sets: RaggedArray, n_parts: np.ndarray, xor_masks: np.ndarray
) -> np.ndarray:
    """Return the concatenated parts of all sets; each is the XOR of its shingles' `xor_masks`."""
    part_offsets = lengths_to_offsets(n_parts)
    set_idx = sets.owners
    # Sets are sorted, so the shingles of a part are contiguous.
    part_idx = part_offsets[set_idx] + scale_to_range(sets.values, n_parts[set_idx])
    run_starts = np.flatnonzero(run_start_mask(part_idx))
    parities = np.zeros(part_offsets[-1], np.uint64)
    parities[part_idx[run_starts]] = np.bitwise_xor.reduceat(xor_masks, run_starts)
    return parities
