"""Task-local suffix arrays: split texts into segments, sort the suffixes and find repeats.

Suffixes are compared on their first `length` bytes only. A suffix's anchor is the smallest rolling
hash within those bytes (a minimizer: Roberts et al., 2004), so equal suffixes have the same anchor.
Adjacent suffixes usually share an anchor, and such a run is called a segment.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from termkin.llm.hashes import hash_byte_strings, rolling_hashes
from termkin.llm.ragged import RaggedArray, concat_ranges, run_start_mask
from termkin.llm.shared_keys import to_records

# A run of `n_suffixes` suffixes from offset `start` in a document; `digest` hashes the bytes covered.
SEGMENT_DTYPE = np.dtype(
    [
        ("anchor", "i8"),
        ("digest", "i8"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("n_suffixes", "i4"),
    ]
)

MIN_MATCH_LENGTH = 8

# Periodic text keeps the same anchor indefinitely, so segment length is capped.
_MAX_SEGMENT_SUFFIXES = 256


def cut_segments(docs: pa.RecordBatch, length: int) -> np.ndarray:
    """Split (doc_id, text) rows into segments covering each suffix of at least `length` bytes once.

    Suffixes in the same segment can match each other only if its anchor repeats within it. An
    extra empty segment is emitted for such an anchor so that it is never treated as unique.
    """
    texts = RaggedArray.from_binary(docs["text"])
    hash_width = max(
        (size for size in (16, 32) if 2 * size <= length), default=MIN_MATCH_LENGTH
    )
    hashes = rolling_hashes(texts.values, hash_width)
    anchors = _sliding_minimum(hashes, length - hash_width + 1)
    text_starts = texts.offsets[:-1]
    tail_starts = np.maximum(texts.offsets[1:] - length + 1, text_starts)
    bounds = np.concatenate(
        [np.flatnonzero(run_start_mask(anchors)), texts.offsets, tail_starts]
    )
    bounds.sort()
    bounds = bounds[run_start_mask(bounds)]
    doc_idx = np.searchsorted(text_starts, bounds[:-1], side="right") - 1
    n_segments = np.where(
        bounds[:-1] < tail_starts[doc_idx],
        -(-np.diff(bounds) // _MAX_SEGMENT_SUFFIXES),
        0,
    )
    start = np.repeat(bounds[:-1], n_segments) + _MAX_SEGMENT_SUFFIXES * concat_ranges(
        0, n_segments
    )
    n_suffixes = np.minimum(
        np.repeat(bounds[1:], n_segments) - start, _MAX_SEGMENT_SUFFIXES
    )
    doc_idx = np.repeat(doc_idx, n_segments)
    data = memoryview(texts.values)
    byte_spans = map(slice, start.tolist(), (start + n_suffixes + length - 1).tolist())
    segments = to_records(
        SEGMENT_DTYPE,
        anchor=anchors[start],
        digest=hash_byte_strings(data[span] for span in byte_spans),
        doc_id=docs["doc_id"].to_numpy()[doc_idx],
        start=start - text_starts[doc_idx],
        n_suffixes=n_suffixes,
    )
    repeated_anchors = _find_nearby_repeats(hashes, anchors[start])
    empty_segments = to_records(
        SEGMENT_DTYPE,
        anchor=repeated_anchors,
        digest=0,
        doc_id=0,
        start=0,
        n_suffixes=0,
    )
    return np.concatenate([segments, empty_segments])


class SuffixArray:
    """Suffix array over (anchor, doc_id, start, n_suffixes, bytes) rows, sorted to depth `length`.

    Suffixes are indexed in corpus order: by doc_id, then by position. `order` lists the indices in
    lexicographic order, and `common` is the longest common prefix (LCP) array for that order.
    """

    def __init__(self, segments: pa.Table, length: int):
        segments = segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        data = RaggedArray.from_binary(segments["bytes"])
        n_suffixes = segments["n_suffixes"].to_numpy()
        self.length = length
        self.anchor = np.repeat(segments["anchor"].to_numpy(), n_suffixes)
        self.doc_id = np.repeat(segments["doc_id"].to_numpy(), n_suffixes)
        self.start = concat_ranges(segments["start"].to_numpy(), n_suffixes)

        windows = np.lib.stride_tricks.sliding_window_view(data.values, length)
        positions = concat_ranges(data.offsets[:-1], n_suffixes)
        self.order = _lexicographic_argsort(windows, positions)
        self._sorted = windows[positions[self.order]]
        is_mismatch = np.ones((len(positions), length + 1), bool)
        np.not_equal(self._sorted[1:], self._sorted[:-1], out=is_mismatch[1:, :length])
        self.common = is_mismatch.argmax(axis=1)

    def longest_previous_factor(self) -> np.ndarray:
        """Return the length of each suffix's longest prefix that also starts earlier in the corpus.

        The best earlier match is the nearest smaller index on either side in lexicographic order;
        see Crochemore and Ilie, "Computing Longest Previous Factor in Linear Time" (2008).
        """
        return self._match_with_smaller(self.order)

    def longest_next_factor(self) -> np.ndarray:
        """Return the length of each suffix's longest prefix that also starts later in the corpus."""
        return self._match_with_smaller(-self.order)

    def spans(self, is_marked: np.ndarray) -> pa.Table:
        """Merge consecutive marked suffixes into (doc_id, start, end) byte spans."""
        doc_id = self.doc_id[is_marked]
        start = self.start[is_marked]
        is_first = run_start_mask(doc_id) | run_start_mask(
            start - np.arange(len(start))
        )
        end = start[np.roll(is_first, -1)] + self.length
        return pa.table(
            {"doc_id": doc_id[is_first], "start": start[is_first], "end": end}
        )

    def first_occurrences(self) -> np.ndarray:
        """Return each distinct suffix's first occurrence as its own segment, anchored by its hash."""
        is_first = (self.longest_previous_factor() < self.length)[self.order]
        suffixes = self.order[is_first]
        return to_records(
            SEGMENT_DTYPE,
            anchor=hash_byte_strings(self._sorted[is_first]),
            digest=self.anchor[suffixes],
            doc_id=self.doc_id[suffixes],
            start=self.start[suffixes],
            n_suffixes=1,
        )

    def _match_with_smaller(self, indices: np.ndarray) -> np.ndarray:
        left_lcp = _lcp_with_previous_smaller(indices, self.common)
        right_lcp = _lcp_with_previous_smaller(
            indices[::-1], np.roll(self.common, -1)[::-1]
        )
        match_lengths = np.empty_like(left_lcp)
        match_lengths[self.order] = np.maximum(left_lcp, right_lcp[::-1])
        return match_lengths


def _lexicographic_argsort(windows: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Argsort by the first eight bytes as an integer, comparing full strings only to break ties."""
    prefixes = windows[positions, :8].view(">u8").ravel().astype(np.uint64)
    order = np.argsort(prefixes)
    is_first = run_start_mask(prefixes[order])
    tied = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
    strings = windows[positions[order[tied]]].view(f"V{windows.shape[1]}").ravel()
    order[tied] = order[tied][np.argsort(strings, kind="stable")]
    return order


def _lcp_with_previous_smaller(indices: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Compute each entry's LCP with the nearest preceding smaller index, using pointer jumping."""
    pointers = np.arange(len(indices)) - 1
    match_lengths = lcp.copy()
    pending = np.arange(len(indices))
    while len(pending):
        pending = pending[
            (match_lengths[pending] > 0)
            & (indices[pointers[pending]] > indices[pending])
        ]
        skipped = pointers[pending]
        match_lengths[pending] = np.minimum(
            match_lengths[pending], match_lengths[skipped]
        )
        pointers[pending] = pointers[skipped]
    return match_lengths


def _find_nearby_repeats(hashes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Return the anchors that repeat within the maximum segment length."""
    positions = np.flatnonzero(hashes <= anchors.max(initial=0))
    positions = positions[np.argsort(hashes[positions], kind="stable")]
    is_repeat = ~run_start_mask(hashes[positions]) & (
        np.diff(positions, prepend=0) < _MAX_SEGMENT_SUFFIXES
    )
    return (
        np.intersect1d(hashes[positions[is_repeat]], anchors)
        if is_repeat.any()
        else anchors[:0]
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
