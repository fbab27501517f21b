"""Variable-length rows stored as flat values and offsets, used in tasks for texts, ids and sets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive range, followed by the total length."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


class RaggedArray:
    """A ragged array in which row i is `values[offsets[i]:offsets[i + 1]]`.

    Every value belongs to a row.
    """

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values, self.offsets = values, offsets

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> RaggedArray:
        """View an Arrow string or binary column as rows of `dtype`; nulls become empty rows."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(
        cls, column: pa.Array | pa.ChunkedArray, field: str | None = None
    ) -> RaggedArray:
        """Build from an Arrow column of numeric lists, or from one `field` of lists of structs.

        Nulls become empty rows.
        """
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        values = column.flatten().field(field) if field else column.flatten()
        return cls(
            values.to_numpy(),
            lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy()),
        )

    @classmethod
    def from_bytes(
        cls, rows: Sequence[bytes], dtype: DTypeLike = np.uint8
    ) -> RaggedArray:
        """Build from a sequence of byte strings, one per row."""
        values = np.frombuffer(b"".join(rows), dtype)
        return cls(
            values,
            lengths_to_offsets(np.fromiter(map(len, rows), np.int64))
            // values.itemsize,
        )

    @classmethod
    def concatenate(cls, arrays: Sequence[RaggedArray]) -> RaggedArray:
        """Concatenate the rows of all arrays, in order."""
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]),
            lengths_to_offsets(lengths),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> RaggedArray:
        """Select rows by index."""
        return RaggedArray.from_binary(self.to_binary().take(rows), self.values.dtype)

    def expand(self, index_groups: RaggedArray) -> RaggedArray:
        """For each group of row indices, concatenate those rows into a single row."""
        return self.take(index_groups.values).merge(index_groups.offsets)

    def merge(self, boundaries: np.ndarray) -> RaggedArray:
        """Concatenate the rows between each pair of consecutive boundaries into a single row."""
        return RaggedArray(self.values, self.offsets[boundaries])

    def filter(self, mask: np.ndarray) -> RaggedArray:
        """Keep only the values where `mask` is true, preserving the number of rows."""
        return RaggedArray(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def append(self, value: int, count: int = 1) -> RaggedArray:
        """Return a copy with `value` appended to each row `count` times."""
        values = np.insert(self.values, self.offsets[1:].repeat(count), value)
        return RaggedArray(values, self.offsets + count * np.arange(len(self.offsets)))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights` by row, given one weight per value."""
        return np.bincount(self.owners, weights, minlength=len(self)).astype(np.float64)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary column holding the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    def to_bytes(self) -> np.ndarray:
        """Return the rows as byte strings."""
        return self.to_binary().to_numpy(zero_copy_only=False)

    def to_lists(self, values: pa.Array) -> pa.Array:
        """Build an Arrow list column from this array's offsets and the given `values`."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)
