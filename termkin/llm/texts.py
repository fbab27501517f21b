"""Helpers for processing text in size-bounded Arrow batches and splitting it into words."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from termkin.llm.ragged import RaggedArray, run_start_mask

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Approximate amount of text a task processes at once. A single longer text is never split.
BLOCK_BYTES = 2**21


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def block_slices(texts: pa.Array, size: int = BLOCK_BYTES) -> list[slice]:
    """Return row slices that split a string or binary array into blocks of about `size` bytes."""
    starts = RaggedArray.from_binary(texts).offsets[:-1]
    bounds = np.flatnonzero(run_start_mask(starts // size)).tolist() or [0]
    return [slice(*pair) for pair in pairwise([*bounds, len(texts)])]


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `size` bytes of `column`."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in block_slices(batch[column], size))
    _release_memory()


def blockwise_udf(
    func: Callable[..., pa.Array], return_type: str, size: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF that runs on blocks of about `size` bytes of its first column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in block_slices(columns[0], size):
                yield func(*(column[row_slice] for column in columns))
        _release_memory()

    # Spark would re-evaluate a deterministic UDF for each filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.record_batch(fields).to_struct_array()


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split on whitespace and return the ASCII-lowercased vocabulary and each text's word ids."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = word_lists.flatten().dictionary_encode()
    word_ids = RaggedArray(
        encoded.indices.to_numpy(), word_lists.offsets.to_numpy().astype(np.int64)
    )
    is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
    return encoded.dictionary, (
        word_ids if is_word.all() else word_ids.filter(is_word[word_ids.values])
    )


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object from this package. Workers retain it and its caches for a stage."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def _release_memory() -> None:
    """Free unused Arrow memory. Spark reuses workers, and idle ones would stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class _CloudpickleWrapper:
    """Serialize with cloudpickle; a broadcast's plain pickle would make executors import the class."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)
