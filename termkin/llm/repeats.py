"""Exact substring deduplication across a corpus, using longest-previous-factor arrays.

A single suffix array would be many times the size of the corpus. However, suffixes can match only
if they have the same anchor (see `suffix_array`), so the array is partitioned into independent
cells and built only where it is needed:

1. A segment with a unique anchor matches nothing. This covers most of the text.
2. Identical segments are deduplicated to their first occurrence, regardless of their number.
3. Distinct segments that share an anchor have their suffixes sorted within a cell.

Segments are treated as equal if their anchors and 64-bit hashes match; cells compare raw bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termkin.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from termkin.llm.shared_keys import (
    PACKET_SCHEMA,
    pack_records,
    estimate_num_shards,
    filter_shared_records,
    find_shared_text_keys,
)
from termkin.llm.suffix_array import (
    SEGMENT_DTYPE,
    MIN_MATCH_LENGTH,
    SuffixArray,
    cut_segments,
)
from termkin.llm.tables import (
    repartition_if_small,
    deduplicate_by_id,
    unique_column_name,
)
from termkin.llm.texts import blockwise_udf, rebatch_by_size, to_struct_array
from termkin.operators.sizing import spread
from termkin.sources.scratch import materialize, materialize_result

# Hashing uses eight bytes per byte of text; at this block size the hashes fit in the CPU cache.
_BLOCK_BYTES = 2**16

_SPAN_SCHEMA = "doc_id long, start long, end long"
_RESULT_SCHEMA = "kept binary, removed array<struct<start: long, end: long>>"
_VARIANT_KEY_COLUMNS = ["anchor", "digest", "n_suffixes"]


def remove_repeated_spans(
    docs: DataFrame,
    length: int = 200,
    keep_first: bool = True,
    whole_characters: bool = True,
    name: str = "cut",
    suffixes_per_cell: int = 2**16,
) -> DataFrame:
    """Add or replace struct column `name` with the `kept` UTF-8 bytes and `removed` spans of `text`.

    A byte is removed if it is part of a `length`-byte substring that also starts earlier, either in
    a document with a smaller id or in the same document. If `keep_first` is false, any other
    occurrence counts. Matches may overlap but never cross documents, and are evaluated against the
    original input. With `whole_characters`, a character is removed only if all its bytes are, so
    `kept` is valid UTF-8.

    A null text is treated as empty, and long texts are not truncated. Rows with a null id are
    dropped, and duplicate ids resolve to the row with the greatest text. Other columns are passed
    through, and empty input gives empty output. `suffixes_per_cell` bounds task memory and does not
    affect the result.
    """
    docs = deduplicate_by_id(docs.drop(name))
    join_key = unique_column_name(docs, f"{name}_of")

    def collect_spans_by_doc() -> DataFrame:
        spans = find_repeated_spans(docs, length, keep_first, suffixes_per_cell)
        grouped_spans = spans.groupBy(F.col("doc_id").alias(join_key))
        return grouped_spans.agg(F.collect_list(F.struct("start", "end")).alias(name))

    spans = materialize_result(docs.sparkSession, collect_spans_by_doc)
    remove_spans_udf = blockwise_udf(
        partial(_remove_spans, whole_characters=whole_characters), _RESULT_SCHEMA
    )
    docs_with_spans = docs.join(spans, F.col("doc_id") == F.col(join_key), "left").drop(
        join_key
    )
    return docs_with_spans.withColumn(name, remove_spans_udf(_text_bytes(), name))


def deduplicate_substrings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Apply `remove_repeated_spans` to `text` and drop rows whose text was removed entirely."""
    result_col = unique_column_name(docs, "cut")
    kept_bytes = F.col(result_col)["kept"]
    is_unchanged = F.size(F.col(result_col)["removed"]) == 0
    return (
        remove_repeated_spans(docs, length, name=result_col)
        .filter(is_unchanged | (F.length(kept_bytes) > 0))
        .withColumn(
            "text",
            F.when(is_unchanged, F.col("text")).otherwise(kept_bytes.cast("string")),
        )
        .drop(result_col)
    )


def find_repeated_spans(
    docs: DataFrame,
    length: int = 200,
    keep_first: bool = True,
    suffixes_per_cell: int = 2**16,
) -> DataFrame:
    """Return byte ranges (doc_id, start, end) that cover exactly the repeated text.

    Ranges may overlap. Every document must have a unique, non-null id.
    """
    if length < MIN_MATCH_LENGTH:
        raise ValueError(f"length must be at least {MIN_MATCH_LENGTH}")
    docs = docs.select(F.col("doc_id").cast("long"), _text_bytes().alias("text"))
    n_shards = estimate_num_shards(docs)
    segment_fn = partial(cut_segments, length=length)
    segments = find_shared_text_keys(
        repartition_if_small(docs), segment_fn, SEGMENT_DTYPE, _BLOCK_BYTES, n_shards
    )
    spans, variants = _copies(segments, length, keep_first)
    cells, n_slices = _partition_into_cells(variants, docs, length, suffixes_per_cell)

    def find_cell_repeats(cell: pa.Table) -> pa.Table:
        suffix_array = SuffixArray(cell, length)
        is_repeat = suffix_array.longest_previous_factor() >= length
        if not keep_first:
            is_repeat |= suffix_array.longest_next_factor() >= length
        return suffix_array.spans(is_repeat)

    def find_first_occurrences(cell: pa.Table) -> pa.Table:
        return pa.table(
            pack_records(SuffixArray(cell, length).first_occurrences(), n_slices)
        )

    spans = spans.union(
        spread(cells, "cell")
        .groupBy("cell")
        .applyInArrow(find_cell_repeats, _SPAN_SCHEMA)
    )
    if not n_slices:
        return spans
    # A hot anchor is split over several cells, so first occurrences must be compared across cells.
    sliced_cells = spread(cells.filter("is_sliced"), "cell").groupBy("cell")
    first_occurrences = filter_shared_records(
        sliced_cells.applyInArrow(find_first_occurrences, PACKET_SCHEMA),
        SEGMENT_DTYPE,
        n_shards,
    )
    return spans.union(_copies(first_occurrences, length, keep_first)[0])


def _text_bytes() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def _copies(
    segments: DataFrame, length: int, keep_first: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of duplicate segments and the first occurrence of each distinct segment."""
    segments = materialize(segments)
    position = F.struct("doc_id", "start")
    variants = materialize(
        segments.groupBy(*_VARIANT_KEY_COLUMNS).agg(
            F.min(position).alias("first"), F.count("*").alias("n")
        )
    )
    duplicates = segments.join(
        variants.filter("n > 1 AND n_suffixes > 0"), _VARIANT_KEY_COLUMNS
    )
    if keep_first:
        duplicates = duplicates.filter(position != F.col("first"))
    end_expr = f"bigint(start) + n_suffixes + {length - 1} AS end"
    spans = duplicates.selectExpr("doc_id", "bigint(start) AS start", end_expr)
    return spans, variants.select(*_VARIANT_KEY_COLUMNS, "first.*")


def _partition_into_cells(
    variants: DataFrame, docs: DataFrame, length: int, suffixes_per_cell: int
) -> tuple[DataFrame, int]:
    """Return the variants that share an anchor, with `bytes` and `cell`, and the number of slices.

    A cell holds many anchors. A hot anchor with too many suffixes for one cell is salted across
    several.
    """
    shared_anchors = materialize(
        variants.groupBy("anchor")
        .agg(F.count("*").alias("n_variants"), F.sum("n_suffixes").alias("load"))
        .filter("n_variants > 1")
        .selectExpr("anchor", "load", f"ceil(load / {suffixes_per_cell}) AS n_slices")
    )
    total_suffixes, n_slices = shared_anchors.selectExpr(
        "sum(load)", "sum(if(n_slices > 1, n_slices, 0))"
    ).first()
    n_cells = math.ceil((total_suffixes or 1) / suffixes_per_cell)
    cell_expr = (
        f"(pmod(xxhash64(anchor), {n_cells}) + pmod(digest, n_slices)) % {n_cells}"
    )
    segment_expr = f"struct({cell_expr} AS cell, n_slices > 1 AS is_sliced, anchor, start, n_suffixes)"
    doc_segments = (
        variants.filter("n_suffixes > 0")
        .join(shared_anchors, "anchor")
        .groupBy("doc_id")
    )
    doc_segments = doc_segments.agg(F.expr(f"collect_list({segment_expr}) AS segments"))

    def extract_segment_bytes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, size=4 * _BLOCK_BYTES):
            texts = RaggedArray.from_binary(batch["text"])
            starts = RaggedArray.from_lists(batch["segments"], "start")
            segments = pa.RecordBatch.from_struct_array(batch["segments"].flatten())
            sizes = segments["n_suffixes"].to_numpy() + length - 1
            data = texts.values[
                concat_ranges(texts.offsets[starts.owners] + starts.values, sizes)
            ]
            segments = segments.append_column(
                "doc_id", batch["doc_id"].take(starts.owners)
            )
            yield segments.append_column(
                "bytes", RaggedArray(data, lengths_to_offsets(sizes)).to_binary()
            )

    schema = """cell long, is_sliced boolean, anchor long, start int, n_suffixes int,
                doc_id long, bytes binary"""
    return (
        materialize(
            docs.join(doc_segments, "doc_id").mapInArrow(extract_segment_bytes, schema)
        ),
        n_slices or 0,
    )


def _remove_spans(
    column: pa.Array, spans: pa.Array, whole_characters: bool
) -> pa.Array:
    """For each text, return the bytes outside its spans and the spans merged into maximal runs."""
    texts = RaggedArray.from_binary(column)
    starts, ends = (RaggedArray.from_lists(spans, field) for field in ("start", "end"))
    # Pad each text by one position so that runs in adjacent texts are never merged.
    row = starts.owners
    shift = texts.offsets[row] + row
    run_starts = np.sort(starts.values + shift)
    run_ends = np.sort(ends.values + shift)
    is_new_run = run_starts > np.append(-1, run_ends)[:-1]
    row = row[is_new_run]
    run_starts = run_starts[is_new_run] - row
    run_ends = run_ends[np.roll(is_new_run, -1)] - row
    if whole_characters:
        is_continuation = np.append(texts.values & 0xC0 == 0x80, False)
        is_continuation[texts.offsets] = False
        for _ in range(3):
            run_starts = run_starts + is_continuation[run_starts]
            run_ends = run_ends - is_continuation[run_ends]
    interval_lengths = np.diff(
        np.column_stack([run_starts, run_ends]).ravel(),
        prepend=0,
        append=len(texts.values),
    )
    keep_mask = np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
    run_lengths = RaggedArray(
        run_ends - run_starts,
        lengths_to_offsets(np.bincount(row, minlength=len(texts))),
    )
    kept = RaggedArray(
        texts.values[keep_mask],
        texts.offsets - lengths_to_offsets(run_lengths.values)[run_lengths.offsets],
    )
    removed = to_struct_array(
        start=run_starts - texts.offsets[row], end=run_ends - texts.offsets[row]
    )
    return to_struct_array(kept=kept.to_binary(), removed=run_lengths.to_lists(removed))
