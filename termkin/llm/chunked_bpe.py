"""BPE encoding and decoding, with chunk-level deduplication of the encoding work.

Texts are split by content-defined chunking: a rolling hash picks boundaries from nearby bytes only,
so copies, boilerplate and quotations produce the same chunks at any offset. Repeated chunks are
encoded once for the whole corpus. A boundary may fall inside a word, so the text around it is then
re-encoded, expanding outward until the result matches the chunks' own token ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from termkin.llm.hashes import rolling_hashes
from termkin.llm.ragged import RaggedArray
from termkin.llm.subwords import ID_DTYPE, SubwordTokenizer, split_pieces
from termkin.llm.tables import (
    repartition_if_small,
    unique_column_name,
    with_struct_fields,
)
from termkin.llm.texts import (
    blockwise_udf,
    rebatch_by_size,
    share,
    to_struct_array,
    sanitize_text,
)
from termkin.operators.joins import lookup_join
from termkin.sources.scratch import materialize, materialize_result

_HASH_WINDOW_BYTES = 16
_MIN_CHUNK_BYTES = 32

# Hashing uses eight bytes per input byte; this batch size keeps the working set in the CPU cache.
_HASH_BATCH_SIZE = 2**15

# Number of text key bits used by the Bloom filter, which caps its broadcast at 4M entries.
_BLOOM_FILTER_BITS = 22


def encode_documents(
    docs: DataFrame,
    tokenizer: SubwordTokenizer,
    chunk_bytes: int = 512,
    round_trip: bool = False,
) -> DataFrame:
    """Add or replace `ids`: the token ids of `text`, as little-endian unsigned 32-bit integers.

    `chunk_bytes` is the average chunk size and does not affect the ids. Repeated chunks are encoded
    once, materialized and joined back; rows without any are encoded in place. Null or empty text
    produces no ids, long texts are not truncated, and empty input produces empty output. Rows are
    processed independently, so duplicates and rows with null ids are preserved.

    `round_trip` also adds or replaces `decoded`, the text decoded from the ids. This uses half as
    many Python workers as a separate call to `decode_documents`.
    """
    spark, docs = docs.sparkSession, repartition_if_small(docs)
    tokenizer_bc = share(spark, tokenizer)
    key_col, count_col, chunks_col = (
        unique_column_name(docs, name) for name in ("text_key", "n_rows", "reused")
    )
    chunks_by_text = materialize_result(
        spark, lambda: _group_chunks_by_text(docs, tokenizer_bc, chunk_bytes)
    )
    chunks_by_text = chunks_by_text.toDF(key_col, count_col, chunks_col)
    candidates, unmatched = _split_by_bloom_filter(
        docs.withColumn(key_col, F.xxhash64(sanitize_text())), chunks_by_text, key_col
    )
    candidates = lookup_join(
        candidates, chunks_by_text, [key_col], "left", fact_rows=count_col
    )
    rows = unmatched.unionByName(candidates, allowMissingColumns=True)

    def encode(texts: pa.Array, chunks: pa.Array) -> pa.Array:
        ids_by_digest = dict(
            zip(
                *(field.to_pylist() for field in chunks.flatten().flatten()),
                strict=True,
            )
        )
        ids = encode_in_chunks(
            RaggedArray.from_binary(texts),
            tokenizer_bc.value,
            ids_by_digest,
            chunk_bytes,
        )
        decoded = (
            tokenizer_bc.value.decode(ids)
            if round_trip
            else pa.nulls(len(ids), pa.string())
        )
        return to_struct_array(ids=ids.to_binary(), decoded=decoded)

    encoded = blockwise_udf(encode, "ids binary, decoded string")(
        sanitize_text(), chunks_col
    )
    fields = ["ids", "decoded"] if round_trip else ["ids"]
    return with_struct_fields(rows, encoded, fields).drop(
        key_col, count_col, chunks_col
    )


def decode_documents(encoded: DataFrame, tokenizer: SubwordTokenizer) -> DataFrame:
    """Add or replace `text` by decoding each row's `ids`. Null ids decode to an empty string."""
    tokenizer_bc = share(encoded.sparkSession, tokenizer)

    def decode(ids: pa.Array) -> pa.Array:
        return tokenizer_bc.value.decode(RaggedArray.from_binary(ids, ID_DTYPE))

    return encoded.withColumn("text", blockwise_udf(decode, "string")("ids"))


def find_shared_chunks(
    docs: DataFrame, tokenizer_bc: Broadcast, chunk_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return one (digest, ids, count) row per repeated chunk, and the locations of all chunks.

    Counting uses digests only. Each repeated chunk's text is then extracted from one occurrence.
    """
    texts = docs.select(sanitize_text().alias("text")).withColumn(
        "text_key", F.xxhash64("text")
    )

    def locate_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            batch_texts = RaggedArray.from_binary(batch["text"])
            chunks = split_chunks(batch_texts, chunk_bytes)
            text_idx = (
                np.searchsorted(batch_texts.offsets, chunks.offsets[:-1], side="right")
                - 1
            )
            starts = chunks.offsets[:-1] - batch_texts.offsets[text_idx]
            columns = [
                _chunk_digests(chunks),
                batch["text_key"].take(text_idx),
                starts,
                chunks.lengths,
            ]
            yield pa.record_batch(
                columns, names=["digest", "text_key", "start", "size"]
            )

    def encode(chunk_texts: pa.Array) -> pa.Array:
        chunks = RaggedArray.from_binary(chunk_texts)
        return to_struct_array(
            digest=_chunk_digests(chunks),
            ids=tokenizer_bc.value.encode(chunks).to_binary(),
        )

    locations = texts.mapInArrow(
        locate_chunks, "digest binary, text_key long, start long, size long"
    )
    locations = materialize(locations)
    counts = materialize(locations.groupBy("digest").count().filter("count > 1"))
    source_locations = materialize(
        lookup_join(locations, counts, ["digest"], fact_rows="count").dropDuplicates(
            ["digest"]
        )
    )
    # The digest is recomputed from the extracted text, so a text_key collision cannot assign the
    # wrong ids to a chunk.
    chunk_text = F.expr(
        "make_valid_utf8(string(substring(binary(text), int(start) + 1, int(size))))"
    )
    shared_chunks = (
        _split_by_bloom_filter(texts, source_locations, "text_key")[0]
        .distinct()
        .join(source_locations, "text_key")
        .select(
            blockwise_udf(encode, "digest binary, ids binary")(chunk_text).alias(
                "chunk"
            ),
            "count",
        )
    )
    return materialize(shared_chunks.select("chunk.*", "count")), locations


def split_chunks(texts: RaggedArray, chunk_bytes: int) -> RaggedArray:
    """Split texts into content-defined chunks that respect text and UTF-8 character boundaries."""

    def find_boundaries(start: int) -> np.ndarray:
        batch = texts.values[:-1][
            start : start + _HASH_BATCH_SIZE + _HASH_WINDOW_BYTES - 1
        ]
        is_boundary = (
            rolling_hashes(batch, _HASH_WINDOW_BYTES) <= (2**64 - 1) // chunk_bytes
        )
        return start + _HASH_WINDOW_BYTES + np.flatnonzero(is_boundary)

    boundaries = np.concatenate(
        [*map(find_boundaries, range(0, len(texts.values) + 1, _HASH_BATCH_SIZE))]
    )
    text_start = texts.offsets[
        np.searchsorted(texts.offsets, boundaries, side="right") - 1
    ]
    is_char_start = texts.values[boundaries] & 0xC0 != 0x80
    boundaries = boundaries[
        is_char_start & (boundaries - text_start >= _MIN_CHUNK_BYTES)
    ]
    boundaries = boundaries[np.diff(boundaries, prepend=0) >= _MIN_CHUNK_BYTES]
    return RaggedArray(texts.values, np.union1d(boundaries, texts.offsets))


def encode_in_chunks(
    texts: RaggedArray,
    tokenizer: SubwordTokenizer,
    ids_by_digest: Mapping[bytes, bytes],
    chunk_bytes: int,
) -> RaggedArray:
    """Encode each text chunk by chunk, reusing cached ids from `ids_by_digest` where available."""
    chunks = split_chunks(texts, chunk_bytes)
    boundaries = np.setdiff1d(chunks.offsets, texts.offsets)
    cached_ids = [
        ids_by_digest.get(xxh3_128_digest(chunk)) for chunk in chunks.to_bytes()
    ]
    new_ids = iter(
        tokenizer.encode(
            chunks.take(np.flatnonzero([not ids for ids in cached_ids]))
        ).to_bytes()
    )
    initial_ids = b"".join(ids or next(new_ids) for ids in cached_ids)
    pieces = split_pieces(texts)
    piece_ids = _reencode_boundaries(
        np.frombuffer(initial_ids, ID_DTYPE), pieces, boundaries, tokenizer
    )
    return piece_ids.merge(np.searchsorted(pieces.offsets, texts.offsets))


def _group_chunks_by_text(
    docs: DataFrame, tokenizer_bc: Broadcast, chunk_bytes: int
) -> DataFrame:
    """Return the key, estimated row count and shared chunks of each text that has shared chunks."""
    shared_chunks, locations = find_shared_chunks(docs, tokenizer_bc, chunk_bytes)
    counts = materialize(shared_chunks.select("digest", "count"))
    occurrences = lookup_join(locations, counts, ["digest"], fact_rows="count").groupBy(
        "text_key", "digest"
    )
    occurrences = occurrences.agg(F.count("*").alias("n_rows"))
    return (
        lookup_join(
            materialize(occurrences), shared_chunks, ["digest"], fact_rows="count"
        )
        .groupBy("text_key")
        .agg(
            F.min("n_rows").alias("n_rows"),
            F.expr("collect_list(struct(digest, ids)) AS chunks"),
        )
    )


def _split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, key_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches in `lookup_df` and definite misses, without a shuffle."""
    bucket_col = unique_column_name(rows, "hole")
    bloom_filter = materialize(
        lookup_df.select(
            F.pmod(key_col, 2**_BLOOM_FILTER_BITS).alias(bucket_col)
        ).distinct()
    )
    join_condition = F.pmod(key_col, 2**_BLOOM_FILTER_BITS) == F.col(bucket_col)
    return tuple(
        rows.join(F.broadcast(bloom_filter), join_condition, how)
        for how in ("semi", "anti")
    )


def _chunk_digests(chunks: RaggedArray) -> pa.Array:
    return pa.array(map(xxh3_128_digest, chunks.to_bytes()), pa.binary())


def _reencode_boundaries(
    initial_ids: np.ndarray,
    pieces: RaggedArray,
    boundaries: np.ndarray,
    tokenizer: SubwordTokenizer,
) -> RaggedArray:
    """Return each piece's ids, re-encoding boundary pieces and the neighbors of any that change."""
    versions = [tokenizer.regroup(initial_ids, pieces)]
    latest_idx = np.arange(len(pieces))
    pending = np.unique(np.searchsorted(pieces.offsets, boundaries, side="right") - 1)
    while len(pending):
        reencoded = tokenizer.encode(pieces.take(pending))
        changed = pending[reencoded.to_bytes() != versions[0].take(pending).to_bytes()]
        latest_idx[pending] = sum(map(len, versions)) + np.arange(len(pending))
        versions.append(reencoded)
        neighbors = np.union1d(changed - 1, changed + 1).clip(0, len(pieces) - 1)
        pending = neighbors[latest_idx[neighbors] == neighbors]
    return RaggedArray.concatenate(versions).take(latest_idx)
