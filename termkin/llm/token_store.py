"""Write a corpus as raw token ids with a minimal perfect hash index, and read it by key.

See `token_files` for the file formats. Tasks access the files through PyArrow, so the folder must
be on a file system that PyArrow supports and that all executors share.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termkin.llm.ragged import RaggedArray, lengths_to_offsets, run_start_mask
from termkin.llm.subwords import ID_DTYPE, SubwordTokenizer
from termkin.llm.tables import doc_id_bucket, deduplicate_by_id, estimate_num_partitions
from termkin.llm.texts import rebatch_by_size, share, sanitize_text
from termkin.llm.token_files import (
    CATALOG_DIR,
    IndexPart,
    create,
    read_ids,
    write_index_part,
)
from termkin.operators.sizing import get_task_count
from termkin.sources.folders import qualify_path, list_names
from termkin.sources.scratch import materialize, scratch_scope
from termkin.sources.store import Store

_LOCATION_SCHEMA = "doc_id long, shard int, offset long, n_tokens long"
_IDS_PER_READ = 2**21


class TokenStore:
    """A committed token store in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = qualify_path(spark, folder)
        catalog = Store(spark, f"{folder}/{CATALOG_DIR}")
        self.parts = catalog.read("parts")
        self.shards = catalog.read("shards")

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer: SubwordTokenizer,
        end_id: int,
        text_per_shard: int = 2**24,
        keys_per_part: int = 2**16,
    ) -> TokenStore:
        """Tokenize (doc_id, text), append `end_id` to each document, and write to `folder`.

        Shards are range-partitioned by doc_id, and each covers about `text_per_shard` bytes of
        text. A null or empty text is stored as just the end id, and long texts are not truncated.
        Rows with a null id are dropped, and duplicate ids keep the row with the greatest text.
        Other columns are ignored. An empty input produces a store with no keys.

        The folder may contain only leftovers from an interrupted run, which are ignored.
        """
        spark = docs.sparkSession
        catalog = Store(spark, f"{folder}/{CATALOG_DIR}")
        if not 0 <= end_id < tokenizer.size:
            raise ValueError(
                f"end_id must be one of the tokenizer's {tokenizer.size} ids"
            )
        if catalog.versions() or set(list_names(spark, folder)) - {
            "tokens",
            "index",
            CATALOG_DIR,
        }:
            raise FileExistsError(f"{folder} holds a finished store or other files")
        uri = qualify_path(spark, folder)
        with scratch_scope(spark):
            docs = docs.select(
                F.col("doc_id").cast("long"), sanitize_text().alias("text")
            )
            docs = deduplicate_by_id(docs)
            partitioned = docs.repartitionByRange(
                estimate_num_partitions(docs, text_per_shard), "doc_id"
            )
            locations = _write_shards(
                partitioned.sortWithinPartitions("doc_id"), uri, tokenizer, end_id
            )
            shards = locations.groupBy("shard", "file").agg(
                F.sum("n_tokens").alias("n_tokens")
            )
            cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("shard"))
            shards = shards.withColumns(
                {
                    "id_bytes": F.lit(tokenizer.narrow_type.itemsize),
                    "first_token": cumulative_tokens - F.col("n_tokens"),
                }
            )
            catalog.publish_all(
                shards=shards, parts=_write_index(locations, uri, keys_per_part)
            )
        return cls(spark, folder)

    def locate(self, keys: DataFrame) -> DataFrame:
        """Return (doc_id, shard, offset, n_tokens) for each distinct `doc_id` in the store."""
        folder = self.folder

        def lookup_locations(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part_keys in _split_batch(
                    batch, run_start_mask(batch["part"].to_numpy())
                ):
                    part = IndexPart(f"{folder}/{part_keys['file'][0]}")
                    found_ids, entries = part.find(part_keys["doc_id"].to_numpy())
                    fields = {
                        name: entries[name].copy() for name in entries.dtype.names[1:]
                    }
                    yield pa.record_batch({"doc_id": found_ids, **fields})

        n_parts = self.parts.agg(F.max("n_parts")).first()[0] or 1
        keys = keys.select(F.col("doc_id").cast("long")).dropna().distinct()
        bucketed_keys = keys.withColumn("part", doc_id_bucket(n_parts)).hint(
            "rebalance", "part"
        )
        return (
            bucketed_keys.join(self.parts, "part")
            .sortWithinPartitions("part")
            .mapInArrow(lookup_locations, _LOCATION_SCHEMA)
        )

    def read(self, keys: DataFrame) -> DataFrame:
        """Return (doc_id, start, ids) for each distinct `doc_id` in the store.

        `start` is the total token count of all preceding documents, and `ids` are little-endian
        unsigned 32-bit integers. Only the requested ranges are read.
        """
        folder = self.folder

        def read_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in chain.from_iterable(map(_split_into_read_batches, batches)):
                offsets = batch["offset"].to_numpy()
                lengths = batch["n_tokens"].to_numpy()
                uri = f"{folder}/{batch['file'][0]}"
                ids = read_ids(uri, batch["id_bytes"][0].as_py(), offsets, lengths)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "start": batch["first_token"].to_numpy() + offsets,
                        "ids": RaggedArray(
                            ids.values.astype(ID_DTYPE), ids.offsets
                        ).to_binary(),
                    }
                )

        return (
            self.locate(keys)
            .repartition(get_task_count(keys), "shard")
            .join(self.shards.drop("n_tokens"), "shard")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(read_tokens, "doc_id long, start long, ids binary")
        )


def _write_shards(
    docs: DataFrame, folder: str, tokenizer: SubwordTokenizer, end_id: int
) -> DataFrame:
    """Write each partition as a shard and return the location of each document."""
    tokenizer_bc = share(docs.sparkSession, tokenizer)
    id_type = tokenizer.narrow_type

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = rebatch_by_size(batches)
        first_block = next(blocks, None)
        if first_block is None:
            return
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        file_name, file = create(folder, "tokens", shard, "bin")
        with file:
            for block in chain([first_block], blocks):
                ids = tokenizer_bc.value.encode(
                    RaggedArray.from_binary(block["text"])
                ).append(end_id)
                file.write(ids.values.astype(id_type).tobytes())
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"],
                        "shard": np.full(len(ids), shard, np.int32),
                        "offset": tokens_written + ids.offsets[:-1],
                        "n_tokens": ids.lengths,
                        "file": pa.repeat(file_name, len(ids)),
                    }
                )
                tokens_written += len(ids.values)

    return materialize(
        docs.mapInArrow(write_partition, f"{_LOCATION_SCHEMA}, file string")
    )


def _write_index(places: DataFrame, folder: str, keys_per_part: int) -> DataFrame:
    n_parts = max(get_task_count(places), math.ceil(places.count() / keys_per_part))

    def write_part(rows: pa.Table) -> pa.Table:
        part = rows["part"][0].as_py()
        file_name = write_index_part(folder, part, rows)
        return pa.table({"part": [part], "n_parts": [n_parts], "file": [file_name]})

    parts = (
        places.drop("file").withColumn("part", doc_id_bucket(n_parts)).groupBy("part")
    )
    return parts.applyInArrow(write_part, "part long, n_parts long, file string")


def _split_into_read_batches(places: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Split sorted locations into single-shard batches that are small enough to read at once."""
    read_index = lengths_to_offsets(places["n_tokens"].to_numpy())[:-1] // _IDS_PER_READ
    return _split_batch(
        places, run_start_mask(places["shard"].to_numpy()) | run_start_mask(read_index)
    )


def _split_batch(rows: pa.RecordBatch, start_mask: np.ndarray) -> list[pa.RecordBatch]:
    bounds = [*np.flatnonzero(start_mask).tolist(), len(rows)]
    return [rows[start:end] for start, end in pairwise(bounds)]
