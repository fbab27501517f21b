"""Find the records with duplicate keys among a very large number of small records.

A corpus has dozens of hashed keys per kilobyte, and most are unique. As Spark rows they would cost
more than the text itself, so they are shuffled as binary packets of raw records, grouped by shard,
and only records with a duplicate key are converted to rows.

Hot keys are salted to avoid skew: when a key repeats within a task's records, one record goes to
the key's own shard, and the rest, already flagged as duplicates, are spread across all shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from termkin.llm.hashes import scale_to_range, splitmix64
from termkin.llm.ragged import RaggedArray, run_start_mask
from termkin.llm.tables import estimate_num_partitions
from termkin.llm.texts import rebatch_by_size

PACKET_SCHEMA = "shard long, is_shared boolean, records binary"

# Amount of text whose records are sorted in memory at once, both before and after the shuffle.
_TEXT_BYTES_PER_SHARD = 2**23


def find_shared_text_keys(
    docs: DataFrame,
    make_records: Callable[[pa.RecordBatch], np.ndarray],
    record_dtype: np.dtype,
    block_bytes: int,
    n_shards: int,
) -> DataFrame:
    """Apply `make_records` to blocks of documents and return the records with a duplicate key."""

    def build_packets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, size=_TEXT_BYTES_PER_SHARD):
            records = [
                make_records(block)
                for block in rebatch_by_size([batch], size=block_bytes)
            ]
            yield pack_records(np.concatenate(records), n_shards)

    return filter_shared_records(
        docs.mapInArrow(build_packets, PACKET_SCHEMA), record_dtype, n_shards
    )


def estimate_num_shards(docs: DataFrame) -> int:
    """Estimate the number of shards needed for the keys of these documents."""
    return estimate_num_partitions(docs, _TEXT_BYTES_PER_SHARD)


def pack_records(records: np.ndarray, n_shards: int) -> pa.RecordBatch:
    """Hash-partition NumPy records into binary packets, using the first field as the key."""
    keys = records[records.dtype.names[0]]
    order, is_first, is_shared = _sort_and_flag_duplicates(keys)
    hashes = splitmix64(keys[order])
    hashes[~is_first] += splitmix64(np.flatnonzero(~is_first))
    packet_ids = 2 * scale_to_range(hashes, n_shards) + is_shared
    packet_order = np.argsort(packet_ids)
    packet_ids = packet_ids[packet_order]
    starts = np.flatnonzero(run_start_mask(packet_ids))
    payloads = RaggedArray(
        records.take(order[packet_order]), np.append(starts, len(records))
    )
    shard, shared_flag = np.divmod(packet_ids[starts], 2)
    return pa.record_batch(
        {
            "shard": shard,
            "is_shared": shared_flag.astype(bool),
            "records": payloads.to_binary(),
        }
    )


def filter_shared_records(
    packets: DataFrame, record_dtype: np.dtype, n_shards: int
) -> DataFrame:
    """Shuffle packets by shard and return one row per record whose key occurs more than once."""
    schema = pa.schema(
        [(name, pa.from_numpy_dtype(record_dtype[name])) for name in record_dtype.names]
    )

    def unpack_duplicates(shard: pa.Table) -> pa.Table:
        payloads = RaggedArray.from_binary(shard["records"], record_dtype)
        order, _, is_shared = _sort_and_flag_duplicates(
            payloads.values[record_dtype.names[0]]
        )
        is_shared |= np.repeat(shard["is_shared"].to_numpy(), payloads.lengths)[order]
        duplicates = payloads.values.take(order[is_shared])
        return pa.table(
            [duplicates[name].copy() for name in record_dtype.names], schema=schema
        )

    shards = packets.repartition(n_shards, "shard").groupBy("shard")
    return shards.applyInArrow(unpack_duplicates, from_arrow_schema(schema))


def to_records(record_dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from one array per field. Hashes keep their bits in signed fields."""
    records = np.empty(len(fields[record_dtype.names[0]]), record_dtype)
    for name in record_dtype.names:
        records[name] = fields[name]
    return records


def _sort_and_flag_duplicates(
    keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order and, in that order, masks of first occurrences and duplicated keys."""
    order = np.argsort(keys)
    is_first = run_start_mask(keys[order])
    return order, is_first, ~(is_first & np.roll(is_first, -1))
