"""Binary file formats of the token store, and lookup by key without Spark.

    tokens/<shard>-<attempt>.bin    raw little-endian token ids, in ascending doc_id order
    index/<part>-<attempt>.mph      an 8-byte length, a minimal perfect hash of that length,
                                    then one INDEX_ENTRY_DTYPE record per key, at the key's slot
    catalog/<attempt>/shards/       Parquet: shard, file, n_tokens, id_bytes, first_token
    catalog/<attempt>/parts/        Parquet: part, n_parts, file
    catalog/<attempt>.complete      commit marker, written last

Each task or job attempt writes to unique file names, and readers use only the files listed in the
committed catalog. A failed task or an interrupted run therefore never exposes a partial file.
"""

from __future__ import annotations

import re
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem

from termkin.llm.hashes import splitmix64
from termkin.llm.perfect_hash import PerfectHash
from termkin.llm.ragged import RaggedArray, lengths_to_offsets, run_start_mask

CATALOG_DIR = "catalog"
INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u4"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<i8")]
)

_LENGTH_BYTES = 8
_FINGERPRINT_SEED = 1_000_003


class TokenReader:
    """Constant-time random access to the documents in a token store, for training data loaders.

    Once an index part's hash function is loaded, a lookup takes two reads: the entry and the ids.
    """

    def __init__(self, store_uri: str):
        self._folder = store_uri
        catalog_uri = _latest_complete_catalog(store_uri)
        self._shards = {
            row["shard"]: row for row in _read_rows(f"{catalog_uri}/shards")
        }
        self._parts = {row["part"]: row for row in _read_rows(f"{catalog_uri}/parts")}
        self._n_parts = max((row["n_parts"] for row in self._parts.values()), default=1)
        self._loaded: dict[int, IndexPart] = {}

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not in the store."""
        part = zlib.crc32(str(doc_id).encode()) % self._n_parts
        if part not in self._parts:
            return None
        if part not in self._loaded:
            self._loaded[part] = IndexPart(
                f"{self._folder}/{self._parts[part]['file']}"
            )
        _, entries = self._loaded[part].find(np.array([doc_id], np.int64))
        if not len(entries):
            return None
        shard = self._shards[entries["shard"][0]]
        uri = f"{self._folder}/{shard['file']}"
        return read_ids(uri, shard["id_bytes"], entries["offset"], entries["n_tokens"])[
            0
        ]


class IndexPart:
    """Reader for one index file. Only its hash function is held in memory."""

    def __init__(self, uri: str):
        self._uri = uri
        with _open_input_file(uri) as file:
            header_length = int.from_bytes(file.read(_LENGTH_BYTES), "little")
            self._function = PerfectHash.from_bytes(file.read(header_length))
        self._entries_start = _LENGTH_BYTES + header_length

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys found and their entries. The false positive rate is 1 in 2**32."""
        slots = self._function.slots(keys)
        keys, slots = keys[slots >= 0], slots[slots >= 0]
        if not len(keys):
            return keys, np.empty(0, INDEX_ENTRY_DTYPE)
        first_slot = int(slots.min())
        n_slots = int(slots.max() - slots.min()) + 1
        with _open_input_file(self._uri) as file:
            start = self._entries_start + first_slot * INDEX_ENTRY_DTYPE.itemsize
            entries = np.frombuffer(
                file.read_at(n_slots * INDEX_ENTRY_DTYPE.itemsize, start),
                INDEX_ENTRY_DTYPE,
            )
        entries = entries[slots - first_slot]
        is_match = entries["fingerprint"] == _fingerprints(keys)
        return keys[is_match], entries[is_match]


def create(
    store_uri: str, subdir: str, file_number: int, extension: str
) -> tuple[str, pa.NativeFile]:
    """Create a file unique to this attempt; return its store-relative path and output stream."""
    relative_path = f"{subdir}/{file_number:06d}-{uuid.uuid4().hex[:12]}.{extension}"
    file_system, root = _resolve_uri(store_uri)
    file_system.create_dir(f"{root}/{subdir}")
    return relative_path, file_system.open_output_stream(f"{root}/{relative_path}")


def write_index_part(store_uri: str, part: int, locations: pa.Table) -> str:
    """Write an index file for (doc_id, shard, offset, n_tokens) rows and return its relative path."""
    keys = locations["doc_id"].to_numpy()
    perfect_hash = PerfectHash.build(keys)
    slots = perfect_hash.slots(keys)
    entries = np.empty(len(keys), INDEX_ENTRY_DTYPE)
    entries["fingerprint"][slots] = _fingerprints(keys)
    for field in INDEX_ENTRY_DTYPE.names[1:]:
        entries[field][slots] = locations[field].to_numpy()
    header = perfect_hash.to_bytes()
    relative_path, file = create(store_uri, "index", part, "mph")
    with file:
        file.write(
            len(header).to_bytes(_LENGTH_BYTES, "little") + header + entries.tobytes()
        )
    return relative_path


def read_ids(
    uri: str, id_bytes: int, offsets: np.ndarray, lengths: np.ndarray
) -> RaggedArray:
    """Read ranges of a shard, measured in tokens. Adjacent ranges are coalesced into one read."""
    bounds = lengths_to_offsets(lengths)
    run_starts = np.flatnonzero(run_start_mask(offsets - bounds[:-1]))
    run_lengths = np.diff(bounds[run_starts], append=bounds[-1])
    with _open_input_file(uri) as file:
        byte_ranges = zip(
            (run_lengths * id_bytes).tolist(),
            (offsets[run_starts] * id_bytes).tolist(),
            strict=True,
        )
        data = b"".join(file.read_at(size, start) for size, start in byte_ranges)
    if len(data) != bounds[-1] * id_bytes:
        raise OSError(f"{uri} is shorter than its index says")
    return RaggedArray(np.frombuffer(data, f"<u{id_bytes}"), bounds)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return splitmix64(keys, _FINGERPRINT_SEED).astype(np.uint32)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _open_input_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


def _latest_complete_catalog(store_uri: str) -> str:
    file_system, path = _resolve_uri(f"{store_uri}/{CATALOG_DIR}")
    files = file_system.get_file_info(FileSelector(path, allow_not_found=True))
    markers = [file.base_name for file in files if file.extension == "complete"]
    if not markers:
        raise FileNotFoundError(f"no finished store in {store_uri}")
    return f"{store_uri}/{CATALOG_DIR}/{max(markers).removesuffix('.complete')}"


def _read_rows(uri: str) -> list[dict]:
    file_system, path = _resolve_uri(uri)
    return pq.read_table(path, filesystem=file_system).to_pylist()
