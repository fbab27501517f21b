"""Batched byte-level BPE tokenization that produces the same ids as the tokenizers library.

No token spans a boundary where whitespace follows non-whitespace or punctuation follows a letter.
Texts are split into pieces at those boundaries. Most pieces repeat, so they are cached per worker
and only cache misses are passed to the library.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from termkin.llm.ragged import RaggedArray, lengths_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Tables store a text's token ids as one binary value of little-endian unsigned 32-bit integers.
ID_DTYPE = np.dtype("<u4")

_MAX_CACHED_PIECES = 690_000
_MAX_CACHED_PIECE_BYTES = 64
_PIECES_PER_STRING = 128
_STRINGS_PER_CALL = 64

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

# Bytes that map to themselves in a vocabulary file; the rest map to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def split_pieces(texts: RaggedArray) -> RaggedArray:
    """Split the bytes into pieces at text boundaries and at guaranteed token boundaries."""
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    is_boundary[
        multibyte_ends[np.isin(data[multibyte_ends - 1], _UNICODE_SPACE_BYTES)] + 1
    ] = False
    is_letter = (data[:-1] | 0x20) - ord("a") < 26
    is_boundary[1:-1] |= is_letter & ((data[1:] == ord(",")) | (data[1:] == ord(".")))
    is_boundary[texts.offsets] = True
    return RaggedArray(data, np.flatnonzero(is_boundary))


def join_pieces(pieces: RaggedArray) -> RaggedArray:
    """Concatenate a bounded number of pieces per string, only where no token can span the join."""
    concatenated = RaggedArray(pieces.values, pieces.offsets[[0, -1]])
    is_boundary = ~np.isin(
        pieces.offsets, split_pieces(concatenated).offsets, kind="table"
    )
    is_boundary[::_PIECES_PER_STRING] = is_boundary[-1] = True
    return pieces.merge(np.flatnonzero(is_boundary))


def resolve_tokenizer_path(path: str | None, default_name: str) -> Path:
    """Return `path` if given, otherwise `$TOKENIZER_DIR/<default_name>`."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)


class PieceCache:
    """Bounded cache that maps short pieces to their encoded 32-bit values."""

    def __init__(self):
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, texts: RaggedArray, encode_pieces: Callable[[RaggedArray], RaggedArray]
    ) -> RaggedArray:
        """Encode each text piece by piece, passing only the cache misses to `encode_pieces`."""
        pieces = split_pieces(texts)
        dict_array = pieces.to_binary().dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        cached_ids = RaggedArray.from_binary(
            pa.array([*map(self._known.get, distinct)], "binary"), ID_DTYPE
        )
        misses = np.flatnonzero(cached_ids.lengths == 0)
        new_pieces = RaggedArray.from_binary(dict_array.dictionary.take(misses))
        new_ids = encode_pieces(new_pieces)
        to_cache = np.flatnonzero(new_pieces.lengths <= _MAX_CACHED_PIECE_BYTES)
        to_cache = to_cache[: _MAX_CACHED_PIECES - len(self._known)]
        self._known.update(
            zip(
                distinct[misses[to_cache]],
                new_ids.take(to_cache).to_bytes(),
                strict=True,
            )
        )

        row_idx = np.arange(len(cached_ids))
        row_idx[misses] = len(cached_ids) + np.arange(len(misses))
        offsets = np.searchsorted(pieces.offsets, texts.offsets)
        return RaggedArray.concatenate([cached_ids, new_ids]).expand(
            RaggedArray(row_idx[dict_array.indices], offsets)
        )


class SubwordTokenizer:
    """A byte-level BPE tokenizer that can be broadcast. It never truncates or pads."""

    def __init__(self, config_json: str):
        config = json.loads(config_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_standard = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
            "add_prefix_space"
        )
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or not is_standard
            or config["normalizer"]
        ):
            raise ValueError(
                "the tokenizer must be byte-level BPE that leaves texts as they are"
            )
        for token in config["added_tokens"]:
            n_pieces = len(
                split_pieces(RaggedArray.from_bytes([f"a{token['content']}.".encode()]))
            )
            if n_pieces > 1 or token["lstrip"] or token["rstrip"]:
                raise ValueError(
                    f"the added token {token['content']!r} could span several words"
                )
        self._definition = config_json
        self._added = {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        self._cache = PieceCache()
        self.size = max(chain(config["model"]["vocab"].values(), self._added)) + 1

    @classmethod
    def load(cls, path: str | None = None) -> SubwordTokenizer:
        """Load a tokenizer file, defaulting to `$TOKENIZER_DIR/byte_bpe_50k.json`."""
        return cls(
            resolve_tokenizer_path(path, DEFAULT_TOKENIZER).read_text(encoding="utf-8")
        )

    @property
    def narrow_type(self) -> np.dtype:
        """The smallest dtype, uint16 or uint32, that fits every token id."""
        return np.dtype("<u2") if self.size <= 2**16 else ID_DTYPE

    @cached_property
    def spellings(self) -> RaggedArray:
        """The raw bytes of each token, indexed by token id."""
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_decoder = {0x100 + i: byte for i, byte in enumerate(non_printable)}
        token_bytes = [b""] * self.size
        for token, token_id in self._tokenizer.get_vocab(
            with_added_tokens=False
        ).items():
            token_bytes[token_id] = token.translate(byte_decoder).encode("latin-1")
        for token_id, token in self._added.items():
            token_bytes[token_id] = token.encode()
        return RaggedArray.from_bytes(token_bytes)

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Encode each UTF-8 text as token ids, without adding special tokens."""
        return self._cache.encode(texts, self._encode_pieces)

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of ids. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        texts = self.spellings.expand(ids.filter(ids.values < self.size)).to_bytes()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def regroup(self, ids: np.ndarray, spans: RaggedArray) -> RaggedArray:
        """Group a flat array of token ids by the byte span in which each token starts."""
        starts = lengths_to_offsets(self.spellings.lengths[ids])
        return RaggedArray(ids, np.searchsorted(starts, spans.offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_pieces(self, pieces: RaggedArray) -> RaggedArray:
        """Encode pieces, concatenated where safe, since one call per piece takes twice as long."""
        strings = [text.decode() for text in join_pieces(pieces).to_bytes()]
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(
                strings[start : start + _STRINGS_PER_CALL], add_special_tokens=False
            )
            for start in range(0, len(strings), _STRINGS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_DTYPE
        )
        return self.regroup(ids, pieces)
