"""Tokenize the same bytes with a byte-level BPE and a SentencePiece model inside a Spark task.

Both libraries report token offsets, but only at character granularity: tokens that share a
multibyte character each span the whole character, and byte-fallback pieces have empty spans except
for the last one. Their spans are therefore used as coarse boundaries, and the tokens' decoded bytes
determine the boundaries within a character.

Texts are first split at positions that are guaranteed token boundaries for both tokenizers, and
only pieces that the worker has not cached are passed to the libraries.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import cached_property
from itertools import chain
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from termkin.llm.ragged import RaggedArray, lengths_to_offsets
from termkin.llm.subwords import (
    DEFAULT_TOKENIZER,
    PieceCache,
    SubwordTokenizer,
    join_pieces,
    split_pieces,
    resolve_tokenizer_path,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"

# A model that round-trips this text neither normalizes characters nor strips whitespace.
_NORMALIZATION_TEST_TEXT = " Ａ  ﬁ\t é "

# An input must start with a space and at least one more byte. Other pieces get this prefix.
_DUMMY_PREFIX = b" a"

# Each token is packed into 32 bits, from low to high: id, a flag for tokenizer B, byte length.
_ID_BITS = 23
_SIZE_SHIFT = 24


class Tokens(NamedTuple):
    """The token ids of each text and the byte length of each token."""

    ids: RaggedArray
    sizes: np.ndarray


def refine_end_offsets(
    coarse_ends: np.ndarray, ids: np.ndarray, token_bytes: RaggedArray
) -> np.ndarray:
    """Return each token's end byte offset, given offsets that are exact at character boundaries."""
    starts_mid_char = token_bytes.values[token_bytes.offsets[ids]] & 0xC0 == 0x80
    ends_mid_char = np.roll(starts_mid_char, -1)
    exact_indices = np.flatnonzero(~ends_mid_char)
    next_exact = exact_indices[lengths_to_offsets(~ends_mid_char)[:-1]]
    decoded_ends = np.cumsum(token_bytes.lengths[ids])
    return coarse_ends[next_exact] - (decoded_ends[next_exact] - decoded_ends)


class TokenizerPair:
    """A byte-level BPE (A) and a SentencePiece model (B), which can be broadcast together."""

    def __init__(self, tokenizer_json: str, model_proto: bytes):
        processor = SentencePieceProcessor(model_proto=model_proto)
        a_token_bytes = SubwordTokenizer(tokenizer_json).spellings
        b_token_bytes = _build_piece_bytes(processor)
        if (
            b_token_bytes.take(
                processor.encode(_NORMALIZATION_TEST_TEXT)
            ).values.tobytes()
            != f" {_NORMALIZATION_TEST_TEXT}".encode()
        ):
            raise ValueError(
                "the model must add one space and otherwise leave texts as they are"
            )
        if len(split_pieces(b_token_bytes)) > len(b_token_bytes):
            raise ValueError("the model has pieces that span several words")
        self._spellings = (a_token_bytes, b_token_bytes)
        self.n_ids = max(map(len, self._spellings))
        if self.n_ids > 2 ** _ID_BITS or any(
            s.lengths.max() > 255 for s in self._spellings
        ):
            raise ValueError(
                f"vocabularies may hold {2**_ID_BITS} tokens of up to 255 bytes"
            )
        self.id_type = np.dtype("<u2" if self.n_ids <= 2**16 else "<u4")
        self._definition = tokenizer_json
        self._model = model_proto
        self._cache = PieceCache()

    @classmethod
    def load(
        cls, tokenizer_path: str | None = None, model_path: str | None = None
    ) -> TokenizerPair:
        """Load both tokenizers, by default from the files in $TOKENIZER_DIR."""
        tokenizer_json = resolve_tokenizer_path(
            tokenizer_path, DEFAULT_TOKENIZER
        ).read_text(encoding="utf-8")
        return cls(
            tokenizer_json,
            resolve_tokenizer_path(model_path, DEFAULT_MODEL).read_bytes(),
        )

    def encode(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Encode each text, prefixed with a space, with both A and B.

        Special tokens are treated as plain text. A text yields no tokens if it is empty or does
        not round-trip through both tokenizers.
        """
        # B treats its space marker as a space, so text containing that character never round-trips.
        should_skip = pc.or_(
            pc.equal(texts, ""), pc.match_substring(texts, _SPACE_MARKER)
        )
        prefixed = pc.if_else(
            should_skip, "", pc.binary_replace_slice(texts, 0, 0, " ")
        )
        prefixed = RaggedArray.from_binary(prefixed)
        records = self._cache.encode(prefixed, self._encode_pieces)
        covered_bytes = np.diff(
            lengths_to_offsets(records.values >> _SIZE_SHIFT)[records.offsets]
        )
        is_complete = covered_bytes == 2 * prefixed.lengths
        if not is_complete.all():
            records = records.filter(is_complete[records.owners])

        def unpack_tokens(packed: RaggedArray) -> Tokens:
            ids = (packed.values % 2**_ID_BITS).astype(self.id_type)
            return Tokens(
                RaggedArray(ids, packed.offsets),
                (packed.values >> _SIZE_SHIFT).astype(np.uint8),
            )

        is_b = records.values & 2**_ID_BITS != 0
        b_records = records.filter(is_b)
        return unpack_tokens(
            RaggedArray(records.values[~is_b], records.offsets - b_records.offsets)
        ), unpack_tokens(b_records)

    @cached_property
    def _a(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # A post-processor may trim whitespace from the offsets.
        tokenizer.post_processor = None
        tokenizer.encode_special_tokens = True
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return tokenizer

    @cached_property
    def _b(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    def _encode_pieces(self, pieces: RaggedArray) -> RaggedArray:
        """Return each piece's packed tokens, A's before B's, or none unless both round-trip it."""
        is_word = (pieces.values[pieces.offsets[:-1]] == 0x20) & (pieces.lengths > 1)
        segments = _interleave_rows(
            RaggedArray.from_bytes([_DUMMY_PREFIX, b""]).take(is_word.astype(int)),
            pieces,
        )
        strings = join_pieces(segments.merge(np.arange(0, len(segments) + 1, 2)))
        encodings = []
        is_lossless = np.ones(len(pieces), bool)
        for tokenizer_idx, get_spans in enumerate((self._a_spans, self._b_spans)):
            token_bytes = self._spellings[tokenizer_idx]
            ids, coarse_ends = _concat_encodings(
                map(get_spans, strings), strings.offsets
            )
            bounds = np.append(0, refine_end_offsets(coarse_ends, ids, token_bytes))
            records = (
                ids | tokenizer_idx << _ID_BITS | np.diff(bounds) << _SIZE_SHIFT
            ).astype("<u4")
            piece_records = RaggedArray(
                records, np.searchsorted(bounds, segments.offsets)
            )
            piece_records = piece_records.take(np.arange(1, len(segments), 2))
            decoded = token_bytes.expand(
                RaggedArray(piece_records.values % 2**_ID_BITS, piece_records.offsets)
            )
            is_lossless &= np.array(
                pc.equal(decoded.to_binary(), pieces.to_binary()), bool
            )
            encodings.append(piece_records)
        combined = _interleave_rows(*encodings).merge(
            np.arange(0, 2 * len(pieces) + 1, 2)
        )
        return combined.filter(is_lossless[combined.owners])

    def _a_spans(self, string: np.ndarray) -> tuple[list[int], np.ndarray]:
        """Return A's token ids and the byte offset at which each token's last character ends."""
        encoding = self._a.encode(string.tobytes().decode(), add_special_tokens=False)
        character_starts = np.append(np.flatnonzero(string & 0xC0 != 0x80), len(string))
        return encoding.ids, character_starts[_span_end_offsets(encoding.offsets)]

    def _b_spans(self, string: np.ndarray) -> tuple[list[int], np.ndarray]:
        """Return B's token ids and end byte offsets. B adds the leading space itself."""
        spans = self._b.encode(string[1:].tobytes(), return_type="offset_mapping")
        return spans["ids"], 1 + _span_end_offsets(spans["offsets"])


def _build_piece_bytes(model: SentencePieceProcessor) -> RaggedArray:
    def decode_piece(piece_id: int) -> bytes:
        piece = model.id_to_piece(piece_id)
        is_byte = model.is_byte(piece_id)
        return (
            bytes.fromhex(piece[3:5])
            if is_byte
            else piece.replace(_SPACE_MARKER, " ").encode()
        )

    return RaggedArray.from_bytes(
        [decode_piece(piece_id) for piece_id in range(model.get_piece_size())]
    )


def _span_end_offsets(spans: list[tuple[int, int]]) -> np.ndarray:
    return np.fromiter(map(itemgetter(1), spans), np.int64, len(spans))


def _concat_encodings(
    encodings: Iterable[tuple[list[int], np.ndarray]], starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the ids and end offsets of consecutive strings, shifting each by its start."""
    parts = [
        np.stack([ids, ends + start]) for (ids, ends), start in zip(encodings, starts)
    ]
    return tuple(np.hstack([np.empty((2, 0)), *parts]).astype(np.int64))


def _interleave_rows(first: RaggedArray, second: RaggedArray) -> RaggedArray:
    """Interleave the rows of two arrays of equal length."""
    order = np.arange(2 * len(first)).reshape(2, -1).T.ravel()
    return RaggedArray.concatenate([first, second]).take(order)
