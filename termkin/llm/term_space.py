"""Convert texts to TF-IDF vectors over all their words, with discriminative terms boosted."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from termkin.llm.block_max import SparseVectors
from termkin.llm.hashes import hash_byte_strings
from termkin.llm.ragged import RaggedArray, lengths_to_offsets, run_start_mask
from termkin.llm.texts import split_words

# Multiplier applied to the inverse document frequency (IDF) of a discriminative term.
DISCRIMINATIVE_TERM_BOOST = 12

# Each word is also counted with suffixes of these lengths masked, so one example generalizes to its
# inflections. Stems keep the word's length, which avoids matching compounds with the same prefix.
_SUFFIX_LENGTHS = (1, 2, 3, 4)
_MIN_STEM_LENGTH = 3

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_TYPOGRAPHIC_MARKS = "¡¿«»‹›‘’‚“”„–—…"


class TermCounts(NamedTuple):
    """The distinct term ids of each text (`terms`) and their frequencies in it (`times`)."""

    terms: RaggedArray
    times: np.ndarray


def count_words_and_stems(texts: pa.Array) -> tuple[pa.Array, TermCounts]:
    """Return the vocabulary of lowercased words and stems (e.g. "los--") and the per-text counts."""
    vocabulary, words = split_normalized_words(texts)
    forms = [vocabulary, *(_stem_words(vocabulary, n) for n in _SUFFIX_LENGTHS)]
    encoded = pa.concat_arrays(forms).dictionary_encode()
    term_ids = (
        encoded.indices.fill_null(-1).to_numpy().reshape(len(forms), len(vocabulary))
    )
    return encoded.dictionary, _count_terms(words, term_ids)


def split_normalized_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Return the vocabulary, lowercased and without punctuation, and the word ids of each text."""
    data = RaggedArray.from_binary(texts)
    cleaned = np.frombuffer(
        data.values.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
    )
    raw_vocabulary, words = split_words(
        RaggedArray(cleaned, data.offsets).to_binary().view(pa.string())
    )
    normalized = pc.utf8_lower(pc.utf8_trim(raw_vocabulary, _TYPOGRAPHIC_MARKS))
    encoded = pc.if_else(pc.equal(normalized, ""), None, normalized).dictionary_encode()
    words = RaggedArray(
        encoded.indices.fill_null(-1).to_numpy().take(words.values), words.offsets
    )
    return encoded.dictionary, (
        words.filter(words.values >= 0) if encoded.null_count else words
    )


@dataclass(frozen=True)
class TermVocabulary:
    """A vocabulary of `n_telling` discriminative words and stems, followed by ordinary words."""

    terms: pa.Array
    n_telling: int

    def count(self, texts: pa.Array) -> TermCounts:
        """Count all words and discriminative stems. Unknown words get ids from `len(terms)` up."""
        vocabulary, words = split_normalized_words(texts)
        known_ids = self._numbers.get_indexer(_hash_words(vocabulary))
        term_ids = np.full((1 + len(_SUFFIX_LENGTHS), len(vocabulary)), -1, np.int32)
        term_ids[0] = np.where(
            known_ids >= 0, known_ids, len(self.terms) + np.arange(len(known_ids))
        )

        # Only the few words that share a prefix with a discriminative term need to be stemmed.
        discriminative = self.terms[: self.n_telling]
        candidates = np.flatnonzero(
            pc.is_in(_word_prefixes(vocabulary), _word_prefixes(discriminative))
        )
        for row, suffix_length in zip(term_ids[1:], _SUFFIX_LENGTHS, strict=True):
            row[candidates] = pc.index_in(
                _stem_words(vocabulary.take(candidates), suffix_length), discriminative
            ).fill_null(-1)
        return _count_terms(words, term_ids)

    def term_weights(self, doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        """Return boost * (1 + ln((1 + N) / (1 + df))) per term, plus a last entry for unknown words."""
        weights = 1 + np.log((1 + n_docs) / (1 + np.append(doc_freqs, 0)))
        weights[: self.n_telling] *= DISCRIMINATIVE_TERM_BOOST
        return weights

    @cached_property
    def _numbers(self) -> pd.Index:
        """Index of terms by 64-bit hash. Arrow would rebuild its hash table on every lookup."""
        return pd.Index(_hash_words(self.terms))


def to_unit_vectors(counts: TermCounts, term_weights: np.ndarray) -> SparseVectors:
    """L2-normalize (1 + ln count) * term weight per text. Unknown words only affect the norm."""
    weights = np.log(counts.times, dtype=float)
    weights += 1
    weights *= term_weights.take(counts.terms.values, mode="clip")
    for row in RaggedArray(weights, counts.terms.offsets):
        row /= np.sqrt(row @ row)
    is_known = counts.terms.values < len(term_weights) - 1
    if is_known.all():
        return SparseVectors(counts.terms, weights)
    return SparseVectors(counts.terms.filter(is_known), weights[is_known])


def _count_terms(words: RaggedArray, term_ids: np.ndarray) -> TermCounts:
    """Count terms per text. Row 0 of `term_ids` has each word's id, later rows its stem ids or -1."""
    text_keys = words.owners << 32
    with_stems = np.flatnonzero((term_ids[1:] >= 0).any(axis=0).take(words.values))
    stem_ids = term_ids[1:].take(words.values[with_stems], axis=1)
    stem_pairs = (text_keys[with_stems] | stem_ids)[stem_ids >= 0]
    pairs = np.append(text_keys | term_ids[0].take(words.values), stem_pairs)
    pairs.sort()
    run_starts = np.flatnonzero(run_start_mask(pairs))
    pairs, term_freqs = pairs[run_starts], np.diff(
        run_starts, append=len(pairs)
    ).astype(np.int32)
    offsets = lengths_to_offsets(np.bincount(pairs >> 32, minlength=len(words)))
    return TermCounts(RaggedArray(pairs.astype(np.int32), offsets), term_freqs)


def _hash_words(words: pa.Array) -> np.ndarray:
    return hash_byte_strings(RaggedArray.from_binary(words).to_bytes())


def _word_prefixes(words: pa.Array) -> pa.Array:
    return pc.utf8_slice_codeunits(words, 0, _MIN_STEM_LENGTH)


def _stem_words(words: pa.Array, suffix_length: int) -> pa.Array:
    """Mask each word's suffix with dashes; return null where the stem would be too short."""
    prefixes = pc.utf8_slice_codeunits(words, 0, -suffix_length)
    stems = pc.binary_join_element_wise(prefixes, "-" * suffix_length, "")
    return pc.if_else(
        pc.greater_equal(pc.utf8_length(prefixes), _MIN_STEM_LENGTH), stems, None
    )
