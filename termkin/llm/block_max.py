"""Exact top-k cosine search over a block-max inverted index.

All posting lists are partitioned into blocks at the same example boundaries, and each block stores
the maximum weight of each term. These maxima give an upper bound on the score of any example in
the block, so a query can skip blocks that cannot beat its current k-th best match. See Ding and
Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from termkin.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

# Each match is packed into one sortable integer: the cosine in units of 2**-32 in the high bits,
# and the reversed example index in the low bits.
_FIXED_POINT_SCALE = 2**32
_MAX_EXAMPLES = 2**24

# Terms that occur in more than this fraction of a block's examples are stored as dense rows.
_DENSE_ROW_FRACTION = 1 / 12

_QUERY_BATCH_SIZE = 1024


class SparseVectors(NamedTuple):
    """Sparse vectors, stored as each vector's distinct terms and their positive weights."""

    terms: RaggedArray
    weights: np.ndarray

    def take(self, rows: np.ndarray) -> SparseVectors:
        """Return the vectors at the given row indices."""
        weights = RaggedArray(self.weights, self.terms.offsets).take(rows).values
        return SparseVectors(self.terms.take(rows), weights)


class _PostingsBlock:
    """Postings for one block of examples. Terms get block-local ids, with dense terms first."""

    def __init__(self, examples: np.ndarray, vectors: SparseVectors):
        terms, term_idx, counts = np.unique(
            vectors.terms.values, return_inverse=True, return_counts=True
        )
        freq_order = np.argsort(-counts, kind="stable")
        term_idx = np.argsort(freq_order)[term_idx]
        slots = vectors.terms.owners
        self.examples = examples
        self.terms = terms[freq_order]
        # The extra last entry is for term id -1, the sentinel for terms missing from the block.
        self.maxima = np.zeros(len(terms) + 1)
        np.maximum.at(self.maxima, term_idx, vectors.weights)

        n_dense = np.count_nonzero(counts > max(_DENSE_ROW_FRACTION * len(examples), 1))
        is_dense = term_idx < n_dense
        self._full_rows = np.zeros((n_dense, len(examples)))
        self._full_rows[term_idx[is_dense], slots[is_dense]] = vectors.weights[is_dense]
        sparse_idx = np.argsort(term_idx)[is_dense.sum() :]
        self._starts = lengths_to_offsets(counts[freq_order][n_dense:]).astype(np.int32)
        self._slots = slots[sparse_idx].astype(np.uint16)
        self._weights = vectors.weights[sparse_idx]

    def cosines(self, queries: SparseVectors, local_term_ids: np.ndarray) -> np.ndarray:
        """Compute the dot product of every query with every example in the block.

        `local_term_ids` maps each query term to its block-local id, or -1 if it is missing.
        """
        term_idx = local_term_ids.take(queries.terms.values)
        query_idx = queries.terms.owners
        n_dense, n_examples = self._full_rows.shape

        dense_idx = np.flatnonzero((term_idx >= 0) & (term_idx < n_dense))
        dense_queries = np.zeros((len(queries.terms), n_dense))
        dense_queries[query_idx[dense_idx], term_idx[dense_idx]] = queries.weights[
            dense_idx
        ]
        scores = dense_queries @ self._full_rows

        sparse_idx = np.flatnonzero(term_idx >= n_dense)
        sparse_rows = term_idx[sparse_idx] - n_dense
        starts = self._starts.take(sparse_rows)
        lengths = self._starts[1:].take(sparse_rows) - starts
        postings = concat_ranges(starts, lengths)
        flat_idx = np.repeat(
            query_idx[sparse_idx] * n_examples, lengths
        ) + self._slots.take(postings)
        products = np.repeat(queries.weights[sparse_idx], lengths) * self._weights.take(
            postings
        )
        np.add.at(scores.reshape(-1), flat_idx, products)
        return scores


class BlockMaxIndex:
    """Block-max index of unit-norm or zero sparse vectors with term ids below `n_terms`."""

    def __init__(self, vectors: SparseVectors, n_terms: int, block_size: int = 1024):
        if len(vectors.terms) > _MAX_EXAMPLES or block_size > 2**16:
            raise ValueError(
                f"an index holds {_MAX_EXAMPLES} examples in blocks of up to 65536"
            )
        self._n_terms = n_terms
        order = _order_by_similarity(vectors)
        groups = (
            order[start : start + block_size]
            for start in range(0, len(order), block_size)
        )
        self._blocks = [
            _PostingsBlock(examples, vectors.take(examples)) for examples in groups
        ]

    def search(
        self, queries: SparseVectors, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each query's k nearest examples, their cosines, and the total blocks read.

        Results are sorted by descending cosine, with ties broken by lowest example index. If fewer
        than k examples share a term with the query, results are padded with index -1 and cosine 0.
        """
        top_k = np.zeros((len(queries.terms), k), np.int64)
        n_read = 0
        for start in range(0, len(top_k), _QUERY_BATCH_SIZE):
            batch_top_k = top_k[start : start + _QUERY_BATCH_SIZE]
            n_read += self._improve(
                batch_top_k, queries.take(start + np.arange(len(batch_top_k)))
            )
        scores, reversed_idx = np.divmod(top_k, _MAX_EXAMPLES)
        return (
            np.where(scores > 0, _MAX_EXAMPLES - 1 - reversed_idx, -1),
            scores / _FIXED_POINT_SCALE,
            n_read,
        )

    def _improve(self, top_k: np.ndarray, queries: SparseVectors) -> int:
        """Update `top_k` in place from all unpruned blocks and return the number of blocks read.

        Each query starts with the blocks that have its highest upper bound.
        """
        # Dictionary-encode the query terms so each distinct term is looked up once per block.
        encoded = pa.array(queries.terms.values).dictionary_encode()
        term_to_code = np.full(self._n_terms, len(encoded.dictionary), np.int32)
        term_to_code[encoded.dictionary] = np.arange(len(encoded.dictionary))
        terms = RaggedArray(
            encoded.indices.to_numpy().astype(np.intp), queries.terms.offsets
        )
        queries = SparseVectors(terms, queries.weights)
        nonempty_idx = np.flatnonzero(terms.lengths)
        local_term_ids = np.full(
            (len(self._blocks), len(encoded.dictionary) + 1), -1, np.int32
        )
        bounds = np.zeros((len(top_k), len(self._blocks)))
        for block, block_term_ids, bound in zip(
            self._blocks, local_term_ids, bounds.T, strict=True
        ):
            block_term_ids[term_to_code.take(block.terms)] = np.arange(len(block.terms))
            term_bounds = queries.weights * block.maxima.take(block_term_ids).take(
                terms.values
            )
            bound[nonempty_idx] = np.ceil(
                np.add.reduceat(term_bounds, terms.offsets[nonempty_idx])
                * _FIXED_POINT_SCALE
            )

        is_max_bound = bounds == bounds.max(axis=1, initial=0, keepdims=True)
        n_read = 0
        for pass_mask in (is_max_bound, ~is_max_bound):
            for block_idx, block in enumerate(self._blocks):
                thresholds = np.maximum(top_k[:, -1] // _MAX_EXAMPLES, 1)
                rows = np.flatnonzero(
                    pass_mask[:, block_idx] & (bounds[:, block_idx] >= thresholds)
                )
                if len(rows):
                    n_read += len(rows)
                    cosines = block.cosines(
                        queries.take(rows), local_term_ids[block_idx]
                    )
                    can_improve = (
                        np.rint(cosines.max(axis=1) * _FIXED_POINT_SCALE)
                        >= thresholds[rows]
                    )
                    top_k[rows[can_improve]] = _merge_top_k(
                        top_k[rows[can_improve]], cosines[can_improve], block.examples
                    )
        return n_read


def _merge_top_k(
    top_k: np.ndarray, cosines: np.ndarray, examples: np.ndarray
) -> np.ndarray:
    scores = np.rint(cosines * _FIXED_POINT_SCALE).astype(np.int64)
    candidates = np.hstack(
        [top_k, scores * _MAX_EXAMPLES + (_MAX_EXAMPLES - 1 - examples)]
    )
    candidates.sort(axis=1)
    return candidates[:, : -top_k.shape[1] - 1 : -1]


def _order_by_similarity(vectors: SparseVectors) -> np.ndarray:
    """Return the indices of non-empty vectors, sorted by dominant term and then by term count.

    The dominant term contributes most to a vector's total similarity with all vectors. This order
    clusters similar examples into the same blocks, which keeps the upper bounds tight.
    """
    term_totals = np.bincount(vectors.terms.values, vectors.weights)
    pairs = zip(
        vectors.terms, RaggedArray(vectors.weights, vectors.terms.offsets), strict=True
    )
    dominant_terms = [
        terms[np.argmax(weights * term_totals[terms])]
        for terms, weights in pairs
        if len(terms)
    ]
    nonempty_idx = np.flatnonzero(vectors.terms.lengths)
    return nonempty_idx[
        np.lexsort((vectors.terms.lengths[nonempty_idx], dominant_terms))
    ]
