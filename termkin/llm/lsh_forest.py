"""MinHash signatures and LSH forest candidate generation within a single task.

Each tree in the forest uses eight labels of a signature as a path. Sorting documents by path
flattens the tree, so documents with longer common prefixes sort closer together. Two documents
share a prefix of d labels with probability J**d, where J is their Jaccard similarity. See Bawa,
Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005).
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from termkin.llm.hashes import splitmix64
from termkin.llm.ragged import RaggedArray
from termkin.llm.shared_keys import to_records

# A document's path in one tree. `region` is the LSH bucket key, a hash of the tree index and the
# first four labels. `tail` packs the other four labels, the earliest in the most significant bits.
PATH_DTYPE = np.dtype([("region", "i8"), ("tail", "i8"), ("doc_id", "i8")])
LABEL_DTYPE = np.dtype("<u2")

REGION_DEPTH = 4
FULL_DEPTH = 8

# Sized so that a batch's hashes under all permutations fit in the CPU cache.
_SHINGLE_BATCH_SIZE = 512


class LSHForest:
    """An LSH forest sized for a target false negative rate.

    It has enough trees that a pair at the threshold shares no bucket with probability at most
    `miss_chance`. A tree splits further wherever more than `leaf_size` documents share a prefix.
    """

    def __init__(
        self, threshold: float, miss_chance: float, leaf_size: int, seed: int = 0
    ):
        if not 0 < threshold <= 1 or not 0 < miss_chance < 1 or leaf_size < 2:
            raise ValueError(
                "threshold and miss_chance must be shares, and leaf_size at least 2"
            )
        tree_miss_prob = max(1 - threshold**REGION_DEPTH, miss_chance)
        self.n_trees = math.ceil(math.log(miss_chance) / math.log(tree_miss_prob))
        self.n_labels = FULL_DEPTH * self.n_trees
        self.leaf_size = leaf_size
        self.least_agreement = _binomial_quantile(self.n_labels, threshold, miss_chance)
        self._multipliers = (
            splitmix64(np.arange(self.n_labels), seed).astype(np.uint32) | 1
        )

    def signatures(self, shingle_sets: RaggedArray) -> np.ndarray:
        """Return one MinHash signature per set, with a 16-bit label for each permutation."""
        min_hashes = np.full((len(shingle_sets), self.n_labels), 2**32 - 1, np.uint32)
        hashes = np.empty((_SHINGLE_BATCH_SIZE, self.n_labels), np.uint32)
        for row, shingles in zip(
            min_hashes,
            RaggedArray(
                shingle_sets.values.astype(np.uint32) | 1, shingle_sets.offsets
            ),
        ):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                batch = shingles[start : start + _SHINGLE_BATCH_SIZE, None]
                products = np.multiply(
                    batch, self._multipliers, out=hashes[: len(batch)]
                )
                np.minimum(row, products.min(axis=0), out=row)
        return splitmix64(min_hashes).astype(LABEL_DTYPE)

    def paths(self, doc_ids: np.ndarray, signatures: np.ndarray) -> np.ndarray:
        """Return one `PATH_DTYPE` record per document and tree."""
        path_halves = signatures.view("<u8").reshape(len(doc_ids), self.n_trees, 2)
        buckets = splitmix64(path_halves[..., 0] ^ splitmix64(np.arange(self.n_trees)))
        repeated_ids = np.repeat(doc_ids, self.n_trees)
        return to_records(
            PATH_DTYPE,
            region=buckets.ravel(),
            tail=path_halves[..., 1].ravel(),
            doc_id=repeated_ids,
        )

    def neighbors(self, buckets: np.ndarray, tails: np.ndarray) -> np.ndarray:
        """Return candidate pairs from sorted paths as (left index, right index, prefix length).

        A document's leaf is its shortest prefix of at least `REGION_DEPTH` labels that is shared
        by at most `leaf_size` documents. It is paired with every other document in that leaf, and
        with the next document in its bucket, which connects adjacent leaves. The number of
        candidates is therefore linear in the bucket size.
        """
        leaf_size = self.leaf_size
        overflow_depth = np.zeros(len(buckets) + leaf_size, np.int8)
        overflow_depth[leaf_size : len(buckets)] = _common_prefix_lengths(
            buckets, tails, leaf_size
        )
        max_overflow_depth = sliding_window_view(overflow_depth, leaf_size + 1).max(
            axis=1
        )
        leaf_depth = np.maximum(max_overflow_depth + 1, REGION_DEPTH)
        candidates = []
        for offset in range(1, leaf_size):
            prefix_lengths = _common_prefix_lengths(buckets, tails, offset)
            left_idx = np.flatnonzero(
                prefix_lengths
                >= (REGION_DEPTH if offset == 1 else leaf_depth[:-offset])
            )
            candidates.append(
                np.stack(
                    [left_idx, left_idx + offset, prefix_lengths[left_idx]], axis=1
                )
            )
        return np.concatenate(candidates)

    def may_be_similar(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the signature pairs with enough matching labels to be similar.

        A similar pair is rejected with probability at most `miss_chance`.
        """
        n_matches = (left == right).reshape(-1, self.n_labels).sum(axis=1)
        return n_matches >= self.least_agreement


def _common_prefix_lengths(
    buckets: np.ndarray, tails: np.ndarray, offset: int
) -> np.ndarray:
    """Return each path's common prefix length with the path `offset` ahead, or 0 across buckets."""
    diff_bits = (tails[offset:] ^ tails[:-offset]).view(np.uint64)
    tail_prefix_lengths = sum(
        (diff_bits >> shift == 0).astype(np.int8) for shift in (48, 32, 16, 0)
    )
    return (REGION_DEPTH + tail_prefix_lengths) * (
        buckets[offset:] == buckets[:-offset]
    )


def _binomial_quantile(n: int, p: float, tail_prob: float) -> int:
    """Return the largest k such that P(X < k) <= `tail_prob` for X ~ Binomial(n, p)."""
    if p == 1:
        return n

    def pmf(k: int) -> float:
        log_prob = k * math.log(p) + (n - k) * math.log1p(-p)
        return math.exp(math.log(math.comb(n, k)) + log_prob)

    return sum(cdf <= tail_prob for cdf in accumulate(map(pmf, range(n))))
