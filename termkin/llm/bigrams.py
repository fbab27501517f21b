"""The count-based part of the language model's output layer, estimated from the full corpus.

A token's probability is its class probability times its probability within that class, both
conditioned on the previous token. Attention then reweights the classes using the rest of the
window, so it starts from a bigram baseline and uses its few parameters for longer-range context.
Classes group tokens with similar preceding contexts. On such direct connections, see Mikolov et
al., "Strategies for Training Large Scale Neural Network Language Models" (2011).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Absolute discounting: subtracted from each observed bigram count to reserve mass for unseen ones.
_DISCOUNT = 0.75
_CLUSTERING_PASSES = 12


def assign_embedding_rows(counts: np.ndarray, n_rows: int) -> np.ndarray:
    """Map each id to an embedding row. The most frequent ids get dedicated rows; the rest share."""
    rank = np.empty(len(counts), np.intp)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    n_shared = max(1, n_rows // 4)
    n_dedicated = n_rows - n_shared
    return np.where(rank < n_dedicated, rank, n_dedicated + rank % n_shared)


def bigram_indices(ids: np.ndarray, id_to_row: np.ndarray, n_rows: int) -> np.ndarray:
    """Return each token's flat index into a square matrix of (previous token's row, own row).

    Every text must end with the EOS id, which therefore also precedes each text's first token.
    """
    rows = id_to_row.take(ids)
    return np.roll(rows, 1) * n_rows + rows


@dataclass(frozen=True)
class ClassBigramModel:
    """A bigram model factored into class, embedding row within the class, and id within the row.

    `class_after[c, r]` is the probability of class c after row r. `row_after[r, s]` is the log10
    probability of row s within its class after row r. `share_of` is the log10 probability of each
    id within its row.
    """

    row_of: np.ndarray
    class_of: np.ndarray
    class_after: np.ndarray
    row_after: np.ndarray
    share_of: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, bigram_counts: np.ndarray, n_classes: int
    ) -> ClassBigramModel:
        """Fit from counts of ids and of `bigram_indices`. All-zero counts give a uniform model."""
        id_to_row = assign_embedding_rows(counts, len(bigram_counts))
        unigram_probs = (counts + 1) / (counts + 1).sum()
        row_probs = np.bincount(id_to_row, unigram_probs, len(bigram_counts))
        classes = _cluster_rows(bigram_counts, n_classes)

        probs = np.maximum(bigram_counts - _DISCOUNT, 0)
        probs += np.outer(
            _DISCOUNT * np.count_nonzero(bigram_counts, axis=1).clip(1), row_probs
        )
        probs /= probs.sum(axis=1, keepdims=True)
        class_probs = probs @ np.eye(n_classes)[classes]
        is_used = row_probs > 0
        np.divide(probs, class_probs[:, classes], out=probs, where=is_used)
        np.log10(probs, out=probs, where=is_used)
        return cls(
            id_to_row,
            classes[id_to_row],
            np.ascontiguousarray(class_probs.T, np.float32),
            probs.astype(np.float32),
            np.log10(unigram_probs / row_probs[id_to_row]),
        )

    def log10_shares(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability within its class, given the previous token."""
        indices = bigram_indices(ids, self.row_of, len(self.row_after))
        return self.row_after.take(indices) + self.share_of.take(ids)


def _cluster_rows(bigram_counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Assign each row a class by k-means on its distribution of preceding rows.

    The most frequent rows each seed a class and are pinned to it, so attention can distinguish them.
    """
    seed_rows = np.argsort(-bigram_counts.sum(axis=0), kind="stable")[:n_classes]
    centroids = bigram_counts[:, seed_rows]
    for _ in range(_CLUSTERING_PASSES):
        smoothed = centroids + 1 / len(bigram_counts)
        classes = (np.log(smoothed / smoothed.sum(axis=0)).T @ bigram_counts).argmax(
            axis=0
        )
        classes[seed_rows] = np.arange(len(seed_rows))
        centroids = bigram_counts @ np.eye(len(seed_rows))[classes]
    return classes
