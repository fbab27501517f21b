"""Weighted k-nearest-neighbor classification of texts, with calibrated scores."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from termkin.llm.block_max import BlockMaxIndex
from termkin.llm.ragged import RaggedArray, lengths_to_offsets
from termkin.llm.term_space import TermCounts, TermVocabulary, to_unit_vectors
from termkin.llm.texts import to_struct_array

# Prior weight for the clean class, so that distant neighbors alone cannot flag a text as toxic.
VOTE_SMOOTHING = 4

# Added to the vote fraction of both classes, so that a few noisy votes barely change the odds.
SLACK_FRACTION = 0.3


@dataclass(frozen=True)
class KNNClassifier:
    """A k-NN classifier over labelled examples sorted by id, weighting votes by squared cosine."""

    space: TermVocabulary
    term_weights: np.ndarray
    doc_ids: np.ndarray
    is_toxic: np.ndarray
    counts: TermCounts
    k: int

    def judge(self, texts: pa.Array, curve: np.ndarray) -> pa.Array:
        """Return each text's calibrated `score`, discriminative `terms` and `neighbors`."""
        counts = self.space.count(texts)
        indices, cosines, _ = self._index.search(
            to_unit_vectors(counts, self.term_weights), self.k
        )
        neighbor_indices = RaggedArray(
            indices[indices >= 0], lengths_to_offsets((indices >= 0).sum(axis=1))
        )
        neighbors = to_struct_array(
            doc_id=self.doc_ids[neighbor_indices.values],
            is_toxic=self.is_toxic[neighbor_indices.values],
            cosine=cosines[indices >= 0],
        )
        discriminative_terms = counts.terms.filter(
            counts.terms.values < self.space.n_telling
        )
        return to_struct_array(
            score=_sigmoid(np.polyval(curve, self._votes(indices, cosines))),
            terms=discriminative_terms.to_lists(
                self.space.terms.take(discriminative_terms.values)
            ),
            neighbors=neighbor_indices.to_lists(neighbors),
        )

    def votes_of_others(self, texts: pa.Array, example_ids: np.ndarray) -> np.ndarray:
        """Return leave-one-out log-odds, excluding each example from its own neighbors."""
        vectors = to_unit_vectors(self.space.count(texts), self.term_weights)
        indices, cosines, _ = self._index.search(vectors, self.k + 1)
        is_other = self.doc_ids[indices] != example_ids[:, None]
        return self._votes(
            indices, cosines * (is_other & (np.cumsum(is_other, axis=1) <= self.k))
        )

    @cached_property
    def _index(self) -> BlockMaxIndex:
        """Build the index lazily on the worker, since the counts are much smaller to broadcast."""
        return BlockMaxIndex(
            to_unit_vectors(self.counts, self.term_weights), len(self.space.terms)
        )

    def _votes(self, indices: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the smoothed log-odds of toxic versus clean votes for each text."""
        # The appended label is for index -1, which pads short neighbor lists and has zero weight.
        weights = cosines**2
        is_toxic = np.append(self.is_toxic, False)
        toxic_fraction = (weights * is_toxic[indices]).sum(axis=1) / (
            weights.sum(axis=1) + VOTE_SMOOTHING
        )
        return np.log(
            (toxic_fraction + SLACK_FRACTION) / (1 - toxic_fraction + SLACK_FRACTION)
        )


def fit_platt_scaling(
    log_odds: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit the slope and intercept of a logistic calibration curve, following Platt (1999)."""
    n_toxic = is_toxic.sum()
    n_clean = (~is_toxic).sum()
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.vander(log_odds, 2)
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = _sigmoid(features @ coefficients)
        hessian = features.T * (weights * probs * (1 - probs)) @ features
        gradient = features.T @ (weights * (targets - probs))
        step = np.linalg.solve(hessian + 1e-6 * np.eye(2), gradient)
        coefficients += step / max(1.0, np.abs(step).max() / 2)
    return coefficients


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
