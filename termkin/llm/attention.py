"""A causal self-attention network over subword ids, implemented in NumPy to run within one task.

A single attention head with a residual connection reads a window of tokens and predicts the class
of each next token. The distribution within that class is conditioned on the previous token (see
`bigrams`), so a prediction needs only a softmax over a few dozen classes yet still covers the full
vocabulary. See Vaswani et al., "Attention Is All You Need" (2017), and Goodman, "Classes for Fast
Maximum Entropy Training" (2001).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from termkin.llm.bigrams import ClassBigramModel
from termkin.llm.ragged import RaggedArray, concat_ranges

# Up to this many rows, BLAS multiplies narrow matrices without copying them first.
_TOKENS_PER_BATCH = 3840

# Logits are clipped to this bound, so softmax does not need to find and subtract the maximum.
_SCORE_BOUND = 20.0

# Number of scaling-and-squaring steps in the float32 approximation of exp.
_EXP_SQUARING_STEPS = 7

# Attention must learn more slowly than the other weights, or it saturates on early patterns.
_QUERY_SCALE = 1 / 256


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions. Scoring windows span `context` tokens and start every `stride` tokens."""

    context: int = 16
    stride: int = 12
    width: int = 16
    n_classes: int = 48
    n_embeddings: int = 2048

    def __post_init__(self):
        if not 0 < self.stride <= self.context:
            raise ValueError("stride must be between 1 and context")


class Weights(NamedTuple):
    """Views into a flat weight array. With one head, key and query projections are one matrix."""

    token: np.ndarray
    position: np.ndarray
    query: np.ndarray
    value: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class WindowBatch(NamedTuple):
    """A batch of windows, with the embedding index of each position's input in `inputs`.

    Only the trailing positions of each window are predicted. Each of those has a token index in
    `places`, a target class in `targets`, a loss mask flag in `counts`, and a column of bigram
    class probabilities in `priors`.
    """

    inputs: np.ndarray
    places: np.ndarray
    targets: np.ndarray
    counts: np.ndarray
    priors: np.ndarray

    @property
    def target_cells(self) -> np.ndarray:
        """The flat indices of the targets in an array with the shape of `priors`."""
        return self.targets.ravel() * self.targets.size + np.arange(self.targets.size)


class _Activations(NamedTuple):
    states: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    gathered: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray


@dataclass(frozen=True)
class Network:
    """A count-based bigram model combined with attention weights trained by gradient descent."""

    shape: NetworkConfig
    bigrams: ClassBigramModel
    flat: np.ndarray

    @classmethod
    def from_counts(
        cls,
        config: NetworkConfig,
        counts: np.ndarray,
        bigram_counts: np.ndarray,
        seed: int,
    ) -> Network:
        """Initialize an untrained network that matches the bigram model for these counts."""
        n_params = sum(map(math.prod, _weight_shapes(config)))
        params = np.random.default_rng(seed).normal(0, 0.5, n_params).astype(np.float32)
        weights = _unflatten_weights(params, config)
        weights.value[:] *= config.width**-0.5
        weights.query[:] = weights.output[:] = weights.bias[:] = 0
        return cls(
            config,
            ClassBigramModel.from_counts(counts, bigram_counts, config.n_classes),
            params,
        )

    def log10_chances(self, ids: RaggedArray) -> np.ndarray:
        """Return each token's log10 probability given the preceding tokens in its window.

        Every row must end with the EOS id, which also serves as the BOS token.
        """
        weights = _unflatten_weights(self.flat, self.shape)
        probs = np.empty(len(ids.values))
        for batch in self.windows(ids, self.shape.stride):
            odds = _forward(weights, batch).odds
            target_probs = odds.take(batch.target_cells) * (1 / odds.sum(axis=0))
            probs[batch.places[batch.counts]] = target_probs[batch.counts.ravel()]
        return np.log10(probs) + self.bigrams.log10_shares(ids.values)

    def train(
        self, blocks: Iterable[RaggedArray], rate: float, seed: int
    ) -> tuple[np.ndarray, int]:
        """Run one epoch of Adam over the blocks and return the new weights and the token count."""
        params = self.flat.copy()
        rng = np.random.default_rng(seed)
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)
        n_steps = n_tokens = 0
        for ids in blocks:
            n_tokens += len(ids.values)
            for batch in self.windows(ids, self.shape.context, rng):
                grad = compute_gradient(params, self.shape, batch)
                n_steps += 1
                # The small constants keep the moments of unused embeddings from going subnormal.
                first_moment += 0.1 * (grad + 1e-20 - first_moment)
                second_moment += 0.01 * (grad * grad + 1e-12 - second_moment)
                step_size = rate * math.sqrt(1 - 0.99**n_steps) / (1 - 0.9**n_steps)
                params -= step_size * first_moment / np.sqrt(second_moment)
        return params, n_tokens

    def windows(
        self,
        ids: RaggedArray,
        stride: int,
        shuffle_rng: np.random.Generator | None = None,
    ) -> Iterator[WindowBatch]:
        """Yield batches of sliding windows, scoring each token only in the first that contains it.

        Positions past the end of a text are padded with other tokens, which the causal mask hides
        from every scored position. Positions that overlap the previous window are context only.
        """
        context = self.shape.context
        positions = np.arange(self.shape.context)
        n_windows = 1 + np.maximum(ids.lengths - context + stride - 1, 0) // stride
        window_index = concat_ranges(0, n_windows)
        starts = np.repeat(ids.offsets[:-1], n_windows) + stride * window_index
        window_lengths = np.minimum(
            np.repeat(ids.offsets[1:], n_windows) - starts, context
        )
        masks = positions < np.arange(context + 1)[:, None]

        prev_ids = np.roll(ids.values, 1)
        order = (
            shuffle_rng.permutation(len(starts))
            if shuffle_rng
            else np.arange(len(starts))
        )
        overlaps = (context - stride) * (window_index[order] > 0)
        batch_size = max(1, _TOKENS_PER_BATCH // context)
        for overlap in sorted({0, context - stride}):
            group = order[overlaps == overlap]
            for batch_start in range(0, len(group), batch_size):
                rows = group[batch_start : batch_start + batch_size]
                token_indices = starts[rows, None] + positions
                inputs = self.bigrams.row_of.take(
                    prev_ids.take(token_indices, mode="clip")
                )
                token_indices = np.ascontiguousarray(token_indices[:, overlap:])
                yield WindowBatch(
                    inputs,
                    token_indices,
                    self.bigrams.class_of.take(
                        ids.values.take(token_indices, mode="clip")
                    ),
                    masks[:, overlap:].take(window_lengths[rows], axis=0),
                    self.bigrams.class_after.take(
                        inputs[:, overlap:].ravel(), axis=1, mode="clip"
                    ),
                )


def compute_gradient(
    params: np.ndarray, config: NetworkConfig, batch: WindowBatch
) -> np.ndarray:
    """Return the gradient of the batch's mean cross-entropy (in nats), laid out like `params`."""
    flat_grad = np.zeros_like(params)
    weights = _unflatten_weights(params, config)
    grads = _unflatten_weights(flat_grad, config)
    states, keys, queries, attention, attended, hidden, d_logits = _forward(
        weights, batch
    )
    d_logits *= 1 / d_logits.sum(axis=0)
    d_logits.reshape(-1)[batch.target_cells] -= 1
    d_logits *= (batch.counts.ravel() / batch.counts.sum()).astype(params.dtype)
    grads.output[:] = d_logits @ hidden
    grads.bias[:] = _row_sums(d_logits)

    d_states = d_logits.T @ weights.output
    grads.value[:] = _rows(attended).T @ d_states
    d_attended = (d_states @ _contiguous_transpose(weights.value)).reshape(states.shape)
    d_scores = d_attended @ keys
    d_scores -= _row_sums(d_attended * attended)
    d_scores *= attention
    d_queries = _rows(d_scores @ states)
    grads.query[:] = _rows(states).T @ d_queries * _QUERY_SCALE

    d_states += d_queries @ _contiguous_transpose(weights.query * _QUERY_SCALE)
    d_states += _rows(attention.mT @ d_attended)
    d_states += _rows(d_scores.mT @ queries)
    grads.position[:] = d_states.reshape(states.shape).sum(axis=0)
    _scatter_add_rows(grads.token, batch.inputs, d_states)
    return flat_grad


def _forward(weights: Weights, batch: WindowBatch) -> _Activations:
    """Run the forward pass. `odds` is (classes, predictions), so sums read contiguous memory."""
    states = weights.token.take(batch.inputs, axis=0)
    states += weights.position
    context = states.shape[1]
    n_queries = batch.targets.shape[1]
    keys = _contiguous_transpose(states)
    query_states = np.ascontiguousarray(states[:, -n_queries:])
    queries = (_rows(query_states) @ (weights.query * _QUERY_SCALE)).reshape(
        query_states.shape
    )
    attention = _exp_in_place(queries @ keys)
    attention *= np.tri(n_queries, context, context - n_queries, states.dtype)
    attention *= (1 / _row_sums(attention)).repeat(context, axis=-1)
    attended = attention @ states
    hidden = _rows(attended) @ weights.value
    hidden += _rows(query_states)
    odds = weights.output @ hidden.T
    odds += weights.bias
    odds = _exp_in_place(odds)
    odds *= batch.priors
    return _Activations(states, keys, queries, attention, attended, hidden, odds)


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, updates: np.ndarray) -> None:
    """Scatter-add `updates` into `rows` of `table`. A complex view adds two columns at once."""
    if table.shape[1] % 2 == 0:
        complex_dtype = np.result_type(table, np.complex64)
        table = table.view(complex_dtype)
        updates = updates.view(complex_dtype)
    flat_indices = np.arange(table.size).reshape(table.shape).take(rows, axis=0)
    np.add.at(table.reshape(-1), flat_indices.ravel(), updates.ravel())


def _exp_in_place(scores: np.ndarray) -> np.ndarray:
    """Clip and exponentiate scores in place.

    NumPy vectorizes `exp` only on some CPUs, but squaring on all of them. For float32, this
    evaluates 1 + x + x * x / 2 on a scaled-down score and squares it repeatedly. The error is
    within 1% for magnitudes up to 9, and softmax still sums to 1 because it normalizes by the same
    approximate values.
    """
    scores.clip(-_SCORE_BOUND, _SCORE_BOUND, out=scores)
    if scores.dtype != np.float32:
        return np.exp(scores, out=scores)
    scores *= math.sqrt(0.5) / 2**_EXP_SQUARING_STEPS
    scores += math.sqrt(0.5)
    np.square(scores, out=scores)
    scores += 0.5
    for _ in range(_EXP_SQUARING_STEPS):
        np.square(scores, out=scores)
    return scores


def _rows(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


def _contiguous_transpose(matrices: np.ndarray) -> np.ndarray:
    """Transpose to row-major order. Small matmuls are much faster with a row-major right side."""
    return np.ascontiguousarray(matrices.mT)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum along the last axis with a matrix-vector product, which is much faster than `sum`."""
    sums = _rows(values) @ np.ones(values.shape[-1], values.dtype)
    return sums.reshape(*values.shape[:-1], 1)


def _weight_shapes(config: NetworkConfig) -> list[tuple[int, ...]]:
    row_counts = (
        config.n_embeddings,
        config.context,
        config.width,
        config.width,
        config.n_classes,
    )
    return [*((n_rows, config.width) for n_rows in row_counts), (config.n_classes, 1)]


def _unflatten_weights(params: np.ndarray, config: NetworkConfig) -> Weights:
    views, start = [], 0
    for shape in _weight_shapes(config):
        views.append(params[start : start + math.prod(shape)].reshape(shape))
        start += math.prod(shape)
    return Weights(*views)
