"""Tests for the causal self-attention language model and its unigram baseline."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import DataFrame

from termkin.llm.attention import (
    _QUERY_SCALE,
    Network,
    NetworkConfig,
    _unflatten_weights,
    compute_gradient,
)
from termkin.llm.bigrams import assign_embedding_rows, bigram_indices
from termkin.llm.jobs import language_model_scores
from termkin.llm.language_model import LanguageModel, with_model_ids
from termkin.llm.ragged import RaggedArray, lengths_to_offsets
from termkin.llm.word_model import UnigramModel
from termkin.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    load_sample_texts,
    split_words,
)
from tests.support import data_dir, to_sorted_rows

SHAPE = NetworkConfig(context=6, stride=4, width=4, n_classes=3, n_embeddings=8)
EOS_TOKEN_ID = 9


def to_token_sequences(*rows: list[int]) -> RaggedArray:
    values = np.array([i for row in rows for i in row], int)
    return RaggedArray(
        values, lengths_to_offsets(np.array([len(row) for row in rows]))
    ).append(EOS_TOKEN_ID)


def init_network(sequences: RaggedArray, config: NetworkConfig) -> Network:
    counts = np.bincount(sequences.values, minlength=EOS_TOKEN_ID + 1)
    n = config.n_embeddings
    bigram_counts = np.bincount(
        bigram_indices(sequences.values, assign_embedding_rows(counts, n), n),
        minlength=n * n,
    )
    return Network.from_counts(config, counts, bigram_counts.reshape(n, n), seed=0)


def reference_baseline_score(
    train_texts: list[str | None], text: str | None
) -> tuple[int, int, float]:
    counts = Counter(
        token
        for train_text in train_texts
        for token in (*split_words(train_text), None)
    )
    frequencies = [counts[token] for token in (*split_words(text), None)]
    score = sum(
        math.log10((n + 1) / (counts.total() + len(counts) + 1)) for n in frequencies
    )
    return len(frequencies), sum(n > 0 for n in frequencies), round(score, 6)


def reference_log10_probs(network: Network, tokens: list[int]) -> list[float]:
    """Score one token at a time, attending only to the preceding tokens in its window."""

    def softmax(scores: np.ndarray) -> np.ndarray:
        return np.exp(scores) / np.exp(scores).sum()

    config = network.shape
    bigrams = network.bigrams
    weights = _unflatten_weights(network.flat, network.shape)
    inputs = [EOS_TOKEN_ID, *tokens]
    log_probs = []
    start = 0
    for position, token in enumerate([*tokens, EOS_TOKEN_ID]):
        if position == start + config.context:
            start += config.stride
        context_rows = bigrams.row_of[inputs[start : position + 1]]
        states = weights.token[context_rows] + weights.position[: len(context_rows)]
        attention = softmax(states @ (states[-1] @ weights.query) * _QUERY_SCALE)
        hidden = states[-1] + attention @ states @ weights.value
        class_scores = np.exp(weights.output @ hidden + weights.bias[:, 0])
        class_scores *= bigrams.class_after[:, context_rows[-1]]
        in_class_log_prob = (
            bigrams.share_of[token]
            + bigrams.row_after[context_rows[-1], bigrams.row_of[token]]
        )
        log_probs.append(
            math.log10(class_scores[bigrams.class_of[token]] / class_scores.sum())
            + in_class_log_prob
        )
    return log_probs


@pytest.fixture
def network():
    bigram_counts = np.random.default_rng(0).integers(
        4, size=(SHAPE.n_embeddings, SHAPE.n_embeddings)
    )
    untrained = Network.from_counts(
        SHAPE, np.arange(EOS_TOKEN_ID + 1), bigram_counts, seed=0
    )
    return replace(
        untrained, flat=np.random.default_rng(1).normal(size=len(untrained.flat))
    )


def test_batched_window_scores_match_reference(network):
    network = replace(network, flat=network.flat / 2)
    # Undo the query scaling so that the attention weights are far from uniform.
    _unflatten_weights(network.flat, SHAPE).query[:] /= _QUERY_SCALE
    rng = np.random.default_rng(2)
    sequences = [
        rng.integers(EOS_TOKEN_ID, size=size).tolist()
        for size in (0, 1, 5, 6, 7, 10, 3000, 2)
    ]
    expected = [
        log_prob
        for tokens in sequences
        for log_prob in reference_log10_probs(network, tokens)
    ]
    np.testing.assert_allclose(
        network.log10_chances(to_token_sequences(*sequences)), expected, rtol=1e-9
    )


def test_gradient_matches_finite_differences(network):
    network = replace(network, shape=replace(SHAPE, stride=SHAPE.context))
    sequences = to_token_sequences([1, 5, 8, 2, 2, 7, 0, 3], [], [4, 6])

    def compute_loss(params: np.ndarray) -> float:
        return -replace(network, flat=params).log10_chances(
            sequences
        ).mean() * math.log(10)

    steps = 1e-6 * np.eye(len(network.flat))
    numerical_grad = [
        (compute_loss(network.flat + step) - compute_loss(network.flat - step)) / 2e-6
        for step in steps
    ]
    [batch] = network.windows(sequences, SHAPE.context)
    np.testing.assert_allclose(
        compute_gradient(network.flat, SHAPE, batch), numerical_grad, atol=1e-7
    )


@pytest.mark.parametrize("length", [0, 3, 6, 9, 10])
def test_next_token_distribution_is_normalized_and_causal(network, length):
    prefix = [n % EOS_TOKEN_ID for n in range(length)]
    for suffix in ([], [8, 1, 1]):
        sequences = to_token_sequences(
            *([*prefix, token, *suffix] for token in range(EOS_TOKEN_ID + 1))
        )
        probs = 10 ** network.log10_chances(sequences).reshape(EOS_TOKEN_ID + 1, -1)
        assert probs[:, length].sum() == pytest.approx(1)
        assert np.allclose(probs[:, :length], probs[0, :length])


def test_float32_is_close_to_float64_and_stays_normalized(network):
    fp64_network = replace(network, flat=network.flat / 2)
    fp32_network = replace(fp64_network, flat=fp64_network.flat.astype(np.float32))
    sequences = to_token_sequences(
        *([1, 5, 8, 2, token] for token in range(EOS_TOKEN_ID + 1))
    )
    probs = 10 ** fp32_network.log10_chances(sequences)
    np.testing.assert_allclose(
        probs, 10 ** fp64_network.log10_chances(sequences), rtol=1e-3
    )
    assert probs.reshape(EOS_TOKEN_ID + 1, -1)[:, 4].sum() == pytest.approx(1, abs=1e-5)


def test_each_token_is_scored_once_using_its_context_window(network):
    tokens = np.random.default_rng(0).integers(EOS_TOKEN_ID, size=17).tolist()
    scores = network.log10_chances(to_token_sequences([3], tokens))[2:]
    assert len(scores) == len(tokens) + 1
    for position in range(len(tokens)):
        perturbed = [
            *tokens[:position],
            8 if tokens[position] != 8 else 7,
            *tokens[position + 1 :],
        ]
        affected = ~np.isclose(
            network.log10_chances(to_token_sequences(perturbed)),
            scores,
            rtol=0,
            atol=1e-13,
        )
        for target_position in range(position + 1, len(scores)):
            window_start = max(
                0, math.ceil((target_position - SHAPE.context + 1) / SHAPE.stride)
            )
            assert affected[target_position] == (
                position + 1 >= window_start * SHAPE.stride
            )


def test_overlapping_windows_do_not_predict_tokens_twice(network):
    sequences = to_token_sequences([1] * 4000, [2] * 7, [])
    n_predicted = sum(
        batch.targets.size for batch in network.windows(sequences, SHAPE.stride)
    )
    assert (
        len(sequences.values)
        <= n_predicted
        < len(sequences.values) + len(sequences) * SHAPE.context
    )


def test_untrained_network_matches_bigram_model_with_absolute_discounting():
    train_sequences = (
        np.random.default_rng(0).integers(EOS_TOKEN_ID - 1, size=(5, 20)).tolist()
    )
    network = init_network(
        to_token_sequences(*train_sequences), replace(SHAPE, n_embeddings=16)
    )
    bigram_counts = Counter(
        pair
        for tokens in train_sequences
        for pair in pairwise([EOS_TOKEN_ID, *tokens, EOS_TOKEN_ID])
    )
    unigram_counts = Counter(token for _, token in bigram_counts.elements())

    def bigram_prob(prev_token: int, token: int) -> float:
        next_counts = [
            n for (first, _), n in bigram_counts.items() if first == prev_token
        ]
        unigram_prob = (unigram_counts[token] + 1) / (
            unigram_counts.total() + EOS_TOKEN_ID + 1
        )
        discounted_count = max(bigram_counts[prev_token, token] - 0.75, 0)
        return (
            (discounted_count + 0.75 * len(next_counts) * unigram_prob)
            / sum(next_counts)
            if next_counts
            else unigram_prob
        )

    tokens = np.random.default_rng(1).integers(EOS_TOKEN_ID, size=200).tolist()
    expected = [
        bigram_prob(*pair) for pair in pairwise([EOS_TOKEN_ID, *tokens, EOS_TOKEN_ID])
    ]
    np.testing.assert_allclose(
        10 ** network.log10_chances(to_token_sequences(tokens)), expected, rtol=1e-5
    )


def test_attention_learns_dependency_several_tokens_back():
    rng = np.random.default_rng(0)

    def generate_copy_task(n: int) -> RaggedArray:
        return to_token_sequences(
            *([key, 0, 0, 0, key] for key in rng.integers(1, EOS_TOKEN_ID, n))
        )

    config = NetworkConfig(context=8, stride=8, n_classes=64, n_embeddings=16)
    network = init_network(generate_copy_task(1000), config)
    params, n_tokens = network.train([generate_copy_task(120_000)], rate=0.02, seed=0)
    probs = 10 ** replace(network, flat=params).log10_chances(
        generate_copy_task(100)
    ).reshape(100, -1)
    assert n_tokens == 6 * 120_000
    assert probs[:, 4].mean() > 0.9 > 0.2 > probs[:, 0].mean()


def test_held_out_text_in_training_word_order_scores_higher(spark, subwords):
    sentence = "the fox saw an owl and then it ran home "
    reversed_sentence = " ".join(reversed(sentence.split())) + " "
    eval_texts = [
        sentence * 3,
        sentence.upper() * 3,
        reversed_sentence * 3,
        generate_text(1, 500) * 60,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(eval_texts),
        *((100 + n, sentence * 400) for n in range(80)),
        (None, sentence),
    ]
    encoded_df = materialize(with_model_ids(create_documents_df(spark, rows), subwords))
    model = LanguageModel.fit(
        encoded_df.where("doc_id >= 100 OR doc_id IS NULL"), subwords
    )
    scored = to_sorted_rows(
        model.score(encoded_df).select("doc_id", "score", "n_subwords")
    )
    assert len(scored) == len(rows)
    assert all(-math.inf < score < 0 for _, score, _ in scored)
    assert scored[0][1] == pytest.approx(scored[1][1], rel=1e-4)
    assert scored[0][1] > scored[2][1] + 20
    assert [n for _, _, n in scored[4:7]] == [1, 1, 1]


def test_model_is_invariant_to_partitioning_and_duplicate_rows(spark, subwords):
    docs_df = create_documents_df(
        spark, [(n, generate_text(n, 400)) for n in range(60)]
    )
    encoded_df = materialize(
        with_model_ids(docs_df, subwords).withColumn("shard", docs_df.doc_id)
    )

    def fit_and_score(rows: DataFrame) -> list[float]:
        config = NetworkConfig(n_embeddings=256)
        model = LanguageModel.fit(
            rows, subwords, config, n_stages=2, tokens_per_shard=8000
        )
        return [
            row.score for row in model.score(encoded_df).orderBy("doc_id").collect()
        ]

    expected = fit_and_score(encoded_df.coalesce(1))
    assert fit_and_score(encoded_df.union(encoded_df).repartition(16)) == pytest.approx(
        expected, rel=1e-9
    )
    assert fit_and_score(encoded_df.repartition(16)) == pytest.approx(
        expected, rel=1e-9
    )


def test_empty_training_set_yields_uniform_distribution(spark, subwords):
    encoded_df = materialize(
        with_model_ids(create_documents_df(spark, [(1, None)]), subwords)
    )
    model = LanguageModel.fit(encoded_df.limit(0), subwords, n_stages=1)
    assert model.score(encoded_df).first().score == pytest.approx(
        -math.log10(subwords.size + 1)
    )


@pytest.mark.parametrize("n_training", [0, 9])
def test_unigram_baseline_matches_reference_on_edge_cases(spark, n_training):
    texts = [generate_text(1, 300), *EDGE_CASE_TEXTS, generate_text(2, 50_000)]
    docs_df = create_documents_df(
        spark, [*enumerate(texts), (len(texts) - 1, ""), (None, "no id")]
    )
    scores_df = UnigramModel.fit(docs_df.where(f"doc_id < {n_training}")).score(
        docs_df, broadcast_bytes=500
    )
    assert to_sorted_rows(scores_df) == [
        (n, *reference_baseline_score(texts[:n_training], t))
        for n, t in enumerate(texts)
    ]


def test_job_scores_sample_documents(spark):
    texts = load_sample_texts()
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    rows = sorted(language_model_scores(spark, data_dir("sf0.001")).collect())
    assert [row.doc_id for row in rows] == sorted(texts)
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    assert {row.train_tokens for row in rows} == {
        sum(len(split_words(t)) + 1 for t in train_texts)
    }
    for row in rows[:30]:
        expected = reference_baseline_score(train_texts, texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(expected)
    assert np.median([row.perplexity for row in rows if row.held_out]) < 400


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    held_out = (
        language_model_scores(spark, data_dir("sf0.1")).where("held_out").toPandas()
    )
    assert held_out.score.sum() > held_out.base_score.sum()
    assert (held_out.score > held_out.base_score).mean() > 0.5


def test_empty_table_yields_no_scores(spark, empty_dir):
    assert language_model_scores(spark, empty_dir).collect() == []
