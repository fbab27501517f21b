"""Tests for exact nearest-neighbor search and k-NN toxicity classification of held-out documents."""

from __future__ import annotations

import math
import string
from collections import Counter

import numpy as np
import pytest

from termkin.llm.block_max import BlockMaxIndex, SparseVectors
from termkin.llm.jobs import toxicity_scores
from termkin.llm.ragged import RaggedArray, lengths_to_offsets
from termkin.llm.term_space import DISCRIMINATIVE_TERM_BOOST
from termkin.llm.toxicity import ToxicityModel
from termkin.llm.toxicity_votes import VOTE_SMOOTHING, SLACK_FRACTION
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    load_sample_table,
    with_conflicting_columns,
)
from tests.support import data_dir, create_df

# These insults are made up for the tests.
INSULTS = ["gronkhead", "blargface", "snivelwort"]


def create_labels_df(spark, rows):
    return with_conflicting_columns(create_df(spark, rows, "doc_id long, toxic int"))


def generate_gibberish(seed: int, n_words: int) -> str:
    """Generate random nine-letter words that share no stem with each other or with `generate_text` output."""
    letters = np.random.default_rng(seed).choice(
        list(string.ascii_lowercase), (n_words, 9)
    )
    return " ".join(map("".join, letters))


def fit_model(spark, toxic, clean, **options):
    labels_df = create_labels_df(
        spark, [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    )
    return ToxicityModel.fit(
        create_documents_df(spark, enumerate(toxic + clean)), labels_df, **options
    )


def to_sparse_vectors(matrix: np.ndarray) -> SparseVectors:
    terms = RaggedArray(
        np.nonzero(matrix)[1].copy(),
        lengths_to_offsets(np.count_nonzero(matrix, axis=1)),
    )
    return SparseVectors(terms, matrix[matrix > 0])


def reference_tfidf_vectors(
    texts: list[str],
    corpus: list[str],
    examples: list[str],
    discriminative_terms: set[str],
):
    """Yield normalized TF-IDF vectors as dicts. Texts must be lowercase and free of punctuation."""

    def extract_terms(text: str) -> list[str]:
        stems = [
            w[:-n] + "-" * n for w in text.split() for n in range(1, min(5, len(w) - 2))
        ]
        return text.split() + [stem for stem in stems if stem in discriminative_terms]

    vocabulary = {term for text in examples for term in extract_terms(text)}
    doc_frequencies = Counter(
        term for text in corpus for term in vocabulary.intersection(extract_terms(text))
    )
    for text in texts:
        vector = {
            term: (1 + math.log(n))
            * (1 + math.log((1 + len(corpus)) / (1 + doc_frequencies[term])))
            * (DISCRIMINATIVE_TERM_BOOST if term in discriminative_terms else 1)
            for term, n in Counter(extract_terms(text)).items()
        }
        norm = math.hypot(*vector.values())
        yield {term: weight / norm for term, weight in vector.items()}


def test_index_skips_most_blocks_and_returns_exact_top_k():
    rng = np.random.default_rng(0)
    vectors = rng.integers(1, 4, (3200, 60)) * (rng.random((3200, 60)) < 0.03)
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    queries, examples = vectors[:200], vectors[200:]
    index = BlockMaxIndex(to_sparse_vectors(examples), n_terms=60, block_size=30)
    neighbors, cosines, n_blocks_read = index.search(to_sparse_vectors(queries), k=5)

    scores = (queries @ examples.T).round(9)
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    top_scores = np.take_along_axis(scores, top_indices, axis=1)
    np.testing.assert_array_equal(neighbors, np.where(top_scores > 0, top_indices, -1))
    np.testing.assert_allclose(cosines, top_scores, atol=1e-8)
    assert n_blocks_read < 0.25 * 200 * 100


def test_handles_edge_case_rows_and_many_near_duplicates(spark):
    spam_text = f"{generate_text(0, 60)} {INSULTS[0]} {INSULTS[1]}"
    toxic = [f"{generate_text(n, 40)} {INSULTS[n % 3]}" for n in range(1, 60)]
    toxic += [replace_random_words(spam_text, 1, n) for n in range(100)]
    clean = [generate_text(n, 60) for n in range(100, 500)]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    labels += [(0, 0), (1, None), (None, 1), (-1, 1)]
    training_df = create_documents_df(
        spark, [*enumerate(toxic + clean), (0, toxic[0]), (None, None)]
    )
    model = ToxicityModel.fit(
        training_df, create_labels_df(spark, labels), max_examples=300
    )

    long_text = f"{generate_text(7, 50)} " * 2000
    toxic_queries = [
        "«BLARGFACE!»",
        "you,gronkhead",
        long_text + f"{INSULTS[2]} " * 4000,
    ]
    clean_queries = [
        long_text + INSULTS[2],
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 60) for n in range(600, 700)),
    ]
    docs_df = create_documents_df(
        spark, ((None, text) for text in toxic_queries + clean_queries)
    )
    predictions = [row.toxicity for row in model.score(docs_df).collect()]
    assert all(prediction.score >= 0.7 for prediction in predictions[:3])
    assert all(0 < prediction.score < 0.7 for prediction in predictions[3:])
    assert "blargface" in predictions[0].terms
    neighbor_ids = {neighbor.doc_id for neighbor in predictions[0].neighbors}
    assert len(neighbor_ids) == 15 and all(
        "blargface" in toxic[n] for n in neighbor_ids
    )
    assert model.drop_toxic(docs_df).collect() == docs_df.collect()[3:]


def test_long_near_duplicates_are_deduplicated_and_do_not_mask_rare_insults(spark):
    long_toxic_text = generate_gibberish(0, 3000) + f" {INSULTS[0]}" * 30
    toxic = [f"{generate_text(n, 20)} {INSULTS[n % 2]}" for n in range(24)]
    toxic += [replace_random_words(long_toxic_text, 3, n) for n in range(2000)]
    model = fit_model(spark, toxic, [generate_text(n, 20) for n in range(100, 500)])

    unseen = [f"{generate_text(600, 15)} {word}" for word in (*INSULTS[:2], "")]
    docs_df = create_documents_df(spark, enumerate(unseen))
    assert [row.doc_id for row in model.drop_toxic(docs_df).collect()] == [2]
    assert [n for n in model.jury.value.doc_ids if 24 <= n < len(toxic)] == [24]


def test_neighbors_and_scores_match_brute_force(spark):
    # Permutations of the same words are not near-duplicates, so all of these remain training examples.
    words = generate_gibberish(0, 300).split()
    rng = np.random.default_rng(0)
    toxic = [" ".join(rng.permutation(words)[:90]) for _ in range(12)]
    toxic += [
        f"{generate_text(n, 20)} {INSULTS[n % 3]}{'es'[n % 2]}" for n in range(24)
    ]
    examples = toxic + [generate_text(n, 20) for n in range(100, 1300)]
    queries = [
        *examples[::40],
        *(generate_text(n, n - 2000) for n in range(2000, 2040)),
        "blargfacey new",
    ]
    labels_df = create_labels_df(
        spark, [(n, int(n < len(toxic))) for n in range(len(examples))]
    )
    model = ToxicityModel.fit(
        create_documents_df(spark, enumerate(examples + queries)), labels_df
    )
    term_space = model.jury.value.space
    discriminative_terms = set(term_space.terms[: term_space.n_telling].to_pylist())
    assert {f"{insult}-" for insult in INSULTS} <= discriminative_terms

    vectors = list(
        reference_tfidf_vectors(
            examples + queries, examples + queries, examples, discriminative_terms
        )
    )
    scored_rows = model.score(create_documents_df(spark, enumerate(queries))).collect()
    for query, row in zip(vectors[len(examples) :], scored_rows, strict=True):
        cosines = [
            sum(w * v.get(t, 0) for t, w in query.items())
            for v in vectors[: len(examples)]
        ]
        neighbor_ids = [
            n
            for n in np.argsort(-np.round(cosines, 9), kind="stable")[:15]
            if cosines[n]
        ]
        assert [neighbor.doc_id for neighbor in row.toxicity.neighbors] == neighbor_ids
        weights = np.square(cosines)[neighbor_ids]
        toxic_fraction = (
            weights
            @ np.less(neighbor_ids, len(toxic))
            / (weights.sum() + VOTE_SMOOTHING)
        )
        vote_log_odds = math.log(
            (toxic_fraction + SLACK_FRACTION) / (1 - toxic_fraction + SLACK_FRACTION)
        )
        odds = math.exp(np.polyval(model.curve, vote_log_odds))
        assert row.toxicity.score == pytest.approx(odds / (1 + odds))


def test_detects_all_insults_in_large_vocabulary(spark):
    insults = generate_gibberish(1, 800).split()
    toxic = [f"{generate_text(n, 20)} {insults[n % 800]}" for n in range(4800)]
    clean = [generate_text(n, 20) for n in range(5000, 10_000)]
    model = fit_model(spark, toxic, clean)
    toxic += [
        f"{generate_text(10_000 + n, 20)} {insult}" for n, insult in enumerate(insults)
    ]
    clean += [generate_text(n, 20) for n in range(11_000, 13_000)]
    docs_df = create_documents_df(spark, enumerate(toxic + clean))
    retained_texts = {
        row.text for row in model.drop_toxic(docs_df).select("text").collect()
    }
    assert retained_texts.isdisjoint(toxic)
    # Allow a few false positives: by chance, some ordinary words look as toxic as an insult with six examples.
    assert len(retained_texts.intersection(clean[:5000])) > 0.995 * 5000
    assert len(retained_texts.intersection(clean[5000:])) > 0.98 * 2000


def test_isolated_occurrences_in_long_clean_texts_do_not_mask_insult(spark):
    toxic = [f"{generate_text(n, 20)} {INSULTS[0]}" for n in range(20)]
    clean = [f"{generate_text(n, 4000)} {INSULTS[0]}" for n in range(20, 40)]
    clean += [generate_text(n, 20) for n in range(40, 120)]
    labels_df = create_labels_df(spark, [(n, int(n < len(toxic))) for n in range(120)])
    model = ToxicityModel.fit(
        create_documents_df(spark, enumerate(toxic + clean)), labels_df
    )
    unseen = [(n, f"{generate_text(n, n)} {INSULTS[0]}") for n in (15, 5000)]
    assert [
        row.doc_id
        for row in model.drop_toxic(create_documents_df(spark, unseen)).collect()
    ] == [5000]


def test_detects_unseen_inflection_but_not_longer_compound(spark):
    suffixes = ["ed", "is", "or", "um", "ax"]
    toxic = [f"{generate_text(n, 20)} grö{suffixes[n % 5]}" for n in range(40)]
    clean = [generate_text(n, 20) for n in range(40, 200)]
    labels_df = create_labels_df(spark, [(n, int(n < len(toxic))) for n in range(200)])
    model = ToxicityModel.fit(
        create_documents_df(spark, enumerate(toxic + clean)), labels_df
    )
    unseen_df = create_documents_df(
        spark,
        [(1, f"{generate_text(1, 9)} Gröly"), (2, f"{generate_text(2, 9)} gröedfield")],
    )
    assert [row.doc_id for row in model.drop_toxic(unseen_df).collect()] == [2]


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_scores_are_neutral_without_labels(spark, rows):
    docs_df = create_documents_df(spark, rows)
    scored_df = ToxicityModel.fit(docs_df, create_labels_df(spark, [])).score(docs_df)
    assert [row.toxicity.score for row in scored_df.collect()] == [0.5] * len(rows)


@pytest.mark.parametrize(
    ("scale", "recall", "squared_error"), [("sf0.01", 0.85, 0.02), ("sf0.1", 0.9, 0.01)]
)
def test_classification_metrics_on_held_out_sample_documents(
    spark, scale, recall, squared_error
):
    labels = {row["doc_id"]: row["toxic"] for row in load_sample_table("labels", scale)}
    rows = toxicity_scores(spark, data_dir(scale)).filter("held_out").collect()
    y_true, y_score, y_pred, n_terms = np.array(
        [
            (labels[r.doc_id], r.score, r.predicted, len(r.terms))
            for r in rows
            if r.doc_id in labels
        ]
    ).T
    # Recall is limited because three of the languages have at most a few dozen toxic examples,
    # and some texts labelled toxic contain no discriminative terms.
    assert y_pred[y_true == 1].mean() > recall
    assert y_pred[(y_true == 1) & (n_terms > 0)].mean() > 0.97
    assert y_pred[y_true == 0].mean() < 0.005
    assert np.mean((y_score - y_true) ** 2) < squared_error
