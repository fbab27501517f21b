"""Pruned similarity searches must match brute-force scoring of all pairs."""

from __future__ import annotations

import math
import random

import pytest

from termkin.operators.copies import deduplicate_vectors
from termkin.operators.diversify import diverse_neighbors
from termkin.operators.matching import close_pairs
from termkin.operators.nearest import (
    NeighborIndex,
    nearest_neighbors_excluding,
    nearest_neighbors_within_groups,
)
from termkin.operators.pairs import similarity_pairs
from termkin.operators.postings import to_postings
from termkin.operators.ratings import estimate_weighted_scores
from termkin.operators.tfidf import TfIdf, vectorize
from termkin.session import session_settings
from termkin.sources.scratch import materialize
from tests.definitions import (
    reference_top_k,
    reference_similar_pairs,
    reference_vectors,
    dot,
    random_text,
)
from tests.support import create_corpus_df, to_sorted_rows, create_df


def _generate_titles() -> list[tuple[str, str]]:
    """Generate random titles, many exact duplicates, tied near-duplicates and one very long document."""
    rng = random.Random(3)
    texts = [random_text(rng, 7) for _ in range(120)]
    texts += (
        ["w0 w3 w11"] * 40
        + [f"w1 w4 part{n // 2}" for n in range(30)]
        + ["", "  ", "alone"]
    )
    rng.shuffle(texts)
    long_doc_rows = [("d050", random_text(rng, 7)) for _ in range(40)]
    return [(f"d{n:03d}", text) for n, text in enumerate(texts)] + long_doc_rows


TITLES = _generate_titles()
VECTORS = reference_vectors(TITLES)
QUERIES = [(f"q{n}", text + " unheard") for n, (_, text) in enumerate(TITLES[::5])]

# Maximum prefix length stored in a posting, chosen so that no, some or all documents exceed it.
parametrize_max_prefix = pytest.mark.parametrize("max_prefix", [1024, 3, 0])


@pytest.fixture(scope="module")
def model(spark):
    return TfIdf.fit(create_corpus_df(spark, TITLES))


@pytest.fixture
def index(spark, model):
    def build_postings(texts=TITLES, **options):
        return materialize(
            to_postings(model.vectors(create_corpus_df(spark, texts)), **options)
        )

    return build_postings


def test_similarity_pairs_match_brute_force(spark, model, either_route):
    pairs_df = similarity_pairs(model.vectors(create_corpus_df(spark, TITLES)))
    assert to_sorted_rows(pairs_df) == reference_similar_pairs(VECTORS)


# Force many tiles per term, with no, some or all documents exceeding the carried_terms limit.
@pytest.mark.parametrize(("tile_side", "carried_terms"), [(1, 1024), (7, 3), (7, 0)])
def test_similarity_pairs_are_independent_of_tile_size(
    spark, model, tile_side, carried_terms
):
    vectors_df = model.vectors(create_corpus_df(spark, TITLES))
    pairs_df = similarity_pairs(
        vectors_df, tile_side=tile_side, carried_terms=carried_terms
    )
    assert to_sorted_rows(pairs_df) == reference_similar_pairs(VECTORS)


@parametrize_max_prefix
def test_close_pairs_match_brute_force(index, either_route, max_prefix):
    assert to_sorted_rows(
        close_pairs(index(max_prefix=max_prefix), 0.4)
    ) == reference_similar_pairs(VECTORS, 0.4)


@pytest.mark.parametrize("threshold", [0.0, 0.8, 1.0])
def test_close_pairs_match_brute_force_across_thresholds(index, threshold):
    pairs_df = close_pairs(index(max_prefix=3), threshold)
    assert to_sorted_rows(pairs_df) == reference_similar_pairs(VECTORS, threshold)


@parametrize_max_prefix
def test_top_k_neighbors_match_brute_force(index, either_route, max_prefix):
    neighbors_df = NeighborIndex.build(index(max_prefix=max_prefix), k=3).neighbors()
    assert to_sorted_rows(neighbors_df) == reference_top_k(VECTORS, VECTORS, 3)


def test_search_with_out_of_corpus_queries(index, either_route):
    neighbors_df = NeighborIndex.build(index(max_prefix=4), k=5).search(
        index(QUERIES, max_prefix=4)
    )
    assert to_sorted_rows(neighbors_df) == reference_top_k(
        reference_vectors(TITLES, QUERIES), VECTORS, 5
    )


def test_persisted_index_serves_small_query_batch(spark, index, tmp_path):
    NeighborIndex.build(index(), k=4).write(str(tmp_path))
    query_vectors = {doc_id: VECTORS[doc_id] for doc_id in ("d001", "d050")}
    ids_df = create_df(
        spark, [(doc_id,) for doc_id in [*query_vectors, "unknown"]], "doc_id string"
    )
    with session_settings(spark, {"spark.termkin.smallInputBytes": "0"}):
        neighbors_df = NeighborIndex.read(spark, str(tmp_path), k=4).neighbors(ids_df)
        assert to_sorted_rows(neighbors_df) == reference_top_k(
            query_vectors, VECTORS, 4
        )


@pytest.mark.parametrize("max_prefix", [1024, 3])
def test_nearest_neighbors_excluding_any_number_of_top_matches(
    spark, index, either_route, max_prefix
):
    queries = reference_vectors(TITLES, QUERIES)
    ranked = reference_top_k(queries, VECTORS)
    excluded = {
        (query, doc) for query, rank, doc, _ in ranked if rank <= 2 * int(query[1:])
    }
    neighbors_df = nearest_neighbors_excluding(
        index(QUERIES, max_prefix=max_prefix),
        index(max_prefix=max_prefix),
        create_df(spark, excluded, "query_id string, doc_id string"),
        k=2,
    )
    assert to_sorted_rows(neighbors_df) == reference_top_k(
        queries, VECTORS, 2, lambda *pair: pair not in excluded
    )


def test_nearest_neighbors_within_small_and_large_groups(spark, index, either_route):
    ids = sorted(VECTORS)
    doc_groups = {"small": ids[:8], "large": ids[5:150], "unasked": ids[:30]}
    query_groups = {"small": ids[4:20], "large": ids[100:], "empty": ids[:3]}

    def create_group_df(groups, id_col):
        pairs = [
            (group, doc_id) for group, members in groups.items() for doc_id in members
        ]
        return create_df(spark, pairs, f"g string, {id_col} string")

    neighbors_df = nearest_neighbors_within_groups(
        create_group_df(query_groups, "query_id"),
        create_group_df(doc_groups, "doc_id"),
        index(),
        ["g"],
        3,
        10,
    )
    assert to_sorted_rows(neighbors_df) == [
        (group, *row)
        for group in ("large", "small")
        for row in reference_top_k(
            {doc_id: VECTORS[doc_id] for doc_id in query_groups[group]},
            {doc_id: VECTORS[doc_id] for doc_id in doc_groups[group]},
            3,
        )
    ]


def test_diverse_neighbors_search_beyond_initial_candidates(spark, index):
    k, threshold = 3, 0.45
    expected = {query: [] for query in VECTORS}
    max_rank = 0
    for query, rank, doc, score in reference_top_k(VECTORS, VECTORS):
        selected = [query, *(row[2] for row in expected[query])]
        is_diverse = all(
            round(dot(VECTORS[doc], VECTORS[other]), 6) < threshold
            for other in selected
        )
        if is_diverse and len(selected) <= k:
            expected[query].append((query, len(selected), doc, score))
            max_rank = max(max_rank, rank)
    assert max_rank > 4 * k

    ids_df = create_df(spark, [(doc_id,) for doc_id in VECTORS], "doc_id string")
    neighbors_df = diverse_neighbors(index(), ids_df, k, threshold)
    assert to_sorted_rows(neighbors_df) == sorted(
        row for rows in expected.values() for row in rows
    )


def test_deduplicate_vectors_maps_duplicates_to_smallest_id(index, either_route):
    canonical_df, mapping_df = deduplicate_vectors(index())
    duplicate_ids = sorted(
        doc_id for doc_id, text in TITLES if text == "w0 w3 w11" and doc_id != "d050"
    )
    canonical_by_id = dict(mapping_df.select("doc_id", "original").collect())
    assert {canonical_by_id[doc_id] for doc_id in duplicate_ids} == {duplicate_ids[0]}
    assert all(
        dot(VECTORS[a], VECTORS[b]) == pytest.approx(1)
        for a, b in canonical_by_id.items()
    )
    assert {row.doc_id for row in canonical_df.collect()} == set(
        canonical_by_id.values()
    )


def test_approximate_search_returns_exact_scores_and_all_high_similarity_pairs(index):
    actual = set(to_sorted_rows(close_pairs(index(overlap=0.6), 0.5)))
    assert (
        set(reference_similar_pairs(VECTORS, 0.5 / 0.6))
        <= actual
        <= set(reference_similar_pairs(VECTORS, 0.5))
    )


@pytest.mark.parametrize("long_above", [1024, 4])
def test_score_estimates_match_similarity_weighted_mean(spark, long_above):
    rng = random.Random(2)
    titles = [(f"d{n:03d}", random_text(rng, 8, terms=400)) for n in range(300)]
    vectors = reference_vectors(titles)
    interactions = {
        (n % 3 * n % 20, rng.choice(titles)[0]): rng.randrange(4) for n in range(500)
    }
    unrated = [key for key, score in interactions.items() if not score]
    scores = [(*key, score) for key, score in interactions.items() if score]
    expected = []
    for reader, book in sorted(unrated):
        weight_score_pairs = [
            (dot(vectors[book], vectors[b]), s) for r, b, s in scores if r == reader
        ]
        total_weight = sum(weight for weight, _ in weight_score_pairs)
        mean = (
            round(sum(weight * s for weight, s in weight_score_pairs) / total_weight, 6)
            if total_weight
            else None
        )
        expected.append(
            (reader, book, sum(weight > 0 for weight, _ in weight_score_pairs), mean)
        )

    estimates_df = estimate_weighted_scores(
        create_df(spark, unrated, "reader_id long, doc_id string"),
        create_df(spark, scores, "reader_id long, doc_id string, score int"),
        vectorize(create_corpus_df(spark, titles)),
        long_above,
    )
    assert to_sorted_rows(estimates_df) == expected
