"""Tests for MinHash deduplication against brute-force pairwise Jaccard similarity."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from termkin.llm import minhash
from termkin.llm.jobs import minhash_duplicates
from termkin.llm.lsh_forest import FULL_DEPTH, REGION_DEPTH, LSHForest
from termkin.llm.minhash import MinHashDedup
from termkin.llm.ragged import RaggedArray
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    load_sample_texts,
    split_words,
)
from tests.support import data_dir, to_sorted_rows


def reference_groups(texts: dict[int, str | None], shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    roots = {doc_id: doc_id for doc_id in shingles}
    for (a, first), (b, second) in combinations(shingles.items(), 2):
        if (
            roots[a] != roots[b]
            and first
            and 100 * len(first & second) >= 80 * len(first | second)
        ):
            min_root, max_root = sorted((roots[a], roots[b]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return sorted((n, len(shingles[n]), roots[n], roots[n] == n) for n in shingles)


def test_signature_and_region_collision_rates_match_jaccard_similarity():
    forest = LSHForest(0.8, 1e-6, 16)
    rng = np.random.default_rng(0)
    union = rng.integers(0, 2**64, (1000, 100), np.uint64)
    first, second = (
        forest.signatures(RaggedArray(shingles.ravel(), 90 * np.arange(1001)))
        for shingles in (union[:, :90], union[:, 10:])
    )
    assert (first == second).mean() == pytest.approx(0.8, abs=0.005)
    assert (first == second).mean(axis=1).std() == pytest.approx(
        0.4 / 216**0.5, rel=0.1
    )
    assert forest.may_be_similar(first, second).all()
    assert not forest.may_be_similar(first, np.roll(second, 1, axis=0)).any()

    regions = [
        forest.paths(np.arange(1000), signatures)["region"]
        for signatures in (first, second)
    ]
    collisions = (regions[0] == regions[1]).reshape(1000, forest.n_trees)
    assert collisions.mean() == pytest.approx(0.8**REGION_DEPTH, abs=0.01)
    assert collisions.any(axis=1).all()


@pytest.mark.parametrize("n_paths", [1, 3, 5, 40, 400])
def test_candidate_pairs_match_reference_trie_leaves_and_adjacent_paths(n_paths):
    rng, leaf_size = np.random.default_rng(n_paths), 4
    labels = rng.choice([0, 1, 2**15 - 1], (n_paths, 4), p=[0.7, 0.2, 0.1]).tolist()
    regions = rng.geometric(0.3, n_paths).tolist()
    paths = sorted(
        (0, 0, 0, region, *tail) for region, tail in zip(regions, labels, strict=True)
    )
    prefix_counts = Counter(
        path[:depth] for path in paths for depth in range(FULL_DEPTH + 1)
    )

    expected = []
    for (i, first), (j, second) in combinations(enumerate(paths), 2):
        depth = max(d for d in range(FULL_DEPTH + 1) if first[:d] == second[:d])
        if depth >= REGION_DEPTH and (
            j == i + 1 or prefix_counts[first[:depth]] <= leaf_size
        ):
            expected.append([i, j, depth])

    tails = [
        sum(label << 16 * n for n, label in enumerate(path[:3:-1])) for path in paths
    ]
    actual = LSHForest(0.8, 1e-6, leaf_size).neighbors(
        np.array(paths)[:, 3], np.array(tails)
    )
    assert sorted(actual.tolist()) == expected


def test_lsh_forest_groups_sample_documents_without_cross_group_linking(spark):
    with patch.object(minhash, "links_between_groups", side_effect=AssertionError):
        actual = to_sorted_rows(minhash_duplicates(spark, data_dir("sf0.001")))
    assert actual == reference_groups(load_sample_texts(), 4)
    assert not all(is_kept for *_, is_kept in actual)


def test_groups_match_reference_for_edge_cases_chains_stars_and_boilerplate(
    spark, either_route
):
    base = generate_text(1, 150)
    chain = [generate_text(2, 150)]
    footer = generate_text(3, 120)
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 3, step))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        # Star graph: each variant is similar to the base (listed last) but rarely to another variant.
        *(replace_random_words(base, 4, seed) for seed in range(120)),
        base,
        *(
            f"{generate_text(seed, 10 + seed % 15)} {footer}"
            for seed in range(100, 180)
        ),
        *(generate_text(4, n_words) for n_words in (83, 103, 129)),
        generate_text(5, 30_000),
        replace_random_words(generate_text(5, 30_000), 50, 0),
    ]
    texts = {n * 37 % 1000 - 300: text for n, text in enumerate(texts)}
    groups_df = MinHashDedup(width=4, leaf_size=4).groups(
        create_documents_df(spark, texts.items())
    )
    assert to_sorted_rows(groups_df) == reference_groups(texts, 4)


def test_candidate_count_is_linear_in_group_size():
    forest = LSHForest(0.8, 1e-6, 16)
    rng = np.random.default_rng(0)
    for tails in (
        np.zeros(20_000, np.int64),
        np.sort(rng.integers(0, 2000, 20_000) << 48),
    ):
        assert len(forest.neighbors(np.zeros_like(tails), tails)) < 8 * len(tails)


def test_drop_duplicates_keeps_lowest_id_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (2, replace_random_words(text, 1, 0)),
        (7, None),
        (8, "a"),
        (8, "b"),
        (None, "c"),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = MinHashDedup().drop_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        rows[1],
        (7, None),
        (8, "b"),
    ]
    assert MinHashDedup().drop_duplicates(docs_df.limit(0)).isEmpty()
