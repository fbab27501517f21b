"""Tests for graph algorithms on worst-case topologies."""

from __future__ import annotations

import random

import pytest

from termkin.operators.graph import (
    connected_components,
    page_rank,
    random_walk_with_restart,
)
from termkin.operators.tfidf import normalize_vectors, vectorize
from tests.support import create_corpus_df, to_sorted_rows, create_df


def test_connected_components_on_chain_star_and_clique(spark):
    ids = list(range(400))
    random.Random(1).shuffle(ids)
    chain = ids[:300]
    star = ids[300:380]
    clique = ids[380:]
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [(max(star), node) for node in star if node != max(star)]
    edges += [(a, b) for a in clique for b in clique if a < b]
    edges_df = create_df(spark, map(sorted, edges), "id1 long, id2 long")
    assert to_sorted_rows(connected_components(edges_df)) == sorted(
        (node, min(component))
        for component in (chain, star, clique)
        for node in component
        if node != min(component)
    )


def test_connected_components_with_hubs_split_across_partitions(spark, as_if_huge):
    edges = [
        *((node, 100) for node in range(100)),
        *((200, node) for node in range(201, 260)),
    ]
    edges_df = create_df(spark, [*edges, *edges[:20], (300, 301)], "id1 long, id2 long")
    expected = [
        *((node, 0) for node in range(1, 101)),
        *((node, 200) for node in range(201, 260)),
    ]
    assert to_sorted_rows(connected_components(edges_df)) == [*expected, (301, 300)]


def test_page_rank_sums_to_one_with_isolated_nodes(spark, either_route):
    nodes_df = spark.range(5).toDF("node")
    edges = [(0, 1, 0.5), (1, 0, 0.5), (1, 2, 0.1), (2, 1, 0.1)]
    edges_df = create_df(spark, edges, "query_id long, doc_id long, similarity double")
    scores = dict(page_rank(nodes_df, edges_df, steps=5).collect())
    assert sum(scores.values()) == pytest.approx(1)
    assert scores[1] > scores[0] > scores[2] > scores[3] == scores[4]


def test_random_walk_depth_is_limited_by_step_count(spark):
    chain_df = create_corpus_df(spark, [(f"d{n}", f"w{n} w{n + 1}") for n in range(8)])
    start_df = create_df(spark, [("d0",)], "doc_id string")
    scores = dict(
        random_walk_with_restart(
            normalize_vectors(vectorize(chain_df)), start_df, steps=3
        ).collect()
    )
    assert sorted(scores) == ["d0", "d1", "d2", "d3"]
    assert sum(scores.values()) == pytest.approx(1)
