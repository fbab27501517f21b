"""Tests that approximate jobs stay within their documented error bounds of the exact results."""

from __future__ import annotations

import numpy as np
import pytest

from termkin.operators.estimates import (
    estimate_neighbor_counts,
    estimate_similarity_quantiles,
)
from termkin.operators.postings import index_corpus
from termkin.plans import book_lists_sql, title_graph_sql
from termkin.plans.book_lists import approx_every_book_top10
from termkin.plans.inputs import read_book_titles
from termkin.plans.title_graph import (
    approx_neighbor_counts,
    approx_related_title_pairs,
    approx_similarity_quantiles,
)
from tests.support import data_dir, to_sorted_rows, run_sql


@pytest.fixture(params=["odd rows", "sf0.01"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd rows" else data_dir(request.param)


def run_exact_query(query: str, input_dir: str):
    return run_sql(query, input_dir).to_pandas()


def test_related_pairs_have_no_false_positives_and_high_recall(spark, folder):
    exact = run_exact_query(title_graph_sql.TITLE_SIMILARITY_PAIRS, folder)
    exact = exact[exact.similarity.round(6) >= 0.5]
    approx = approx_related_title_pairs(spark, folder).toPandas()
    matched = exact.merge(approx, on=["id1", "id2"], validate="1:1")
    assert len(matched) == len(approx) >= 0.9 * len(exact)
    assert np.allclose(matched.similarity_x, matched.similarity_y)
    assert (approx.similarity.round(6) == 1).sum() == (
        exact.similarity.round(6) == 1
    ).sum()


def test_approx_top_k_has_exact_scores_and_high_recall(spark, folder):
    exact = run_exact_query(book_lists_sql.EVERY_BOOK_TOP10, folder)
    approx = approx_every_book_top10(spark, folder).toPandas()
    cutoff = approx.query_id.map(exact.groupby("query_id").similarity.min())
    assert (approx.similarity.round(6) >= cutoff.round(6)).sum() >= 0.9 * len(exact)

    scores = run_exact_query(title_graph_sql.TITLE_SIMILARITY_PAIRS, folder).set_index(
        ["id1", "id2"]
    )
    pairs = [
        tuple(sorted(pair)) for pair in zip(approx.query_id, approx.doc_id, strict=True)
    ]
    assert np.allclose(scores.loc[pairs].similarity, approx.similarity)


def test_neighbor_counts_are_within_tolerance(spark, folder):
    pairs = run_exact_query(title_graph_sql.TITLE_SIMILARITY_PAIRS, folder)
    approx = approx_neighbor_counts(spark, folder).toPandas()
    exact = approx.isbn.map(pairs[["id1", "id2"]].stack().value_counts()).fillna(0)
    assert (
        len(approx)
        == read_book_titles(spark, folder).select("doc_id").distinct().count()
    )
    assert (
        (approx.n_neighbors - exact).abs() <= np.maximum(0.1 * exact, 2)
    ).mean() >= 0.95
    assert (approx.n_neighbors[exact == 0] == 0).all()


def test_neighbor_counts_are_independent_of_row_order(spark):
    vectors = spark.range(5000).selectExpr(
        "id AS doc_id", "'common' AS term", "5000L AS cf"
    )
    expected = to_sorted_rows(estimate_neighbor_counts(vectors.coalesce(1)))
    assert to_sorted_rows(estimate_neighbor_counts(vectors.repartition(5))) == expected


@pytest.mark.parametrize("sample_size", [300_000, 100_000])
def test_similarity_quantiles_are_within_tolerance(spark, folder, sample_size):
    scores = run_exact_query(title_graph_sql.TITLE_SIMILARITY_PAIRS, folder).similarity
    postings = index_corpus(read_book_titles(spark, folder))
    quantiles = dict(
        estimate_similarity_quantiles(postings, sample_size=sample_size).collect()
    )
    assert sorted(quantiles) == [50, 90, 99]
    for pct, value in quantiles.items():
        tolerance = (100 - pct) / 10
        assert 100 * (scores < value - 1e-6).mean() <= pct + tolerance
        assert 100 * (scores <= value + 1e-6).mean() >= pct - tolerance
