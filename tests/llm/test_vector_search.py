"""Tests that multi-index hashing finds all codes within the radius, giving high neighbor recall."""

from __future__ import annotations

import math
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from termkin.llm.binary_codes import SubstringLayout, learn_rotation
from termkin.llm.jobs import nearest_embeddings
from termkin.llm.vector_search import HashIndex
from termkin.session import session_settings
from tests.llm.support import load_sample_table, with_conflicting_columns
from tests.support import data_dir, to_sorted_rows, create_df


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "vec_id long, embedding array<float>")
    )


def generate_clustered_vectors(n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(20, 96)) + 0.5
    return centers[rng.integers(20, size=n_rows)] + 0.4 * rng.normal(size=(n_rows, 96))


@pytest.mark.parametrize("per_word", [8, 5])
@pytest.mark.parametrize("radius", [0, 1, 7, 8, 13, 30, 64])
def test_probes_find_all_codes_within_radius(radius, per_word):
    rng = np.random.default_rng(radius)
    layout = SubstringLayout(1, per_word)
    bit_flips = rng.random((3000, 64)) < rng.random((3000, 1)) ** 2
    query_code = rng.integers(-(2**63), 2**63, (1, 1))
    codes = np.packbits(bit_flips, axis=1).view("i8") ^ query_code
    _, table_ids, probe_bits = layout.probes(query_code, np.array([radius]))
    is_candidate = np.zeros(len(codes), bool)
    for table_id, (word, mask) in enumerate(layout.masks):
        is_candidate |= np.isin(
            codes[:, word] & mask, probe_bits[table_ids == table_id]
        )
    assert is_candidate[bit_flips.sum(axis=1) <= radius].all()
    assert not is_candidate.all() or radius == 64


def test_substring_width_grows_with_row_count():
    assert [
        SubstringLayout.for_rows(n, 128).per_word for n in (0, 10**4, 10**6, 10**9)
    ] == [8, 8, 5, 3]


def test_radius_join_returns_each_match_once_with_split_buckets(spark, as_if_huge):
    vectors = create_vectors_df(
        spark, enumerate(generate_clustered_vectors(300).tolist())
    )
    index = HashIndex.build(vectors)
    queries = index.coded(vectors.filter("vec_id < 20"))
    queries = queries.withColumns({"done": F.lit(10), "radius": F.lit(45)})
    matches = index.within(queries, index.postings())
    codes = np.array(to_sorted_rows(index.rows.select("vec_id", "word0", "word1")))[
        :, 1:
    ].astype("u8")
    distance = np.bitwise_count(codes[:20, None] ^ codes).sum(axis=2)
    assert (
        to_sorted_rows(matches)
        == [*zip(*np.nonzero((distance > 10) & (distance <= 45)))]
        != []
    )


def test_learned_rotation_reduces_quantization_error():
    sample = generate_clustered_vectors(500)
    initial, learned = (learn_rotation(sample, 64, 0, n_steps) for n_steps in (0, 30))
    np.testing.assert_allclose(learned.T @ learned, np.eye(64), atol=1e-9)
    assert np.abs(sample @ learned).sum() > 1.2 * np.abs(sample @ initial).sum()


def test_recall_on_clustered_vectors_with_duplicate_skew(spark):
    matrix = generate_clustered_vectors(1500)
    matrix[::3] = matrix[0]
    vectors = create_vectors_df(spark, enumerate(matrix.tolist()))
    index = HashIndex.build(vectors)
    queries = vectors.filter("vec_id < 300")
    assert index.recall(queries) >= 0.95
    broadcast_results = to_sorted_rows(index.search(queries))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert to_sorted_rows(index.search(queries)) == broadcast_results
    duplicates = index.search(vectors.filter("vec_id = 6")).select("rank", "vec_id")
    assert to_sorted_rows(duplicates) == [(1, 0), (2, 3), (3, 9), (4, 12), (5, 15)]


def test_large_radius_search_skips_candidate_join_with_same_results(spark):
    vectors = create_vectors_df(
        spark, enumerate(generate_clustered_vectors(300).tolist())
    )
    index = HashIndex.build(vectors)
    queries = vectors.filter("vec_id < 60")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with patch.object(HashIndex, "within", side_effect=AssertionError):
            with patch("termkin.llm.vector_search._VALUES_PER_BLOCK", 96 * 50):
                blockwise_results = to_sorted_rows(index.search(queries))
        with patch.object(HashIndex, "_share_met", return_value=0):
            assert to_sorted_rows(index.search(queries)) == blockwise_results != []


def test_search_skips_invalid_vectors_and_finds_all_candidates_in_small_index(spark):
    valid_rows = [(1, [1, 0]), (2, [-1, 0]), (3, [0, 2]), (4, [0, -1])]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, math.inf]]
    rows = [
        *valid_rows,
        *enumerate(invalid_vectors, 5),
        (3, [0, 2]),
        (1, [0, 1]),
        (None, [1, 0]),
    ]
    vectors = create_vectors_df(spark, [*rows, (20, [1, 0, 0]), (21, [3, 4, 0])])
    neighbors = to_sorted_rows(HashIndex.build(vectors).search(vectors))
    assert neighbors[:3] == [(1, 1, 3, 0.0), (1, 2, 4, 0.0), (1, 3, 2, -1.0)]
    assert neighbors[4 * 3 :] == [(20, 1, 21, 0.6), (21, 1, 20, 0.6)]


def test_empty_index_returns_no_results(spark):
    index = HashIndex.build(create_vectors_df(spark, []))
    assert index.search(create_vectors_df(spark, [(1, [1.0])])).collect() == []


def test_recall_on_sample_embeddings(spark):
    rows = load_sample_table("embeddings", "sf0.1")
    ids, matrix = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = {}
    for query in np.flatnonzero(ids % 50 == 0):
        cosines = np.where(ids == ids[query], -2, matrix @ matrix[query])
        expected |= {
            (ids[query], ids[row]): cosines[row] for row in np.argsort(-cosines)[:5]
        }
    actual = nearest_embeddings(spark, data_dir("sf0.1")).collect()
    hits = [row for row in actual if (row.query_id, row.vec_id) in expected]
    assert len(actual) == len(expected)
    assert len(hits) >= 0.95 * len(expected)
    assert all(
        row.score == pytest.approx(expected[row.query_id, row.vec_id], 1e-12)
        for row in hits
    )
