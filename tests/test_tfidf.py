"""Test TF-IDF weights, similarity pairs and single-query recommendations on hand-checkable inputs."""

from __future__ import annotations

import math

from termkin.functions.text import on_commas
from termkin.operators.corpus import build_ordered_vendor_corpus
from termkin.operators.pairs import similarity_pairs
from termkin.operators.recommend import recommend, recommend_from_pairs
from termkin.operators.tfidf import TfIdf, build_idf_table, to_map_vectors, vectorize
from termkin.plans.stages import (
    nonzero_vendor_pairs,
    vendor_neighbors,
    vendor_pairs,
    vendor_scores,
)
from tests.support import create_corpus_df, to_sorted_rows, create_df, write_tables

TITLES = [
    ("b1", "red fox"),
    ("b2", "red owl"),
    ("b3", "blue owl owl"),
    ("b4", "green hen"),
    ("b5", "red fox"),
]
ZERO_AND_NEGATIVE_IDF_TEXTS = [("z1", "x"), ("z2", "x a a a"), ("z3", "x a b")]


def compute_weights(corpus_df):
    return TfIdf.fit(corpus_df).weights(corpus_df)


def test_idf_counts_occurrences_not_documents(spark):
    idf = dict(
        to_sorted_rows(
            build_idf_table(create_corpus_df(spark, TITLES)).select("term", "idf")
        )
    )
    assert idf["owl"] == round(math.log10(5 / 3), 6)


def test_tfidf_weights(spark):
    weights_df = compute_weights(create_corpus_df(spark, TITLES)).filter(
        "doc_id IN ('b1', 'b3')"
    )
    assert to_sorted_rows(weights_df.select("doc_id", "term", "weight")) == [
        ("b1", "fox", 0.198970),
        ("b1", "red", 0.110924),
        ("b3", "blue", 0.232990),
        ("b3", "owl", 0.147899),
    ]


def test_similarity_pairs(spark):
    assert to_sorted_rows(
        similarity_pairs(vectorize(create_corpus_df(spark, TITLES)))
    ) == [
        ("b1", "b2", 0.344315),
        ("b1", "b5", 1.0),
        ("b2", "b3", 0.378958),
        ("b2", "b5", 0.344315),
    ]


def test_recommendations_from_corpus_and_from_pairs_match(spark):
    corpus_df = create_corpus_df(spark, TITLES)
    expected = [
        ("b2", 1, "b3", 0.378958),
        ("b2", 2, "b1", 0.344315),
        ("b2", 3, "b5", 0.344315),
    ]
    assert to_sorted_rows(recommend(corpus_df, "b2")) == expected
    assert (
        to_sorted_rows(
            recommend_from_pairs(similarity_pairs(vectorize(corpus_df)), "b2")
        )
        == expected
    )


def test_query_defaults_to_smallest_id(spark):
    expected = [("b1", 1, "b5", 1.0), ("b1", 2, "b2", 0.344315)]
    assert to_sorted_rows(recommend(create_corpus_df(spark, TITLES))) == expected


def test_isolated_and_unknown_ids_have_no_recommendations(spark):
    corpus_df = create_corpus_df(spark, TITLES)
    assert recommend(corpus_df, "b4").isEmpty()
    assert recommend(corpus_df, "nobody").isEmpty()
    assert recommend(create_corpus_df(spark, [])).isEmpty()


def test_tags_are_not_trimmed_and_ids_compare_as_strings(spark):
    tags = [
        ("9", "Burgers,Salads"),
        ("10", "Burgers,Fries,Free Delivery"),
        ("11", "Sushi,Salads, Fries"),
        ("12", "Coffee"),
    ]
    pairs_df = similarity_pairs(vectorize(create_corpus_df(spark, tags), on_commas))
    assert to_sorted_rows(pairs_df) == [("10", "9", 0.235702), ("11", "9", 0.235702)]


def test_negative_weights_produce_pairs_and_zero_weights_do_not(spark):
    corpus_df = create_corpus_df(spark, ZERO_AND_NEGATIVE_IDF_TEXTS)
    weights_df = (
        compute_weights(corpus_df).filter("doc_id = 'z2'").select("term", "weight")
    )
    assert to_sorted_rows(weights_df) == [("a", -0.093704), ("x", 0.0)]
    assert to_sorted_rows(similarity_pairs(vectorize(corpus_df))) == [
        ("z2", "z3", 0.253318)
    ]


def test_query_vendor_pairs_with_all_others_and_zero_vector_cosine_is_nan(
    spark, tmp_path
):
    tags = {n: f"a,b{n}" for n in range(10, 40)} | {40: "c", 41: ",,"}
    input_dir = write_tables(
        tmp_path,
        candidates=[
            {"customer_id": "C", "id": n, "vendor_tag_name": t} for n, t in tags.items()
        ],
        delivery_orders=[{"customer_id": "C", "vendor_id": n} for n in tags],
    )
    expected_pairs = [(str(min(n, 20)), str(max(n, 20))) for n in tags if n != 20]
    assert to_sorted_rows(vendor_pairs(spark, input_dir, "20")) == expected_pairs
    *_, similar_row, disjoint_row, zero_vector_row = scores = to_sorted_rows(
        vendor_scores(spark, input_dir, "20")
    )
    assert [row[:2] for row in scores] == expected_pairs
    assert (similar_row[2:], disjoint_row[2:], zero_vector_row[2]) == (
        (0.000196, 0.000347),
        (0, 0),
        0,
    )
    assert math.isnan(zero_vector_row[3])
    assert vendor_neighbors(spark, input_dir, "20").count() == 29

    recommendations_df = recommend_from_pairs(
        nonzero_vendor_pairs(spark, input_dir, "20"), "20", k=40
    )
    assert to_sorted_rows(recommendations_df.select("rank", "doc_id"))[-2:] == [
        (29, "39"),
        (30, "41"),
    ]


def test_duplicate_rows_affect_weights_but_do_not_duplicate_pairs(spark):
    corpus_df = create_corpus_df(
        spark, [("d1", "a b"), ("d1", "a b"), ("d2", "a c"), ("d3", "e")]
    )
    assert to_sorted_rows(similarity_pairs(vectorize(corpus_df))) == [
        ("d1", "d2", 0.077889)
    ]


def test_top_k_breaks_ties_by_smallest_id(spark):
    corpus_df = create_corpus_df(
        spark, [(f"t{n:02d}", "a" if n < 13 else "b") for n in range(1, 14)]
    )
    recommended_ids = [
        doc_id for _, _, doc_id, _ in to_sorted_rows(recommend(corpus_df, "t05"))
    ]
    assert recommended_ids == [f"t{n:02d}" for n in range(1, 12) if n != 5]


def test_document_without_terms_has_empty_map_vector(spark):
    corpus_df = create_corpus_df(spark, [("a", "x"), ("b", "  ")])
    vectors = dict(to_map_vectors(compute_weights(corpus_df), corpus_df).collect())
    assert vectors == {"a": {"x": math.log10(2)}, "b": {}}


def test_vendor_corpus_includes_only_candidates_with_matching_customer_order(spark):
    candidates = [
        *[("C1", 9, "Burgers,Salads")] * 2,
        ("C1", 10, "Burgers,Fries"),
        ("C1", 10, None),
        ("C1", 11, "Sushi"),
        ("C2", 12, None),
        (None, 13, "Coffee"),
    ]
    orders = [
        ("C1", 9),
        ("C1", 9),
        ("C1", 10),
        ("C2", 11),
        ("C2", 12),
        (None, 13),
        ("C1", 14),
    ]
    corpus_df = build_ordered_vendor_corpus(
        create_df(
            spark,
            candidates,
            "customer_id string, vendor_id long, vendor_tag_name string",
        ),
        create_df(spark, orders, "customer_id string, vendor_id long"),
    )
    assert to_sorted_rows(corpus_df) == [
        ("10", "Burgers,Fries"),
        ("9", "Burgers,Salads"),
    ]
