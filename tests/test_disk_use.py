"""Tests that shuffle volume and storage stay proportional to each job's input and output size."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Callable
from datetime import datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.readwriter import DataFrameWriter

from termkin.models import clusters, propensity, semantic, topics
from termkin.operators import (
    agreement,
    corpus,
    estimates,
    matching,
    nearest,
    ratings,
)
from termkin.operators.joins import lookup_join
from termkin.operators.pairs import similarity_pairs
from termkin.operators.postings import MAX_PREFIX, index_corpus, to_postings
from termkin.operators.tfidf import term_frequencies, vectorize
from termkin.plans import jobs, readers, stages, title_graph
from termkin.session import session_settings
from termkin.sources.scratch import materialize
from tests.definitions import (
    reference_top_k,
    reference_similar_pairs,
    reference_vectors,
)
from tests.support import (
    LARGE_INPUT_CONF,
    create_corpus_df,
    get_physical_plan,
    to_sorted_rows,
    create_df,
    write_tables,
)


def generate_texts(n_texts: int, n_terms: int, length: int) -> list[tuple[str, str]]:
    rng = random.Random(7)
    texts = (rng.choices(range(n_terms), k=length) for _ in range(n_texts))
    return [
        (f"d{n:04d}", " ".join(f"w{term}" for term in text))
        for n, text in enumerate(texts)
    ]


TEXTS = generate_texts(120, 30, 8)
VECTORS = reference_vectors(TEXTS)


def run_and_record_shuffles(
    job: Callable[[], DataFrame],
) -> tuple[list[tuple], list[tuple[set, set]]]:
    """Run a job and return its rows, plus the input columns and partition keys of each shuffle."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        result = materialize(job())
    exchanges = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", "".join(plans)
    )
    assert exchanges
    return to_sorted_rows(result), [
        tuple({*re.findall(r"(\w+)#", part)} for part in e) for e in exchanges
    ]


def test_single_vendor_query_writes_one_bucket(spark, odd_dir, tmp_path):
    assert not stages.vendor_neighbors(spark, odd_dir, "3", str(tmp_path)).isEmpty()
    assert len([*tmp_path.rglob("bucket=*")]) == 1


def test_batched_queries_return_same_neighbors(spark):
    docs = index_corpus(create_corpus_df(spark, TEXTS))
    queries = materialize(
        to_postings(vectorize(create_corpus_df(spark, TEXTS)), max_prefix=7)
    )
    excluded_pairs = {
        (query, doc) for query, _, doc, _ in reference_top_k(VECTORS, VECTORS, 2)
    }
    excluded_pairs |= {(query, query) for query in VECTORS}
    excluded_df = create_df(spark, excluded_pairs, "query_id string, doc_id string")
    with patch.object(nearest, "match", wraps=nearest.match) as match_spy:
        with patch.object(nearest, "_MOST_WAVES", 2):
            neighbors = nearest.nearest_neighbors_excluding(
                queries, docs, excluded_df, 3, weights_per_wave=100
            )
    assert match_spy.call_count == 4
    assert to_sorted_rows(neighbors) == reference_top_k(
        VECTORS, VECTORS, 3, lambda *pair: pair not in excluded_pairs
    )


def test_dense_vectors_are_not_replicated_per_probed_cell(spark, odd_dir):
    neighbors, shuffles = run_and_record_shuffles(
        lambda: semantic.semantic_title_top10(spark, odd_dir)
    )
    assert neighbors
    assert not any({"query_id", "values", "cell"} <= columns for columns, _ in shuffles)


def test_graph_id_columns_compress_to_under_half_a_byte_per_pair(spark, tmp_path):
    books = [
        {"isbn": isbn, "title": title} for isbn, title in generate_texts(3000, 20, 3)
    ]
    input_dir = write_tables(tmp_path / "in", books=books)
    output_dir = tmp_path / "out"
    n_pairs = title_graph.title_similarity_pairs(
        spark, input_dir, str(output_dir)
    ).count()
    footers = [pq.read_metadata(path) for path in output_dir.rglob("*.parquet")]
    row_groups = [
        footer.row_group(n) for footer in footers for n in range(footer.num_row_groups)
    ]
    assert (
        sum(g.column(n).total_compressed_size for g in row_groups for n in (0, 1))
        < 0.5 * n_pairs
    )


def test_topic_iterations_do_not_reshuffle_terms_by_document(spark, as_if_huge):
    def count_doc_shuffles(n_iter: int) -> int:
        _, shuffles = run_and_record_shuffles(
            lambda: topics.fit_topics(create_corpus_df(spark, TEXTS), 2, n_iter)
        )
        return sum("term" in columns and "doc_id" in keys for columns, keys in shuffles)

    assert count_doc_shuffles(1) == count_doc_shuffles(0)


def test_cluster_assignment_does_not_shuffle_documents_per_centroid(
    spark, either_route
):
    rows = [("a", "x", 0.6), ("a", "y", 0.8), ("b", "x", -1.0), ("c", "z", 1.0)]
    vectors = create_df(spark, rows, "doc_id string, term string, weight double")
    rows = [(0, "x", 1.0), (2, "y", 1.0)]
    centroids = create_df(spark, rows, "cluster_id int, term string, weight double")
    assignments, shuffles = run_and_record_shuffles(
        lambda: clusters.assign_clusters(vectors, centroids)
    )
    assert assignments == [("a", 2, 0.8), ("b", 0, -1.0)]
    assert not any({"doc_id", "cluster_id"} <= keys for _, keys in shuffles)


def test_small_query_batch_ranks_only_postings_for_query_terms(spark):
    texts = generate_texts(3000, 500, 6)
    docs = index_corpus(create_corpus_df(spark, texts))
    vectors = reference_vectors(texts)
    queries = materialize(docs.filter("doc_id = 'd0001'").coalesce(1))
    excluded_df = create_df(
        spark, [("d0001", "d0001")], "query_id string, doc_id string"
    )
    with patch.object(nearest, "with_rank", wraps=nearest.with_rank) as rank_spy:
        with session_settings(spark, {"spark.termkin.smallInputBytes": "0"}):
            neighbors = to_sorted_rows(
                nearest.nearest_neighbors_excluding(queries, docs, excluded_df, 3)
            )
    assert neighbors == reference_top_k({"d0001": vectors["d0001"]}, vectors, 3)
    assert (
        max(call.args[0].count() for call in rank_spy.call_args_list)
        < docs.count() / 10
    )


def test_term_frequencies_shuffle_only_with_duplicate_ids(spark):
    texts = [("a", " x  y x "), ("b", ""), ("c", "  "), ("d", "y"), ("e", None)]
    for rows in (texts, [*texts, ("a", "x z")]):
        expected = term_frequencies(create_corpus_df(spark, rows))
        with session_settings(spark, LARGE_INPUT_CONF):
            actual = term_frequencies(create_corpus_df(spark, rows))
            assert (actual.dtypes, to_sorted_rows(actual)) == (
                expected.dtypes,
                to_sorted_rows(expected),
            )
            assert ("Exchange" in get_physical_plan(actual)) == (rows is not texts)


@pytest.fixture(scope="module")
def documents_dir(spark, tmp_path_factory):
    rows = [{"doc_id": n, "text": text} for n, (_, text) in enumerate(TEXTS)]
    return write_tables(tmp_path_factory.mktemp("documents"), documents=rows)


def assert_term_counts_not_shuffled(spark, job: Callable, input_dir: str) -> None:
    expected = to_sorted_rows(job(spark, input_dir))
    with session_settings(spark, LARGE_INPUT_CONF):
        actual, shuffles = run_and_record_shuffles(lambda: job(spark, input_dir))
    assert actual == expected != []
    assert not any({"doc_id", "term"} <= keys for _, keys in shuffles)


def test_score_estimation_keeps_only_shared_terms(spark):
    vectors = vectorize(
        create_corpus_df(spark, [("a", "x y"), ("b", "x z"), ("c", "y z")])
    )
    targets = create_df(spark, [(1, "a")], "reader_id long, doc_id string")
    scores = create_df(spark, [(1, "b", 7)], "reader_id long, doc_id string, score int")
    with patch.object(
        ratings, "_neighbors_by_term", wraps=ratings._neighbors_by_term
    ) as neighbors_spy:
        actual = to_sorted_rows(
            ratings.estimate_weighted_scores(targets, scores, vectors)
        )
    assert actual == [(1, "a", 1, 7.0)]
    assert [
        to_sorted_rows(side.select("term")) for side in neighbors_spy.call_args.args
    ] == [[("x",)]] * 2


def test_single_document_query_does_not_shuffle_term_counts(spark, documents_dir):
    assert_term_counts_not_shuffled(spark, jobs.document_recommendations, documents_dir)


def test_merged_sketches_are_not_shuffled(spark, either_route):
    vectors = vectorize(create_corpus_df(spark, TEXTS))
    counts, shuffles = run_and_record_shuffles(
        lambda: estimates.estimate_neighbor_counts(vectors)
    )
    pairs = reference_similar_pairs(VECTORS)
    assert counts == [
        (doc, sum(doc in pair for pair in pairs)) for doc in sorted(VECTORS)
    ]
    assert not any({"doc_id", "buf"} <= columns for columns, _ in shuffles)


def test_index_entries_are_pruned_when_queries_are_too_large_to_broadcast(spark):
    texts = generate_texts(3000, 500, 6)
    postings = index_corpus(create_corpus_df(spark, texts))
    vectors = reference_vectors(texts)
    query_vectors = {doc_id: vectors[doc_id] for doc_id in ("d0001", "d0002", "d2000")}
    query_ids = create_df(
        spark, [(doc_id,) for doc_id in query_vectors], "doc_id string"
    )
    with patch.object(nearest, "match", wraps=nearest.match) as match_spy:
        with session_settings(spark, LARGE_INPUT_CONF):
            neighbors = to_sorted_rows(
                nearest.NeighborIndex.build(postings, 4).neighbors(query_ids)
            )
    assert neighbors == reference_top_k(query_vectors, vectors, 4)
    assert match_spy.call_args.args[1].count() < postings.count() / 10


def test_prefixes_are_not_shuffled_to_join_score_thresholds(spark, as_if_huge):
    index = nearest.NeighborIndex.build(index_corpus(create_corpus_df(spark, TEXTS)), 3)
    neighbors, shuffles = run_and_record_shuffles(index.neighbors)
    assert neighbors == reference_top_k(VECTORS, VECTORS, 3)
    assert not any(
        "weights" in columns and "query_id" in keys for columns, keys in shuffles
    )


def test_offers_without_orders_are_filtered_before_join(spark, as_if_huge):
    rows = [(f"c{n % 20}", n, f"tag{n}") for n in range(500)]
    offers = create_df(
        spark, rows, "customer_id string, vendor_id long, vendor_tag_name string"
    )
    rows = [("c3", 23), ("c3", 23), ("c4", 23), (None, 5), ("c5", None)]
    orders = create_df(spark, rows, "customer_id string, vendor_id long")
    with patch.object(corpus, "lookup_join", wraps=corpus.lookup_join) as join_spy:
        assert to_sorted_rows(corpus.build_ordered_vendor_corpus(offers, orders)) == [
            ("23", "tag23")
        ]
    assert join_spy.call_args.args[0].count() < 10


def test_member_postings_are_filtered_to_group_query_terms(spark, either_route):
    texts = generate_texts(200, 300, 5)
    postings = index_corpus(create_corpus_df(spark, texts))
    vectors = reference_vectors(texts)
    members = create_df(
        spark, [(g, d) for g in (1, 2) for d in vectors], "g int, doc_id string"
    )
    queries = create_df(spark, [(1, "d0001"), (3, "d0002")], "g int, query_id string")
    with patch.object(nearest, "lookup_join", wraps=nearest.lookup_join) as join_spy:
        neighbors = to_sorted_rows(
            nearest.nearest_neighbors_within_groups(
                queries, members, postings, ["g"], 3
            )
        )
    assert neighbors == [
        (1, *row) for row in reference_top_k({"d0001": vectors["d0001"]}, vectors, 3)
    ]
    [member_postings] = [
        call.args[1]
        for call in join_spy.call_args_list
        if call.args[2] == ["g", "term"]
    ]
    assert 0 < member_postings.count() < postings.count() / 10


def test_attributes_are_joined_only_for_pairs_that_may_match(spark, either_route):
    rows = [
        (n, "reader", value)
        for n in range(100)
        for value in (f"own{n}", f"r{n // 2}", None)
    ]
    attributes = create_df(spark, rows * 2, "doc_id int, kind string, value string")
    rows = [(a, b) for a in range(101) for b in range(max(0, a - 10), a)]
    pairs = create_df(spark, rows, "query_id int, doc_id int")
    with patch.object(
        agreement, "fanout_join", wraps=agreement.fanout_join
    ) as join_spy:
        actual = to_sorted_rows(agreement.compare_attributes(pairs, attributes))
    assert actual == [(a, b, "reader", a // 2 == b // 2) for a, b in rows if a < 100]
    assert join_spy.call_args.args[0].count() < len(rows) / 5


def test_tags_are_filtered_by_customer_profile_before_join(spark, tmp_path):
    tags = [f"own{n},more{n},twin{n // 2}" for n in range(200)]
    offers = [
        {"customer_id": "c", "id": n, "vendor_tag_name": t} for n, t in enumerate(tags)
    ]
    orders = [{"customer_id": "c", "vendor_id": 0, "created_at": datetime(2024, 1, 5)}]
    input_dir = write_tables(tmp_path, candidates=offers, delivery_orders=orders)
    with patch("termkin.operators.pairs.lookup_join", wraps=lookup_join) as join_spy:
        features = propensity.build_offer_features(
            *propensity._load_inputs(spark, input_dir), "2024-06-01"
        )
    vectors = reference_vectors(
        [(n, text.replace(",", " ")) for n, text in enumerate(tags)]
    )
    expected = [
        (id2, score) for id1, id2, score in reference_similar_pairs(vectors) if id1 == 0
    ]
    assert (
        to_sorted_rows(features.filter("taste != 0").select("vendor_id", "taste"))
        == expected
        != []
    )
    assert features.count() == 199 and join_spy.call_args.args[0].count() < 20


def test_only_postings_with_many_ties_are_shuffled_for_pruning(spark, as_if_huge):
    texts = [*TEXTS, *((f"copy{n}", "w1 w2") for n in range(9))]
    postings = index_corpus(create_corpus_df(spark, texts))
    vectors = reference_vectors(texts)
    with patch.object(nearest, "top_k", wraps=nearest.top_k) as top_k_spy:
        index = nearest.NeighborIndex.build(postings, 3)
    assert top_k_spy.call_args_list[0].args[0].count() == 2 * 9
    assert index.entries.count() == postings.count() - 2 * 5
    assert to_sorted_rows(index.neighbors()) == reference_top_k(vectors, vectors, 3)


def test_self_join_shuffles_each_posting_once(spark):
    postings = index_corpus(create_corpus_df(spark, TEXTS))
    with patch.object(matching, "spread", wraps=matching.spread) as spread_spy:
        neighbors = to_sorted_rows(nearest.NeighborIndex.build(postings, 3).neighbors())
    assert neighbors == reference_top_k(VECTORS, VECTORS, 3)
    [shuffled_df] = [
        call.args[0] for call in spread_spy.call_args_list if call.args[1:] == ("cell",)
    ]
    assert shuffled_df.count() <= postings.count()


@pytest.mark.parametrize("stride", [1, 7])
def test_self_join_finds_all_neighbors_when_hot_cells_are_split(spark, stride):
    index = nearest.NeighborIndex.build(index_corpus(create_corpus_df(spark, TEXTS)), 3)
    with session_settings(spark, {"spark.termkin.hotGroupRows": "30"}):
        assert index.outline.largest_cell > 30 * matching._WEIGHTS_PER_ROW
        with patch.object(matching, "counting_stride", return_value=stride):
            assert to_sorted_rows(index.neighbors()) == reference_top_k(
                VECTORS, VECTORS, 3
            )


def test_long_documents_do_not_force_extra_shuffles_of_all_scores(spark):
    postings = index_corpus(create_corpus_df(spark, TEXTS), max_prefix=7)
    neighbors = nearest.NeighborIndex.build(postings, 3).neighbors()
    assert get_physical_plan(neighbors).partition("Union")[0].count("Exchange") == 1
    assert to_sorted_rows(neighbors) == reference_top_k(VECTORS, VECTORS, 3)


@pytest.mark.parametrize("budget", [0, 1500, 10_000])
def test_widest_vectors_are_shuffled_without_prefixes(spark, budget):
    texts = [
        *TEXTS,
        *((f"wide {doc_id}", text) for doc_id, text in generate_texts(60, 400, 60)),
    ]
    postings = index_corpus(create_corpus_df(spark, texts))
    vectors = reference_vectors(texts)
    conf = {
        "spark.termkin.smallInputBytes": "0",
        "spark.termkin.broadcastWeights": str(budget),
    }
    with patch.object(matching, "spread", wraps=matching.spread) as spread_spy:
        with session_settings(spark, conf):
            neighbors = to_sorted_rows(
                nearest.NeighborIndex.build(postings, 3).neighbors()
            )
    assert neighbors == reference_top_k(vectors, vectors, 3)
    [shuffled_df] = [
        call.args[0] for call in spread_spy.call_args_list if call.args[1:] == ("cell",)
    ]
    assert (
        min(budget / 2, 3000) <= shuffled_df.filter("weights IS NULL").count() <= budget
    )


def test_excluded_document_terms_are_shuffled_once(spark, as_if_huge):
    docs = index_corpus(create_corpus_df(spark, TEXTS))
    excluded_pairs = {
        (query, doc) for query, _, doc, _ in reference_top_k(VECTORS, VECTORS, 2)
    }
    excluded_pairs |= {(query, query) for query in VECTORS}
    excluded_df = create_df(spark, excluded_pairs, "query_id string, doc_id string")
    neighbors, shuffles = run_and_record_shuffles(
        lambda: nearest.nearest_neighbors_excluding(docs, docs, excluded_df, 3)
    )
    assert neighbors == reference_top_k(
        VECTORS, VECTORS, 3, lambda *pair: pair not in excluded_pairs
    )
    assert sum(keys == {"query_id", "term"} for _, keys in shuffles) == 1


def test_wide_profile_is_not_joined_to_all_postings_in_large_catalog(spark, tmp_path):
    texts = generate_texts(40_000, 30_000, 8)
    vectors = reference_vectors(texts)
    liked_isbns = {isbn for isbn, _ in texts[:135]}
    profile = Counter()
    for isbn in liked_isbns:
        profile.update(vectors[isbn])
    norm = math.hypot(*profile.values())
    profiles = {1: {term: weight / norm for term, weight in profile.items()}}
    books = [{"isbn": isbn, "title": title} for isbn, title in texts]
    book_ratings = [{"reader_id": 1, "isbn": isbn, "rating": 9} for isbn in liked_isbns]
    input_dir = write_tables(tmp_path, books=books, book_ratings=book_ratings)
    with patch.object(matching, "_sum_in_join", side_effect=AssertionError):
        with session_settings(spark, {"spark.termkin.smallInputBytes": "0"}):
            suggestions = to_sorted_rows(
                readers.reader_book_suggestions(spark, input_dir)
            )
    assert len(profile) > MAX_PREFIX
    assert (
        suggestions
        == reference_top_k(
            profiles, vectors, 10, lambda _, isbn: isbn not in liked_isbns
        )
        != []
    )


def test_graph_shuffle_scales_with_documents_not_pairs(spark):
    def count_shuffled_blocks(n_texts: int) -> int:
        texts = [
            (doc, f"the the {text}") for doc, text in generate_texts(n_texts, 40, 2)
        ]
        vectors = vectorize(create_corpus_df(spark, texts))
        df_class = type(vectors)
        with patch.object(
            df_class, "repartition", autospec=True, side_effect=df_class.repartition
        ) as spy:
            pairs = similarity_pairs(vectors, tile_side=2)
        assert to_sorted_rows(pairs) == reference_similar_pairs(
            reference_vectors(texts)
        )
        return sum(
            call.args[0].count()
            for call in spy.call_args_list
            if "high" in call.args[1:]
        )

    assert 0 < count_shuffled_blocks(512) < 5 * count_shuffled_blocks(128)


def test_block_size_is_capped_at_tile_side_with_duplicate_documents(
    spark, either_route
):
    texts = TEXTS + [(f"copy{n}", "w1 w2") for n in range(90)]
    vectors = vectorize(create_corpus_df(spark, texts))
    df_class = type(vectors)
    with patch.object(
        df_class, "repartition", autospec=True, side_effect=df_class.repartition
    ) as spy:
        pairs = similarity_pairs(vectors, tile_side=3, carried_terms=7)
    assert to_sorted_rows(pairs) == reference_similar_pairs(reference_vectors(texts))
    [blocks] = [
        call.args[0]
        for call in spy.call_args_list
        if "entries1" in call.args[0].columns
    ]
    assert blocks.selectExpr("max(size(entries1))").first()[0] == 3
