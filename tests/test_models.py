"""Trained models must beat simple baselines on held-out data and score the same after reloading."""

from __future__ import annotations

import random
from dataclasses import replace
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from termkin.models.category import predict_categories, vendor_category_model
from termkin.models.clusters import assign_clusters, fit_clusters, title_clusters
from termkin.models.latent import fit_directions, tag_latent_vectors
from termkin.models.propensity import order_propensity_model, order_propensity_scores
from termkin.models.rating import predict_ratings, reader_rating_model
from termkin.models.semantic import (
    embed_documents,
    fit_term_embeddings,
    semantic_title_top10,
)
from termkin.models.topics import title_topics, infer_topic_shares
from termkin.operators.cells import IVFIndex
from termkin.operators.tfidf import TfIdf, normalize_vectors, vectorize
from termkin.plans import stages_sql
from termkin.plans.inputs import read_book_titles, read_vendor_tags
from termkin.sources.scratch import materialize
from termkin.sources.store import Store
from termkin.sources.tables import read_table
from tests.definitions import reference_vectors, dot
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    create_corpus_df,
    data_dir,
    to_sorted_rows,
    run_sql,
    create_df,
    write_tables,
)


def read_stored_tables(spark, store_dir, *tables: str) -> dict:
    return {table: Store(spark, str(store_dir)).read(table) for table in tables}


@pytest.fixture(scope="module")
def themed_dir(spark, tmp_path_factory):
    """Write synthetic titles for three topics with disjoint vocabularies; the ISBN prefix is the topic."""
    rng = random.Random(5)
    books = [
        {
            "isbn": f"{t}{n}",
            "title": " ".join(f"{t}{w}" for w in rng.sample(range(40), 4)),
        }
        for t in "xyz"
        for n in range(150)
    ]
    books += [{"isbn": "blank", "title": "  "}, {"isbn": None, "title": "x1"}]
    return write_tables(tmp_path_factory.mktemp("themed"), books=books)


def test_rating_model_beats_global_mean_baseline(spark, tmp_path):
    held_out = reader_rating_model(spark, data_dir("sf0.01"), str(tmp_path)).toPandas()
    model = read_stored_tables(spark, tmp_path, "overall", "readers", "books")
    mean = model["overall"].first().mean
    error = np.linalg.norm(held_out.rating - held_out.predicted)
    assert error <= 0.85 * np.linalg.norm(held_out.rating - mean)
    assert held_out.predicted.between(1, 10).all()

    cold_start_df = create_df(spark, [(-1, "unknown")], "reader_id long, isbn string")
    assert predict_ratings(cold_start_df, **model).first().predicted == mean


def test_held_out_ratings_do_not_leak_into_predictions(spark, tmp_path, odd_dir):
    expected = to_sorted_rows(reader_rating_model(spark, odd_dir).drop("rating"))
    held_out_keys = {row[:2] for row in expected}
    ratings = [
        (
            {**row, "rating": 1}
            if (row.get("reader_id"), row.get("isbn")) in held_out_keys
            else row
        )
        for row in generate_edge_case_tables()["book_ratings"]
    ]
    modified_dir = write_tables(tmp_path, book_ratings=ratings)
    assert (
        to_sorted_rows(reader_rating_model(spark, modified_dir).drop("rating"))
        == expected
    )


def test_category_model_accuracy_on_held_out_vendors(spark, tmp_path):
    input_dir = data_dir("sf0.1")
    vendors_df = vendor_category_model(spark, input_dir, str(tmp_path))
    held_out = vendors_df.where("is_held_out AND category IS NOT NULL").toPandas()
    assert len(held_out) >= 100
    assert (held_out.category == held_out.predicted).mean() >= 0.75

    tags_df = read_vendor_tags(spark, input_dir).withColumnRenamed(
        "doc_id", "vendor_id"
    )
    rescored_df = predict_categories(
        tags_df, **read_stored_tables(spark, tmp_path, "categories", "evidence")
    )
    assert to_sorted_rows(rescored_df) == to_sorted_rows(
        vendors_df.select("vendor_id", "predicted")
    )


def test_category_model_predicts_for_every_tag_text(spark, odd_dir):
    vendors = vendor_category_model(spark, odd_dir).toPandas()
    assert len(vendors) == run_sql(stages_sql.VENDOR_TEXTS, odd_dir).num_rows
    assert vendors.predicted.isin(vendors.category.dropna()).all()


def test_propensity_model_auc_on_future_orders(spark):
    offers = order_propensity_model(spark, data_dir("sf0.01")).toPandas()
    n_positive = offers.ordered_later.sum()
    u_statistic = (
        offers.score.rank()[offers.ordered_later].sum()
        - n_positive * (n_positive + 1) / 2
    )
    assert u_statistic / (n_positive * (len(offers) - n_positive)) >= 0.65
    assert offers.score.between(0, 1).all()


def test_future_orders_do_not_leak_into_propensity_scores(spark, tmp_path, odd_dir):
    tables = generate_edge_case_tables()
    tables["delivery_orders"] = [
        order
        for order in tables["delivery_orders"]
        if order.get("created_at", datetime.min) < datetime(2024, 10, 1)
    ]
    model_path = str(tmp_path / "model")
    scores = to_sorted_rows(
        order_propensity_model(spark, odd_dir, model_path).drop("ordered_later")
    )
    assert (
        to_sorted_rows(
            order_propensity_scores(spark, odd_dir, model_path, "2024-10-01")
        )
        == scores
    )
    pre_cutoff_scores_df = order_propensity_model(
        spark, write_tables(tmp_path, **tables)
    )
    assert to_sorted_rows(pre_cutoff_scores_df.drop("ordered_later")) == scores
    assert all(0 <= score <= 1 for *_, score in scores)


@pytest.mark.parametrize("fit", [fit_clusters, fit_directions])
def test_fit_warns_when_not_converged(spark, odd_dir, fit):
    vectors_df = materialize(
        normalize_vectors(vectorize(read_book_titles(spark, odd_dir)))
    )
    with pytest.warns(UserWarning, match="not settled"):
        fit(vectors_df, 2, tolerance=-1, max_passes=1)


def compute_centroids(vectors: dict, assignments: dict) -> dict:
    sums = defaultdict(Counter)
    for doc_id, vector in vectors.items():
        sums[assignments[doc_id]].update(vector)
    norms = {
        cluster: np.linalg.norm([*total.values()]) for cluster, total in sums.items()
    }
    return {
        c: {term: w / norms[c] for term, w in total.items()}
        for c, total in sums.items()
    }


@pytest.mark.parametrize("source", ["odd rows", "sf0.01"])
def test_clusters_converge_and_beat_round_robin_baseline(
    spark, odd_dir, tmp_path, source
):
    input_dir = odd_dir if source == "odd rows" else data_dir(source)
    corpus_df = read_book_titles(spark, input_dir)
    vectors = reference_vectors(corpus_df.collect())
    members = title_clusters(spark, input_dir, str(tmp_path)).collect()
    assert sorted(row.isbn for row in members) == sorted(vectors)

    centroids = compute_centroids(
        vectors, {row.isbn: row.cluster_id for row in members}
    )
    assert set(centroids) <= set(range(20))
    assigned_scores = np.array(
        [dot(vectors[row.isbn], centroids[row.cluster_id]) for row in members]
    )
    best_scores = np.array(
        [max(dot(vectors[row.isbn], c) for c in centroids.values()) for row in members]
    )
    assert np.allclose(assigned_scores, [row.similarity for row in members])
    assert (assigned_scores >= best_scores - 1e-9).mean() >= 0.9

    round_robin = {doc_id: n % 20 for n, doc_id in enumerate(sorted(vectors))}
    baseline_centroids = compute_centroids(vectors, round_robin)
    baseline = np.mean(
        [dot(v, baseline_centroids[round_robin[d]]) for d, v in vectors.items()]
    )
    assert assigned_scores.mean() >= 1.3 * baseline

    model = read_stored_tables(spark, tmp_path, "centers", "idf")
    assigned_df = assign_clusters(
        normalize_vectors(TfIdf(model["idf"]).vectors(corpus_df)), model["centers"]
    )
    assert np.allclose(
        sorted(row.similarity for row in assigned_df.collect()), sorted(best_scores)
    )


@pytest.mark.parametrize("source", ["odd rows", "sf0.01"])
def test_latent_vectors_capture_nearly_as_much_energy_as_exact_svd(
    spark, odd_dir, tmp_path, source
):
    input_dir = odd_dir if source == "odd rows" else data_dir(source)
    latent = tag_latent_vectors(spark, input_dir, str(tmp_path)).toPandas()
    coordinates = latent.pivot(index="vendor_id", columns="dim", values="coordinate")
    directions = dict(Store(spark, str(tmp_path)).read("directions").collect())
    basis = np.array([*directions.values()])
    vectors = reference_vectors(
        read_vendor_tags(spark, input_dir).collect(), delimiter=","
    )
    matrix = np.array(
        [[vectors[v].get(term, 0) for term in directions] for v in sorted(vectors)]
    )

    assert np.allclose(basis.T @ basis, np.eye(16))
    assert np.allclose(coordinates, matrix @ basis)
    max_energy = (np.linalg.svd(matrix, compute_uv=False)[:16] ** 2).sum()
    assert (latent.coordinate**2).sum() >= 0.98 * max_energy


def test_latent_dimensions_beyond_tag_count_are_zero(spark, tmp_path):
    offers = [
        {"id": n, "vendor_tag_name": tags}
        for n, tags in enumerate(["a", "a,b", "b", ",,"])
    ]
    latent = tag_latent_vectors(
        spark, write_tables(tmp_path, candidates=offers)
    ).toPandas()
    assert len(latent) == 3 * 16
    assert (latent.coordinate[latent.dim > 2] == 0).all()
    assert (latent.coordinate**2).sum() == pytest.approx(3)


def test_topic_model_recovers_synthetic_topics(spark, themed_dir, tmp_path):
    shares = title_topics(spark, themed_dir, str(tmp_path), n_topics=3).toPandas()
    assert np.allclose(shares.groupby("isbn").share.sum(), 1)
    dominant = (
        shares.sort_values("share").groupby("isbn").last().drop("blank").reset_index()
    )
    by_true_topic = dominant.groupby(dominant.isbn.str[0]).topic_id
    assert by_true_topic.agg(lambda topics: topics.mode()[0]).nunique() == 3
    assert (dominant.isbn.str[0] == dominant.leading_terms.str[0]).mean() >= 0.9

    topics_df = Store(spark, str(tmp_path)).read()
    inferred = infer_topic_shares(
        create_corpus_df(spark, [("new", "y1 y2 y3 unheard")]), topics_df, 3
    ).toPandas()
    assert inferred.sort_values("share").leading_terms.iloc[-1].startswith("y")


def test_topic_model_finds_rare_term_topic_in_large_vocabulary(spark, tmp_path):
    rng, books = random.Random(5), []
    for topic, n_terms, term_freq in (("x", 21_000, 6), ("y", 9_000, 5)):
        tokens = rng.sample(
            range(n_terms), n_terms * term_freq, counts=[term_freq] * n_terms
        )
        books += [
            {
                "isbn": f"{topic}{n}",
                "title": " ".join(f"{topic}{w}" for w in tokens[n : n + 20]),
            }
            for n in range(0, len(tokens), 20)
        ]
    input_dir = write_tables(tmp_path / "in", books=books)
    output_path = str(tmp_path / "out")
    dominant = (
        title_topics(spark, input_dir, output_path, n_topics=2, passes=8)
        .where("share > 0.5")
        .toPandas()
    )
    assert (dominant.isbn.str[0] == dominant.leading_terms.str[0]).mean() >= 0.99
    assert Store(spark, output_path).read().count() == 30_000


def test_topics_align_with_catalog_subject_labels(spark):
    input_dir = data_dir("sf0.1")
    dominant = (
        title_topics(spark, input_dir)
        .toPandas()
        .sort_values("share")
        .groupby("isbn")
        .last()
    )
    labeled = pd.read_parquet(f"{input_dir}/book_subjects.parquet").join(
        dominant, "isbn", how="inner"
    )
    counts = pd.crosstab(labeled.topic_id.values, labeled.subject.values)
    assert counts.max(axis=1).sum() >= 3 * counts.sum().max()


def test_semantic_neighbors_match_topic_without_shared_terms(spark, themed_dir):
    neighbors = semantic_title_top10(spark, themed_dir, k=60).toPandas()
    no_overlap = neighbors[neighbors.n_shared == 0]
    assert len(no_overlap) > 1000
    assert (no_overlap.query_id.str[0] == no_overlap.doc_id.str[0]).mean() >= 0.9


@pytest.mark.parametrize("source", ["clusters", "titles"])
def test_ivf_search_recall_against_brute_force(spark, source):
    if source == "titles":
        vectors_df = materialize(
            normalize_vectors(vectorize(read_book_titles(spark, data_dir("sf0.01"))))
        )
        embeddings_df = materialize(
            embed_documents(vectors_df, fit_term_embeddings(vectors_df, 32), 32)
        )
    else:
        rng = np.random.default_rng(0)
        points = rng.normal(size=(8, 3)).repeat(300, axis=0) + rng.normal(
            0, 0.2, (2400, 3)
        )
        points[::3] = points[0]
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        schema = "doc_id long, values array<double>"
        embeddings_df = create_df(spark, enumerate(points.tolist()), schema)
    ids, points = map(np.array, zip(*sorted(embeddings_df.collect()), strict=True))
    cosines = points @ points.T - 2 * np.eye(len(points))
    top_k = np.argsort(-np.floor(cosines * 1e6 + 0.5), kind="stable")[:, :10]

    index = IVFIndex.build(embeddings_df)
    exact_pairs = set(
        zip(ids.repeat(10).tolist(), ids[top_k].ravel().tolist(), strict=True)
    )
    approx_pairs = {
        (row.query_id, row.doc_id) for row in index.search(embeddings_df).collect()
    }
    assert len(approx_pairs & exact_pairs) >= 0.9 * len(exact_pairs)
    assert (
        index.visits(embeddings_df).join(index.members, "cell").count()
        < 0.25 * len(ids) ** 2
    )

    exhaustive_index = replace(index, n_probes=len(index.centers))
    results = sorted(exhaustive_index.search(embeddings_df, tile_side=1500).collect())
    assert [row.doc_id for row in results] == ids[top_k].ravel().tolist()
    assert np.allclose(
        [row.similarity for row in results], np.take_along_axis(cosines, top_k, 1).flat
    )
