"""Cluster similar titles with spherical k-means on sparse vectors.

Each center has one dimension per vocabulary term, so the centers are stored as a table
(cluster_id, term, weight) and each iteration is a pair of joins.
"""

from __future__ import annotations

import warnings
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termkin.functions.hashing import hash_bucket
from termkin.operators.joins import lookup_join, skewed_lookup_join
from termkin.operators.sizing import ensure_parquet_scan
from termkin.operators.tfidf import TfIdf, normalize_vectors
from termkin.operators.windows import top_k
from termkin.plans.inputs import read_book_titles
from termkin.sources.scratch import (
    checkpoint_iteration,
    materialize,
    materialize_result,
    release,
)
from termkin.sources.store import Store


def title_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None, n_clusters: int = 20
) -> DataFrame:
    """Assign each book to a cluster, with its cosine similarity to the cluster center.

    Publishes `centers` along with the `idf` table needed to weight new titles.
    """
    corpus = read_book_titles(spark, data_dir)
    model = TfIdf.fit(corpus)
    vectors = materialize(normalize_vectors(model.vectors(corpus)).drop("cf"))
    centers, members = fit_clusters(vectors, n_clusters)
    Store(spark, output).publish_all(centers=centers, idf=model.idf)
    return members.withColumnRenamed("doc_id", "isbn")


def fit_clusters(
    vectors: DataFrame, n_clusters: int, tolerance: float = 0.03, max_passes: int = 30
) -> tuple[DataFrame, DataFrame]:
    """Return the centers and the members (doc_id, cluster_id, similarity) they were computed from.

    Clusters are seeded with the terms that have the largest total squared weight. Iteration stops
    once the fraction of documents closer to another center is at most `tolerance`, or with a
    warning after `max_passes`.
    """
    term_weights = vectors.groupBy("term").agg(
        F.expr("floor(sum(weight * weight) * 1e6) AS mass")
    )
    seeds = top_k(term_weights, [], [F.desc("mass"), F.asc("term")], n_clusters)
    seeds = materialize(
        seeds.selectExpr("int(rank - 1) AS cluster_id", "term", "1D AS weight")
    )
    abs_vectors = vectors.withColumn("weight", F.abs("weight"))
    centers = _compute_centers(vectors, assign_clusters(abs_vectors, seeds))

    # A document that shares no term with any center starts in an arbitrary, hash-based cluster.
    fallback_cluster = hash_bucket(n_clusters, "doc_id").cast("int").alias("closest")
    members = vectors.select("doc_id").distinct().select("*", fallback_cluster)
    members = checkpoint_iteration(
        members, partial(_reassign_clusters, vectors, centers)
    )
    for _ in range(max_passes):
        release(centers)
        centers = _compute_centers(
            vectors, members.selectExpr("doc_id", "closest AS cluster_id")
        )
        members = checkpoint_iteration(
            members, partial(_reassign_clusters, vectors, centers)
        )
        reassignment_rate = members.selectExpr(
            "coalesce(avg(int(closest != cluster_id)), 0)"
        ).first()[0]
        if reassignment_rate <= tolerance:
            break
    else:
        warnings.warn(
            f"the clusters have not settled in {max_passes} passes", stacklevel=2
        )
    return centers.drop("n_docs"), members.drop("closest")


def assign_clusters(vectors: DataFrame, centers: DataFrame) -> DataFrame:
    """Return (doc_id, cluster_id, similarity) for each unit vector's nearest center.

    Vectors that share no term with any center are omitted.
    """
    ordering = [F.desc("similarity"), F.asc("cluster_id")]
    return top_k(_center_similarities(vectors, centers), ["doc_id"], ordering, 1).drop(
        "rank"
    )


def _center_similarities(vectors: DataFrame, centers: DataFrame) -> DataFrame:
    """Return (doc_id, cluster_id, similarity) for documents and centers that share a term.

    A document's partial sums for all centers are shuffled as a single row.
    """
    cluster_ids = range(1 + (centers.agg(F.max("cluster_id")).first()[0] or 0))
    if "n_docs" not in centers.columns:
        vectors = ensure_parquet_scan(vectors)
        doc_freqs = vectors.groupBy("term").agg(F.count("*").alias("n_docs"))
        centers = centers.unionByName(doc_freqs, allowMissingColumns=True)
    pivoted_centers = centers.groupBy("term").agg(
        F.sum("n_docs").alias("n_docs"),
        *(
            F.expr(f"max(if(cluster_id = {i}, weight, NULL)) AS center{i}")
            for i in cluster_ids
        ),
    )
    dot_products = ", ".join(f"sum(weight * center{i})" for i in cluster_ids)
    return (
        skewed_lookup_join(vectors, materialize(pivoted_centers), ["term"], "n_docs")
        .groupBy("doc_id")
        .agg(F.expr(f"array({dot_products}) AS sums"))
        .selectExpr("doc_id", "posexplode(sums) AS (cluster_id, similarity)")
        .filter("similarity IS NOT NULL")
    )


def _compute_centers(vectors: DataFrame, members: DataFrame) -> DataFrame:
    def sum_and_normalize() -> DataFrame:
        sums = materialize(
            lookup_join(vectors, members.select("doc_id", "cluster_id"), ["doc_id"])
            .groupBy("cluster_id", "term")
            .agg(F.sum("weight").alias("weight"), F.count("*").alias("n_docs"))
        )
        squared_norms = sums.groupBy("cluster_id").agg(
            F.expr("sum(weight * weight) AS square")
        )
        with_norms = sums.join(F.broadcast(squared_norms), "cluster_id")
        return with_norms.selectExpr(
            "cluster_id", "term", "weight / sqrt(square) AS weight", "n_docs"
        )

    return materialize_result(vectors.sparkSession, sum_and_normalize)


def _reassign_clusters(
    vectors: DataFrame, centers: DataFrame, members: DataFrame
) -> DataFrame:
    """Move members to their `closest` cluster, then recompute `closest` from the given centers."""
    assignments = members.selectExpr("doc_id", "closest AS own")
    return (
        assignments.join(_center_similarities(vectors, centers), "doc_id", "left")
        .groupBy("doc_id", "own")
        .agg(
            F.expr(
                "coalesce(max(similarity) FILTER (WHERE cluster_id = own), 0) AS similarity"
            ),
            F.expr(
                "max(struct(similarity, cluster_id = own, cluster_id)).cluster_id AS best"
            ),
        )
        .selectExpr(
            "doc_id",
            "own AS cluster_id",
            "similarity",
            "coalesce(best, own) AS closest",
        )
    )
