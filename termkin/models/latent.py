"""Dense embeddings of sparse vectors, using a truncated SVD computed by subspace iteration.

The singular vectors (`directions`) are stored as a table with one row per term. Only square
matrices with one row per direction are collected to the driver. See Halko, Martinsson and Tropp,
"Finding Structure with Randomness" (2011).
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termkin.functions.text import on_commas
from termkin.operators.dense import (
    gram_matrix,
    sparse_dense_multiply,
    random_signs,
    transform_rows,
)
from termkin.operators.tfidf import TfIdf, normalize_vectors
from termkin.plans.inputs import read_vendor_tags
from termkin.sources.scratch import checkpoint_iteration, materialize
from termkin.sources.store import Store


def tag_latent_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None, n_dims: int = 16
) -> DataFrame:
    """Return each vendor's coordinates along the leading singular directions of the tag vectors.

    Publishes `directions` along with the `idf` table needed to weight new vendors.
    """
    corpus = read_vendor_tags(spark, data_dir)
    model = TfIdf.fit(corpus, on_commas)
    vectors = materialize(normalize_vectors(model.vectors(corpus)))
    published = Store(spark, output).publish_all(
        directions=fit_directions(vectors, n_dims), idf=model.idf
    )
    coordinates = project(vectors, published["directions"], n_dims)
    return coordinates.selectExpr("doc_id", "posexplode(values)").selectExpr(
        "doc_id AS vendor_id", "pos + 1 AS dim", "col AS coordinate"
    )


def fit_directions(
    vectors: DataFrame, n_dims: int, tolerance: float = 0.004, max_passes: int = 30
) -> DataFrame:
    """Return orthonormal directions as (term, values) rows; those beyond the data's rank are zero.

    The subspace is oversampled by a factor of three, so the leading directions converge within a
    few iterations. Iteration stops once the relative change in the energy they capture is at most
    `tolerance`, or with a warning after `max_passes`.
    """
    subspace_dim = 3 * n_dims
    sketch = (
        vectors.select("term")
        .distinct()
        .withColumn("values", random_signs("term", subspace_dim))
    )
    basis, previous_energy = sketch, np.inf

    def compute_next_sketch(_: DataFrame) -> DataFrame:
        return sparse_dense_multiply(
            vectors,
            project(vectors, basis, subspace_dim),
            subspace_dim,
            "doc_id",
            "term",
        )

    for _ in range(max_passes):
        sketch = checkpoint_iteration(sketch, compute_next_sketch)
        eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix(sketch, subspace_dim))
        eigenvalues = eigenvalues[::-1]
        eigenvectors = eigenvectors[:, ::-1]
        is_nonzero = eigenvalues > eigenvalues[0] * 1e-12
        norms = np.sqrt(np.where(is_nonzero, eigenvalues, np.inf))
        basis = transform_rows(sketch, eigenvectors / norms)
        energy = norms[is_nonzero][:n_dims].sum()
        if abs(energy - previous_energy) <= tolerance * energy:
            break
        previous_energy = energy
    else:
        warnings.warn(
            f"the directions have not settled in {max_passes} passes", stacklevel=2
        )
    return basis.withColumn("values", F.slice("values", 1, n_dims))


def project(vectors: DataFrame, directions: DataFrame, n_dims: int) -> DataFrame:
    """Project sparse vectors onto the directions, returning (doc_id, values)."""
    return sparse_dense_multiply(vectors, directions, n_dims, "term", "doc_id")
