"""Term embeddings learned from co-occurrence by reflective random indexing.

Each term is initialized with a random vector. Title vectors are computed as the sum of their terms,
then term vectors as the sum of their titles, and so on. Terms with similar contexts end up close,
even if they never co-occur. See Cohen, Schvaneveldt and Widdows, "Reflective Random Indexing"
(2010).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termkin.operators.cells import IVFIndex
from termkin.operators.dense import sparse_dense_multiply, normalize_rows, random_signs
from termkin.operators.pairs import score_pairs
from termkin.operators.tfidf import TfIdf, normalize_vectors
from termkin.plans.inputs import read_book_titles
from termkin.sources.scratch import materialize
from termkin.sources.store import Store


def semantic_title_top10(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 10,
    n_dims: int = 32,
) -> DataFrame:
    """Return each book's nearest neighbors by embedding; `n_shared` is 0 if no terms overlap.

    The search is approximate, with recall above 90%, but the returned scores are exact.
    Publishes the term embeddings as `meanings`, with the `idf` table needed to weight new titles.
    """
    corpus = read_book_titles(spark, data_dir)
    model = TfIdf.fit(corpus)
    vectors = materialize(normalize_vectors(model.vectors(corpus)))
    published = Store(spark, output).publish_all(
        meanings=fit_term_embeddings(vectors, n_dims), idf=model.idf
    )
    book_embeddings = materialize(
        embed_documents(vectors, published["meanings"], n_dims)
    )
    neighbors = materialize(IVFIndex.build(book_embeddings, k).search(book_embeddings))
    join_keys = ["query_id", "doc_id"]
    overlaps = score_pairs(neighbors.select(*join_keys), vectors, vectors).drop(
        "similarity"
    )
    return neighbors.join(overlaps, join_keys, "left").selectExpr(
        *neighbors.columns, "coalesce(n_shared, 0) AS n_shared"
    )


def fit_term_embeddings(
    vectors: DataFrame, n_dims: int, n_iterations: int = 1
) -> DataFrame:
    """Return (term, values) with a dense unit-length embedding for each term in `vectors`."""
    term_embeddings = (
        vectors.select("term")
        .distinct()
        .withColumn("values", random_signs("term", n_dims))
    )
    for _ in range(n_iterations):
        doc_embeddings = embed_documents(vectors, term_embeddings, n_dims)
        term_embeddings = normalize_rows(
            sparse_dense_multiply(vectors, doc_embeddings, n_dims, "doc_id", "term"),
            n_dims,
        )
    return term_embeddings


def embed_documents(vectors: DataFrame, meanings: DataFrame, n_dims: int) -> DataFrame:
    """Return unit-length document embeddings (doc_id, values) from term embeddings `meanings`."""
    return normalize_rows(
        sparse_dense_multiply(vectors, meanings, n_dims, "term", "doc_id"), n_dims
    )
