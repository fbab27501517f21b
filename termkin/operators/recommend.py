"""Recommendations for a single document, computed from a corpus or from precomputed pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termkin.functions.scores import ranking_order, to_millionths
from termkin.functions.text import Tokenizer, on_spaces
from termkin.operators.joins import join_totals, skewed_lookup_join
from termkin.operators.tfidf import inverse_document_frequency, term_counts, tokens
from termkin.operators.windows import top_k, with_rank
from termkin.sources.scratch import materialize

DocId = str | int

_RANKED_LIST_COLUMNS = ("query_id", "rank", "doc_id", "similarity")


def get_default_query_id(corpus: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the smallest doc_id as `query_id`, the default when no query is specified."""
    return corpus.groupBy(*by).agg(F.min("doc_id").alias("query_id"))


def compute_query_similarities(
    corpus: DataFrame,
    query_id: DocId | Column | None = None,
    tokenizer: Tokenizer = on_spaces,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return (query_id, doc_id, similarity) for every other document with positive similarity.

    Runs in two passes and only generates pairs involving the query. The first pass counts corpus
    and query terms together. The second aggregates each document's dot product and squared norm.

    `query_id` may also be an aggregate expression that selects an id from the corpus, or from
    each `by` group.
    """
    id_type = corpus.schema["doc_id"].dataType
    query_id_expr = (
        F.min("doc_id") if query_id is None else F.lit(query_id).try_cast(id_type)
    )
    totals = corpus.groupBy(*by).agg(
        query_id_expr.alias("query_id"), F.count("*").alias("n_docs")
    )
    corpus = join_totals(corpus, totals, by)

    vocabulary = materialize(
        tokens(corpus, tokenizer)
        .groupBy(*by, "n_docs", "term")
        .agg(F.count("*").alias("cf"), F.expr("count_if(doc_id = query_id) AS query_n"))
        # Most terms occur only once. Their idf depends only on N, so they need not be stored.
        .filter("cf > 1 OR query_n > 0")
        .select(*by, "term", "cf", "query_n", inverse_document_frequency().alias("idf"))
    )
    group_cols = [*by, "query_id", "n_docs"]
    counts = term_counts(corpus, tokenizer, group_cols)
    doc_totals = (
        skewed_lookup_join(counts, vocabulary, [*by, "term"], "cf", "left")
        .groupBy(*group_cols, "doc_id")
        .agg(
            F.expr("sum(idf * idf * n * query_n) AS dot"),
            F.expr("sum(pow(n * coalesce(idf, log10(n_docs)), 2)) AS square"),
        )
        .filter("dot > 0 AND doc_id != query_id")
    )
    query_squared_norm = (
        vocabulary.filter("query_n > 0")
        .groupBy(*by)
        .agg(F.expr("sum(pow(query_n * idf, 2)) AS query_square"))
    )
    return join_totals(doc_totals, query_squared_norm, by).selectExpr(
        *by, "query_id", "doc_id", "dot / sqrt(square * query_square) AS similarity"
    )


def recommend(
    corpus: DataFrame,
    query_id: DocId | Column | None = None,
    tokenizer: Tokenizer = on_spaces,
    k: int = 10,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the k documents most similar to the query, which defaults to the smallest doc_id."""
    neighbors = compute_query_similarities(corpus, query_id, tokenizer, by)
    return top_k(neighbors, by, ranking_order(), k).select(*by, *_RANKED_LIST_COLUMNS)


def get_neighbors_from_pairs(pairs: DataFrame, query_id: DocId | None) -> DataFrame:
    """Return (query_id, doc_id, similarity) for pairs where id1 or id2 matches `query_id`."""
    query_id_expr = F.lit(query_id).try_cast(pairs.schema["id1"].dataType)
    matches_id1 = F.col("id1") == query_id_expr
    return pairs.filter(matches_id1 | (F.col("id2") == query_id_expr)).select(
        query_id_expr.alias("query_id"),
        F.when(matches_id1, F.col("id2")).otherwise(F.col("id1")).alias("doc_id"),
        "similarity",
    )


def recommend_from_pairs(
    pairs: DataFrame, query_id: DocId | None, k: int = 10
) -> DataFrame:
    """Return the query's top k neighbors via a full scan; see `adjacency` for repeated lookups."""
    return top_k_neighbors(get_neighbors_from_pairs(pairs, query_id), [], k)


def top_k_neighbors(neighbors: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Return the top k neighbors per `by` group, ranking NaN similarities last."""
    return top_k(neighbors, by, [F.isnan("similarity"), *ranking_order()], k).select(
        *_RANKED_LIST_COLUMNS
    )


def rank_all_neighbors(neighbors: DataFrame) -> DataFrame:
    """Rank all neighbors of a single document using a distributed sort."""
    scored = materialize(neighbors.withColumn("level", to_millionths("similarity")))
    return with_rank(scored, [], ["-level", "doc_id"]).select(*_RANKED_LIST_COLUMNS)
