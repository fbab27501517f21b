"""Title similarity graph jobs: pairs, size estimates, connected components and random walks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termkin.functions.scores import round_significant
from termkin.operators.copies import deduplicate_vectors
from termkin.operators.corpus import distinct_keys
from termkin.operators.estimates import (
    estimate_neighbor_counts,
    estimate_similarity_quantiles,
)
from termkin.operators.graph import connected_components, random_walk_with_restart
from termkin.operators.joins import join_totals, lookup_join
from termkin.operators.matching import close_pairs
from termkin.operators.pairs import similarity_pairs
from termkin.operators.postings import index_corpus, filter_by_doc_ids
from termkin.operators.recommend import get_default_query_id
from termkin.operators.tfidf import term_counts, normalize_vectors, vectorize, with_idf
from termkin.operators.windows import (
    RunningAggregate,
    top_k,
    with_running_aggregates,
    with_group_totals,
)
from termkin.plans.inputs import read_book_titles
from termkin.sources.scratch import materialize
from termkin.sources.store import Store
from termkin.sources.tables import read_table


def title_similarity_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all book pairs with a non-zero cosine similarity.

    The pair count is quadratic in the catalog size; use `term_pair_load` to estimate it first.
    """
    return Store(spark, output).publish(
        similarity_pairs(vectorize(read_book_titles(spark, data_dir)))
    )


def close_title_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return all book pairs with near-duplicate titles, such as editions of the same work."""
    return close_pairs(index_corpus(read_book_titles(spark, data_dir)), threshold)


def approx_related_title_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.5, overlap: float = 0.85
) -> DataFrame:
    """Find related title pairs with approximate recall and exact scores.

    A lower `overlap` trades recall for speed. Pairs with a cosine similarity of at least
    threshold / overlap are always found.
    """
    return close_pairs(
        index_corpus(read_book_titles(spark, data_dir), overlap=overlap), threshold
    )


def pairs_without_common_terms(
    spark: SparkSession, data_dir: str, max_books: int = 100
) -> DataFrame:
    """Compute partial cosine similarities using only terms found in at most `max_books` books.

    Capping the document frequency keeps the graph size linear in the catalog size.
    """
    vectors = materialize(vectorize(read_book_titles(spark, data_dir)))
    rare_terms = vectors.groupBy("term").count().filter(F.col("count") <= max_books)
    pairs = similarity_pairs(vectors, rare_terms)
    return pairs.withColumnRenamed("similarity", "partial_similarity")


def term_pair_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank terms by the pairs they generate, with their cumulative share of an all-pairs run."""
    corpus = read_book_titles(spark, data_dir)
    shared_terms = _compute_term_stats(term_counts(corpus), corpus).filter(
        "n_books > 1 AND idf != 0"
    )
    pair_counts = materialize(
        shared_terms.selectExpr(
            "term", "n_books", "n_books * (n_books - 1) DIV 2 AS n_pairs"
        )
    )
    aggregates = {
        "n_before": RunningAggregate("sum", "1"),
        "pairs_before": RunningAggregate("sum", "double(n_pairs)"),
        "all_pairs": RunningAggregate("sum", "double(n_pairs)", "all"),
    }
    return with_running_aggregates(
        pair_counts, [], ["-n_books", "term"], aggregates
    ).selectExpr(
        "term",
        "n_before + 1 AS rank",
        "n_books",
        "n_pairs",
        "(pairs_before + n_pairs) / all_pairs AS cumulative_share",
    )


def unmatched_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books that cannot get recommendations, each with a reason code.

    The result is derived from term counts, without computing any pairs.
    """
    corpus = read_book_titles(spark, data_dir)
    counts = term_counts(corpus)
    term_stats = materialize(_compute_term_stats(counts, corpus))
    # Each book goes through four ordered checks; the first failure determines its reason code.
    term_checks = lookup_join(
        counts, term_stats, ["term"], fact_rows="n_books"
    ).selectExpr(
        "doc_id AS isbn",
        "CASE WHEN idf = 0 THEN 2 WHEN n_books = 1 THEN 3 ELSE 4 END AS passed",
    )
    books = read_table(spark, data_dir, "books").filter("isbn IS NOT NULL")
    title_checks = books.selectExpr("isbn", "int(title IS NOT NULL) AS passed")
    return (
        title_checks.unionByName(term_checks)
        .groupBy("isbn")
        .agg(F.max("passed").alias("passed"))
        .filter("passed < 4")
        .selectExpr(
            "isbn",
            "array('no_title', 'no_terms', 'zero_weights', 'no_shared_term')[passed] AS reason",
        )
    )


def approx_neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each book's neighbor count, to size the graph without building it."""
    corpus = read_book_titles(spark, data_dir)
    counts = estimate_neighbor_counts(vectorize(corpus))
    all_books = distinct_keys(corpus, "doc_id").join(counts, "doc_id", "left")
    return all_books.selectExpr(
        "doc_id AS isbn", "coalesce(n_neighbors, 0) AS n_neighbors"
    )


def approx_similarity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of pairwise similarity, to help choose a threshold."""
    return estimate_similarity_quantiles(
        index_corpus(read_book_titles(spark, data_dir))
    )


def edition_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Group near-duplicate titles into connected components, labeled by their smallest ISBN."""
    corpus = read_book_titles(spark, data_dir)
    unique_postings, canonical_ids = deduplicate_vectors(index_corpus(corpus))
    roots = connected_components(close_pairs(unique_postings, threshold))
    doc_roots = lookup_join(
        canonical_ids, roots.withColumnRenamed("node", "original"), ["original"], "left"
    )
    groups = (
        distinct_keys(corpus, "doc_id")
        .join(doc_roots, "doc_id", "left")
        .selectExpr("doc_id AS isbn", "coalesce(root, original, doc_id) AS group_id")
    )
    return with_group_totals(groups, ["group_id"], group_size=F.count("*"))


def book_walk_recommendations(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top k books from a random walk with restart at the default query book.

    Books that share a term with the query book are excluded.
    """
    corpus = read_book_titles(spark, data_dir)
    vectors = materialize(normalize_vectors(vectorize(corpus)))
    query = materialize(get_default_query_id(corpus))
    seed_id = query.selectExpr("query_id AS doc_id")
    query_terms = materialize(filter_by_doc_ids(vectors, seed_id).select("term", "cf"))
    excluded_ids = (
        lookup_join(vectors.drop("cf"), query_terms, ["term"])
        .select("doc_id")
        .union(seed_id)
    )
    walk_scores = random_walk_with_restart(vectors, seed_id).join(
        excluded_ids, "doc_id", "anti"
    )
    candidates = walk_scores.filter("score > 0 AND doc_id IS NOT NULL")
    top_books = top_k(
        candidates, [], [round_significant("score").desc(), F.asc("doc_id")], k
    )
    return join_totals(top_books, query).select("query_id", "rank", "doc_id", "score")


def _compute_term_stats(counts: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return each term's IDF and document frequency (the number of distinct books with it)."""
    terms = counts.groupBy("term").agg(
        F.sum("n").alias("cf"), F.count("*").alias("n_books")
    )
    return with_idf(terms, corpus).select("term", "idf", "n_books")
