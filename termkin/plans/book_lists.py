"""Top-k title similarity recommendations for books, search queries, authors and publishers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termkin.functions.text import Tokenizer, folded_words, on_spaces
from termkin.operators.changes import get_changed_titles, last_changes
from termkin.operators.corpus import distinct_keys, to_corpus
from termkin.operators.diversify import diverse_neighbors
from termkin.operators.nearest import NeighborIndex
from termkin.operators.postings import index_corpus, to_postings
from termkin.operators.recommend import rank_all_neighbors, compute_query_similarities
from termkin.operators.tfidf import TfIdf
from termkin.plans.inputs import read_book_titles, read_search_texts
from termkin.sources.scratch import materialize
from termkin.sources.store import Store
from termkin.sources.tables import read_table


def book_neighbors_ranked(
    spark: SparkSession, data_dir: str, query_id: str | None = None
) -> DataFrame:
    """Rank all neighbors of one book for pagination. Defaults to the smallest ISBN."""
    return rank_all_neighbors(
        compute_query_similarities(read_book_titles(spark, data_dir), query_id)
    )


def every_book_top10(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 10
) -> DataFrame:
    """Publish the k most similar titles for every book as a serving table."""
    index = NeighborIndex.build(index_corpus(read_book_titles(spark, data_dir)), k)
    return Store(spark, output).publish(index.neighbors())


def approx_every_book_top10(
    spark: SparkSession, data_dir: str, k: int = 10, overlap: float = 0.3
) -> DataFrame:
    """Return every book's approximate nearest neighbors, with exact scores, using a smaller join.

    A lower `overlap` trades recall for speed; 1 gives exact results.
    """
    postings = index_corpus(read_book_titles(spark, data_dir), overlap=overlap)
    return NeighborIndex.build(postings, k).neighbors()


def requested_books_top10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the k most similar titles for each requested book, with its request count."""
    requests = distinct_keys(
        read_table(spark, data_dir, "book_requests"), "isbn", "request_id"
    )
    counts = materialize(
        requests.groupBy(F.col("isbn").alias("query_id")).agg(
            F.count("*").alias("n_requests")
        )
    )
    index = NeighborIndex.build(index_corpus(read_book_titles(spark, data_dir)), k)
    return index.neighbors(counts.selectExpr("query_id AS doc_id")).join(
        counts, "query_id"
    )


def diverse_book_top10(
    spark: SparkSession, data_dir: str, k: int = 10, threshold: float = 0.8
) -> DataFrame:
    """Return each requested book's neighbors, excluding near-duplicates of it or of each other."""
    requested = distinct_keys(read_table(spark, data_dir, "book_requests"), "isbn")
    postings = index_corpus(read_book_titles(spark, data_dir))
    return diverse_neighbors(
        postings, requested.selectExpr("isbn AS doc_id"), k, threshold
    )


def title_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the k most similar titles for each search query, using exact term matching."""
    matches = match_texts(
        read_book_titles(spark, data_dir), read_search_texts(spark, data_dir), k
    )
    return matches.withColumnRenamed("query_id", "request_id")


def case_blind_title_search(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top k titles per search query, ignoring case, punctuation and accent encoding."""
    titles = read_book_titles(spark, data_dir)
    queries = read_search_texts(spark, data_dir)
    matches = match_texts(titles, queries, k, folded_words)
    return matches.withColumnRenamed("query_id", "request_id")


def new_book_matches(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the k most similar catalog titles for each new book, without refitting TF-IDF."""
    existing = distinct_keys(read_table(spark, data_dir, "books"), "isbn")
    added = last_changes(read_table(spark, data_dir, "book_changes")).join(
        existing, "isbn", "anti"
    )
    return match_texts(read_book_titles(spark, data_dir), get_changed_titles(added), k)


def similar_authors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the k most similar authors per author, treating all their titles as one document."""
    corpus = to_corpus(read_table(spark, data_dir, "books"), F.lower("author"), "title")
    return NeighborIndex.build(index_corpus(corpus), k).neighbors()


def publisher_top10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return top-k neighbors within each publisher, fitting TF-IDF per publisher in one plan."""
    group_cols = ["publisher"]
    corpus = to_corpus(
        read_table(spark, data_dir, "books"), "isbn", "title", group_cols
    )
    return NeighborIndex.build(
        index_corpus(corpus, by=group_cols), k, group_cols
    ).neighbors()


def match_texts(
    corpus: DataFrame, texts: DataFrame, k: int = 10, tokenizer: Tokenizer = on_spaces
) -> DataFrame:
    """Return the top k corpus documents for each query text, using TF-IDF fitted on the corpus."""
    model = TfIdf.fit(corpus, tokenizer)
    index = NeighborIndex.build(materialize(to_postings(model.vectors(corpus))), k)
    return index.search(materialize(to_postings(model.vectors(texts))))
