"""Intermediate stages of the two recommenders, exposed as separate tables for debugging.

lines or offers -> corpus -> terms -> weights -> pairs -> neighbors -> recommendations
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termkin.functions.text import composite_key, on_commas, token_count
from termkin.functions.vectors import cosine_similarity, dot_product
from termkin.operators.corpus import (
    PAIR,
    deduplicate_offers,
    drop_null_rows,
    build_offered_vendor_corpus,
    to_corpus,
    cast_ids_to_string,
)
from termkin.operators.pairs import compute_vector_norms
from termkin.operators.recommend import (
    rank_all_neighbors,
    recommend,
    compute_query_similarities,
    get_default_query_id,
)
from termkin.operators.records import LINE_KEY, skip_headers, split_titles
from termkin.operators.tfidf import (
    TfIdf,
    collection_frequencies,
    corpus_size,
    build_idf_table,
    term_counts,
    term_frequencies,
    to_map_vectors,
)
from termkin.plans.inputs import (
    read_book_titles,
    read_ordered_vendor_tags,
    read_offers,
    read_orders,
    read_vendor_tags,
)
from termkin.plans.offers import listed_orders
from termkin.plans.vendors import VendorGraph
from termkin.sources.files import read_csv, write_csv
from termkin.sources.scratch import materialize
from termkin.sources.store import Store
from termkin.sources.tables import read_table


def catalog_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comma-split fields of every catalog line, including headers and rejected lines."""
    lines = split_titles(read_table(spark, data_dir, "catalog_lines"))
    return lines.select(*LINE_KEY, "is_accepted", "isbn", "title")


def offer_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three columns of the wide offer table that the tag recommender uses."""
    return read_offers(spark, data_dir).select(*PAIR, "vendor_tag_name")


def order_pair_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with its composite customer-vendor key, null if either id is null."""
    pair_key = composite_key(*map(F.col, PAIR)).alias("pair_key")
    return read_orders(spark, data_dir).select("order_id", *PAIR, pair_key)


def distinct_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers deduplicated by customer and vendor."""
    return deduplicate_offers(read_offers(spark, data_dir)).drop("n_rows")


def ordered_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendor and tags of each order that matches an offer, without order or customer ids."""
    return listed_orders(spark, data_dir).drop("order_id", "customer_id")


def complete_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers eligible for the corpus: those with a non-null customer, vendor and tags."""
    return drop_null_rows(offer_tags(spark, data_dir))


def vendor_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one deduplicated tag string per vendor."""
    return build_offered_vendor_corpus(read_offers(spark, data_dir))


def vendor_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendor tag corpus with string ids, matching the schema of the book corpus."""
    return cast_ids_to_string(vendor_texts(spark, data_dir))


def title_corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of the title corpus, used as the document count in the IDF."""
    return corpus_size(read_book_titles(spark, data_dir))


def example_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id of the default query book, used when a job is given no query id."""
    return get_default_query_id(read_book_titles(spark, data_dir))


def title_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each title."""
    n_tokens = token_count(F.col("text")).alias("n_tokens")
    return read_book_titles(spark, data_dir).select("doc_id", n_tokens)


def title_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term per book."""
    return term_counts(read_book_titles(spark, data_dir))


def title_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's collection frequency across all titles."""
    return collection_frequencies(read_book_titles(spark, data_dir))


def title_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDF table of the title corpus."""
    return build_idf_table(read_book_titles(spark, data_dir))


def second_catalog_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the existing catalog's IDF to the catalog files' terms; out-of-vocabulary terms get 0."""
    lines = split_titles(skip_headers(read_table(spark, data_dir, "catalog_lines")))
    titles = to_corpus(lines.filter("is_accepted"), "isbn", "title")
    weights = TfIdf.fit(read_book_titles(spark, data_dir)).weights(titles)
    return weights.selectExpr("doc_id", "term", "cf > 0 AS is_known", "idf")


def example_book_top10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the k titles most similar to the default query book."""
    return recommend(read_book_titles(spark, data_dir), k=k)


def export_example_book_top10(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the default query book's recommendations as CSV for manual review and spreadsheets."""
    recommendations = example_book_top10(spark, data_dir)
    with Store(spark, output).new_version() as version_dir:
        write_csv(recommendations, version_dir)
    return read_csv(spark, version_dir, recommendations.schema, multiline=True)


def tag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each vendor's tags into one row per tag, with its position."""
    terms = F.posexplode(on_commas(F.col("text"))).alias("pos", "term")
    return vendor_texts(spark, data_dir).select("doc_id", terms)


def tag_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term frequency of each tag, normalized by the vendor's tag count."""
    return term_frequencies(vendor_texts(spark, data_dir), on_commas)


def tag_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF weight of each tag per vendor."""
    corpus = read_vendor_tags(spark, data_dir)
    return TfIdf.fit(corpus, on_commas).weights(corpus).drop("cf")


def title_vector_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the L2 norm of each book's vector. A book with norm 0 matches nothing."""
    corpus = read_book_titles(spark, data_dir)
    norms = compute_vector_norms(TfIdf.fit(corpus).weights(corpus), corpus)
    return norms.withColumnRenamed("length", "magnitude")


def vendor_scores(
    spark: SparkSession, data_dir: str, query_id: str | None = None
) -> DataFrame:
    """Compute the dot product and cosine of a query vendor with the rest of the ordered-vendor corpus.

    The result is the vendor's full row of the similarity matrix, including zeros and NaN. It is
    computed from tag-to-weight maps, as a downstream system importing them would compute it.
    `query_id` defaults to the smallest id.
    """
    corpus = read_ordered_vendor_tags(spark, data_dir)
    vectors = materialize(
        to_map_vectors(TfIdf.fit(corpus, on_commas).weights(corpus), corpus)
    )
    query_id_col = F.lit(_resolve_query_id(corpus, query_id)).cast("string")
    query_vector = (
        vectors.filter(F.col("doc_id") == query_id_col).select("vector").scalar()
    )
    candidates = (
        vectors.filter(F.col("doc_id") != query_id_col)
        .withColumn("own", query_vector)
        .filter("own IS NOT NULL")
    )
    return candidates.select(
        F.least(query_id_col, "doc_id").alias("id1"),
        F.greatest(query_id_col, "doc_id").alias("id2"),
        dot_product(F.col("own"), F.col("vector")).alias("dot_product"),
        cosine_similarity(F.col("own"), F.col("vector")).alias("similarity"),
    )


def vendor_pairs(
    spark: SparkSession, data_dir: str, query_id: str | None = None
) -> DataFrame:
    """Pair the query vendor once with each other vendor in the ordered-vendor corpus, smaller id first."""
    return vendor_scores(spark, data_dir, query_id).select("id1", "id2")


def vendor_dot_products(
    spark: SparkSession, data_dir: str, query_id: str | None = None
) -> DataFrame:
    """Return the dot product of the query vendor with every other vendor."""
    return vendor_scores(spark, data_dir, query_id).drop("similarity")


def vendor_cosines(
    spark: SparkSession, data_dir: str, query_id: str | None = None
) -> DataFrame:
    """Return the query vendor's cosine similarity to each other vendor; NaN if either vector is empty."""
    return vendor_scores(spark, data_dir, query_id).drop("dot_product")


def nonzero_vendor_pairs(
    spark: SparkSession, data_dir: str, query_id: str | None = None
) -> DataFrame:
    """Return the query vendor's pairs with nonzero cosine similarity, including NaN."""
    return vendor_cosines(spark, data_dir, query_id).filter("similarity != 0")


def vendor_neighbors(
    spark: SparkSession,
    data_dir: str,
    query_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Look up a vendor's neighbors in the stored pairs. `query_id` defaults to the smallest id.

    The pairs are published first if the output does not contain them yet.
    """
    graph = VendorGraph(spark, data_dir, output)
    if query_id is None:
        query_id = get_default_query_id(graph.corpus).first().query_id
    return graph.adjacency().neighbors(query_id)


def example_vendor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all neighbors of the default query vendor by descending similarity."""
    return rank_all_neighbors(
        compute_query_similarities(
            read_ordered_vendor_tags(spark, data_dir), tokenizer=on_commas
        )
    )


def example_vendor_top10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the k vendors whose tags are most similar to the default query vendor's."""
    return recommend(
        read_ordered_vendor_tags(spark, data_dir), tokenizer=on_commas, k=k
    )


def example_offer_top10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the default query's top k among all offered vendors, before filtering by orders."""
    return recommend(read_vendor_tags(spark, data_dir), tokenizer=on_commas, k=k)


def _resolve_query_id(corpus: DataFrame, query_id: str | None) -> str | None:
    return (
        get_default_query_id(corpus).first().query_id if query_id is None else query_id
    )
