"""End-to-end jobs that turn raw inputs into recommendations for one query item or all items."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termkin.functions.scores import meets_threshold
from termkin.functions.text import Tokenizer, on_commas, on_spaces, split_on
from termkin.operators.adjacency import Adjacency
from termkin.operators.corpus import PAIR, build_ordered_vendor_corpus, to_corpus
from termkin.operators.long_texts import leading_pairs
from termkin.operators.matching import close_pairs
from termkin.operators.nearest import NeighborIndex, rank_top_k
from termkin.operators.postings import to_postings
from termkin.operators.pairs import with_similarity
from termkin.operators.recommend import DocId, recommend, recommend_from_pairs
from termkin.operators.records import (
    LINE_KEY,
    parse_catalog_lines,
    parse_order_lines,
    skip_headers,
    split_titles,
)
from termkin.operators.sampling import sample_to_sizes
from termkin.operators.tfidf import TfIdf
from termkin.plans.inputs import (
    read_book_titles,
    read_long_documents,
    read_ordered_vendor_tags,
)
from termkin.sources.files import checked_columns, read_csv, read_lines, read_text
from termkin.sources.scratch import materialize
from termkin.sources.store import Store

# Default sample sizes (expected row counts) for the corpus size sweeps.
BOOK_SWEEP_SIZES = range(3000, 10001, 700)
VENDOR_SWEEP_SIZES = (*range(10, 95, 7), 90)

# Use the long-text plan when the average token count exceeds this value. Both plans are exact.
_LONG_TEXT_TERMS = 64


def read_title_corpus(
    spark: SparkSession, catalog_path: str, quoted: bool = False
) -> DataFrame:
    """Lazily read a directory of catalog files into an ISBN and title corpus in a single pass.

    By default, lines are split on every comma, which truncates quoted titles that contain one.
    Set `quoted` to parse them as CSV instead.
    """
    lines = read_text(spark, catalog_path, header=True)
    return to_corpus(
        parse_catalog_lines(lines) if quoted else split_titles(lines), "isbn", "title"
    )


def recommend_books(
    spark: SparkSession,
    catalog_path: str,
    output: str | None = None,
    query_id: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Publish the k titles most similar to a query book, by default the first in the catalog files.

    Lines are split on every comma. The output contains the tables `recommendations` and `rejected`
    (lines with too few fields to have a title).
    """
    lines = _read_catalog_files(spark, catalog_path)
    accepted_lines = lines.filter("is_accepted")
    if query_id is None:
        query_id = accepted_lines.agg(F.min_by("isbn", F.struct(*LINE_KEY))).first()[0]
    tables = Store(spark, output).publish_all(
        recommendations=recommend(
            to_corpus(accepted_lines, "isbn", "title"), query_id, k=k
        ),
        rejected=lines.filter("NOT is_accepted").select(*LINE_KEY, "line"),
    )
    return tables["recommendations"]


def recommend_vendors(
    spark: SparkSession,
    offers_path: str,
    orders_path: str,
    output: str | None = None,
    query_id: str | None = None,
    k: int = 10,
    multiline: bool = False,
) -> DataFrame:
    """Read offer and order CSV files and publish a query vendor's top k neighbors by tag similarity.

    Only vendors that a customer was offered and ordered from are included.
    """
    offers = _read_offer_files(spark, offers_path, multiline)
    orders = checked_columns(
        read_csv(spark, orders_path, multiline=multiline),
        orders_path,
        texts=["customer_id"],
        integers=["vendor_id"],
    )
    corpus = materialize(build_ordered_vendor_corpus(offers, orders))
    return Store(spark, output).publish(recommend(corpus, query_id, on_commas, k))


def recommend_texts(
    table: DataFrame,
    id_column: str,
    text_column: str,
    pattern: str = " ",
    query_id: DocId | None = None,
    k: int = 10,
) -> DataFrame:
    """Return the k items of a DataFrame most similar to `query_id`, splitting text on `pattern`."""
    return recommend(
        to_corpus(table, id_column, text_column), query_id, split_on(pattern), k
    )


def recommend_from_table(
    spark: SparkSession,
    table_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    pattern: str = " ",
    query_id: str | None = None,
    k: int = 10,
    file_format: str = "parquet",
    multiline: bool = False,
) -> DataFrame:
    """Return the k items most similar to `query_id` in a stored table with id and text columns."""
    table = _read_input_table(spark, table_path, file_format, multiline)
    return recommend_texts(table, id_column, text_column, pattern, query_id, k)


def table_similarities(
    spark: SparkSession,
    table_path: str,
    output: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    pattern: str = " ",
    threshold: float = 0.5,
    k: int = 10,
    file_format: str = "parquet",
    multiline: bool = False,
) -> DataFrame:
    """Publish the k nearest neighbors of every item in a stored table with id and text columns.

    The output contains the tables `lists` (the neighbors) and `close_pairs` (all pairs that meet
    the threshold). Ids may be strings or integers. Rows with the same id have their terms merged.
    """
    table = _read_input_table(spark, table_path, file_format, multiline)
    corpus = to_corpus(table, id_column, text_column)
    model = TfIdf.fit(corpus, split_on(pattern))
    if (model.idf.selectExpr("sum(cf / n_docs)").first()[0] or 0) > _LONG_TEXT_TERMS:
        pairs = leading_pairs(model.vectors(corpus), k, threshold)
        symmetrize_expr = "stack(2, id1, id2, id2, id1) AS (query_id, doc_id)"
        neighbors = rank_top_k(pairs.selectExpr(symmetrize_expr, "similarity"), k)
        similar_pairs = pairs.filter(meets_threshold("similarity", threshold))
    else:
        postings = materialize(to_postings(model.vectors(corpus)))
        neighbors = NeighborIndex.build(postings, k).neighbors()
        similar_pairs = close_pairs(postings, threshold)
    return Store(spark, output).publish_all(lists=neighbors, close_pairs=similar_pairs)[
        "lists"
    ]


def document_similarities(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Publish each long document's top 10 neighbors and all pairs that meet the threshold."""
    return table_similarities(
        spark, f"{data_dir}/documents.parquet", output, threshold=threshold
    )


def index_pairs(spark: SparkSession, pairs_path: str, table: str = "") -> DataFrame:
    """Build a bucketed lookup index for a published pairs table and return row counts per bucket.

    `table` selects the pairs table in a multi-table output, such as close_pairs.
    """
    edges = Adjacency.of(Store(spark, pairs_path), table).edges()
    return edges.groupBy("bucket").agg(F.count("*").alias("n_rows"))


def look_up_pairs(
    spark: SparkSession,
    pairs_path: str,
    query_id: str,
    k: int = 10,
    skip: int = 0,
    table: str = "",
) -> DataFrame:
    """Return the top k neighbors of `query_id`, offset by `skip`, using only a published pairs table.

    Reads a single bucket if `index_pairs` has indexed the table, and scans all pairs otherwise.
    """
    store = Store(spark, pairs_path)
    if adjacency := Adjacency.find(store, table):
        return adjacency.recommend(query_id, k, skip)
    pairs = with_similarity(store.read(table))
    return recommend_from_pairs(pairs, query_id, skip + k).filter(F.col("rank") > skip)


def document_recommendations(
    spark: SparkSession, data_dir: str, query_id: int | None = None, k: int = 10
) -> DataFrame:
    """Return the k long documents most similar to `query_id`, which defaults to the smallest id."""
    return recommend_texts(
        read_long_documents(spark, data_dir), "doc_id", "text", " ", query_id, k
    )


def book_size_sweep(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sizes: Iterable[int] = BOOK_SWEEP_SIZES,
    seed: int = 42,
) -> DataFrame:
    """Publish book recommendations per sample size to show the effect of catalog size."""
    return Store(spark, output).publish(
        run_size_sweep(read_book_titles(spark, data_dir), sizes, seed)
    )


def restaurant_size_sweep(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sizes: Iterable[int] = VENDOR_SWEEP_SIZES,
    seed: int = 42,
) -> DataFrame:
    """Publish vendor recommendations per sample size to show the effect of the vendor count."""
    recommendations = run_size_sweep(
        read_ordered_vendor_tags(spark, data_dir), sizes, seed, on_commas
    )
    return Store(spark, output).publish(recommendations)


def sweep_catalog_files(
    spark: SparkSession,
    catalog_path: str,
    output: str | None = None,
    sizes: Iterable[int] = BOOK_SWEEP_SIZES,
    seed: int = 42,
) -> DataFrame:
    """Run a size sweep on catalog files, using the first book in each sample as the query.

    Lines are split on every comma. The output contains the tables `recommendations` and `rejected`
    (lines with too few fields to have a title).
    """
    lines = _read_catalog_files(spark, catalog_path)
    corpus = to_corpus(lines.filter("is_accepted"), "isbn", "title", by=LINE_KEY)
    first_sampled_id = F.min_by("doc_id", F.struct(*LINE_KEY))
    tables = Store(spark, output).publish_all(
        recommendations=run_size_sweep(corpus, sizes, seed, query=first_sampled_id),
        rejected=lines.filter("NOT is_accepted").select(*LINE_KEY, "line"),
    )
    return tables["recommendations"]


def sweep_delivery_files(
    spark: SparkSession,
    offers_path: str,
    orders_path: str,
    output: str | None = None,
    sizes: Iterable[int] = VENDOR_SWEEP_SIZES,
    seed: int = 42,
    multiline: bool = False,
) -> DataFrame:
    """Run a size sweep on the ordered-vendor corpus built from offer and raw order CSV files.

    The output contains the tables `recommendations` and `rejected` (order lines that are not valid
    seven-field CSV records). Vendor ids are joined as strings, so an order only matches a vendor
    if it uses the exact decimal form of the id.
    """
    offers = _read_offer_files(spark, offers_path, multiline)
    offers = offers.withColumn("vendor_id", F.col("vendor_id").cast("string"))
    lines = parse_order_lines(read_lines(spark, orders_path))
    lines = materialize(
        lines.selectExpr(*LINE_KEY, *PAIR, "if(is_record, NULL, line) AS line")
    )
    corpus = materialize(build_ordered_vendor_corpus(offers, lines))
    tables = Store(spark, output).publish_all(
        recommendations=run_size_sweep(corpus, sizes, seed, on_commas),
        rejected=lines.filter("line IS NOT NULL").drop(*PAIR),
    )
    return tables["recommendations"]


def run_size_sweep(
    corpus: DataFrame,
    sizes: Iterable[int],
    seed: int = 42,
    tokenizer: Tokenizer = on_spaces,
    query: Column | None = None,
) -> DataFrame:
    """Sample the corpus, fit TF-IDF and compute recommendations for every size in one query plan.

    `query` is an aggregate expression that selects each sample's query id, by default the smallest.
    """
    samples = materialize(sample_to_sizes(corpus, sizes, seed))
    return recommend(samples, query, tokenizer, by=["target_size"])


def _read_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse and materialize non-header lines, keeping the raw `line` only for rejected rows."""
    lines = split_titles(skip_headers(read_lines(spark, path)))
    return materialize(lines.withColumn("line", F.expr("if(is_accepted, NULL, line)")))


def _read_offer_files(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    raw_offers = read_csv(spark, path, multiline=multiline)
    offers = checked_columns(
        raw_offers, path, texts=["customer_id", "vendor_tag_name"], integers=["id"]
    )
    return offers.withColumnRenamed("id", "vendor_id")


def _read_input_table(
    spark: SparkSession, path: str, file_format: str, multiline: bool
) -> DataFrame:
    if file_format == "csv":
        return read_csv(spark, path, multiline=multiline)
    return spark.read.load(path, file_format)
