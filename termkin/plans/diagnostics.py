"""Recommendation quality and data quality reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termkin.functions.text import on_commas
from termkin.operators.agreement import compare_attributes
from termkin.operators.graph import compute_exposure
from termkin.operators.joins import join_totals
from termkin.operators.nearest import NeighborIndex
from termkin.operators.postings import index_corpus
from termkin.operators.sampling import sample_to_sizes
from termkin.operators.tfidf import (
    TfIdf,
    collection_frequencies,
    build_idf_table,
    term_counts,
)
from termkin.operators.windows import with_group_totals
from termkin.plans.inputs import read_book_titles, read_search_texts, read_vendor_tags
from termkin.plans.jobs import BOOK_SWEEP_SIZES
from termkin.sources.scratch import materialize
from termkin.sources.store import Store
from termkin.sources.tables import read_table


def evaluate_book_lists(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 10
) -> DataFrame:
    """Publish per-rank counts of recommendations that share a subject or reader with the query.

    Out of `n_pairs` at each rank, `n_filed` counts pairs where both books have subjects and
    `n_read` counts pairs where both have readers. If titles reflect content, agreement rates
    should decrease as the rank number increases.
    """
    neighbors = NeighborIndex.build(
        index_corpus(read_book_titles(spark, data_dir)), k
    ).neighbors()
    pairs = materialize(neighbors.drop("similarity"))
    subjects, readers = (
        read_table(spark, data_dir, table).selectExpr(
            "isbn AS doc_id", f"'{column}' AS kind", f"string({column}) AS value"
        )
        for table, column in (
            ("book_subjects", "subject"),
            ("book_ratings", "reader_id"),
        )
    )
    report = (
        compare_attributes(pairs, subjects.union(readers))
        .unionByName(pairs, allowMissingColumns=True)
        .groupBy("rank")
        .agg(
            F.expr("count_if(kind IS NULL) AS n_pairs"),
            F.expr("count_if(kind = 'subject') AS n_filed"),
            F.expr("count_if(kind = 'subject' AND agrees) AS n_same_subject"),
            F.expr("count_if(kind = 'reader_id') AS n_read"),
            F.expr("count_if(kind = 'reader_id' AND agrees) AS n_same_reader"),
        )
    )
    return Store(spark, output).publish(report)


def book_exposure(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Count how often each book is recommended, to identify hubs and never-recommended books."""
    corpus = read_book_titles(spark, data_dir)
    neighbors = NeighborIndex.build(index_corpus(corpus), k).neighbors()
    return compute_exposure(
        corpus.selectExpr("doc_id AS node"), neighbors
    ).withColumnRenamed("node", "isbn")


def search_vocabulary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-vocabulary search terms and the number of searches containing each.

    `catalog_term` is the most frequent title term that differs only in case, if any.
    """
    vocabulary = materialize(collection_frequencies(read_book_titles(spark, data_dir)))
    canonical_terms = vocabulary.groupBy(F.lower("term").alias("folded")).agg(
        F.expr("min(struct(-cf, term)).term AS catalog_term")
    )
    return (
        term_counts(read_search_texts(spark, data_dir))
        .groupBy("term")
        .agg(F.count("*").alias("n_requests"))
        .join(vocabulary, "term", "anti")
        .join(canonical_terms, F.lower("term") == F.col("folded"), "left")
        .drop("folded")
    )


def tag_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags that fail to match their most common form, `usual_tag`, due to case or padding."""
    tags = (
        term_counts(read_vendor_tags(spark, data_dir), on_commas)
        .groupBy(F.col("term").alias("tag"))
        .agg(F.count("*").alias("n_vendors"))
        .withColumn("folded", F.lower(F.trim("tag")))
    )
    variants = with_group_totals(
        tags, ["folded"], usual_tag=F.expr("min_by(tag, (-n_vendors, tag))")
    )
    return variants.filter("tag != usual_tag").select("tag", "usual_tag", "n_vendors")


def sample_idf_error(
    spark: SparkSession,
    data_dir: str,
    sizes: Iterable[int] = BOOK_SWEEP_SIZES,
    seed: int = 42,
) -> DataFrame:
    """Compare IDF fitted on a sample with IDF fitted on the full catalog, for each sample size.

    `token_coverage` is the fraction of catalog tokens whose term appears in the sample.
    `mean_idf_error` is the mean absolute IDF error over those tokens.
    """
    corpus = read_book_titles(spark, data_dir)
    group_cols = ["target_size"]
    full_idf = TfIdf.fit(corpus).idf
    sample_idf = build_idf_table(
        materialize(sample_to_sizes(corpus, sizes, seed)), by=group_cols
    )
    errors = (
        sample_idf.selectExpr(*group_cols, "term", "idf AS sample_idf")
        .join(full_idf, "term")
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS n_terms"),
            F.expr("sum(cf) AS n_covered"),
            F.expr("sum(cf * abs(sample_idf - idf)) / sum(cf) AS mean_idf_error"),
        )
    )
    return join_totals(errors, full_idf.agg(F.sum("cf").alias("n_tokens"))).selectExpr(
        *group_cols,
        "n_terms",
        "n_covered / n_tokens AS token_coverage",
        "mean_idf_error",
    )
