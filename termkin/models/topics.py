"""Topic model of the catalog: a mixture model in which each title has one main topic.

Each iteration counts term occurrences per topic, then weights each title toward the topics in which
other titles use its terms most. Excluding a title's own counts prevents rare terms from locking it
into its initial topic. This is collapsed variational inference (Asuncion et al., "On Smoothing and
Inference for Topic Models", 2009). Topics are stored as a table with one row per term, and only one
total per topic is collected to the driver.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termkin.functions.hashing import hash_bucket
from termkin.functions.scores import ranking_order
from termkin.operators.dense import sparse_dense_multiply
from termkin.operators.joins import skewed_lookup_join
from termkin.operators.tfidf import term_counts
from termkin.operators.windows import top_k
from termkin.plans.inputs import read_book_titles
from termkin.sources.scratch import checkpoint_iteration, materialize
from termkin.sources.store import Store

# Smoothing prior: each topic gets this pseudo-count per term, plus this fraction of the term's
# observed count. This limits the influence of any single term on a title's topics.
_PRIOR_USES, _PRIOR_SHARE = 8, 0.5


def title_topics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_topics: int = 16,
    passes: int = 12,
) -> DataFrame:
    """Fit and publish the topics; return each book's topic shares with each topic's top terms."""
    corpus = read_book_titles(spark, data_dir)
    topics = Store(spark, output).publish(fit_topics(corpus, n_topics, passes))
    return infer_topic_shares(corpus, topics, n_topics).withColumnRenamed(
        "doc_id", "isbn"
    )


def fit_topics(corpus: DataFrame, n_topics: int, passes: int = 12) -> DataFrame:
    """Return (term, values) with each term's expected document count per topic."""
    occurrences = materialize(_term_occurrences(corpus))
    initial_topic = hash_bucket(n_topics, "doc_id")
    initial_shares = F.array(
        *((initial_topic == i).cast("double") for i in range(n_topics))
    )
    doc_freqs = materialize(
        occurrences.groupBy("term").agg(F.count("*").alias("n_docs"))
    )
    # With a document's own counts excluded, a term unique to it favors no topic and only
    # contributes to the topic proportions.
    documents = (
        skewed_lookup_join(occurrences, doc_freqs, ["term"], "n_docs")
        .groupBy("doc_id")
        .agg(
            F.expr("collect_list(if(n_docs > 1, term, NULL)) AS terms"),
            F.count("*").alias("n"),
        )
    )
    shares = materialize(documents.withColumn("values", initial_shares))
    for _ in range(passes):
        shares = checkpoint_iteration(
            shares, partial(_reassign_topics, n_topics=n_topics)
        )
    shares = shares.select("doc_id", "values")
    return sparse_dense_multiply(occurrences, shares, n_topics, "doc_id", "term")


def infer_topic_shares(
    corpus: DataFrame, topics: DataFrame, n_topics: int, n_top_terms: int = 8
) -> DataFrame:
    """Return (doc_id, topic_id, share, leading_terms) for each document and topic.

    Documents with no in-vocabulary terms get a uniform distribution.
    """
    sizes = _topic_proportions(topics, n_topics)
    occurrences = materialize(_term_occurrences(corpus)).withColumn(
        "own", F.lit([0.0] * n_topics)
    )
    shares = _normalize_topic_shares(
        _topic_log_likelihoods(occurrences, topics, sizes), n_topics
    )
    distribution = F.coalesce("values", F.lit([1 / n_topics] * n_topics))
    labels = F.lit(_top_terms_per_topic(topics, sizes, n_top_terms))
    return (
        corpus.select("doc_id")
        .distinct()
        .join(shares, "doc_id", "left")
        .select("doc_id", F.posexplode(distribution).alias("topic_id", "share"))
        .withColumn("leading_terms", labels[F.col("topic_id")])
    )


def _term_occurrences(corpus: DataFrame) -> DataFrame:
    return term_counts(corpus).selectExpr("doc_id", "term", "1D AS weight")


def _reassign_topics(documents: DataFrame, n_topics: int) -> DataFrame:
    """Update `values` in (doc_id, terms, n, values) rows, keeping `terms` for the next pass."""
    occurrences = documents.selectExpr(
        "doc_id", "explode(terms) AS term", "values AS own"
    )
    sum_exprs = ", ".join(f"sum(own[{i}])" for i in range(n_topics))
    topics = materialize(
        occurrences.groupBy("term").agg(F.expr(f"array({sum_exprs}) AS values"))
    )
    evidence = _topic_log_likelihoods(
        occurrences, topics, _topic_proportions(documents, n_topics, "n")
    )
    shares = documents.drop("values").join(
        _normalize_topic_shares(evidence, n_topics), "doc_id", "left"
    )
    return shares.withColumn(
        "values", F.coalesce("values", F.lit([1 / n_topics] * n_topics))
    )


def _topic_proportions(
    rows: DataFrame, n_topics: int, weight_expr: str = "1"
) -> list[float]:
    """Return each topic's share of all term occurrences, with add-one smoothing."""
    sum_exprs = (
        f"coalesce(sum(values[{i}] * {weight_expr}), 0) + 1" for i in range(n_topics)
    )
    totals = rows.selectExpr(*sum_exprs).first()
    return [total / sum(totals) for total in totals]


def _topic_log_likelihoods(
    occurrences: DataFrame, topics: DataFrame, sizes: list[float]
) -> DataFrame:
    """Return per-topic log-likelihoods (doc_id, logs), excluding each document's `own` counts."""
    topic_ids = range(len(sizes))
    topics = topics.selectExpr(
        "*", f"{' + '.join(f'values[{i}]' for i in topic_ids)} AS n_uses"
    )
    prior = f"({_PRIOR_USES} + {_PRIOR_SHARE}D * n_uses)"
    log_exprs = (
        f"sum(ln((values[{i}] - own[{i}]) / {sizes[i]}D + {prior}))" for i in topic_ids
    )
    return (
        skewed_lookup_join(occurrences, topics, ["term"], "n_uses")
        .groupBy("doc_id")
        .agg(F.expr(f"array({', '.join(log_exprs)}) AS logs"))
    )


def _normalize_topic_shares(evidence: DataFrame, n_topics: int) -> DataFrame:
    """Apply softmax to the log-likelihoods, returning (doc_id, values) where `values` sums to 1."""
    share_exprs = ", ".join(f"odds[{i}] / total" for i in range(n_topics))
    return (
        evidence.selectExpr(
            "doc_id", "transform(logs, x -> exp(x - array_max(logs))) AS odds"
        )
        .selectExpr("*", "aggregate(odds, 0D, (total, x) -> total + x) AS total")
        .selectExpr("doc_id", f"array({share_exprs}) AS values")
    )


def _top_terms_per_topic(
    topics: DataFrame, sizes: list[float], n_top_terms: int
) -> list[str]:
    """Return each topic's most overrepresented terms as a space-separated string."""
    expected_count = F.col("total") * F.lit(sizes)[F.col("topic_id")]
    term_scores = (
        topics.selectExpr(
            "*", "aggregate(values, 0D, (total, x) -> total + x) AS total"
        )
        .selectExpr("term", "total", "posexplode(values) AS (topic_id, uses)")
        .withColumn(
            "excess", F.col("uses") * F.log((F.col("uses") + 1) / (expected_count + 1))
        )
    )
    top_terms = top_k(
        term_scores, ["topic_id"], ranking_order("excess", "term"), n_top_terms
    )
    rows = sorted(top_terms.select("topic_id", "rank", "term").collect())
    return [
        " ".join(row.term for row in rows if row.topic_id == i)
        for i in range(len(sizes))
    ]
