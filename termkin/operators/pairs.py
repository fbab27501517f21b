"""Pairwise similarity scoring. Each operator's cost is proportional to its output size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termkin.functions.term_bits import TERM_BLOOM_COLUMNS, might_contain_term
from termkin.operators.joins import fanout_join, lookup_join
from termkin.operators.sizing import get_task_count
from termkin.operators.tiles import pairs_in_tiles
from termkin.operators.windows import with_group_totals
from termkin.sources.scratch import materialize

# Tiles are hash-partitioned across tasks, so the load only balances with several tiles per task.
_MIN_TILES_PER_TASK = 16

# Scale block size rather than block count with the graph, keeping the shuffle linear in the input.
_BLOCKS_PER_SLOT = 64
# Large graphs run in many task waves, so the load balances with fewer blocks per task.
_MIN_BLOCKS_PER_TASK = 4
# The join holds one band in memory. This caps band size and per-task work for any input size.
_MAX_PARTS_PER_BAND = 32


def similarity_pairs(
    vectors: DataFrame,
    counted_terms: DataFrame | None = None,
    products_per_task: int = 2**20,
    tile_side: int = 256,
    carried_terms: int = 64,
    factored: bool = False,
) -> DataFrame:
    """Return all pairs with non-zero cosine similarity, i.e. all vector pairs that share a term.

    If `counted_terms` is given, terms outside that table contribute to vector norms but not to
    dot products.

    Pairs are generated directly from triangular tiles (see `tiles`), where each posting includes
    its document's other terms. Documents with more than `carried_terms` terms are too wide for
    this and are scored by aggregating per-term products instead. Tasks can exceed
    `products_per_task` when a large graph's tiles are assigned in blocks. The three size
    parameters only affect performance, not results.

    With `factored`, each pair has its `dot` product and both norms, in either order, instead of
    the cosine; see `with_similarity`. These values repeat across rows, so they compress much
    better than cosines.
    """
    vectors_with_stats = with_group_totals(
        vectors,
        ["doc_id"],
        square=F.expr("sum(weight * weight)"),
        n_terms=F.expr("count_if(cf > 1)"),
    )
    postings = vectors_with_stats.filter("cf > 1").selectExpr(
        *("doc_id", "term", "weight", "sqrt(square) AS length"),
        f"n_terms > {carried_terms} AS is_wide",
    )
    if counted_terms is not None:
        postings = lookup_join(postings, counted_terms.select("term"), ["term"])
    postings = materialize(postings)
    term_stats = materialize(
        postings.groupBy("term")
        .agg(
            F.expr("count_if(NOT is_wide) AS n_docs"),
            F.expr("count_if(is_wide) AS n_wide"),
        )
        .withColumn("number", F.monotonically_increasing_id())
    )
    n_tile_products, n_wide_products = (
        n_products or 0
        for n_products in term_stats.selectExpr(
            "sum(n_docs / 2 * (n_docs - 1))",
            "sum(n_wide * (n_docs + (n_wide - 1) / 2))",
        ).first()
    )
    narrow_postings = postings.filter("NOT is_wide").drop("is_wide")
    shared_terms = term_stats.filter("n_docs > 1")
    tile_size = min(
        tile_side, math.isqrt(products_per_task // _MIN_TILES_PER_TASK) or 1
    )
    n_tasks, band_size = _plan_tasks_and_band_size(
        n_tile_products, products_per_task, tile_size, get_task_count(postings)
    )
    pairs = pairs_in_tiles(
        narrow_postings, shared_terms.drop("n_wide"), tile_size, n_tasks, band_size
    )
    if n_wide_products:
        wide_pairs = _score_wide_document_pairs(
            postings, math.ceil(n_wide_products / products_per_task)
        )
        pairs = pairs.unionByName(wide_pairs)
    return pairs if factored else with_similarity(pairs)


def with_similarity(pairs: DataFrame) -> DataFrame:
    """Return pairs with a `similarity` column, computing it if the input is factored."""
    if "similarity" in pairs.columns:
        return pairs
    return pairs.selectExpr("id1", "id2", "dot / (length_a * length_b) AS similarity")


def term_contributions(
    pairs: DataFrame, queries: DataFrame, docs: DataFrame
) -> DataFrame:
    """Return each shared `term` and its `contribution` for the given (query_id, doc_id) rows.

    Query terms are looked up in the document, so pass the shorter vectors as `queries`.
    If the rows include their document's TERM_BLOOM_COLUMNS, the Bloom filter is used to skip most
    lookups and those columns are dropped.
    """
    query_terms = queries.selectExpr("doc_id AS query_id", "term", "weight AS q_weight")
    terms = lookup_join(pairs, query_terms, ["query_id"])
    if set(TERM_BLOOM_COLUMNS) <= set(pairs.columns):
        pairs = pairs.drop(*TERM_BLOOM_COLUMNS)
        terms = terms.filter(might_contain_term()).drop(*TERM_BLOOM_COLUMNS)
    shared_terms = lookup_join(
        terms, docs.select("doc_id", "term", "weight"), ["doc_id", "term"]
    )
    return shared_terms.selectExpr(
        *pairs.columns, "term", "q_weight * weight AS contribution"
    )


def score_pairs(pairs: DataFrame, queries: DataFrame, docs: DataFrame) -> DataFrame:
    """Add `similarity` and `n_shared` to distinct pairs, keeping those that share a term."""
    return (
        term_contributions(pairs, queries, docs)
        .groupBy(*pairs.drop(*TERM_BLOOM_COLUMNS).columns)
        .agg(F.sum("contribution").alias("similarity"), F.count("*").alias("n_shared"))
    )


def compute_vector_norms(weights: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return each document's L2 norm as `length`, or 0 for documents with no terms."""
    squares = weights.selectExpr("doc_id", "weight * weight AS square")
    all_doc_squares = squares.unionByName(corpus.selectExpr("doc_id", "0D AS square"))
    return all_doc_squares.groupBy("doc_id").agg(
        F.sqrt(F.sum("square")).alias("length")
    )


def _plan_tasks_and_band_size(
    n_products: float, products_per_task: int, tile_size: int, n_slots: int
) -> tuple[int, int]:
    """Return the task count, rounded up to a multiple of `n_slots`, and the parts per band."""
    block_side = math.sqrt(n_products / (n_slots * _BLOCKS_PER_SLOT))
    band_size = min(math.ceil(block_side / tile_size) or 1, _MAX_PARTS_PER_BAND)
    products_per_task = max(
        products_per_task, _MIN_BLOCKS_PER_TASK * (band_size * tile_size) ** 2
    )
    return (
        n_slots * (math.ceil(n_products / (products_per_task * n_slots)) or 1),
        band_size,
    )


def _score_wide_document_pairs(postings: DataFrame, min_tasks: int) -> DataFrame:
    """Score pairs with at least one wide document by summing per-term weight products."""
    all_postings = postings.selectExpr("term", "doc_id", "weight", "length", "is_wide")
    wide_postings = all_postings.filter("is_wide").drop("is_wide")
    wide_postings = wide_postings.toDF("term", "wide_id", "wide_weight", "wide_length")
    return (
        fanout_join(
            all_postings,
            wide_postings,
            ["term"],
            spread_by=["doc_id"],
            least_tasks=min_tasks,
        )
        .filter("NOT is_wide OR doc_id < wide_id")
        .groupBy("doc_id", "wide_id", "length", "wide_length")
        .agg(F.expr("sum(weight * wide_weight) AS dot"))
        .selectExpr(
            *("least(doc_id, wide_id) AS id1", "greatest(doc_id, wide_id) AS id2"),
            *("length AS length_a", "wide_length AS length_b", "dot"),
        )
    )
