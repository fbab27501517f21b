"""Exact top-k nearest neighbor search for batches of queries, without scoring all pairs.

Two optimizations keep the cost close to the size of the output:

- The k documents with the highest weight for a query term give a lower bound on the k-th best
  score. That bound reduces the problem to a threshold search (see `matching`).
- Documents with identical weights for a term and all more common terms tie for any query that
  shares no rarer term with them, and ties are broken by smallest ID. Only the first k of such a
  group are kept in that term's posting list, regardless of how many duplicates there are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from termkin.functions.scores import TIE_TOLERANCE, ranking_order
from termkin.functions.term_bits import (
    TERM_BLOOM_COLUMNS,
    might_contain_term,
    term_bloom_aggregates,
)
from termkin.operators.joins import (
    fanout_join,
    lookup_join,
    with_bloom_filter_flag,
    bloom_filter_rows,
)
from termkin.operators.matching import profile_postings, match
from termkin.operators.postings import (
    get_min_broadcast_width,
    pick,
    with_prefixes,
    without_prefixes,
)
from termkin.operators.sizing import (
    fits_broadcast,
    is_small,
    get_setting,
    source_bytes,
    spread,
)
from termkin.operators.windows import top_k, with_rank, with_group_totals
from termkin.sources.scratch import materialize, materialize_result, write_table

_TIED = ("term", "weight", "signature")
_STORED = ("postings", "entries", "proven_weights")

# Each query batch reshuffles the documents, so beyond this many batches their size grows instead.
_MOST_WAVES = 8

# For the same reason, batch size scales with the corpus once it exceeds this many postings.
_POSTINGS_PER_WAVE = 2**23

# A query set is considered small if the documents are more than this many times its size.
_FEW = 8
_REACH_STEPS = 8


@dataclass(frozen=True)
class NeighborIndex:
    """A reusable inverted index for top-k searches."""

    postings: DataFrame
    entries: DataFrame
    proven_weights: DataFrame
    k: int
    by: Sequence[str] = ()
    # Postings with an `is_crowded` flag, which is true for every posting not in `entries`.
    marked: DataFrame | None = None

    @classmethod
    def build(
        cls, postings: DataFrame, k: int = 10, by: Sequence[str] = ()
    ) -> NeighborIndex:
        """Build a top-k index, with one extra slot because a query may itself be indexed."""
        depth = k + 1
        flagged = _flag_excess_ties(postings, depth, by)
        capped_ties = top_k(
            flagged.filter("is_crowded"), [*by, *_TIED], [F.asc("doc_id")], depth
        )
        entries = flagged.filter("NOT is_crowded").unionByName(capped_ties.drop("rank"))
        weights = postings.filter(f"cf >= {depth}").selectExpr(
            *by, "term", "weight AS proven"
        )
        top_weights = top_k(weights, [*by, "term"], [F.desc("proven")], depth)
        weight_bounds = top_weights.filter(f"rank = {depth}").drop("rank")
        return cls(postings, entries, weight_bounds, k, by, flagged)

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, k: int = 10, by: Sequence[str] = ()
    ) -> NeighborIndex:
        """Load an index saved by `write`; `k` and `by` must match the values it was built with."""
        return cls(
            *(spark.read.parquet(f"{folder}/top{k}/{table}") for table in _STORED),
            k,
            by,
        )

    def write(self, folder: str) -> NeighborIndex:
        """Write the index to an unused folder and return an index backed by the written tables."""
        folder = f"{folder}/top{self.k}"
        tables = {t: write_table(getattr(self, t), f"{folder}/{t}") for t in _STORED}
        return replace(self, marked=None, **tables)

    @cached_property
    def outline(self) -> Row:
        """Posting statistics for query planning, computed in one scan and cached across searches."""
        return profile_postings(self.postings, self.by)

    def neighbors(self, ids: DataFrame | None = None) -> DataFrame:
        """Return the top k other documents for all indexed documents or the given distinct doc_ids."""
        if ids is None:
            return self.search(self.postings)
        return self.search(materialize(pick(self.postings, ids)), skip_own_id=True)

    def search(self, queries: DataFrame, skip_own_id: bool = False) -> DataFrame:
        """Return the top k documents per query; query postings must use the index's IDF table."""
        by, term_keys = self.by, [*self.by, "term"]
        term_bounds = lookup_join(
            _query_terms(queries, by), self.proven_weights, term_keys, "left"
        )
        query_postings = queries
        if queries is self.postings and self.marked is not None:
            query_postings = self.marked.selectExpr(
                "*", "NOT is_crowded AS is_entry"
            ).drop("is_crowded")
        probes = _build_probes(
            query_postings, term_bounds.selectExpr("*", f"{self.k + 1}L AS depth"), by
        )
        entries = self.entries
        if query_postings is not queries:
            entries = entries.selectExpr("*", "NOT is_crowded AS is_probe")
        elif not is_small(entries) and fits_broadcast(queries):
            # Prefilter to avoid shuffling all of a large index for a small query set.
            entries = entries.join(
                F.broadcast(queries.select(*term_keys).distinct()), term_keys, "semi"
            )
        elif not is_small(entries) and source_bytes(queries) * _FEW < source_bytes(
            self.postings
        ):
            probes = materialize(probes.filter("reach >= floor"))
            entries = _prune_entries_by_bound(entries, probes, term_keys)
        allowed = "query_id != doc_id" if skip_own_id else "true"
        match_inputs = (probes, entries, queries, self.postings)
        scores = match(
            *match_inputs, by, allowed=allowed, outline=self.outline, best=self.k
        )
        return rank_top_k(_deduplicate_scores(scores, by), self.k, by)


def rank_top_k(scores: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Rank (query_id, doc_id, similarity) rows and keep the top k per query."""
    ranked = top_k(scores, [*by, "query_id"], ranking_order(), k)
    return ranked.select(*by, "query_id", "rank", "doc_id", "similarity")


def nearest_neighbors_excluding(
    queries: DataFrame,
    docs: DataFrame,
    excluded: DataFrame,
    k: int = 10,
    weights_per_wave: int = 2**28,
) -> DataFrame:
    """Return the top k documents per query, omitting the (query_id, doc_id) pairs in `excluded`.

    `excluded` must be distinct and can be any size. A query's search depth in a posting list
    increases by the number of its excluded documents that contain the term.

    Prefix storage is quadratic in query length, so queries run in batches of about
    `weights_per_wave` weights, each freeing its disk space before the next. Batching does not
    affect the results.
    """
    is_common = _common_term_condition(docs)
    # Prefilter to avoid ranking and shuffling all of a large index for a small query set.
    has_few_queries = not is_small(docs) and source_bytes(
        queries
    ) * _FEW < source_bytes(docs)
    candidate_postings = (
        materialize(bloom_filter_rows(docs, queries, ["term"]))
        if has_few_queries
        else docs
    )

    def tier_expr(rank_col: str) -> str:
        # Rank tiers grow by a factor of 8, which limits the surplus tied documents a query joins.
        return f"if({is_common}, int(log2(ceil({rank_col} / {k})) / 3), 0)"

    # Assume a long document contains every term, to avoid expanding its terms for each query.
    doc_terms = docs.filter("NOT is_long OR position = 1").selectExpr(
        "doc_id", "if(is_long, NULL, term) AS term"
    )
    excluded_terms = lookup_join(excluded, doc_terms, ["doc_id"]).select(
        "query_id", "term"
    )
    exclusion_counts = materialize(
        _query_terms(queries)
        .unionByName(excluded_terms, allowMissingColumns=True)
        .groupBy("query_id", "term")
        .agg(
            F.max("weight").alias("weight"),
            F.expr("count_if(weight IS NULL) AS n_lost"),
        )
        .filter("weight IS NOT NULL OR term IS NULL")
    )
    long_exclusion_counts = exclusion_counts.filter("term IS NULL").selectExpr(
        "query_id", "n_lost AS n_long"
    )
    depths = lookup_join(
        exclusion_counts.filter("term IS NOT NULL"),
        materialize(long_exclusion_counts),
        ["query_id"],
        "left",
    ).selectExpr(
        "query_id", "term", "weight", f"{k} + n_lost + coalesce(n_long, 0) AS depth"
    )
    weights = candidate_postings.filter(f"cf >= {k}").selectExpr(
        "term", "doc_id", "weight AS proven"
    )
    ranked_weights = with_rank(
        weights, ["term"], ["-proven", "doc_id"], "depth"
    ).filter(f"depth >= {k}")
    if not is_small(candidate_postings):
        # Queries look up only a few of the ranks in each posting list.
        ranked_weights = bloom_filter_rows(ranked_weights, depths, ["term", "depth"])
    term_bounds = lookup_join(
        depths, ranked_weights.drop("doc_id"), ["term", "depth"], "left"
    )
    explode_tiers = f"explode(sequence(0, {tier_expr('depth')})) AS shelf"

    flagged = _flag_excess_ties(candidate_postings, k)
    ranked_ties = with_rank(flagged.filter("is_crowded"), _TIED, ["doc_id"], "place")
    entries = (
        flagged.filter("NOT is_crowded")
        .selectExpr("*", "1L AS place")
        .unionByName(ranked_ties)
    )
    entries = entries.selectExpr("*", f"{tier_expr('place')} AS shelf").drop(
        "signature"
    )
    batches = _split_query_batches(queries, docs, weights_per_wave)
    doc_profile = profile_postings(docs, ())
    if batches:
        term_bounds, entries = materialize(term_bounds.drop("term")), materialize(
            entries
        )

    def search_batch(
        batch_queries: DataFrame, n_buckets: int = 1, bucket: int = 0
    ) -> DataFrame:
        batch_queries, batch_bounds, batch_excluded = (
            (
                rows
                if n_buckets == 1
                else rows.filter(F.pmod(F.xxhash64(id_col), n_buckets) == bucket)
            )
            for rows, id_col in (
                (batch_queries, F.col("doc_id").cast("string")),
                (term_bounds, F.col("query_id").cast("string")),
                (excluded, F.col("query_id").cast("string")),
            )
        )
        probes = _build_probes(batch_queries, batch_bounds).selectExpr(
            "*", explode_tiers
        )
        scores = _deduplicate_scores(
            match(
                probes,
                entries,
                batch_queries,
                docs,
                also_on=["shelf"],
                outline=doc_profile,
                gather=False,
            )
        )
        if queries is docs:
            scores = scores.filter("query_id != doc_id")
        return rank_top_k(
            scores.join(batch_excluded, ["query_id", "doc_id"], "anti"), k
        )

    if not batches:
        return search_batch(queries)
    batch_results = (
        materialize_result(docs.sparkSession, partial(search_batch, *batch))
        for batch in batches
    )
    return reduce(DataFrame.unionByName, batch_results)


def nearest_neighbors_within_groups(
    queries: DataFrame,
    members: DataFrame,
    postings: DataFrame,
    by: Sequence[str],
    k: int = 10,
    max_brute_force_size: int = 256,
) -> DataFrame:
    """For each (by, query_id), return the top k other documents among its group's (by, doc_id).

    `queries` and `members` must have distinct rows. Groups of up to `max_brute_force_size` members
    are scored exhaustively, at a bounded cost per query. Larger groups use a dedicated index.
    """
    query_docs = queries.withColumnRenamed("query_id", "doc_id")
    weights = postings.select("doc_id", "term", "weight")
    query_terms = materialize(
        lookup_join(query_docs, weights, ["doc_id"]).selectExpr(
            *by, "doc_id AS query_id", "term", "weight AS q_weight"
        )
    )
    # Attach a Bloom filter of each group's query terms to prune member postings before the join.
    members_and_terms = members.unionByName(
        query_terms.select(*by, "term"), allowMissingColumns=True
    )
    members_and_terms = with_group_totals(
        members_and_terms, by, n_members=F.count("doc_id"), **term_bloom_aggregates()
    )
    members = materialize(members_and_terms.filter("doc_id IS NOT NULL").drop("term"))

    small_group_postings = lookup_join(
        members.filter(f"n_members <= {max_brute_force_size}"), weights, ["doc_id"]
    )
    small_group_postings = small_group_postings.filter(might_contain_term()).select(
        *by, *weights.columns
    )
    products = (
        lookup_join(query_terms, small_group_postings, [*by, "term"])
        .filter("query_id != doc_id")
        .selectExpr(*by, "query_id", "doc_id", "q_weight * weight AS product")
    )
    products_by_pair = spread(products, *by, "query_id").groupBy(
        *by, "query_id", "doc_id"
    )
    small_group_neighbors = rank_top_k(
        products_by_pair.agg(F.sum("product").alias("similarity")), k, by
    )

    large_group_members = members.filter(f"n_members > {max_brute_force_size}").drop(
        "n_members", *TERM_BLOOM_COLUMNS
    )
    if large_group_members.isEmpty():
        return small_group_neighbors
    query_docs = lookup_join(query_docs, large_group_members.select(*by).distinct(), by)
    index = NeighborIndex.build(
        materialize(fanout_join(large_group_members, postings, ["doc_id"])), k, by
    )
    query_postings = materialize(fanout_join(query_docs, postings, ["doc_id"]))
    return small_group_neighbors.unionByName(
        index.search(query_postings, skip_own_id=True)
    )


def _split_query_batches(
    queries: DataFrame, docs: DataFrame, size: int
) -> list[tuple[DataFrame, int, int]]:
    """Return (queries, n_buckets, bucket) per batch, or an empty list if one batch is enough.

    The cost of a short query is the size of its prefixes, unless it is broadcast. A long query has
    no prefixes but may join with every posting.
    """
    width = None if is_small(docs) else get_min_broadcast_width(queries)
    has_no_prefix_cost = f"is_long OR n_terms >= {width}" if width else "is_long"
    n_weights, n_long = queries.selectExpr(
        f"coalesce(sum(if({has_no_prefix_cost}, 0, position)), 0)",
        "count_if(is_long AND position = 1)",
    ).first()
    n_postings = docs.count() if n_long or n_weights > size else 0
    max_join_rows = n_long * n_postings
    size = size * max(1, n_postings / _POSTINGS_PER_WAVE)
    if n_weights + max_join_rows <= size:
        return []
    query_groups = (
        (queries.filter("NOT is_long"), math.ceil(n_weights / size)),
        (queries.filter("is_long"), min(n_long, math.ceil(max_join_rows / size))),
    )
    query_groups = (
        (rows, min(n_buckets, _MOST_WAVES)) for rows, n_buckets in query_groups
    )
    return [
        (rows, n_buckets, bucket)
        for rows, n_buckets in query_groups
        for bucket in range(n_buckets)
    ]


def _prune_entries_by_bound(
    entries: DataFrame, probes: DataFrame, term: Sequence[str]
) -> DataFrame:
    """Keep entries whose prefix norm satisfies some probe of their term, plus false positives."""
    min_bucket = F.expr(
        f"int((min(greatest(floor, 0) / reach) - 1e-6) * {_REACH_STEPS}) AS least"
    )
    required_buckets = probes.groupBy(*term).agg(min_bucket)
    required_buckets = required_buckets.selectExpr(
        *term, f"explode(sequence(least, {_REACH_STEPS})) AS step"
    )
    bucketed_entries = entries.selectExpr(
        "*", f"int(least(reach, 1) * {_REACH_STEPS}) AS step"
    )
    return bloom_filter_rows(bucketed_entries, required_buckets, [*term, "step"]).drop(
        "step"
    )


def _common_term_condition(postings: DataFrame) -> str:
    """Return a SQL predicate for terms frequent enough that pruning ties is worth a shuffle."""
    return f"(cf > {math.isqrt(get_setting(postings, 'hotJoinRows'))})"


def _flag_excess_ties(
    postings: DataFrame, depth: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add `is_crowded`, true where more than `depth` postings of a common term tie.

    The flag may have false positives. Such ties are rare, so a large index counts them by hash
    before shuffling any postings for ranking.
    """
    is_common = _common_term_condition(postings)
    if is_small(postings):
        return postings.selectExpr("*", f"{is_common} AS is_crowded")
    hashed = postings.withColumn("tie", F.hash(*by, *_TIED))
    large_tie_groups = (
        hashed.filter(is_common).groupBy("tie").count().filter(f"count > {depth}")
    )
    flagged = with_bloom_filter_flag(hashed, large_tie_groups, ["tie"], "is_crowded")
    return flagged.withColumn("is_crowded", F.expr(f"is_crowded AND {is_common}")).drop(
        "tie"
    )


def _query_terms(queries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return queries.selectExpr(*by, "doc_id AS query_id", "term", "weight")


def _build_probes(
    queries: DataFrame, term_bounds: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return query postings with `floor`, a lower bound on the score needed to tie for k-th place.

    `term_bounds` holds the search `depth` for each query term and the weight at that depth.
    Missing prefixes are computed here, but only for postings that can meet the lower bound or
    that also serve as entries.
    """
    keys = [*by, "query_id"]
    query_bounds = term_bounds.groupBy(*keys).agg(
        F.expr(f"max(weight * coalesce(proven, 0)) - {TIE_TOLERANCE} AS floor"),
        F.expr("max(depth) AS depth"),
        F.expr("count(*) AS n_probes"),
    )
    probes = queries.withColumnRenamed("doc_id", "query_id")
    query_bounds = materialize(query_bounds)
    if not by and not fits_broadcast(query_bounds):
        # The join co-locates each query's postings, so rebuild prefixes instead of shuffling them.
        probes = without_prefixes(probes)
    probes = lookup_join(probes, query_bounds, keys, fact_rows="n_probes")
    if "terms" in probes.columns:
        return probes
    needs_prefix = (
        "reach >= floor OR is_entry"
        if "is_entry" in probes.columns
        else "reach >= floor"
    )
    return with_prefixes(probes, "query_id", by, needs_prefix)


def _deduplicate_scores(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return scores.groupBy(*by, "query_id", "doc_id").agg(
        F.max("similarity").alias("similarity")
    )
