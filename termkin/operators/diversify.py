"""Diversify recommendations so that no result is a near-duplicate of the query or another result."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termkin.operators.copies import deduplicate_vectors
from termkin.operators.joins import fanout_join, lookup_join, bloom_filter_rows
from termkin.operators.matching import close_pairs
from termkin.operators.nearest import (
    NeighborIndex,
    nearest_neighbors_excluding,
    rank_top_k,
)
from termkin.operators.postings import filter_by_doc_ids
from termkin.sources.scratch import materialize

# Shortlist ranks are encoded as a bitmask in a single long, with bit 0 reserved for the query.
_MAX_SHORTLIST_SIZE = 62


def diverse_neighbors(
    postings: DataFrame, ids: DataFrame, k: int = 10, threshold: float = 0.8
) -> DataFrame:
    """Greedily select neighbors for the distinct doc_ids in `ids`, by descending similarity.

    A candidate is skipped if its cosine similarity to the query or to an earlier selection is at
    least `threshold`. Candidates come from a shortlist. A query that exhausts its shortlist gets a
    new one without the documents excluded so far, so the result is exact after at most k refills.
    """
    # Among identical vectors only the smallest id can be selected, and all get the same neighbors.
    canonical, id_map = deduplicate_vectors(postings)
    requested = materialize(id_map.join(ids, "doc_id", "semi"))
    near_duplicates = materialize(
        close_pairs(canonical, threshold).selectExpr(
            "stack(2, id1, id2, id2, id1) AS (doc_id, rival)"
        )
    )
    shortlist_size = min(2 * k, _MAX_SHORTLIST_SIZE)

    pending = requested.selectExpr(
        "original AS query_id", f"{k}L AS n_wanted"
    ).distinct()
    shortlists = NeighborIndex.build(canonical, shortlist_size).neighbors(
        _to_doc_ids(pending)
    )
    selected = None
    while True:
        flagged = materialize(
            _select_greedily(materialize(shortlists), pending, near_duplicates)
        )
        newly_selected = flagged.filter("is_picked").select(
            "query_id", "doc_id", "similarity"
        )
        selected = (
            newly_selected if selected is None else selected.unionByName(newly_selected)
        )
        pending = flagged.filter(f"rank = {shortlist_size} AND n_wanted > 0").select(
            "query_id", "n_wanted"
        )
        if pending.isEmpty():
            break
        queries = materialize(filter_by_doc_ids(canonical, _to_doc_ids(pending)))
        excluded = materialize(
            _get_excluded_candidates(selected, pending, near_duplicates)
        )
        shortlists = nearest_neighbors_excluding(
            queries, canonical, excluded, shortlist_size
        )

    neighbors = rank_top_k(selected, k).withColumnRenamed("query_id", "original")
    queries = requested.selectExpr("doc_id AS query_id", "original")
    return lookup_join(queries, neighbors, ["original"]).drop("original")


def _to_doc_ids(pending: DataFrame) -> DataFrame:
    return pending.selectExpr("query_id AS doc_id")


def _select_greedily(
    shortlists: DataFrame, pending: DataFrame, near_duplicates: DataFrame
) -> DataFrame:
    """Add `is_picked` to the shortlists, and `n_wanted`, the results each query still needs."""
    others = shortlists.selectExpr(
        "query_id", "doc_id AS rival", "rank AS rival_rank"
    ).unionByName(
        pending.selectExpr("query_id", "query_id AS rival", "0L AS rival_rank")
    )
    # Only documents that have a near-duplicate need to take part in the self-join.
    conflict_masks = (
        bloom_filter_rows(shortlists, near_duplicates, ["doc_id"])
        .join(bloom_filter_rows(others, near_duplicates, ["rival"]), "query_id")
        .filter("rival_rank < rank")
        .join(near_duplicates, ["doc_id", "rival"])
        .groupBy("query_id", "rank")
        .agg(F.expr("bit_or(shiftleft(1L, int(rival_rank))) AS blockers"))
    )
    sorted_entries = F.sort_array(
        F.expr("collect_list(struct(rank, coalesce(blockers, 0L) AS blockers))").over(
            Window.partitionBy("query_id")
        )
    )
    selection_mask = """aggregate(entries, 1L, (picked, entry) ->
        if((picked & entry.blockers) = 0 AND bit_count(picked) <= n_wanted,
           picked | shiftleft(1L, int(entry.rank)), picked))"""
    return (
        shortlists.join(conflict_masks, ["query_id", "rank"], "left")
        .join(pending, "query_id")
        .withColumn("entries", sorted_entries)
        .withColumn("picked", F.expr(selection_mask))
        .selectExpr(
            *shortlists.columns,
            "getbit(picked, int(rank)) = 1 AS is_picked",
            "n_wanted - (bit_count(picked) - 1) AS n_wanted",
        )
    )


def _get_excluded_candidates(
    selected: DataFrame, pending: DataFrame, near_duplicates: DataFrame
) -> DataFrame:
    """Return each pending query's exclusions: itself, its selections and their near-duplicates."""
    seen = (
        selected.join(pending, "query_id", "semi")
        .select("query_id", "doc_id")
        .unionByName(pending.selectExpr("query_id", "query_id AS doc_id"))
    )
    conflicts = fanout_join(seen, near_duplicates, ["doc_id"]).selectExpr(
        "query_id", "rival AS doc_id"
    )
    return seen.unionByName(conflicts).distinct()
