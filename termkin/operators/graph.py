"""Algorithms on document similarity graphs.

Each iteration is a join followed by a grouped aggregation, so high-degree nodes are combined
map-side before the shuffle. Lineage is truncated by checkpointing to the shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termkin.operators.joins import lookup_join, repeated_join
from termkin.operators.windows import with_group_totals
from termkin.sources.scratch import checkpoint_iteration, materialize

_CHECKPOINT_INTERVAL = 5


def compute_exposure(nodes: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Compute `list_size` (out-degree), `n_lists` (in-degree), `n_mutual`, `best_rank` per node."""
    # Merge both directions of an edge into one row, then unpivot it to one row per endpoint.
    pairs = neighbors.groupBy(
        F.least("query_id", "doc_id").alias("low"),
        F.greatest("query_id", "doc_id").alias("high"),
    ).agg(
        F.expr("min(rank) FILTER (WHERE query_id < doc_id) AS up"),
        F.expr("min(rank) FILTER (WHERE query_id > doc_id) AS down"),
    )
    endpoints = "stack(2, low, up IS NOT NULL, down, high, down IS NOT NULL, up)"
    return (
        pairs.selectExpr(f"{endpoints} AS (node, lists_other, rank)")
        .unionByName(nodes, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.expr("count_if(lists_other) AS list_size"),
            F.expr("count(rank) AS n_lists"),
            F.expr("count_if(lists_other AND rank IS NOT NULL) AS n_mutual"),
            F.expr("min(rank) AS best_rank"),
        )
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where root is the smallest id in its component.

    Alternating star contraction (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014) halves the length of a path in each iteration and never increases the edge count.
    """
    links = materialize(pairs.selectExpr("id2 AS node", "id1 AS root"))
    while not _is_star_forest(links):
        links = checkpoint_iteration(links, _contract_stars)
    return links


def _contract_stars(links: DataFrame) -> DataFrame:
    """Run large-star, then small-star, linking each node's neighbors to its neighborhood minimum."""
    adjacency = links.selectExpr("stack(2, node, root, root, node) AS (center, node)")
    large_star = materialize(
        _with_min_neighbor(adjacency, "center", "node")
        .filter("node > center")
        .selectExpr("node", "least(center, smallest) AS root")
    )
    return (
        _with_min_neighbor(large_star, "node", "root")
        .selectExpr("if(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )


def _with_min_neighbor(links: DataFrame, node_col: str, neighbor_col: str) -> DataFrame:
    """Add each node's `smallest` neighbor. A window would send all of a hub's edges to one task."""
    stats = links.groupBy(node_col).agg(
        F.min(neighbor_col).alias("smallest"), F.count("*").alias("degree")
    )
    return lookup_join(links, materialize(stats), [node_col], fact_rows="degree")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a root has no other edges."""
    endpoints = links.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    flagged = endpoints.groupBy("id").agg(
        F.expr("any(has_root) AND count(*) > 1 AS unsettled")
    )
    return flagged.filter("unsettled").isEmpty()


def page_rank(
    nodes: DataFrame, neighbors: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return (node, score), the PageRank of the recommendation graph after `steps` iterations.

    The walk follows an edge with probability proportional to similarity, or teleports to any node.
    Similarity is symmetric, so a dangling node has no incoming edges and receives only teleport
    mass. Each iteration's teleport score can therefore be computed without an aggregation.
    """
    transitions = materialize(
        with_group_totals(
            neighbors, ["query_id"], total=F.sum("similarity")
        ).selectExpr(
            "query_id AS node",
            "doc_id AS target",
            f"{damping}D * similarity / total AS chance",
        )
    )
    n_nodes = max(nodes.count(), 1)
    n_isolated = n_nodes - transitions.select("node").distinct().count()
    teleport_score = 1 / n_nodes
    scores = nodes.withColumn("score", F.lit(teleport_score))
    with repeated_join(transitions, "node") as join_edges:
        for step in range(1, steps + 1):
            teleport_score = (
                1 - damping + damping * n_isolated * teleport_score
            ) / n_nodes
            teleports = nodes.withColumn("score", F.lit(teleport_score))
            scores = _checkpoint_if_due(
                _propagate_scores(join_edges(scores), teleports), step, steps
            )
    return scores


def propagate_labels(
    nodes: DataFrame, neighbors: DataFrame, steps: int = 10
) -> DataFrame:
    """Return (node, label) after label propagation, with each node's own label counted as a vote."""
    links = materialize(
        neighbors.selectExpr(
            "stack(2, query_id, doc_id, doc_id, query_id) AS (node, target)"
        )
        .unionByName(nodes.selectExpr("node", "node AS target"))
        .distinct()
    )
    labels = nodes.selectExpr("node", "node AS label")
    with repeated_join(links, "node") as join_edges:
        for step in range(1, steps + 1):
            votes = join_edges(labels).groupBy("target", "label").count()
            mode_label = F.expr("min(struct(-count, label)).label AS label")
            new_labels = votes.groupBy(F.col("target").alias("node")).agg(mode_label)
            labels = _checkpoint_if_due(new_labels, step, steps)
    return labels


def random_walk_with_restart(
    vectors: DataFrame, seed_doc: DataFrame, steps: int = 10, restart: float = 0.15
) -> DataFrame:
    """Return (doc_id, score) after `steps` steps of a random walk over the full similarity graph.

    `vectors` must be L2-normalized, and `seed_doc` holds the single doc_id the walk restarts from.
    The graph is never built. Cosine similarity is a sum over terms, so each step propagates scores
    from documents to terms and back, in time linear in the postings, then subtracts the self-loops.
    """
    terms = vectors.groupBy("term").agg(
        F.sum("weight").alias("term_weight"), F.count("*").alias("n_docs")
    )
    shared = lookup_join(
        vectors, terms.filter("n_docs > 1"), ["term"], fact_rows="n_docs"
    )
    shared = with_group_totals(
        shared,
        ["doc_id"],
        degree=F.expr("sum(weight * (term_weight - weight))"),
        to_self=F.expr("sum(weight * weight)"),
        first_term=F.min("term"),
    )
    # Besides its term nodes, each document links to one auxiliary node that cancels its self-loop.
    bipartite_edges = materialize(
        shared.selectExpr(
            "doc_id",
            """stack(2, 't' || term, weight / degree, weight,
                        if(term = first_term, 'd' || doc_id, NULL), 1 / degree, -to_self)
               AS (relay, outward, inward)""",
        ).filter("relay IS NOT NULL")
    )
    out_edges = bipartite_edges.selectExpr(
        "doc_id AS node", "relay AS target", "outward AS chance"
    )
    in_edges = bipartite_edges.selectExpr(
        "relay AS node", "doc_id AS target", f"{1 - restart}D * inward AS chance"
    )
    scores = seed_doc.selectExpr("doc_id AS node", "1D AS score")
    restarts = scores.withColumn("score", F.lit(restart))
    with repeated_join(out_edges, "node") as join_out, repeated_join(
        in_edges, "node"
    ) as join_in:
        for step in range(1, steps + 1):
            term_scores = _propagate_scores(join_out(scores))
            scores = _checkpoint_if_due(
                _propagate_scores(join_in(term_scores), restarts), step, steps
            )
    return scores.withColumnRenamed("node", "doc_id")


def _propagate_scores(
    transitions: DataFrame, teleports: DataFrame | None = None
) -> DataFrame:
    """Sum each node's score from transitions (score, chance, target) and teleports (node, score)."""
    contributions = transitions.selectExpr("target AS node", "score * chance AS score")
    if teleports is not None:
        contributions = contributions.unionByName(teleports)
    return contributions.groupBy("node").agg(F.sum("score").alias("score"))


def _checkpoint_if_due(state: DataFrame, step: int, last_step: int) -> DataFrame:
    return (
        materialize(state)
        if step % _CHECKPOINT_INTERVAL == 0 or step == last_step
        else state
    )
