"""Cluster near-duplicate documents by word-shingle Jaccard similarity, with no false negatives.

Documents are joined on the parts of their parity sketches (see `parity_sketch`), and every
candidate pair is verified against the full shingle sets. No step self-joins a whole group:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each document joins only on the rarest parts it needs, so boilerplate yields no candidates.
3. Each is verified against one central document, which connects most of a group in linear time.
4. Only keys that still span several groups are searched exhaustively, in tiles of bounded size.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from termkin.llm.parity_sketch import (
    BAND_MASK,
    PART_DTYPE,
    ParitySketches,
    shingle_sets,
)
from termkin.llm.ragged import RaggedArray
from termkin.llm.shared_keys import estimate_num_shards, find_shared_text_keys
from termkin.llm.tables import repartition_if_small, deduplicate_by_id
from termkin.llm.texts import BLOCK_BYTES, blockwise_udf, to_struct_array, sanitize_text
from termkin.operators.graph import connected_components
from termkin.operators.joins import lookup_join
from termkin.operators.sizing import spread
from termkin.sources.scratch import materialize, materialize_result, release

_LINK_SCHEMA = "id1 long, id2 long"

# Minimum documents per tile side. Below this, row replication costs more than it saves.
_MIN_TILE_SIDE = 32


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    shingles_per_tile: int = 2**19,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, original_id) for each document.

    A document's shingle set holds its distinct `width`-word n-grams, with A-Z lowercased; a shorter
    text is a single shingle. Two documents share an edge if their Jaccard similarity is at least
    `threshold`. `component_id` is the smallest id in the connected component, and `original_id` is
    the smallest id with an identical shingle set.

    Null or blank texts match nothing, and long texts are not truncated. Rows with a null id are
    dropped, and duplicate ids resolve to the row with the greatest text. Other columns are ignored,
    and empty input gives empty output. `shingles_per_tile` bounds task memory and does not affect
    the result.
    """
    sketches = ParitySketches(threshold)

    def compute_groups() -> DataFrame:
        members, join_keys, doc_shingles = _index(docs, sketches, width)
        groups = connected_components(
            _link_to_centers(join_keys, doc_shingles, sketches)
        )
        tiles = _build_unresolved_tiles(
            groups, join_keys, doc_shingles, shingles_per_tile
        )
        new_edges = materialize(
            tiles.applyInArrow(lambda tile: sketches.link_groups(tile), _LINK_SCHEMA)
        )
        if new_edges.count():
            groups = connected_components(
                new_edges.union(groups.select("root", "node"))
            )
        return members.join(
            groups, F.col("original_id") == F.col("node"), "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(root, original_id) AS component_id",
            "original_id",
        )

    return materialize_result(docs.sparkSession, compute_groups)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each group of `near_duplicate_groups`, unchanged."""
    docs = deduplicate_by_id(docs)
    representatives = near_duplicate_groups(docs, threshold, width).filter(
        "doc_id = component_id"
    )
    return docs.join(
        representatives, docs["doc_id"] == representatives["doc_id"], "semi"
    )


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    shingles_per_tile: int = 2**19,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs (id1, id2, similarity) of originals, and the membership table.

    The membership table is (doc_id, n_shingles, original_id). Null, blank and duplicate rows are
    handled as in `near_duplicate_groups`. Prefer that function if groups are enough: the number of
    pairs is quadratic in the size of a group.
    """
    sketches = ParitySketches(threshold)
    members, join_keys, doc_shingles = _index(docs, sketches, width)
    empty_groups = members.selectExpr("doc_id AS node", "doc_id AS root").limit(0)
    tiles = _build_unresolved_tiles(
        empty_groups, join_keys, doc_shingles, shingles_per_tile
    )
    pairs = tiles.applyInArrow(
        lambda tile: sketches.link_all(tile), f"{_LINK_SCHEMA}, similarity double"
    )
    return pairs.distinct(), members


def links_between_groups(
    texts: DataFrame,
    groups: DataFrame,
    threshold: float,
    width: int,
    shingles_per_tile: int = 2**19,
) -> DataFrame:
    """Find the edges missing from precomputed `groups` (node, root), using an exact search.

    Returns enough edges (id1, id2) between roots to connect any two groups that contain similar
    documents. `texts` must have unique ids and no blank texts. Pairs within a group are skipped.
    """
    sketches = ParitySketches(threshold)
    join_keys = _build_join_keys(texts, sketches, width, estimate_num_shards(texts))
    tiles = _build_unresolved_tiles(
        groups, join_keys, _build_shingle_sets(texts, width), shingles_per_tile
    )
    return tiles.applyInArrow(lambda tile: sketches.link_groups(tile), _LINK_SCHEMA)


def _index(
    docs: DataFrame, sketches: ParitySketches, width: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each document's original, the originals' join keys, and their shingle sets.

    Shingle sets are built only for originals that have at least one join key.
    """
    texts = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    )
    n_shards = estimate_num_shards(texts)
    texts = repartition_if_small(texts)
    members = _map_exact_duplicates(texts, width)
    is_duplicate_or_blank = "doc_id != original_id OR n_shingles = 0"
    excluded_ids = materialize(members.filter(is_duplicate_or_blank).select("doc_id"))
    join_keys = _build_join_keys(
        texts.join(excluded_ids, "doc_id", "anti"), sketches, width, n_shards
    )
    candidate_ids = materialize(join_keys.select("doc_id").distinct())
    doc_shingles = _build_shingle_sets(
        texts.join(candidate_ids, "doc_id", "semi"), width
    )
    return members, join_keys, doc_shingles


def _map_exact_duplicates(texts: DataFrame, width: int) -> DataFrame:
    """Return (doc_id, n_shingles, original_id); a document without shingles maps to itself."""

    def compute_fingerprints(column: pa.Array) -> pa.Array:
        sets = shingle_sets(column, width)
        digests = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
        return to_struct_array(n_shingles=sets.lengths, digest=digests)

    fingerprint = blockwise_udf(compute_fingerprints, "n_shingles long, digest binary")(
        "text"
    ).alias("profile")
    fingerprints = materialize(
        texts.select("doc_id", fingerprint).select("doc_id", "profile.*")
    )
    originals = (
        fingerprints.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"))
    )
    return materialize(
        fingerprints.join(materialize(originals), "digest", "left").selectExpr(
            "doc_id", "n_shingles", "coalesce(first, doc_id) AS original_id"
        )
    )


def _build_join_keys(
    texts: DataFrame, sketches: ParitySketches, width: int, n_shards: int
) -> DataFrame:
    """Return (key, doc_id, centrality) rows such that any two similar documents share a key."""

    def compute_sketch_parts(batch: pa.RecordBatch) -> np.ndarray:
        return sketches.parts(
            batch["doc_id"].to_numpy(), shingle_sets(batch["text"], width)
        )

    shared_keys = materialize(
        find_shared_text_keys(
            texts, compute_sketch_parts, PART_DTYPE, BLOCK_BYTES, n_shards
        )
    )
    sketch_window = Window.partitionBy("doc_id", "band")
    join_keys = materialize(
        shared_keys.join(materialize(shared_keys.groupBy("key").count()), "key")
        .withColumn("band", F.col("key").bitwiseAND(BAND_MASK))
        .withColumn(
            "rank", F.row_number().over(sketch_window.orderBy(F.desc("count"), "key"))
        )
        .filter("rank > n_spare")
        # A text that others were derived from has few rare parts and no unique ones.
        .select(
            "key",
            "doc_id",
            F.sum(F.log2("count")).over(sketch_window).alias("centrality"),
        )
    )
    release(shared_keys)
    return join_keys


def _build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    shingles_udf = blockwise_udf(
        lambda column: shingle_sets(column, width).to_binary(), "binary"
    )
    return materialize(texts.select("doc_id", shingles_udf("text").alias("shingles")))


def _link_to_centers(
    join_keys: DataFrame, doc_shingles: DataFrame, sketches: ParitySketches
) -> DataFrame:
    """Return verified edges from each document to the most frequent center among its keys."""

    def verify_pairs(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = (RaggedArray.from_binary(column, "u8") for column in (left, right))
        return pa.array(np.fromiter(map(sketches.is_similar, *pairs), bool))

    centers = join_keys.groupBy("key").agg(
        F.max_by("doc_id", "centrality").alias("center"), F.count("*").alias("count")
    )
    candidates = materialize(
        lookup_join(join_keys, materialize(centers), ["key"], fact_rows="count")
        .filter("doc_id != center")
        .groupBy("doc_id")
        .agg(F.mode("center", deterministic=True).alias("center"))
    )
    center_counts = materialize(candidates.groupBy("center").count())
    center_shingles = materialize(
        doc_shingles.toDF("center", "center_shingles").join(center_counts, "center")
    )
    return (
        lookup_join(
            doc_shingles.join(candidates, "doc_id"),
            center_shingles,
            ["center"],
            fact_rows="count",
        )
        .filter(blockwise_udf(verify_pairs, "boolean")("shingles", "center_shingles"))
        .selectExpr("least(doc_id, center) AS id1", "greatest(doc_id, center) AS id2")
    )


def _build_unresolved_tiles(
    groups: DataFrame,
    join_keys: DataFrame,
    doc_shingles: DataFrame,
    shingles_per_tile: int,
) -> GroupedData:
    """Build tiles that co-locate any two documents that share a key but are in different groups.

    Within a cell, members of the leader group need not be compared with each other. So the probe
    side holds only the other documents, while the build ("held") side holds all of them. Each pair
    of a probe partition and a build partition is one tile. Tiles are sized so that their shingle
    sets fit in memory and their pair count is at most one task's share of the total.
    """
    cell_cols = ["leader", "band"]
    members = _unresolved_cell_members(groups, join_keys)
    cell_sizes = materialize(
        members.groupBy(*cell_cols).agg(
            F.expr("count_if(root != leader) AS n_probes"), F.expr("count(*) AS n_held")
        )
    )
    n_pairs = cell_sizes.selectExpr("sum(double(n_probes) * n_held)").first()[0] or 0
    n_tasks = int(doc_shingles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_tile_side = max(math.sqrt(n_pairs / n_tasks), _MIN_TILE_SIDE)
    tile_side_expr = f"least(greatest({shingles_per_tile} / shiftleft(1L, int(band)), 1), {max_tile_side}D)"
    partition_counts = cell_sizes.selectExpr(
        *cell_cols,
        f"ceil(n_probes / {tile_side_expr}) AS probe_parts",
        f"ceil(n_held / {tile_side_expr}) AS held_parts",
    )
    explode_tiles_expr = """inline(concat(
        transform(sequence(0L, probe_parts - 1), part -> struct(false AS is_probe,
            part AS probe_part, pmod(xxhash64(doc_id), held_parts) AS held_part)),
        transform(if(root = leader, array(), sequence(0L, held_parts - 1)), part -> struct(
            true AS is_probe, pmod(xxhash64(doc_id), probe_parts) AS probe_part, part AS held_part))
    ))"""
    tile_cols = [*cell_cols, "probe_part", "held_part"]
    tile_rows = lookup_join(members, partition_counts, cell_cols).join(
        doc_shingles, "doc_id"
    )
    tile_rows = tile_rows.selectExpr(
        *cell_cols, "root", "keys", "shingles", explode_tiles_expr
    )
    return spread(tile_rows, *tile_cols).groupBy(*tile_cols)


def _unresolved_cell_members(groups: DataFrame, join_keys: DataFrame) -> DataFrame:
    """Return (leader, band, doc_id, root, keys) for the keys that span several groups.

    Each key is assigned to the cell of its largest group, the leader, so a document is shuffled
    once per cell rather than once per key.
    """
    group_sizes = materialize(groups.groupBy("root").count())
    nodes = groups.toDF("doc_id", "root").union(group_sizes.select("root", "root"))
    labelled_keys = materialize(
        join_keys.join(nodes.join(group_sizes, "root"), "doc_id", "left").selectExpr(
            "key",
            "doc_id",
            "coalesce(root, doc_id) AS root",
            "coalesce(count, 0) AS size",
        )
    )
    unresolved_keys = materialize(
        labelled_keys.groupBy("key")
        .agg(
            F.expr("min(root) < max(root) AS is_open"),
            F.expr("max(struct(size, root)).root AS leader"),
        )
        .filter("is_open")
        .selectExpr("key", "leader", f"key & {BAND_MASK} AS band")
    )
    return materialize(
        labelled_keys.join(unresolved_keys, "key")
        .groupBy("leader", "band", "doc_id", "root")
        .agg(F.collect_list("key").alias("keys"))
    )
