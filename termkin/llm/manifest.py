"""A Merkle manifest for a dataset, with a single root hash and an inclusion proof for every row.

Each source has its own Merkle tree with rows as leaves. The roots of those trees (subroots) are the
leaves of a top-level tree. Given the published root, anyone can verify a single row or source
without the rest of the dataset.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termkin.llm.butterfly import ButterflyMerkleTree, compute_root_from_proof
from termkin.operators.joins import lookup_join
from termkin.operators.windows import with_rank
from termkin.sources.scratch import materialize, materialize_result
from termkin.sources.store import Store


@dataclass(frozen=True)
class LeafSpec:
    """The `fields` to hash, the `key` that identifies and sorts rows, and the `source` column."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    source: str = "source"

    def digest(self) -> Column:
        """Return the SHA-256 of the fields, each encoded as "<n_bytes>:<value>", or "-" if null."""
        return F.sha2(F.concat(*map(_serialize_field, self.fields)), 256)


@dataclass(frozen=True)
class Manifest:
    """Per-row `entries` (key, leaf, tree, position) and the `blocks` of their Merkle trees."""

    entries: DataFrame
    blocks: DataFrame
    leaves: LeafSpec
    trees: ButterflyMerkleTree

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        leaf_spec: LeafSpec = LeafSpec(),
        trees: ButterflyMerkleTree = ButterflyMerkleTree(),
    ) -> Manifest:
        """Build a manifest, hashing each row once in full and shuffling only the digests.

        Sources are sorted bytewise and their rows by key, ascending with nulls first. Ties are
        broken by leaf hash, and duplicate rows each get their own leaf. Null and empty values hash
        differently. Columns outside `leaf_spec` are ignored. Empty input has no entries or root.
        """
        spark = rows.sparkSession
        entries = materialize_result(
            spark, lambda: _assign_leaf_positions(rows, leaf_spec)
        )
        blocks = materialize_result(spark, lambda: _build_tree_blocks(entries, trees))
        return cls(entries.drop("n_leaves"), blocks, leaf_spec, trees)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Manifest:
        """Read the latest manifest published at `path`."""
        version_path = Store(spark, path).current()
        entries, blocks, settings = (
            spark.read.parquet(f"{version_path}/{name}")
            for name in ("entries", "blocks", "settings")
        )
        leaf_config, tree_config = json.loads(settings.first().json)
        return cls(
            entries, blocks, LeafSpec(**leaf_config), ButterflyMerkleTree(**tree_config)
        )

    def write(self, path: str) -> Manifest:
        """Publish the manifest as a new version at `path` and return the stored copy."""
        spark = self.entries.sparkSession
        settings_json = json.dumps([asdict(self.leaves), asdict(self.trees)])
        settings = spark.range(1).select(F.lit(settings_json).alias("json"))
        Store(spark, path).publish_all(
            entries=self.entries, blocks=self.blocks, settings=settings
        )
        return self.read(spark, path)

    def root(self) -> str | None:
        """Return the Merkle root of the dataset, or None if it is empty."""
        block = self.blocks.select("root").first()
        return block.root if block else None

    def proofs(self) -> DataFrame:
        """Return (<key>, leaf, subroot, root, proof) for every row.

        See `butterfly.compute_root_from_proof` for how a proof is evaluated.
        """
        return self._with_proofs(self.entries)

    def verify(self, rows: DataFrame) -> DataFrame:
        """Verify rows, returning the `proofs` columns plus `folded_root` and `verified`.

        The root is recomputed from each row's leaf hash and the proof stored for its key, and the
        row is verified if it matches the manifest root. If several entries share a key, the one
        with a matching leaf hash is used, falling back to the first. Rows with an unknown key get
        nulls and fail verification.
        """
        hashed_df = materialize(
            rows.select(
                F.col(self.leaves.key).alias("key"),
                self.leaves.digest().alias("claimed"),
            )
        ).withColumn("key_code", _serialize_field("key"))
        first_entry = F.min(F.struct("tree", "position", "leaf"))
        entries_by_key = self.entries.groupBy(
            _serialize_field("key").alias("key_code")
        ).agg(first_entry.alias("of_key"))
        entries_by_leaf = self.entries.groupBy(F.col("leaf").alias("claimed")).agg(
            first_entry.alias("of_leaf")
        )
        hashed_df = lookup_join(hashed_df, entries_by_key, ["key_code"], "left")
        hashed_df = lookup_join(hashed_df, entries_by_leaf, ["claimed"], "left")
        matched_df = hashed_df.withColumn("entry", F.coalesce("of_leaf", "of_key"))
        computed_root = compute_root_from_proof(F.col("claimed"), F.col("proof")).alias(
            "folded_root"
        )
        proofs_df = self._with_proofs(
            matched_df.select("key", "claimed", "entry.*"), computed_root
        )
        return proofs_df.withColumn(
            "verified", F.expr("coalesce(folded_root = root, false)")
        )

    def missing(self, rows: DataFrame) -> DataFrame:
        """Return (<key>, leaf) for the entries that were deleted from or modified in `rows`."""
        current_leaves = rows.select(self.leaves.key, self.leaves.digest())
        return self.entries.select(
            F.col("key").alias(self.leaves.key), "leaf"
        ).exceptAll(current_leaves)

    def _with_proofs(self, rows: DataFrame, *extra_cols: Column) -> DataFrame:
        return self.trees.with_proofs(rows, self.blocks).select(
            F.col("key").alias(self.leaves.key),
            "leaf",
            "subroot",
            "root",
            "proof",
            *extra_cols,
        )


def _serialize_field(name: str) -> Column:
    """Encode a column as a non-null, length-prefixed string, so concatenation is unambiguous."""
    value = F.col(name).cast("string")
    length_prefixed = F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
    return F.coalesce(length_prefixed, F.lit("-"))


def _assign_leaf_positions(rows: DataFrame, leaf_spec: LeafSpec) -> DataFrame:
    """Return (key, leaf, tree, n_leaves, position), where `tree` is the rank of its first leaf.

    All sources are ranked together in evenly sized range partitions, so a large source does not
    cause skew.
    """
    hashed_df = materialize(
        rows.select(
            F.col(leaf_spec.source).alias("source"),
            F.col(leaf_spec.key).alias("key"),
            leaf_spec.digest().alias("leaf"),
            # Duplicate rows are interchangeable. This tiebreaker lets them span range partitions.
            F.monotonically_increasing_id().alias("copy"),
        )
    )
    ranked_df = with_rank(hashed_df, [], hashed_df.columns)
    ranked_df = materialize(
        ranked_df.select(
            _serialize_field("source").alias("source"), "key", "leaf", "rank"
        )
    )
    source_stats = ranked_df.groupBy("source").agg(
        F.min("rank").alias("tree"), F.count("*").alias("n_leaves")
    )
    joined_df = lookup_join(
        ranked_df, materialize(source_stats), ["source"], fact_rows="n_leaves"
    )
    return joined_df.selectExpr(
        "key", "leaf", "tree", "n_leaves", "rank - tree AS position"
    )


def _build_tree_blocks(entries: DataFrame, trees: ButterflyMerkleTree) -> DataFrame:
    """Build the per-source tree blocks and extend their proof paths through the top-level tree."""
    blocks = materialize(trees.grow(entries)).withColumnRenamed("root", "subroot")
    subroots = blocks.filter("block = 0").selectExpr(
        "tree AS source", "subroot AS leaf"
    )
    top_level_leaves = materialize(
        with_rank(subroots, [], ["source"]).selectExpr(
            *("source", "leaf", "0 AS tree", "rank - 1 AS position"),
            f"{subroots.count()}L AS n_leaves",
        )
    )
    subroot_proofs = trees.with_proofs(
        top_level_leaves, trees.grow(top_level_leaves)
    ).selectExpr("source AS tree", "proof", "root")
    return lookup_join(blocks, subroot_proofs, ["tree"]).selectExpr(
        "tree", "block", "runs", "concat(path, proof) AS path", "subroot", "root"
    )
