"""Merkle trees whose inclusion proofs are built bottom-up with a butterfly exchange.

A tree's leaves are partitioned into aligned blocks, and each block hashes its own subtree. Block
indices are then treated as base-`fanout` numbers. In round r, blocks that differ only in digit r
exchange their current subtree roots. Groups under the same ancestor each compute its hash, and
each member appends the other members' roots to its proof as the next step:

    round 0: {0, 1} {2, 3} {4, 5} {6, 7}        round 1: {0, 2} {1, 3} {4, 6} {5, 7}

After the last round every block has the root and its full proof path, so no top-down pass is
needed. A group never has more than `fanout` members, regardless of tree size.

Digests are SHA-256 in lowercase hex. Each proof step holds the concatenated sibling digests
`before` and `after` a node.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termkin.operators.joins import lookup_join
from termkin.sources.scratch import materialize

_DIGEST_LENGTH = 64
_EMPTY_PROOF_EXPR = "array()::array<struct<before: string, after: string>>"


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf and its inclusion proof."""

    def hash_parent(node: Column, step: Column) -> Column:
        return F.sha2(F.concat(step["before"], node, step["after"]), 256)

    return F.aggregate(proof, leaf, hash_parent)


def concat_siblings(proof: Column) -> Column:
    """Concatenate a proof's sibling digests, level by level and left to right."""
    return F.array_join(
        F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""
    )


@dataclass(frozen=True)
class ButterflyMerkleTree:
    """Builds Merkle trees with `fanout` children per node, in blocks of `block_height` levels.

    The last sibling group of a level may be smaller, and is hashed even if it has only one node.
    The root of a single-leaf tree is the leaf itself. `block_height` does not affect the digests.
    """

    fanout: int = 16
    block_height: int = 2

    def __post_init__(self):
        if self.fanout < 2 or self.block_height < 1:
            raise ValueError("fanout must be at least 2, and block_height at least 1")

    def grow(self, leaves: DataFrame) -> DataFrame:
        """Build blocks (tree, block, runs, path, root) from rows (tree, n_leaves, position, leaf).

        `runs` holds the concatenated sibling digests hashed at each level within the block, and
        `path` holds the proof steps above the block.
        """
        blocks = materialize(self._subtrees(leaves))
        active_blocks = blocks.selectExpr(
            "tree", "n_blocks", "block", "node", f"{_EMPTY_PROOF_EXPR} AS path"
        )
        max_blocks = blocks.agg(F.max("n_blocks")).first()[0] or 1
        finished, width = [], 1
        while width < max_blocks:
            finished.append(active_blocks.filter(f"n_blocks <= {width}"))
            active_blocks = materialize(
                self._swap(active_blocks.filter(f"n_blocks > {width}"), width)
            )
            width *= self.fanout
        paths = reduce(DataFrame.unionByName, finished, active_blocks)
        return blocks.select("tree", "block", "runs").join(
            paths.selectExpr("tree", "block", "path", "node AS root"), ["tree", "block"]
        )

    def with_proofs(self, rows: DataFrame, blocks: DataFrame) -> DataFrame:
        """Add `proof` and the remaining block columns to rows keyed by (tree, position).

        A proof is much larger than its leaf, so it is assembled only after the last shuffle.
        """
        block_size = self.fanout**self.block_height
        widths = F.array(
            *(F.lit(self.fanout**level) for level in range(self.block_height))
        )

        def build_in_block_step(runs: Column, level: Column) -> Column:
            node_idx = F.floor(F.col("position") % block_size / F.get(widths, level))
            return _proof_step(
                F.get(runs, F.floor(node_idx / self.fanout).cast("int")),
                node_idx % self.fanout,
            )

        keyed_rows = rows.withColumn("block", F.expr(f"position DIV {block_size}"))
        return (
            lookup_join(keyed_rows, blocks, ["tree", "block"], "left")
            .withColumn(
                "proof", F.concat(F.transform("runs", build_in_block_step), "path")
            )
            .drop("block", "runs", "path")
        )

    def _subtrees(self, leaves: DataFrame) -> DataFrame:
        """Hash each block's subtree, returning its `runs` and its root as `node`."""
        fanout = self.fanout
        block_size = self.fanout**self.block_height
        blocks = (
            leaves.groupBy(
                "tree", "n_leaves", F.expr(f"position DIV {block_size} AS block")
            )
            .agg(
                F.expr("sort_array(collect_list(struct(position, leaf))).leaf AS nodes")
            )
            .withColumn("runs", F.expr("array()::array<array<string>>"))
        )
        level_expr = f"""transform(sequence(1, size(nodes), {fanout}),
                              start -> array_join(slice(nodes, start, {fanout}), ''))"""
        for height in range(self.block_height):
            is_below_root = f"n_leaves > {fanout**height}"
            blocks = blocks.withColumn("level", F.expr(level_expr)).selectExpr(
                *("tree", "n_leaves", "block"),
                f"if({is_below_root}, transform(level, run -> sha2(run, 256)), nodes) AS nodes",
                f"if({is_below_root}, array_append(runs, level), runs) AS runs",
            )
        n_blocks_expr = f"(n_leaves + {block_size - 1}) DIV {block_size} AS n_blocks"
        return blocks.selectExpr(
            "tree", n_blocks_expr, "block", "runs", "nodes[0] AS node"
        )

    def _swap(self, active_blocks: DataFrame, width: int) -> DataFrame:
        """Run one exchange round, where each block holds the root of a subtree of `width` blocks.

        The last subtree may be incomplete, leaving other blocks without partners in later rounds.
        Each group therefore also emits placeholder rows, with a null path, for its missing members.
        """
        first_block_expr = (
            f"block - block DIV {width} % {self.fanout} * {width} AS first"
        )
        return (
            active_blocks.groupBy("tree", "n_blocks", F.expr(first_block_expr))
            .agg(
                F.expr("sort_array(collect_list(struct(block, node, path))) AS members")
            )
            .withColumn("run", F.array_join("members.node", ""))
            .withColumn("node", F.sha2("run", 256))
            .withColumn(
                "digit", F.explode(F.sequence(F.lit(0), F.lit(self.fanout - 1)))
            )
            .withColumn("block", F.expr(f"first + digit * {width}L"))
            .filter(f"block < n_blocks OR n_blocks > {width * self.fanout}")
            .withColumn("step", _proof_step(F.col("run"), F.col("digit")))
            .selectExpr(
                *("tree", "n_blocks", "block", "node"),
                "if(block < n_blocks, array_append(members[digit].path, step), NULL) AS path",
            )
        )


def _proof_step(digests: Column, index: Column) -> Column:
    """Split concatenated digests into the siblings before and after the one at `index`."""
    start = (index * _DIGEST_LENGTH).cast("int")
    after = F.substr(digests, start + _DIGEST_LENGTH + 1)
    return F.struct(
        F.substring(digests, 1, start).alias("before"), after.alias("after")
    )
