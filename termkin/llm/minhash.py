"""MinHash near-duplicate removal, with candidate pairs from an LSH forest (see `lsh_forest`).

1. Collapse documents with identical shingle sets into one representative.
2. Sort the tree paths across the cluster and pair up neighbors by longest common prefix.
3. Verify each document's closest candidates first. In oversized buckets (more than `leaf_size`
   documents), also verify it against the most central document. This connects most of each group.
4. Verify the remaining candidates only if they link different groups.
5. Not all pairs in an oversized bucket are compared. If one still spans several groups, run an
   exact search for edges between them, so that deeper splits save work without losing recall.

Signatures are only a prefilter: every edge is verified on the full sets of 64-bit shingle hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termkin.llm.lsh_forest import LABEL_DTYPE, PATH_DTYPE, LSHForest
from termkin.llm.near_duplicates import links_between_groups
from termkin.llm.parity_sketch import shingle_sets
from termkin.llm.ragged import RaggedArray
from termkin.llm.shared_keys import PACKET_SCHEMA, pack_records, filter_shared_records
from termkin.llm.tables import repartition_if_small, deduplicate_by_id
from termkin.llm.texts import blockwise_udf, to_struct_array, sanitize_text
from termkin.operators.graph import connected_components
from termkin.operators.joins import lookup_join
from termkin.operators.sizing import get_task_count
from termkin.operators.windows import top_k
from termkin.sources.scratch import materialize, materialize_result

_PATHS_PER_SHARD = 2**20

# Number of candidates per document to verify in the first pass, before any groups are known.
_FIRST_TRIES = 2


@dataclass(frozen=True)
class MinHashDedup:
    """Groups documents whose `width`-word shingle sets have Jaccard similarity >= `threshold`.

    The false negative rate is below twice `miss_chance` for a pair at the threshold, and far lower
    for more similar pairs. `leaf_size` trades off the number of candidate pairs against the number
    of documents that need the exact search.
    """

    threshold: float = 0.8
    width: int = 5
    miss_chance: float = 1e-6
    leaf_size: int = 16
    seed: int = 0

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, n_shingles, component_id, kept) for each document.

        Shingles are ASCII-lowercased, and a text shorter than `width` words is a single shingle.
        `component_id` is the smallest id in the connected component, and that document is `kept`.

        Null or blank texts never match, and long texts are not truncated. Rows with a null id are
        dropped, and duplicate ids keep the row with the greatest text. Other columns are ignored.
        Empty input returns an empty DataFrame.
        """
        return materialize_result(docs.sparkSession, lambda: self._find_groups(docs))

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Return the rows that `groups` marks as `kept`, unchanged."""
        docs = deduplicate_by_id(docs)
        kept_df = self.groups(docs).filter("kept")
        return docs.join(kept_df, docs["doc_id"] == kept_df["doc_id"], "semi")

    @property
    def forest(self) -> LSHForest:
        """The LSH forest for this configuration."""
        return LSHForest(self.threshold, self.miss_chance, self.leaf_size, self.seed)

    def _find_groups(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        texts = repartition_if_small(deduplicate_by_id(texts))
        signatures = self._signed(texts)
        digest_groups = materialize(
            signatures.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("node"), F.count("*").alias("n_copies"))
        )
        representatives = signatures.join(
            digest_groups.selectExpr("node AS doc_id"), "doc_id", "semi"
        )
        roots = self._roots(representatives.select("doc_id", "signature"), texts)
        components = materialize(
            digest_groups.join(roots, "node", "left")
            .filter("n_copies > 1 OR root IS NOT NULL")
            .selectExpr("digest", "coalesce(root, node) AS root")
        )
        return (
            lookup_join(signatures.drop("signature"), components, ["digest"], "left")
            .selectExpr(
                "doc_id", "n_shingles", "coalesce(root, doc_id) AS component_id"
            )
            .withColumn("kept", F.col("doc_id") == F.col("component_id"))
        )

    def _signed(self, texts: DataFrame) -> DataFrame:
        """Return (doc_id, n_shingles, digest, signature); `digest` hashes the full shingle set."""
        forest, width = self.forest, self.width

        def compute_signatures(column: pa.Array) -> pa.Array:
            sets = shingle_sets(column, width)
            labels = forest.signatures(sets).ravel()
            return to_struct_array(
                n_shingles=sets.lengths,
                digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                signature=RaggedArray(
                    labels, forest.n_labels * np.arange(len(sets) + 1)
                ).to_binary(),
            )

        signature_struct = blockwise_udf(
            compute_signatures, "n_shingles long, digest binary, signature binary"
        )("text")
        return materialize(
            texts.select("doc_id", signature_struct.alias("own")).select(
                "doc_id", "own.*"
            )
        )

    def _roots(self, signatures: DataFrame, texts: DataFrame) -> DataFrame:
        """Return (node, root) for every document that is connected to a smaller id."""
        paths = _find_colliding_paths(signatures, self.forest)
        candidates = _candidates(paths, self.forest)
        colliding_ids = materialize(paths.select("doc_id").distinct())

        def verify_pairs(pairs: DataFrame) -> DataFrame:
            return self._similar(self._plausible(pairs, signatures), texts)

        endpoints = candidates.withColumn("end", F.explode(F.array("id1", "id2")))
        by_closeness = [F.desc("closeness"), F.xxhash64("id1", "id2")]
        closest_pairs = top_k(endpoints, ["end"], by_closeness, _FIRST_TRIES).select(
            "id1", "id2"
        )
        first_pass_pairs = materialize(
            closest_pairs.union(_pair_with_centers(paths)).distinct()
        )
        roots = materialize_result(
            texts.sparkSession,
            lambda: connected_components(verify_pairs(first_pass_pairs)),
        )

        groups = materialize(
            colliding_ids.join(
                roots.toDF("doc_id", "root"), "doc_id", "left"
            ).selectExpr("doc_id", "coalesce(root, doc_id) AS root")
        )
        unresolved_ids = _docs_in_unresolved_buckets(paths, groups)
        unresolved_flags = unresolved_ids.withColumn("in_crowd", F.lit(True))
        doc_states = materialize(groups.join(unresolved_flags, "doc_id", "left"))
        remaining_pairs = materialize(
            candidates.join(doc_states.toDF("id1", "root1", "in_crowd1"), "id1")
            .join(doc_states.toDF("id2", "root2", "in_crowd2"), "id2")
            .filter("root1 != root2 AND (in_crowd1 IS NULL OR in_crowd2 IS NULL)")
            .select("id1", "id2")
            .join(first_pass_pairs, ["id1", "id2"], "anti")
        )
        edges = verify_pairs(remaining_pairs).union(roots.select("root", "node"))
        if not unresolved_ids.isEmpty():
            unresolved_texts = materialize(texts.join(unresolved_ids, "doc_id", "semi"))
            edges = edges.union(
                links_between_groups(
                    unresolved_texts, roots, self.threshold, self.width
                )
            )
        return connected_components(edges)

    def _plausible(self, pairs: DataFrame, signatures: DataFrame) -> DataFrame:
        """Prefilter pairs by signature agreement before the more expensive text comparison."""
        forest = self.forest

        def compare_signatures(*columns: pa.Array) -> pa.Array:
            labels = (
                RaggedArray.from_binary(column, LABEL_DTYPE).values
                for column in columns
            )
            return pa.array(forest.may_be_similar(*labels))

        passes_prefilter = blockwise_udf(compare_signatures, "boolean")(
            "signature1", "signature2"
        )
        filtered_pairs = _join_pair_documents(
            pairs, _filter_paired_docs(signatures, pairs)
        ).filter(passes_prefilter)
        return materialize(filtered_pairs.select("id1", "id2"))

    def _similar(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the pairs whose exact Jaccard similarity meets the threshold."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        width = self.width

        def meets_threshold(left: np.ndarray, right: np.ndarray) -> bool:
            nearest = left.take(left.searchsorted(right), mode="clip")
            n_shared = np.count_nonzero(nearest == right)
            return denominator * n_shared >= numerator * (
                len(left) + len(right) - n_shared
            )

        def compare_texts(*columns: pa.Array) -> pa.Array:
            sets = (shingle_sets(column, width) for column in columns)
            return pa.array(np.fromiter(map(meets_threshold, *sets), bool))

        text_pairs = _join_pair_documents(pairs, _filter_paired_docs(texts, pairs))
        return text_pairs.filter(
            blockwise_udf(compare_texts, "boolean")("text1", "text2")
        ).select("id1", "id2")


def _find_colliding_paths(signatures: DataFrame, forest: LSHForest) -> DataFrame:
    """Return (region, tail, doc_id, crowd) for buckets with multiple documents, across all trees.

    `region` is the bucket key. `crowd` is the bucket size if it exceeds `leaf_size`, else null.
    """
    n_paths = signatures.count() * forest.n_trees
    n_shards = max(get_task_count(signatures), -(-n_paths // _PATHS_PER_SHARD))

    def pack_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = RaggedArray.from_binary(batch["signature"], LABEL_DTYPE).values
            yield pack_records(
                forest.paths(batch["doc_id"].to_numpy(), labels), n_shards
            )

    paths = materialize(
        filter_shared_records(
            signatures.mapInArrow(pack_paths, PACKET_SCHEMA), PATH_DTYPE, n_shards
        )
    )
    bucket_sizes = paths.groupBy("region").agg(F.count("*").alias("crowd"))
    oversized_buckets = materialize(
        bucket_sizes.filter(F.col("crowd") > forest.leaf_size)
    )
    return materialize(
        lookup_join(paths, oversized_buckets, ["region"], "left", fact_rows="crowd")
    )


def _candidates(paths: DataFrame, forest: LSHForest) -> DataFrame:
    """Return (id1, id2, closeness) for pairs that are neighbors in at least one tree.

    `closeness` is the common prefix length summed over those trees. Only oversized buckets can be
    split across range partitions, so even a bucket holding a third of all documents is spread
    over multiple tasks.
    """

    def generate_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = np.empty((3, 0), np.int64)
        for batch in batches:
            buckets, tails, doc_ids = records = np.hstack(
                [carryover, np.stack(batch.columns)]
            )
            left_idx, right_idx, prefix_lengths = forest.neighbors(buckets, tails).T
            is_new = right_idx >= carryover.shape[1]
            pair_ids = np.sort(
                [doc_ids[left_idx[is_new]], doc_ids[right_idx[is_new]]], axis=0
            )
            yield pa.record_batch(
                [*pair_ids, prefix_lengths[is_new]], names=["id1", "id2", "prefix"]
            )
            carryover = records[:, -forest.leaf_size :]

    skew_split_keys = [
        F.when(F.isnotnull("crowd"), F.col(name)) for name in ("tail", "doc_id")
    ]
    return materialize(
        paths.repartitionByRange(get_task_count(paths), "region", *skew_split_keys)
        .sortWithinPartitions(*PATH_DTYPE.names)
        .select(*PATH_DTYPE.names)
        .mapInArrow(generate_pairs, "id1 long, id2 long, prefix long")
        .groupBy("id1", "id2")
        .agg(F.sum("prefix").alias("closeness"))
    )


def _pair_with_centers(paths: DataFrame) -> DataFrame:
    """Pair each document in oversized buckets with the most frequent center of those buckets.

    Independently edited copies may all be similar to the original but not to their neighbors. The
    original has no unique shingles, so it falls in the largest bucket of every tree.
    """
    oversized_paths = paths.filter("crowd IS NOT NULL")
    centrality = F.struct(F.sum("crowd").alias("company"), F.col("doc_id").alias("id"))
    centers = materialize(
        oversized_paths.join(
            oversized_paths.groupBy("doc_id").agg(centrality.alias("center")), "doc_id"
        )
        .groupBy("region", "crowd")
        .agg(F.max("center").alias("center"))
    )
    return (
        lookup_join(
            oversized_paths.drop("crowd"), centers, ["region"], fact_rows="crowd"
        )
        .groupBy("doc_id")
        .agg(F.mode("center.id", deterministic=True).alias("center"))
        .filter("doc_id != center")
        .selectExpr("least(doc_id, center) AS id1", "greatest(doc_id, center) AS id2")
    )


def _docs_in_unresolved_buckets(paths: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the ids of documents in oversized buckets that span multiple groups."""
    oversized_paths = paths.filter("crowd IS NOT NULL")
    unresolved_buckets = materialize(
        oversized_paths.join(groups, "doc_id")
        .groupBy("region", "crowd")
        .agg(F.expr("min(root) < max(root) AS is_open"))
        .filter("is_open")
    )
    members = lookup_join(
        oversized_paths.drop("crowd"), unresolved_buckets, ["region"], fact_rows="crowd"
    )
    return materialize(members.select("doc_id").distinct())


def _join_pair_documents(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Join both documents' columns to each pair, suffixed with 1 and 2.

    The join keys can be skewed, because a bucket center may appear in many pairs.
    """
    for side in (1, 2):
        column_names = (
            f"id{side}" if name == "doc_id" else f"{name}{side}"
            for name in docs.columns
        )
        pairs = lookup_join(
            pairs, docs.toDF(*column_names), [f"id{side}"], fact_rows=f"n_pairs{side}"
        )
    return pairs


def _filter_paired_docs(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the documents that appear in at least one pair, with an `n_pairs` count."""
    endpoints = pairs.selectExpr("explode(array(id1, id2)) AS doc_id")
    pair_counts = materialize(
        endpoints.groupBy("doc_id").agg(F.count("*").alias("n_pairs"))
    )
    return materialize(docs.join(pair_counts, "doc_id"))
