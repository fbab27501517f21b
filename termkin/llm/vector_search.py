"""Approximate nearest neighbor search by cosine, using multi-index hashing of learned binary codes.

The index has one row per substring of each code (see `binary_codes`). Each query is expanded into
probes for the buckets within its Hamming radius. The probes are joined to the index, so a query is
compared only with the codes in those buckets, and vectors are fetched only for codes within the
radius. A query set small enough to broadcast instead probes each partition locally and finds the
same candidates. Stored blocks of queries are probed the same way once the radius is too large for
the join to be selective.

Scores are exact; only candidate selection is approximate. Vectors that do not cluster have distant
neighbors, and the radius needed to reach them covers a large fraction of all codes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termkin.llm.binary_codes import LocalHashTables, Rotations, SubstringLayout
from termkin.llm.ragged import RaggedArray
from termkin.llm.tables import deduplicate_by_id
from termkin.llm.texts import share, to_struct_array
from termkin.operators.blocks import map_block_pairs, store_blocks
from termkin.operators.joins import fanout_join, lookup_join
from termkin.operators.sizing import fits_broadcast, spread
from termkin.operators.windows import top_k
from termkin.sources.scratch import checkpoint_iteration, materialize

# Hamming radius of each pass, as a fraction of the code length. Unrelated codes differ in half of
# their bits, so the steps shrink as the radius approaches 0.5.
_SEARCH_RADII = (0.2, 0.33, 0.39, 0.45, 1.0)

_PROBES_PER_BATCH = 2**18
_SCORES_PER_BATCH = 2**22
_VALUES_PER_BLOCK = 2**20

# A join produces a row per (query, code) match, so it only pays off below this fraction of codes.
_SELECTIVE_FRACTION = 1 / 64

_SCORE_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class HashIndex:
    """Materialized `rows` of vectors and codes, with the codes' rotations and substring layout."""

    rows: DataFrame
    rotations: Rotations
    substrings: SubstringLayout
    k: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int = 5,
        n_bits: int = 128,
        sample_size: int = 8192,
        seed: int = 0,
    ) -> HashIndex:
        """Index (vec_id, embedding) for top-k search, fitting the rotation on `sample_size` rows.

        Rows are dropped if the id is null or the vector is null, zero or contains a null or
        non-finite value. Vectors of different dimensions are searched separately. Duplicate ids
        keep the row with the greatest vector. Among identical vectors, only the k + 1 smallest ids
        are kept, since no others can appear in a result. Other columns are ignored, and an empty
        index returns no results.
        """
        if n_bits <= 0 or n_bits % 64:
            raise ValueError("n_bits must be a positive multiple of 64")
        rows = top_k(
            _prepare_vectors(vectors), ["vector"], [F.asc("vec_id")], k + 1
        ).drop("rank")
        rows = materialize(rows)
        sample = (
            rows.orderBy(F.xxhash64("vec_id", F.lit(seed))).limit(sample_size).toArrow()
        )
        rotations = Rotations(RaggedArray.from_lists(sample["vector"]), n_bits, seed)
        rows = materialize(_with_codes(rows, rotations))
        return cls(rows, rotations, SubstringLayout.for_rows(rows.count(), n_bits), k)

    def postings(self) -> DataFrame:
        """Return each code and id once per substring, keyed by bucket (width, substring, bits)."""
        buckets = (
            f"struct({table} AS substring, word{word} & {mask}L AS bits)"
            for table, (word, mask) in enumerate(self.substrings.masks)
        )
        word_cols = _words(self.rotations.n_bits)
        explode_expr = f"inline(array({', '.join(buckets)}))"
        return self.rows.selectExpr("vec_id", "width", *word_cols, explode_expr)

    def search(self, queries: DataFrame, confidence: float = 0.95) -> DataFrame:
        """Return the top-k neighbors (query_id, rank, vec_id, score) of each (vec_id, embedding).

        A query's radius grows with each pass until it covers, with about the given `confidence`,
        any vector as close as its current k-th best. A query never matches its own id, returns all
        rows if there are fewer than k, and breaks ties by the smaller id. Queries that would be
        invalid as index rows return no results.
        """
        n_bits = self.rotations.n_bits
        pending = self.coded(queries).withColumns(
            {"done": F.lit(-1), "needed": F.lit(n_bits)}
        )
        neighbors = pending.selectExpr(
            "query_id", "0L AS vec_id", "0D AS score", "0L AS rank"
        ).limit(0)
        can_broadcast = fits_broadcast(pending)
        get_postings = cache(lambda: materialize(self.postings()))
        get_blocks = cache(lambda: _store_in_blocks(self.rows, "vec_id"))
        for max_radius in (round(fraction * n_bits) for fraction in _SEARCH_RADII):
            if can_broadcast:
                score_fn = self._score_in_place
            elif self._share_met(max_radius) < _SELECTIVE_FRACTION:
                score_fn = partial(self._score_by_joins, postings=get_postings())
            else:
                score_fn = partial(self._score_in_blocks, rows=get_blocks())
            pending = pending.withColumn("radius", F.least("needed", F.lit(max_radius)))
            neighbors = checkpoint_iteration(
                neighbors, partial(self._improved, score=score_fn, queries=pending)
            )
            required_radius = _hamming_radius(F.col("score"), n_bits, confidence).alias(
                "reach"
            )
            kth_radii = neighbors.filter(F.col("rank") == self.k).select(
                "query_id", required_radius
            )
            pending = materialize(
                pending.join(kth_radii, "query_id", "left")
                .withColumns(
                    {"done": F.col("radius"), "needed": F.coalesce("reach", "needed")}
                )
                .filter("done < needed")
                .drop("reach")
            )
            if pending.isEmpty():
                break
        return neighbors.selectExpr("query_id", "int(rank) AS rank", "vec_id", "score")

    def coded(self, queries: DataFrame) -> DataFrame:
        """Add binary codes to the valid (vec_id, embedding) rows and rename the id to `query_id`."""
        encoded = _with_codes(_prepare_vectors(queries), self.rotations)
        return materialize(encoded.withColumnRenamed("vec_id", "query_id"))

    def within(self, queries: DataFrame, postings: DataFrame) -> DataFrame:
        """Return the distinct (query_id, vec_id) pairs with Hamming distance in (done, radius]."""
        substrings = self.substrings
        word_cols = _words(self.rotations.n_bits)
        query_word_exprs = (f"{word} AS own_{word}" for word in word_cols)
        queries = spread(queries).selectExpr(
            "query_id", "width", "done", "radius", *query_word_exprs
        )

        def generate_probes(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunk_size = max(1, _PROBES_PER_BATCH // substrings.n_buckets)
            for chunk in (
                b[n : n + chunk_size]
                for b in batches
                for n in range(0, len(b), chunk_size)
            ):
                codes = np.stack([chunk[f"own_{word}"] for word in word_cols], axis=1)
                query_idx, table, bits = substrings.probes(
                    codes, chunk["radius"].to_numpy()
                )
                yield chunk.take(query_idx).append_column(
                    "substring", table
                ).append_column("bits", bits)

        probes = queries.mapInArrow(
            generate_probes, f"{queries.schema.toDDL()}, substring int, bits long"
        )
        distance = " + ".join(f"bit_count({word} ^ own_{word})" for word in word_cols)
        # Several probes may match the same code. Deduplicate by keeping the first in probe order.
        n_tables = len(substrings.masks)
        probe_order = ", ".join(
            f"bit_count((word{word} ^ own_word{word}) & {mask}L) * {n_tables} + {table}"
            for table, (word, mask) in enumerate(substrings.masks)
        )
        is_new = f"{distance} <= radius AND {distance} > done AND query_id != vec_id"
        return (
            fanout_join(probes, postings, ["width", "substring", "bits"])
            .filter(f"{is_new} AND least({probe_order}) % {n_tables} = substring")
            .select("query_id", "vec_id")
        )

    def recall(
        self, queries: DataFrame, confidence: float = 0.95, sample_size: int = 4096
    ) -> float:
        """Return recall@k over up to `sample_size` queries, or 1 if there are no true neighbors.

        The ground truth comes from a brute-force scan of all rows against those queries.
        """
        sample = (
            _prepare_vectors(queries).orderBy(F.xxhash64("vec_id")).limit(sample_size)
        )
        sample = materialize(sample.withColumnRenamed("vector", "embedding"))
        retrieved = self.search(sample, confidence).select("query_id", "vec_id", "rank")
        joined = self._scan(sample.toArrow()).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return joined.selectExpr(
            "coalesce(try_divide(count(rank), count(*)), 1)"
        ).first()[0]

    def _improved(
        self, neighbors: DataFrame, score: Callable, queries: DataFrame
    ) -> DataFrame:
        """Score the candidates of one more pass and merge them into the current top k."""
        return self._ranked(neighbors.drop("rank").union(score(queries)))

    def _share_met(self, radius: int) -> float:
        """Estimate a query's probe matches per indexed code, assuming uniformly spread codes."""
        substrings = self.substrings
        probes, *_ = substrings.probes(
            np.zeros((1, substrings.n_words), int), np.array([radius])
        )
        return len(probes) * len(substrings.masks) / substrings.n_buckets

    def _score_in_place(self, queries: DataFrame) -> DataFrame:
        """Broadcast the queries and find their top matches per batch of rows, without a shuffle."""
        queries_bc = share(queries.sparkSession, queries.toArrow())
        probe = self._prober()

        def score_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from probe(queries_bc.value, batch)

        return self.rows.mapInArrow(score_partition, _SCORE_SCHEMA).filter(
            "query_id != vec_id"
        )

    def _score_in_blocks(self, queries: DataFrame, rows: DataFrame) -> DataFrame:
        """Find each query's top matches per stored block of rows, for any number of queries."""
        probe = self._prober()

        def score_block_pair(
            query_block: pa.Table, row_block: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            for batch in row_block.to_batches():
                yield from probe(query_block, batch)

        scored = map_block_pairs(
            _store_in_blocks(queries, "query_id"), rows, score_block_pair, _SCORE_SCHEMA
        )
        return scored.filter("query_id != vec_id")

    def _prober(self) -> Callable[[pa.Table, pa.RecordBatch], Iterator[pa.RecordBatch]]:
        """Return the function that tasks use to probe a batch of rows with encoded queries."""
        word_cols = _words(self.rotations.n_bits)
        k = self.k

        def find_top_matches(
            rows: pa.RecordBatch, query_table: pa.Table
        ) -> pa.RecordBatch:
            ids = rows["vec_id"].to_numpy()
            norms = rows["norm"].to_numpy()
            vectors = RaggedArray.from_lists(rows["vector"]).values.reshape(
                len(rows), -1
            )
            hash_tables = LocalHashTables(
                np.stack([rows[word] for word in word_cols], axis=1)
            )
            matches = []
            for query_vector, query in zip(
                RaggedArray.from_lists(query_table["vector"]),
                query_table.drop("vector").to_pylist(),
                strict=True,
            ):
                code = np.array([query[word] for word in word_cols])
                candidates = hash_tables.within(code, query["done"], query["radius"])
                # Unlike a matrix product, these sums give equal vectors exactly equal scores.
                cosines = (vectors[candidates] * query_vector).sum(axis=1) / (
                    norms[candidates] * query["norm"]
                )
                top_indices = np.lexsort((ids[candidates], -cosines))[: k + 1]
                matches.append(
                    np.broadcast_arrays(
                        query["query_id"],
                        ids[candidates[top_indices]],
                        cosines[top_indices],
                    )
                )
            columns = [np.concatenate(column) for column in zip(*matches, strict=True)]
            return pa.record_batch(columns, names=["query_id", "vec_id", "score"])

        def probe(
            query_table: pa.Table, rows: pa.RecordBatch
        ) -> Iterator[pa.RecordBatch]:
            for width in np.intersect1d(rows["width"], query_table["width"]):
                yield find_top_matches(
                    _filter_by_width(rows, width), _filter_by_width(query_table, width)
                )

        return probe

    def _score_by_joins(self, queries: DataFrame, postings: DataFrame) -> DataFrame:
        """Score all candidate pairs by joining against the postings, for any number of queries."""

        @F.arrow_udf("double")
        def dot_product(first: pa.Array, second: pa.Array) -> pa.Array:
            left = RaggedArray.from_lists(first)
            right = RaggedArray.from_lists(second)
            return pa.array(
                np.add.reduceat(left.values * right.values, left.offsets[:-1])
            )

        query_vectors = queries.selectExpr(
            "query_id", "vector AS own_vector", "norm AS own_norm"
        )
        pairs = materialize(self.within(queries, postings))
        pairs = lookup_join(
            pairs, self.rows.select("vec_id", "vector", "norm"), ["vec_id"]
        )
        cosine = dot_product("vector", "own_vector") / (
            F.col("norm") * F.col("own_norm")
        )
        return lookup_join(pairs, query_vectors, ["query_id"]).select(
            "query_id", "vec_id", cosine
        )

    def _scan(self, queries: pa.Table) -> DataFrame:
        queries_bc = share(self.rows.sparkSession, queries)
        k = self.k

        def score_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunk_size = _SCORES_PER_BATCH // max(len(queries_bc.value), 1)
            for chunk in (
                b[n : n + chunk_size]
                for b in batches
                for n in range(0, len(b), chunk_size)
            ):
                for width in np.unique(chunk["width"]):
                    query_ids, query_matrix = _to_unit_matrix(
                        queries_bc.value, "embedding", width
                    )
                    ids, row_matrix = _to_unit_matrix(
                        chunk.sort_by("vec_id"), "vector", width
                    )
                    cosines = (query_matrix @ row_matrix.T).round(12)
                    top_indices = np.argsort(-cosines, kind="stable")[:, : k + 1]
                    matches = (
                        ids[top_indices],
                        np.take_along_axis(cosines, top_indices, axis=1),
                    )
                    columns = [
                        query_ids.repeat(top_indices.shape[1]),
                        *map(np.ravel, matches),
                    ]
                    yield pa.record_batch(
                        columns, names=["query_id", "vec_id", "score"]
                    )

        scored = self.rows.mapInArrow(
            score_partition, "query_id long, vec_id long, score double"
        )
        return self._ranked(scored.filter("query_id != vec_id")).select(
            "query_id", "vec_id"
        )

    def _ranked(self, scored: DataFrame) -> DataFrame:
        return top_k(scored, ["query_id"], [F.desc("score"), F.asc("vec_id")], self.k)


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Return (vec_id, vector, width, norm) for the valid rows, deduplicated by id."""
    rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding::array<double> AS vector"
    )
    norm = F.expr("sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))")
    rows = rows.withColumns({"width": F.size("vector"), "norm": norm})
    return deduplicate_by_id(
        rows.filter((norm > 0) & (norm < math.inf)), "vec_id", "vector"
    )


def _store_in_blocks(rows: DataFrame, key: str) -> DataFrame:
    n_blocks = math.ceil((rows.agg(F.sum("width")).first()[0] or 1) / _VALUES_PER_BLOCK)
    bucketed = rows.withColumn("block", F.pmod(F.xxhash64(key), n_blocks))
    return store_blocks(bucketed, lambda block: block)


def _words(n_bits: int) -> list[str]:
    return [f"word{n}" for n in range(n_bits // 64)]


def _with_codes(rows: DataFrame, rotations: Rotations) -> DataFrame:
    word_cols = _words(rotations.n_bits)

    @F.arrow_udf(", ".join(f"{word} long" for word in word_cols))
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        codes = rotations.encode(RaggedArray.from_lists(vectors))
        return to_struct_array(**dict(zip(word_cols, codes.T.copy(), strict=True)))

    return rows.withColumn("code", encode_vectors("vector")).select(
        *rows.columns, "code.*"
    )


def _hamming_radius(cosine: Column, n_bits: int, confidence: float) -> Column:
    """Return an upper confidence bound on the Hamming distance for vectors with this cosine."""
    mismatch_prob = (
        F.acos(F.greatest(F.least(cosine, F.lit(1.0)), F.lit(-1.0))) / math.pi
    )
    margin = NormalDist().inv_cdf(confidence) * F.sqrt(
        n_bits * mismatch_prob * (1 - mismatch_prob)
    )
    return F.least(F.ceil(n_bits * mismatch_prob + margin), F.lit(n_bits)).cast("int")


def _filter_by_width(
    rows: pa.Table | pa.RecordBatch, width: int
) -> pa.Table | pa.RecordBatch:
    return rows.filter(pa.array(rows["width"].to_numpy() == width))


def _to_unit_matrix(
    rows: pa.Table, column: str, width: int
) -> tuple[np.ndarray, np.ndarray]:
    rows = _filter_by_width(rows, width)
    matrix = RaggedArray.from_lists(rows[column]).values.reshape(-1, width)
    return rows["vec_id"].to_numpy(), matrix / rows["norm"].to_numpy()[:, None]
