"""Approximate nearest neighbor search over dense vectors using an inverted file (IVF) index.

The index has O(sqrt(N)) k-means cells, and each vector is assigned to its nearest centroid. The
number of cells a query must probe to reach a target recall depends on the data, so it is
calibrated by computing exact neighbors for a sample of vectors and checking which cells they are in.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termkin.functions.scores import TIE_TOLERANCE
from termkin.operators.blocks import map_block_pairs, store_blocks
from termkin.operators.joins import lookup_join
from termkin.operators.nearest import rank_top_k
from termkin.operators.sizing import spread
from termkin.operators.windows import top_k, with_rank
from termkin.sources.scratch import materialize, release

# Pickle the search functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELLS_PER_ROOT = 4
_MIN_SAMPLES_PER_CELL = 8
_K_MEANS_STEPS = 8
_CALIBRATION_QUERIES = 512
_MATMUL_BATCH_SIZE = 512
_INITIAL_PROBES = 2
_PROBES_PER_BLOCK = 2**21


@dataclass(frozen=True)
class IVFIndex:
    """IVF index holding (doc_id, values, cell) rows, centroids and the probe count per query."""

    members: DataFrame
    centers: np.ndarray
    k: int
    n_probes: int

    @classmethod
    def build(
        cls,
        dense: DataFrame,
        k: int = 10,
        recall: float = 0.93,
        sample_size: int = 2**17,
    ) -> IVFIndex:
        """Index unit-length (doc_id, values) rows, fitting the centroids on `sample_size` of them.

        Among duplicate vectors only the k + 1 smallest ids can be returned, so the rest are dropped.
        """
        vector_hash = F.expr("xxhash64(transform(values, x -> floor(x * 1e9 + 0.5D)))")
        deduped = top_k(
            dense.withColumn("same", vector_hash), ["same"], [F.asc("doc_id")], k + 1
        )
        deduped = materialize(deduped.select("doc_id", "values"))
        sample = (
            deduped.orderBy(F.xxhash64("doc_id"))
            .limit(sample_size)
            .toArrow()
            .to_pandas()
        )
        if sample.empty:
            return cls(deduped.withColumn("cell", F.lit(0)), np.empty((0, 0)), k, 0)
        target_cells = _CELLS_PER_ROOT * math.isqrt(deduped.count())
        n_cells = min(target_cells, math.ceil(len(sample) / _MIN_SAMPLES_PER_CELL))
        centers = _fit_k_means(np.stack(sample["values"]), n_cells)
        members = materialize(
            deduped.withColumn("cell", _nearest_centroids(centers, 1)[0])
        )
        queries = sample[:_CALIBRATION_QUERIES].rename(columns={"doc_id": "query_id"})
        return cls(
            members,
            centers,
            k,
            _calibrate_num_probes(recall, queries, members, centers, k),
        )

    def visits(self, dense: DataFrame) -> DataFrame:
        """Return (query_id, values, cell) for every cell probed by each (doc_id, values) row."""
        cells = (
            _nearest_centroids(self.centers, self.n_probes)
            if self.n_probes
            else F.array(F.lit(0))
        )
        queries = materialize(spread(dense).withColumn("cells", cells))
        return queries.selectExpr(
            "doc_id AS query_id", "values", "explode(cells) AS cell"
        )

    def search(self, dense: DataFrame, tile_side: int = 2**14) -> DataFrame:
        """Return each (doc_id, values) row's top k neighbors in its probed cells, scored exactly.

        Indexed vectors and queries are stored in blocks of up to about `tile_side` rows, which
        avoids replicating them per probed cell. A query's nearest cells are searched first to
        establish a minimum score, which prunes most candidates in the remaining cells.
        """
        k, schema = self.k, _match_schema(dense)
        if not self.n_probes:
            return rank_top_k(dense.sparkSession.createDataFrame([], schema), k)
        block_ids = with_rank(
            self.members.select("doc_id", "cell"), [], ["cell", "doc_id"]
        )
        block_ids = block_ids.selectExpr(
            "doc_id", f"(rank - 1) DIV {tile_side} AS block"
        )
        assigned = lookup_join(self.members, block_ids, ["doc_id"])
        member_blocks = store_blocks(assigned, lambda block: block.sort_by("doc_id"))
        block_size = min(tile_side, math.ceil(_PROBES_PER_BLOCK / self.n_probes))
        block_id = F.pmod(
            F.xxhash64("doc_id"), math.ceil(dense.count() / block_size) or 1
        )

        def probe_cells(queries: DataFrame, turns: slice) -> DataFrame:
            assign_probes = partial(_assign_probes, centers=self.centers, turns=turns)
            query_blocks = store_blocks(
                queries.withColumn("block", block_id), assign_probes
            )
            matches = map_block_pairs(
                query_blocks, member_blocks, partial(_search_block, k=k), schema
            )
            release(query_blocks)
            return matches.where("query_id != doc_id")

        n_initial = min(_INITIAL_PROBES, self.n_probes)
        matches = probe_cells(
            dense.withColumn("floor", F.lit(0.0)), slice(0, n_initial)
        )
        if n_initial < self.n_probes:
            ranked = materialize(rank_top_k(matches, k))
            min_scores = ranked.where(f"rank = {k}").selectExpr(
                "query_id AS doc_id",
                f"greatest(similarity - {TIE_TOLERANCE}, 0) AS floor",
            )
            queries = lookup_join(dense, min_scores, ["doc_id"], "left").fillna(
                0.0, ["floor"]
            )
            matches = ranked.drop("rank").union(
                probe_cells(queries, slice(n_initial, self.n_probes))
            )
        release(member_blocks)
        return rank_top_k(matches, k)


def _assign_probes(queries: pa.Table, centers: np.ndarray, turns: slice) -> pa.Table:
    """Pack a query block into one row of arrays, with each cell's queries in CSR layout.

    `visitors` holds the query indices grouped by probed cell, and `starts` each cell's offset.
    """
    points = _to_matrix(queries)
    cells = _nearest_centers(points, centers, turns.stop)[:, turns]
    order = np.argsort(cells, axis=None, kind="stable")
    columns = {
        "ids": queries["doc_id"].combine_chunks(),
        "floors": queries["floor"].combine_chunks(),
        "points": points.ravel(),
        "visitors": (order // cells.shape[1]).astype(np.min_scalar_type(len(points))),
        "starts": np.searchsorted(cells.ravel()[order], np.arange(len(centers) + 1)),
    }
    return pa.table(
        {n: pa.ListArray.from_arrays([0, len(c)], c) for n, c in columns.items()}
    )


def _search_block(
    queries: pa.Table, members: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top k + 1 matches above its minimum score in this block's probed cells."""
    floors, points, query_idx, offsets = (
        queries[name][0].values.to_numpy()
        for name in ("floors", "points", "visitors", "starts")
    )
    points = points.reshape(len(floors), -1)
    matrix = _to_matrix(members)
    cells, matches = members["cell"].to_numpy(), []
    for cell in np.unique(cells):
        doc_idx = np.flatnonzero(cells == cell)
        probes = query_idx[offsets[cell] : offsets[cell + 1]]
        vectors = matrix[doc_idx].T
        for start in range(0, len(probes), _MATMUL_BATCH_SIZE):
            batch = probes[start : start + _MATMUL_BATCH_SIZE]
            cosines = points[batch] @ vectors
            cutoff = floors[batch, None]
            if len(doc_idx) > k and not cutoff.all():
                cutoff = np.maximum(
                    cutoff, np.partition(cosines, -k - 1)[:, [-k - 1]] - TIE_TOLERANCE
                )
            row, column = np.divmod(np.flatnonzero(cosines > cutoff), len(doc_idx))
            matches.append(
                _top_k_per_row(batch[row], doc_idx[column], cosines[row, column], k)
            )
    if matches:
        row, column, cosine = _top_k_per_row(
            *map(np.concatenate, zip(*matches, strict=True)), k
        )
        ids = queries["ids"][0].values.take(row), members[
            "doc_id"
        ].combine_chunks().take(column)
        yield pa.record_batch(
            [*ids, cosine], names=["query_id", "doc_id", "similarity"]
        )


def _top_k_per_row(
    row: np.ndarray, column: np.ndarray, cosine: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top k + 1 entries per row, breaking ties by lowest column index."""
    order = np.lexsort((column, -np.floor(cosine * 1e6 + 0.5), row))
    top_idx = order[np.arange(len(row)) - np.searchsorted(row[order], row[order]) <= k]
    return row[top_idx], column[top_idx], cosine[top_idx]


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return rows["values"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _calibrate_num_probes(
    recall: float,
    queries: pd.DataFrame,
    members: DataFrame,
    centers: np.ndarray,
    k: int,
) -> int:
    """Return the number of cells the sample queries must probe to reach the target recall."""

    def search_exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_top_k_matches(queries, docs, k) for docs in batches)

    matches = members.mapInPandas(search_exact, _match_schema(members)).where(
        "query_id != doc_id"
    )
    exact = lookup_join(members, materialize(rank_top_k(matches, k)), ["doc_id"])
    exact = exact.select("query_id", "cell").toArrow().to_pandas()
    cell_ranks = np.argsort(
        _nearest_centers(np.stack(queries["values"]), centers, len(centers))
    )
    ranks = cell_ranks[
        pd.Index(queries["query_id"]).get_indexer(exact["query_id"]), exact["cell"]
    ]
    return 1 + int(np.quantile(ranks, recall, method="higher")) if len(ranks) else 1


def _fit_k_means(points: np.ndarray, n_cells: int) -> np.ndarray:
    centers = points[-n_cells:]
    for _ in range(_K_MEANS_STEPS):
        # Start from a tiny multiple of the previous centroid so that empty cells keep theirs.
        sums = 1e-6 * centers
        np.add.at(sums, _nearest_centers(points, centers, 1)[:, 0], points)
        centers = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centers


def _nearest_centers(points: np.ndarray, centers: np.ndarray, n: int) -> np.ndarray:
    batches = np.split(
        points, range(_MATMUL_BATCH_SIZE, len(points), _MATMUL_BATCH_SIZE)
    )
    cosines = (batch @ centers.T for batch in batches)
    nearest = [
        c.argmax(1)[:, None] if n == 1 else np.argsort(-c)[:, :n].copy()
        for c in cosines
    ]
    return np.concatenate(nearest).astype(np.int32)


def _nearest_centroids(centers: np.ndarray, n: int) -> Column:
    @F.pandas_udf("array<int>")
    def assign_cells(values: pd.Series) -> pd.Series:
        return pd.Series(list(_nearest_centers(np.stack(values), centers, n)))

    return assign_cells("values")


def _match_schema(dense: DataFrame) -> str:
    id_type = dense.schema["doc_id"].dataType.simpleString()
    return f"query_id {id_type}, doc_id {id_type}, similarity double"


def _top_k_matches(queries: pd.DataFrame, docs: pd.DataFrame, k: int) -> pd.DataFrame:
    """Return each query's top k + 1 positive matches, since one may be the query itself."""
    docs, matches = docs.sort_values("doc_id"), []
    matrix = np.stack(docs["values"]).T
    points = np.stack(queries["values"])
    for start in range(0, len(points), _MATMUL_BATCH_SIZE):
        cosines = points[start : start + _MATMUL_BATCH_SIZE] @ matrix
        cutoff = 0
        if len(docs) > k:
            cutoff = (np.partition(cosines, -k - 1)[:, [-k - 1]] - TIE_TOLERANCE).clip(
                0
            )
        row, column = np.nonzero(cosines > cutoff)
        matches.append(_top_k_per_row(start + row, column, cosines[row, column], k))
    row, column, similarity = map(np.concatenate, zip(*matches, strict=True))
    ids = {
        "query_id": queries["query_id"].array[row],
        "doc_id": docs["doc_id"].array[column],
    }
    return pd.DataFrame({**ids, "similarity": similarity})
