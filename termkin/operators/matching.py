"""Exact cosine similarity joins that use prefix filtering to prune candidate pairs.

A pair's cosine is the dot product of its two prefixes at its rarest shared term. By the
Cauchy-Schwarz inequality, this is at most the product of the prefix norms (`reach * reach`), so
postings that fail this bound need not be joined. Common words have low weights and sort first in
every document, so nearly all of their postings are pruned. See Bayardo, Ma and Srikant, "Scaling
Up All Pairs Similarity Search" (2007), and Anastasiu and Karypis, "L2AP" (2014).

Postings of short documents include their prefixes and are scored directly after the shuffle. Pairs
with a long document get a partial score from the joined terms, then look up the remaining terms.
The widest short vectors are broadcast instead, and their prefixes are restored after the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from termkin.functions.hashing import hash_bucket
from termkin.functions.scores import TIE_TOLERANCE, ranking_order, meets_threshold
from termkin.operators import cell_scoring
from termkin.operators.joins import fanout_join, lookup_join, bloom_filter_rows
from termkin.operators.postings import (
    get_min_broadcast_width,
    with_prefixes,
    without_prefixes,
)
from termkin.operators.sizing import (
    counting_stride,
    fits_broadcast,
    is_small,
    get_setting,
    spread,
)
from termkin.operators.windows import top_k
from termkin.sources.scratch import materialize

# Serialize the scoring module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(cell_scoring)

# Postings of frequent terms are bucketed into bands by prefix norm, which turns most of the range
# condition on `reach` into an equi-join key that Spark can partition by.
_BANDS = 16

# A threshold search joins more terms of long documents than strictly needed, until the rest can
# add at most this fraction of the minimum score. The partial score must cover the difference,
# which prunes pairs with only incidental overlap.
_UNJOINED_SHARE = 0.9

# Cell size is measured in vector weights; this many cost about as much to process as one row.
_WEIGHTS_PER_ROW = 4

_NO_LIMIT = 2**31
_PREFIX = ("terms", "weights")

# Bounds are shuffled as float32 and widened by this relative margin so rounding cannot tighten them.
_ROUNDING = 2**-23


def close_pairs(postings: DataFrame, threshold: float) -> DataFrame:
    """Return all (id1, id2, similarity) whose cosine, to six decimals, meets the threshold."""
    matches = close_matches(postings, postings, threshold, "query_id < doc_id")
    return matches.selectExpr("query_id AS id1", "doc_id AS id2", "similarity")


def close_matches(
    queries: DataFrame, docs: DataFrame, threshold: float, allowed: str = "true"
) -> DataFrame:
    """Return all (query_id, doc_id, similarity) between two posting sets that meet the threshold.

    Both must be weighted by the same IDF table. `allowed` is a SQL predicate on the two IDs.
    """
    min_score = threshold - TIE_TOLERANCE
    probes = queries.withColumnRenamed("doc_id", "query_id").selectExpr(
        "*", f"{min_score}D AS floor", f"{_NO_LIMIT}L AS depth"
    )
    entries = docs.filter(f"reach >= {min_score * _UNJOINED_SHARE}D")
    scores = match(
        probes, entries, queries, docs, allowed=allowed, floor_share=_UNJOINED_SHARE
    )
    max_scores = scores.groupBy("query_id", "doc_id").agg(
        F.max("similarity").alias("similarity")
    )
    return max_scores.filter(meets_threshold("similarity", threshold))


def match(
    probes: DataFrame,
    entries: DataFrame,
    queries: DataFrame,
    docs: DataFrame,
    by: Sequence[str] = (),
    also_on: Sequence[str] = (),
    allowed: str = "true",
    floor_share: float = 1.0,
    outline: Row | None = None,
    gather: bool = True,
    best: int | None = None,
) -> DataFrame:
    """Return (query_id, doc_id, similarity) candidates, including every requested pair's cosine.

    Probes are postings of `queries` with doc_id renamed to query_id; entries are postings of `docs`.
    Each probe requests the top `depth` entries for its term that score at least its `floor`. A pair
    may appear once per shared term; the maximum of those scores is its cosine, which no score
    exceeds. If `queries` is `docs`, self-matches are excluded. Postings present on both sides can
    be flagged with `is_entry` and `is_probe` so they are shuffled only once.

    A `floor_share` below 1 is valid only if `entries` has every posting with the required `reach`.
    `outline` is the precomputed result of `profile_postings` for `docs`, if available. `gather`
    repartitions short queries' scores by query; disable it if the caller shuffles them anyway.
    Set `best` if only that many top pairs per query are needed; pairs with long documents are then
    trimmed to that count and repartitioned together with the other scores.
    """
    if queries is docs:
        allowed = f"query_id != doc_id AND ({allowed})"
        probes = probes.filter("cf > 1")
        entries = entries.filter("cf > 1")
    keys = [*by, "term", *also_on]
    doc_profile = outline or profile_postings(docs, by)
    query_profile = doc_profile if queries is docs else profile_postings(queries, by)
    short_probes = probes.filter("NOT is_long")
    short_entries = entries.filter("NOT is_long")
    sum_in_join = partial(
        _sum_in_join, keys=keys, by=by, allowed=allowed, floor_share=floor_share
    )

    partial_scores = []
    if query_profile.has_long:
        partial_scores.append(sum_in_join(probes.filter("is_long"), entries))
    if query_profile.has_short and doc_profile.has_long:
        partial_scores.append(sum_in_join(short_probes, entries.filter("is_long")))
    scores = (
        [
            _add_residual_scores(
                reduce(DataFrame.unionByName, partial_scores), queries, docs, by
            )
        ]
        if partial_scores
        else []
    )
    if scores and best:
        scores = [
            top_k(scores[0], [*by, "query_id"], ranking_order(), best).drop("rank")
        ]
    if (query_profile.has_short and doc_profile.has_short) or not scores:
        largest_cell = max(query_profile.largest_cell, doc_profile.largest_cell)
        wide_vectors = {}
        if not is_small(queries) or not is_small(docs):
            wide_vectors["query_id"] = _WideVectors.of(queries, by)
            wide_vectors["doc_id"] = (
                wide_vectors["query_id"]
                if queries is docs
                else _WideVectors.of(docs, by)
            )
            short_probes = wide_vectors["query_id"].strip(short_probes)
            short_entries = wide_vectors["doc_id"].strip(short_entries)
        cell_scores = _score_in_cells(
            short_probes, short_entries, keys, by, largest_cell, wide_vectors
        )
        cell_scores = cell_scores.filter(allowed)
        # A short query has few probes, so a single task can aggregate and rank all its scores.
        scores.append(
            spread(cell_scores, *by, "query_id") if gather and not best else cell_scores
        )
    all_scores = reduce(DataFrame.unionByName, scores)
    return spread(all_scores, *by, "query_id") if best else all_scores


def profile_postings(postings: DataFrame, by: Sequence[str]) -> Row:
    """Detect long and short documents and estimate term skew, so unneeded stages can be skipped."""
    stride = counting_stride(postings)
    # Only sampled postings count towards their term; the rest fall into the null group.
    sampled_term = F.when(
        hash_bucket(stride, "doc_id", "term") == 0, F.xxhash64(*by, "term")
    )
    term_stats = postings.groupBy(sampled_term.alias("drawn")).agg(
        F.expr("sum(if(is_long, 0, position)) AS cell"),
        F.expr("any(is_long) AS has_long"),
    )
    return term_stats.selectExpr(
        "count_if(has_long) > 0 AS has_long",
        "count_if(cell > 0) > 0 AS has_short",
        f"coalesce(max(cell) FILTER (WHERE drawn IS NOT NULL), 0) * {stride} AS largest_cell",
    ).first()


@dataclass(frozen=True)
class _WideVectors:
    """Full vectors of the short documents with at least `width` terms, if any, for broadcasting."""

    width: int | None
    vectors: DataFrame | None
    by: Sequence[str]

    @classmethod
    def of(cls, postings: DataFrame, by: Sequence[str]) -> _WideVectors:
        if not (width := get_min_broadcast_width(postings)):
            return cls(None, None, by)
        wide_postings = without_prefixes(postings).filter(
            f"n_terms >= {width} AND NOT is_long"
        )
        full_vectors = with_prefixes(wide_postings, "doc_id", by, "position = n_terms")
        return cls(width, materialize(full_vectors.select(*by, "doc_id", *_PREFIX)), by)

    def strip(self, postings: DataFrame) -> DataFrame:
        """Null out the prefixes that `restore` can rebuild."""
        if not self.width:
            return postings
        is_narrow = F.col("n_terms") < self.width
        return postings.withColumns(
            {name: F.when(is_narrow, F.col(name)) for name in _PREFIX}
        )

    def restore(self, rows: DataFrame, owner: str) -> DataFrame:
        """Rebuild prefixes for wide documents, keyed by the `owner` column, preserving row order."""
        if not self.width:
            return rows
        keys = [*self.by, owner]
        vector_cols = [f"all_{name}" for name in _PREFIX]
        joined = rows.join(
            F.broadcast(self.vectors.toDF(*keys, *vector_cols)), keys, "left"
        )
        prefixes = {
            c: F.expr(f"coalesce({c}, slice(all_{c}, 1, position))") for c in _PREFIX
        }
        return joined.withColumns(prefixes).drop(*vector_cols)


def _assign_bands(
    probes: DataFrame,
    entries: DataFrame,
    banding_threshold: int,
    floor_share: float = 1.0,
    kept: str = "false",
) -> tuple[DataFrame, DataFrame]:
    """Assign each entry a `band` and replicate each probe to every band that could match it.

    `need` is the minimum prefix norm a probe requires of an entry. Probes that no entry could
    satisfy are dropped unless the SQL predicate `kept` is true.
    """
    n_bands = f"if(cf > {banding_threshold}, {_BANDS}, 1)"

    def band_expr(norm_col: str) -> str:
        return f"least(int({norm_col} * {n_bands}), {n_bands} - 1)"

    probes = (
        probes.selectExpr("*", f"greatest(floor, 0) * {floor_share}D / reach AS need")
        .filter(f"need <= 1 OR ({kept})")
        .selectExpr(
            "*", f"explode(sequence({band_expr('need')}, {n_bands} - 1)) AS band"
        )
    )
    return probes, entries.selectExpr("*", f"{band_expr('reach')} AS band")


def _score_in_cells(
    probes: DataFrame,
    entries: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    largest_cell: int,
    wide_vectors: Mapping[str, _WideVectors],
) -> DataFrame:
    """Shuffle short documents' postings into cells by term and band, and score each cell."""
    max_cell_size = _WEIGHTS_PER_ROW * get_setting(entries, "hotGroupRows")
    banding_threshold = max_cell_size // _WEIGHTS_PER_ROW
    shared_cols = (
        *by,
        f"xxhash64({', '.join(keys)}, band) AS cell",
        f"float(reach * {1 + _ROUNDING}D) AS reach",
        # Omit the last term of the prefix, which is implied by the cell.
        "slice(terms, 1, size(terms) - 1) AS terms",
        *("weights", "position"),
    )
    probe_cols = (
        "query_id",
        "overlap",
        f"float(floor - abs(floor) * {_ROUNDING}D) AS floor",
    )
    if "is_entry" in probes.columns:
        is_dual_role = f"is_entry AND cf <= {banding_threshold}"
        entries = entries.filter(f"NOT is_probe OR cf > {banding_threshold}")
        role_cols = (
            f"if({is_dual_role}, query_id, NULL) AS doc_id",
            "if(need <= 1, depth, NULL) AS depth",
        )
    else:
        is_dual_role, role_cols = "false", ("depth",)
    probes, entries = _assign_bands(
        probes, entries, banding_threshold, kept=is_dual_role
    )
    rows = probes.selectExpr(*shared_cols, *probe_cols, *role_cols).unionByName(
        entries.selectExpr(*shared_cols, "doc_id"), allowMissingColumns=True
    )
    if largest_cell > max_cell_size:
        rows = _split_oversized_cells(rows, max_cell_size).select(rows.columns)
    sorted_rows = spread(rows, "cell").sortWithinPartitions("cell", "doc_id")
    # The explode must stay between the sort and the joins, or Spark optimizes the sort away.
    role_rows = sorted_rows.selectExpr("*", "explode(array(false, true)) AS asks")
    role_rows = role_rows.filter("if(asks, depth IS NOT NULL, doc_id IS NOT NULL)")
    for id_col, vectors in wide_vectors.items():
        role_rows = vectors.restore(role_rows, id_col)
    role_rows = role_rows.selectExpr(
        *(*by, "cell", "query_id", "doc_id", "weights"),
        "concat(slice(terms, 1, position - 1), array(0L)) AS terms",
        "if(asks, depth, NULL) AS depth",
        "double(floor) AS floor",
        "if(asks, greatest(double(floor), 0) / reach, double(reach)) AS reach",
        "reach / overlap AS gain",
    )
    schema = role_rows.selectExpr(
        *by, "query_id", "doc_id", "floor AS similarity"
    ).schema
    return role_rows.mapInArrow(partial(cell_scoring.score_cells, by=list(by)), schema)


def _split_oversized_cells(rows: DataFrame, max_cell_size: int) -> DataFrame:
    """Split cells with too many weights into tiles, so each probe-entry pair lands in one tile.

    A row with a `depth` is a probe and a row with a `doc_id` is an entry; a row can be both. Cell
    sizes are estimated from a sample of documents and affect only partitioning.
    """
    stride = counting_stride(rows)
    sample_key = F.coalesce(
        F.col("query_id").cast("string"), F.col("doc_id").cast("string")
    )

    def part_count_expr(role_col: str) -> str:
        return f"greatest(ceil(sum(if({role_col} IS NULL, 0, position)) * {stride} / {max_cell_size}), 1)"

    sampled_cells = rows.filter(F.pmod(F.xxhash64(sample_key), stride) == 0).groupBy(
        "cell"
    )
    oversized_cells = sampled_cells.agg(
        F.expr(f"{part_count_expr('depth')} AS probe_parts"),
        F.expr(f"{part_count_expr('doc_id')} AS entry_parts"),
    ).filter("probe_parts > 1 OR entry_parts > 1")
    # Negative `copy` values replicate an entry to every probe bucket; the rest do the reverse.
    first_copy = "if(doc_id IS NULL, 0, -probe_parts)"
    last_copy = "if(depth IS NULL, 0, entry_parts) - 1"
    return (
        lookup_join(rows, oversized_cells, ["cell"], "left")
        .fillna(1, ["probe_parts", "entry_parts"])
        .selectExpr(
            "*",
            "pmod(xxhash64(query_id), probe_parts) AS own_row",
            "pmod(xxhash64(doc_id), entry_parts) AS own_column",
            f"explode(sequence({first_copy}, {last_copy})) AS copy",
        )
        .selectExpr(
            "*",
            "if(copy < 0, -1 - copy, own_row) AS tile_row",
            "if(copy < 0, own_column, copy) AS tile_column",
        )
        .filter("copy >= 0 OR depth IS NULL OR tile_row != own_row")
        .withColumns(
            {
                "cell": F.xxhash64("cell", "tile_row", "tile_column"),
                "depth": F.expr("if(tile_row = own_row, depth, NULL)"),
                "doc_id": F.expr("if(tile_column = own_column, doc_id, NULL)"),
            }
        )
    )


def _sum_in_join(
    probes: DataFrame,
    entries: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    allowed: str,
    floor_share: float,
) -> DataFrame:
    """Return pairs that may meet their `floor`, with a `partial` score over rarer shared terms.

    `q_left` and `d_left` are the numbers of query and document terms not yet compared.
    """
    banding_threshold = round(get_setting(entries, "hotJoinRows") ** 0.5)
    probes, entries = _assign_bands(probes, entries, banding_threshold, floor_share)
    keys = [*keys, "band"]
    posting_cols = ("weight", "position", "rest")
    probes = probes.selectExpr(
        *keys, "query_id", "floor", "need", *(f"{c} AS q_{c}" for c in posting_cols)
    )
    return (
        fanout_join(
            probes,
            entries.select(*keys, "doc_id", "reach", *posting_cols),
            keys,
            [*by, "query_id"],
        )
        .filter(f"reach >= need AND ({allowed})")
        .groupBy(*by, "query_id", "doc_id")
        .agg(
            F.expr("sum(q_weight * weight) AS partial"),
            F.expr("min(q_rest * rest) AS unseen"),
            F.expr("min(q_position) - 1 AS q_left"),
            F.expr("min(position) - 1 AS d_left"),
            F.expr("min(floor) AS floor"),
        )
        .filter(
            f"partial + least(unseen, greatest(floor, 0) * {floor_share}D) >= floor"
        )
        .drop("unseen", "floor")
    )


def _add_residual_scores(
    partial_scores: DataFrame, queries: DataFrame, docs: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Complete partial scores by adding the terms that the join skipped.

    For each pair, scan the side with fewer remaining terms and look them up in the other side, so
    the cost of matching a very long document is bounded by the length of the shorter one.
    """

    def tag_postings(postings: DataFrame, is_doc: bool) -> DataFrame:
        id_cols = (f"{is_doc} AS is_doc", "string(doc_id) AS owner")
        return postings.selectExpr(*by, *id_cols, "position", "term", "weight")

    def with_lookup_keys(rows: DataFrame, is_doc_side: str) -> DataFrame:
        id_expr = f"if({is_doc_side}, string(doc_id), string(query_id))"
        is_doc = "true" if queries is docs else is_doc_side
        return rows.withColumns({"is_doc": F.expr(is_doc), "owner": F.expr(id_expr)})

    entries = tag_postings(docs, True)
    if queries is not docs:
        entries = entries.unionByName(tag_postings(queries, False))

    def join_postings(rows: DataFrame, key: str) -> DataFrame:
        rows = materialize(rows)
        keys = [*by, "is_doc", "owner", key]
        return rows.join(
            (
                entries
                if fits_broadcast(rows)
                else bloom_filter_rows(entries, rows, keys[-3:])
            ),
            keys,
        )

    pair_keys = [*by, "query_id", "doc_id"]
    # Materialize so these tables are broadcast when few pairs remain, avoiding a postings shuffle.
    partial_scores = materialize(partial_scores)
    residual_positions = with_lookup_keys(
        partial_scores.filter("least(q_left, d_left) > 0"), "d_left <= q_left"
    ).selectExpr("*", "explode(sequence(1L, least(q_left, d_left))) AS position")
    residual_terms = join_postings(residual_positions.drop("partial"), "position")
    lookups = with_lookup_keys(residual_terms, "d_left > q_left").selectExpr(
        *pair_keys, "is_doc", "owner", "term", "weight AS walked_weight"
    )
    shared_terms = join_postings(lookups, "term")
    return (
        partial_scores.select(*pair_keys, "partial")
        .union(shared_terms.selectExpr(*pair_keys, "walked_weight * weight"))
        .groupBy(*pair_keys)
        .agg(F.sum("partial").alias("similarity"))
    )
