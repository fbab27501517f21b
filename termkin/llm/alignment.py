"""Align two tokenizers on the same texts to transfer logits, labels or embeddings between them.

Token boundaries common to both tokenizers split a text into groups, the smallest spans that both
can represent. Two tokens are linked if their byte ranges overlap. Link counts over a corpus show
which ids in one vocabulary correspond to an id in the other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termkin.llm.ragged import RaggedArray, lengths_to_offsets, run_start_mask
from termkin.llm.tables import (
    most_frequent_within_budget,
    repartition_if_small,
    unique_column_name,
    with_struct_fields,
)
from termkin.llm.texts import (
    blockwise_udf,
    rebatch_by_size,
    share,
    to_struct_array,
    sanitize_text,
)
from termkin.llm.token_spans import TokenizerPair, Tokens
from termkin.operators.joins import lookup_join
from termkin.sources.scratch import materialize

TOKEN_COLUMNS = ("a_ids", "a_sizes", "b_ids", "b_sizes")

_A_ENDS, _B_ENDS, _BOTH_END = 1, 2, 3

# Alignment uses dozens of bytes per byte of text; at this block size they fit in the CPU cache.
_BLOCK_BYTES = 2**19

# Separators in serialized groups: between ids of one side, between A and B, and between groups.
_SEPARATORS = ",|;"

_PAIR_KEY_EXPR = "shiftleft(bigint(a_id), 32) + b_id AS pair"


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Add or replace the token columns for both tokenizers, plus `groups` and `n_groups`.

    The full `text` is encoded with a leading space. `a_ids` and `b_ids` hold packed values of the
    tokenizers' `id_type`. `a_sizes` and `b_sizes` hold one byte per token, its length in bytes.
    `groups` is formatted as "a1,a2|b1;a3|b2,b3".

    A text that is null, is empty or fails to round-trip through either tokenizer has no tokens or
    groups. Rows are processed independently, so duplicate rows and null ids are preserved, and
    empty input gives empty output.
    """
    shared = share(docs.sparkSession, (tokenizers, _build_id_strings(tokenizers.n_ids)))

    def align_batch(texts: pa.Array) -> pa.Array:
        tokenizer_pair, id_strings = shared.value
        a, b = tokenizer_pair.encode(texts)
        groups, n_groups = _format_groups(a, b, id_strings)
        columns = dict(
            zip(
                TOKEN_COLUMNS,
                [*_tokens_to_columns(a), *_tokens_to_columns(b)],
                strict=True,
            )
        )
        return to_struct_array(**columns, groups=groups, n_groups=n_groups)

    types = {
        **dict.fromkeys(TOKEN_COLUMNS, "binary"),
        "groups": "string",
        "n_groups": "long",
    }
    schema = ", ".join(f"{name} {data_type}" for name, data_type in types.items())
    aligned = blockwise_udf(align_batch, schema, _BLOCK_BYTES)(sanitize_text())
    return with_struct_fields(repartition_if_small(docs), aligned, list(types))


def count_links(aligned: DataFrame, id_type: np.dtype) -> DataFrame:
    """Return (a_id, b_id, count, is_best) for each linked id pair in the `align_tokens` output.

    `count` is the number of rows containing the link, including duplicate rows. `is_best` marks
    the link with the highest count for each A id, including all ties.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches, "a_ids"):
            pairs, links = _extract_links(block.columns, id_type)
            keys = np.sort(links.owners * len(pairs) + links.values)
            row_counts = np.bincount(
                keys[run_start_mask(keys)] % len(pairs), minlength=len(pairs)
            )
            yield pa.record_batch({"pair": pairs, "count": row_counts})

    counts = (
        aligned.select(*TOKEN_COLUMNS)
        .mapInArrow(count_partition, "pair long, count long")
        .groupBy("pair")
        .agg(F.sum("count").alias("count"))
        .selectExpr(
            "int(shiftright(pair, 32)) AS a_id", f"int(pair % {2**32}) AS b_id", "count"
        )
    )
    # Each A id has at most one row per B id, so B's vocabulary size bounds each window partition.
    max_count = F.max("count").over(Window.partitionBy("a_id"))
    return materialize(counts.withColumn("is_best", F.col("count") == max_count))


def score_links(
    aligned: DataFrame,
    counts: DataFrame,
    id_type: np.dtype,
    max_broadcast_links: int = 2**21,
) -> DataFrame:
    """Replace the token columns with link frequency statistics from a `count_links` table.

    `n_links` is the row's number of links, `n_best` the number marked `is_best`, and `count_sum`
    the sum of their counts; a link missing from the table counts as 0. Up to `max_broadcast_links`
    of the most frequent links are broadcast and the rest are joined, so the limit does not affect
    the result.
    """
    counts = counts.selectExpr(_PAIR_KEY_EXPR, "count", "int(is_best) AS is_best")
    top_links = (
        most_frequent_within_budget(counts, "pair", F.lit(1), max_broadcast_links)
        .toArrow()
        .sort_by("pair")
    )
    # Append a sentinel row so that searching for a key beyond the last pair stays in bounds.
    lookup = share(
        aligned.sparkSession, [np.append(column, -1) for column in top_links.columns]
    )
    is_fully_broadcast = len(top_links) == counts.count()

    def score_batch(*columns: pa.Array) -> pa.Array:
        known_pairs, count, is_best = lookup.value
        pairs, links = _extract_links(columns, id_type)
        indices = np.searchsorted(known_pairs[:-1], pairs)
        is_known = known_pairs[indices] == pairs
        unmatched = links.filter((~is_known & (not is_fully_broadcast))[links.values])
        n_best, count_sum = (
            np.diff(
                lengths_to_offsets((values[indices] * is_known)[links.values])[
                    links.offsets
                ]
            )
            for values in (is_best, count)
        )
        unmatched = unmatched.to_lists(pa.array(pairs[unmatched.values]))
        return to_struct_array(
            n_links=links.lengths, n_best=n_best, count_sum=count_sum, rest=unmatched
        )

    schema = "n_links long, n_best long, count_sum long, rest array<long>"
    totals = blockwise_udf(score_batch, schema, _BLOCK_BYTES)(*TOKEN_COLUMNS)
    if is_fully_broadcast:
        return with_struct_fields(
            aligned, totals, ["n_links", "n_best", "count_sum"]
        ).drop(*TOKEN_COLUMNS)
    totals_col = unique_column_name(aligned, "totals")
    return _add_joined_link_totals(
        aligned.withColumn(totals_col, totals).drop(*TOKEN_COLUMNS), totals_col, counts
    )


def _add_joined_link_totals(
    rows: DataFrame, totals_col: str, counts: DataFrame
) -> DataFrame:
    """Join the unmatched links in `totals_col.rest` to `counts` and add them to the totals."""
    id_col = unique_column_name(rows, "serial")
    sums_col = unique_column_name(rows, "joined")
    rows = materialize(rows.withColumn(id_col, F.monotonically_increasing_id()))
    unmatched = rows.select(id_col, F.explode(f"{totals_col}.rest").alias("pair"))
    sums = F.expr("struct(sum(is_best) AS n_best, sum(count) AS count_sum)").alias(
        sums_col
    )
    joined = rows.join(
        lookup_join(unmatched, counts, ["pair"]).groupBy(id_col).agg(sums),
        id_col,
        "left",
    )
    totals = {
        name: F.expr(f"{totals_col}.{name} + coalesce({sums_col}.{name}, 0)")
        for name in ("n_best", "count_sum")
    }
    return joined.withColumns({"n_links": F.col(totals_col)["n_links"], **totals}).drop(
        totals_col, id_col, sums_col
    )


def _tokens_to_columns(tokens: Tokens) -> tuple[pa.Array, pa.Array]:
    return (
        tokens.ids.to_binary(),
        RaggedArray(tokens.sizes, tokens.ids.offsets).to_binary(),
    )


def _token_boundaries(
    a: Tokens, b: Tokens
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-byte flags for which sides end a token there, and A's and B's token offsets."""
    a_bounds = lengths_to_offsets(a.sizes)
    b_bounds = lengths_to_offsets(b.sizes)
    end_flags = np.zeros(a_bounds[-1] + 1, np.uint8)
    end_flags[a_bounds[1:]] = _A_ENDS
    end_flags[b_bounds[1:]] += _B_ENDS
    return end_flags, a_bounds, b_bounds


def _extract_links(
    columns: Iterable[pa.Array], id_type: np.dtype
) -> tuple[np.ndarray, RaggedArray]:
    """Return the distinct linked id pairs, and each text's links as indices into those pairs.

    The span between adjacent boundaries overlaps exactly one token from each side, so every
    boundary ends one link.
    """
    a_ids, a_sizes, b_ids, b_sizes = columns
    a = Tokens(
        RaggedArray.from_binary(a_ids, id_type), RaggedArray.from_binary(a_sizes).values
    )
    b = Tokens(
        RaggedArray.from_binary(b_ids, id_type), RaggedArray.from_binary(b_sizes).values
    )
    end_flags, a_bounds, _ = _token_boundaries(a, b)
    boundaries = np.flatnonzero(end_flags > 0)
    sides = end_flags.take(boundaries)
    pairs = (
        a.ids.values.astype(np.int64).take(lengths_to_offsets(sides != _B_ENDS)[:-1])
        << 32
    )
    pairs += b.ids.values.take(lengths_to_offsets(sides != _A_ENDS)[:-1])
    encoded = pa.array(pairs).dictionary_encode()
    offsets = np.searchsorted(boundaries, a_bounds[a.ids.offsets], side="right")
    return encoded.dictionary.to_numpy(), RaggedArray(
        encoded.indices.to_numpy(), offsets
    )


def _build_id_strings(n_ids: int) -> RaggedArray:
    """Build a lookup table of each id in decimal, followed by each separator and then by none."""
    suffixes = (*_SEPARATORS, "")
    return RaggedArray.from_bytes(
        [f"{n}{suffix}".encode() for n in range(n_ids) for suffix in suffixes]
    )


def _format_groups(
    a: Tokens, b: Tokens, id_strings: RaggedArray
) -> tuple[pa.Array, np.ndarray]:
    """Return each text's groups serialized as a string, and its group count."""
    end_flags, a_bounds, b_bounds = _token_boundaries(a, b)
    a_group_ends, b_group_ends = (
        np.flatnonzero(end_flags.take(x[1:]) == _BOTH_END) for x in (a_bounds, b_bounds)
    )
    n_suffixes = len(_SEPARATORS) + 1
    a_codes, b_codes = (
        tokens.ids.values.astype(np.int32) * n_suffixes for tokens in (a, b)
    )
    a_codes[a_group_ends] += _SEPARATORS.index("|")
    b_codes[b_group_ends] += _SEPARATORS.index(";")

    # Offset each token by the other side's tokens in earlier groups and, for B, in its own group.
    n_a = np.diff(a_group_ends, prepend=-1)
    n_b = np.diff(b_group_ends, prepend=-1)
    codes = RaggedArray(
        np.empty(len(a_codes) + len(b_codes), np.int32), a.ids.offsets + b.ids.offsets
    )
    codes.values[np.arange(len(a_codes)) + np.repeat(b_group_ends + 1 - n_b, n_a)] = (
        a_codes
    )
    codes.values[np.arange(len(b_codes)) + np.repeat(a_group_ends + 1, n_b)] = b_codes
    codes.values[codes.offsets[1:][codes.lengths > 0] - 1] += 1
    n_groups = np.diff(np.searchsorted(a_group_ends, a.ids.offsets))
    return id_strings.expand(codes).to_binary().view(pa.string()), n_groups
