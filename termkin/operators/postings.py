"""Inverted index of unit vectors, with one row per document term and bounds for search pruning.

Terms are ordered the same way in every document, by descending collection frequency. A row's
prefix consists of its term and all preceding terms in the document. Each row has:

    weight          the absolute value of the term's weight in the unit vector
    position        the term's 1-based position in the document's order, out of `n_terms`
    reach, rest     the L2 norm of the prefix, including and excluding the term itself
    overlap         1 for exact search; lower if reach is underestimated for approximate search
    signature       a hash of the prefix's terms and weights
    terms, weights  the prefix, with terms as 64-bit hashes; null if the document `is_long`

A term has the same idf, and therefore the same sign, in every document. Products of weights are
never negative, so the signs can be dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termkin.functions.text import Tokenizer, on_spaces
from termkin.operators.joins import lookup_join, bloom_filter_rows
from termkin.operators.sizing import (
    ensure_parquet_scan,
    fits_broadcast,
    get_setting,
    spread,
)
from termkin.operators.tfidf import vectorize
from termkin.operators.windows import (
    RunningAggregate,
    running_aggregates_by_window,
    running_aggregates_by_range,
    split_hot_groups,
    window_clause,
)
from termkin.sources.scratch import materialize

# Prefix storage is quadratic in document length, so prefixes are omitted for longer documents.
MAX_PREFIX = 1024

# Up to this many terms, a document's prefixes are cheap enough to shuffle.
_NARROW_VECTOR_TERMS = 32

_TERM_ORDER = ["-cf", "term"]
_ENTRY_HASH = "xxhash64(term, weight)"
_RUNNING_AGGREGATES = {
    "n_before": RunningAggregate("sum", "1"),
    "square_before": RunningAggregate("sum", "weight * weight"),
    "peak_before": RunningAggregate("max", "weight * weight"),
    "hash_before": RunningAggregate("bit_xor", _ENTRY_HASH),
    "n_terms": RunningAggregate("sum", "1", "all"),
}


def to_postings(
    vectors: DataFrame,
    by: Sequence[str] = (),
    overlap: float = 1.0,
    max_prefix: int = MAX_PREFIX,
    normalize: bool = True,
) -> DataFrame:
    """Build postings from vectors, flagging documents over `max_prefix` terms as `is_long`.

    If `normalize` is false, vectors are not rescaled and searches rank by dot product. The
    document vectors being searched must then have a norm of at most 1; queries need not.

    An `overlap` below 1 enables approximate search: `reach` then includes the largest squared
    weight but only that fraction of the others. Searches read fewer rows, but may miss borderline
    pairs that only qualify through the combined contribution of several terms.
    """
    if not 0 < overlap <= 1:
        raise ValueError("overlap must be above 0 and at most 1")
    keys = [*by, "doc_id"]
    squared_norm = (
        RunningAggregate("sum", "weight * weight", "all")
        if normalize
        else RunningAggregate("max", "1D", "all")
    )
    aggregates = {**_RUNNING_AGGREGATES, "square": squared_norm}
    regular_vectors, hot_vectors = split_hot_groups(vectors, keys)
    is_short = f"n_terms <= {max_prefix}" if max_prefix else "false"

    def build_prefix_expr(value_expr: str) -> str:
        all_values = f"collect_list(if({is_short}, {value_expr}, NULL)) {window_clause(keys, _TERM_ORDER, 'all')}"
        return f"if({is_short}, slice({all_values}, 1, n_before + 1), NULL)"

    unit_weight = "abs(weight) / sqrt(square)"
    postings = running_aggregates_by_window(
        spread(regular_vectors, *keys), keys, _TERM_ORDER, aggregates
    ).selectExpr(
        "*",
        f"{is_short} AS is_short",
        f"{build_prefix_expr(_term_hash(by))} AS terms",
        f"{build_prefix_expr(unit_weight)} AS weights",
    )
    if hot_vectors is not None:
        hot_postings = running_aggregates_by_range(
            hot_vectors, keys, _TERM_ORDER, aggregates
        )
        postings = postings.unionByName(hot_postings, allowMissingColumns=True)
    squared_prefix_norm = (
        f"{overlap}D * (square_before + weight * weight)"
        f" + {1 - overlap}D * greatest(peak_before, weight * weight)"
    )
    return postings.selectExpr(
        *keys,
        "term",
        "cf",
        f"{unit_weight} AS weight",
        "n_before + 1 AS position",
        "n_terms",
        f"sqrt(({squared_prefix_norm}) / square) AS reach",
        "sqrt(square_before / square) AS rest",
        f"{overlap}D AS overlap",
        f"xxhash64(hash_before ^ {_ENTRY_HASH}, square) AS signature",
        "is_short IS NOT TRUE AS is_long",
        "terms",
        "weights",
    )


def without_prefixes(postings: DataFrame) -> DataFrame:
    """Drop the prefix arrays so that size is linear in document length; see `with_prefixes`."""
    return postings.drop("terms", "weights")


def with_prefixes(
    postings: DataFrame, id_col: str, by: Sequence[str], condition: str
) -> DataFrame:
    """Filter postings by a SQL condition and build prefixes for the matching rows only."""
    doc_window = window_clause([*by, id_col], ["position"], "all")
    short_postings = postings.filter("NOT is_long").selectExpr(
        "*",
        f"collect_list({_term_hash(by)}) {doc_window} AS terms",
        f"collect_list(weight) {doc_window} AS weights",
    )
    prefixes = {
        name: F.expr(f"slice({name}, 1, position)") for name in ("terms", "weights")
    }
    long_postings = postings.filter("is_long").filter(condition)
    return (
        short_postings.filter(condition)
        .withColumns(prefixes)
        .unionByName(long_postings, allowMissingColumns=True)
    )


def get_min_broadcast_width(postings: DataFrame) -> int | None:
    """Return the minimum term count of the wide vectors that fit the broadcast budget.

    Vectors are added widest first, excluding long documents. Returns None if none fit.
    """
    wide_docs = postings.filter(
        f"position = 1 AND n_terms > {_NARROW_VECTOR_TERMS} AND NOT is_long"
    )
    min_width = None
    budget = get_setting(postings, "broadcastWeights")
    for n_terms, n_docs in sorted(
        wide_docs.groupBy("n_terms").count().collect(), reverse=True
    ):
        budget -= n_terms * n_docs
        if budget < 0:
            break
        min_width = n_terms
    return min_width


def index_corpus(
    corpus: DataFrame,
    tokenizer: Tokenizer = on_spaces,
    by: Sequence[str] = (),
    overlap: float = 1.0,
    max_prefix: int = MAX_PREFIX,
) -> DataFrame:
    """Fit TF-IDF weights on a corpus and materialize its postings."""
    vectors = vectorize(corpus, tokenizer, by)
    return materialize(to_postings(vectors, by, overlap, max_prefix))


def filter_by_doc_ids(postings: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the postings of the documents in `ids`, which must be unique on doc_id."""
    return lookup_join(postings, ids.select("doc_id"), ["doc_id"])


def pick(postings: DataFrame, ids: DataFrame) -> DataFrame:
    """Like `filter_by_doc_ids` for a small subset of documents, but avoids shuffling the rest."""
    ids = ensure_parquet_scan(ids.select("doc_id"))
    id_types_match = ids.dtypes == postings.select("doc_id").dtypes
    if id_types_match and not fits_broadcast(ids):
        postings = bloom_filter_rows(postings, ids, ["doc_id"])
    return filter_by_doc_ids(postings, ids)


def _term_hash(by: Sequence[str]) -> str:
    return f"xxhash64({', '.join([*by, 'term'])})"
