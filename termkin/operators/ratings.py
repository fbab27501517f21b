"""Estimate a reader's score for a book from their scores for similar books."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termkin.operators.joins import fanout_join, lookup_join, bloom_filter_rows
from termkin.operators.pairs import score_pairs
from termkin.operators.postings import MAX_PREFIX
from termkin.operators.windows import top_k, with_group_totals
from termkin.sources.scratch import materialize

# The most frequent terms are each assigned one bit in a 64-bit bitmask.
_FLAGGED_TERMS = 63

_READ = ["reader_id", "doc_id"]
_TASTE = ["reader_id", "term"]


def estimate_weighted_scores(
    wanted: DataFrame,
    scores: DataFrame,
    vectors: DataFrame,
    long_doc_threshold: int = MAX_PREFIX,
) -> DataFrame:
    """Return `n_neighbors` and `estimate` for each (reader_id, doc_id) in `wanted`.

    Neighbors are the reader's rows (reader_id, doc_id, score) that share a term with the
    document; the estimate is their cosine-weighted mean score. The numerator and denominator both
    decompose by term, so they are computed from one profile per reader instead of from book pairs.
    Only books with more than `long_doc_threshold` terms are scored pairwise, to avoid replicating
    their vectors for each reader.
    """
    vectors = materialize(_flag_common_terms(vectors))
    short_vectors = vectors.filter(f"n_terms <= {long_doc_threshold}").drop("n_terms")
    asked = materialize(lookup_join(wanted, short_vectors, ["doc_id"]))
    known = materialize(lookup_join(scores, short_vectors, ["doc_id"]))
    # Only (reader_id, term) keys present on both sides can match, which rules out most of them.
    shared_keys = materialize(asked.select(*_TASTE).intersect(known.select(*_TASTE)))
    asked, known = (
        materialize(bloom_filter_rows(df, shared_keys, _TASTE)) for df in (asked, known)
    )
    asked, known = (
        materialize(lookup_join(df, shared_keys, _TASTE)) for df in (asked, known)
    )
    partial_results = [
        wanted,
        _sums_by_term(asked, known),
        _neighbors_by_term(asked, known),
        _overcount_corrections(asked, known),
    ]
    long_books = (
        vectors.filter(f"n_terms > {long_doc_threshold}").select("doc_id").distinct()
    )
    if not long_books.isEmpty():
        partial_results.append(
            _score_long_book_pairs(wanted, scores, vectors, long_books)
        )
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            partial_results,
        )
        .groupBy(*_READ)
        .agg(
            F.expr("coalesce(sum(n), 0) AS n_neighbors"),
            F.expr("sum(scored_pull) / sum(pull) AS estimate"),
        )
    )


def _flag_common_terms(vectors: DataFrame) -> DataFrame:
    """Normalize vectors and add each term's `bit` (0 if not common) and document bitmask `flags`."""
    terms = vectors.select("term", "cf").distinct()
    common_terms = top_k(terms, [], [F.desc("cf"), F.asc("term")], _FLAGGED_TERMS)
    bit_lookup = F.broadcast(
        common_terms.selectExpr("term", "shiftleft(1L, int(rank) - 1) AS bit")
    )
    flagged_vectors = with_group_totals(
        vectors.join(bit_lookup, "term", "left").fillna({"bit": 0}),
        ["doc_id"],
        flags=F.bit_or("bit"),
        square=F.expr("sum(weight * weight)"),
        n_terms=F.count("*"),
    )
    return flagged_vectors.filter("cf > 1").selectExpr(
        "doc_id", "term", "weight / sqrt(square) AS weight", "bit", "flags", "n_terms"
    )


def _sums_by_term(asked: DataFrame, known: DataFrame) -> DataFrame:
    """Return per-term contributions to sum(cosine), `pull`, and sum(cosine * score), `scored_pull`."""
    profiles = known.groupBy(*_TASTE).agg(
        F.sum("weight").alias("total"), F.expr("sum(weight * score) AS scored_total")
    )
    return lookup_join(asked, profiles, _TASTE).selectExpr(
        *_READ, "weight * total AS pull", "weight * scored_total AS scored_pull"
    )


def _neighbors_by_term(asked: DataFrame, known: DataFrame) -> DataFrame:
    """Count neighbors without generating all book pairs for readers with many books.

    A neighbor that shares flagged terms is counted once, at the most frequent one. Whether that
    is a given term depends only on the bits of more frequent terms, so books with equal bitmasks
    are counted as one group. Any other neighbor is counted once per shared term.
    """
    asked, known = (
        df.selectExpr(*_TASTE, "doc_id", "flags & (bit - 1) AS commoner")
        for df in (asked, known)
    )
    known_groups = known.groupBy(
        *_TASTE, F.col("commoner").alias("known_commoner")
    ).count()
    neighbor_counts = (
        fanout_join(asked.drop("doc_id").distinct(), known_groups, _TASTE)
        .filter("(commoner & known_commoner) = 0")
        .groupBy(*_TASTE, "commoner")
        .agg(F.sum("count").alias("n"))
    )
    return lookup_join(asked, neighbor_counts, [*_TASTE, "commoner"]).select(
        *_READ, "n"
    )


def _overcount_corrections(asked: DataFrame, known: DataFrame) -> DataFrame:
    """Return -1 for each duplicate count of a neighbor that shares several terms, none flagged.

    The join key includes two terms, so few books match by chance.
    """
    asked, known = asked.filter("bit = 0"), known.filter("bit = 0")
    asked, known = (
        df.groupBy(*_READ, "flags")
        .agg(F.sort_array(F.collect_list("term")).alias("terms"))
        .selectExpr("*", "posexplode(terms) AS (place, term)")
        .selectExpr(
            *_READ, "flags", "term", "explode(slice(terms, 1, place)) AS earlier"
        )
        for df in (asked, known)
    )
    neighbor_term_pairs = known.withColumnsRenamed(
        {"doc_id": "other", "flags": "other_flags"}
    )
    return (
        fanout_join(asked, neighbor_term_pairs, [*_TASTE, "earlier"], spread_by=_READ)
        .filter("(flags & other_flags) = 0")
        .select(*_READ, "other", "term")
        .distinct()
        .selectExpr(*_READ, "-1L AS n")
    )


def _score_long_book_pairs(
    wanted: DataFrame, scores: DataFrame, vectors: DataFrame, long_books: DataFrame
) -> DataFrame:
    """Return one row per neighbor where either book is long, scoring each distinct pair once."""
    long_flags = long_books.withColumn("is_long", F.lit(True))
    wanted = materialize(lookup_join(wanted, long_flags, ["doc_id"], "left"))
    scores = materialize(lookup_join(scores, long_flags, ["doc_id"], "left"))
    rated_books = scores.selectExpr(
        "reader_id", "doc_id AS other", "score", "is_long AS is_other_long"
    )
    long_target_pairs = lookup_join(
        rated_books, wanted.filter("is_long"), ["reader_id"]
    )
    long_rated_books = rated_books.filter("is_other_long")
    short_target_pairs = lookup_join(
        wanted.filter("is_long IS NULL"), long_rated_books, ["reader_id"]
    )
    pairs = long_target_pairs.unionByName(short_target_pairs).selectExpr(
        "reader_id",
        "doc_id AS book",
        "score",
        "if(is_long, other, doc_id) AS query_id",
        "if(is_long, doc_id, other) AS doc_id",
    )
    join_keys = ["query_id", "doc_id"]
    similarities = score_pairs(pairs.select(*join_keys).distinct(), vectors, vectors)
    return lookup_join(pairs, similarities, join_keys).selectExpr(
        "reader_id",
        "book AS doc_id",
        "1L AS n",
        "similarity AS pull",
        "similarity * score AS scored_pull",
    )
