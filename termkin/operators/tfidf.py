"""Term counts, inverse frequencies and TF-IDF weights.

Let n be a term's count in a document, cf its count in the corpus, and N the corpus row count:

    tf = n / document length        idf = log10(N / cf)        weight = tf * idf

The idf uses collection frequency rather than document frequency, and is not smoothed. It is 0 for
a term that occurs N times and negative for more frequent terms.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termkin.functions.text import Tokenizer, on_spaces
from termkin.operators.joins import join_totals, lookup_join, skewed_lookup_join
from termkin.operators.sizing import is_small, spread
from termkin.operators.windows import with_group_totals
from termkin.sources.scratch import materialize


def corpus_size(corpus: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count N as `n_docs`, including duplicate rows and rows with no terms."""
    return corpus.groupBy(*by).agg(F.count("*").alias("n_docs"))


def tokens(corpus: DataFrame, tokenizer: Tokenizer = on_spaces) -> DataFrame:
    """Explode the corpus into one row per term occurrence, replacing `text` with `term`."""
    return corpus.withColumn("term", F.explode(tokenizer(F.col("text")))).drop("text")


def term_counts(
    corpus: DataFrame, tokenizer: Tokenizer = on_spaces, by: Sequence[str] = ()
) -> DataFrame:
    """Return each term's count `n` in each document."""
    if is_small(corpus):
        # Few input files would leave cores idle. This also colocates documents for later stages.
        corpus = spread(corpus, *by, "doc_id")
    elif _has_unique_ids(corpus, by):
        return _count_terms_per_row(corpus, tokenizer, by).drop("n_tokens")
    # Joins on term would push this filter into only some plan branches, preventing shuffle reuse.
    terms = tokens(corpus, tokenizer).filter("term IS NOT NULL")
    return terms.groupBy(*by, "doc_id", "term").agg(F.count("*").alias("n"))


def term_frequencies(
    corpus: DataFrame, tokenizer: Tokenizer = on_spaces, by: Sequence[str] = ()
) -> DataFrame:
    """Return term counts with the document length `n_tokens` and relative term frequency `tf`."""
    if not is_small(corpus) and _has_unique_ids(corpus, by):
        counts = _count_terms_per_row(corpus, tokenizer, by)
    else:
        counts = term_counts(corpus, tokenizer, by)
        counts = with_group_totals(counts, [*by, "doc_id"], n_tokens=F.sum("n"))
    return counts.withColumn("tf", F.expr("n / n_tokens"))


def collection_frequencies(
    corpus: DataFrame, tokenizer: Tokenizer = on_spaces, by: Sequence[str] = ()
) -> DataFrame:
    """Return each term's count `cf` across the whole corpus."""
    return tokens(corpus, tokenizer).groupBy(*by, "term").agg(F.count("*").alias("cf"))


def inverse_document_frequency(
    n_docs_col: str = "n_docs", frequency_col: str = "cf"
) -> Column:
    """Return log10(N / frequency), or null for a term that does not occur."""
    return F.log10(F.try_divide(n_docs_col, frequency_col))


def with_idf(terms: DataFrame, corpus: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `n_docs` and `idf` to the corpus's terms, given their `cf`."""
    return join_totals(terms, corpus_size(corpus, by), by).withColumn(
        "idf", inverse_document_frequency()
    )


def build_idf_table(
    corpus: DataFrame, tokenizer: Tokenizer = on_spaces, by: Sequence[str] = ()
) -> DataFrame:
    """Return the vocabulary as (term, cf, n_docs, idf)."""
    return with_idf(collection_frequencies(corpus, tokenizer, by), corpus, by)


@dataclass(frozen=True)
class TfIdf:
    """A fitted idf table and its tokenizer, for weighting the training corpus or new text."""

    idf: DataFrame
    tokenizer: Tokenizer = on_spaces
    by: Sequence[str] = ()

    @classmethod
    def fit(
        cls, corpus: DataFrame, tokenizer: Tokenizer = on_spaces, by: Sequence[str] = ()
    ) -> TfIdf:
        """Fit the idf table on a corpus. The vocabulary is not collected to the driver."""
        return cls(materialize(build_idf_table(corpus, tokenizer, by)), tokenizer, by)

    def weights(self, corpus: DataFrame, keep_unknown: bool = True) -> DataFrame:
        """Return tf, cf, idf and weight per document term; out-of-vocabulary terms get weight 0."""
        how = "left" if keep_unknown else "inner"
        terms = self._lookup(term_frequencies(corpus, self.tokenizer, self.by), how)
        return terms.selectExpr(
            *self.by,
            "doc_id",
            "term",
            "tf",
            "coalesce(cf, 0) AS cf",
            "coalesce(idf, 0) AS idf",
            "tf * coalesce(idf, 0) AS weight",
        )

    def vectors(self, corpus: DataFrame) -> DataFrame:
        """Return non-zero weights, not divided by document length as cosine is scale-invariant."""
        terms = self._lookup(term_counts(corpus, self.tokenizer, self.by), "inner")
        return terms.filter("idf != 0").selectExpr(
            *self.by, "doc_id", "term", "cf", "n * idf AS weight"
        )

    def _lookup(self, terms: DataFrame, how: str) -> DataFrame:
        if how == "inner":
            return skewed_lookup_join(terms, self.idf, [*self.by, "term"], "cf")
        # An out-of-vocabulary term can be a hot key in new text, and only an outer join keeps it.
        return lookup_join(terms, self.idf, [*self.by, "term"], how)


def vectorize(
    corpus: DataFrame, tokenizer: Tokenizer = on_spaces, by: Sequence[str] = ()
) -> DataFrame:
    """Fit TF-IDF weights on a corpus and return that corpus's vectors."""
    return TfIdf.fit(corpus, tokenizer, by).vectors(corpus)


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """L2-normalize the vectors, so that their dot product equals their cosine similarity."""
    vectors_with_norms = with_group_totals(
        vectors, ["doc_id"], _square=F.expr("sum(weight * weight)")
    )
    return vectors_with_norms.withColumn(
        "weight", F.expr("weight / sqrt(_square)")
    ).drop("_square")


def to_map_vectors(weights: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return one (doc_id, vector) row per document, with an empty map if it has no terms.

    Each map grows with its document's vocabulary, so this format is meant for exchange with other
    systems. The operators use long format, with one row per weight.
    """
    entries = weights.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("entries")
    )
    return (
        corpus.select("doc_id")
        .distinct()
        .join(entries, "doc_id", "left")
        .selectExpr("doc_id", "map_from_entries(coalesce(entries, array())) AS vector")
    )


def _has_unique_ids(corpus: DataFrame, by: Sequence[str]) -> bool:
    return (
        corpus.groupBy(*by, "doc_id")
        .agg(F.count("*").alias("_n"))
        .filter("_n > 1")
        .isEmpty()
    )


def _count_terms_per_row(
    corpus: DataFrame, tokenizer: Tokenizer, by: Sequence[str]
) -> DataFrame:
    """Run-length encode each row's sorted terms into `term`, `n` and `n_tokens`, with no shuffle."""
    ends = """filter(transform(_terms, (t, i) -> i + 1),
                     i -> NOT get(_terms, i - 1) <=> get(_terms, i))"""
    runs = """transform(_ends, (last, i) -> named_struct(
                  'term', get(_terms, last - 1), 'n', last - coalesce(get(_ends, i - 1), 0L)))"""
    return (
        corpus.select(
            *by, "doc_id", F.sort_array(tokenizer(F.col("text"))).alias("_terms")
        )
        .selectExpr("*", f"{ends} AS _ends", "bigint(size(_terms)) AS n_tokens")
        .selectExpr(*by, "doc_id", f"inline({runs})", "n_tokens")
    )
