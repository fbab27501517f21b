"""DuckDB SQL reference queries for the exact (non-approximate) jobs in `documents`."""

from termkin.plans import sql_parts as sql

DOCUMENT_IDF = sql.build_query(
    sql.WEIGHTED_DOCUMENTS, "SELECT term, cf, idf FROM corpus_idf"
)

DOCUMENT_KEYWORDS = sql.build_query(
    sql.WEIGHTED_DOCUMENTS,
    sql.ranking_cte(
        "(FROM corpus_weights WHERE weight > 0)", "doc_id", "weight", "term"
    ),
    "SELECT doc_id, rank, term, weight FROM lists",
)

CLOSE_DOCUMENT_PAIRS = sql.build_query(
    sql.WEIGHTED_DOCUMENTS,
    sql.PAIR_SCORES,
    f"{sql.SELECT_PAIRS} WHERE round(similarity, 6) >= 0.5",
)

IDF_VARIANT_COMPARISON = sql.build_query(
    sql.WEIGHTED_DOCUMENTS,
    """
    variants AS (
        SELECT unnest(['occurrences', 'documents']) AS part, doc_id, term,
               n * log10(n_docs / unnest([cf, df])) AS weight
        FROM corpus_counts JOIN corpus_idf USING (term))""",
    """
    unit AS (
        SELECT part, doc_id, term,
               weight / sqrt(sum(weight * weight) OVER (PARTITION BY part, doc_id)) AS weight
        FROM variants WHERE weight != 0)""",
    "example AS (FROM unit WHERE doc_id = (SELECT min(doc_id) FROM corpus))",
    sql.cosines(queries="example", docs="unit"),
    sql.ranking_cte(),
    """SELECT l.part AS idf_variant, l.query_id, rank, l.doc_id, l.similarity,
              coalesce(o.similarity, 0) AS other_similarity
       FROM lists l LEFT JOIN scores o ON o.doc_id = l.doc_id AND o.part != l.part""",
)
