"""DuckDB reference queries for the `jobs` module."""

from termkin.plans import sql_parts as sql

SELECT_SWEEP = (
    "SELECT part AS target_size, query_id, rank, doc_id, similarity FROM lists"
)

DOCUMENT_RECOMMENDATIONS = sql.build_query(
    sql.WEIGHTED_DOCUMENTS, sql.EXAMPLE_SCORES, sql.ranking_cte(), sql.SELECT_LISTS
)

DOCUMENT_SIMILARITIES = sql.build_query(
    sql.WEIGHTED_DOCUMENTS, sql.cosines(), sql.ranking_cte(), sql.SELECT_LISTS
)

BOOK_SIZE_SWEEP = sql.build_query(
    sql.corpus_cte("books", "isbn", "title", "population"),
    sql.samples_cte("range(3000, 10001, 700)"),
    sql.tfidf_ctes(),
    sql.EXAMPLE_SCORES,
    sql.ranking_cte(),
    SELECT_SWEEP,
)

RESTAURANT_SIZE_SWEEP = sql.build_query(
    sql.ordered_vendors_cte("population"),
    sql.samples_cte("range(10, 95, 7) || [90]"),
    sql.tfidf_ctes(terms=sql.COMMA_TOKENS),
    sql.EXAMPLE_SCORES,
    sql.ranking_cte(),
    SELECT_SWEEP,
)
