"""DuckDB SQL reference queries for the exact (non-approximate) jobs in `book_lists`."""

from termkin.plans import sql_parts as sql

_SEARCH_SCORES = sql.cosines("true", "asked_unit")
_REQUESTED_SCORES = sql.cosines(
    "q.doc_id != d.doc_id AND q.doc_id IN (SELECT isbn FROM book_requests)"
)
_SELECT_SEARCH_RESULTS = (
    "SELECT query_id AS request_id, rank, doc_id, similarity FROM lists"
)

BOOK_NEIGHBORS_RANKED = sql.build_query(
    sql.WEIGHTED_BOOKS, sql.EXAMPLE_SCORES, sql.ranking_cte(k=None), sql.SELECT_LISTS
)

EVERY_BOOK_TOP10 = sql.build_query(
    sql.WEIGHTED_BOOKS, sql.cosines(), sql.ranking_cte(), sql.SELECT_LISTS
)

REQUESTED_BOOKS_TOP10 = sql.build_query(
    sql.WEIGHTED_BOOKS,
    _REQUESTED_SCORES,
    sql.ranking_cte(),
    """SELECT query_id, rank, doc_id, similarity,
              (SELECT count(DISTINCT request_id) FROM book_requests WHERE isbn = query_id)
              AS n_requests
       FROM lists""",
)

DIVERSE_BOOK_TOP10 = sql.build_query(
    sql.WEIGHTED_BOOKS,
    sql.cosines(),
    """
    editions AS MATERIALIZED (
        SELECT query_id AS picked, doc_id FROM scores WHERE round(similarity, 6) >= 0.8
        UNION ALL SELECT doc_id, doc_id FROM corpus)""",
    """
    open1 AS MATERIALIZED (
        FROM scores
        WHERE round(similarity, 6) < 0.8 AND query_id IN (SELECT isbn FROM book_requests))""",
    *(f"""{sql.ranking_cte(f"open{n}", k=1, name=f"pick{n}")},
    open{n + 1} AS MATERIALIZED (
        FROM open{n} ANTI JOIN (
            SELECT query_id, e.doc_id FROM pick{n} p JOIN editions e ON picked = p.doc_id)
        USING (query_id, doc_id))""" for n in range(1, 11)),
    " UNION ALL ".join(
        f"SELECT query_id, {n}::BIGINT AS rank, doc_id, similarity FROM pick{n}"
        for n in range(1, 11)
    ),
)

TITLE_SEARCH = sql.build_query(
    sql.WEIGHTED_BOOKS,
    sql.SEARCHES,
    sql.tfidf_ctes("asked", fitted_on="corpus"),
    _SEARCH_SCORES,
    sql.ranking_cte(),
    _SELECT_SEARCH_RESULTS,
)

CASE_BLIND_TITLE_SEARCH = sql.build_query(
    sql.BOOKS,
    sql.tfidf_ctes(terms=sql.WORD_TOKENS),
    sql.SEARCHES,
    sql.tfidf_ctes("asked", sql.WORD_TOKENS, fitted_on="corpus"),
    _SEARCH_SCORES,
    sql.ranking_cte(),
    _SELECT_SEARCH_RESULTS,
)

NEW_BOOK_MATCHES = sql.build_query(
    sql.WEIGHTED_BOOKS,
    sql.LATEST_CHANGES,
    "added AS (FROM last_changes ANTI JOIN books USING (isbn) WHERE NOT is_deleted)",
    sql.corpus_cte("added", "isbn", "title", "asked"),
    sql.tfidf_ctes("asked", fitted_on="corpus"),
    _SEARCH_SCORES,
    sql.ranking_cte(),
    sql.SELECT_LISTS,
)

SIMILAR_AUTHORS = sql.build_query(
    sql.corpus_cte("books", "lower(author)", "title"),
    sql.tfidf_ctes(),
    sql.cosines(),
    sql.ranking_cte(),
    sql.SELECT_LISTS,
)

PUBLISHER_TOP10 = sql.build_query(
    sql.corpus_cte("books", "isbn", "title", part="publisher"),
    sql.tfidf_ctes(),
    sql.cosines(),
    sql.ranking_cte(),
    "SELECT part AS publisher, query_id, rank, doc_id, similarity FROM lists",
)
