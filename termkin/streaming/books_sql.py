"""DuckDB SQL batch reference queries for the final output of the streaming jobs in `books`."""

from termkin.plans import sql_parts as sql

STREAM_CATALOG_UPSERT = sql.build_query(
    sql.LATEST_CHANGES,
    """SELECT isbn, change_id, is_deleted, title, author, publication_year, publisher
       FROM last_changes""",
)

STREAM_CATALOG_IDF = sql.build_query(
    sql.SPLIT_LINES,
    sql.corpus_cte("accepted_lines", "isbn", "title"),
    sql.tfidf_ctes(),
    "SELECT term, cf, idf FROM corpus_idf",
)

STREAM_REQUEST_ANSWERS = sql.build_query(
    sql.WEIGHTED_BOOKS,
    sql.cosines(
        "q.doc_id != d.doc_id AND q.doc_id IN (SELECT isbn FROM book_requests)"
    ),
    sql.ranking_cte(),
    """SELECT request_id, coalesce(rank, 0) AS rank, doc_id, similarity
       FROM (SELECT DISTINCT request_id, isbn FROM book_requests WHERE isbn IS NOT NULL)
       LEFT JOIN lists ON query_id = isbn""",
)

STREAM_KNOWN_TITLE_ALERTS = sql.build_query(
    sql.WEIGHTED_BOOKS,
    "changes AS (SELECT DISTINCT change_id, isbn, title FROM book_changes WHERE NOT is_deleted)",
    sql.corpus_cte("changes", "change_id", "title", "asked"),
    sql.tfidf_ctes("asked", fitted_on="corpus"),
    sql.cosines("true", "asked_unit"),
    """
    matches AS (
        SELECT *, count(*) OVER (PARTITION BY change_id) AS n_matches
        FROM scores JOIN changes ON change_id = query_id
        WHERE doc_id != isbn AND round(similarity, 6) >= 0.8)""",
    sql.ranking_cte("matches", k=1),
    "SELECT change_id, isbn, n_matches, doc_id, similarity FROM lists",
)
