"""DuckDB reference queries for the `readers` module."""

from termkin.plans import sql_parts as sql

READER_BOOK_SUGGESTIONS = sql.build_query(
    sql.WEIGHTED_BOOKS,
    sql.profiles("""SELECT DISTINCT reader_id AS owner, isbn AS doc_id FROM book_ratings
           WHERE reader_id IS NOT NULL AND rating BETWEEN 8 AND 10"""),
    sql.cosines("true", "profiles"),
    "unread AS (FROM scores ANTI JOIN book_ratings ON reader_id = query_id AND isbn = doc_id)",
    sql.ranking_cte("unread"),
    "SELECT query_id AS reader_id, rank, doc_id, similarity FROM lists",
)

RATING_ESTIMATES_FROM_TITLES = sql.build_query(
    sql.WEIGHTED_BOOKS,
    sql.cosines(),
    """
    history AS (
        SELECT reader_id, isbn, max(rating) FILTER (rating BETWEEN 1 AND 10) AS score,
               bool_or(rating = 0) AS has_zero
        FROM book_ratings WHERE reader_id IS NOT NULL AND isbn IN (SELECT doc_id FROM corpus)
        GROUP BY reader_id, isbn)""",
    """SELECT u.reader_id, u.isbn, count(similarity) AS n_neighbors,
              sum(similarity * s.score) / sum(similarity) AS estimate
       FROM (FROM history WHERE has_zero AND score IS NULL) u
       LEFT JOIN (FROM history WHERE score IS NOT NULL) s USING (reader_id)
       LEFT JOIN scores ON query_id = u.isbn AND doc_id = s.isbn
       GROUP BY u.reader_id, u.isbn""",
)
