"""DuckDB SQL reference queries for the exact (non-approximate) jobs in `title_graph`."""

from termkin.plans import sql_parts as sql

TITLE_SIMILARITY_PAIRS = sql.build_query(
    sql.WEIGHTED_BOOKS, sql.PAIR_SCORES, sql.SELECT_PAIRS
)

CLOSE_TITLE_PAIRS = f"{TITLE_SIMILARITY_PAIRS} WHERE round(similarity, 6) >= 0.8"

PAIRS_WITHOUT_COMMON_TERMS = sql.build_query(
    sql.WEIGHTED_BOOKS,
    sql.cosines("q.doc_id < d.doc_id AND q.df <= 100"),
    "SELECT query_id AS id1, doc_id AS id2, similarity AS partial_similarity FROM scores",
)

TERM_PAIR_LOAD = sql.build_query(
    sql.WEIGHTED_BOOKS,
    """SELECT term, row_number() OVER by_load AS rank, df AS n_books, n_pairs,
              sum(n_pairs) OVER by_load / sum(n_pairs) OVER () AS cumulative_share
       FROM (SELECT *, df * (df - 1) // 2 AS n_pairs FROM corpus_idf WHERE df > 1 AND cf != n_docs)
       WINDOW by_load AS (ORDER BY df DESC, term)""",
)

UNMATCHED_BOOKS = sql.build_query(
    sql.WEIGHTED_BOOKS,
    sql.cosines(),
    """SELECT DISTINCT isbn,
              CASE WHEN isbn NOT IN (SELECT doc_id FROM corpus) THEN 'no_title'
                   WHEN isbn NOT IN (SELECT doc_id FROM corpus_counts) THEN 'no_terms'
                   WHEN isbn NOT IN (SELECT doc_id FROM corpus_unit) THEN 'zero_weights'
                   ELSE 'no_shared_term' END AS reason
       FROM books WHERE isbn IS NOT NULL AND isbn NOT IN (SELECT query_id FROM scores)""",
)

EDITION_GROUPS = sql.build_query(
    sql.WEIGHTED_BOOKS,
    sql.cosines(),
    "links AS MATERIALIZED (FROM scores WHERE round(similarity, 6) >= 0.8)",
    """
    reachable(isbn, other) AS (
        SELECT doc_id, doc_id FROM corpus
        UNION SELECT isbn, doc_id FROM reachable JOIN links ON other = query_id)""",
    """SELECT isbn, min(other) AS group_id, count(*) AS group_size
       FROM reachable GROUP BY isbn""",
)

BOOK_WALK_RECOMMENDATIONS = sql.build_query(
    sql.WEIGHTED_BOOKS,
    sql.cosines(),
    """
    moves AS MATERIALIZED (
        SELECT query_id, doc_id, similarity / sum(similarity) OVER (PARTITION BY query_id) AS chance
        FROM scores)""",
    "step0 AS (SELECT min(doc_id) AS book, 1::DOUBLE AS score FROM corpus)",
    *(f"""
    step{n + 1} AS MATERIALIZED (
        SELECT book, sum(score) AS score
        FROM (SELECT doc_id AS book, 0.85 * score * chance AS score
              FROM step{n} JOIN moves ON book = query_id
              UNION ALL SELECT book, 0.15 FROM step0)
        GROUP BY book)""" for n in range(10)),
    """SELECT step0.book AS query_id,
              row_number() OVER (ORDER BY printf('%.5e', w.score)::DOUBLE DESC, w.book) AS rank,
              w.book AS doc_id, w.score
       FROM step10 w JOIN step0 ON w.book != step0.book
       WHERE NOT EXISTS (FROM moves m WHERE m.query_id = step0.book AND m.doc_id = w.book)
       QUALIFY rank <= 10""",
)
