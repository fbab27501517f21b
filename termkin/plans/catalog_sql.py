"""DuckDB SQL reference queries for `catalog`."""

from termkin.plans import sql_parts as sql

CORPUS_SUMMARY = sql.build_query(
    sql.WEIGHTED_BOOKS,
    """SELECT count(*) AS n_rows, (SELECT count(*) FROM books) - count(*) AS n_dropped,
              count(DISTINCT doc_id) AS n_books,
              (SELECT coalesce(sum(n), 0)::BIGINT FROM corpus_counts) AS n_tokens,
              (SELECT count(*) FROM corpus_idf) AS n_terms, min(doc_id) AS example_id
       FROM corpus""",
)

SAMPLE_TO_SIZE = sql.build_query(
    sql.corpus_cte("books", "isbn", "title", "population"),
    sql.samples_cte("[3000]"),
    "SELECT doc_id AS isbn, text AS title FROM corpus",
)

TITLE_TOKENS = sql.build_query(
    sql.BOOKS,
    f"""SELECT doc_id AS isbn, unnest(range(len(terms)))::INTEGER AS pos, unnest(terms) AS term,
               len(terms)::INTEGER AS n_tokens
        FROM (SELECT doc_id, {sql.SPACE_TOKENS} AS terms FROM corpus)""",
)

TITLE_TERM_FREQUENCIES = sql.build_query(
    sql.WEIGHTED_BOOKS,
    "SELECT doc_id AS isbn, term, n, n_tokens, n / n_tokens AS tf FROM corpus_counts",
)

TITLE_TFIDF_WEIGHTS = sql.build_query(
    sql.WEIGHTED_BOOKS,
    "SELECT doc_id AS isbn, term, tf, idf, weight FROM corpus_weights",
)

SEARCH_WEIGHTS_FROM_STORED_IDF = sql.build_query(
    sql.WEIGHTED_BOOKS,
    sql.SEARCHES,
    sql.tfidf_ctes("asked", fitted_on="corpus"),
    "SELECT doc_id AS request_id, term, is_known, idf, weight FROM asked_weights",
)
