"""DuckDB SQL reference queries for `diagnostics`."""

from termkin.plans import sql_parts as sql

EVALUATE_BOOK_LISTS = sql.build_query(
    sql.WEIGHTED_BOOKS,
    sql.cosines(),
    sql.ranking_cte(),
    """filed AS (
        SELECT isbn, list(subject) AS facts FROM book_subjects WHERE subject IS NOT NULL
        GROUP BY isbn)""",
    """readers AS (
        SELECT isbn, list(reader_id) AS facts FROM book_ratings WHERE reader_id IS NOT NULL
        GROUP BY isbn)""",
    """SELECT rank, count(*) AS n_pairs,
              count(same_subject) AS n_filed, count(*) FILTER (same_subject) AS n_same_subject,
              count(same_reader) AS n_read, count(*) FILTER (same_reader) AS n_same_reader
       FROM (SELECT rank, list_has_any(f1.facts, f2.facts) AS same_subject,
                    list_has_any(r1.facts, r2.facts) AS same_reader
             FROM lists
             LEFT JOIN filed f1 ON f1.isbn = query_id LEFT JOIN filed f2 ON f2.isbn = doc_id
             LEFT JOIN readers r1 ON r1.isbn = query_id LEFT JOIN readers r2 ON r2.isbn = doc_id)
       GROUP BY rank""",
)

BOOK_EXPOSURE = sql.build_query(
    sql.WEIGHTED_BOOKS, sql.cosines(), sql.ranking_cte(), sql.select_exposure("isbn")
)

SEARCH_VOCABULARY_GAPS = sql.build_query(
    sql.WEIGHTED_BOOKS,
    sql.SEARCHES,
    sql.tfidf_ctes("asked"),
    """SELECT term, df AS n_requests,
              (SELECT first(c.term ORDER BY c.cf DESC, c.term) FROM corpus_idf c
               WHERE lower(c.term) = lower(a.term)) AS catalog_term
       FROM asked_idf a ANTI JOIN corpus_idf USING (term)""",
)

TAG_SPELLING_VARIANTS = sql.build_query(
    sql.WEIGHTED_VENDORS,
    """SELECT term AS tag,
              first(term) OVER (PARTITION BY lower(trim(term, ' ')) ORDER BY df DESC, term)
              AS usual_tag,
              df AS n_vendors
       FROM corpus_idf QUALIFY tag != usual_tag""",
)

SAMPLE_IDF_ERROR = sql.build_query(
    sql.corpus_cte("books", "isbn", "title", "population"),
    sql.tfidf_ctes("population"),
    sql.samples_cte("range(3000, 10001, 700)"),
    sql.tfidf_ctes(),
    """SELECT s.part AS target_size, count(*) AS n_terms,
              sum(p.cf) / (SELECT sum(cf) FROM population_idf) AS token_coverage,
              sum(p.cf * abs(s.idf - p.idf)) / sum(p.cf) AS mean_idf_error
       FROM corpus_idf s JOIN population_idf p USING (term) GROUP BY s.part""",
)
