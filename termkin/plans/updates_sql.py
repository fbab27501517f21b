"""DuckDB SQL reference queries for `updates`, each computed as a full refit."""

from termkin.plans import sql_parts as sql

_CHANGED_BOOKS = """(SELECT isbn, title FROM books ANTI JOIN last_changes USING (isbn)
                     UNION ALL SELECT isbn, title FROM last_changes WHERE NOT is_deleted)"""
_BEFORE_AND_AFTER_CTES = (
    sql.WEIGHTED_BOOKS,
    sql.LATEST_CHANGES,
    sql.corpus_cte(_CHANGED_BOOKS, "isbn", "title", "changed"),
    sql.tfidf_ctes("changed"),
)

CATALOG_UPSERT = sql.build_query(
    sql.LATEST_CHANGES,
    """SELECT isbn, title, author, publication_year, publisher, NULL::BIGINT AS change_id
       FROM books ANTI JOIN last_changes USING (isbn) WHERE isbn IS NOT NULL
       QUALIFY row_number() OVER (
           PARTITION BY isbn ORDER BY title, author, publication_year, publisher) = 1
       UNION ALL
       SELECT isbn, title, author, publication_year, publisher, change_id
       FROM last_changes WHERE NOT is_deleted""",
)

IDF_INCREMENTAL_UPDATE = sql.build_query(
    *_BEFORE_AND_AFTER_CTES,
    """SELECT term, coalesce(b.cf, 0) AS cf_before, coalesce(a.cf, 0) AS cf_after,
              a.idf AS idf_after
       FROM corpus_idf b FULL JOIN changed_idf a USING (term)""",
)

CLOSE_PAIRS_REFRESH = sql.build_query(
    *_BEFORE_AND_AFTER_CTES,
    sql.PAIR_SCORES,
    sql.cosines(
        "q.doc_id < d.doc_id", "changed_unit", "changed_unit", "changed_scores"
    ),
    """SELECT query_id AS id1, doc_id AS id2, status, similarity
       FROM (SELECT *, 'removed' AS status FROM scores
             UNION ALL SELECT *, 'added' FROM changed_scores)
       WHERE round(similarity, 6) >= 0.8
       QUALIFY count(*) OVER (PARTITION BY query_id, doc_id) = 1""",
)
