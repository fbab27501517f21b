"""DuckDB reference queries for the `stages` module."""

from termkin.plans import offers_sql, vendors_sql
from termkin.plans import sql_parts as sql

CATALOG_LINE_FIELDS = sql.build_query(sql.SPLIT_LINES, "FROM split_lines")

OFFER_TAGS = "SELECT customer_id, id AS vendor_id, vendor_tag_name FROM candidates"

ORDER_PAIR_KEYS = """
    SELECT order_id, customer_id, vendor_id, customer_id || '_' || vendor_id AS pair_key
    FROM delivery_orders"""

DISTINCT_OFFERS = f"SELECT customer_id, vendor_id, vendor_tag_name FROM ({offers_sql.CUSTOMER_VENDOR_PAIRS})"

ORDERED_TAGS = f"SELECT vendor_id, vendor_tag_name FROM ({offers_sql.LISTED_ORDERS})"

COMPLETE_OFFERS = f"FROM ({OFFER_TAGS}) WHERE COLUMNS(*) IS NOT NULL"

VENDOR_TEXTS = sql.build_query(sql.VENDORS, "SELECT doc_id, text FROM corpus")

VENDOR_CORPUS = sql.build_query(
    sql.VENDORS, "SELECT doc_id::VARCHAR AS doc_id, text FROM corpus"
)

TITLE_CORPUS_SIZE = sql.build_query(sql.BOOKS, "SELECT count(*) AS n_docs FROM corpus")

EXAMPLE_BOOK = sql.build_query(sql.BOOKS, "SELECT min(doc_id) AS query_id FROM corpus")

TITLE_LENGTHS = sql.build_query(
    sql.BOOKS,
    f"SELECT doc_id, len({sql.SPACE_TOKENS})::INTEGER AS n_tokens FROM corpus",
)

TITLE_TERM_COUNTS = sql.build_query(
    sql.WEIGHTED_BOOKS, "SELECT doc_id, term, n FROM corpus_counts"
)

TITLE_VOCABULARY = sql.build_query(
    sql.WEIGHTED_BOOKS, "SELECT term, cf FROM corpus_idf"
)

TITLE_IDF = sql.build_query(
    sql.WEIGHTED_BOOKS, "SELECT term, cf, n_docs, idf FROM corpus_idf"
)

SECOND_CATALOG_IDF = sql.build_query(
    sql.WEIGHTED_BOOKS,
    sql.SPLIT_LINES,
    sql.corpus_cte("accepted_lines", "isbn", "title", "second"),
    sql.tfidf_ctes("second", fitted_on="corpus"),
    "SELECT doc_id, term, is_known, idf FROM second_weights",
)

EXAMPLE_BOOK_TOP10 = sql.build_query(
    sql.WEIGHTED_BOOKS, sql.EXAMPLE_SCORES, sql.ranking_cte(), sql.SELECT_LISTS
)

EXPORT_EXAMPLE_BOOK_TOP10 = EXAMPLE_BOOK_TOP10

TAG_TOKENS = sql.build_query(
    sql.VENDORS,
    f"""SELECT doc_id, unnest(range(len(terms)))::INTEGER AS pos, unnest(terms) AS term
        FROM (SELECT doc_id, {sql.COMMA_TOKENS} AS terms FROM corpus)""",
)

TAG_FREQUENCIES = sql.build_query(
    sql.WEIGHTED_VENDORS,
    "SELECT doc_id, term, n, n_tokens, n / n_tokens AS tf FROM corpus_counts",
)

TAG_WEIGHTS = sql.build_query(
    sql.WEIGHTED_VENDORS, "SELECT doc_id, term, tf, idf, weight FROM corpus_weights"
)

TITLE_VECTOR_LENGTHS = sql.build_query(
    sql.WEIGHTED_BOOKS,
    """SELECT doc_id, sqrt(coalesce(sum(weight * weight), 0)) AS magnitude
       FROM (SELECT DISTINCT doc_id FROM corpus) LEFT JOIN corpus_weights USING (doc_id)
       GROUP BY doc_id""",
)

VENDOR_SCORES = sql.build_query(
    sql.WEIGHTED_ORDERED_VENDORS,
    sql.cosines("true", "corpus_weights", "corpus_weights", "dots"),
    f"lengths AS ({vendors_sql.TAG_VECTORS})",
    """SELECT a.doc_id AS id1, b.doc_id AS id2, coalesce(dots.similarity, 0) AS dot_product,
              if(a.magnitude = 0 OR b.magnitude = 0, 'NaN'::DOUBLE,
                 dot_product / (a.magnitude * b.magnitude)) AS similarity
       FROM (FROM lengths ORDER BY doc_id LIMIT 1) a JOIN lengths b ON a.doc_id < b.doc_id
       LEFT JOIN dots ON dots.query_id = a.doc_id AND dots.doc_id = b.doc_id""",
)

VENDOR_PAIRS = f"SELECT id1, id2 FROM ({VENDOR_SCORES})"

VENDOR_DOT_PRODUCTS = f"SELECT id1, id2, dot_product FROM ({VENDOR_SCORES})"

VENDOR_COSINES = f"SELECT id1, id2, similarity FROM ({VENDOR_SCORES})"

NONZERO_VENDOR_PAIRS = f"{VENDOR_COSINES} WHERE similarity != 0"

VENDOR_NEIGHBORS = sql.build_query(
    sql.WEIGHTED_ORDERED_VENDORS,
    sql.EXAMPLE_SCORES,
    "SELECT query_id, doc_id, similarity FROM scores",
)

EXAMPLE_VENDOR_RANKING = sql.build_query(
    sql.WEIGHTED_ORDERED_VENDORS,
    sql.EXAMPLE_SCORES,
    sql.ranking_cte(k=None),
    sql.SELECT_LISTS,
)

EXAMPLE_VENDOR_TOP10 = f"{EXAMPLE_VENDOR_RANKING} WHERE rank <= 10"

EXAMPLE_OFFER_TOP10 = sql.build_query(
    sql.WEIGHTED_VENDORS, sql.EXAMPLE_SCORES, sql.ranking_cte(), sql.SELECT_LISTS
)
