"""DuckDB SQL reference queries for `customers`."""

from termkin.plans import sql_parts as sql

_OFFERS_AND_HISTORY = """
    offers AS (
        SELECT DISTINCT customer_id, id AS vendor_id FROM candidates
        WHERE customer_id IS NOT NULL AND id IS NOT NULL),
    history AS (
        SELECT DISTINCT customer_id, vendor_id FROM delivery_orders
        WHERE customer_id IS NOT NULL AND vendor_id IS NOT NULL),
    untried AS (FROM offers EXCEPT FROM history)"""

CUSTOMER_RESTAURANT_SUGGESTIONS = sql.build_query(
    sql.ordered_vendors_cte(id_type="BIGINT"),
    sql.tfidf_ctes(terms=sql.COMMA_TOKENS),
    sql.cosines(),
    _OFFERS_AND_HISTORY,
    """
    resemblances AS (
        SELECT customer_id, u.vendor_id, h.vendor_id AS because_of, similarity
        FROM untried u JOIN history h USING (customer_id)
        JOIN scores ON query_id = u.vendor_id AND doc_id = h.vendor_id)""",
    sql.ranking_cte(
        "resemblances",
        "customer_id, vendor_id",
        tie_break="because_of",
        k=1,
        name="best",
    ),
    sql.ranking_cte(
        "(SELECT * EXCLUDE (rank) FROM best)", "customer_id", tie_break="vendor_id"
    ),
    "SELECT customer_id, rank, vendor_id, because_of, similarity FROM lists",
)

COLD_CUSTOMER_SUGGESTIONS = sql.build_query(
    _OFFERS_AND_HISTORY,
    """
    cold AS (
        SELECT *, (SELECT count(*) FROM history h WHERE h.vendor_id = o.vendor_id) AS n_customers
        FROM offers o ANTI JOIN delivery_orders USING (customer_id))""",
    sql.ranking_cte("cold", "customer_id", "n_customers", "vendor_id"),
    "SELECT customer_id, rank, vendor_id, n_customers FROM lists",
)

CUSTOMER_TASTE_PROFILES = sql.build_query(
    sql.WEIGHTED_VENDORS,
    """
    placed AS (
        SELECT *, count(*) OVER (PARTITION BY customer_id) AS all_orders
        FROM (SELECT DISTINCT order_id, customer_id, doc_id
              FROM delivery_orders JOIN corpus ON doc_id = vendor_id
              WHERE order_id IS NOT NULL AND customer_id IS NOT NULL))""",
    """SELECT customer_id, term, count(*) AS n_orders, sum(weight / all_orders) AS weight
       FROM placed JOIN corpus_weights USING (doc_id) GROUP BY customer_id, term""",
)

VENDOR_AUDIENCES = sql.build_query(
    sql.WEIGHTED_VENDORS,
    _OFFERS_AND_HISTORY,
    sql.profiles("SELECT customer_id AS owner, vendor_id AS doc_id FROM history"),
    sql.cosines("true", docs="profiles"),
    "prospects AS (FROM scores JOIN untried ON query_id = vendor_id AND doc_id = customer_id)",
    sql.ranking_cte("prospects"),
    "SELECT vendor_id, rank, customer_id, similarity FROM lists",
)

TAGS_FOR_UNTAGGED_VENDORS = sql.build_query(
    sql.WEIGHTED_VENDORS,
    _OFFERS_AND_HISTORY,
    """
    scores AS (
        SELECT u.vendor_id, term, sum(weight) AS score
        FROM history u JOIN history t USING (customer_id)
        JOIN corpus_weights ON doc_id = t.vendor_id
        WHERE u.vendor_id NOT IN (SELECT doc_id FROM corpus) GROUP BY u.vendor_id, term)""",
    sql.ranking_cte("(FROM scores WHERE score > 0)", "vendor_id", "score", "term"),
    "SELECT vendor_id, rank, term, score FROM lists",
)

SUGGESTION_HIT_RATE = sql.build_query(
    sql.WEIGHTED_VENDORS,
    sql.cosines(),
    _OFFERS_AND_HISTORY,
    """
    dated AS (
        SELECT DISTINCT customer_id, vendor_id, created_at < TIMESTAMP '2024-10-01' AS is_earlier
        FROM delivery_orders JOIN corpus ON doc_id = vendor_id
        WHERE customer_id IS NOT NULL AND created_at IS NOT NULL),
    earlier AS (SELECT customer_id, vendor_id FROM dated WHERE is_earlier),
    open_offers AS (FROM offers SEMI JOIN earlier USING (customer_id) EXCEPT FROM earlier),
    resemblances AS (
        SELECT customer_id, o.vendor_id, max(similarity) AS similarity
        FROM open_offers o JOIN earlier e USING (customer_id)
        JOIN scores ON query_id = o.vendor_id AND doc_id = e.vendor_id
        GROUP BY customer_id, o.vendor_id)""",
    sql.ranking_cte("resemblances", "customer_id", tie_break="vendor_id"),
    """
    targets AS (
        SELECT customer_id, min(rank) AS best_rank
        FROM open_offers JOIN dated USING (customer_id, vendor_id)
        LEFT JOIN lists USING (customer_id, vendor_id) GROUP BY customer_id)""",
    """SELECT k, n_customers, n_hits, n_hits / nullif(n_customers, 0) AS hit_rate
       FROM (SELECT k, (SELECT count(*) FROM targets) AS n_customers,
                    (SELECT count(*) FROM targets WHERE best_rank <= k) AS n_hits
             FROM (VALUES (1), (5), (10)) depths(k))""",
)
