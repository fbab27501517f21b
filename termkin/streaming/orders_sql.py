"""Batch queries in DuckDB SQL that compute the expected final output of the `orders` streams."""

from termkin.plans import sql_parts as sql

STREAM_ORDERED_VENDOR_CORPUS = """
    SELECT id::VARCHAR AS doc_id, min(vendor_tag_name) AS text,
           count(DISTINCT c.customer_id) AS n_customers
    FROM candidates c
    SEMI JOIN delivery_orders o ON o.customer_id = c.customer_id AND vendor_id = id
    WHERE vendor_tag_name IS NOT NULL GROUP BY id"""

STREAM_ORDER_SUGGESTIONS = sql.build_query(
    sql.WEIGHTED_VENDORS,
    sql.cosines(),
    """
    options AS (
        FROM (SELECT DISTINCT order_id, customer_id, location_number, vendor_id AS query_id
              FROM delivery_orders WHERE order_id IS NOT NULL)
        JOIN (SELECT DISTINCT customer_id, location_number, id AS doc_id FROM candidates)
            USING (customer_id, location_number)
        JOIN scores USING (query_id, doc_id))""",
    sql.ranking_cte("options", "order_id, customer_id, location_number, query_id"),
    """SELECT order_id, customer_id, location_number, query_id AS vendor_id, rank, doc_id,
              similarity
       FROM lists""",
)

STREAM_DAILY_TAG_DEMAND = sql.build_query(
    sql.WEIGHTED_VENDORS,
    """SELECT created_at::DATE AS order_day, term AS tag, count(*) AS n_orders
       FROM (SELECT DISTINCT order_id, vendor_id AS doc_id, created_at FROM delivery_orders
             WHERE order_id IS NOT NULL AND created_at IS NOT NULL)
       JOIN corpus_counts USING (doc_id) WHERE term != '' GROUP BY order_day, tag""",
)

STREAM_RECENT_VENDORS = """
    SELECT customer_id,
           row_number() OVER (
               PARTITION BY customer_id ORDER BY max(created_at) DESC, vendor_id) AS rank,
           vendor_id, max(created_at) AS last_ordered_at
    FROM delivery_orders
    WHERE customer_id IS NOT NULL AND vendor_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY customer_id, vendor_id QUALIFY rank <= 10"""
