"""DuckDB reference queries for the `offers` module."""

from termkin.plans import sql_parts as sql

CUSTOMER_VENDOR_PAIRS = """
    SELECT customer_id || '_' || id AS pair_key, customer_id, id AS vendor_id,
           min(vendor_tag_name) AS vendor_tag_name, count(*) AS n_rows
    FROM candidates WHERE customer_id IS NOT NULL AND id IS NOT NULL GROUP BY customer_id, id"""

LISTED_ORDERS = f"""
    SELECT order_id, customer_id, vendor_id, vendor_tag_name
    FROM delivery_orders JOIN ({CUSTOMER_VENDOR_PAIRS}) USING (customer_id, vendor_id)"""

ORDERED_VENDOR_CORPUS = sql.build_query(
    sql.ordered_vendors_cte(), "SELECT doc_id, text FROM corpus"
)

ORDER_MATCH_AUDIT = f"""
    SELECT received_day, outcome, count(*) AS n_rows, count(DISTINCT vendor_id) AS n_vendors
    FROM (
        SELECT received_at::DATE AS received_day, vendor_id,
               CASE WHEN customer_id IS NULL OR vendor_id IS NULL THEN 'null_key'
                    WHEN NOT EXISTS (FROM candidates c WHERE c.customer_id = o.customer_id)
                        THEN 'unknown_customer'
                    WHEN NOT EXISTS (FROM candidates WHERE id = o.vendor_id) THEN 'unknown_vendor'
                    WHEN pair_key IS NULL THEN 'not_offered'
                    WHEN vendor_tag_name IS NULL THEN 'no_tags'
                    ELSE 'kept' END AS outcome
        FROM delivery_orders o LEFT JOIN ({CUSTOMER_VENDOR_PAIRS}) USING (customer_id, vendor_id))
    GROUP BY received_day, outcome"""

VENDOR_TAG_CONFLICTS = """
    SELECT id AS vendor_id, count(DISTINCT text) AS n_texts, count(*) AS n_rows,
           count(*) - count(text) AS n_null_rows, min(text) AS smallest_text,
           first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS commonest_text
    FROM (SELECT id, vendor_tag_name AS text, count(*) OVER (PARTITION BY id, vendor_tag_name) AS n
          FROM candidates WHERE id IS NOT NULL)
    GROUP BY id HAVING min(n) < count(*)"""
