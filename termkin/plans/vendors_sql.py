"""DuckDB SQL reference queries for `vendors`."""

from termkin.plans import sql_parts as sql

_VENDOR_LISTS = (sql.WEIGHTED_VENDORS, sql.cosines(), sql.ranking_cte())

TAG_VECTORS = sql.build_query(
    sql.WEIGHTED_ORDERED_VENDORS,
    """SELECT doc_id, count(term) AS n_terms, coalesce(sum(weight), 0) AS weight_sum,
              sqrt(coalesce(sum(weight * weight), 0)) AS magnitude
       FROM corpus LEFT JOIN corpus_weights USING (doc_id) GROUP BY doc_id""",
)

TAG_SIMILARITY_PAIRS = sql.build_query(
    sql.WEIGHTED_ORDERED_VENDORS, sql.PAIR_SCORES, sql.SELECT_PAIRS
)

RECOMMEND_FROM_STORED_PAIRS = sql.build_query(
    sql.WEIGHTED_ORDERED_VENDORS,
    sql.cosines(),
    sql.ranking_cte(),
    f"""{sql.SELECT_LISTS} WHERE query_id = (
        SELECT doc_id FROM corpus JOIN delivery_orders ON doc_id = vendor_id::VARCHAR
        ORDER BY received_at DESC, doc_id LIMIT 1)""",
)

LAST_ORDER_SUGGESTIONS = sql.build_query(
    sql.WEIGHTED_ORDERED_VENDORS,
    sql.cosines(),
    sql.ranking_cte(),
    """latest AS (
        SELECT customer_id,
               first(vendor_id ORDER BY received_at DESC, vendor_id)::VARCHAR AS query_id
        FROM delivery_orders WHERE customer_id IS NOT NULL AND vendor_id IS NOT NULL
        GROUP BY customer_id)""",
    """SELECT customer_id, query_id, rank, doc_id, similarity
       FROM latest JOIN lists USING (query_id)""",
)

EVERY_RESTAURANT_TOP10 = sql.build_query(
    sql.WEIGHTED_ORDERED_VENDORS, sql.cosines(), sql.ranking_cte(), sql.SELECT_LISTS
)

RECOMMENDATION_REASONS = sql.build_query(
    *_VENDOR_LISTS,
    """SELECT query_id, lists.doc_id, q.term, rank, q.weight * d.weight AS contribution
       FROM lists JOIN corpus_unit q ON q.doc_id = query_id
       JOIN corpus_unit d ON d.doc_id = lists.doc_id AND d.term = q.term""",
)

RESTAURANT_EXPOSURE = sql.build_query(*_VENDOR_LISTS, sql.select_exposure("vendor_id"))

RESTAURANT_CENTRALITY = sql.build_query(
    *_VENDOR_LISTS,
    """
    moves AS MATERIALIZED (
        SELECT query_id, doc_id,
               0.85 * similarity / sum(similarity) OVER (PARTITION BY query_id) AS chance
        FROM lists)""",
    "step0 AS (SELECT doc_id AS vendor_id, 1 / count(*) OVER () AS score FROM corpus)",
    *(f"""
    step{n + 1} AS MATERIALIZED (
        SELECT vendor_id, arrived + (1 - sum(arrived) OVER ()) / count(*) OVER () AS score
        FROM (SELECT doc_id AS vendor_id, coalesce(sum(score * chance), 0) AS arrived
              FROM corpus LEFT JOIN moves USING (doc_id) LEFT JOIN step{n} ON vendor_id = query_id
              GROUP BY doc_id))""" for n in range(20)),
    "SELECT vendor_id, score FROM step20",
)

RESTAURANT_COMMUNITIES = sql.build_query(
    *_VENDOR_LISTS,
    """
    links AS MATERIALIZED (
        SELECT query_id AS voter, doc_id FROM lists
        UNION SELECT doc_id, query_id FROM lists UNION SELECT doc_id, doc_id FROM corpus)""",
    "step0 AS (SELECT doc_id AS voter, doc_id AS label FROM corpus)",
    *(f"""
    step{n + 1} AS MATERIALIZED (
        SELECT doc_id AS voter, first(label ORDER BY votes DESC, label) AS label
        FROM (SELECT doc_id, label, count(*) AS votes FROM links JOIN step{n} USING (voter)
              GROUP BY doc_id, label)
        GROUP BY doc_id)""" for n in range(10)),
    """SELECT voter AS vendor_id, label AS community_id,
              count(*) OVER (PARTITION BY label) AS community_size
       FROM step10""",
)
