"""DuckDB SQL reference queries for `ingest`."""

from termkin.plans import sql_parts as sql

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def _csv_records_cte(table: str) -> str:
    """Build the `records` CTE: each line's unquoted fields `f`, null if quoting is malformed."""
    return f"""
    records AS (
        SELECT file_name, line_no,
               CASE WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
                   nullif(if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x), '')
                   FOR x IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)] END AS f
        FROM {table})"""


def _is_valid_timestamp(value: str) -> str:
    return f"""(strftime(try_strptime({value}, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                IS NOT DISTINCT FROM {value})"""


CATALOG_TITLE_CORPUS = sql.build_query(
    sql.SPLIT_LINES, "SELECT file_name, line_no, isbn, title FROM accepted_lines"
)

CATALOG_CSV_INGEST = sql.build_query(
    _csv_records_cte("catalog_lines"),
    """SELECT file_name, line_no,
              CASE WHEN f IS NULL THEN 'malformed' WHEN f[1] IS NULL THEN 'no_isbn'
                   WHEN f[2] IS NULL THEN 'no_title' ELSE 'ok' END AS status,
              f[1] AS isbn, f[2] AS title, f[3] AS author,
              if(regexp_full_match(f[4], '[0-9]{1,4}'), f[4], NULL)::INTEGER AS publication_year,
              f[5] AS publisher
       FROM (SELECT * REPLACE (if(len(f) = 6, f, NULL) AS f) FROM records WHERE line_no != 0)""",
)

ORDERS_CSV_INGEST = sql.build_query(
    _csv_records_cte("order_csv_lines"),
    rf"""
    judged AS (
        SELECT *, CASE WHEN len(f) IS DISTINCT FROM 7 THEN 'malformed'
                       WHEN NOT regexp_full_match(f[1], '[0-9]{{1,18}}')
                         OR NOT regexp_full_match(f[3], '[0-9]{{1,18}}')
                         OR NOT regexp_full_match(f[4], '[0-9]{{1,9}}(\.0)?')
                         OR NOT regexp_full_match(f[5], '-?[0-9]+(\.[0-9]+)?')
                         OR NOT {_is_valid_timestamp("f[7]")} THEN 'bad_value'
                       WHEN f[2] IS NULL OR f[3] IS NULL THEN 'no_key'
                       ELSE 'ok' END AS status
        FROM records WHERE line_no != 0)""",
    """SELECT file_name, line_no, status, f[1]::BIGINT AS order_id, f[2] AS customer_id,
              f[3]::BIGINT AS vendor_id, f[4]::DOUBLE::INTEGER AS item_count,
              f[5]::DOUBLE AS grand_total, f[6] AS promo_code, f[7]::TIMESTAMP AS created_at
       FROM (SELECT * REPLACE (if(status = 'ok', f, NULL) AS f) FROM judged)""",
)

ORDERS_CSV_COLUMN_TYPES = sql.build_query(
    _csv_records_cte("order_csv_lines"),
    """
    cells AS (
        SELECT file_name, line_no, len(f) AS width, unnest(f) AS v,
               unnest(range(len(f)))::INTEGER AS pos
        FROM records)""",
    rf"""SELECT file_name, pos, coalesce(h.v, '') AS column_name,
               CASE WHEN count(c.v) = 0 THEN 'string'
                    WHEN bool_and(regexp_full_match(c.v, '-?[0-9]+')
                                  AND try_cast(c.v AS INTEGER) IS NOT NULL) THEN 'int'
                    WHEN bool_and(regexp_full_match(c.v, '-?[0-9]+')
                                  AND try_cast(c.v AS BIGINT) IS NOT NULL) THEN 'bigint'
                    WHEN bool_and(regexp_full_match(c.v, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
                    WHEN bool_and({_is_valid_timestamp("c.v")}) THEN 'timestamp'
                    ELSE 'string' END AS inferred_type,
               count(c.v) AS n_values
        FROM (FROM cells WHERE line_no = 0) h
        LEFT JOIN (FROM cells WHERE line_no != 0 AND v IS NOT NULL) c USING (file_name, width, pos)
        GROUP BY file_name, pos, h.v""",
)
