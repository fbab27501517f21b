"""Parsing the numbered lines (file_name, line_no, line) of catalog and order files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termkin.functions.csv import (
    DECIMAL,
    INTEGER,
    TIME,
    is_written_as,
    parse_as,
    record_fields,
)
from termkin.functions.text import on_commas

LINE_KEY = ["file_name", "line_no"]

CATALOG_FIELDS = (
    "isbn",
    "title",
    "author",
    "publication_year",
    "publisher",
    "image_url",
)

# The fields of an order, each with its written form, if it has one, and its type.
ORDER_FIELDS = {
    "order_id": (r"[0-9]{1,18}", "bigint"),
    "customer_id": (None, "string"),
    "vendor_id": (r"[0-9]{1,18}", "bigint"),
    "item_count": (r"[0-9]{1,9}(?:\.0)?", "decimal(9, 0)"),
    "grand_total": (DECIMAL, "double"),
    "promo_code": (None, "string"),
    "created_at": (TIME, "timestamp_ntz"),
}


def skip_headers(lines: DataFrame) -> DataFrame:
    """All lines but the first of each file."""
    return lines.filter("line_no != 0")


def split_titles(lines: DataFrame) -> DataFrame:
    """Add the first two comma-separated pieces as isbn and title, treating quotes as text.

    `is_accepted` is false for a line with fewer than two pieces, not counting trailing empty ones.
    """
    return lines.withColumn("pieces", on_commas(F.col("line"))).selectExpr(
        *lines.columns,
        "size(pieces) >= 2 AS is_accepted",
        "get(pieces, 0) AS isbn",
        "get(pieces, 1) AS title",
    )


def parse_catalog(lines: DataFrame) -> DataFrame:
    """The `catalog_entries` of the numbered lines after each header."""
    return parse_catalog_lines(skip_headers(lines))


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Read catalog lines as true CSV, with a `status` of malformed, no_isbn, no_title or ok."""
    values = _with_csv_fields(lines, CATALOG_FIELDS)
    status = """CASE WHEN fields IS NULL THEN 'malformed'
                     WHEN isbn IS NULL THEN 'no_isbn'
                     WHEN title IS NULL THEN 'no_title'
                     ELSE 'ok' END AS status"""
    year = parse_as(F.col("publication_year"), "[0-9]{1,4}", "int")
    return values.withColumn("publication_year", year).selectExpr(
        *lines.columns, status, *CATALOG_FIELDS
    )


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """The order lines after the header with their values as text, and whether each `is_record`."""
    values = _with_csv_fields(skip_headers(lines), tuple(ORDER_FIELDS))
    return values.withColumn("is_record", F.isnotnull("fields")).drop("fields")


def parse_orders(lines: DataFrame) -> DataFrame:
    """Read order lines into typed columns, with a `status` of malformed, bad_value, no_key or ok.

    Only a line that is ok keeps its values.
    """
    typed = {
        name: parse_as(F.col(name), form, data_type) if form else F.col(name)
        for name, (form, data_type) in ORDER_FIELDS.items()
    }
    typed["item_count"] = typed["item_count"].cast("int")
    unreadable = " OR ".join(
        f"{name} IS NOT NULL AND typed.{name} IS NULL" for name in typed
    )
    status = f"""CASE WHEN fields IS NULL THEN 'malformed'
                      WHEN {unreadable} THEN 'bad_value'
                      WHEN customer_id IS NULL OR vendor_id IS NULL THEN 'no_key'
                      ELSE 'ok' END"""
    return (
        _with_csv_fields(skip_headers(lines), tuple(ORDER_FIELDS))
        .withColumn(
            "typed", F.struct(*(value.alias(name) for name, value in typed.items()))
        )
        .withColumn("status", F.expr(status))
        .selectExpr(
            *lines.columns,
            "status",
            *(f"if(status = 'ok', typed.{name}, NULL) AS {name}" for name in typed),
        )
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """For each file and header field, the narrowest type that fits all of its values."""
    records = lines.select(*LINE_KEY, record_fields(F.col("line")).alias("fields"))
    cells = records.selectExpr(
        *LINE_KEY, "size(fields) AS width", "posexplode_outer(fields)"
    )
    value = F.col("col")
    fits = {
        "int": parse_as(value, INTEGER, "int").isNotNull(),
        "bigint": parse_as(value, INTEGER, "bigint").isNotNull(),
        "double": is_written_as(value, DECIMAL),
        "timestamp": parse_as(value, TIME, "timestamp_ntz").isNotNull(),
    }
    # Lines are summed up by their width first, so the header is joined to a few rows per file.
    columns = (
        skip_headers(cells)
        .filter(value.isNotNull())
        .groupBy("file_name", "width", "pos")
        .agg(
            F.coalesce(
                *(F.when(F.every(fit), name) for name, fit in fits.items())
            ).alias("fit"),
            F.count("*").alias("n_values"),
        )
    )
    headers = cells.filter("line_no = 0 AND pos IS NOT NULL")
    return headers.join(columns, ["file_name", "width", "pos"], "left").selectExpr(
        "file_name",
        "pos",
        "coalesce(col, '') AS column_name",
        "coalesce(fit, 'string') AS inferred_type",
        "coalesce(n_values, 0) AS n_values",
    )


def _with_csv_fields(lines: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """The lines with a column per name; `fields` is null for a malformed line."""
    return (
        lines.withColumn("fields", record_fields(F.col("line")))
        .withColumn("fields", F.expr(f"if(size(fields) = {len(names)}, fields, NULL)"))
        .selectExpr("*", *(f"fields[{i}] AS {name}" for i, name in enumerate(names)))
    )
