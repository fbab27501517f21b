"""Schemas and reader for the input tables, stored at `<data_dir>/<name>.parquet`.

Explicit schemas avoid a schema inference job over the Parquet footers and let streaming queries
read the same data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_FILE_LINES_SCHEMA = "file_name string, line_no bigint, line string"

SCHEMAS = {
    "books": """
        isbn string, title string, author string, publication_year int, publisher string,
        image_url string""",
    "catalog_lines": _FILE_LINES_SCHEMA,
    "book_changes": """
        change_id bigint, isbn string, is_deleted boolean, changed_at timestamp_ntz,
        title string, author string, publication_year int, publisher string""",
    "book_ratings": "reader_id bigint, isbn string, rating int",
    "book_subjects": "isbn string, subject string",
    "book_requests": """
        request_id bigint, reader_id bigint, isbn string, search_text string,
        requested_at timestamp_ntz""",
    "candidates": """
        customer_id string, gender string, location_number int, location_type string,
        latitude double, longitude double, id bigint, vendor_category string,
        vendor_latitude double, vendor_longitude double, delivery_charge double,
        vendor_rating double, vendor_tag_name string""",
    "delivery_orders": """
        order_id bigint, customer_id string, vendor_id bigint, location_number int,
        item_count int, grand_total double, promo_code string, order_rating int,
        created_at timestamp_ntz, received_at timestamp_ntz""",
    "order_csv_lines": _FILE_LINES_SCHEMA,
    "documents": "doc_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a single Parquet file or a directory of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
