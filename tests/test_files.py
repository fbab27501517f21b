"""Tests for text and CSV parsing and the jobs that read those files."""

from __future__ import annotations

from pathlib import Path

import pytest

from termkin.plans.jobs import read_title_corpus, recommend_books, recommend_vendors
from termkin.sources.store import Store
from tests.support import to_sorted_rows

# Synthetic catalog with quoted fields, an empty title and a truncated line.
CATALOG_CSV = """\
ISBN,Book-Title,Book-Author,Year,Publisher,Image-URL
0000000055
0000000011,Red Fox,Ann,1999,P,u
000000002X,"Fox, Owl and Hen",Bo,1999,P,u
0000000003,"The ""Blue"" Fox",Cy,1999,P,u
0000000044,,Di,1999,P,u
"""
OFFERS_CSV = 'id,extra,customer_id,vendor_tag_name\n9,x,C1,"a,b"\n10,x,C1,"a,c"\n11,x,C1,d\n12,x,C2,a\n'
ORDERS_CSV = "vendor_id,customer_id\n9,C1\n10,C1\n11,C1\n12,C1\n,C2\n"


def write(path: Path, text: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text(text)
    return str(path)


def test_read_title_corpus_with_and_without_quote_handling(spark, tmp_path):
    path = write(tmp_path / "books.csv", CATALOG_CSV)
    assert to_sorted_rows(read_title_corpus(spark, path)) == [
        ("0000000003", '"The ""Blue"" Fox"'),
        ("0000000011", "Red Fox"),
        ("000000002X", '"Fox'),
        ("0000000044", ""),
    ]
    assert to_sorted_rows(read_title_corpus(spark, path, quoted=True)) == [
        ("0000000003", 'The "Blue" Fox'),
        ("0000000011", "Red Fox"),
        ("000000002X", "Fox, Owl and Hen"),
    ]


def test_book_job_defaults_to_first_valid_line_and_quarantines_malformed_lines(
    spark, tmp_path, either_route
):
    write(tmp_path / "in" / "a.csv", CATALOG_CSV)
    write(tmp_path / "in" / "b.csv", "ISBN,Red\n0000000001,Red Hen\n")
    input_path = str(tmp_path / "in")
    output_path = str(tmp_path / "out")
    recommendations_df = recommend_books(spark, input_path, output_path).select(
        "query_id", "doc_id"
    )
    assert to_sorted_rows(recommendations_df) == [("0000000011", "0000000001")]

    recommend_books(spark, input_path, output_path, query_id="0000000001")
    store = Store(spark, output_path)
    assert to_sorted_rows(store.read("recommendations").select("doc_id")) == [
        ("0000000011",)
    ]
    assert to_sorted_rows(store.read("rejected").select("line_no", "line")) == [
        (1, "0000000055")
    ]


def test_vendor_job_resolves_columns_by_name(spark, tmp_path, either_route):
    offers_path = write(tmp_path / "offers.csv", OFFERS_CSV)
    orders_path = write(tmp_path / "orders.csv", ORDERS_CSV)
    recommend_vendors(
        spark, offers_path, orders_path, str(tmp_path / "out"), query_id="9"
    )
    output_df = Store(spark, str(tmp_path / "out")).read()
    assert to_sorted_rows(output_df.drop("similarity")) == [("9", 1, "10")]


@pytest.mark.parametrize(
    ("orders", "complaint"),
    [
        ("vendor,customer_id\n9,C1\n", "lacks the columns"),
        (ORDERS_CSV + "9.5,C1\n", "'9.5'"),
    ],
)
def test_vendor_job_rejects_invalid_input(spark, tmp_path, orders, complaint):
    paths = write(tmp_path / "offers.csv", OFFERS_CSV), write(
        tmp_path / "orders.csv", orders
    )
    with pytest.raises(ValueError, match=complaint):
        recommend_vendors(spark, *paths, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
