"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from termkin.cli import build_parser, main
from termkin.sources.store import Store
from tests.support import to_sorted_rows


def test_job_parameters_are_parsed_as_typed_options():
    command = "book_size_sweep --data-dir in --sizes 10 20 --seed 7"
    options = build_parser().parse_args(command.split())
    assert (options.data_dir, options.sizes, options.seed) == ("in", [10, 20], 7)


def test_reports_missing_required_argument(capsys):
    with pytest.raises(SystemExit):
        main(["recommend_vendors", "--offers-path", "offers"])
    assert "--orders-path" in capsys.readouterr().err


def test_recommend_from_table_supports_custom_columns_and_delimiter(
    spark, tmp_path, capsys
):
    (tmp_path / "items.csv").write_text("sku,labels\n1,a;b\n2,a; c\n3,d\n")
    main(
        [
            *("recommend_from_table", "--table-path", str(tmp_path / "items.csv")),
            *("--file-format", "csv", "--id-column", "sku", "--text-column", "labels"),
            *(
                "--pattern",
                r";\s*",
                "--query-id",
                "2",
                "--output",
                str(tmp_path / "out"),
            ),
        ]
    )
    published = Store(spark, str(tmp_path / "out")).read()
    assert to_sorted_rows(published.drop("similarity")) == [("2", 1, "1")]
    assert "similarity" in capsys.readouterr().out


def get_published_path(capsys) -> str:
    return capsys.readouterr().out.splitlines()[-1].removeprefix("Published in ")


def test_table_similarities_writes_neighbors_and_similar_pairs(spark, tmp_path, capsys):
    (tmp_path / "items.csv").write_text("sku,labels\n1,a\n1,b\n2,a;b\n3,b;c\n4,d\n")
    options = "--file-format csv --id-column sku --text-column labels --pattern ; --k 1"
    path_args = (
        "--table-path",
        str(tmp_path / "items.csv"),
        "--output",
        str(tmp_path / "out"),
    )
    main(["table_similarities", *options.split(), "--threshold", "0.9", *path_args])
    output_dir = get_published_path(capsys)
    neighbors = spark.read.parquet(f"{output_dir}/lists").drop("similarity")
    assert to_sorted_rows(neighbors) == [("1", 1, "2"), ("2", 1, "1"), ("3", 1, "1")]
    assert to_sorted_rows(spark.read.parquet(f"{output_dir}/close_pairs")) == [
        ("1", "2", 1.0)
    ]


def test_sweep_catalog_files_writes_recommendations_and_rejected_rows(
    spark, tmp_path, capsys
):
    (tmp_path / "books.csv").write_text(
        "ISBN,Title\nshort\n9,Red Fox\n1,Red Owl\n2,Hen\n3,Cat\n"
    )
    path_args = (
        "--catalog-path",
        str(tmp_path / "books.csv"),
        "--output",
        str(tmp_path / "out"),
    )
    main(["sweep_catalog_files", *path_args, "--sizes", "50", "90", "--seed", "7"])
    output_dir = get_published_path(capsys)
    recommendations = spark.read.parquet(f"{output_dir}/recommendations").drop(
        "similarity"
    )
    assert to_sorted_rows(recommendations) == [(50, "9", 1, "1"), (90, "9", 1, "1")]
    assert to_sorted_rows(
        spark.read.parquet(f"{output_dir}/rejected").select("line")
    ) == [("short",)]


def test_sweep_delivery_files_writes_recommendations_and_rejected_rows(
    spark, tmp_path, capsys
):
    offers = (
        'customer_id,id,vendor_tag_name\nC,1,"a,b"\nC,2,"a,c"\nC,3,d\nC,4,a\nC,5,a\n'
    )
    # Synthetic orders: order 4 has a zero-padded vendor ID and order 5 is a malformed record.
    orders = (
        'header\n1,C,1,,,,\n2,"C",2,two,,,\n3,C,3,,,,\n4,C,04,,,,\n5,C,5,,,"open,\n'
    )
    args = ["sweep_delivery_files", "--sizes", "40", "--output", str(tmp_path / "out")]
    for name, text in (("offers", offers), ("orders", orders)):
        (tmp_path / name).write_text(text)
        args += [f"--{name}-path", str(tmp_path / name)]
    main(args)
    output_dir = get_published_path(capsys)
    recommendations = spark.read.parquet(f"{output_dir}/recommendations").drop(
        "similarity"
    )
    assert to_sorted_rows(recommendations) == [(40, "1", 1, "2")]
    assert to_sorted_rows(
        spark.read.parquet(f"{output_dir}/rejected").select("line_no")
    ) == [(5,)]
