"""Tests that source mixing meets its targets deterministically using only native Spark SQL."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from termkin.llm.jobs import source_mix
from termkin.llm.mixing import (
    cyclic_weights,
    sample_mix,
    named_weights,
    plan_mix,
    word_count,
)
from tests.llm.support import load_sample_texts, with_conflicting_columns, split_words
from tests.support import data_dir, to_sorted_rows, create_df


def create_sources_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id long, source string, text string")
    )


def test_plan_redistributes_excess_from_capped_sources(spark):
    sizes = {"B": 10, "a": 90, "b": 99_800, "é": 0, None: 100}
    rows = [
        (n, source, "word " * size or None)
        for n, (source, size) in enumerate(sizes.items())
    ]
    docs_df = create_sources_df(spark, rows)
    plan_df = plan_mix(docs_df, cyclic_weights([5, 2, 1]), word_count(), share=0.0072)
    assert to_sorted_rows(plan_df.drop("rate")) == [
        ("B", 10, 5, 30),
        ("a", 90, 2, 270),
        ("b", 99_800, 1, 140),
        ("é", 0, 5, 0),
        (None, 100, 2, 280),
    ]
    capped_plan_df = plan_mix(docs_df, named_weights({"a": 1, None: 9}), word_count())
    assert [
        rate for _, rate in to_sorted_rows(capped_plan_df.select("source", "rate"))
    ] == [0, 3, 0, 0, 3]


def test_copy_counts_are_floor_or_ceil_of_rate_regardless_of_partitioning(
    spark, either_route, capsys
):
    rows = [(n, "big" if n % 5 else None, "x") for n in range(5000)]
    docs_df = create_sources_df(
        spark, [*rows, (0, None, "x"), (None, None, "x"), (-1, "", None)]
    )
    plan_df = plan_mix(docs_df, named_weights({"big": 1, None: 1}), F.length("text"))
    mixed_df = sample_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    copies = Counter(row.doc_id for row in mixed_df.collect())
    assert copies == Counter(
        row.doc_id for row in sample_mix(docs_df.repartition(3), plan_df).collect()
    )
    assert (copies[0], copies[None], copies[-1]) in {
        (a, b, 0) for a in (4, 6) for b in (2, 3)
    }
    for is_big, expected_counts in ((True, {0, 1}), (False, {2, 3})):
        copy_counts = [copies[n] for n in range(1, 5000) if bool(n % 5) == is_big]
        assert set(copy_counts) == expected_counts
        assert sum(copy_counts) == pytest.approx(2500, rel=0.04)
    mixed_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_empty_input_returns_empty_mix(spark):
    docs_df = create_sources_df(spark, [])
    assert (
        sample_mix(
            docs_df, plan_mix(docs_df, cyclic_weights([1]), word_count())
        ).collect()
        == []
    )


def reference_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Allocate all words by cyclic weights 5, 2 and 1, redistributing any excess over three epochs."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: (5, 2, 1)[n % 3] for n, name in enumerate(names)}, {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        allocations = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 3 * sizes[name]
            for name in allocations
            if allocations[name] > 3 * sizes[name]
        }
        if not capped:
            return targets | allocations
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def test_source_mix_matches_reference_target_and_rate_for_each_row(spark, tmp_path):
    sources = ["Z", *"aabbbcc", *["d"] * 60, *"ééééé", "🙂", None, None]
    rows = [(n, sources[n % len(sources)], "w " * (n % 9) or None) for n in range(600)]
    rows += [rows[76]] * 2
    create_sources_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(split_words(text))

    actual = source_mix(spark, str(tmp_path)).collect()
    targets = reference_targets(sizes)
    assert sorted(row.doc_id for row in actual) == sorted(row[0] for row in rows)
    for row in actual:
        size = sizes[row.source]
        target = targets[row.source]
        assert (row.source_size, row.target) == pytest.approx((size, target))
        assert math.floor(target / size) <= row.copies <= math.ceil(target / size) <= 3
        assert row.taken == row.copies * row["size"]


def test_source_mix_meets_targets_on_sample_documents(spark):
    sizes = {
        doc_id: len(split_words(text))
        for doc_id, text in load_sample_texts("sf0.1").items()
    }
    mix_pdf = source_mix(spark, data_dir("sf0.1")).toPandas()
    assert dict(zip(mix_pdf.doc_id, mix_pdf["size"], strict=True)) == sizes
    assert (
        mix_pdf.taken == mix_pdf.copies * mix_pdf["size"]
    ).all() and mix_pdf.copies.max() <= 3
    source_totals = mix_pdf.groupby("source").agg({"target": "first", "taken": "sum"})
    assert source_totals.target.sum() == pytest.approx(sum(sizes.values()))
    assert list(source_totals.taken) == pytest.approx(
        list(source_totals.target), rel=0.25
    )
