"""Tests for sampling and sharding."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from termkin.operators.sampling import poisson_quantile, sample_to_sizes
from termkin.plans.catalog import corpus_shards
from tests.support import to_sorted_rows, write_tables


def create_sequential_corpus(spark, n_rows: int):
    return spark.range(n_rows).selectExpr("string(id) AS doc_id", "'x' AS text")


def test_sample_depends_on_seed_but_not_partitioning(spark):
    corpus_df = create_sequential_corpus(spark, 500)
    sample = to_sorted_rows(sample_to_sizes(corpus_df, [200]))
    assert to_sorted_rows(sample_to_sizes(corpus_df.repartition(7), [200])) == sample
    assert to_sorted_rows(sample_to_sizes(corpus_df, [200], seed=1)) != sample


@pytest.mark.parametrize("n_rows", [1, 300, 50_000])
def test_sample_sizes_approximate_targets(spark, n_rows):
    samples_df = sample_to_sizes(create_sequential_corpus(spark, n_rows), [400, 10_000])
    sizes = dict(samples_df.groupBy("target_size").count().collect())
    assert sizes == {
        400: pytest.approx(400, abs=80),
        10_000: pytest.approx(10_000, abs=400),
    }


def test_poisson_quantile_boundary_values(spark):
    draws = [0.0, 0.36, 0.37, 0.73, 0.74, 1 - 2**-32]
    counts = (
        spark.range(1)
        .select(*(poisson_quantile(F.lit(draw), 1.0) for draw in draws))
        .first()
    )
    assert list(counts) == [0, 0, 1, 1, 2, 12]


def test_sample_sizes_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        sample_to_sizes(create_sequential_corpus(spark, 1), [0])


@pytest.mark.parametrize("n_shards", [3, 8])
def test_shards_are_balanced_and_complete_with_mostly_duplicate_rows(
    spark, tmp_path, n_shards
):
    books = [("same", "")] * 700 + [(str(n), " ") for n in range(300)]
    rows = [
        {"isbn": isbn, "title": title}
        for isbn, title in [*books, ("1", None), (None, "x")]
    ]
    sharded_rows = corpus_shards(
        spark, write_tables(tmp_path, books=rows), n_shards=n_shards
    ).collect()
    assert Counter((row.isbn, row.title) for row in sharded_rows) == Counter(books)
    sizes = Counter(row.shard for row in sharded_rows)
    assert sizes == {
        shard: pytest.approx(1000 / n_shards, abs=5) for shard in range(n_shards)
    }
