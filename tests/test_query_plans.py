"""Tests for physical plan properties that matter at scale."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from termkin.cli import discover_jobs
from tests.support import get_physical_plan


def get_job_plans(spark, job_name: str, input_dir: str) -> str:
    """Run a job and return the concatenated physical plans of its Parquet writes and its result."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        plans.append(get_physical_plan(discover_jobs()[job_name](spark, input_dir)))
    return "".join(plans)


@pytest.mark.parametrize(
    "name", ["document_recommendations", "every_book_top10", "vendor_scores"]
)
def test_plans_use_only_equi_joins_and_no_python_udfs(
    spark, odd_dir, either_route, name
):
    plans = get_job_plans(spark, name, odd_dir)
    assert "Join" in plans
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plans
    )


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, odd_dir):
    plans = get_job_plans(spark, "title_term_counts", odd_dir)
    assert "ReadSchema: struct<isbn:string,title:string>" in plans
    assert "PushedFilters: [IsNotNull(isbn), IsNotNull(title)]" in plans


def test_top_k_limit_is_applied_before_shuffle(spark, odd_dir):
    assert "TakeOrderedAndProject" in get_job_plans(
        spark, "example_book_top10", odd_dir
    )
    assert "row_number(), 10, Partial" in get_job_plans(
        spark, "cold_customer_suggestions", odd_dir
    )


def test_similarity_pairs_use_single_tile_join_without_pair_aggregation(spark, odd_dir):
    plans = get_job_plans(spark, "title_similarity_pairs", odd_dir)
    assert len(re.findall(r"Condition : .*doc_id1#\d+ < doc_id2", plans)) == 1
    assert not re.search(r"(Aggregate|Exchange)\nInput .*id1#.*id2#", plans)
    assert not re.search("Python|Arrow|Pandas", plans)
