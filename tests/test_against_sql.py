"""Tests that every deterministic job matches its reference SQL query."""

from __future__ import annotations

import importlib
import importlib.util

import pytest

from termkin.cli import discover_jobs
from tests.support import assert_same_table, data_dir, run_sql


def _collect_reference_queries() -> dict[str, str]:
    queries = {}
    for name, job in discover_jobs().items():
        if importlib.util.find_spec(f"{job.__module__}_sql"):
            module = importlib.import_module(f"{job.__module__}_sql")
            if hasattr(module, name.upper()):
                queries[name] = getattr(module, name.upper())
    return queries


REFERENCE_QUERIES = _collect_reference_queries()


def mark_exhaustive_except(job_names: list[str]) -> list:
    """Return pytest parameters for all jobs, marking those not in ``job_names`` as exhaustive."""
    exhaustive_jobs = [name for name in REFERENCE_QUERIES if name not in job_names]
    return [
        *job_names,
        *(pytest.param(name, marks=pytest.mark.exhaustive) for name in exhaustive_jobs),
    ]


def assert_job_matches_sql(spark, job_name: str, input_dir: str) -> int:
    expected = run_sql(REFERENCE_QUERIES[job_name], input_dir)
    assert_same_table(discover_jobs()[job_name](spark, input_dir).toArrow(), expected)
    return expected.num_rows


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_sql_on_edge_cases(spark, odd_dir, name):
    assert assert_job_matches_sql(spark, name, odd_dir) > 0


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_job_matches_sql(spark, name, empty_dir)
