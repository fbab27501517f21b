"""Shared pytest fixtures."""

from __future__ import annotations

import pytest

from termkin import build_session
from termkin.session import session_settings
from tests.odd_tables import generate_edge_case_tables
from tests.support import LARGE_INPUT_CONF, write_tables

# On tables this small, the JVM's optimizing JIT compiler costs more time than it saves.
_SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _SHORT_JOB_JVM_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["small", "huge"])
def either_route(request, spark):
    """Run a test with both the small-input and the large-input query plans."""
    with session_settings(spark, LARGE_INPUT_CONF if request.param == "huge" else {}):
        yield


@pytest.fixture
def as_if_huge(spark):
    with session_settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
