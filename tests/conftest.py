"""Shared pytest fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from obsflow.session import build_session
from obsflow.sources.catalog import Warehouse
from tests.awkward import build_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The suite runs many short queries, whose runtime is dominated by planning and codegen.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Tests read plans from the event log, so the listener bus must not drop events under load.
        "spark.scheduler.listenerbus.eventqueue.capacity": "1000000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone with DST so that tests catch any job that shifts wall-clock times.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Allow one retry per failed task, to mimic task retries on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a realistic sample of the input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the data folder sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Path to small input tables covering edge cases."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Path to empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))
