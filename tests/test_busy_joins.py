"""Tests that joins and pair generation spread skewed keys across tasks in a session with Spark's defaults."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from obsflow.operators import joins
from obsflow.operators.components import find_component_roots
from obsflow.plain_sql import get_plain_sql
from obsflow.queries import QUERIES
from tests.builders import (
    NOON,
    make_response,
    make_date_range,
    make_surface_obs,
    make_fetch_run,
    make_station,
    make_surface_report,
    write_tables,
)
from tests.compare import assert_same_rows, query_duckdb
from tests.events import EventRecording, recording

ROWS, TASKS = 1500, 16
# Disable broadcast joins and partition coalescing, and scale the partition split thresholds down to the test tables.
CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": TASKS,
    "spark.sql.files.maxPartitionBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.files.maxPartitionNum": TASKS,
}


@pytest.fixture
def cluster(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    session = spark.newSession()
    for name, value in CLUSTER_LIKE_CONF.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write skewed input tables and return their directory.

    A third of the responses share one run and another third share one run and slot. One observation key
    and one station group are similarly skewed.
    """
    rng = random.Random(13)
    slots = [f"{day:%Y%m%d}" for day in make_date_range(date(2015, 1, 1), ROWS)]
    runs = [
        make_fetch_run(n, "surface", slots[0], slots[0] if n else slots[-1])
        for n in range(ROWS + 2)
    ]
    responses, observations, stations = [], [], []
    for n, slot in enumerate(slots):
        for request_key in [
            (0, "surface", slot),
            (1, "surface", slots[0]),
            (n + 2, "surface", slots[0]),
        ]:
            report = make_surface_report(f"{slot},{n},{rng.random()},2,0")
            responses.append(
                make_response(
                    len(responses),
                    *request_key,
                    report,
                    status=500 if request_key[0] == 1 else 200,
                )
            )
        for stn in (-1, n, n):
            observations.append(
                make_surface_obs(
                    stn,
                    NOON.date(),
                    NOON + timedelta(minutes=len(observations)),
                    ta_avg=rng.random(),
                )
            )
        row, column = divmod(n, 50)
        stations += [
            make_station(2 * n, row * 0.07, column * 0.07),
            make_station(2 * n + 1, 10.0 + row, 10.0 + column),
        ]
    tables = {
        "fetch_runs": runs,
        "api_responses": responses,
        "surface_obs": observations,
        "surface_stations": stations,
    }
    return write_tables(
        tmp_path_factory.mktemp("busy"), row_group_size=ROWS // 8, **tables
    )


def assert_no_join_skew(events: EventRecording) -> None:
    task_rows_by_join = {
        node["simpleString"]: events.per_task(node)
        for node in events.nodes("SortMergeJoin")
    }
    assert any(sum(rows) >= ROWS for rows in task_rows_by_join.values())
    excess_rows_by_join = {
        join: max(rows) - sum(rows) / TASKS
        for join, rows in task_rows_by_join.items()
        if rows
    }
    assert {
        join: excess
        for join, excess in excess_rows_by_join.items()
        if excess > ROWS / 2
    } == {}


@pytest.mark.parametrize(
    "name",
    [
        "surface_backfill",
        "backfill_resume",
        "failed_reports",
        "surface_revisions",
        "surface_daily_mart",
        "station_groups",
    ],
)
def test_query_joins_split_skewed_keys(cluster, busy_dir, tmp_path, name):
    with recording(cluster, tmp_path / "events") as events:
        assert QUERIES[name](cluster, busy_dir).toArrow().num_rows
        assert_no_join_skew(events)


def test_connected_components_split_edges_of_high_degree_vertex(cluster, tmp_path):
    edges_df = cluster.range(2, ROWS + 2, 1, TASKS).selectExpr(
        f"stack(3, 1L, id, 0L, 1L, -id, -id - {ROWS}) AS (a, b)"
    )
    with recording(cluster, tmp_path / "events") as events:
        assert find_component_roots(edges_df).filter("root = 0").count() == ROWS + 1
        assert_no_join_skew(events)


def test_dense_area_pair_generation_is_spread_across_tasks(spark, tmp_path):
    rng, num_stations = random.Random(14), 500
    stations = [
        make_station(stn, 35 + rng.random() / 50, 127 + rng.random() / 50)
        for stn in range(num_stations)
    ]
    january = make_date_range(NOON.date(), 31)
    observations = [
        make_surface_obs(stn, day, ta_avg=rng.randint(0, 99) / 4)
        for stn in range(num_stations)
        for day in january
    ]
    data_dir = write_tables(
        tmp_path, surface_obs=observations, surface_stations=stations
    )
    with recording(spark, tmp_path / "events") as events:
        result_df = QUERIES["station_correlations"](spark, data_dir)
        assert_same_rows(
            result_df, query_duckdb(data_dir, get_plain_sql("station_correlations"))
        )
        pair_counts = max(
            (events.per_task(node) for node in events.nodes("Join ")), key=sum
        )
    assert (
        sum(pair_counts) == num_stations * (num_stations - 1) / 2
        and len(pair_counts) >= 6
        and max(pair_counts) < sum(pair_counts) / 3
    )
