"""Data skew tests: no shuffle sends all rows of a hot station, or all duplicates of one observation, to a single task."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from obsflow.plain_sql import get_plain_sql
from obsflow.plans.warehouse.marts import sort_by_day, transform_surface_daily
from obsflow.queries import QUERIES
from obsflow.session import session_settings
from obsflow.sources.tables import read_table
from tests.builders import (
    NOON,
    make_df,
    make_surface_obs,
    make_marine_obs,
    make_station,
    write_tables,
)
from tests.compare import assert_same_rows, query_duckdb, get_physical_plan
from tests.events import recording

THIRD_OF_ROWS = 20_000
CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory) -> str:
    """Write skewed tables: a third of the rows are uniform, a third share one station or day, and a third duplicate one observation."""
    rng = random.Random(10)

    def generate_values(*columns: str) -> dict[str, float]:
        return {column: rng.uniform(0, 30) for column in columns}

    def make_marine_row(stn_id: int, hours: float, delay_minutes: int = 0) -> dict:
        observed_at = NOON + timedelta(hours=hours)
        measurements = generate_values(
            "lat_deg", "lon_deg", "wh_m", "wd_deg", "ws_m_s"
        ) | {"pa_hpa": rng.uniform(990, 1020)}
        return make_marine_obs(
            stn_id,
            observed_at,
            observed_at + timedelta(minutes=delay_minutes),
            stn_ko="부이",
            tw_c=hours // 9 % 30,
            **measurements,
        )

    def make_surface_row(stn: int, day_offset: int, delay_minutes: int = 0) -> dict:
        tm = date(2023, 1, 1) + timedelta(days=day_offset)
        fetched_at = NOON + timedelta(minutes=delay_minutes)
        return make_surface_obs(
            stn,
            tm,
            fetched_at,
            **generate_values("ta_avg", "ta_max", "ta_min", "hm_avg", "rn_d99"),
        )

    marine_rows = [
        row
        for n in range(THIRD_OF_ROWS)
        for row in (
            make_marine_row(n % 200, n // 200),
            make_marine_row(-1, n / 2),
            make_marine_row(-2, 0, n),
        )
    ]
    surface_rows = [
        row
        for n in range(THIRD_OF_ROWS)
        for row in (
            make_surface_row(n % 200, n // 200),
            make_surface_row(1000 + n, 0),
            make_surface_row(-2, 0, n),
        )
    ]
    return write_tables(
        tmp_path_factory.mktemp("skewed"),
        marine_obs=marine_rows,
        surface_obs=surface_rows,
    )


def get_shuffle_partition_sizes(executed_df) -> list[list[int]]:
    """Return the partition sizes in bytes for each shuffle of an already collected DataFrame."""
    stages = (
        executed_df._jdf.queryExecution()
        .executedPlan()
        .context()
        .stageCache()
        .values()
        .toList()
    )
    shuffles = (
        stage
        for stage in map(stages.apply, range(stages.size()))
        if stage.nodeName() == "ShuffleQueryStage"
    )
    return [list(shuffle.mapStats().get().bytesByPartitionId()) for shuffle in shuffles]


@pytest.mark.parametrize(
    "name",
    [
        "marine_hourly_series",
        "high_wave_episodes",
        "stuck_marine_sensors",
        "drifter_tracks",
        "wind_rose",
        "surface_revisions",
        "temperature_anomalies",
        "hottest_station_days",
    ],
)
def test_largest_partition_is_under_a_sixth_of_largest_shuffle(spark, skewed_dir, name):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        result = QUERIES[name](spark, skewed_dir)
        assert_same_rows(result, query_duckdb(skewed_dir, get_plain_sql(name)))
    partition_sizes = get_shuffle_partition_sizes(result)
    assert max(map(max, partition_sizes)) < max(map(sum, partition_sizes)) / 6


@pytest.mark.parametrize("name", ["land_sea_contrast", "marine_station_history"])
def test_refetched_readings_are_deduplicated_before_shuffle_by_period(
    spark, skewed_dir, tmp_path, name
):
    with session_settings(spark, CLUSTER_LIKE_CONF), recording(
        spark, tmp_path / "events"
    ) as events:
        assert_same_rows(
            QUERIES[name](spark, skewed_dir),
            query_duckdb(skewed_dir, get_plain_sql(name)),
        )
        assert max(map(max, events.shuffles())) < THIRD_OF_ROWS / 3


def test_skew_join_splits_hot_station_when_catalogue_is_too_large_to_broadcast(
    spark, skewed_dir
):
    # Scale the AQE thresholds for splitting skewed partitions down to the size of this table.
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, CLUSTER_LIKE_CONF | skew_join_conf):
        observations = read_table(spark, skewed_dir, "surface_obs").repartition(8)
        mart = sort_by_day(
            transform_surface_daily(
                observations,
                make_df(spark, "surface_stations", [make_station(-2, 35.0, 127.0)]),
            )
        )
        assert mart.toArrow().num_rows == 3 * THIRD_OF_ROWS
    assert "SortMergeJoin(skew=true)" in get_physical_plan(mart)
