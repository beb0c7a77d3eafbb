"""Tests for deduplicating readings to the latest fetch in a shuffle by station and period, using synthetic data."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql.functions import to_date

from obsflow.operators import versions
from obsflow.operators.versions import sea_readings
from obsflow.plain_sql import get_plain_sql
from obsflow.plans.marine.tracks import build_station_history
from obsflow.queries import QUERIES
from obsflow.session import session_settings
from tests.builders import (
    NOON,
    make_date_range,
    make_df,
    make_surface_obs,
    make_marine_obs,
    make_station,
    write_tables,
)
from tests.compare import assert_same_rows, query_duckdb, to_sorted_rows
from tests.events import recording

PERIOD_QUERIES = ["land_sea_contrast", "marine_station_history"]


def hours_after_noon(hours: int):
    return NOON + timedelta(hours=hours)


@pytest.mark.parametrize(
    "busy_rows", [100, 3, 0], ids=["no group is busy", "one is", "all are"]
)
def test_partitioning_by_period_does_not_change_dedup_of_edge_cases(
    spark, monkeypatch, busy_rows
):
    monkeypatch.setattr(versions, "_BUSY_ROWS", busy_rows)
    null_key_rows = [
        make_marine_obs(None, NOON, tw_c=1.0),
        make_marine_obs(1, None, NOON, tw_c=1.0),
    ]
    revised = 2 * [
        make_marine_obs(1, NOON, tw_c=2.0),
        make_marine_obs(1, NOON, hours_after_noon(500), tw_c=3.0),
    ]
    retracted = [
        make_marine_obs(2, NOON, hours_after_noon(1)),
        make_marine_obs(2, NOON, tw_c=4.0),
    ]
    df = make_df(
        spark,
        "marine_obs",
        [
            *null_key_rows,
            *revised,
            *retracted,
            make_marine_obs(1, hours_after_noon(12), tw_c=5.0),
        ],
    )
    by_day_df = sea_readings(df, "tw_c", period=to_date("tm_kst"))
    expected = [(1, NOON, 3.0), (1, hours_after_noon(12), 5.0), (2, NOON, None)]
    assert to_sorted_rows(sea_readings(df, "tw_c")) == expected
    assert to_sorted_rows(by_day_df) == [
        (stn_id, ts, value, ts.date()) for stn_id, ts, value in expected
    ]


def test_empty_input_with_period_returns_no_rows(spark):
    assert sea_readings(
        make_df(spark, "marine_obs", []), "tw_c", period=to_date("tm_kst")
    ).isEmpty()


@pytest.mark.parametrize("name", PERIOD_QUERIES)
def test_results_match_reference_when_all_groups_are_treated_as_skewed(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(versions, "_BUSY_ROWS", 0)
    assert_same_rows(
        QUERIES[name](spark, awkward_dir),
        query_duckdb(awkward_dir, get_plain_sql(name)),
    )


@pytest.mark.parametrize("name", PERIOD_QUERIES)
def test_period_queries_shuffle_readings_once(spark, tmp_path, name):
    buoy_attrs = {"stn_ko": "부이", "lat_deg": 35.0, "lon_deg": 127.1}
    timestamps = [hours_after_noon(hours) for hours in range(0, 24 * 60, 3)]
    readings = [
        make_marine_obs(stn_id, ts, tw_c=float(ts.hour), **buoy_attrs)
        for ts in timestamps
        for stn_id in range(200)
    ]
    surface_rows = [
        make_surface_obs(1, day, ta_avg=10.0)
        for day in make_date_range(NOON.date(), 60)
    ]
    folder = write_tables(
        tmp_path,
        marine_obs=readings,
        surface_obs=surface_rows,
        surface_stations=[make_station(1, 35.0, 127.0)],
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, no_coalesce_conf), recording(
        spark, tmp_path / "events"
    ) as events:
        assert_same_rows(
            QUERIES[name](spark, folder), query_duckdb(folder, get_plain_sql(name))
        )
        assert len(readings) <= sum(map(sum, events.shuffles())) < 1.3 * len(readings)


def test_station_history_spans_weeks_and_skips_duplicate_superseded_and_invalid_rows(
    spark,
):
    def make_reading(
        hours: int,
        name: str | None,
        delay: int = 0,
        stn_id: int | None = 1,
        lat: float | None = 35.0,
    ) -> dict:
        return make_marine_obs(
            stn_id,
            hours_after_noon(hours),
            hours_after_noon(hours + delay),
            stn_ko=name,
            lat_deg=lat,
            lon_deg=127.0,
        )

    duplicated = 2 * [
        make_reading(0, "가"),
        make_reading(900, "가"),
        make_reading(901, "나"),
        make_reading(2000, "가"),
    ]
    revised = [make_reading(200, "나"), make_reading(200, "가", delay=700)]
    retracted = [make_reading(400, "나"), make_reading(400, None, delay=1)]
    invalid = [
        make_reading(1, "나", stn_id=None),
        make_reading(2, "나") | {"tm_kst": None},
        make_reading(3, "나", lat=None),
    ]
    history_df = build_station_history(
        make_df(spark, "marine_obs", [*duplicated, *revised, *retracted, *invalid])
    )
    assert to_sorted_rows(
        history_df.select(
            "stn_id", "version", "stn_ko", "valid_from", "valid_to", "readings"
        )
    ) == [
        (1, 1, "가", NOON, hours_after_noon(901), 3),
        (1, 2, "나", hours_after_noon(901), hours_after_noon(2000), 1),
        (1, 3, "가", hours_after_noon(2000), None, 1),
    ]
