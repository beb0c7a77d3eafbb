"""Tests for expanding the time ranges of fetch runs into API requests."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql.functions import lit

from obsflow.plans.extract.requests import plan_requests, request_plan, build_single_run
from obsflow.plans.quality.coverage import find_missing_ranges, plan_gap_fetch_runs
from obsflow.sources.http import SERVICE_TIMEZONE
from tests.builders import make_df, make_surface_obs, make_fetch_run
from tests.compare import to_sorted_rows


def test_builds_slots_and_query_strings_for_each_feed(spark):
    runs = [
        make_fetch_run(1, "surface", "2020-02-28", "2020-03-01", stn_list="90:108"),
        make_fetch_run(
            2, "marine", "2020-01-01-14-00", "2020-01-03-13-59", stn_list=""
        ),
        make_fetch_run(3, "stations", stn_list="0"),
        make_fetch_run(4, "surface", "20200301", "20200228"),
    ]
    assert to_sorted_rows(
        plan_requests(make_df(spark, "fetch_runs", runs)).select(
            "run_id", "request_no", "query_string"
        )
    ) == [
        (1, 1, "tm=20200228&stn=90:108&disp=1&help=1"),
        (1, 2, "tm=20200229&stn=90:108&disp=1&help=1"),
        (1, 3, "tm=20200301&stn=90:108&disp=1&help=1"),
        (2, 1, "tm=202001011400&help=0"),
        (2, 2, "tm=202001021400&help=0"),
        (3, 1, "inf=SFC&stn=0&help=0"),
    ]


def test_runs_with_invalid_bounds_are_logged(spark, awkward_dir, caplog):
    request_plan(spark, awkward_dir)
    assert "14 runs have unreadable or reversed bounds" in caplog.text


def test_run_without_bounds_defaults_to_current_minute(spark):
    start_minute = f"{datetime.now(SERVICE_TIMEZONE):%Y%m%d%H%M}"
    (request,) = plan_requests(build_single_run(spark, "marine")).collect()
    assert (
        start_minute <= request.slot <= f"{datetime.now(SERVICE_TIMEZONE):%Y%m%d%H%M}"
    )


def test_run_id_is_deterministic_for_a_range(spark):
    first_run, same_range_run, other_range_run = (
        build_single_run(spark, "surface", "20240101", end).first()
        for end in ("20240102",) * 2 + (None,)
    )
    assert first_run.run_id == same_range_run.run_id != other_range_run.run_id


def test_gap_runs_request_exactly_the_missing_days(spark):
    days_by_station = {1: (1, 4), 2: (1, 4), 150: (1, 4), 3: (1, 2, 4)}
    rows = [
        make_surface_obs(stn, date(2024, 1, day))
        for stn, days in days_by_station.items()
        for day in days
    ]
    runs = plan_gap_fetch_runs(
        find_missing_ranges(make_df(spark, "surface_obs", rows)),
        lit("2024-02-01 09:00"),
    )
    assert runs.dtypes == make_df(
        spark, "fetch_runs", []
    ).dtypes and runs.first().submitted_at == datetime(2024, 2, 1, 9)
    requests = plan_requests(runs)
    assert sorted(
        row.query_string.removesuffix("&disp=1&help=1") for row in requests.collect()
    ) == [
        "tm=20240102&stn=150",
        "tm=20240102&stn=1:2",
        "tm=20240103&stn=150",
        "tm=20240103&stn=1:2",
        "tm=20240103&stn=3",
    ]
