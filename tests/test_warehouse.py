"""Tests for data marts, table refreshes, SQL access and end-to-end pipelines."""

from __future__ import annotations

import logging
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from obsflow.plans.warehouse import marts
from obsflow.plans.warehouse.adhoc import run_sql
from obsflow.plans.warehouse.chains import run_surface_pipeline
from obsflow.plans.warehouse.refresh import refresh_tables, summarize_tables
from obsflow.plans.warehouse.tables import (
    ANNUAL_TEMPERATURE,
    MARINE_DAILY,
    SURFACE_DAILY,
    TABLES,
)
from obsflow.schemas import MARINE, STATIONS, SURFACE
from obsflow.session import session_settings
from obsflow.sources.catalog import MissingTableError, Warehouse
from obsflow.sources.service import RecordedService
from obsflow.sources.tables import read_table
from tests.builders import (
    make_response,
    make_csv_line,
    make_df,
    make_surface_obs,
    make_fetch_run,
    make_station,
    make_surface_report,
    write_text_files,
)
from tests.compare import to_sorted_rows
from tests.faults import stopping_before_commit

EXPECTED_SUMMARY = [
    ("marine_kor", 1, 0, 3.0),
    ("marine_kor_daily_analytics", 1, None, 3.0),
    ("station_surface_kor", 2, 0, None),
    ("surface_kor", 1, 1, 1.0),
    ("surface_kor_annualy_temperature", 1, None, None),
    ("surface_kor_daily_analytics", 2, None, 1.0),
]


@pytest.fixture(scope="module")
def stage(tmp_path_factory) -> str:
    lines_by_layout = {
        STATIONS: [make_csv_line(STATIONS, stn_id="1")] * 2,
        SURFACE: [
            make_csv_line(
                SURFACE, tm="20240101", stn="1", ta_avg="1", ta_max="2", ta_min="0"
            ),
            "too short",
        ],
        MARINE: [make_csv_line(MARINE, tm_kst="20240101", tw_c="12.5", ta_c="3")],
    }
    files = {
        layout.staged_name: "\n".join(["header", *lines])
        for layout, lines in lines_by_layout.items()
    }
    return write_text_files(tmp_path_factory.mktemp("stage"), files)


@pytest.fixture(scope="module")
def built(spark, stage, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    refresh_tables(warehouse, stage)
    return warehouse


def test_annual_trend_matches_hand_computed_values(spark, warehouse):
    daily_temps = [
        (2015, 1, 15.0, 10.0, 5.0),
        (2015, 1, 15.0, 10.0, 5.0),
        (2015, 2, 18.0, 10.1, -20.0),  # Kept: the lower bound is inclusive
        (2015, 2, 15.0, -99.0, 5.0),
        (2016, 1, -10.0, -15.0, -20.1),
        (
            2016,
            1,
            None,
            10.0,
            5.0,
        ),  # Both 2016 rows are filtered out, so 2017 is compared with 2015
        (2017, 1, 14.0, 10.0, 4.0),
        (2017, 1, 14.0, 10.1, 4.0),
        (
            2017,
            9,
            17.0,
            10.1,
            7.0,
        ),  # Kept despite having no match in the stations table
    ]
    rows = [
        make_surface_obs(stn, date(y, 1, 1), ta_max=high, ta_avg=mean, ta_min=low)
        for y, stn, high, mean, low in daily_temps
    ]
    stations_df = make_df(
        spark,
        "surface_stations",
        [make_station(1, 35.0, 127.0), make_station(2, 36.0, 128.0)],
    )
    marts.build_surface_daily(
        warehouse, make_df(spark, "surface_obs", rows), stations_df
    )
    # The mean rose by 0.03. Rounding before subtracting would give 0.04.
    assert [tuple(row) for row in marts.build_annual_trend(warehouse).collect()] == [
        (2015, 16.0, 10.03, -3.33, 0.0, 0.0, 0.0),
        (2017, 15.0, 10.07, 5.0, -1.0, 0.03, 8.33),
    ]


def test_daily_mart_is_written_sorted_by_date_with_nulls_last(
    spark, warehouse, awkward_dir
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        marts.build_marine_daily(
            warehouse, read_table(spark, awkward_dir, "marine_obs")
        )
    part_files = sorted(
        Path(warehouse.table(MARINE_DAILY).location().removeprefix("file://")).glob(
            "*.parquet"
        )
    )
    days = [
        day
        for path in part_files
        for day in pq.read_table(path)["관측시각"].to_pylist()
    ]
    assert len(part_files) > 1 and None in days
    assert days == sorted(days, key=lambda day: day or date.max)


@pytest.mark.parametrize(
    ("mart", "columns"),
    [
        (
            SURFACE_DAILY,
            "관측시각,Station,지역,경도,위도,평균기온,최고기온,최저기온,평균습도,강수량",
        ),
        (MARINE_DAILY, "관측시각,ID,지점,경도,위도,해수면 온도,기온,습도"),
        (
            ANNUAL_TEMPERATURE,
            "year,최고기온,평균기온,최저기온,최고기온 변화량,평균기온 변화량,최저기온 변화량",
        ),
    ],
)
def test_mart_columns_use_display_names(built, mart, columns):
    assert run_sql(built, f"SELECT * FROM {mart}").columns == columns.split(",")


def test_rerunning_interrupted_refresh_matches_clean_run(
    built, warehouse, stage, caplog
):
    with caplog.at_level(logging.INFO, "obsflow"), stopping_before_commit(
        "surface_kor_daily_analytics"
    ):
        refresh_tables(warehouse, stage)
    log_entries = [
        record.message.split()
        for record in caplog.records
        if record.name.endswith("journal")
    ]
    status_by_table = {tokens[5].rstrip(":"): tokens[0] for tokens in log_entries}
    assert status_by_table == dict.fromkeys(TABLES[:-1], "succeeded") | {
        SURFACE_DAILY: "failed"
    }
    refresh_tables(warehouse, stage)
    assert (
        to_sorted_rows(summarize_tables(warehouse))
        == to_sorted_rows(summarize_tables(built))
        == EXPECTED_SUMMARY
    )


def test_refresh_by_name_requires_known_tables_and_upstream_dependencies(
    warehouse, stage
):
    with pytest.raises(MissingTableError, match="raw_data.marine_kor"):
        refresh_tables(warehouse, stage, ["marine_kor_daily_analytics"])
    with pytest.raises(ValueError, match="Unknown table"):
        refresh_tables(warehouse, stage, ["marine"])
    refresh_tables(
        warehouse, stage, ["marine_kor_daily_analytics", "RAW_DATA.marine_kor"]
    )
    assert to_sorted_rows(summarize_tables(warehouse)) == EXPECTED_SUMMARY[:2]


def test_run_sql_resolves_all_tables_and_double_quoted_identifiers(spark, built):
    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM {table}) AS rows_{index}"
        for index, table in enumerate(TABLES)
    )
    statement = f'SELECT "해수면 온도", {count_subqueries} FROM ANALYTICS.marine_kor_daily_analytics;'
    assert to_sorted_rows(run_sql(built, statement)) == [(12.5, 2, 1, 1, 2, 1, 1)]
    assert spark.sql('SELECT "text again"').first()[0] == "text again"


def test_materialized_result_survives_catalog_drop_and_can_overwrite_itself(
    spark, warehouse
):
    run_sql(warehouse, 'SELECT 1 AS "첫 번째"', into="ANALYTICS.own")
    spark.sql("DROP TABLE analytics.own")
    run_sql(
        warehouse,
        'SELECT "첫 번째" + 1 AS next FROM analytics.own',
        into="analytics.own",
    )
    assert to_sorted_rows(run_sql(warehouse, "SELECT next FROM analytics.own")) == [
        (2,)
    ]
    with pytest.raises(ValueError, match="database.table"):
        run_sql(warehouse, "SELECT 1", into="../elsewhere")


def test_each_statement_is_logged_with_status_and_duration(built, caplog):
    with caplog.at_level(logging.INFO, "obsflow"):
        run_sql(built, "SHOW TABLES IN raw_data")
        with pytest.raises(AnalysisException):
            run_sql(built, 'SELECT "no such column" FROM raw_data.marine_kor')
    success_message, failure_message = (
        record.message for record in caplog.records if record.name.startswith("obsflow")
    )
    assert success_message.startswith("succeeded in ") and success_message.endswith(
        " s: SHOW TABLES IN raw_data"
    )
    assert (
        failure_message.startswith("failed after ")
        and "no such column" in failure_message
    )


def test_pipeline_interrupted_at_each_stage_loads_records_exactly_once(spark, tmp_path):
    runs_df = make_df(
        spark, "fetch_runs", [make_fetch_run(1, "surface", "20231231", "20240101")]
    )
    responses = [
        make_response(
            1,
            1,
            "surface",
            "20231231",
            make_surface_report("20231231,1,1,2,0", "20231231,2,***,2,0"),
        ),
        make_response(
            2, 1, "surface", "20240101", make_surface_report("20240101,1,2,4,-1")
        ),
    ]
    inputs = (
        runs_df,
        make_df(spark, "surface_stations", []),
        RecordedService(make_df(spark, "api_responses", responses)),
    )
    for output in (
        "export/merged_SFC.csv",
        "stage/merged_SFC.csv",
        "surface_kor",
        "annualy_temperature",
    ):
        with stopping_before_commit(output):
            run_surface_pipeline(*inputs, str(tmp_path))
    trend_df = run_surface_pipeline(*inputs, str(tmp_path))
    assert to_sorted_rows(trend_df) == [
        (2023, 2.0, 1.0, 0.0, 0.0, 0.0, 0.0),
        (2024, 4.0, 2.0, -1.0, 2.0, 1.0, -1.0),
    ]
    assert ("surface_kor", 2, 1, 1.5) in to_sorted_rows(
        summarize_tables(Warehouse(spark, str(tmp_path / "warehouse")))
    )
