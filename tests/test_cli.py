"""End-to-end CLI tests, from fetching to SQL queries. The reports and the URL are fake."""

from __future__ import annotations

from functools import partialmethod

import pytest

from obsflow.cli import ACCESS_KEY_ENV_VAR, main
from obsflow.sources.http import HttpClient
from tests.builders import (
    make_response,
    make_marine_report,
    make_fetch_run,
    make_surface_report,
    write_tables,
)
from tests.compare import to_sorted_rows

CATALOGUE = """\
# STN LON   LAT    STN_SP HT HT_PA HT_TA HT_WD HT_RN STN STN_KO STN_EN FCT_ID LAW_ID BASIN
# ID  degee degree ---    m  m     m     m     m     AD  ---    ---    ---    ---    ---
  1   127.1 37.1   100    10 11    1.5   10    0.5   1   가나   Alpha  F01    500001 7
#end
"""


@pytest.fixture
def fetching(spark, tmp_path) -> list[str]:
    """Return CLI options that replay one stored run per feed into the ``work`` directory."""
    runs = [
        make_fetch_run(1, "stations"),
        make_fetch_run(2, "surface", "20240101", "20240101"),
        make_fetch_run(3, "marine", *["202401011400"] * 2),
    ]
    responses = [
        make_response(1, 1, "stations", None, CATALOGUE, network="SFC"),
        make_response(
            2, 2, "surface", "20240101", make_surface_report("20240101,1,1.5,2,0")
        ),
        make_response(
            3,
            3,
            "marine",
            "202401011400",
            make_marine_report("B, 202401011400, 7, 부이, ="),
        ),
    ]
    data_dir = write_tables(tmp_path, fetch_runs=runs, api_responses=responses)
    return [
        "--folder",
        f"{tmp_path}/work",
        "--replay",
        data_dir,
        "--runs",
        f"{data_dir}/fetch_runs.parquet",
    ]


def test_individual_commands_run_pipeline_from_reports_to_sql(
    spark, fetching, tmp_path
):
    work_dir = f"{tmp_path}/work"
    main(["catalogues", *fetching])
    main(["dictionary", "surface", *fetching])
    main(["resume", "surface", *fetching])
    main(
        [
            "merge",
            "SFC",
            f"{work_dir}/snapshots/*/surface",
            "--export",
            f"{work_dir}/export",
        ]
    )
    main(["publish", f"{work_dir}/catalogues", f"{work_dir}/stage"])
    main(["publish", f"{work_dir}/export", f"{work_dir}/stage/merged_SFC.csv"])
    tables = ["station_surface_kor", "surface_kor", "surface_kor_daily_analytics"]
    main(
        [
            "refresh",
            *tables,
            "--stage",
            f"{work_dir}/stage",
            "--warehouse",
            f"{work_dir}/warehouse",
        ]
    )
    query = 'SELECT "지역", "평균기온" FROM analytics.surface_kor_daily_analytics'
    main(
        [
            "sql",
            query,
            "--warehouse",
            f"{work_dir}/warehouse",
            "--output",
            f"{work_dir}/result",
        ]
    )
    assert to_sorted_rows(spark.read.parquet(f"{work_dir}/result")) == [("가나", 1.5)]
    (tmp_path / "same.sql").write_text(query, encoding="utf-8")
    main(
        [
            "sql",
            "--file",
            f"{tmp_path}/same.sql",
            "--warehouse",
            f"{work_dir}/warehouse",
            "--into",
            "analytics.kept",
        ]
    )
    assert to_sorted_rows(spark.table("analytics.kept")) == [("가나", 1.5)]
    assert (
        (tmp_path / "work/stage/surface/fields.txt")
        .read_text()
        .startswith("1. TM : about tm\n")
    )


def test_chain_and_query_commands_print_results(fetching, tmp_path, capsys):
    main(["chain", "marine", *fetching])
    assert "부이" in capsys.readouterr().out
    main(["query", "parse_station_reports", "--data", str(tmp_path)])
    assert "Alpha" in capsys.readouterr().out


def test_streaming_commands_process_available_data_and_terminate(
    fetching, awkward_dir, tmp_path, capsys
):
    main(["backfill", "marine", *fetching])
    main(
        [
            "ingest",
            "marine",
            f"{tmp_path}/work/snapshots",
            "--folder",
            f"{tmp_path}/ingest",
        ]
    )
    assert "run-3/marine/202401011400.csv" in capsys.readouterr().out
    main(
        [
            "stream",
            "annual-means",
            f"{awkward_dir}/surface_obs*",
            "--folder",
            f"{tmp_path}/means",
        ]
    )
    assert "|1969|" in capsys.readouterr().out


def test_fetched_responses_produce_input_table_and_data_dictionary(
    spark, tmp_path, monkeypatch
):
    line = "B, 202401011359, 7, 부이, ="
    plain_report = make_marine_report(line)
    report_with_help = make_marine_report(line, described=["1. TM : time"])

    def transport(url: str, timeout: float) -> tuple[int, str]:
        return 200, report_with_help if "help=1" in url else plain_report

    monkeypatch.setattr(
        HttpClient, "__init__", partialmethod(HttpClient.__init__, transport=transport)
    )
    monkeypatch.setenv(ACCESS_KEY_ENV_VAR, "made-up-key")  # Fake test key
    live_args = [
        "marine",
        "--folder",
        str(tmp_path),
        "--url",
        "https://weather.invalid",
    ]
    main(
        [
            "fetch",
            *live_args,
            "--start",
            "2024-01-01-14-00",
            "--end",
            "2024-01-02-14-00",
        ]
    )
    main(
        [
            "answers",
            "--folder",
            str(tmp_path),
            "--output",
            f"{tmp_path}/api_responses.parquet",
        ]
    )
    main(
        [
            "query",
            "marine_reports_to_observations",
            "--data",
            str(tmp_path),
            "--output",
            f"{tmp_path}/readings",
        ]
    )
    readings_df = spark.read.parquet(f"{tmp_path}/readings").selectExpr(
        "string(tm_kst)", "stn_id"
    )
    assert to_sorted_rows(readings_df) == [("2024-01-01 13:59:00", 7)] * 2
    main(["dictionary", *live_args])
    assert (tmp_path / "catalogues/marine/fields.txt").read_text() == "1. TM : time\n"


@pytest.mark.parametrize(
    ("end", "complaint"),
    [("2023-12-31", "reversed"), ("2024-01-02", ACCESS_KEY_ENV_VAR)],
)
def test_backfill_fails_fast_on_invalid_date_range_or_missing_api_key(
    spark, tmp_path, monkeypatch, end, complaint
):
    monkeypatch.delenv(ACCESS_KEY_ENV_VAR, raising=False)
    options = [
        "--folder",
        str(tmp_path),
        "--url",
        "https://weather.invalid",
        "--start",
        "2024-01-01",
        "--end",
        end,
    ]
    with pytest.raises(ValueError, match=complaint):
        main(["backfill", "surface", *options])
