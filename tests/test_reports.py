"""Tests for parsing the three report formats. All reports are synthetic, and some are deliberately malformed."""

from __future__ import annotations

from obsflow.operators.reports import FAILURE_REASONS, parse_reports
from obsflow.plans.extract.reparse import quarantine_failures
from obsflow.sources.service import read_saved_reports
from obsflow.sources.stored import StoredTable
from tests.builders import (
    make_response,
    make_df,
    make_marine_report,
    make_station_report,
    make_surface_report,
    write_text_files,
)
from tests.compare import to_sorted_rows


def parse_report(spark, feed: str, body: str):
    return parse_reports(
        make_df(spark, "api_responses", [make_response(1, 1, feed, None, body)])
    ).first()


def test_surface_values_are_split_on_commas_without_trimming(spark):
    report = parse_report(
        spark,
        "surface",
        make_surface_report("20240101, 1,,=", names=["TM", "STN", "TA_AVG"]),
    )
    assert report.reason is None
    assert (report.names, report.records) == (
        ["TM", "STN", "TA_AVG"],
        [["20240101", " 1", "", "="]],
    )


def test_marine_parsing_strips_commas_and_first_and_last_tokens(spark):
    report = parse_report(
        spark,
        "marine",
        make_marine_report("B, 202401011400,  7,\t부이, =").replace("\n", "\r\n"),
    )
    assert (report.names, report.records) == (
        ["TM_KST", "STN_ID", "STN_KO"],
        [["202401011400", "7", "부이"]],
    )


def test_station_column_names_omit_placeholder_units(spark):
    report = parse_report(
        spark,
        "stations",
        make_station_report("1 127.0 35.0 가 Ga 7 F1", "2 a line with # is a comment"),
    )
    assert report.reason == "no_header"
    report = parse_report(
        spark, "stations", make_station_report("1 127.0 35.0 가 Ga 7 F1")
    )
    assert report.names == [
        "STN_ID",
        "LON_degee",
        "LAT_degree",
        "STN_KO",
        "STN_EN",
        "BASIN",
        "FCT_ID",
    ]


def test_quarantine_stores_each_failure_with_its_reason_and_body(spark, tmp_path):
    valid_body = make_surface_report("20240101,1,1,2,0")
    failures = [
        make_response(1, 1, "surface", "20240101", None, status=None),
        make_response(2, 1, "surface", "20240102", valid_body, status=400),
        make_response(3, 1, "surface", "20240102", "<html>closed</html>"),
        make_response(
            4, 1, "surface", "20240102", make_surface_report(names=["TM", "TM"])
        ),
        make_response(
            5,
            2,
            "surface",
            "20240101",
            make_surface_report("20240101,1,1,2,0", "20240101,2"),
        ),
    ]
    quarantine = StoredTable(spark, str(tmp_path))
    retry = make_response(6, 1, "surface", "20240101", valid_body)
    quarantine_failures(make_df(spark, "api_responses", [*failures, retry]), quarantine)
    assert to_sorted_rows(
        quarantine.read().select("response_id", "reason", "recovered", "body")
    ) == [
        (failure["response_id"], reason, reason == "no_answer", failure["body"])
        for failure, reason in zip(failures, FAILURE_REASONS, strict=True)
    ]


def test_parses_saved_reports_with_byte_order_mark(spark, tmp_path):
    folder = write_text_files(
        tmp_path, {"day.txt": "\ufeff" + make_surface_report("20240101,1,1,2,0")}
    )
    assert parse_reports(
        read_saved_reports(spark, folder, "surface")
    ).first().records == [["20240101", *"1120"]]
