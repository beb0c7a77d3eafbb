"""Reparse stored API responses without refetching, and quarantine the invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, when

from obsflow.functions.clock import month_start
from obsflow.operators.records import bind_by_name, explode_records, text_column_exprs
from obsflow.operators.reports import (
    FAILURE_REASONS,
    parse_valid_reports,
    is_valid_report,
    parse_reports,
)
from obsflow.schemas import MARINE, STATIONS
from obsflow.sources.scratch import materialize, new_scratch_folder
from obsflow.sources.stored import StoredTable
from obsflow.sources.tables import read_text_table

# Catalogue fields included in the cross-network station list, mapped to their output column names.
_COMMON_STATION_FIELDS = {
    "stn_id": "stn_id",
    "lon_degree": "lon",
    "lat_degree": "lat",
    "stn_ko": "stn_ko",
    "stn_en": "stn_en",
    "fct_id": "fct_id",
}


def explode_report_cells(reports: DataFrame, *columns: str) -> DataFrame:
    """Explode parsed reports to one row per data line and field, so no field is lost to a fixed schema."""
    return (
        explode_records(reports, *columns, "names")
        .selectExpr(
            *columns, "row_no", "`values`", "posexplode_outer(names) AS (place, field)"
        )
        .selectExpr(
            *columns,
            "row_no",
            "place + 1 AS field_no",
            "field",
            "nullif(`values`[place], '') AS field_value",
        )
    )


def parse_surface_report_cells(api_responses: DataFrame) -> DataFrame:
    """Parse valid surface reports into one row per value, using each report's own field names."""
    return explode_report_cells(
        parse_valid_reports(api_responses, ["surface"]), "response_id"
    )


def parse_marine_report_rows(api_responses: DataFrame) -> DataFrame:
    """Parse valid marine reports into one row per line. A positive ``surplus`` indicates misaligned fields."""
    reports = parse_valid_reports(api_responses, ["marine"]).withColumnRenamed(
        "tm", "slot"
    )
    rows = bind_by_name(reports, MARINE.fields, "response_id", "slot")
    return rows.selectExpr(
        "response_id", "row_no", "slot", *text_column_exprs(MARINE.fields), "surplus"
    )


def parse_station_report_rows(api_responses: DataFrame) -> DataFrame:
    """Parse valid catalogues into rows. A space in a name shifts later fields, making ``surplus`` positive."""
    fields = [
        field._replace(name=_COMMON_STATION_FIELDS[field.name])
        for field in STATIONS.fields
        if field.name in _COMMON_STATION_FIELDS
    ]
    rows = bind_by_name(
        parse_valid_reports(api_responses, ["stations"]),
        fields,
        "response_id",
        "network",
    )
    return rows.selectExpr(
        "response_id", "row_no", "network", *text_column_exprs(fields), "surplus"
    )


def quarantine_failures(api_responses: DataFrame, quarantine: StoredTable) -> DataFrame:
    """Write invalid responses to the quarantine table with their ``reason`` and body, and return them.

    ``recovered`` is true if the same run and slot also has a valid response, so only unrecovered failures
    need to be refetched.
    """
    validation_results = parse_reports(api_responses).select(
        "response_id",
        "run_id",
        "feed",
        "tm",
        "reason",
        when(~is_valid_report(), col("body")).alias("body"),
    )
    validation_results = materialize(validation_results, "verdicts")
    valid_slots = (
        validation_results.filter(is_valid_report())
        .selectExpr("run_id AS good_run", "tm AS good_tm")
        .distinct()
    )
    failures = (
        validation_results.filter(~is_valid_report())
        .join(valid_slots, expr("run_id = good_run AND tm <=> good_tm"), "left")
        .selectExpr(
            "response_id",
            "run_id",
            "feed",
            "tm",
            "reason",
            "good_run IS NOT NULL AS recovered",
            "body",
        )
    )
    return quarantine.replace(failures)


def summarize_monthly_outcomes(api_responses: DataFrame) -> DataFrame:
    """Count ``attempts``, valid responses (``intact``) and failures by reason, per feed and fetch month."""
    return (
        parse_reports(api_responses)
        .groupBy("feed", month_start("fetched_at").alias("month"))
        .agg(
            count("*").alias("attempts"),
            count_if(is_valid_report()).alias("intact"),
            *(
                count_if(col("reason") == reason).alias(reason)
                for reason in FAILURE_REASONS
            ),
        )
    )


def parse_surface_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all stored surface reports into one row per line and field."""
    return parse_surface_report_cells(read_text_table(spark, data_dir, "api_responses"))


def parse_marine_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all stored marine reports into one row per line."""
    return parse_marine_report_rows(read_text_table(spark, data_dir, "api_responses"))


def parse_station_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all stored station catalogues into a single DataFrame."""
    return parse_station_report_rows(read_text_table(spark, data_dir, "api_responses"))


def failed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid stored responses and return them without their bodies."""
    quarantine = StoredTable(spark, new_scratch_folder(spark, "failed-reports"))
    return quarantine_failures(
        read_text_table(spark, data_dir, "api_responses"), quarantine
    ).drop("body")


def service_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly API success and failure counts per feed, with failures broken down by reason."""
    return summarize_monthly_outcomes(read_text_table(spark, data_dir, "api_responses"))
