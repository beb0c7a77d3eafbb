"""Station catalogues: maintain one CSV per network and detect changes between fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, format_string, max_by, struct

from obsflow.functions.paths import safe_file_name
from obsflow.operators.records import bind_by_name, text_column_exprs
from obsflow.operators.reports import arrival_order, parse_valid_reports, report_to_csv
from obsflow.operators.sequences import with_previous
from obsflow.plans.extract.reparse import explode_report_cells
from obsflow.schemas import STATIONS
from obsflow.sources.files import write_files
from obsflow.sources.scratch import materialize, new_scratch_folder
from obsflow.sources.tables import read_table, read_text_table

# The API's station networks: manned surface, automatic, northern, ultraviolet and buoys.
NETWORKS = ("SFC", "AWS", "NKO", "UV", "BUOY")

_TRACKED_COLUMNS = ["lon_degree", "lat_degree", "stn_ko"]


def refresh_catalogues(api_responses: DataFrame, folder: str) -> DataFrame:
    """Write each network's latest valid catalogue to ``<folder>/stn_<network>_info.csv``.

    A network with no valid response keeps its existing file. ``BASIN`` is dropped from the surface network
    because the station table has no such column. Returns the written values, one row per line and field.
    """
    latest_reports = (
        parse_valid_reports(api_responses.filter("network IS NOT NULL"), ["stations"])
        .groupBy("network")
        .agg(
            max_by(struct("response_id", "names", "records"), arrival_order()).alias(
                "report"
            )
        )
    )
    field_filter = "network <> 'SFC' OR NOT get(report.names, place) <=> 'BASIN'"
    catalogues = latest_reports.selectExpr(
        "network",
        "report.response_id",
        f"filter(report.names, (name, place) -> {field_filter}) AS names",
        f"transform(report.records, record -> filter(record, (word, place) -> {field_filter})) AS records",
    )
    catalogues = materialize(catalogues, "catalogues")
    path = format_string("stn_%s_info.csv", safe_file_name(col("network")))
    write_files(
        catalogues.select(path.alias("path"), report_to_csv().alias("content")), folder
    )
    cells = explode_report_cells(catalogues, "network", "response_id")
    return cells.select("network", "row_no", "field", "field_value", "response_id")


def detect_catalogue_changes(
    fetch_runs: DataFrame, api_responses: DataFrame
) -> DataFrame:
    """Return the stations ``added``, ``removed`` or ``changed`` between a network's consecutive full catalogues.

    Runs filtered to specific stations are excluded because their catalogues are partial. A station ID can
    appear on several lines, so a station counts as changed when its set of positions and names differs.
    """
    full_runs = fetch_runs.filter("coalesce(stn_list, '') IN ('', '0')")
    catalogues = (
        parse_valid_reports(api_responses.filter("network IS NOT NULL"), ["stations"])
        .join(full_runs, "run_id", "left_semi")
        .select("network", "response_id", "fetched_at", "names", "records")
    )
    catalogues = materialize(catalogues, "catalogues")

    fetches = catalogues.select("network", "response_id", "fetched_at")
    comparison_sides = (
        with_previous(
            fetches, ["network"], "fetched_at", ["response_id"], tie=["response_id"]
        )
        .filter("previous_response_id IS NOT NULL")
        .selectExpr(
            "*",
            "stack(2, response_id, true, previous_response_id, false) AS (listed_in, is_later)",
        )
    )
    fields = [
        field
        for field in STATIONS.fields
        if field.name in ("stn_id", *_TRACKED_COLUMNS)
    ]
    records = bind_by_name(catalogues, fields, "response_id")
    station_rows = records.selectExpr(
        "response_id AS listed_in", *text_column_exprs(fields)
    )

    comparison_key = ["network", "response_id", "previous_response_id", "stn_id"]
    change_type = """CASE WHEN NOT any(in_earlier) THEN 'added'
                     WHEN NOT any(in_later) THEN 'removed'
                     WHEN any(in_earlier <> in_later) THEN 'changed' END"""
    # Consecutive catalogues compress very well, so without the hint Spark might broadcast all station rows.
    return (
        station_rows.join(comparison_sides.hint("shuffle_hash"), "listed_in")
        .groupBy(*comparison_key, *_TRACKED_COLUMNS)
        .agg(expr("any(is_later) AS in_later"), expr("any(NOT is_later) AS in_earlier"))
        .groupBy(*comparison_key)
        .agg(expr(change_type).alias("change"))
        .filter("change IS NOT NULL")
    )


def station_catalogue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest stored catalogue of each network and return the written values."""
    return refresh_catalogues(
        read_text_table(spark, data_dir, "api_responses"),
        new_scratch_folder(spark, "stations"),
    )


def station_catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between all consecutive stored catalogues."""
    return detect_catalogue_changes(
        read_table(spark, data_dir, "fetch_runs"),
        read_text_table(spark, data_dir, "api_responses"),
    )
