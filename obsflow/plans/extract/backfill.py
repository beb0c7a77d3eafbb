"""Backfill date ranges into one CSV snapshot per time slot, with no gaps within a run."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, format_string, length, size, when

from obsflow.operators.records import bind_by_name, text_column_exprs
from obsflow.operators.reports import (
    OBSERVATION_FEEDS,
    is_valid_report,
    parse_reports,
    report_to_csv,
)
from obsflow.plans.extract.requests import SLOT_DIGITS, plan_requests
from obsflow.schemas import MARINE, SURFACE, Layout
from obsflow.sources.files import write_files
from obsflow.sources.scratch import materialize, new_scratch_folder
from obsflow.sources.service import UNLIMITED_SLOTS, RecordedService, Service
from obsflow.sources.snapshots import split_csv_files
from obsflow.sources.stored import StoredTable
from obsflow.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillResult:
    """The outputs of a backfill."""

    snapshot_folders: str
    """Glob pattern matching the snapshot directories."""
    rows: DataFrame
    """``run_id``, ``slot``, ``row_no`` and the feed's fields as strings, for each data line written."""
    stops: DataFrame
    """``run_id``, ``feed``, ``failed_no``, ``failed_slot`` and ``reason`` of each run's first failure."""


def run_backfill(
    fetch_runs: DataFrame, layout: Layout, service: Service, output_dir: str
) -> BackfillResult:
    """Fetch the runs of one feed and write ``<output_dir>/snapshots/run-<id>/<feed>/<slot>.csv``.

    All runs are fetched together, in batches of slots sized by ``service.waves()``. Each batch is written before the
    next is requested, and failed runs are excluded from later batches. A run's snapshots end before its first failed
    slot, so the range on disk is always contiguous. A rerun overwrites only its own runs' snapshots and failure records.
    """
    runs = fetch_runs.filter(col("feed") == layout.feed)
    failures_table = StoredTable(
        fetch_runs.sparkSession, f"{output_dir}/stops/{layout.feed}"
    )
    requests = plan_requests(runs)
    offset = 0
    batches = []
    for batch_size in service.waves():
        batch_requests = requests.filter(col("request_no") <= offset + batch_size)
        reports = build_snapshots(
            parse_reports(service.ask(batch_requests), [layout.feed])
        )
        new_failures = get_first_failures(reports)
        stored_failures = failures_table.read(like=new_failures)
        retained_failures = (
            stored_failures
            if batches
            else stored_failures.join(runs, "run_id", "left_anti")
        )
        failures = failures_table.replace(new_failures.unionByName(retained_failures))
        reports_with_cutoff = reports.join(
            failures.select("run_id", "failed_no"), "run_id", "left"
        )
        batches.append(
            reports_with_cutoff.filter("failed_no IS NULL OR request_no < failed_no")
        )
        num_written = write_run_snapshots(batches[-1], output_dir)
        log.info(
            "Wrote %d %s snapshots; runs that stopped are in %s",
            num_written,
            layout.feed,
            failures_table.location(),
        )

        offset += batch_size
        requests = plan_requests(runs.join(failures, "run_id", "left_anti")).filter(
            col("request_no") > offset
        )
        if batch_size == UNLIMITED_SLOTS or requests.isEmpty():
            break
    records = bind_by_name(
        split_csv_files(reduce(DataFrame.unionByName, batches)),
        layout.fields,
        "run_id",
        "slot",
    )
    rows = records.selectExpr(
        "run_id", "slot", "row_no", *text_column_exprs(layout.fields)
    )
    return BackfillResult(
        f"{output_dir}/snapshots/*/{layout.feed}",
        rows,
        failures.join(runs, "run_id", "left_semi"),
    )


def build_snapshots(reports: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Materialize the parsed reports, adding the ``data_lines`` count and CSV ``file_text`` for each valid one."""
    snapshot_cols = [
        when(is_valid_report(), size("records")).alias("data_lines"),
        when(is_valid_report(), report_to_csv()).alias("file_text"),
    ]
    return materialize(
        reports.select(
            "run_id",
            "request_no",
            "feed",
            "slot",
            "reason",
            *passthrough_cols,
            *snapshot_cols,
        ),
        "reports",
    )


def get_first_failures(reports: DataFrame) -> DataFrame:
    """Return each run's first slot without a valid report, with the failure reason."""
    failure = expr("struct(request_no AS failed_no, slot AS failed_slot, reason)")
    first_failures = (
        reports.filter(~is_valid_report())
        .groupBy("run_id", "feed")
        .agg(F.min(failure).alias("failure"))
    )
    return first_failures.select("run_id", "feed", "failure.*")


def write_run_snapshots(
    reports: DataFrame, output_dir: str, *, keep_existing: bool = False
) -> int:
    """Write each report's ``file_text`` to the snapshot file for its run and slot."""
    path = format_string("run-%d/%s/%s.csv", "run_id", "feed", "slot")
    files = reports.select(path.alias("path"), col("file_text").alias("content"))
    return write_files(files, f"{output_dir}/snapshots", keep_existing=keep_existing)


def load_recorded_service(
    spark: SparkSession, data_dir: str, layout: Layout
) -> RecordedService:
    """Return a service that replays the API responses in ``data_dir``, pre-filtered to this feed's slot format."""
    responses = read_table(spark, data_dir, "api_responses")
    return RecordedService(responses.filter(length("tm") == SLOT_DIGITS[layout.feed]))


def surface_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the surface runs from recorded API responses and return the snapshot rows."""
    return _replay_backfill(spark, data_dir, SURFACE).rows


def marine_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the marine runs from recorded API responses and return the snapshot rows."""
    return _replay_backfill(spark, data_dir, MARINE).rows


def backfill_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first failed slot and failure reason of each surface or marine run, without writing snapshots."""
    runs = read_table(spark, data_dir, "fetch_runs").filter(
        col("feed").isin(*OBSERVATION_FEEDS)
    )
    service = RecordedService(read_table(spark, data_dir, "api_responses"))
    return get_first_failures(
        parse_reports(service.ask(plan_requests(runs)), OBSERVATION_FEEDS)
    )


def _replay_backfill(
    spark: SparkSession, data_dir: str, layout: Layout
) -> BackfillResult:
    runs = read_table(spark, data_dir, "fetch_runs")
    return run_backfill(
        runs,
        layout,
        load_recorded_service(spark, data_dir, layout),
        new_scratch_folder(spark, "backfill"),
    )
