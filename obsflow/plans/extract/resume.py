"""Resumable backfills that retry failed slots and checkpoint their progress."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when

from obsflow.operators.reports import (
    OBSERVATION_FEEDS,
    arrival_order,
    is_valid_report,
    parse_reports,
)
from obsflow.plans.extract.backfill import build_snapshots, write_run_snapshots
from obsflow.plans.extract.requests import plan_requests, format_slot_name, with_bounds
from obsflow.sources.scratch import materialize, new_scratch_folder
from obsflow.sources.service import UNLIMITED_SLOTS, RecordedService, Service
from obsflow.sources.stored import WHOLE_TABLE_PART, StoredTable
from obsflow.sources.tables import read_table, read_text_table

log = logging.getLogger(__name__)

_REQUEST_KEY = ["run_id", "request_no"]
_PROGRESS_COUNTERS = ["done", "stops", "data_lines"]


def resume_backfills(fetch_runs: DataFrame, service: Service, folder: str) -> DataFrame:
    """Resume each observation run from its first incomplete slot and advance it as far as the service allows.

    A slot is complete once an attempt returns a valid report. Runs advance together in waves (request batches
    sized by the service), and a blocked run is excluded from later waves. Progress is checkpointed to
    ``<folder>/progress`` after every wave so a later process can resume: completed slots are never requested or
    written again, and a call that gets no new responses writes nothing. Returns one row per run with its
    ``planned`` and ``done`` slot counts, failed attempts (``stops``), ``data_lines``, and the ``next_slot`` to fetch.
    """
    progress_table = StoredTable(fetch_runs.sparkSession, f"{folder}/progress")
    _write_pending_snapshots(progress_table, folder, keep_existing=True)
    runs = fetch_runs.filter(col("feed").isin(*OBSERVATION_FEEDS))
    for wave_size in service.waves():
        active_runs = _process_wave(runs, wave_size, service, progress_table)
        _write_pending_snapshots(progress_table, folder, keep_existing=False)
        if (
            wave_size == UNLIMITED_SLOTS
            or (
                runs := materialize(
                    runs.join(active_runs, "run_id", "left_semi"), "runs"
                )
            ).isEmpty()
        ):
            break
    return progress_table.read().drop("last_failure")


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored responses for every observation run and return each run's progress."""
    service = RecordedService(read_text_table(spark, data_dir, "api_responses"))
    return resume_backfills(
        read_table(spark, data_dir, "fetch_runs"),
        service,
        new_scratch_folder(spark, "resume"),
    )


def _process_wave(
    runs: DataFrame, wave_size: int, service: Service, progress_table: StoredTable
) -> DataFrame:
    """Fetch each run's next ``wave_size`` slots and commit. Return the unfinished runs that completed them all."""
    checkpoint = progress_table.read(like=_init_progress(runs))
    prior_progress = (
        with_bounds(runs)
        .join(
            checkpoint.select("run_id", *_PROGRESS_COUNTERS, "last_failure"),
            "run_id",
            "left",
        )
        .fillna(0, _PROGRESS_COUNTERS)
    )
    attempts = _fetch_new_attempts(prior_progress, wave_size, service)
    slots = materialize(_get_reached_slots(attempts), "slots")
    if not (
        progress_table.exists()
        and slots.isEmpty()
        and runs.join(checkpoint, "run_id", "left_anti").isEmpty()
    ):
        counted_attempts = attempts.join(slots, _REQUEST_KEY).filter(
            "success IS NULL OR arrival <= success"
        )
        progress = _update_progress(prior_progress, counted_attempts).unionByName(
            checkpoint.join(runs, "run_id", "left_anti")
        )
        pending_version = progress_table.write_version(
            counted_attempts.filter(is_valid_report()).select(
                "run_id", "feed", "slot", "file_text"
            )
        )
        progress_table.commit(
            {WHOLE_TABLE_PART: progress_table.write_version(progress)},
            progress.schema,
            owed=pending_version,
        )
    successful_runs = (
        slots.groupBy("run_id")
        .agg(count("success").alias("passed"))
        .filter(col("passed") == wave_size)
    )
    return (
        progress_table.read()
        .filter("done < planned")
        .join(successful_runs, "run_id", "left_semi")
    )


def _write_pending_snapshots(
    progress_table: StoredTable, folder: str, *, keep_existing: bool
) -> None:
    """Write the snapshots staged with a wave's progress commit, including any left pending before a restart.

    Files are written only after the commit, so a file never exists for a slot that is not marked done.
    """
    if pending_version := progress_table.note("owed"):
        reader = progress_table.spark.read.schema(
            "run_id bigint, feed string, slot string, file_text string"
        )
        written_count = write_run_snapshots(
            reader.parquet(progress_table.path(pending_version)),
            folder,
            keep_existing=keep_existing,
        )
        log.info("Wrote %d snapshots to %s", written_count, folder)
        progress_table.commit(
            progress_table.parts(), progress_table.schema(), owed=None
        )


def _init_progress(runs: DataFrame) -> DataFrame:
    """Define the progress table schema. ``last_failure`` is the last attempt counted for the next slot."""
    return runs.selectExpr(
        "run_id",
        "feed",
        *(f"0L AS {name}" for name in ("planned", *_PROGRESS_COUNTERS)),
        "string(NULL) AS next_slot",
        "cast(NULL AS struct<fetched_at: timestamp_ntz, response_id: bigint>) AS last_failure",
    )


def _fetch_new_attempts(
    prior_progress: DataFrame, wave_size: int, service: Service
) -> DataFrame:
    """Fetch and parse attempts for the next pending slots, excluding those counted by an earlier call."""
    pending_requests = plan_requests(prior_progress, "done", "last_failure").filter(
        f"request_no - done BETWEEN 1 AND {wave_size}"
    )
    attempts = (
        service.ask_with_retries(pending_requests)
        .withColumn("arrival", arrival_order())
        .filter(
            "request_no > done + 1 OR last_failure IS NULL OR arrival > last_failure"
        )
    )
    return build_snapshots(
        parse_reports(attempts, OBSERVATION_FEEDS), "arrival", "done"
    )


def _get_reached_slots(attempts: DataFrame) -> DataFrame:
    """Return the attempted slots whose predecessors all succeeded, each with its first ``success``, if any."""
    # The window partitions stay small: after aggregation, a run has at most one row per calendar day.
    preceding_successes = """count(success) OVER (
        PARTITION BY run_id ORDER BY request_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        attempts.groupBy(*_REQUEST_KEY, "done")
        .agg(F.min(when(is_valid_report(), col("arrival"))).alias("success"))
        .withColumn("passed", expr(preceding_successes))
        .filter("request_no = done + passed + 1")
        .select(*_REQUEST_KEY, "success")
    )


def _update_progress(
    prior_progress: DataFrame, counted_attempts: DataFrame
) -> DataFrame:
    increments = counted_attempts.groupBy("run_id").agg(
        count_if(is_valid_report()).alias("new_done"),
        count_if(~is_valid_report()).alias("new_stops"),
        F.sum("data_lines").alias("new_data_lines"),
        F.max(when(col("success").isNull(), col("arrival"))).alias("new_failure"),
    )
    totals = {
        name: col(name) + coalesce(f"new_{name}", lit(0)) for name in _PROGRESS_COUNTERS
    }
    return (
        prior_progress.join(increments, "run_id", "left")
        .withColumns(totals)
        .select(
            "run_id",
            "feed",
            "planned",
            *_PROGRESS_COUNTERS,
            when(col("done") < col("planned"), format_slot_name(col("done") + 1)).alias(
                "next_slot"
            ),
            expr("if(new_done IS NULL, last_failure, new_failure) AS last_failure"),
        )
    )
