"""Tests that streams recover from failures without losing or duplicating rows, regardless of arrival order."""

from __future__ import annotations

import os
import time
from datetime import timedelta
from pathlib import Path

import pytest

from obsflow.plain_sql import get_plain_sql
from obsflow.sources.tables import read_table
from obsflow.streaming.land import LiveSurfaceMart, RunningAnnualMeans
from obsflow.streaming.sea import (
    FirstArrivals,
    SeaStateBoard,
    SeaWindows,
    SilenceAlerts,
)
from obsflow.streaming.snapshots import SnapshotIngest
from tests.builders import (
    NOON,
    make_df,
    make_surface_obs,
    make_marine_obs,
    write_text_files,
)
from tests.compare import assert_same_rows, query_duckdb, to_sorted_rows
from tests.events import recording
from tests.faults import stopping_before_commit

OUT_OF_ORDER_SPLIT = "pmod(hash(*), 2) = 0"
IN_ORDER_SPLIT = "fetched_at < TIMESTAMP_NTZ '2024-03-10 06:00:00'"


def ingest_rows(job, df) -> None:
    """Append the rows to the job's input directory and run the job until all available input is processed."""
    input_dir = f"{job.folder}/inbox"
    df.write.mode("append").parquet(input_dir)
    job.start(
        df.sparkSession.readStream.schema(df.schema).parquet(input_dir)
    ).awaitTermination()


def remove_batch_commit(job, batch_id: int) -> None:
    """Simulate a crash after a batch's output is written but before Spark commits it to the checkpoint."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        Path(job.folder, "checkpoint/commits", name).unlink()


def hours_after_noon(hours: float):
    return NOON + timedelta(hours=hours)


@pytest.mark.parametrize(
    ("kind", "table", "query", "comes_first"),
    [
        (
            LiveSurfaceMart,
            "surface_obs",
            "stream_surface_daily_mart",
            OUT_OF_ORDER_SPLIT,
        ),
        (RunningAnnualMeans, "surface_obs", "stream_annual_means", OUT_OF_ORDER_SPLIT),
        (FirstArrivals, "marine_obs", "stream_marine_dedup", IN_ORDER_SPLIT),
        (SeaWindows, "marine_obs", "stream_marine_windows", OUT_OF_ORDER_SPLIT),
        (SeaStateBoard, "marine_obs", "stream_latest_sea_state", OUT_OF_ORDER_SPLIT),
        (SilenceAlerts, "marine_obs", "stream_station_silences", OUT_OF_ORDER_SPLIT),
    ],
)
def test_interrupted_and_replayed_batch_is_applied_exactly_once(
    spark, awkward_dir, tmp_path, kind, table, query, comes_first
):
    job = kind(
        (
            read_table(spark, awkward_dir, "surface_stations")
            if kind is LiveSurfaceMart
            else spark
        ),
        str(tmp_path),
    )
    source_df = read_table(spark, awkward_dir, table)
    ingest_rows(job, source_df.filter(comes_first))
    committed_rows = to_sorted_rows(job.table.read())
    with stopping_before_commit(job.table.folder):
        ingest_rows(job, source_df.filter(f"NOT ({comes_first})"))
    assert committed_rows and to_sorted_rows(job.table.read()) == committed_rows

    stream_df = spark.readStream.schema(source_df.schema).parquet(f"{job.folder}/inbox")
    job.start(stream_df).awaitTermination()
    remove_batch_commit(job, 1)
    job.start(stream_df).awaitTermination()
    expected = query_duckdb(awkward_dir, get_plain_sql(query))
    assert_same_rows(job.table.read().select(*expected.column_names), expected)


def test_dedup_quarantines_late_and_null_key_rows_and_evicts_expired_state(
    spark, tmp_path
):
    job = FirstArrivals(spark, str(tmp_path))
    first_batch = [
        make_marine_obs(1, NOON, wh_m=1.0),
        make_marine_obs(None, NOON),
        make_marine_obs(2, hours_after_noon(24)),
    ]
    ingest_rows(job, make_df(spark, "marine_obs", first_batch))
    refetches = [
        make_marine_obs(1, NOON, hours_after_noon(hours), wh_m=2.0)
        for hours in (24, 25)
    ]
    ingest_rows(job, make_df(spark, "marine_obs", refetches))
    assert to_sorted_rows(job.table.read().select("stn_id", "wh_m")) == [
        (1, 1.0),
        (2, None),
    ]
    quarantined_df = job.set_aside.read().select("reason", "fetched_at")
    assert to_sorted_rows(quarantined_df) == [
        ("keyless", NOON),
        ("late", hours_after_noon(25)),
    ]
    assert to_sorted_rows(job.recent.read()) == [(2, hours_after_noon(24))]


def test_dedup_scans_batch_once_per_output_table(spark, tmp_path):
    job = FirstArrivals(spark, str(tmp_path / "job"))
    ingest_rows(job, make_df(spark, "marine_obs", [make_marine_obs(1, NOON)]))
    with recording(spark, tmp_path / "events") as events:
        ingest_rows(
            job,
            make_df(
                spark,
                "marine_obs",
                [make_marine_obs(1, hours_after_noon(hours)) for hours in range(100)],
            ),
        )
        rows_per_scan = [
            sum(events.per_task(node)) for node in events.nodes("Scan ExistingRDD")
        ]
    assert rows_per_scan == [100, 100]
    assert to_sorted_rows(job.recent.read()) == [
        (1, hours_after_noon(hours)) for hours in range(75, 100)
    ]


@pytest.mark.parametrize("stop_at", [None, "readings", "set_aside", "recent"])
def test_latest_fetch_advances_watermark_even_if_it_is_a_duplicate(
    spark, tmp_path, stop_at
):
    job = FirstArrivals(spark, str(tmp_path))
    job.apply(
        make_df(
            spark,
            "marine_obs",
            [make_marine_obs(1, NOON), make_marine_obs(2, hours_after_noon(6))],
        ),
        0,
    )
    null_key_rows = [
        make_marine_obs(None, hours_after_noon(7)),
        make_marine_obs(4, None, hours_after_noon(7)),
    ]
    refetch = make_marine_obs(2, hours_after_noon(6), hours_after_noon(30))
    batch_df = make_df(
        spark,
        "marine_obs",
        2 * [*null_key_rows, make_marine_obs(3, hours_after_noon(8)), refetch],
    )
    if stop_at:
        with stopping_before_commit(stop_at):
            job.apply(batch_df, 1)
    job.apply(batch_df, 1)
    assert to_sorted_rows(job.table.read().select("stn_id")) == [(1,), (2,), (3,)]
    assert to_sorted_rows(job.set_aside.read().select("reason")) == 4 * [("keyless",)]
    assert to_sorted_rows(job.recent.read()) == [
        (2, hours_after_noon(6)),
        (3, hours_after_noon(8)),
    ]


def test_empty_batch_keeps_state_and_null_key_batch_advances_watermark(spark, tmp_path):
    job = FirstArrivals(spark, str(tmp_path))
    for rows, expected_state in [
        ([], []),
        ([make_marine_obs(1, NOON)], [(1, NOON)]),
        ([], [(1, NOON)]),
        ([make_marine_obs(None, hours_after_noon(25))], []),
    ]:
        ingest_rows(job, make_df(spark, "marine_obs", rows))
        assert to_sorted_rows(job.recent.read()) == expected_state


def test_late_readings_shorten_split_and_retract_alerts(spark, tmp_path):
    def ingest_and_get_alerts(hours_by_station: dict[int, list[int]]) -> list[tuple]:
        readings = [
            make_marine_obs(stn_id, hours_after_noon(hour))
            for stn_id, hours in hours_by_station.items()
            for hour in hours
        ]
        ingest_rows(job, make_df(spark, "marine_obs", readings))
        return to_sorted_rows(
            job.table.read().selectExpr(
                "stn_id", "minutes div 60", "heard_again IS NULL"
            )
        )

    job = SilenceAlerts(spark, str(tmp_path))
    assert ingest_and_get_alerts({1: [0, 120], 2: [0, 120], 3: [60]}) == [
        (1, 120, False),
        (2, 120, False),
        (3, 60, True),
    ]
    assert ingest_and_get_alerts({1: [48], 2: [50], 3: [72]}) == [
        (1, 72, False),
        (2, 50, False),
        (2, 70, False),
    ]


def test_snapshots_are_ingested_exactly_once_even_when_late(spark, tmp_path):
    job = SnapshotIngest(spark, str(tmp_path / "job"))
    input_dir = write_text_files(
        tmp_path / "in", {"a/marine/1.csv": "STN_ID,TM_KST\nx,\n1,202401011400\n"}
    )
    job.start(input_dir).awaitTermination()
    remove_batch_commit(job, 0)
    write_text_files(
        tmp_path / "in",
        {"b/marine/2.csv": "STN_ID\n2\n", "b/marine/old/3.csv": "STN_ID\n3\n"},
    )
    os.utime(tmp_path / "in/b/marine/2.csv", (1e9, 1e9))
    job.start(input_dir).awaitTermination()
    accepted_df = job.accepted().select("file_path", "row_no", "stn_id")
    assert to_sorted_rows(accepted_df) == [
        ("a/marine/1.csv", 2, 1),
        ("b/marine/2.csv", 1, 2),
    ]
    assert to_sorted_rows(job.quarantine()) == [
        ("a/marine/1.csv", 1, "integer", 2, ["x", ""])
    ]


def test_interval_trigger_ingests_snapshots_as_they_arrive(spark, tmp_path):
    def wait_for_progress(min_updates: int) -> None:
        deadline = time.monotonic() + 120
        while len(query.recentProgress) < min_updates:
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.2)

    job = SnapshotIngest(spark, str(tmp_path / "job"))
    query = job.start(str(tmp_path / "in"), "1 second")
    try:
        wait_for_progress(1)
        write_text_files(tmp_path / "in", {"a/marine/1.csv": "STN_ID\n1\n"})
        wait_for_progress(len(query.recentProgress) + 2)
    finally:
        query.stop()
        for active_query in spark.streams.active:
            active_query.awaitTermination()
    assert to_sorted_rows(job.accepted().select("stn_id")) == [(1,)]


def test_late_row_rewrites_only_its_weekly_partition(spark, tmp_path):
    timestamps = [hours_after_noon(24 * day) for day in range(28)]
    surface_job = LiveSurfaceMart(
        make_df(spark, "surface_stations", []), str(tmp_path / "land")
    )
    for job, table, rows in [
        (
            surface_job,
            "surface_obs",
            [make_surface_obs(1, ts.date()) for ts in timestamps],
        ),
        (
            SeaWindows(spark, str(tmp_path / "sea")),
            "marine_obs",
            [make_marine_obs(1, ts) for ts in timestamps],
        ),
    ]:
        job.apply(make_df(spark, table, rows).select(*job.INPUT), 0)
        files_before = set(job.table.read().inputFiles())
        job.apply(make_df(spark, table, rows[9:10]).select(*job.INPUT), 1)
        assert (
            len(files_before),
            len(files_before - set(job.table.read().inputFiles())),
        ) == (4, 1)
