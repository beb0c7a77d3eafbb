"""Tests for tables that are updated incrementally, one batch at a time."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

import pytest

from obsflow.plain_sql import get_plain_sql
from obsflow.plans.warehouse.incremental import AnnualMeans, CurrentObservations
from obsflow.queries import QUERIES
from obsflow.sources.tables import read_table
from tests.builders import NOON, make_df, make_surface_obs
from tests.compare import assert_same_rows, query_duckdb, to_sorted_rows
from tests.events import recording
from tests.faults import stopping_before_commit


def test_upsert_is_atomic_idempotent_and_independent_of_batching(
    spark, awkward_dir, tmp_path
):
    observations_df = read_table(spark, awkward_dir, "surface_obs")
    first_batch_df, second_batch_df = (
        observations_df.filter(f"pmod(hash(stn, tm, fetched_at), 2) = {bucket}")
        for bucket in (0, 1)
    )
    current = CurrentObservations(spark, str(tmp_path))
    current.apply("first", first_batch_df)
    rows_before_failure = to_sorted_rows(current.table.read())
    with stopping_before_commit("station_days"):
        current.apply("second", second_batch_df)
    assert to_sorted_rows(current.table.read()) == rows_before_failure

    restarted = CurrentObservations(spark, str(tmp_path))
    restarted.apply("second", second_batch_df)
    restarted.apply("first", first_batch_df)
    assert_same_rows(
        restarted.table.read(),
        query_duckdb(awkward_dir, get_plain_sql("surface_upsert")),
    )
    assert_same_rows(
        restarted.keyless.read(), observations_df.filter("stn IS NULL OR tm IS NULL")
    )


def test_revision_updates_or_deletes_only_affected_years(spark, tmp_path):
    def make_batch(day_offset: int, means_by_year: dict[int, float]):
        fetched_at = NOON + timedelta(days=day_offset)
        rows = [
            make_surface_obs(
                1, date(y, 6, 1), fetched_at, ta_max=30.0, ta_avg=t, ta_min=0.0
            )
            for y, t in means_by_year.items()
        ]
        return make_df(spark, "surface_obs", rows)

    annual_means = AnnualMeans(spark, str(tmp_path))
    annual_means.apply(make_batch(0, {2021: 11.0, 2022: 12.0, 2023: 13.0}))
    unaffected_partition = annual_means.table.parts()["2021-01-01"]
    revision_df = make_batch(1, {2022: 15.0, 2023: -99.0})
    with stopping_before_commit("years"):
        annual_means.apply(revision_df)
    for _ in range(2):
        annual_means.apply(revision_df)
        assert to_sorted_rows(annual_means.table.read()) == [
            (2021, 1, 30.0, 11.0, 0.0),
            (2022, 1, 30.0, 15.0, 0.0),
        ]
    assert annual_means.table.parts()["2021-01-01"] == unaffected_partition


@pytest.mark.parametrize("name", ["surface_upsert", "annual_means_incremental"])
def test_scans_source_once_and_writes_one_file_per_small_partition(
    spark, sample_dir, tmp_path, name
):
    with recording(spark, tmp_path / "events") as events:
        files = QUERIES[name](spark, sample_dir).inputFiles()
        assert len(events.nodes("surface_obs.parquet")) == 1
    assert len(files) == len({Path(file).parent for file in files}) > 1
