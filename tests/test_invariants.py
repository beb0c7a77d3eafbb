"""Tests for invariants that hold for any input, so they also catch bugs shared with the reference SQL."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import expr, lit

from obsflow.plans.climate.trends import compute_warming_rates
from obsflow.plans.quality.sea import nullify_invalid_values
from obsflow.queries import QUERIES
from obsflow.sources.tables import read_table
from tests.builders import make_df, make_surface_obs
from tests.compare import assert_same_rows, to_sorted_rows


def test_cleaning_is_idempotent(spark, awkward_dir):
    clean_df = QUERIES["clean_marine_readings"](spark, awkward_dir)
    assert_same_rows(
        nullify_invalid_values(clean_df), clean_df.withColumn("cleared", lit(0))
    )


def test_reported_and_missing_days_sum_to_expected_days(spark, awkward_dir):
    completeness_by_station = QUERIES["station_completeness"](
        spark, awkward_dir
    ).groupBy("stn")
    missing_days_df = completeness_by_station.agg(
        expr("sum(expected_days - reported_days) AS days")
    ).filter("days > 0")
    assert to_sorted_rows(
        QUERIES["surface_gap_ranges"](spark, awkward_dir).groupBy("stn").sum("days")
    ) == to_sorted_rows(missing_days_df)


def test_warming_rate_is_independent_of_baseline_temperature(spark):
    days = [date(year, 7, 1) for year in range(2015, 2025)]
    rows = [
        make_surface_obs(baseline, day, ta_avg=baseline + (day - days[0]).days / 3652.5)
        for baseline in (-9, 25)
        for day in days
    ]
    rates_df = compute_warming_rates(make_df(spark, "surface_obs", rows))
    assert [row.per_decade for row in rates_df.collect()] == pytest.approx(
        [1.0, 1.0], abs=1e-9
    )


@pytest.mark.parametrize("feed", ["surface", "marine"])
def test_loaded_responses_match_observation_table_schema(spark, awkward_dir, feed):
    loaded_df = QUERIES[f"{feed}_reports_to_observations"](spark, awkward_dir)
    assert loaded_df.dtypes == read_table(spark, awkward_dir, f"{feed}_obs").dtypes
