"""Tests for sketch-based estimates and the adjusted trend, compared against exact brute-force results."""

from __future__ import annotations

import numpy as np
import pytest

from obsflow.plain_sql import get_plain_sql
from obsflow.plans.climate.summaries import approx_temperature_percentiles
from obsflow.plans.climate.trends import network_adjusted_trend
from obsflow.plans.marine.statistics import (
    approx_marine_coverage,
    approx_wave_percentiles,
)
from tests.compare import query_duckdb, to_sorted_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles(
    estimates: list[float],
    values: list[float],
    probabilities: list[float],
    rank_error: float,
) -> None:
    assert estimates == sorted(estimates) and set(estimates) <= set(values)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert np.mean(np.less(values, estimate)) <= probability + rank_error
        assert np.mean(np.less_equal(values, estimate)) >= probability - rank_error


def test_temperature_percentiles_are_within_rank_error_bound(spark, data_dir):
    query = """
        SELECT period, list(ta_avg)
        FROM (SELECT unnest([strftime(tm, '%Y'), strftime(tm, '%Y-%m')]) AS period, ta_avg FROM surface_obs)
        WHERE period IS NOT NULL AND abs(ta_avg) <= 60
        GROUP BY period"""
    approx_rows = to_sorted_rows(approx_temperature_percentiles(spark, data_dir))
    for (period, count, *estimates), (expected_period, values) in zip(
        approx_rows, to_sorted_rows(query_duckdb(data_dir, query)), strict=True
    ):
        assert (period, count) == (expected_period, len(values))
        assert_quantiles(estimates, values, [0.05, 0.5, 0.95], 0.01)


def test_wave_percentiles_are_within_rank_error_bound(spark, data_dir):
    query = f"""
        WITH {get_plain_sql("sea_readings")}
        SELECT stn_id, list(wh_m) FROM sea_readings WHERE wh_m BETWEEN 0 AND 30 GROUP BY stn_id"""
    values_by_station = dict(to_sorted_rows(query_duckdb(data_dir, query)))
    for stn_id, count, max_height, *estimates in to_sorted_rows(
        approx_wave_percentiles(spark, data_dir)
    ):
        values = values_by_station.pop(stn_id)
        assert (count, max_height) == (len(values), max(values))
        assert_quantiles(estimates, values, [0.5, 0.9, 0.99], 0.002)
    assert not values_by_station


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    query = """
        SELECT period, count(*), count(DISTINCT stn_id), count(DISTINCT (stn_id, tm_kst::date)),
               count(DISTINCT (stn_id, tm_kst))
        FROM (SELECT *, unnest(['all', strftime(tm_kst, '%Y'), strftime(tm_kst, '%Y-%m')]) AS period FROM marine_obs)
        WHERE stn_id IS NOT NULL AND tm_kst IS NOT NULL
        GROUP BY period"""
    approx_rows = to_sorted_rows(approx_marine_coverage(spark, data_dir))
    for estimate, exact in zip(
        approx_rows, to_sorted_rows(query_duckdb(data_dir, query)), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05)


def test_adjusted_trend_matches_twenty_alternating_least_squares_iterations(
    spark, data_dir
):
    query = f"""
        WITH {get_plain_sql("station_days")}
        SELECT stn, date_trunc('month', tm)::date AS month, avg(ta_avg) AS cell
        FROM station_days WHERE abs(ta_avg) <= 60 GROUP BY ALL HAVING count(*) >= 10"""
    monthly_pdf = query_duckdb(data_dir, query).to_pandas().assign(offset=0.0)
    for _ in range(20):
        monthly_pdf["level"] = (
            (monthly_pdf["cell"] - monthly_pdf["offset"])
            .groupby(monthly_pdf["month"])
            .transform("mean")
        )
        monthly_pdf["offset"] = (
            (monthly_pdf["cell"] - monthly_pdf["level"])
            .groupby(monthly_pdf["stn"])
            .transform("mean")
        )
    expected = monthly_pdf.groupby("month").agg(
        {"stn": "size", "cell": "mean", "level": "first"}
    )
    actual = to_sorted_rows(network_adjusted_trend(spark, data_dir))
    assert [month for month, *_ in actual] == list(expected.index)
    assert np.allclose([values for _, *values in actual], expected, rtol=0, atol=1e-9)
