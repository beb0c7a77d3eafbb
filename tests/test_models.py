"""Tests for the ML models: holdout accuracy, data leakage, model persistence and recovery of injected signals."""

from __future__ import annotations

import math
import random
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    expr,
    lit,
    min_by,
    posexplode,
    when,
    year,
)

from obsflow.operators.regression import LinearModel, fit_linear
from obsflow.plain_sql import get_plain_sql
from obsflow.plans.models import next_day, sea_air
from obsflow.plans.models.shifts import detect_station_shifts, homogenize
from obsflow.plans.models.zones import assign_zones, climate_zones
from obsflow.sources.stored import StoredTable
from obsflow.sources.tables import read_table
from tests.builders import (
    NOON,
    make_date_range,
    make_df,
    make_surface_obs,
    make_marine_obs,
    make_station,
)
from tests.compare import assert_same_rows, query_duckdb, to_sorted_rows

TEMPERATURE_EXAMPLES_SQL = f"""
    WITH {get_plain_sql("station_days")}
    SELECT d.stn, d.tm, d.ta_avg AS actual, before.ta_avg AS previous
    FROM station_days d JOIN station_days before ON before.stn = d.stn AND before.tm = d.tm - 1
    WHERE abs(d.ta_avg) <= 60 AND abs(before.ta_avg) <= 60
    QUALIFY year(d.tm) = max(year(d.tm)) OVER ()"""
RAIN_EXAMPLES_SQL = f"""
    WITH {get_plain_sql("station_days")}
    SELECT d.stn, d.tm, d.rn_d99 >= 1 AS rained, year(d.tm) = max(year(d.tm)) OVER () AS held_out
    FROM station_days d JOIN station_days before ON before.stn = d.stn AND before.tm = d.tm - 1
    WHERE d.rn_d99 >= 0"""
AIR_EXAMPLES_SQL = f"""
    WITH {get_plain_sql("sea_readings")}
    SELECT stn_id, tm_kst, tw_c, if(abs(ta_c) <= 60, ta_c, NULL) AS measured
    FROM sea_readings WHERE tw_c BETWEEN -5 AND 40
    QUALIFY measured IS NULL OR year(tm_kst) = max(year(tm_kst)) OVER ()"""
TRAINING_CASES = {
    "temperature": (
        next_day.train_temperature_forecast,
        "surface_obs",
        TEMPERATURE_EXAMPLES_SQL,
    ),
    "rain": (
        next_day.train_rain_forecast,
        "surface_obs",
        f"SELECT stn, tm, rained FROM ({RAIN_EXAMPLES_SQL}) WHERE held_out",
    ),
    "air": (sea_air.train_air_imputation, "marine_obs", AIR_EXAMPLES_SQL),
}


def relative_mse(
    df, prediction_col: str, baseline: str | float, label_col: str
) -> float:
    """Return the ratio of the prediction's mean squared error to that of a baseline column or constant."""
    mse_exprs = (
        f"avg(pow({prediction} - double({label_col}), 2))"
        for prediction in (prediction_col, baseline)
    )
    return df.selectExpr(" / ".join(mse_exprs)).first()[0]


def test_temperature_forecast_beats_persistence_and_is_reproducible_from_saved_model(
    spark, sample_dir, tmp_path
):
    observations = read_table(spark, sample_dir, "surface_obs")
    model_path = str(tmp_path / "model.json")
    result = next_day.train_temperature_forecast(observations, model_path)
    assert relative_mse(result, "predicted", "previous", "actual") <= 0.98**2
    scored = next_day.score_temperature(
        next_day.temperature_cases(observations), LinearModel.load(spark, model_path)
    )
    assert_same_rows(scored.join(result, ["stn", "tm"], "left_semi"), result)


def test_rain_forecast_beats_base_rate_and_is_independent_of_partitioning(
    spark, sample_dir, tmp_path
):
    observations = read_table(spark, sample_dir, "surface_obs")
    model_path = str(tmp_path / "model.json")
    ((base_rate,),) = to_sorted_rows(
        query_duckdb(
            sample_dir,
            f"SELECT avg(rained::int) FROM ({RAIN_EXAMPLES_SQL}) WHERE NOT held_out",
        )
    )
    result = next_day.train_rain_forecast(observations, model_path)
    assert (
        relative_mse(result, "probability", base_rate, "rained") <= 0.8
        and LinearModel.load(spark, model_path).converged
    )
    assert to_sorted_rows(
        next_day.train_rain_forecast(observations.repartition(5), model_path)
    ) == to_sorted_rows(result)


def test_air_imputation_beats_sea_temperature_baseline_without_label_leakage(
    spark, sample_dir, tmp_path
):
    readings = read_table(spark, sample_dir, "marine_obs")
    model_path = str(tmp_path / "model.json")
    result = sea_air.train_air_imputation(readings, model_path)
    assert relative_mse(result, "estimate", "tw_c", "measured") <= 0.85**2
    latest_year = result.agg(year(F.max("tm_kst"))).first()[0]
    masked_df = readings.withColumn(
        "ta_c", when(year("tm_kst") < latest_year, col("ta_c"))
    )
    assert_same_rows(
        sea_air.train_air_imputation(masked_df, model_path).drop("measured"),
        result.drop("measured"),
    )


@pytest.mark.parametrize(
    ("cases", "label"),
    [(next_day.temperature_cases, "actual"), (next_day.rain_cases, "rained")],
)
def test_features_do_not_leak_same_day_or_future_measurements(spark, cases, label):
    def get_third_day_features(later_value: float) -> list[tuple]:
        rows = [
            make_surface_obs(
                1,
                day,
                ta_avg=v,
                ta_max=v,
                ta_min=v,
                rn_d99=v,
                hm_avg=v,
                ca_tot=v,
                ps_min=990 + v,
                ps_avg=999 + v,
            )
            for day, v in zip(
                make_date_range(date(2024, 1, 1), 4),
                [1.0, 2.0, later_value, later_value],
            )
        ]
        return to_sorted_rows(
            cases(make_df(spark, "surface_obs", rows)).filter("day(tm) = 3").drop(label)
        )

    assert get_third_day_features(0.0) == get_third_day_features(9.0) != []


def test_next_day_forecast_matches_backtest_predictions(spark, awkward_dir, tmp_path):
    observations = read_table(spark, awkward_dir, "surface_obs")
    model_paths = str(tmp_path / "temperature.json"), str(tmp_path / "rain.json")
    temperature_df = next_day.train_temperature_forecast(
        observations, model_paths[0]
    ).select("stn", "tm", "predicted")
    rain_df = next_day.train_rain_forecast(observations, model_paths[1]).drop("rained")
    backtest = to_sorted_rows(
        temperature_df.join(rain_df, ["stn", "tm"]).filter("tm = '2024-02-11'")
    )
    forecast = to_sorted_rows(
        next_day.forecast_next_day(
            observations.filter("tm <= '2024-02-10'"), *model_paths
        )
    )
    assert backtest and set(backtest) <= set(forecast)
    expected_keys_df = (
        observations.filter("tm <= '2024-02-10' AND stn IS NOT NULL")
        .groupBy("stn")
        .agg(F.max("tm") + 1)
    )
    assert [row[:2] for row in forecast] == to_sorted_rows(expected_keys_df)

    future_df = make_df(
        spark,
        "surface_obs",
        [make_surface_obs(stn, date(2024, 2, 12), ta_avg=1.0) for stn in (None, 9999)],
    )
    extended_forecast = to_sorted_rows(
        next_day.forecast_next_day(
            observations.filter("tm <= '2024-02-10'").union(future_df), *model_paths
        )
    )
    assert [row[:2] for row in set(extended_forecast) ^ set(forecast)] == [
        (9999, date(2024, 2, 13))
    ]


def test_fit_reports_non_convergence_at_max_passes(spark, caplog):
    df = spark.range(0, 200, 1, 1).selectExpr(
        "id / 20 AS x", "id + pmod(hash(id), 90) > 140 AS wet"
    )
    assert (
        fit_linear(df, ["x"], col("wet"), "binomial").converged and not caplog.records
    )
    assert not fit_linear(df, ["x"], col("wet"), "binomial", max_passes=2).converged
    assert "not converged after 2 passes" in caplog.text


@pytest.mark.parametrize("model", TRAINING_CASES)
def test_every_example_in_edge_case_tables_gets_a_finite_prediction(
    spark, awkward_dir, tmp_path, model
):
    train, table, examples_sql = TRAINING_CASES[model]
    result = train(
        read_table(spark, awkward_dir, table), str(tmp_path / "model.json")
    ).toArrow()
    assert_same_rows(
        result.select(result.column_names[:-1]), query_duckdb(awkward_dir, examples_sql)
    )
    assert result.num_rows and all(map(math.isfinite, result.columns[-1].to_pylist()))


@pytest.mark.parametrize("earlier_cases", [0, 1, 2])
@pytest.mark.parametrize(
    ("model", "fallback"), [("temperature", 4.0), ("rain", 0.5), ("air", 9.0)]
)
def test_handles_tiny_or_empty_training_set(
    spark, tmp_path, model, fallback, earlier_cases
):
    train, table, _ = TRAINING_CASES[model]
    days = make_date_range(date(2023, 12, 31 - earlier_cases), earlier_cases + 2)
    rows_by_table = {
        "surface_obs": [
            make_surface_obs(1, day, ta_avg=4.0, rn_d99=0.0) for day in days
        ],
        "marine_obs": [
            make_marine_obs(1, NOON.combine(day, NOON.time()), tw_c=9.0, ta_c=7.0)
            for day in days[1:]
        ],
    }
    ((*_, prediction),) = to_sorted_rows(
        train(make_df(spark, table, rows_by_table[table]), str(tmp_path / "model.json"))
    )
    assert math.isfinite(prediction) and (earlier_cases or prediction == fallback)


def test_zone_clustering_converges_and_is_no_worse_than_temperature_quartiles(
    spark, sample_dir
):
    mean_exprs = [
        f"avg({measure}) FILTER (quarter(tm) = {quarter} AND abs({measure}) <= 60)"
        for quarter in (1, 2, 3, 4)
        for measure in ("ta_max", "ta_min")
    ]
    sql = f"WITH {get_plain_sql('station_days')} SELECT stn, {', '.join(mean_exprs)} FROM station_days GROUP BY stn"
    complete_rows = np.array(
        [
            row
            for row in to_sorted_rows(query_duckdb(sample_dir, sql))
            if None not in row
        ]
    )
    profiles = complete_rows[:, 1:]
    stn, profile_mean, zone, distance = map(
        np.array, zip(*to_sorted_rows(climate_zones(spark, sample_dir)))
    )
    assert list(stn) == list(complete_rows[:, 0]) and np.allclose(
        profile_mean, profiles.mean(axis=1)
    )

    centroids = np.array(
        [profiles[zone == zone_id].mean(axis=0) for zone_id in (1, 2, 3, 4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (np.diff(centroids.mean(axis=1)) > 0).all()
    assert list(centroid_distances.argmin(axis=1) + 1) == list(zone) and np.allclose(
        distance, centroid_distances.min(axis=1)
    )
    quartiles = np.array_split(profiles[np.argsort(profile_mean)], 4)
    assert (distance**2).sum() <= sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in quartiles
    ) + 1e-9


@pytest.mark.parametrize(
    ("warmth", "zones"),
    [
        ([5.0], [1]),
        ([5.0, 1.0, 5.0, 5.0, 5.0], [2, 1, 2, 2, 2]),
        ([0.0] * 9 + [3.0, 2.0, 1.0], [1] * 9 + [4, 3, 2]),
    ],
)
def test_fewer_than_four_zones_only_with_fewer_distinct_profiles(spark, warmth, zones):
    means_df = spark.range(1).select(
        posexplode(lit(warmth)).alias("stn", "profile_mean")
    )
    result = assign_zones(
        means_df.withColumn("profile", array_repeat("profile_mean", 8))
    )
    assert to_sorted_rows(result.select("stn", "zone", "distance")) == [
        (stn, zone, 0.0) for stn, zone in enumerate(zones)
    ]


def test_injected_shifts_are_detected_at_the_right_station_and_corrected(
    spark, tmp_path
):
    rng = random.Random(9)
    days = make_date_range(date(2021, 1, 1), 1000)
    injected_shifts = [(2, 300, 1.5), (2, 700, -2.0), (5, 500, -1.0)]
    regional_noise = [rng.gauss(0, 3) for _ in days]

    def simulate_temperature(stn: int, day_idx: int) -> float:
        seasonal = (10 + stn / 4) * math.sin(2 * math.pi * day_idx / 365.25)
        offset = sum(
            size
            for shift_stn, start_idx, size in injected_shifts
            if shift_stn == stn and day_idx >= start_idx
        )
        spike = 20 * (rng.random() < 0.005)
        return (
            -99.0
            if rng.random() < 0.03
            else stn
            + seasonal
            + regional_noise[day_idx]
            + offset
            + spike
            + rng.gauss(0, 0.4)
        )

    rows = [
        make_surface_obs(stn, day, ta_avg=simulate_temperature(stn, day_idx))
        for stn in range(8)
        for day_idx, day in enumerate(days)
    ]
    stations = make_df(
        spark,
        "surface_stations",
        [make_station(stn, 35 + stn / 50, 127.0) for stn in range(8)],
    )
    detected_shifts = to_sorted_rows(
        homogenize(make_df(spark, "surface_obs", rows), stations, str(tmp_path)).filter(
            "finding <> 'clean'"
        )
    )
    for (stn, day, shift, *_), (expected_stn, start_idx, size) in zip(
        detected_shifts, injected_shifts, strict=True
    ):
        assert (
            stn == expected_stn
            and abs((day - days[start_idx]).days) <= 5
            and shift == pytest.approx(size, abs=0.2)
        )

    adjusted_df = StoredTable(spark, str(tmp_path / "adjusted")).read()
    earliest_adjustments = dict(
        to_sorted_rows(
            adjusted_df.groupBy("stn").agg(min_by(expr("adjusted - ta_avg"), "tm"))
        )
    )
    assert earliest_adjustments == pytest.approx(
        dict.fromkeys(range(8), 0.0) | {2: -0.5, 5: -1.0}, abs=0.25
    )


def test_no_shifts_detected_in_short_noisy_series(spark, awkward_dir):
    assert (
        detect_station_shifts(spark, awkward_dir).filter("finding = 'shift'").collect()
        == []
    )


def test_long_series_without_shifts_are_clean_and_skipped_stations_are_flagged(
    spark, tmp_path
):
    rng = np.random.default_rng(4)
    days = make_date_range(date(2015, 1, 1), 3650)
    regional_noise = rng.normal(0, 3, len(days))
    station_noise = rng.normal(0, 0.7, (len(days), 42))
    for day_idx in range(1, len(days)):
        station_noise[day_idx] += 0.7 * station_noise[day_idx - 1]
    key_columns = {"stn": np.tile(np.arange(42), len(days)), "tm": np.repeat(days, 42)}
    observations = spark.createDataFrame(
        pa.table(
            key_columns | {"ta_avg": (station_noise + regional_noise[:, None]).ravel()}
        )
    )
    observations = observations.withColumn(
        "fetched_at", col("tm").cast("timestamp_ntz")
    )
    stations = make_df(
        spark,
        "surface_stations",
        [make_station(stn, 35 + stn / 50, 127.0) for stn in range(41)],
    )
    findings_df = homogenize(
        observations.filter("stn <> 40 OR tm < '2015-07-01'"), stations, str(tmp_path)
    )
    *evaluated_rows, short_series_row, no_position_row = to_sorted_rows(
        findings_df.select("stn", "finding").distinct()
    )
    assert (short_series_row, no_position_row) == (
        (40, "too_few_neighbours"),
        (41, "no_position"),
    )
    assert (
        len(evaluated_rows) == 40
        and sum(finding == "clean" for _, finding in evaluated_rows) >= 38
    )
    unadjusted_df = (
        StoredTable(spark, str(tmp_path / "adjusted"))
        .read()
        .filter("adjustment IS NULL")
    )
    assert to_sorted_rows(unadjusted_df.select("stn").distinct()) == [(40,), (41,)]
