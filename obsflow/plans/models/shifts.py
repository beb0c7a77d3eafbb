"""Detect and correct level shifts in station temperatures, such as those caused by a relocation or a new sensor.

Uses pairwise homogenization, following Menne and Williams (2009). Subtracting a neighbour's series removes the
weather common to both stations. The difference series consists of an offset, an annual cycle (their seasonal
amplitudes differ), noise, and a step wherever either station changed. A changepoint is attributed to a station
only if a majority of its neighbours, and at least two, show it on the same day.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct, year

from obsflow.operators.joins import with_join_hint
from obsflow.operators.nearest import nearest
from obsflow.operators.versions import get_mean_temperatures
from obsflow.plans.spatial.positions import to_join_targets, get_land_positions
from obsflow.sources.scratch import materialize, new_scratch_folder
from obsflow.sources.stored import StoredTable
from obsflow.sources.tables import read_table

# Pickle this module by value so executors can run the detector without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DAYS_PER_YEAR = 365.25
_SHIFT_COLUMNS = {
    "stn": "bigint",
    "day": "int",
    "shift": "double",
    "score": "double",
    "neighbours": "int",
}
_MIN_VOTES = 2

Comparison = tuple[np.ndarray, np.ndarray]
"""A difference series: the days shared with a neighbour, and the station's temperature minus the neighbour's on each."""


@dataclass(frozen=True)
class ShiftDetector:
    """Detection thresholds and the changepoint search over a single station's difference series."""

    candidates: int = 12
    neighbours: int = 5
    """Number of voting neighbours: those among the nearest ``candidates`` that track the station's weather best."""
    min_days: int = 60
    """Minimum overlapping days with a neighbour on each side of a changepoint, and minimum gap between changepoints."""
    min_shift: float = 0.5
    min_score: float = 4.0
    """Minimum t-statistic (shift divided by its standard error). The maximum over years of pure noise rarely reaches 3.7."""

    def find(self, series: pd.DataFrame) -> pd.DataFrame:
        """Detect one station's shifts, given one row per neighbouring ``target`` and one for the station itself.

        If there are none, return a single row with a null day and the maximum number of voting neighbours on any day.
        """
        stn = series["stn"].iloc[0]
        station = series[series["target"] == stn].iloc[0]
        pairs = []
        for neighbour in (
            series[series["target"] != stn].sort_values("target").itertuples()
        ):
            common_days, station_idx, neighbour_idx = np.intersect1d(
                station["days"], neighbour.days, assume_unique=True, return_indices=True
            )
            if (
                len(common_days) >= _DAYS_PER_YEAR
            ):  # with less overlap, a step is indistinguishable from the annual cycle
                pairs.append(
                    _remove_spikes(
                        common_days,
                        station["temperatures"][station_idx]
                        - neighbour.temperatures[neighbour_idx],
                    )
                )
        pairs = sorted(pairs, key=lambda pair: np.diff(pair[1]).std())[
            : self.neighbours
        ]
        changepoints = self._strongest_steps(pairs, station["days"]) if pairs else []

        # Estimate each shift's final size while controlling for all other changepoints.
        shifts = []
        for day in changepoints:
            shift, score, votes = self._consensus(
                pairs,
                np.array([day]),
                [other for other in changepoints if other != day],
            )
            shifts.append((stn, day, shift[0], score[0], votes[0]))
        shifts = [
            row
            for row in shifts
            if abs(row[2]) >= self.min_shift and row[3] >= self.min_score
        ]
        if not shifts:
            shifts = [
                (
                    stn,
                    None,
                    None,
                    None,
                    (
                        self._consensus(pairs, station["days"], [])[2].max()
                        if pairs
                        else 0
                    ),
                )
            ]
        return pd.DataFrame(shifts, columns=list(_SHIFT_COLUMNS))

    def _strongest_steps(self, pairs: list[Comparison], days: np.ndarray) -> list[int]:
        """Greedily add the highest-scoring changepoint and refit, until no candidate meets the thresholds."""
        changepoints: list[int] = []
        while (day := self._strongest_step(pairs, days, changepoints)) is not None:
            changepoints.append(day)
            # Earlier changepoint dates were biased by omitting the new one from the fit, so re-estimate them.
            for i, previous_day in enumerate(changepoints[:-1]):
                refined_day = self._strongest_step(
                    pairs, days, changepoints[:i] + changepoints[i + 1 :]
                )
                changepoints[i] = previous_day if refined_day is None else refined_day
        return changepoints

    def _strongest_step(
        self, pairs: list[Comparison], days: np.ndarray, changepoints: list[int]
    ) -> int | None:
        shift, score, _ = self._consensus(pairs, days, changepoints)
        eligible_scores = np.where(np.abs(shift) >= self.min_shift, score, 0.0)
        return (
            int(days[eligible_scores.argmax()])
            if eligible_scores.max() >= self.min_score
            else None
        )

    def _consensus(
        self, pairs: list[Comparison], days: np.ndarray, changepoints: list[int]
    ) -> tuple[np.ndarray, ...]:
        """Return, per candidate day, the median shift, the score reached by a majority of neighbours, and the vote count."""
        fits = [
            self._steps(common_days, differences, days, changepoints)
            for common_days, differences in pairs
        ]
        shifts, scores = (
            np.sort(np.array(values), axis=0) for values in zip(*fits)
        )  # NaN sorts last
        votes = (~np.isnan(scores)).sum(axis=0)
        median_idx = np.array([np.maximum(votes - 1, 0) // 2, votes // 2])
        day_idx = np.arange(len(days))
        lower_median, upper_median = scores[median_idx, day_idx]
        majority_score = np.where(
            votes >= _MIN_VOTES,
            np.maximum(np.maximum(lower_median, -upper_median), 0.0),
            0.0,
        )
        return (
            np.nan_to_num(shifts[median_idx, day_idx].mean(axis=0)),
            majority_score,
            votes,
        )

    def _steps(
        self,
        common_days: np.ndarray,
        differences: np.ndarray,
        days: np.ndarray,
        changepoints: list[int],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the least-squares size and t-statistic of a step on each of ``days``, or NaN where it is not estimable."""
        angle = 2 * np.pi * common_days / _DAYS_PER_YEAR
        step_indicators = [common_days >= day for day in changepoints]
        design_matrix = np.column_stack(
            [np.ones(len(common_days)), np.sin(angle), np.cos(angle), *step_indicators]
        )
        left_vectors, singular_values, _ = np.linalg.svd(
            design_matrix, full_matrices=False
        )
        basis = left_vectors[:, singular_values > 1e-9 * singular_values[0]]
        residual = differences - basis @ (basis.T @ differences)

        # Use cumulative sums to fit all candidate steps at once.
        n_before = np.searchsorted(common_days, days)
        last_idx = np.maximum(n_before - 1, 0)
        step_sum_squares = n_before - (np.cumsum(basis, axis=0)[last_idx] ** 2).sum(
            axis=1
        )
        is_estimable = (
            (n_before >= self.min_days)
            & (len(common_days) - n_before >= self.min_days)
            & (step_sum_squares > 1)
        )
        for day in changepoints:
            is_estimable &= np.abs(days - day) >= self.min_days
        step_sum_squares = np.where(is_estimable, step_sum_squares, np.nan)
        shift = -np.cumsum(residual)[last_idx] / step_sum_squares
        return shift, shift * np.sqrt(
            step_sum_squares * _effective_sample_fraction(residual)
        ) / _estimate_noise_std(residual)


def _remove_spikes(days: np.ndarray, differences: np.ndarray) -> Comparison:
    """Drop outliers from a centred 7-day rolling median, which preserves steps but is robust to spikes."""
    rolling_median = np.median(
        sliding_window_view(np.pad(differences, 3, mode="reflect"), 7), axis=1
    )
    is_inlier = np.abs(differences - rolling_median) <= 4 * _estimate_noise_std(
        np.diff(differences)
    ) / np.sqrt(2)
    return days[is_inlier], differences[is_inlier]


def _effective_sample_fraction(residuals: np.ndarray) -> float:
    """Return the effective sample size per observation, based on the lag-1 autocorrelation.

    Local weather persists for days and could be mistaken for a step without this correction.
    """
    autocorrelation = np.clip(
        residuals[1:] @ residuals[:-1] / max(residuals @ residuals, 1e-12), 0.0, 0.9
    )
    return (1 - autocorrelation) / (1 + autocorrelation)


def _estimate_noise_std(residuals: np.ndarray) -> float:
    """Estimate the standard deviation from the median absolute residual, floored at half the 0.1 degree resolution."""
    return max(1.4826 * np.median(np.abs(residuals)), 0.05)


def find_shifts(
    daily_temps: DataFrame,
    stations: DataFrame,
    detector: ShiftDetector = ShiftDetector(),
) -> DataFrame:
    """Return one row per shift in ``daily_temps`` (``stn``, ``tm``, ``ta_avg``), and one per station without shifts.

    ``finding`` is ``shift``, ``clean``, or the reason the station could not be tested: ``no_position``, or
    ``too_few_neighbours`` with at least a year of overlapping data.

    ``shift_day`` is the first day at the new level, ``shift`` the change in degrees, ``score`` its test statistic
    and ``neighbours`` the number of voting neighbours. Neighbours are selected per year, because stations open
    and close. Each pandas group holds the daily series of one station and a few neighbours, so its size is
    bounded by the date range.
    """
    daily_struct = expr("struct(unix_date(tm) AS day, ta_avg)")
    series = (
        daily_temps.repartition("stn")
        .groupBy("stn")
        .agg(sort_array(collect_list(daily_struct)).alias("series"))
        .selectExpr(
            "stn AS target", "series.day AS days", "series.ta_avg AS temperatures"
        )
    )
    neighbour_series = with_join_hint(
        _find_neighbours_including_self(daily_temps, stations, detector), "neighbours"
    ).join(series, "target")
    output_schema = ", ".join(
        f"{name} {sql_type}" for name, sql_type in _SHIFT_COLUMNS.items()
    )
    shifts = neighbour_series.groupBy("stn").applyInPandas(
        lambda pdf: detector.find(pdf), output_schema
    )
    stations_with_position = get_land_positions(stations).selectExpr(
        "stn", "true AS placed"
    )
    all_stations = (
        daily_temps.select("stn")
        .distinct()
        .join(stations_with_position, "stn", "left")
        .join(shifts, "stn", "left")
    )
    finding_sql = f"""CASE WHEN day IS NOT NULL THEN 'shift'
                       WHEN neighbours >= {_MIN_VOTES} THEN 'clean'
                       WHEN placed THEN 'too_few_neighbours'
                       ELSE 'no_position' END AS finding"""
    return all_stations.selectExpr(
        "stn",
        "date_from_unix_date(day) AS shift_day",
        "round(shift, 3) AS shift",
        "round(score, 1) AS score",
        "coalesce(neighbours, 0) AS neighbours",
        finding_sql,
    )


def adjust_series(daily_temps: DataFrame, shifts: DataFrame) -> DataFrame:
    """Add ``adjustment`` and ``adjusted`` columns that align earlier temperatures with the station's current level.

    Both are null for stations that could not be tested.
    """
    tested = shifts.where("finding IN ('shift', 'clean')")
    shifts_by_station = tested.groupBy("stn").agg(
        sort_array(collect_list(struct("shift_day", "shift"))).alias("shifts")
    )
    adjustment_sql = (
        "aggregate(shifts, 0D, (total, s) -> total + if(s.shift_day > tm, s.shift, 0D))"
    )
    return (
        daily_temps.join(shifts_by_station, "stn", "left")
        .selectExpr(*daily_temps.columns, f"{adjustment_sql} AS adjustment")
        .withColumn("adjusted", col("ta_avg") + col("adjustment"))
    )


def homogenize(surface_obs: DataFrame, stations: DataFrame, folder: str) -> DataFrame:
    """Write the shifts to ``<folder>/shifts`` and the adjusted series to ``<folder>/adjusted``; return the shifts."""
    spark = surface_obs.sparkSession
    daily_temps = materialize(get_mean_temperatures(surface_obs), "station-days")
    shifts = StoredTable(spark, f"{folder}/shifts").replace(
        find_shifts(daily_temps, stations)
    )
    StoredTable(spark, f"{folder}/adjusted").replace(adjust_series(daily_temps, shifts))
    return shifts


def detect_station_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each land station's mean temperature shifts, or why none were found, and write the adjusted series."""
    stations = read_table(spark, data_dir, "surface_stations")
    return homogenize(
        read_table(spark, data_dir, "surface_obs"),
        stations,
        new_scratch_folder(spark, "shifts"),
    )


def _find_neighbours_including_self(
    daily_temps: DataFrame, stations: DataFrame, detector: ShiftDetector
) -> DataFrame:
    """Pair each ``stn`` with itself and every ``target`` among its nearest neighbours in any year when both were active."""
    positions = get_land_positions(stations)
    active_years = (
        daily_temps.groupBy("stn", year("tm").alias("year"))
        .count()
        .where(col("count") >= detector.min_days)
    )
    station_years = materialize(
        active_years.join(positions, "stn").drop("count"), "station-years"
    )
    k = detector.candidates + 1
    neighbours = nearest(
        station_years,
        to_join_targets(station_years),
        ["stn", "year"],
        k,
        by=["year"],
        sites=to_join_targets(positions),
    )
    return neighbours.selectExpr(
        "stn", "explode(array(stn, target)) AS target"
    ).distinct()
