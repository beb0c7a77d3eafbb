"""Seasonal temperature normals per station, and daily anomalies relative to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    dayofyear,
    element_at,
    explode,
    expr,
    greatest,
    lit,
    month,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from obsflow.functions.validity import MISSING_MARKER
from obsflow.operators.versions import get_mean_temperatures, station_days
from obsflow.sources.tables import read_table

_DAYS_IN_LEAP_YEAR = 366
_TOLERANCE = 1e-9


def daily_anomalies(surface_obs: DataFrame, half_width: int = 7) -> DataFrame:
    """Compare each daily mean with the station's ``normal``: its mean within ``half_width`` days of that day of year.

    Days near the year boundary are duplicated with their day of year shifted by a full year, so that a single
    sliding window wraps around.
    """
    day_of_year = dayofyear("tm")
    window_positions = (
        when(
            day_of_year <= half_width,
            array(day_of_year, day_of_year + _DAYS_IN_LEAP_YEAR),
        )
        .when(
            day_of_year > _DAYS_IN_LEAP_YEAR - half_width,
            array(day_of_year, day_of_year - _DAYS_IN_LEAP_YEAR),
        )
        .otherwise(array(day_of_year))
    )
    seasonal_window = (
        Window.partitionBy("stn").orderBy("place").rangeBetween(-half_width, half_width)
    )
    return (
        get_mean_temperatures(surface_obs)
        .withColumn("place", explode(window_positions))
        .withColumns(
            {
                "basis": count("*").over(seasonal_window),
                "normal": avg("ta_avg").over(seasonal_window),
            }
        )
        .filter(col("place").between(1, _DAYS_IN_LEAP_YEAR))
        .selectExpr(
            "stn", "tm", "ta_avg", "basis", "normal", "ta_avg - normal AS anomaly"
        )
    )


def clipped_normals(surface_obs: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute normals per station and calendar month, with iterative sigma clipping until no outliers remain.

    A group has at most 31 values per year, so it fits in one array and is clipped to convergence within its row.
    This takes a single pass over the data, however many iterations the slowest group needs.
    """
    station_months_df = (
        station_days(surface_obs, "ta_avg")
        .filter(col("ta_avg") != MISSING_MARKER)
        .groupBy("stn", month("tm").alias("month"))
        .agg(sort_array(collect_list("ta_avg")).alias("temperatures"))
    )

    def clip_outliers(state: Column, iteration: Column) -> Column:
        threshold = num_stddevs * state["deviation"] + _TOLERANCE
        # The array is sorted, so checking its first and last values is enough to detect outliers.
        endpoints = (element_at(state["kept"], index) for index in (1, -1))
        max_deviation = greatest(
            *(F.abs(value - state["normal"]) for value in endpoints)
        )
        inliers = F.filter(
            state["kept"], lambda value: F.abs(value - state["normal"]) <= threshold
        )
        return when(
            max_deviation > threshold, _with_mean_and_stddev(inliers, iteration)
        ).otherwise(state)

    # Every iteration before convergence removes at least one value, so the array size bounds the iteration count.
    iterations = sequence(lit(1), size("temperatures"))
    final_state = aggregate(
        iterations, _with_mean_and_stddev(col("temperatures"), lit(0)), clip_outliers
    )
    return station_months_df.withColumn("final", final_state).selectExpr(
        "stn",
        "month",
        "bigint(size(final.kept)) AS kept",
        "bigint(size(temperatures) - size(final.kept)) AS removed",
        "final.steps AS rounds",
        "final.normal",
        "final.deviation",
    )


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily mean temperature with its anomaly from the station's seasonal normal."""
    return daily_anomalies(read_table(spark, data_dir, "surface_obs"))


def clipped_monthly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each surface station's monthly temperature normals, excluding values beyond three standard deviations."""
    return clipped_normals(read_table(spark, data_dir, "surface_obs"))


def _with_mean_and_stddev(values: Column, iteration: Column) -> Column:
    """Return a struct of a non-empty array, the iteration count, and the mean and population standard deviation."""

    def finalize(acc: Column) -> Column:
        mean = acc["sum"] / acc["count"]
        sum_of_squares = aggregate(
            values, lit(0.0), lambda total, value: total + F.pow(value - mean, 2)
        )
        stddev = sqrt(sum_of_squares / acc["count"])
        return struct(
            values.alias("kept"),
            iteration.alias("steps"),
            mean.alias("normal"),
            stddev.alias("deviation"),
        )

    def accumulate(acc: Column, value: Column) -> Column:
        return struct(
            (acc["sum"] + value).alias("sum"), (acc["count"] + 1).alias("count")
        )

    return aggregate(
        values, expr("struct(0D AS sum, 0 AS count)"), accumulate, finalize
    )
