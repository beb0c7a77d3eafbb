"""Long-term temperature trends, adjusted for seasonality and changes in the station network."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    date_from_unix_date,
    datediff,
    expr,
    inline,
    month,
    struct,
    unix_date,
)

from obsflow.functions.clock import month_start
from obsflow.operators.versions import get_mean_temperatures
from obsflow.sources.scratch import materialize
from obsflow.sources.tables import read_table

DAYS_PER_DECADE = 3652.5


def compute_warming_rates(
    surface_obs: DataFrame, min_span_days: int = 730
) -> DataFrame:
    """Compute each station's least-squares warming rate per decade, after subtracting its calendar-month means.

    Anomalies sum to zero within a month, so their covariance with the date is the weighted sum of the within-month
    covariances. The slope can therefore be computed from twelve rows per station, with no join back to daily rows.
    """
    epoch_day = unix_date("tm").cast("double")
    monthly_stats_df = (
        get_mean_temperatures(surface_obs)
        .groupBy("stn", month("tm"))
        .agg(
            count("*").alias("n"),
            F.min("tm").alias("first_day"),
            F.max("tm").alias("last_day"),
            F.sum(epoch_day).alias("sum_x"),
            F.sum(epoch_day * epoch_day).alias("sum_xx"),
            covar_pop(epoch_day, "ta_avg").alias("covariance"),
        )
    )
    slope_sql = (
        "try_divide(sum(n * covariance), sum(sum_xx) - pow(sum(sum_x), 2) / sum(n))"
    )
    return (
        monthly_stats_df.groupBy("stn")
        .agg(
            F.sum("n").alias("days"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            (expr(slope_sql) * DAYS_PER_DECADE).alias("per_decade"),
        )
        .filter(datediff("last_day", "first_day") >= min_span_days)
    )


def compute_adjusted_monthly_series(
    surface_obs: DataFrame, num_iterations: int = 20, min_days: int = 10
) -> DataFrame:
    """Compute monthly mean temperature, both raw and adjusted for which stations reported in each month.

    Fits month levels and station offsets to the station-month means (``cell``) by alternating least squares.
    Starting from zero offsets, each iteration sets a month's level to the mean of its cells minus their station
    offsets, then a station's offset to the mean of its cells minus their month levels. Both steps are linear, so
    an iteration reduces to ``levels = base + overlap @ levels``, with one row and column per month in the series.
    Spark aggregates ``base`` and ``overlap`` over all stations once, so iterating needs no further scan or shuffle.
    """
    station_months_df = (
        get_mean_temperatures(surface_obs)
        .groupBy("stn", unix_date(month_start("tm")).alias("month"))
        .agg(avg("ta_avg").alias("cell"), count("*").alias("days"))
        .filter(col("days") >= min_days)
    )
    stations = station_months_df.groupBy("stn").agg(
        collect_list(struct("month", "cell")).alias("cells"),
        avg("cell").alias("station_mean"),
    )
    stations = materialize(stations, "station-months")
    series = (
        stations.select("station_mean", inline("cells"))
        .groupBy("month")
        .agg(
            count("*").alias("stations"),
            avg("cell").alias("raw_temp"),
            avg(col("cell") - col("station_mean")).alias("base"),
        )
        .toArrow()
        .sort_by("month")
    )
    levels = series["raw_temp"].to_numpy()
    overlap = (
        _build_month_overlap_matrix(stations, series["month"].to_numpy())
        / series["stations"].to_numpy()[:, None]
    )
    for _ in range(num_iterations - 1):
        levels = series["base"].to_numpy() + overlap @ levels
    adjusted_df = surface_obs.sparkSession.createDataFrame(
        series.append_column("adjusted_temp", pa.array(levels))
    )
    return adjusted_df.select(
        date_from_unix_date("month").alias("month"),
        "stations",
        "raw_temp",
        "adjusted_temp",
    )


def station_warming_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warming rate in degrees per decade for each surface station whose data spans at least two years."""
    return compute_warming_rates(read_table(spark, data_dir, "surface_obs"))


def network_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly temperature series adjusted for stations joining and leaving the network."""
    return compute_adjusted_monthly_series(read_table(spark, data_dir, "surface_obs"))


def _build_month_overlap_matrix(stations: DataFrame, months: np.ndarray) -> np.ndarray:
    """For each pair of months, sum 1 / (station's month count) over the stations that reported in both."""
    num_months = len(months)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_overlap = np.zeros((num_months, num_months))
        for batch in batches:
            reported_months = batch["month"]
            indicator = np.zeros((len(reported_months), num_months))
            indicator[
                reported_months.value_parent_indices(),
                np.searchsorted(months, reported_months.flatten()),
            ] = 1.0
            partial_overlap += indicator.T @ (
                indicator / indicator.sum(axis=1, keepdims=True)
            )
        nonzero_idx = np.flatnonzero(partial_overlap)
        yield pa.record_batch(
            {"entry": nonzero_idx, "weight": partial_overlap.ravel()[nonzero_idx]}
        )

    partial_sums_df = stations.select("cells.month").mapInArrow(
        aggregate_partition, "entry bigint, weight double"
    )
    sums = (
        partial_sums_df.groupBy("entry").agg(F.sum("weight").alias("weight")).toArrow()
    )
    overlap = np.zeros(num_months * num_months)
    overlap[sums["entry"].to_numpy()] = sums["weight"].to_numpy()
    return overlap.reshape(num_months, num_months)
