"""Climate summaries by station and month, station and year, and forecast district."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    month,
    percentile_approx,
    struct,
    when,
    year,
)

from obsflow.functions.clock import month_start
from obsflow.functions.validity import null_if_implausible, meets_temperature_floor
from obsflow.operators.versions import get_mean_temperatures, station_days
from obsflow.operators.yearly import temperature_means, with_rounded_changes
from obsflow.plans.climate import thresholds
from obsflow.sources.tables import read_table


def monthly_climate(surface_obs: DataFrame) -> DataFrame:
    """Aggregate by station and month. Measures are validated separately, so one bad sensor does not affect others."""
    hottest_first = when(col("ta_max").isNotNull(), struct(-col("ta_max"), "tm"))
    return (
        _get_plausible_station_days(
            surface_obs, "ta_avg", "ta_max", "ta_min", "hm_avg", "rn_d99"
        )
        .groupBy("stn", month_start("tm").alias("month"))
        .agg(
            _count_days(lit(True)).alias("days"),
            avg("ta_avg").alias("mean_temp"),
            F.max("ta_max").alias("highest_temp"),
            F.min(hottest_first)["tm"].alias("highest_day"),
            F.min("ta_min").alias("lowest_temp"),
            avg("hm_avg").alias("humidity"),
            F.sum("rn_d99").alias("rainfall"),
            _count_days(col("rn_d99") >= thresholds.WET_DAY_MM).alias("wet_days"),
        )
    )


def climate_indices(surface_obs: DataFrame) -> DataFrame:
    """Compute threshold day counts and heating and cooling degree days per station and year."""

    def sum_degree_days(excess: Column) -> Column:
        return F.sum(when(excess > 0, excess).when(excess <= 0, 0.0))

    return (
        _get_plausible_station_days(surface_obs, "ta_avg", "ta_max", "ta_min", "rn_d99")
        .groupBy("stn", year("tm").alias("year"))
        .agg(
            _count_days(lit(True)).alias("days"),
            _count_days(col("ta_min") < thresholds.FROST_C).alias("frost_days"),
            _count_days(col("ta_min") >= thresholds.TROPICAL_NIGHT_C).alias(
                "tropical_nights"
            ),
            _count_days(col("ta_max") >= thresholds.HOT_DAY_C).alias("hot_days"),
            _count_days(col("rn_d99") >= thresholds.HEAVY_RAIN_MM).alias(
                "heavy_rain_days"
            ),
            sum_degree_days(thresholds.DEGREE_DAY_BASE_C - col("ta_avg")).alias(
                "heating_degree_days"
            ),
            sum_degree_days(col("ta_avg") - thresholds.DEGREE_DAY_BASE_C).alias(
                "cooling_degree_days"
            ),
        )
    )


def trend_per_station(surface_obs: DataFrame) -> DataFrame:
    """Compute the yearly temperature trend per station, using the same temperature floor as the overall trend."""
    yearly_means_df = (
        station_days(surface_obs, "ta_max", "ta_avg", "ta_min")
        .filter(meets_temperature_floor())
        .groupBy("stn", year("tm").alias("year"))
        .agg(*temperature_means(), _count_days(lit(True)).alias("days"))
    )
    return with_rounded_changes(yearly_means_df, "stn").selectExpr(
        "* EXCEPT (days)", "days"
    )


def district_rollup(surface_obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute mean temperature by forecast district and year, with all subtotals.

    Days are pre-aggregated by station and year, so the join and the cube process about 365 times fewer rows.
    """
    districts_df = stations.groupBy(col("stn_id").alias("stn")).agg(
        F.min("fct_id").alias("district")
    )
    station_years_df = (
        get_mean_temperatures(surface_obs)
        .groupBy("stn", year("tm").alias("year"))
        .agg(count("*").alias("days"), F.sum("ta_avg").alias("total"))
    )
    return (
        station_years_df.join(districts_df, "stn", "left")
        .fillna("unknown", ["district"])
        .cube("district", "year")
        .agg(
            expr(
                "elt(int(grouping_id()) + 1, 'district_year', 'district', 'year', 'all') AS level"
            ),
            count_distinct("stn").alias("stations"),
            F.sum("days").alias("station_days"),
            (F.sum("total") / F.sum("days")).alias("mean_temp"),
        )
        .select("level", "district", "year", "stations", "station_days", "mean_temp")
    )


def temperature_percentiles(surface_obs: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute approximate percentiles of daily means per month and per year, with a rank error of 1 / ``accuracy``."""
    daily_df = surface_obs.select(
        year("tm").alias("year"),
        month("tm").alias("month"),
        null_if_implausible("ta_avg").alias("t"),
    )
    return (
        daily_df.dropna()
        .groupingSets([["year", "month"], ["year"]], "year", "month")
        .agg(
            count("*").alias("observations"),
            percentile_approx("t", [0.05, 0.5, 0.95], accuracy).alias("p"),
        )
        .selectExpr(
            "concat_ws('-', format_string('%04d', year), lpad(month, 2, '0')) AS period",
            "observations",
            "p[0] AS p05",
            "p[1] AS p50",
            "p[2] AS p95",
        )
    )


def monthly_station_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and extreme temperatures, humidity and rainfall per surface station and month."""
    return monthly_climate(read_table(spark, data_dir, "surface_obs"))


def yearly_climate_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frost days, hot days, tropical nights, heavy rain days and degree days per station and year."""
    return climate_indices(read_table(spark, data_dir, "surface_obs"))


def station_annual_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly temperature means and year-over-year changes for each surface station."""
    return trend_per_station(read_table(spark, data_dir, "surface_obs"))


def district_climate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean temperature and station counts by forecast district and year."""
    stations = read_table(spark, data_dir, "surface_stations")
    return district_rollup(read_table(spark, data_dir, "surface_obs"), stations)


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 5th, 50th and 95th percentiles of daily mean temperature, including all refetches."""
    return temperature_percentiles(read_table(spark, data_dir, "surface_obs"))


def _get_plausible_station_days(surface_obs: DataFrame, *measures: str) -> DataFrame:
    return station_days(surface_obs, *measures).withColumns(
        {name: null_if_implausible(name) for name in measures}
    )


def _count_days(condition: Column) -> Column:
    return count_if(condition).cast("int")
