"""Sea temperature, wind and wave statistics, and marine archive coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    month,
    percentile_approx,
    to_date,
    when,
    xxhash64,
    year,
)

from obsflow.functions.clock import month_start
from obsflow.functions.validity import has_valid_sea_position, is_plausible
from obsflow.operators.versions import SEA_READING_KEY, has_complete_key, sea_readings
from obsflow.operators.yearly import year_over_year_change
from obsflow.sources.tables import read_table

# Exclusive upper bound in m/s for each wind strength category; all remaining speeds are "strong".
WIND_STRENGTH_THRESHOLDS = {"calm": 0.5, "light": 5.0, "moderate": 10.0}
WIND_SECTORS = 16

# 2**14 HyperLogLog registers give a relative standard error of 0.8 percent.
_SKETCH_BITS = 14


def compute_sea_temperature_trend(marine_obs: DataFrame) -> DataFrame:
    """Compute annual mean sea temperature and its year-over-year change, weighting station-days equally."""
    station_years = (
        _get_valid_sea_temperatures(marine_obs)
        .groupBy("stn_id", to_date("tm_kst").alias("day"))
        .agg(avg("tw_c").alias("daily"))
        .groupBy("stn_id", year("day").alias("year"))
        .agg(count("*").alias("days"), F.sum("daily").alias("total"))
    )
    annual_means = station_years.groupBy("year").agg(
        count("*").alias("stations"),
        F.sum("days").alias("station_days"),
        (F.sum("total") / F.sum("days")).alias("sea_temp"),
    )
    return annual_means.withColumn("sea_change", year_over_year_change("sea_temp"))


def compute_temperature_grid(
    marine_obs: DataFrame, cell_degrees: float = 0.5
) -> DataFrame:
    """Average monthly sea temperature per grid cell, keyed by its south-west corner. Stations have equal weight."""

    def snap_to_grid(axis: str) -> Column:
        return (floor(col(f"{axis}_deg") / cell_degrees) * cell_degrees).alias(
            f"cell_{axis}"
        )

    return (
        _get_valid_sea_temperatures(marine_obs, "lat_deg", "lon_deg")
        .filter(has_valid_sea_position())
        .groupBy(
            month_start("tm_kst").alias("month"),
            snap_to_grid("lat"),
            snap_to_grid("lon"),
            "stn_id",
        )
        .agg(count("*").alias("readings"), avg("tw_c").alias("station_mean"))
        .groupBy("month", "cell_lat", "cell_lon")
        .agg(
            count("*").alias("stations"),
            F.sum("readings").alias("readings"),
            avg("station_mean").alias("sea_temp"),
        )
    )


def compute_wind_distribution(marine_obs: DataFrame) -> DataFrame:
    """Count each station's readings by sector and strength. Sector 0 is centred on north; -1 means calm."""
    sector_width = 360 / WIND_SECTORS
    strength = coalesce(
        *(
            when(col("ws_m_s") < limit, name)
            for name, limit in WIND_STRENGTH_THRESHOLDS.items()
        ),
        lit("strong"),
    )
    direction_bin = (
        floor((col("wd_deg") + sector_width / 2) / sector_width) % WIND_SECTORS
    ).cast("int")
    sector = when(col("ws_m_s") < WIND_STRENGTH_THRESHOLDS["calm"], -1).otherwise(
        direction_bin
    )
    return (
        sea_readings(marine_obs, "wd_deg", "ws_m_s")
        .filter(is_plausible("wd_deg") & is_plausible("ws_m_s"))
        .groupBy("stn_id", sector.alias("sector"), strength.alias("strength"))
        .agg(count("*").alias("readings"))
        .withColumn(
            "share",
            col("readings") / F.sum("readings").over(Window.partitionBy("stn_id")),
        )
    )


def compute_wave_percentiles(marine_obs: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Compute each station's maximum and approximate percentile wave heights (rank error 1 / ``accuracy``)."""
    return (
        sea_readings(marine_obs, "wh_m")
        .filter(is_plausible("wh_m"))
        .groupBy("stn_id")
        .agg(
            count("*").alias("readings"),
            F.max("wh_m").alias("max_wave"),
            percentile_approx("wh_m", [0.5, 0.9, 0.99], accuracy).alias("p"),
        )
        .selectExpr(
            "stn_id",
            "readings",
            "max_wave",
            "p[0] AS p50",
            "p[1] AS p90",
            "p[2] AS p99",
        )
    )


def estimate_archive_coverage(marine_obs: DataFrame) -> DataFrame:
    """Estimate distinct stations, station-days and readings per month, per year and overall.

    Rows are aggregated once into monthly HyperLogLog sketches. Yearly and overall counts are unions of those
    sketches, so no raw rows are shuffled.
    """
    sketch_keys = {
        "stations": col("stn_id"),
        "station_days": xxhash64("stn_id", to_date("tm_kst")),
        "readings": xxhash64("stn_id", "tm_kst"),
    }
    monthly_sketches = (
        marine_obs.filter(has_complete_key(SEA_READING_KEY))
        .groupBy(year("tm_kst").alias("year"), month("tm_kst").alias("month"))
        .agg(
            count("*").alias("arrivals"),
            *(
                hll_sketch_agg(key, _SKETCH_BITS).alias(name)
                for name, key in sketch_keys.items()
            ),
        )
    )
    period = "if(year IS NULL, 'all', concat_ws('-', format_string('%04d', year), lpad(month, 2, '0')))"
    return (
        monthly_sketches.rollup("year", "month")
        .agg(
            F.sum("arrivals").alias("arrivals"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_keys
            ),
        )
        .selectExpr(f"{period} AS period", "arrivals", *sketch_keys)
    )


def annual_sea_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual mean sea temperature and its year-over-year change."""
    return compute_sea_temperature_trend(read_table(spark, data_dir, "marine_obs"))


def sea_temperature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly mean sea temperatures on a half-degree grid."""
    return compute_temperature_grid(read_table(spark, data_dir, "marine_obs"))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each marine station's wind distribution by direction and strength."""
    return compute_wind_distribution(read_table(spark, data_dir, "marine_obs"))


def approx_wave_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median, 90th and 99th percentile wave heights per marine station."""
    return compute_wave_percentiles(read_table(spark, data_dir, "marine_obs"))


def approx_marine_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of stations, station-days and readings in the marine archive."""
    return estimate_archive_coverage(read_table(spark, data_dir, "marine_obs"))


def _get_valid_sea_temperatures(marine_obs: DataFrame, *columns: str) -> DataFrame:
    return sea_readings(marine_obs, "tw_c", *columns).filter(is_plausible("tw_c"))
