"""Build the daily surface, daily marine and annual temperature trend marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, year

from obsflow.functions.validity import TEMPERATURE_FLOOR, meets_temperature_floor
from obsflow.operators.yearly import temperature_means, with_rounded_changes
from obsflow.plans.warehouse.tables import (
    ANNUAL_TEMPERATURE,
    MARINE_DAILY,
    STORED_COLUMN_NAMES,
    SURFACE_DAILY,
)
from obsflow.sources.catalog import Warehouse
from obsflow.sources.scratch import new_scratch_folder
from obsflow.sources.tables import read_table

# Source measure column -> daily mart column. Rainfall is the 09:00-to-09:00 total, not the calendar-day total.
SURFACE_MART_MEASURES = {
    "ta_avg": "avg_temp",
    "ta_max": "high_temp",
    "ta_min": "low_temp",
    "hm_avg": "humidity",
    "rn_d99": "rainfall",
}
MARINE_MART_MEASURES = {
    "tw_c": "sea_temp",
    "ta_c": "air_temp",
    "hm_percent": "humidity",
}


def transform_surface_daily(
    observations_df: DataFrame, stations_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Enrich surface observations with station name and coordinates, keeping any ``passthrough_cols``.

    The left join drops no rows: unmatched observations are kept, and duplicate station keys duplicate them.
    Catalyst broadcasts the station catalogue while its files are under the broadcast threshold; above that it
    shuffles both sides, and adaptive query execution splits skewed partitions.
    """
    station_lookup_df = stations_df.select(
        "stn_id", "stn_ko", "lon_degree", "lat_degree"
    )
    return observations_df.join(
        station_lookup_df, col("stn") == col("stn_id"), "left"
    ).selectExpr(
        "tm AS obs_date",
        "stn AS station_id",
        "stn_ko AS station_name",
        "lon_degree AS lon",
        "lat_degree AS lat",
        *(f"{measure} AS {alias}" for measure, alias in SURFACE_MART_MEASURES.items()),
        *passthrough_cols,
    )


def transform_marine_daily(readings_df: DataFrame) -> DataFrame:
    """Map marine readings to the daily mart schema, using each reading's own name and coordinates since buoys drift."""
    return readings_df.selectExpr(
        "to_date(tm_kst) AS obs_date",
        "stn_id AS station_id",
        "stn_ko AS station_name",
        "lon_deg AS lon",
        "lat_deg AS lat",
        *(f"{measure} AS {alias}" for measure, alias in MARINE_MART_MEASURES.items()),
    )


def compute_annual_trend(
    daily_df: DataFrame, floor: float = TEMPERATURE_FLOOR
) -> DataFrame:
    """Compute annual mean temperatures and year-over-year changes from surface mart rows that meet ``floor``."""
    temperature_cols = ("high_temp", "avg_temp", "low_temp")
    annual_means_df = (
        daily_df.filter(meets_temperature_floor(*temperature_cols, floor))
        .groupBy(year("obs_date").alias("year"))
        .agg(*temperature_means(*temperature_cols))
    )
    return with_rounded_changes(annual_means_df).orderBy(asc_nulls_last("year"))


def sort_by_day(daily_df: DataFrame) -> DataFrame:
    """Sort a daily mart by date, nulls last, so that file statistics enable data skipping on date filters."""
    # Range partitioning never splits equal keys. Salting the sort key with the input partition ID lets a
    # skewed date, or a large group of duplicate rows, spread across several tasks.
    return (
        daily_df.withColumn("_origin", spark_partition_id())
        .orderBy(asc_nulls_last("obs_date"), "station_id", "_origin")
        .drop("_origin")
    )


def read_mart(warehouse: Warehouse, mart: str) -> DataFrame:
    """Read a mart, renaming its stored display columns to their internal names."""
    return warehouse.read(mart).withColumnsRenamed(
        {stored: name for name, stored in STORED_COLUMN_NAMES[mart].items()}
    )


def build_surface_daily(
    warehouse: Warehouse, observations_df: DataFrame, stations_df: DataFrame
) -> DataFrame:
    """Create or replace the daily surface mart."""
    return _write_mart(
        warehouse,
        SURFACE_DAILY,
        sort_by_day(transform_surface_daily(observations_df, stations_df)),
    )


def build_marine_daily(warehouse: Warehouse, readings_df: DataFrame) -> DataFrame:
    """Create or replace the daily marine mart."""
    return _write_mart(
        warehouse, MARINE_DAILY, sort_by_day(transform_marine_daily(readings_df))
    )


def build_annual_trend(warehouse: Warehouse) -> DataFrame:
    """Create or replace the annual temperature mart from the stored daily surface mart."""
    return _write_mart(
        warehouse,
        ANNUAL_TEMPERATURE,
        compute_annual_trend(read_mart(warehouse, SURFACE_DAILY)),
    )


def surface_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily surface mart from the observation and station tables."""
    return read_mart(
        _build_warehouse_with_surface_daily(spark, data_dir), SURFACE_DAILY
    )


def marine_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily marine mart from the marine observation table."""
    warehouse = Warehouse(spark, new_scratch_folder(spark, "warehouse"))
    return build_marine_daily(warehouse, read_table(spark, data_dir, "marine_obs"))


def annual_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily surface mart, then derive the annual temperature trend from it."""
    return build_annual_trend(_build_warehouse_with_surface_daily(spark, data_dir))


def _write_mart(warehouse: Warehouse, mart: str, df: DataFrame) -> DataFrame:
    warehouse.replace(mart, df.withColumnsRenamed(STORED_COLUMN_NAMES[mart]))
    return read_mart(warehouse, mart)


def _build_warehouse_with_surface_daily(
    spark: SparkSession, data_dir: str
) -> Warehouse:
    warehouse = Warehouse(spark, new_scratch_folder(spark, "warehouse"))
    observations_df = read_table(spark, data_dir, "surface_obs")
    build_surface_daily(
        warehouse, observations_df, read_table(spark, data_dir, "surface_stations")
    )
    return warehouse
