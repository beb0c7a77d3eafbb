"""Derive marine station name and position history, and buoy tracks, from the readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, struct

from obsflow.functions.clock import MICROS_PER_HOUR, time_bucket, to_micros
from obsflow.functions.geo import great_circle_km
from obsflow.functions.validity import has_valid_sea_position
from obsflow.operators.joins import prefilter
from obsflow.operators.sequences import (
    WEEK,
    find_constant_runs,
    add_time_position,
    with_previous,
)
from obsflow.operators.versions import sea_readings
from obsflow.sources.scratch import materialize
from obsflow.sources.tables import read_table

_TRACKED_COLUMNS = ["stn_ko", "lon_deg", "lat_deg"]
_BUOY_KEY = ["stn_id", "stn_ko"]


def build_station_history(marine_obs: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one ``version`` per period of unchanged station name and position.

    Each version is valid until the next one begins, so a station's periods have no overlaps or gaps.
    """
    bucketed_fixes = _get_position_fixes(
        marine_obs, period=time_bucket(col("tm_kst"), WEEK)
    )
    station_attributes = bucketed_fixes.select(
        "stn_id", "period", "tm_kst", struct(*_TRACKED_COLUMNS).alias("identity")
    )
    runs = find_constant_runs(
        station_attributes, ["stn_id"], "tm_kst", ["identity"], period="period"
    )
    periods = materialize(
        runs.select("stn_id", "value.*", "first_at", "readings"), "periods"
    )
    return add_time_position(periods, ["stn_id"], "first_at").selectExpr(
        "stn_id",
        "position AS version",
        *_TRACKED_COLUMNS,
        "first_at AS valid_from",
        "next_time AS valid_to",
        "readings",
    )


def summarize_buoy_tracks(marine_obs: DataFrame, min_positions: int = 3) -> DataFrame:
    """Compute path length, net displacement and top speed for buoys with at least ``min_positions`` positions.

    IDs of lost buoys are reassigned to new ones, so buoys are keyed by both ID and name.
    """
    # Most stations are moored. Their positions deduplicate map-side, so they are filtered out before any sort.
    drifter_candidates = (
        marine_obs.filter(has_valid_sea_position())
        .groupBy(*_BUOY_KEY)
        .agg(count_distinct("lat_deg", "lon_deg").alias("positions"))
        .filter(col("positions") >= min_positions)
    )
    fixes = _get_position_fixes(
        prefilter(
            marine_obs, drifter_candidates.select("stn_id"), ["stn_id"], "drifters"
        )
    )
    legs = with_previous(
        fixes, _BUOY_KEY, "tm_kst", ["tm_kst", "lat_deg", "lon_deg"]
    ).withColumn(
        "leg_km",
        great_circle_km("previous_lat_deg", "previous_lon_deg", "lat_deg", "lon_deg"),
    )
    leg_hours = (to_micros("tm_kst") - to_micros("previous_tm_kst")) / MICROS_PER_HOUR
    endpoint_exprs = [
        expr(f"{agg_name}_by({axis}_deg, tm_kst) AS {endpoint}_{axis}")
        for endpoint, agg_name in (("first", "min"), ("last", "max"))
        for axis in ("lat", "lon")
    ]
    return (
        legs.groupBy(*_BUOY_KEY)
        .agg(
            count_distinct("lat_deg", "lon_deg").alias("positions"),
            count("*").alias("fixes"),
            F.min("tm_kst").alias("first_at"),
            F.max("tm_kst").alias("last_at"),
            F.sum("leg_km").alias("path_km"),
            F.max(col("leg_km") / leg_hours).alias("top_kmh"),
            *endpoint_exprs,
        )
        .filter(col("positions") >= min_positions)
        .withColumn(
            "net_km", great_circle_km("first_lat", "first_lon", "last_lat", "last_lon")
        )
        .select(
            *_BUOY_KEY, "fixes", "first_at", "last_at", "path_km", "net_km", "top_kmh"
        )
    )


def marine_station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective-dated history of each marine station's name and position."""
    return build_station_history(read_table(spark, data_dir, "marine_obs"))


def drifter_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance travelled and top speed of each drifting buoy."""
    return summarize_buoy_tracks(read_table(spark, data_dir, "marine_obs"))


def _get_position_fixes(
    marine_obs: DataFrame, period: Column | None = None
) -> DataFrame:
    return sea_readings(marine_obs, *_TRACKED_COLUMNS, period=period).filter(
        col("stn_ko").isNotNull() & has_valid_sea_position()
    )
