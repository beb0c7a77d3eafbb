"""Spatial joins of marine stations to the buoy catalogue and to nearby land stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, struct, to_date

from obsflow.functions.geo import great_circle_km
from obsflow.functions.validity import (
    has_valid_catalogue_position,
    has_valid_sea_position,
    is_plausible,
)
from obsflow.operators.nearest import nearest
from obsflow.operators.versions import get_mean_temperatures, sea_readings
from obsflow.plans.spatial.positions import (
    to_join_targets,
    get_land_positions,
    get_latest_sea_positions,
)
from obsflow.sources.tables import read_table


def match_buoys(marine_obs: DataFrame, buoy_stations: DataFrame) -> DataFrame:
    """Match each marine station to the nearest catalogue entry with the same id, since ids are not unique."""
    catalogue_entries = (
        buoy_stations.filter(has_valid_catalogue_position())
        .selectExpr("stn_id", "stn_ko AS catalogue_name", "lat_degree", "lon_degree")
        .distinct()
    )
    sort_key = struct(
        great_circle_km("lat", "lon", "lat_degree", "lon_degree").alias("distance_km"),
        "lat_degree",
        "lon_degree",
        col("catalogue_name").isNull(),
        "catalogue_name",
    )
    return (
        get_latest_sea_positions(marine_obs, "stn_ko")
        .join(catalogue_entries, "stn_id", "left")
        .groupBy("stn_id", "stn_ko")
        .agg(
            count("lat_degree").cast("int").alias("candidates"),
            F.min(sort_key).alias("best"),
        )
        .select(
            "stn_id", "stn_ko", "candidates", "best.catalogue_name", "best.distance_km"
        )
        .withColumn("same_name", expr("coalesce(stn_ko = catalogue_name, false)"))
    )


def find_nearest_land_stations(
    marine_obs: DataFrame, stations: DataFrame, k: int = 3
) -> DataFrame:
    """Return the ``k`` land stations nearest to each marine station's latest position, with no distance limit."""
    neighbours = nearest(
        get_latest_sea_positions(marine_obs),
        to_join_targets(get_land_positions(stations)),
        ["stn_id"],
        k,
    )
    return neighbours.selectExpr("stn_id", "place", "target AS land_stn", "distance_km")


def compute_daily_sea_land_contrast(
    marine_obs: DataFrame,
    surface_obs: DataFrame,
    stations: DataFrame,
    within_km: float = 30.0,
) -> DataFrame:
    """Compare daily mean sea temperature with air temperature at the nearest land station reporting that day."""
    # The readings are already sorted by station and day, so a window uses less memory here than a hash aggregate.
    station_day_window = Window.partitionBy("stn_id", "period")
    sea_daily = (
        sea_readings(marine_obs, "tw_c", "lat_deg", "lon_deg", period=to_date("tm_kst"))
        .filter(is_plausible("tw_c") & has_valid_sea_position())
        .withColumns(
            {
                "sea_temp": avg("tw_c").over(station_day_window),
                "last_at": F.max("tm_kst").over(station_day_window),
            }
        )
        .filter("tm_kst = last_at")
        .selectExpr(
            "stn_id", "period AS tm", "sea_temp", "lat_deg AS lat", "lon_deg AS lon"
        )
    )
    positions = get_land_positions(stations)
    land_daily = to_join_targets(
        get_mean_temperatures(surface_obs).join(positions, "stn")
    )
    matches = nearest(
        sea_daily,
        land_daily,
        ["stn_id", "tm"],
        1,
        within_km=within_km,
        by=["tm"],
        sites=to_join_targets(positions),
    )
    return matches.selectExpr(
        "stn_id",
        "tm AS obs_date",
        "target AS land_stn",
        "distance_km",
        "sea_temp",
        "ta_avg AS land_temp",
        "sea_temp - ta_avg AS contrast",
    )


def buoy_catalogue_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each marine station to its entry in the buoy catalogue."""
    return match_buoys(
        read_table(spark, data_dir, "marine_obs"),
        read_table(spark, data_dir, "buoy_stations"),
    )


def nearest_land_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest land stations for each marine station."""
    stations = read_table(spark, data_dir, "surface_stations")
    return find_nearest_land_stations(
        read_table(spark, data_dir, "marine_obs"), stations
    )


def land_sea_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily sea temperatures with the air temperature at the nearest land station within 30 km."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("marine_obs", "surface_obs", "surface_stations")
    )
    return compute_daily_sea_land_contrast(*tables)
