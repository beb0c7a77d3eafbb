"""Resolve a single position for each station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, when

from obsflow.functions.validity import (
    has_valid_catalogue_position,
    has_valid_sea_position,
)
from obsflow.operators.joins import prefilter
from obsflow.operators.versions import sea_readings


def get_land_positions(stations: DataFrame) -> DataFrame:
    """Return ``stn``, ``lat`` and ``lon`` per station, taking the minimum position to deduplicate deterministically."""
    return (
        stations.filter(col("stn_id").isNotNull() & has_valid_catalogue_position())
        .groupBy(col("stn_id").alias("stn"))
        .agg(expr("min(struct(lat_degree AS lat, lon_degree AS lon)) AS position"))
        .select("stn", "position.*")
    )


def get_latest_sea_positions(marine_obs: DataFrame, *columns: str) -> DataFrame:
    """Return ``stn_id``, ``lat``, ``lon`` and ``columns`` from each station's latest reading with a valid position."""
    aliases = {"lat_deg": "lat", "lon_deg": "lon"} | {name: name for name in columns}
    return (
        sea_readings(_get_last_position_candidates(marine_obs), *aliases)
        .filter(has_valid_sea_position())
        .groupBy("stn_id")
        .agg(
            *(
                max_by(column, "tm_kst").alias(alias)
                for column, alias in aliases.items()
            )
        )
    )


def to_join_targets(land_df: DataFrame) -> DataFrame:
    """Rename the station and position columns to those expected on the target side of a spatial join."""
    return land_df.withColumnsRenamed(
        {"stn": "target", "lat": "target_lat", "lon": "target_lon"}
    )


def _get_last_position_candidates(marine_obs: DataFrame) -> DataFrame:
    """Prefilter to the rows that can determine each station's latest position, without shuffling the readings.

    Normally these are the versions of the latest reading with a valid position. If a row without one is at least
    as recent, it could be a refetch that retracted the position, so all of the station's rows are kept.
    """
    obs_time = col("tm_kst")
    latest_times = marine_obs.groupBy(col("stn_id").alias("station")).agg(
        F.max(when(has_valid_sea_position(), obs_time)).alias("placed_at"),
        F.max(when(has_valid_sea_position(), None).otherwise(obs_time)).alias(
            "unplaced_at"
        ),
    )
    is_candidate = expr(
        "stn_id = station AND (tm_kst = placed_at OR unplaced_at >= placed_at)"
    )
    return prefilter(marine_obs, latest_times, is_candidate, "last-placed")
