"""Range checks for validating measurements."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Sentinel value that the service returns for a missing measurement.
MISSING_MARKER = -99.0

# The annual trend excludes days colder than this. That filters out the sentinel, but also some valid days.
TEMPERATURE_FLOOR = -20.0

# Inclusive bounds of physically possible values. 999 is an error code, except in pressure columns.
PLAUSIBLE_RANGES: dict[str, tuple[float, float]] = {
    "lat_deg": (-90, 90),
    "lon_deg": (-180, 180),
    "lat_degree": (-90, 90),
    "lon_degree": (-180, 180),
    "wh_m": (0, 30),
    "wd_deg": (0, 360),
    "ws_m_s": (0, 100),
    "ws_gst": (0, 100),
    "tw_c": (-5, 40),
    "ta_c": (-60, 60),
    "pa_hpa": (850, 1100),
    "hm_percent": (0, 100),
    "ta_avg": (-60, 60),
    "ta_max": (-60, 60),
    "ta_min": (-60, 60),
    "hm_avg": (0, 100),
    "ps_avg": (850, 1100),
    "ps_min": (850, 1100),
    "ca_tot": (0, 10),
    "rn_d99": (0, math.inf),
}


def is_plausible(measure_col: str) -> Column:
    """Return true if the measurement is within its plausible range, otherwise false or null."""
    return col(measure_col).between(*PLAUSIBLE_RANGES[measure_col])


def null_if_implausible(measure_col: str) -> Column:
    """Replace out-of-range measurements with null."""
    return when(is_plausible(measure_col), col(measure_col))


def has_valid_sea_position() -> Column:
    """Return true for marine readings whose latitude and longitude are both in range."""
    return is_plausible("lat_deg") & is_plausible("lon_deg")


def has_valid_catalogue_position() -> Column:
    """Return true for catalogue rows whose latitude and longitude are both in range."""
    return is_plausible("lat_degree") & is_plausible("lon_degree")


def meets_temperature_floor(
    max_col: str = "ta_max",
    avg_col: str = "ta_avg",
    min_col: str = "ta_min",
    floor: float = TEMPERATURE_FLOOR,
) -> Column:
    """Return true if the daily maximum, mean and minimum temperatures are all non-null and at least ``floor``."""
    return (col(max_col) >= floor) & (col(avg_col) >= floor) & (col(min_col) >= floor)
