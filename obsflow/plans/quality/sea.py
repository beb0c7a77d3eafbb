"""Clean marine readings and detect stuck sensors."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from obsflow.functions.validity import has_valid_sea_position, null_if_implausible
from obsflow.operators.sequences import find_constant_runs
from obsflow.operators.versions import sea_readings
from obsflow.schemas import MARINE
from obsflow.sources.scratch import new_scratch_folder
from obsflow.sources.stored import StoredTable
from obsflow.sources.tables import read_table

# Measures that never stay constant for hours on a working sensor.
STUCK_CHECK_MEASURES = ("tw_c", "ta_c", "pa_hpa")


def nullify_invalid_values(readings: DataFrame) -> DataFrame:
    """Replace missing-value sentinels and out-of-range values with nulls. Idempotent for the measure values.

    A position needs both coordinates, so both are nulled if either is invalid. ``cleared`` counts the values
    nulled in each row.
    """
    cleaned_cols = {
        measure: null_if_implausible(measure) for measure in MARINE.measures
    }
    cleaned_cols |= {
        coord: when(has_valid_sea_position(), col(coord))
        for coord in ("lon_deg", "lat_deg")
    }
    cleared_count = sum(
        (col(name).isNotNull() & value.isNull()).cast("int")
        for name, value in cleaned_cols.items()
    )
    return (
        readings.withColumn("cleared", cleared_count)
        .withColumns(cleaned_cols)
        .select(*MARINE.names, "cleared")
    )


def find_stuck_runs(
    marine_obs: DataFrame,
    min_readings: int = 12,
    min_duration: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Find long runs of identical values. Missing values and reporting gaps are ignored and do not end a run."""
    readings = sea_readings(marine_obs, *STUCK_CHECK_MEASURES)
    cleaned_readings = readings.withColumns(
        {measure: null_if_implausible(measure) for measure in STUCK_CHECK_MEASURES}
    )
    return (
        find_constant_runs(
            cleaned_readings, ["stn_id"], "tm_kst", STUCK_CHECK_MEASURES, min_readings
        )
        .filter(col("last_at") - col("first_at") >= lit(min_duration))
        .selectExpr(
            "stn_id",
            "series AS measure",
            "first_at",
            "last_at",
            "value AS stuck_value",
            "readings",
        )
    )


def clean_marine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of the latest version of each marine reading, with invalid values set to null."""
    readings = sea_readings(
        read_table(spark, data_dir, "marine_obs"), "stn_ko", *MARINE.measures
    )
    return StoredTable(spark, new_scratch_folder(spark, "clean-marine")).replace(
        nullify_invalid_values(readings)
    )


def stuck_marine_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find marine sensors that repeat the same value for at least twelve readings and six hours."""
    return find_stuck_runs(read_table(spark, data_dir, "marine_obs"))
