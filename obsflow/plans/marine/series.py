"""Resample irregular marine readings into regular time series and detect storm episodes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    to_date,
    when,
)

from obsflow.functions.clock import MICROS_PER_HOUR, epoch_hours_to_timestamp, to_micros
from obsflow.functions.validity import is_plausible, null_if_implausible
from obsflow.operators.sequences import (
    aggregate_block_spans,
    merge_spans,
    with_recent_previous,
)
from obsflow.operators.versions import (
    SEA_READING_KEY,
    keep_first_per_key,
    has_complete_key,
    sea_readings,
)
from obsflow.schemas import MARINE
from obsflow.sources.tables import read_table


def get_daily_slot_readings(
    marine_obs: DataFrame, slot: timedelta = timedelta(hours=14)
) -> DataFrame:
    """Return the latest version of the last reading in the hour up to ``slot``, per station and day.

    Filtering by time first, then selecting the reading and its version together, needs only one shuffle.
    """
    time_before_slot = lit(slot) - (
        col("tm_kst") - to_date("tm_kst").cast("timestamp_ntz")
    )
    candidates = (
        marine_obs.filter(has_complete_key(SEA_READING_KEY))
        .withColumns({"obs_date": to_date("tm_kst"), "early": time_before_slot})
        .filter("early >= INTERVAL 0 HOURS AND early < INTERVAL 1 HOUR")
    )
    latest_readings = keep_first_per_key(
        candidates, ["stn_id", "obs_date"], desc("tm_kst"), desc("fetched_at")
    )
    return latest_readings.selectExpr(
        "obs_date", *MARINE.names, "int(early div INTERVAL 1 MINUTE) AS minutes_early"
    )


def resample_hourly(
    marine_obs: DataFrame,
    measure: str = "pa_hpa",
    max_gap: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Resample a measure to full hours, interpolating linearly between readings at most ``max_gap`` apart."""
    readings = (
        sea_readings(marine_obs, measure)
        .filter(is_plausible(measure))
        .withColumn("at", to_micros("tm_kst"))
    )
    micros = col("at")
    previous_micros = col("previous_at")
    hour = col("hour")
    value = col(measure)
    previous_value = col(f"previous_{measure}")

    # Each reading covers the full hours since the previous reading, or only its own timestamp after a long gap.
    lower_bound = coalesce(previous_micros, micros - 1)
    first_hour, last_hour = (
        call_function("div", time - pmod(time, MICROS_PER_HOUR), lit(MICROS_PER_HOUR))
        for time in (lower_bound + MICROS_PER_HOUR, micros)
    )
    is_interpolated = hour * MICROS_PER_HOUR != micros
    interpolated_value = previous_value + (value - previous_value) * (
        (hour * MICROS_PER_HOUR - previous_micros) / (micros - previous_micros)
    )
    return (
        with_recent_previous(readings, ["stn_id"], "tm_kst", ["at", measure], max_gap)
        .withColumn(
            "hour",
            explode(when(first_hour <= last_hour, sequence(first_hour, last_hour))),
        )
        .select(
            "stn_id",
            epoch_hours_to_timestamp(hour).alias("hour_at"),
            when(is_interpolated, interpolated_value).otherwise(value).alias(measure),
            is_interpolated.alias("interpolated"),
        )
    )


def find_wave_episodes(
    marine_obs: DataFrame,
    min_height: float = 3.0,
    max_gap: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Sessionize high-wave readings at most ``max_gap`` apart into episodes, with their peak wave and gust."""
    high_wave_readings = (
        sea_readings(marine_obs, "wh_m", "ws_gst")
        .filter(null_if_implausible("wh_m") >= min_height)
        .select(
            *SEA_READING_KEY,
            lit(1).alias("readings"),
            struct(-col("wh_m"), "tm_kst", "wh_m").alias("peak"),
            null_if_implausible("ws_gst").alias("peak_gust"),
        )
    )
    aggregations = {"readings": F.sum, "peak": F.min, "peak_gust": F.max}
    spans = aggregate_block_spans(
        high_wave_readings, ["stn_id"], "tm_kst", max_gap, **aggregations
    )
    return merge_spans(spans, ["stn_id"], max_gap, **aggregations).selectExpr(
        "stn_id",
        "first_at",
        "last_at",
        "readings",
        "peak.wh_m AS peak_wave",
        "peak.tm_kst AS peak_at",
        "peak_gust",
    )


def marine_daily_slot_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily 14:00 snapshot of the marine readings."""
    return get_daily_slot_readings(read_table(spark, data_dir, "marine_obs"))


def marine_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly pressure per marine station, interpolating across gaps of up to three hours."""
    return resample_hourly(read_table(spark, data_dir, "marine_obs"))


def high_wave_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each marine station's storm episodes with waves of at least three metres."""
    return find_wave_episodes(read_table(spark, data_dir, "marine_obs"))
