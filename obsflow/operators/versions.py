"""Deduplicate repeated and refetched observations, keeping one version of each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, desc, expr, lit, pmod, row_number, xxhash64

from obsflow.functions.validity import is_plausible

STATION_DAY_KEY = ("stn", "tm")
SEA_READING_KEY = ("stn_id", "tm_kst")
_NUM_HASH_BUCKETS = 4096
_BUSY_ROWS = 15_000  # Minimum skew threshold; exceeds a week of per-minute readings from one station


def has_complete_key(key: Sequence[str]) -> Column:
    """Return a condition that is true when no key column is null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in key))


def keep_latest_fetch(
    df: DataFrame, key: Sequence[str], period: Column | None = None
) -> DataFrame:
    """Keep the row with the latest ``fetched_at`` for each key, dropping rows with a null key column.

    Each fetch yields one version, so ties are exact duplicates. Rows are deduplicated map-side before the
    shuffle, so duplicates and refetches cannot cause key skew.

    For a (station, time) key, ``period`` may be an expression that truncates the time, for example to the day.
    It is added as a column and the rows are repartitioned by station and period, so downstream operations on
    those groups avoid a second shuffle. In that case only skewed groups are deduplicated map-side, and
    detecting them triggers an eager scan of the keys.
    """
    return _deduplicate_by_fetch_time(df, key, "max", period)


def keep_earliest_fetch(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Like ``keep_latest_fetch``, but keep the row with the earliest ``fetched_at``."""
    return _deduplicate_by_fetch_time(df, key, "min")


def keep_first_per_key(
    df: DataFrame, key: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Keep each key's first row by ``order_by``. Catalyst plans this as a group limit before and after the shuffle."""
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def station_days(surface_obs: DataFrame, *columns: str) -> DataFrame:
    """Return ``stn``, ``tm`` and ``columns`` from the latest fetch of each surface station-day."""
    selected_df = surface_obs.select(*STATION_DAY_KEY, *columns, "fetched_at")
    return keep_latest_fetch(selected_df, STATION_DAY_KEY).drop("fetched_at")


def sea_readings(
    marine_obs: DataFrame, *columns: str, period: Column | None = None
) -> DataFrame:
    """Return ``stn_id``, ``tm_kst``, ``columns`` and any ``period`` from the latest fetch of each marine reading."""
    selected_df = marine_obs.select(*SEA_READING_KEY, *columns, "fetched_at")
    return keep_latest_fetch(selected_df, SEA_READING_KEY, period).drop("fetched_at")


def get_mean_temperatures(surface_obs: DataFrame) -> DataFrame:
    """Return ``stn``, ``tm`` and ``ta_avg`` for station-days whose latest mean temperature is plausible."""
    return station_days(surface_obs, "ta_avg").filter(is_plausible("ta_avg"))


def _deduplicate_by_fetch_time(
    df: DataFrame, key: Sequence[str], agg_name: str, period: Column | None = None
) -> DataFrame:
    keyed_df = df.filter(has_complete_key(key))
    order_by = desc("fetched_at") if agg_name == "max" else asc("fetched_at")
    if period is not None:
        station_col, time_col = key
        is_skewed = _is_in_skewed_group(keyed_df, station_col, period)
        if is_skewed is not None:
            keyed_df = keyed_df.filter(~is_skewed).unionByName(
                _deduplicate_by_fetch_time(keyed_df.filter(is_skewed), key, agg_name)
            )
        # A station's rows share most of their values, so sorting them together improves shuffle compression.
        # Sorting by station alone would use a radix sort, which reserves more memory.
        partitioned_df = (
            keyed_df.sortWithinPartitions(station_col, time_col)
            .repartition(station_col, period)
            .withColumn("period", period)
        )
        return keep_first_per_key(
            partitioned_df, [station_col, "period", time_col], order_by
        )
    # Numeric columns allow a hash aggregate. Strings force a sort aggregate that copies rows, so a window is faster.
    if any(sql_type == "string" for _, sql_type in df.dtypes):
        return keep_first_per_key(keyed_df, key, order_by)
    agg_exprs = (
        expr(f"{agg_name}_by({name}, fetched_at) AS {name}")
        for name in df.columns
        if name not in key
    )
    return keyed_df.groupBy(*key).agg(*agg_exprs).selectExpr(*df.columns)


def _is_in_skewed_group(df: DataFrame, *group_cols: Column | str) -> Column | None:
    """Return a condition matching groups that would add over 25% to a task's rows, or ``None`` if there are none.

    Rows are counted in a fixed number of hash buckets, so the collected counts stay small at any cardinality.
    The condition may therefore also match other groups in the same bucket.
    """
    bucket = pmod(xxhash64(*group_cols), lit(_NUM_HASH_BUCKETS))
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_counts.values())
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = max(
        _BUSY_ROWS, total_rows / _NUM_HASH_BUCKETS + total_rows / num_tasks / 4
    )
    skewed_buckets = [
        bucket_id
        for bucket_id, count in bucket_counts.items()
        if count > skew_threshold
    ]
    return bucket.isin(skewed_buckets) if skewed_buckets else None
