"""Extreme weather at surface stations: spells, wettest periods, record highs and hottest days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    datediff,
    desc,
    explode,
    lit,
    month,
    row_number,
    struct,
    unix_date,
    when,
    year,
)

from obsflow.functions.validity import is_plausible, null_if_implausible
from obsflow.operators.versions import station_days
from obsflow.plans.climate import thresholds
from obsflow.sources.tables import read_table


def spells(surface_obs: DataFrame) -> DataFrame:
    """Find heat waves, cold waves and dry spells as runs of consecutive days. A missing day ends a run."""
    conditions = {
        "heat": null_if_implausible("ta_max") >= thresholds.HOT_DAY_C,
        "cold": null_if_implausible("ta_min") <= thresholds.COLD_DAY_C,
        "dry": null_if_implausible("rn_d99") < thresholds.WET_DAY_MM,
    }
    kind = col("kind")
    min_days_by_kind = create_map(
        *(lit(item) for entry in thresholds.MIN_SPELL_DAYS.items() for item in entry)
    )
    # Gaps and islands: the date minus its row number is constant within a run of consecutive days.
    island_id = unix_date("tm") - row_number().over(
        Window.partitionBy("stn", "kind").orderBy("tm")
    )
    return (
        station_days(surface_obs, "ta_max", "ta_min", "rn_d99")
        .withColumn(
            "kind",
            explode(
                array(
                    *(when(condition, name) for name, condition in conditions.items())
                )
            ),
        )
        .filter(kind.isNotNull())
        .withColumn("run", island_id)
        .groupBy("stn", "kind", "run")
        .agg(
            F.min("tm").alias("first_day"),
            F.max("tm").alias("last_day"),
            count("*").cast("int").alias("days"),
            when(kind == "heat", F.max("ta_max"))
            .when(kind == "cold", F.min("ta_min"))
            .alias("peak"),
        )
        .filter(col("days") >= min_days_by_kind[kind])
        .drop("run")
    )


def wettest_stretches(surface_obs: DataFrame, window_days: int = 5) -> DataFrame:
    """Find the wettest ``window_days`` consecutive measured days per station and year.

    A window belongs to the year of its last day. Ties go to the earliest window.
    """
    station_window = Window.partitionBy("stn").orderBy("tm")
    rolling_totals_df = (
        station_days(surface_obs, "rn_d99")
        .filter(is_plausible("rn_d99"))
        .select(
            "stn",
            F.lag("tm", window_days - 1).over(station_window).alias("first_day"),
            col("tm").alias("last_day"),
            # Round so that equal totals tie regardless of floating-point summation order.
            F.round(
                sum(
                    F.lag("rn_d99", lag).over(station_window)
                    for lag in range(window_days)
                ),
                6,
            ).alias("rainfall"),
        )
        .filter(datediff("last_day", "first_day") == window_days - 1)
    )
    wettest_first = struct(-col("rainfall"), "first_day", "last_day", "rainfall")
    return (
        rolling_totals_df.groupBy("stn", year("last_day").alias("year"))
        .agg(F.min(wettest_first).alias("best"))
        .select("stn", "year", "best.first_day", "best.last_day", "best.rainfall")
    )


def broken_heat_records(surface_obs: DataFrame, min_history: int = 31) -> DataFrame:
    """Find days that broke a station's record high for the calendar month, given ``min_history`` prior days or more."""
    prior_days = (
        Window.partitionBy("stn", month("tm"))
        .orderBy("tm")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hottest_first = struct(-col("ta_max"), "tm", "ta_max")
    return (
        _get_daily_highs(surface_obs)
        .withColumns(
            {
                "history": count("*").over(prior_days),
                "old": F.min(hottest_first).over(prior_days),
            }
        )
        .filter((col("history") >= min_history) & (col("ta_max") > col("old.ta_max")))
        .selectExpr(
            "stn",
            "tm",
            "ta_max",
            "old.ta_max AS old_record",
            "old.tm AS old_record_day",
        )
    )


def hottest_days(
    surface_obs: DataFrame, stations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` hottest station-days per year. Spark applies the limit map-side before the shuffle."""
    rank_window = Window.partitionBy("year").orderBy(desc("ta_max"), "tm", "stn")
    station_names_df = stations.groupBy(col("stn_id").alias("stn")).agg(
        F.min("stn_ko").alias("station_name")
    )
    return (
        _get_daily_highs(surface_obs)
        .withColumn("year", year("tm"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(station_names_df, "stn", "left")
        .select("year", "place", "stn", "station_name", "tm", "ta_max")
    )


def weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each surface station's heat waves, cold waves and dry spells."""
    return spells(read_table(spark, data_dir, "surface_obs"))


def wettest_five_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wettest five consecutive days per surface station and year."""
    return wettest_stretches(read_table(spark, data_dir, "surface_obs"))


def record_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a surface station broke its record high for the calendar month."""
    return broken_heat_records(read_table(spark, data_dir, "surface_obs"))


def hottest_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hottest station-days of each year, with station names."""
    return hottest_days(
        read_table(spark, data_dir, "surface_obs"),
        read_table(spark, data_dir, "surface_stations"),
    )


def _get_daily_highs(surface_obs: DataFrame) -> DataFrame:
    return station_days(surface_obs, "ta_max").filter(is_plausible("ta_max"))
