"""Quality checks on observed values: column profiles, consistency checks, revisions, and a temperature floor audit."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, year

from obsflow.functions.validity import (
    MISSING_MARKER,
    PLAUSIBLE_RANGES,
    TEMPERATURE_FLOOR,
)
from obsflow.operators.joins import with_join_hint
from obsflow.operators.sequences import with_previous
from obsflow.operators.versions import (
    SEA_READING_KEY,
    STATION_DAY_KEY,
    has_complete_key,
    station_days,
)
from obsflow.plans.warehouse.marts import MARINE_MART_MEASURES, SURFACE_MART_MEASURES
from obsflow.schemas import MARINE, SURFACE, Layout
from obsflow.sources.scratch import materialize
from obsflow.sources.tables import read_table

# Pairs of measures where the first must not exceed the second on the same day.
ORDERED_PAIRS = (
    ("ta_min", "ta_avg"),
    ("ta_avg", "ta_max"),
    ("ta_min", "ta_max"),
    ("hm_min", "hm_avg"),
    ("ws_avg", "ws_max"),
    ("ws_max", "ws_ins"),
    ("ps_min", "ps_avg"),
    ("ps_avg", "ps_max"),
    ("ss_day", "ss_dur"),
    ("rn_60m_max", "rn_day"),
)

# Whole-stage codegen only applies to aggregates of up to 100 fields, and each measure needs five.
_MEASURES_PER_SCAN = 14


def profile_measures(observations: DataFrame, layout: Layout) -> DataFrame:
    """Profile each numeric measure by year: null and missing-value sentinel counts, and statistics of the other values.

    Measures are first pre-aggregated per station in wide format, one batch per scan, so each measure is read once.
    Only these partial aggregates are unpivoted to a row per measure, and the distinct station count becomes a plain count.
    """
    time_col, station_col = layout.names[:2]

    def build_stats_sql(measure: str) -> str:
        value = f"if({measure} = {MISSING_MARKER}D, NULL, {measure})"
        return f"""struct('{measure}' AS measure, count({measure}) AS filled, count({value}) AS measured,
                          min({value}) AS least, max({value}) AS greatest, sum({value}) AS total)"""

    station_years = observations.dropna(subset=[time_col]).groupBy(
        year(time_col).alias("year"), col(station_col).alias("stn")
    )

    def aggregate_batch(start: int) -> DataFrame:
        stats_sql = ", ".join(
            map(build_stats_sql, layout.measures[start : start + _MEASURES_PER_SCAN])
        )
        return station_years.agg(
            count("*").alias("rows"), expr(f"array({stats_sql}) AS sums")
        )

    return (
        reduce(
            DataFrame.union,
            map(aggregate_batch, range(0, len(layout.measures), _MEASURES_PER_SCAN)),
        )
        .selectExpr("year", "stn", "rows", "inline_outer(sums)")
        .groupBy("year", "measure")
        .agg(
            expr("sum(rows - filled) AS null_count"),
            expr("sum(filled - measured) AS marker_count"),
            expr("sum(measured) AS value_count"),
            expr("min(least) AS min_value"),
            expr("max(greatest) AS max_value"),
            expr("try_divide(sum(total), sum(measured)) AS mean_value"),
            expr("count_if(stn IS NOT NULL AND measured > 0) AS stations"),
        )
    )


def find_ordering_violations(surface_obs: DataFrame) -> DataFrame:
    """Return one row per station-day and violated ``ORDERED_PAIRS`` constraint."""
    measures = dict.fromkeys(measure for pair in ORDERED_PAIRS for measure in pair)
    stack_args = ", ".join(
        f"'{low}', '{high}', {low}, {high}" for low, high in ORDERED_PAIRS
    )

    def build_violation_sql(low: str, high: str) -> str:
        return f"({low} > {high} AND {low} <> {MISSING_MARKER} AND {high} <> {MISSING_MARKER})"

    return (
        station_days(surface_obs, *measures)
        .filter(" OR ".join(build_violation_sql(*pair) for pair in ORDERED_PAIRS))
        .selectExpr(
            *STATION_DAY_KEY,
            f"stack({len(ORDERED_PAIRS)}, {stack_args}) AS (low_column, high_column, low_value, high_value)",
        )
        .filter(build_violation_sql("low_value", "high_value"))
    )


def find_revisions(
    observations: DataFrame, key: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return one row per observation, fetch and measure whose value changed since the previous fetch."""
    fetches = observations.filter(has_complete_key(key)).select(
        *key, "fetched_at", *measures
    )
    # Few observations are fetched more than once. Filtering to those keys first avoids sorting the rest.
    refetched_keys = (
        fetches.groupBy(*key)
        .agg(expr("min(fetched_at) < max(fetched_at) AS twice"))
        .filter("twice")
    )
    # Materialize before deduplicating: Spark only splits a skewed join partition if nothing reuses the join's shuffle.
    refetched_rows = fetches.join(
        with_join_hint(refetched_keys.select(*key), "refetched"), list(key), "left_semi"
    )
    versions = materialize(refetched_rows, "versions").distinct()
    stack_args = ", ".join(
        f"'{measure}', previous_{measure}, {measure}" for measure in measures
    )
    return (
        with_previous(
            versions,
            key,
            "fetched_at",
            ["fetched_at", *measures],
            block=timedelta(hours=1),
        )
        .filter("previous_fetched_at IS NOT NULL")
        .selectExpr(
            "*",
            f"stack({len(measures)}, {stack_args}) AS (measure, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .select(
            *key,
            "fetched_at",
            "measure",
            "previous_fetched_at",
            "old_value",
            "new_value",
        )
    )


def audit_temperature_floor(
    surface_obs: DataFrame, floor: float = TEMPERATURE_FLOOR
) -> DataFrame:
    """Count the rows dropped and kept per year by the trend's temperature floor, by category.

    The categories include valid cold days that are dropped and implausibly high values that are kept.
    """
    temperature_cols = "ta_max, ta_avg, ta_min"
    categories = {
        "dropped_null": "ta_max IS NULL OR ta_avg IS NULL OR ta_min IS NULL",
        "dropped_marker": f"{MISSING_MARKER} IN ({temperature_cols})",
        "dropped_cold": f"least({temperature_cols}) < {floor}",
        "kept_impossible": f"greatest({temperature_cols}) > {PLAUSIBLE_RANGES['ta_max'][1]}",
        "kept_plausible": "true",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in categories.items()
    )
    return (
        surface_obs.selectExpr("year(tm) AS year", f"CASE {when_clauses} END AS class")
        .groupBy("year")
        .agg(
            count("*").alias("total"),
            *(count_if(col("class") == name).alias(name) for name in categories),
        )
    )


def surface_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric land measure by year."""
    return profile_measures(read_table(spark, data_dir, "surface_obs"), SURFACE)


def marine_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every marine measure by year, including how many stations have each sensor."""
    return profile_measures(read_table(spark, data_dir, "marine_obs"), MARINE)


def surface_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the land station-days that fail cross-column consistency checks."""
    return find_ordering_violations(read_table(spark, data_dir, "surface_obs"))


def surface_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes made by later fetches to the daily land mart's measures."""
    return find_revisions(
        read_table(spark, data_dir, "surface_obs"),
        STATION_DAY_KEY,
        list(SURFACE_MART_MEASURES),
    )


def marine_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes made by later fetches to the daily marine mart's measures."""
    return find_revisions(
        read_table(spark, data_dir, "marine_obs"),
        SEA_READING_KEY,
        list(MARINE_MART_MEASURES),
    )


def temperature_floor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped and kept by the yearly trend's temperature floor."""
    return audit_temperature_floor(read_table(spark, data_dir, "surface_obs"))
