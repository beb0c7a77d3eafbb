"""Completeness checks for land observations: missing days, late-arriving data, and station catalogue mismatches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    lag,
    lead,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    to_date,
    when,
    year,
)

from obsflow.functions.clock import format_compact_date
from obsflow.functions.validity import is_plausible
from obsflow.operators.versions import STATION_DAY_KEY, has_complete_key
from obsflow.plans.extract.requests import build_fetch_runs
from obsflow.schemas import SURFACE
from obsflow.sources.tables import read_table


def find_missing_ranges(surface_obs: DataFrame) -> DataFrame:
    """Return the missing date ranges between each station's first and last reported day, for backfilling."""
    reported_days = (
        surface_obs.filter(has_complete_key(STATION_DAY_KEY))
        .select(*STATION_DAY_KEY)
        .distinct()
    )
    return (
        reported_days.withColumn(
            "before", lag("tm").over(Window.partitionBy("stn").orderBy("tm"))
        )
        .selectExpr(
            "stn",
            "before + 1 AS gap_start",
            "tm - 1 AS gap_end",
            "datediff(tm, before) - 1 AS days",
        )
        .filter("days > 0")
    )


def plan_gap_fetch_runs(
    gaps: DataFrame, submitted_at: Column, ids_per_run: int = 100
) -> DataFrame:
    """Build fetch runs to backfill the output of ``find_missing_ranges``, batching stations with identical gaps.

    Each run is limited to one bucket of ``ids_per_run`` consecutive station ids. This keeps the request URL
    short even after a network-wide outage.
    """
    batches = (
        gaps.groupBy("gap_start", "gap_end", col("stn") - pmod("stn", ids_per_run))
        .agg(
            array_join(
                sort_array(collect_list("stn")).cast("array<string>"), ":"
            ).alias("stn_list")
        )
        .select(
            lit(SURFACE.feed).alias("feed"),
            lit(None).cast("string").alias("network"),
            format_compact_date(col("gap_start")).alias("start_text"),
            format_compact_date(col("gap_end")).alias("end_text"),
            "stn_list",
        )
    )
    return build_fetch_runs(batches, submitted_at)


def compute_yearly_completeness(surface_obs: DataFrame) -> DataFrame:
    """Count expected, reported, usable and late days per station and year, from its first report to its last.

    A day is usable if its latest fetch has a plausible mean temperature, and late if it was first fetched more
    than one day after the observation date. Years in which a station reported nothing are included.
    """
    yearly_counts = (
        surface_obs.filter(has_complete_key(STATION_DAY_KEY))
        .groupBy(*STATION_DAY_KEY)
        .agg(
            max_by("ta_avg", "fetched_at").alias("ta_avg"),
            F.min("fetched_at").alias("first_fetch"),
        )
        .groupBy("stn", year("tm").alias("reported_year"))
        .agg(
            F.min("tm").alias("first_day"),
            F.max("tm").alias("last_day"),
            count("*").alias("reported_days"),
            count_if(is_plausible("ta_avg")).alias("usable_days"),
            count_if(datediff(to_date("first_fetch"), "tm") > 1).alias("late_days"),
        )
    )
    year_window = Window.partitionBy("stn").orderBy("reported_year")
    spans = yearly_counts.withColumns(
        {
            # Only a station's first and last year can be partial; "opened" and "closed" are null for other years.
            "opened": when(
                lag("reported_year").over(year_window).isNull(), col("first_day")
            ),
            "closed": when(
                lead("reported_year").over(year_window).isNull(), col("last_day")
            ),
            "silent_through": coalesce(
                lead("reported_year").over(year_window) - 1, "reported_year"
            ),
        }
    )
    return (
        spans.withColumn("year", explode(sequence("reported_year", "silent_through")))
        .selectExpr(
            "stn",
            "year",
            "datediff(least(closed, make_date(year, 12, 31)), greatest(opened, make_date(year, 1, 1))) + 1"
            " AS expected_days",
            *(
                f"int(if(year = reported_year, {column}, 0)) AS {column}"
                for column in ("reported_days", "usable_days", "late_days")
            ),
        )
        .withColumn("completeness", col("usable_days") / col("expected_days"))
    )


def audit_station_join(surface_obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Classify each station id by its cardinality in the land mart's join to the station catalogue.

    ``finding`` is ``silent`` (no observations), ``unlisted`` (not in the catalogue), ``multiplied`` (duplicate
    catalogue rows cause join fan-out) or ``ok``.
    """
    obs_counts = (
        surface_obs.filter("stn IS NOT NULL")
        .groupBy("stn")
        .agg(
            count("*").alias("obs_rows"),
            F.min("tm").alias("first_day"),
            F.max("tm").alias("last_day"),
        )
    )
    catalogue_counts = (
        stations.filter("stn_id IS NOT NULL")
        .groupBy(col("stn_id").alias("stn"))
        .agg(count("*").alias("catalogue_rows"))
    )
    return (
        obs_counts.join(catalogue_counts, "stn", "full")
        .fillna(0, ["obs_rows", "catalogue_rows"])
        .selectExpr(
            "stn",
            "obs_rows",
            "catalogue_rows",
            "obs_rows * greatest(catalogue_rows, 1) AS mart_rows",
            "first_day",
            "last_day",
            """CASE WHEN obs_rows = 0 THEN 'silent'
                    WHEN catalogue_rows = 0 THEN 'unlisted'
                    WHEN catalogue_rows > 1 THEN 'multiplied'
                    ELSE 'ok' END AS finding""",
        )
    )


def surface_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges missing from each land station's history."""
    return find_missing_ranges(read_table(spark, data_dir, "surface_obs"))


def gap_backfill_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan fetch runs to backfill gaps in the land observations, using the latest fetch time as the submission time."""
    as_of = read_table(spark, data_dir, "surface_obs").agg(F.max("fetched_at")).scalar()
    return plan_gap_fetch_runs(surface_gap_ranges(spark, data_dir), as_of)


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly completeness and timeliness metrics for each land station."""
    return compute_yearly_completeness(read_table(spark, data_dir, "surface_obs"))


def station_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the daily mart's join for land stations that are unmatched, duplicated or have no observations."""
    stations = read_table(spark, data_dir, "surface_stations")
    return audit_station_join(read_table(spark, data_dir, "surface_obs"), stations)
