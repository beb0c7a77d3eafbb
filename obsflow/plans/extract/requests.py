"""Expand user-submitted date ranges into individual API requests."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_add,
    explode,
    expr,
    lit,
    nullif,
    regexp_like,
    replace,
    right,
    sequence,
    to_date,
    when,
)

from obsflow.functions.clock import format_compact_date, parse_compact_timestamp
from obsflow.operators.reports import FEEDS, OBSERVATION_FEEDS
from obsflow.sources.http import SERVICE_TIMEZONE
from obsflow.sources.scratch import new_scratch_folder
from obsflow.sources.service import Service
from obsflow.sources.stored import StoredTable
from obsflow.sources.tables import read_table

log = logging.getLogger(__name__)

# A slot is a day (yyyyMMdd) for the surface feed and a minute (yyyyMMddHHmm) for the marine feed.
SLOT_DIGITS = {"surface": 8, "marine": 12}

_RUN_PARAMETER_COLUMNS = ("feed", "network", "start_text", "end_text", "stn_list")


def build_fetch_runs(ranges: DataFrame, submitted_at: Column) -> DataFrame:
    """Hash each range's parameters into a deterministic ``run_id``, so resubmitting it resumes the same run."""
    run_id = f"bigint(conv(left(md5(concat_ws('|', {', '.join(_RUN_PARAMETER_COLUMNS)})), 15), 16, 10)) AS run_id"
    return ranges.selectExpr(run_id, *_RUN_PARAMETER_COLUMNS).withColumn(
        "submitted_at", submitted_at.cast("timestamp_ntz")
    )


def build_single_run(
    spark: SparkSession,
    feed: str,
    start: str | None = None,
    end: str | None = None,
    stations: str | None = None,
    network: str | None = None,
) -> DataFrame:
    """Build a single fetch run. For observation feeds, ``start`` defaults to now and ``end`` to ``start``."""
    now = datetime.now(SERVICE_TIMEZONE).replace(tzinfo=None)
    if feed in SLOT_DIGITS:
        start = start or now.strftime("%Y%m%d%H%M")[: SLOT_DIGITS[feed]]
        end = end or start
    run_params = zip(_RUN_PARAMETER_COLUMNS, (feed, network, start, end, stations))
    range_df = spark.range(1).select(
        *(lit(value).cast("string").alias(name) for name, value in run_params)
    )
    return build_fetch_runs(range_df, lit(now.isoformat()))


def with_bounds(fetch_runs: DataFrame) -> DataFrame:
    """Add ``start_at`` and ``end_at`` (null if unparseable) and ``planned``, the number of daily slots.

    Surface bounds have day precision and marine bounds have minute precision. If the start contains a dash,
    both bounds must use the dashed format.
    """
    is_marine = col("feed") == "marine"
    dashed_pattern = when(is_marine, r"^\d{4}(-\d\d){4}\z").otherwise(
        r"^\d{4}(-\d\d){2}\z"
    )

    def normalize_bound(text: Column) -> Column:
        undashed = when(regexp_like(text, dashed_pattern), replace(text, lit("-")))
        digits = when(col("start_text").contains("-"), undashed).otherwise(text)
        return concat(digits, when(is_marine, "").otherwise("0000"))

    return (
        fetch_runs.withColumns(
            {
                "start_at": normalize_bound(col("start_text")),
                "end_at": normalize_bound(col("end_text")),
            }
        )
        .withColumns(
            {
                name: parse_compact_timestamp(col(name))
                for name in ("start_at", "end_at")
            }
        )
        .withColumn(
            "planned",
            expr(
                "if(start_at <= end_at, (end_at - start_at) div INTERVAL 1 DAY + 1, 0)"
            ),
        )
    )


def format_slot_name(request_no: Column) -> Column:
    """Format a run's n-th slot as a compact date or timestamp. Marine slots use the start's time of day."""
    day = format_compact_date(
        date_add(to_date("start_at"), (request_no - 1).cast("int"))
    )
    time_of_day = right(replace("start_text", lit("-")), lit(4))
    return when(col("feed") == "marine", concat(day, time_of_day)).otherwise(day)


def plan_requests(
    fetch_runs: DataFrame, *extra_columns: str, describe_fields: bool = False
) -> DataFrame:
    """Return one row per request: ``run_id``, ``request_no``, ``feed``, ``network``, ``slot``, ``query_string``.

    Observation runs produce one request per day from start to end inclusive, or none if their bounds are
    unparseable or reversed. Catalogue runs produce one request. The query string excludes the base URL and
    API key. ``describe_fields`` requests field descriptions for every feed; surface requests always do.
    ``extra_columns`` are passed through from the runs and appended to the output.
    """
    is_catalogue = col("feed") == "stations"
    is_surface = col("feed") == "surface"
    request_count = when(is_catalogue, 1).otherwise(col("planned").cast("int"))

    def format_query_param(name: str, value: Column) -> Column:
        return concat(lit(f"{name}="), value)

    query_string = concat_ws(
        "&",
        format_query_param("inf", col("network")),
        format_query_param("tm", col("slot")),
        format_query_param("stn", nullif("stn_list", lit(""))),
        # Surface reports can only be parsed if they are comma-separated and include field descriptions.
        when(is_surface, "disp=1&help=1").otherwise(f"help={describe_fields:d}"),
    )
    return (
        with_bounds(fetch_runs.filter(col("feed").isin(*FEEDS)))
        .withColumn(
            "request_no",
            explode(when(request_count > 0, sequence(lit(1), request_count))),
        )
        .withColumns(
            {
                "network": when(is_catalogue, coalesce("network", lit("SFC"))),
                "slot": when(is_catalogue, nullif("start_text", lit(""))).otherwise(
                    format_slot_name(col("request_no"))
                ),
            }
        )
        .select(
            "run_id",
            "request_no",
            "feed",
            "network",
            "slot",
            query_string.alias("query_string"),
            *extra_columns,
        )
    )


def find_runs_without_slots(fetch_runs: DataFrame) -> DataFrame:
    """Return the observation runs that produce no requests, with the ``problem`` the user needs to fix."""
    problem = (
        when(col("start_at").isNull(), "unreadable_start")
        .when(col("end_at").isNull(), "unreadable_end")
        .otherwise("reversed")
    )
    return (
        with_bounds(fetch_runs.filter(col("feed").isin(*OBSERVATION_FEEDS)))
        .filter("planned = 0")
        .select("run_id", "feed", "start_text", "end_text", problem.alias("problem"))
    )


def fetch_all(fetch_runs: DataFrame, service: Service) -> DataFrame:
    """Send every request of the runs, across all three feeds, and return each response's status and size."""
    responses = service.ask(plan_requests(fetch_runs))
    return responses.selectExpr(
        "run_id",
        "request_no",
        "feed",
        "slot",
        "query_string",
        "status",
        "octet_length(body) AS body_bytes",
    )


def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests for all fetch runs. Runs with invalid bounds are stored and logged."""
    invalid_runs_table = StoredTable(spark, new_scratch_folder(spark, "unusable-runs"))
    if invalid_count := invalid_runs_table.replace(
        unusable_runs(spark, data_dir)
    ).count():
        log.warning(
            "%d runs have unreadable or reversed bounds; see %s",
            invalid_count,
            invalid_runs_table.location(),
        )
    return plan_requests(read_table(spark, data_dir, "fetch_runs")).drop("network")


def unusable_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch runs whose bounds are unparseable or reversed."""
    return find_runs_without_slots(read_table(spark, data_dir, "fetch_runs"))
