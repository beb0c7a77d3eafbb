"""Skew-resistant window operations that never sort all of a key's rows in one task.

A window partitioned by station sends all rows of a skewed station to one task. These operators partition by
key and time block instead, then merge the blocks using a summary of one or two rows each, so the summary size
is bounded by the time range. The result is identical to that of the plain window.

Throughout, ``time_col`` names a timestamp column without a time zone. Neither it nor the keys may be null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline_outer,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    when,
)

from obsflow.functions.clock import time_bucket

WEEK = timedelta(days=7)

Combiner = Callable[[str], Column]
"""An associative aggregate function that can be reapplied to partial results, such as ``min``, ``max`` or ``sum``."""


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    *,
    tie: Sequence[str] = (),
    block: timedelta = WEEK,
) -> DataFrame:
    """Add ``previous_<column>``, the lag of each column per key in time order; null for a key's first row.

    ``time_col`` and the ``tie`` tiebreaker columns must together be unique within a key.
    """
    sort_key = struct(time_col, *tie) if tie else col(time_col)
    bucketed_df = _repartition_by_block(df, keys, time_col, block)
    cross_block_window = Window.partitionBy(*keys).orderBy("_block")
    block_summary = (
        bucketed_df.groupBy("_block", *keys)
        .agg(*(max_by(name, sort_key).alias(name) for name in columns))
        .select(
            "_block",
            *keys,
            *(
                lag(name).over(cross_block_window).alias(f"_last_{name}")
                for name in columns
            ),
        )
    )
    block_window = Window.partitionBy("_block", *keys).orderBy(time_col, *tie)
    is_first_in_block = lag(time_col).over(block_window).isNull()
    lag_cols = [
        when(is_first_in_block, col(f"_last_{name}"))
        .otherwise(lag(name).over(block_window))
        .alias(f"previous_{name}")
        for name in columns
    ]
    return bucketed_df.join(block_summary, ["_block", *keys]).select(
        *df.columns, *lag_cols
    )


def with_recent_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    max_gap: timedelta,
) -> DataFrame:
    """Like ``with_previous``, but also null when the previous row is more than ``max_gap`` older.

    No cross-block merge is needed, because rows near the end of a block are replicated into the next one.
    """
    block = max(WEEK, max_gap)
    valid_until = col(time_col) + lit(max_gap)
    block_window = Window.partitionBy("_block", *keys).orderBy(time_col)
    is_recent = lag("_reach").over(block_window) >= col(time_col)
    return (
        df.withColumns(
            {"_home": time_bucket(col(time_col), block), "_reach": valid_until}
        )
        .withColumn(
            "_block", explode(sequence("_home", time_bucket(col("_reach"), block)))
        )
        .withColumns(
            {
                f"previous_{name}": when(is_recent, lag(name).over(block_window))
                for name in columns
            }
        )
        .filter("_block = _home")
        .drop("_block", "_home", "_reach")
    )


def add_time_position(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Add ``position``, the 1-based row number within each key, and ``next_time``, the next row's timestamp.

    ``time_col`` must be unique within a key.
    """
    bucketed_df = df.withColumn("_block", time_bucket(col(time_col), WEEK))
    cross_block_window = Window.partitionBy(*keys).orderBy("_block")
    block_summary = (
        bucketed_df.groupBy("_block", *keys)
        .agg(count("*").alias("_rows"), F.min(time_col).alias("_first"))
        .select(
            "_block",
            *keys,
            (F.sum("_rows").over(cross_block_window) - col("_rows")).alias(
                "_rows_before"
            ),
            lead("_first").over(cross_block_window).alias("_next_first"),
        )
    )
    block_window = Window.partitionBy("_block", *keys).orderBy(time_col)
    return bucketed_df.join(block_summary, ["_block", *keys]).select(
        *df.columns,
        (col("_rows_before") + row_number().over(block_window)).alias("position"),
        coalesce(lead(time_col).over(block_window), "_next_first").alias("next_time"),
    )


def find_constant_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    series_cols: Sequence[str],
    min_readings: int = 1,
    *,
    period: str | None = None,
) -> DataFrame:
    """Find the maximal runs of equal values in each of ``series_cols``, which must have the same type.

    Each run has the keys, ``series`` (the column name), ``value``, ``first_at``, ``last_at`` and ``readings``.
    Nulls are ignored. ``time_col`` must be unique within a key. If ``df`` is already partitioned by key and a
    time period column, pass that column as ``period`` to use it as the block and avoid a shuffle.
    """
    bucketed_df = df.withColumn(
        "_block", col(period) if period else time_bucket(col(time_col), WEEK)
    )
    partial_runs = _find_runs_within_blocks(
        bucketed_df, keys, time_col, series_cols, with_singles=min_readings <= 1
    )
    meets_min_readings = col("readings") >= min_readings
    at_block_boundary = col("_opens") | col("_closes")

    # Only a block's first and last runs can extend into another block. They share a key's null _lane partition,
    # where a block's first run directly follows the previous block's last. Interior runs stay partitioned by block.
    merge_window = Window.partitionBy(*keys, "series", "_lane").orderBy("first_at")
    continues_previous_run = col("_opens") & col("value").eqNullSafe(
        lag("value").over(merge_window)
    )
    return (
        partial_runs.filter(at_block_boundary | meets_min_readings)
        .withColumn("_lane", when(~at_block_boundary, col("_block")))
        .withColumn("_starts", ~continues_previous_run)
        .withColumn("_run", count_if("_starts").over(merge_window))
        .groupBy(*keys, "series", "_lane", "_run", "value")
        .agg(*_build_aggregates(first_at=F.min, last_at=F.max, readings=F.sum))
        .drop("_lane", "_run")
        .filter(meets_min_readings)
    )


def aggregate_block_spans(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    block: timedelta,
    **combiners: Combiner,
) -> DataFrame:
    """Aggregate rows per key and time ``block`` into ``first_at``, ``last_at`` and the ``combiners`` columns.

    This is a map-side aggregate. With ``block`` equal to ``max_gap``, it preserves everything ``merge_spans`` needs.
    """
    return (
        df.groupBy(*keys, time_bucket(col(time_col), block).alias("_block"))
        .agg(
            F.min(time_col).alias("first_at"),
            F.max(time_col).alias("last_at"),
            *_build_aggregates(**combiners),
        )
        .drop("_block")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: timedelta, **combiners: Combiner
) -> DataFrame:
    """Merge each key's intervals (``first_at`` to ``last_at``) that overlap or are at most ``max_gap`` apart."""
    key_window = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    max_previous_end = F.max("last_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_after_gap", col("first_at") - max_previous_end > lit(max_gap)
        )
        .withColumn("_span", count_if("_after_gap").over(key_window))
        .groupBy(*keys, "_span")
        .agg(*_build_aggregates(first_at=F.min, last_at=F.max, **combiners))
        .drop("_span")
    )


def _find_runs_within_blocks(
    bucketed_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    series_cols: Sequence[str],
    with_singles: bool,
) -> DataFrame:
    """Find the runs within each block, flagging the block's first (``_opens``) and last (``_closes``) run.

    All series share one sort, and only the first and last row of each run are passed downstream.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_col)

    def flag_run_boundaries(name: str) -> Column:
        """Build a struct with ``_starts`` and ``_ends`` flags, null when the adjacent value is outside the block."""
        return struct(
            lit(name).alias("series"),
            col(name).alias("value"),
            count(name)
            .over(block_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("_place"),
            (expr(f"lag({name}) IGNORE NULLS").over(block_window) != col(name)).alias(
                "_starts"
            ),
            (expr(f"lead({name}) IGNORE NULLS").over(block_window) != col(name)).alias(
                "_ends"
            ),
        )

    run_boundaries = (
        bucketed_df.withColumn("_marks", array(*map(flag_run_boundaries, series_cols)))
        .select("_block", *keys, time_col, inline_outer("_marks"))
        .filter("value IS NOT NULL AND (_starts OR _ends) IS NOT FALSE")
        .filter("true" if with_singles else "(_starts AND _ends) IS NOT TRUE")
    )
    current_boundary = struct(time_col, "_place", "_ends")
    next_boundary = lead(current_boundary).over(
        Window.partitionBy("_block", *keys, "series").orderBy(time_col)
    )
    return (
        run_boundaries.withColumn(
            "_last", when(~col("_ends"), next_boundary).otherwise(current_boundary)
        )
        .filter("_starts IS NOT FALSE")
        .selectExpr(
            "_block",
            *keys,
            "series",
            "value",
            f"{time_col} AS first_at",
            f"_last.{time_col} AS last_at",
            "_last._place - _place + 1 AS readings",
            "_starts IS NULL AS _opens",
            "_last._ends IS NULL AS _closes",
        )
    )


def _repartition_by_block(
    df: DataFrame, keys: Sequence[str], time_col: str, block: timedelta
) -> DataFrame:
    """Repartition by key and time block, so the block summary and the window share one shuffle."""
    # A nullable join key would add a null filter to one side only, which would prevent exchange reuse.
    return df.withColumn(
        "_block", coalesce(time_bucket(col(time_col), block), lit(0))
    ).repartition("_block", *keys)


def _build_aggregates(**combiners: Combiner) -> list[Column]:
    return [combiner(name).alias(name) for name, combiner in combiners.items()]
