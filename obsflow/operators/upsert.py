"""Upsert rows into a table partitioned by calendar period, rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import to_date, trunc

from obsflow.sources.stored import StoredTable

Period = Literal["year", "quarter", "month", "week"]


def period_partition(day: Column | str, period: Period) -> Column:
    """Return the partition value for a date: the first day of its period."""
    return trunc(to_date(day), period)


def get_affected_partitions(df: DataFrame, partition_expr: Column) -> list[str]:
    """Collect the distinct partition values. There is at most one per calendar period, so the list stays small."""
    partitions_df = df.select(partition_expr.alias("part")).distinct()
    return [
        partition for (partition,) in partitions_df.selectExpr("string(part)").collect()
    ]


def upsert_by_period(
    table: StoredTable,
    updates_df: DataFrame,
    partition_expr: Column,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch_id: int | None = None,
) -> list[str]:
    """Overwrite the affected partitions with ``merge_fn`` applied to their existing and new rows.

    All partitions are replaced in one atomic commit, so an interrupted upsert leaves the table unchanged.
    Returns the affected partition values.
    """
    affected_partitions = get_affected_partitions(updates_df, partition_expr)
    combined_df = table.read(affected_partitions, like=updates_df).unionByName(
        updates_df
    )
    table.replace_parts(
        affected_partitions, merge_fn(combined_df), partition_expr, batch_id
    )
    return affected_partitions
