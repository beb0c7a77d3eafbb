"""Yearly temperature means and their year-over-year changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, coalesce, col, lag, lit


def temperature_means(
    high_col: str = "ta_max", mean_col: str = "ta_avg", low_col: str = "ta_min"
) -> list[Column]:
    """Return the unweighted mean aggregates ``high_temp``, ``avg_temp`` and ``low_temp``."""
    return [
        avg(high_col).alias("high_temp"),
        avg(mean_col).alias("avg_temp"),
        avg(low_col).alias("low_temp"),
    ]


def year_over_year_change(value_col: str, *partition_cols: str) -> Column:
    """Return the change from the previous available year, or 0 for the first year. A null year sorts last.

    The window has one row per year, so it stays small even when unpartitioned.
    """
    year_window = Window.partitionBy(*partition_cols).orderBy(asc_nulls_last("year"))
    return coalesce(col(value_col) - lag(value_col).over(year_window), lit(0.0))


def with_rounded_changes(yearly_means: DataFrame, *partition_cols: str) -> DataFrame:
    """Add ``high_change``, ``avg_change`` and ``low_change``, then round the means and changes to two decimals."""
    prefixes = ("high", "avg", "low")
    changes = {
        f"{prefix}_change": year_over_year_change(f"{prefix}_temp", *partition_cols)
        for prefix in prefixes
    }
    value_cols = [*(f"{prefix}_temp" for prefix in prefixes), *changes]
    # The inner round removes floating-point summation error, so exact halves always round away from zero.
    return yearly_means.withColumns(changes).withColumns(
        {name: F.round(F.round(name, 10), 2) for name in value_cols}
    )
