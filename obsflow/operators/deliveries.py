"""Split a table's history into deliveries: batches that incremental and streaming jobs process in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, year

from obsflow.sources.files import qualify_path, list_subfolders
from obsflow.sources.scratch import new_scratch_folder

_DELIVERY_PREFIX = "delivery="


def assign_equal_size_deliveries(
    history_df: DataFrame, num_deliveries: int, arrival_col: str = "fetched_at"
) -> Column:
    """Return a delivery id that splits rows into up to ``num_deliveries`` roughly equal batches, earliest first."""
    quantiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
    upper_bounds = (
        history_df.agg(
            percentile_approx(arrival_col, quantiles, 100).cast("array<string>")
        ).first()[0]
        or []
    )
    return sum(
        (
            (col(arrival_col) > lit(bound).cast("timestamp_ntz")).cast("int")
            for bound in upper_bounds[:-1]
        ),
        lit(0),
    )


def write_deliveries(
    history_df: DataFrame, delivery_id: Column, folder: str
) -> list[str]:
    """Write the rows partitioned by ``delivery_id`` in one pass, and return the partition folder names in order.

    Empty input produces a single empty delivery, so the downstream job still creates its tables.
    """
    history_df.withColumn("delivery", delivery_id).write.partitionBy(
        "delivery"
    ).parquet(folder)
    partition_names = [
        name
        for name in list_subfolders(qualify_path(history_df.sparkSession, folder))
        if name.startswith(_DELIVERY_PREFIX)
    ]
    if not partition_names:
        partition_names = [f"{_DELIVERY_PREFIX}0"]
        history_df.limit(0).write.parquet(f"{folder}/{partition_names[0]}")
    return sorted(
        partition_names, key=lambda name: int(name.removeprefix(_DELIVERY_PREFIX))
    )


def split_by_year(
    history_df: DataFrame, arrival_col: str = "fetched_at"
) -> dict[str, DataFrame]:
    """Split the history into one delivery per calendar year of arrival, earliest first, in a single pass."""
    spark = history_df.sparkSession
    folder = new_scratch_folder(spark, "deliveries")
    partition_names = write_deliveries(history_df, year(arrival_col), folder)
    return {
        name.removeprefix(_DELIVERY_PREFIX): spark.read.schema(
            history_df.schema
        ).parquet(f"{folder}/{name}")
        for name in partition_names
    }
