"""Skew-safe row numbering and replication that avoid sending all rows of a hot key to a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
)

from obsflow.operators.joins import with_join_hint
from obsflow.sources.scratch import materialize

COPIES_AT_ONCE = 2**16


def add_copy_index(df: DataFrame, key: str, chunk_col: str, place: str) -> DataFrame:
    """Add ``copy``, a zero-based row number within each ``key``, ordered by ``chunk_col`` and then ``place``.

    Null is treated as a regular key. Each chunk of a key, such as its rows in one file, is numbered independently and
    offset by the row count of the preceding chunks. The input is scanned twice, so it should be materialized.
    """
    offset = F.sum("count").over(Window.partitionBy(key).orderBy(chunk_col)) - col(
        "count"
    )
    counts_df = df.groupBy(key, chunk_col).count()
    offsets_df = counts_df.select(
        col(key).alias("of_key"),
        col(chunk_col).alias("of_piece"),
        offset.alias("before"),
    )
    nonzero_offsets_df = with_join_hint(
        offsets_df.filter("before > 0"), "continued-keys"
    )
    join_condition = col(key).eqNullSafe(col("of_key")) & (
        col(chunk_col) == col("of_piece")
    )
    joined_df = df.join(nonzero_offsets_df, join_condition, "left")
    index_in_chunk = (
        row_number().over(Window.partitionBy(key, chunk_col).orderBy(place)) - 1
    )
    return joined_df.select(
        *df.columns, (coalesce("before", lit(0)) + index_in_chunk).alias("copy")
    )


def add_copy_index_in_read_order(df: DataFrame, key: str) -> DataFrame:
    """Add a zero-based ``copy`` index within each ``key`` in read order, which is materialized to keep it stable."""
    order_cols = {
        "origin": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    return add_copy_index(
        materialize(df.withColumns(order_cols), "rows"), key, *order_cols
    ).drop(*order_cols)


def replicate_rows(df: DataFrame, key: str, count_col: str) -> DataFrame:
    """Replicate each row ``count_col`` times (must be at least 1) and add a zero-based ``copy`` index.

    Copies are distributed across partitions in blocks.
    """
    # Each block is one small row until it is exploded, so size-based partitioning would create too few tasks.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last_index = col(count_col) - 1
    blocks_df = df.withColumn(
        "copy", explode(sequence(lit(0), last_index, lit(COPIES_AT_ONCE)))
    )
    copy_index = explode(
        sequence("copy", least(last_index, col("copy") + COPIES_AT_ONCE - 1))
    )
    return blocks_df.repartition(num_partitions, key, "copy").withColumn(
        "copy", copy_index
    )
