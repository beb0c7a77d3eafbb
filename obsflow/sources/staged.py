"""Read large staged CSV files line by line, so every line can be validated and none is silently dropped."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from obsflow.operators.joins import with_join_hint
from obsflow.session import create_scan_session
from obsflow.sources.stored import WHOLE_TABLE_PART, VersionedFolder

# The export part with only the target table's columns, used when the full export has extra columns.
LOADABLE_PART = "loadable"
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROWS_IN_PARTITION_MASK = 2**33 - 1


def resolve_load_path(spark: SparkSession, path: str) -> str:
    """Return the path to load from: the current version of a versioned export, otherwise ``path`` itself."""
    export = VersionedFolder(spark, path)
    parts = export.parts()
    return (
        export.path(parts.get(LOADABLE_PART) or parts[WHOLE_TABLE_PART])
        if parts
        else export.folder
    )


def read_data_lines(
    spark: SparkSession, path: str, split_size: str | None = None
) -> DataFrame:
    """Return ``file_path``, ``line_no`` (1-based per file) and ``line_text`` for every line except each file's header.

    ``path`` is a file, a folder of files or a versioned export. Large files are read in splits of
    ``split_size``, which defaults to the session's maximum partition size.

    The CSV reader would skip the headers, but it also silently drops empty lines and validates only the columns
    that a query uses. A text scan has no line numbers, so it is planned in a separate session that maps each
    split to its own partition, where the row index identifies the header without a shuffle.
    Only files that span multiple splits need an extra pass to count their lines.
    """
    partition_size = split_size or spark.conf.get("spark.sql.files.maxPartitionBytes")
    one_split_per_task_conf = {
        "spark.sql.files.maxPartitionBytes": partition_size,
        "spark.sql.files.openCostInBytes": partition_size,
        "spark.sql.files.maxPartitionNum": 2**31 - 1,
    }
    reader = create_scan_session(spark, one_split_per_task_conf).read
    lines_df = reader.text(resolve_load_path(spark, path), lineSep="\n")
    numbered_df = lines_df.select(
        col("_metadata.file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        (monotonically_increasing_id().bitwiseAND(_ROWS_IN_PARTITION_MASK) + 1).alias(
            "line_no"
        ),
        expr(
            r"if(endswith(value, '\r'), substr(value, 1, length(value) - 1), value) AS line_text"
        ),
    )
    split_key = ["file_path", "split_start"]
    multi_split_df = lines_df.filter(
        col("_metadata.file_size") > _parse_byte_size(partition_size)
    ).selectExpr("_metadata.file_path", "_metadata.file_block_start AS split_start")
    if not multi_split_df.isEmpty():
        line_offset = F.sum("count").over(
            Window.partitionBy("file_path").orderBy("split_start")
        ) - col("count")
        offsets_df = with_join_hint(
            multi_split_df.groupBy(split_key)
            .count()
            .select(*split_key, line_offset.alias("before")),
            "splits",
        )
        numbered_df = numbered_df.join(offsets_df, split_key, "left").withColumn(
            "line_no", expr("line_no + coalesce(before, 0)")
        )
    return numbered_df.filter("line_no > 1").select("file_path", "line_no", "line_text")


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string such as ``128m`` to bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")
