"""Infer snapshot column types and detect schema drift across CSV headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from obsflow.operators.field_types import matches_type_sql
from obsflow.sources.snapshots import extract_snapshot_feed, split_csv_files
from obsflow.sources.tables import read_text_table


def profile_snapshot_columns(snapshots: DataFrame) -> DataFrame:
    """Profile each column of each ``feed`` from the snapshots' ``names`` and ``records``.

    A reordered column has different ``min_position`` and ``max_position``; one missing from some snapshots has a
    lower ``files`` count. The inferred type is the narrowest of bigint, double and string that fits every value.
    """
    # A header-only file still yields one row per column name, with a null row index.
    cells = (
        snapshots.withColumn(
            "columns", expr("transform(names, (name, place) -> struct(name, place))")
        )
        .withColumn(
            "columns",
            expr("filter(columns, c -> array_position(names, c.name) = c.place + 1)"),
        )
        .selectExpr(
            "feed", "columns", "posexplode_outer(records) AS (row_index, `values`)"
        )
        .selectExpr(
            "feed",
            "row_index",
            "`values`",
            "inline_outer(columns) AS (column_name, place)",
        )
        .filter("column_name IS NOT NULL")
        .withColumn("text", expr("nullif(get(`values`, place), '')"))
    )
    type_rank = f"""CASE WHEN text IS NULL THEN NULL
                     WHEN {matches_type_sql("text", "bigint")} THEN 1
                     WHEN {matches_type_sql("text", "double")} THEN 2
                     ELSE 3 END"""
    return cells.groupBy("feed", "column_name").agg(
        expr("count_if(coalesce(row_index, 0) = 0) AS files"),
        expr("min(place) + 1 AS min_position"),
        expr("max(place) + 1 AS max_position"),
        expr("count(text) AS filled"),
        expr("count(row_index) - count(text) AS blank"),
        expr(f"elt(max({type_rank}), 'bigint', 'double', 'string') AS inferred_type"),
    )


def snapshot_schema_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of all archived surface and marine snapshots."""
    files = read_text_table(spark, data_dir, "snapshot_files").withColumn(
        "feed", extract_snapshot_feed(col("file_path"))
    )
    return profile_snapshot_columns(split_csv_files(files.filter("feed <> ''")))
