"""Merge folders of CSV snapshots by column name into one CSV export."""

from __future__ import annotations

import csv
import io
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode_outer, expr
from pyspark.sql.types import StringType, StructField, StructType

from obsflow.functions.csv_text import to_csv_line
from obsflow.operators.records import bind_by_name
from obsflow.schemas import MARINE, Field, Layout, get_observation_layout
from obsflow.sources.archive import restore_snapshots
from obsflow.sources.files import make_folder, write_lines
from obsflow.sources.scratch import materialize, new_scratch_folder
from obsflow.sources.snapshots import (
    parse_header_names,
    read_snapshot_texts,
    split_csv_files,
)
from obsflow.sources.staged import LOADABLE_PART, resolve_load_path
from obsflow.sources.stored import WHOLE_TABLE_PART, VersionedFolder
from obsflow.sources.tables import read_text_table

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}


def merge_snapshots(
    spark: SparkSession, folders: Sequence[str], feed: str, export_folder: str
) -> DataFrame:
    """Merge the ``*.csv`` files in ``folders`` into an export and return its rows with the feed's columns.

    The export has the feed's columns in layout order, followed by any extra columns found in the file headers.
    Values remain strings, so ``0005`` is not turned into ``5``, and rows are not deduplicated. Raises
    ``FileNotFoundError`` if there is nothing to merge.
    """
    layout = get_observation_layout(feed)
    metrics = Observation()
    # Opening a small file costs more than parsing it, so materialize once. The header scan then reads only ``names``.
    raw_files = read_snapshot_texts(spark, folders, required=False).observe(
        metrics, count("*").alias("files")
    )
    materialized = materialize(
        raw_files.withColumn("names", parse_header_names(col("file_text"))), "snapshots"
    )
    if not metrics.get["files"]:
        raise FileNotFoundError(f"No CSV files in {', '.join(folders)}")
    write_export(
        split_csv_files(materialized.drop("names")),
        layout,
        export_folder,
        find_extra_fields(materialized, layout),
    )
    string_schema = ", ".join(f"{name} string" for name in layout.names)
    merged = spark.read.options(**_CSV_OPTIONS).csv(
        resolve_load_path(spark, export_folder), string_schema
    )
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Merged into %s, beginning:\n%s", export_folder, format_preview(merged)
        )
    return merged


def parse_snapshot_records(
    snapshots: DataFrame, layout: Layout, extra_fields: Sequence[Field] = ()
) -> DataFrame:
    """Map each record to the layout by column name, keeping ``file_path``. Marine timestamps are truncated to dates."""
    fields = [*layout.fields, *extra_fields]
    records = bind_by_name(snapshots, fields, "file_path")
    if layout is not MARINE:
        return records
    return records.withColumn(
        "texts",
        expr(f"concat(array(left(texts[0], 8)), slice(texts, 2, {len(fields)}))"),
    )


def find_extra_fields(snapshots: DataFrame, layout: Layout) -> list[Field]:
    """Return the named snapshot columns that are not in the layout, in alphabetical order."""
    headers = snapshots.select(explode_outer("names").alias("header")).distinct()
    extra_headers = headers.filter(~col("header").isin("", *layout.headers)).collect()
    return [
        Field(f"extra_{i}", "string", header)
        for i, (header,) in enumerate(sorted(extra_headers))
    ]


def write_export(
    snapshots: DataFrame,
    layout: Layout,
    export_folder: str,
    extra_fields: Sequence[Field] = (),
) -> VersionedFolder:
    """Overwrite the export with UTF-8 CSV part files, each with a header and with blanks for missing values.

    Loads map columns by position and require the table's exact field count, so with ``extra_fields`` the same pass
    also writes a loadable copy without them. Each line is built as one string, so there is no limit on column count.
    """
    spark = snapshots.sparkSession
    export = VersionedFolder(snapshots.sparkSession, export_folder)
    headers_by_part = {
        WHOLE_TABLE_PART: [field.header for field in (*layout.fields, *extra_fields)]
    }
    if extra_fields:
        headers_by_part[LOADABLE_PART] = list(layout.headers)
    line_columns = [
        to_csv_line(F.slice("texts", 1, len(headers))).alias(part)
        for part, headers in headers_by_part.items()
    ]
    version = export.new_version()
    for part in headers_by_part:
        make_folder(spark, export.path(f"{version}/{part}"))
    header_lines = {
        part: _format_csv_line(headers) for part, headers in headers_by_part.items()
    }
    write_lines(
        parse_snapshot_records(snapshots, layout, extra_fields).select(line_columns),
        header_lines,
        export.path(version),
    )
    schema = StructType(
        [
            StructField(header, StringType())
            for header in headers_by_part[WHOLE_TABLE_PART]
        ]
    )
    export.commit({part: f"{version}/{part}" for part in headers_by_part}, schema)
    return export


def format_preview(merged: DataFrame) -> str:
    """Format the header and the first few merged rows as comma-separated text."""
    rows = [merged.columns, *merged.take(PREVIEW_ROWS)]
    return "\n".join(",".join(value or "" for value in row) for row in rows)


def merge_surface_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archived surface snapshots from all collectors."""
    return _merge_archived(spark, data_dir, "surface")


def merge_marine_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archived marine snapshots from all collectors, truncating timestamps to dates."""
    return _merge_archived(spark, data_dir, "marine")


def _format_csv_line(fields: Sequence[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _merge_archived(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    work_dir = new_scratch_folder(spark, "merge")
    folders = restore_snapshots(
        read_text_table(spark, data_dir, "snapshot_files"),
        feed,
        f"{work_dir}/collectors",
    )
    return merge_snapshots(
        spark, [folders], feed, f"{work_dir}/{get_observation_layout(feed).staged_name}"
    )
