"""Compact many small CSV snapshots directly into one typed table, with no intermediate export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from obsflow.operators.field_types import convert_fields
from obsflow.plans.staging.merge import parse_snapshot_records
from obsflow.schemas import MARINE, SURFACE, Layout
from obsflow.sources.archive import restore_snapshots
from obsflow.sources.checked import ValidatedTable
from obsflow.sources.scratch import new_scratch_folder
from obsflow.sources.snapshots import read_snapshots
from obsflow.sources.tables import read_text_table


def validate_snapshot_rows(snapshots: DataFrame, layout: Layout) -> DataFrame:
    """Return each record's typed fields with ``file_path``, ``row_no``, ``values``, ``reason`` and ``field_no``.

    ``reason`` is null unless a field is invalid. Fields missing from a file or a short row are null, not errors.
    """
    return convert_fields(
        parse_snapshot_records(snapshots, layout),
        layout,
        "file_path",
        "row_no",
        "`values`",
    )


def consolidate_snapshots(
    folders: Sequence[str],
    layout: Layout,
    table: ValidatedTable,
    *,
    allow_empty: bool = False,
) -> DataFrame:
    """Overwrite ``table`` with the valid snapshot rows in ``folders``, partitioned by year, and return them.

    Finding no snapshots is an error unless ``allow_empty`` is set, so a mistyped folder does not empty the table.
    """
    validated = validate_snapshot_rows(
        read_snapshots(table.spark, folders, required=not allow_empty), layout
    )
    return table.load(
        validated.withColumn("year", year(layout.names[0])),
        layout.names,
        partition_by=["year"],
    )


def consolidate_surface_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the archived surface snapshots from all collectors into one typed table partitioned by year."""
    return _consolidate_archived(spark, data_dir, SURFACE)


def consolidate_marine_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the archived marine snapshots from all collectors into one typed table partitioned by year."""
    return _consolidate_archived(spark, data_dir, MARINE)


def _consolidate_archived(
    spark: SparkSession, data_dir: str, layout: Layout
) -> DataFrame:
    work_dir = new_scratch_folder(spark, "consolidate")
    folders = restore_snapshots(
        read_text_table(spark, data_dir, "snapshot_files"),
        layout.feed,
        f"{work_dir}/collectors",
    )
    return consolidate_snapshots(
        [folders],
        layout,
        ValidatedTable(spark, f"{work_dir}/{layout.feed}"),
        allow_empty=True,
    ).drop("year")
