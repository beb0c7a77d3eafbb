"""Load staged CSV files into typed tables, quarantining malformed lines instead of failing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from obsflow.functions.csv_text import has_unclosed_quote, split_fields
from obsflow.functions.evaluation import with_pushdown_barrier
from obsflow.operators.field_types import convert_fields, misfit_position, misfit_reason
from obsflow.operators.records import bind_by_position
from obsflow.plans.warehouse.tables import RAW_MARINE, RAW_STATIONS, RAW_SURFACE
from obsflow.schemas import MARINE, STATIONS, SURFACE, Layout
from obsflow.sources.archive import restore_stage
from obsflow.sources.catalog import Warehouse
from obsflow.sources.checked import ValidatedTable
from obsflow.sources.scratch import new_scratch_folder
from obsflow.sources.staged import read_data_lines
from obsflow.sources.stored import StoredTable
from obsflow.sources.tables import read_table, read_text_table

RAW_TABLE_LAYOUTS = {RAW_STATIONS: STATIONS, RAW_SURFACE: SURFACE, RAW_MARINE: MARINE}


def load_table(warehouse: Warehouse, table_name: str, stage_folder: str) -> DataFrame:
    """Create or replace a raw table from its staged file and return the loaded rows."""
    layout = RAW_TABLE_LAYOUTS[table_name]
    lines_df = read_data_lines(warehouse.spark, f"{stage_folder}/{layout.staged_name}")
    _get_validated_table(warehouse, table_name).load(
        convert_fields(_parse_lines(lines_df), layout, *lines_df.columns), layout.names
    )
    warehouse.offer([table_name])
    return warehouse.read(table_name)


def read_rejected_lines(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Return the lines rejected by a raw table's latest load, with their source location and rejection reason."""
    return _get_validated_table(warehouse, table_name).rejected()


def find_unloadable_lines(stage_lines_df: DataFrame) -> DataFrame:
    """Return the archived data lines that the raw loads would reject, with the reason and first invalid field."""
    layouts_by_file = {
        layout.staged_name: layout for layout in RAW_TABLE_LAYOUTS.values()
    }

    def build_case_by_file(build_sql: Callable[[Layout], str]) -> str:
        return f"CASE file_name {' '.join(f'WHEN {name!r} THEN {build_sql(layouts_by_file[name])}' for name in layouts_by_file)} END"

    return (
        _parse_lines(
            stage_lines_df.filter(
                col("file_name").isin(*layouts_by_file) & (col("line_no") > 1)
            )
        )
        .withColumn(
            "misfit", with_pushdown_barrier(expr(build_case_by_file(misfit_position)))
        )
        .filter("misfit IS DISTINCT FROM 0")
        .withColumn("reason", expr(build_case_by_file(misfit_reason)))
        .selectExpr(
            "batch_id",
            "file_name",
            "line_no",
            "reason",
            "misfit AS field_no",
            "line_text",
        )
    )


def load_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived surface station catalogue into its raw table."""
    return _load_archived(spark, data_dir, RAW_STATIONS)


def load_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived merged surface observations into their raw table."""
    return _load_archived(spark, data_dir, RAW_SURFACE)


def load_marine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived merged marine observations into their raw table."""
    return _load_archived(spark, data_dir, RAW_MARINE)


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every archived line that cannot be loaded to a quarantine table, and return it."""
    quarantine_table = StoredTable(spark, new_scratch_folder(spark, "load-rejects"))
    return quarantine_table.replace(
        find_unloadable_lines(read_text_table(spark, data_dir, "stage_lines"))
    )


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    """Split ``line_text`` into positional fields. An unclosed quote gives null values, which fail the shape check."""
    line = col("line_text")
    return bind_by_position(
        lines_df.withColumn(
            "values", when(~has_unclosed_quote(line), split_fields(line))
        )
    )


def _get_validated_table(warehouse: Warehouse, table_name: str) -> ValidatedTable:
    return ValidatedTable(warehouse.spark, warehouse.table(table_name).folder)


def _load_archived(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    work_dir = new_scratch_folder(spark, "load")
    restore_stage(
        read_table(spark, data_dir, "stage_lines"),
        [RAW_TABLE_LAYOUTS[table_name]],
        f"{work_dir}/stage",
    )
    return load_table(
        Warehouse(spark, f"{work_dir}/warehouse"), table_name, f"{work_dir}/stage"
    )
