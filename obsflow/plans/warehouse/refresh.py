"""Rebuild any or all of the warehouse's six tables from the staged files."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, lit

from obsflow.plans.warehouse import marts
from obsflow.plans.warehouse.journal import logged
from obsflow.plans.warehouse.loads import (
    RAW_TABLE_LAYOUTS,
    load_table,
    read_rejected_lines,
)
from obsflow.plans.warehouse.tables import (
    LAYERS,
    MARINE_DAILY,
    RAW_MARINE,
    RAW_STATIONS,
    RAW_SURFACE,
    STORED_COLUMN_NAMES,
    SURFACE_DAILY,
    TABLES,
    resolve_table_name,
    short_name,
)
from obsflow.session import run_concurrently
from obsflow.sources.archive import restore_stage
from obsflow.sources.catalog import Warehouse
from obsflow.sources.scratch import new_scratch_folder
from obsflow.sources.tables import read_table

_AIR_TEMPERATURE_COLUMNS = {
    RAW_SURFACE: "ta_avg",
    RAW_MARINE: "ta_c",
    SURFACE_DAILY: STORED_COLUMN_NAMES[SURFACE_DAILY]["avg_temp"],
    MARINE_DAILY: STORED_COLUMN_NAMES[MARINE_DAILY]["air_temp"],
}


def refresh_tables(
    warehouse: Warehouse, stage_folder: str, tables: Iterable[str] = TABLES
) -> None:
    """Rebuild the given tables in dependency order.

    Each table is fully overwritten, so the refresh is idempotent and safe to rerun after an interruption. A
    failure is logged and re-raised; it leaves the affected table unchanged, and downstream layers are skipped.
    A mart whose upstream table has never been built raises ``MissingTableError``.
    """
    requested_tables = {resolve_table_name(name) for name in tables}
    for layer in LAYERS:
        builds = (
            partial(_build_table, warehouse, table, stage_folder)
            for table in layer
            if table in requested_tables
        )
        run_concurrently(warehouse.spark, *builds)


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return the ``row_count``, ``rejected`` line count and mean air temperature of each existing table.

    The mean includes missing-value sentinels. It is a checksum for reconciling a raw table with
    its mart, not a climate statistic.
    """

    def summarize_table(table: str) -> DataFrame:
        name_col = lit(short_name(table)).alias("table_name")
        temperature = (
            col(_AIR_TEMPERATURE_COLUMNS[table])
            if table in _AIR_TEMPERATURE_COLUMNS
            else lit(None)
        )
        df = warehouse.read(table).select(
            lit(True).alias("stored"), temperature.cast("double").alias("temp")
        )
        rejected_count = lit(None).cast("bigint")
        if table in RAW_TABLE_LAYOUTS:
            df = df.union(
                read_rejected_lines(warehouse, table).select(lit(False), lit(None))
            )
            rejected_count = count_if(~col("stored"))
        return df.select(
            name_col,
            count_if("stored").alias("row_count"),
            rejected_count.alias("rejected"),
            avg("temp").alias("mean_temp"),
        )

    return reduce(
        DataFrame.unionByName,
        (summarize_table(table) for table in TABLES if warehouse.table(table).exists()),
    )


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all six tables from the archived staged files and return a summary of each."""
    work_dir = new_scratch_folder(spark, "refresh")
    restore_stage(
        read_table(spark, data_dir, "stage_lines"),
        list(RAW_TABLE_LAYOUTS.values()),
        f"{work_dir}/stage",
    )
    warehouse = Warehouse(spark, f"{work_dir}/warehouse")
    refresh_tables(warehouse, f"{work_dir}/stage")
    return summarize_tables(warehouse)


def _build_table(warehouse: Warehouse, table: str, stage_folder: str) -> None:
    with logged(f"build {table}"):
        if table in RAW_TABLE_LAYOUTS:
            load_table(warehouse, table, stage_folder)
        elif table == SURFACE_DAILY:
            marts.build_surface_daily(
                warehouse, warehouse.read(RAW_SURFACE), warehouse.read(RAW_STATIONS)
            )
        elif table == MARINE_DAILY:
            marts.build_marine_daily(warehouse, warehouse.read(RAW_MARINE))
        else:
            marts.build_annual_trend(warehouse)
