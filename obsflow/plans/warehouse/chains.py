"""End-to-end pipelines from date ranges to marts, with one entry point per feed.

Each stage overwrites its own output under ``folder`` and reads only the previous stage's completed output,
so rerunning after a failure at any point produces the same tables::

    snapshots/   one CSV per run and slot
    export/      the merged CSV
    stage/       the published copy that is loaded
    warehouse/   the raw table with its rejected rows, and the marts
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.plans.extract.backfill import run_backfill, load_recorded_service
from obsflow.plans.staging.merge import write_export
from obsflow.plans.staging.publish import publish_folder
from obsflow.plans.warehouse import marts
from obsflow.plans.warehouse.loads import RAW_TABLE_LAYOUTS, load_table
from obsflow.plans.warehouse.tables import RAW_MARINE, RAW_SURFACE
from obsflow.schemas import MARINE, SURFACE
from obsflow.sources.catalog import Warehouse
from obsflow.sources.scratch import new_scratch_folder
from obsflow.sources.service import Service
from obsflow.sources.snapshots import read_snapshots
from obsflow.sources.tables import read_table


def run_surface_pipeline(
    fetch_runs: DataFrame, stations: DataFrame, service: Service, folder: str
) -> DataFrame:
    """Extract and load the surface runs, build both surface marts, and return the annual trend."""
    warehouse = _extract_and_load(fetch_runs, RAW_SURFACE, service, folder)
    marts.build_surface_daily(warehouse, warehouse.read(RAW_SURFACE), stations)
    return marts.build_annual_trend(warehouse)


def run_marine_pipeline(
    fetch_runs: DataFrame, service: Service, folder: str
) -> DataFrame:
    """Extract and load the marine runs, then build and return the daily marine mart."""
    warehouse = _extract_and_load(fetch_runs, RAW_MARINE, service, folder)
    return marts.build_marine_daily(warehouse, warehouse.read(RAW_MARINE))


def surface_reports_to_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the surface pipeline against the recorded service responses."""
    runs = read_table(spark, data_dir, "fetch_runs")
    stations = read_table(spark, data_dir, "surface_stations")
    return run_surface_pipeline(
        runs,
        stations,
        load_recorded_service(spark, data_dir, SURFACE),
        new_scratch_folder(spark, "chain"),
    )


def marine_reports_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the marine pipeline against the recorded service responses."""
    runs = read_table(spark, data_dir, "fetch_runs")
    return run_marine_pipeline(
        runs,
        load_recorded_service(spark, data_dir, MARINE),
        new_scratch_folder(spark, "chain"),
    )


def _extract_and_load(
    fetch_runs: DataFrame, table: str, service: Service, folder: str
) -> Warehouse:
    spark = fetch_runs.sparkSession
    layout = RAW_TABLE_LAYOUTS[table]
    backfill_result = run_backfill(fetch_runs, layout, service, folder)
    snapshots = read_snapshots(
        spark, [backfill_result.snapshot_folders], required=False
    )
    # The load maps columns by position, so export only the table's columns.
    export = write_export(snapshots, layout, f"{folder}/export/{layout.staged_name}")
    publish_folder(spark, export.folder, f"{folder}/stage/{layout.staged_name}")
    warehouse = Warehouse(spark, f"{folder}/warehouse")
    load_table(warehouse, table, f"{folder}/stage")
    return warehouse
