"""Input table schemas and readers. Each table is a Parquet dataset named ``<name>.parquet`` in the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.schemas import MARINE_OBS_DDL, STATIONS, SURFACE_OBS_DDL

INPUT_TABLES = {
    # Daily surface summaries and per-minute marine observations, with one version per fetch.
    "surface_obs": SURFACE_OBS_DDL,
    "marine_obs": MARINE_OBS_DDL,
    # Station catalogues. Both may contain duplicate station IDs.
    "surface_stations": STATIONS.ddl,
    "buoy_stations": (
        "stn_id bigint, lon_degree double, lat_degree double, stn_sp string, ht_m double, ad_id string, "
        "stn_ko string, stn_en string"
    ),
    # Time ranges requested by operators, and the stored API responses, one per attempt.
    "fetch_runs": (
        "run_id bigint, feed string, network string, start_text string, end_text string, stn_list string, "
        "submitted_at timestamp_ntz"
    ),
    "api_responses": (
        "response_id bigint, run_id bigint, feed string, network string, tm string, "
        "fetched_at timestamp_ntz, status int, body string"
    ),
    # Archives of the collector folders (one row per file) and the files staged for loading (one row per line).
    "snapshot_files": "file_path string, modified_at timestamp_ntz, file_text string",
    "stage_lines": "batch_id bigint, file_name string, line_no bigint, line_text string",
    # The inventory of the object store that files are published to.
    "store_objects": "object_key string, size_bytes bigint, etag string, last_modified timestamp_ntz",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but for text that will be parsed or written out as files.

    Reports compress so well that minutes of work fit in one row group, which only one task can read. Small
    tables with few files are therefore repartitioned first. Other tables are not shuffled.
    """
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    needs_repartition = (
        df.rdd.getNumPartitions() <= num_cores and 2 * len(df.inputFiles()) <= num_cores
    )
    return df.repartition(num_cores) if needs_repartition else df
