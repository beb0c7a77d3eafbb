"""Maintain one snapshot per feed and slot across all runs. A new fetch overwrites only its own slot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, max_by, size

from obsflow.functions.paths import relative_path, safe_file_name
from obsflow.operators.deliveries import assign_equal_size_deliveries
from obsflow.operators.reports import (
    OBSERVATION_FEEDS,
    arrival_order,
    parse_valid_reports,
    report_to_csv,
)
from obsflow.sources.files import resolve_filesystem, qualify_path, write_files
from obsflow.sources.scratch import materialize, new_scratch_folder
from obsflow.sources.snapshots import read_snapshots
from obsflow.sources.stored import StoredTable
from obsflow.sources.tables import read_table, read_text_table

_SLOT_KEY = ["feed", "slot"]


class SlotSnapshotStore:
    """Manages the files ``<folder>/snapshots/<feed>/<slot>.csv`` and a ledger of each delivery's writes."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.snapshots = qualify_path(spark, f"{folder}/snapshots")
        self.ledger = StoredTable(spark, f"{folder}/ledger")

    def apply(self, delivery_name: str, api_responses: DataFrame) -> None:
        """Upsert one delivery's valid responses, keeping the latest fetch per slot regardless of delivery order.

        To recover from an interruption, reapply the delivery under the same name.
        """
        latest_reports = (
            parse_valid_reports(
                api_responses.filter("tm IS NOT NULL"), OBSERVATION_FEEDS
            )
            .withColumn("content", report_to_csv())
            .groupBy("feed", col("tm").alias("slot"))
            .agg(
                F.max(arrival_order()).alias("last_write"),
                count("*").alias("writes"),
                max_by("content", arrival_order()).alias("content"),
            )
        )
        latest_reports = materialize(latest_reports, "slot-writes")
        entries = latest_reports.drop("content")
        stored_versions = (
            self.ledger.read(like=entries)
            .groupBy(*_SLOT_KEY)
            .agg(F.max("last_write").alias("held"))
        )
        upserts = latest_reports.join(stored_versions, _SLOT_KEY, "left").filter(
            "held IS NULL OR held < last_write"
        )
        write_files(upserts.select(_snapshot_path(), "content"), self.snapshots)
        self.ledger.put(delivery_name, entries)

    def contents(self) -> DataFrame:
        """Return each snapshot's ``response_id``, the ``data_lines`` in its file, and its number of ``writes``."""
        files = read_snapshots(
            self.spark, [f"{self.snapshots}/*"], required=False
        ).select(
            relative_path(
                col("file_path"), resolve_filesystem(self.snapshots)[1]
            ).alias("path"),
            size("records").cast("bigint").alias("data_lines"),
        )
        aggregations = F.max("last_write").alias("last_write"), F.sum("writes").alias(
            "writes"
        )
        entries = (
            self.ledger.read()
            .groupBy(*_SLOT_KEY)
            .agg(*aggregations)
            .select("*", _snapshot_path())
        )
        return entries.join(files, "path", "left").select(
            *_SLOT_KEY, "last_write.response_id", "data_lines", "writes"
        )


def snapshot_slot_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stored responses in two deliveries, earlier fetches first, and list the resulting snapshots."""
    store = SlotSnapshotStore(spark, new_scratch_folder(spark, "slots"))
    delivery_index = assign_equal_size_deliveries(
        read_table(spark, data_dir, "api_responses"), 2
    )
    responses = read_text_table(spark, data_dir, "api_responses")
    store.apply("earlier", responses.filter(delivery_index == 0))
    store.apply("later", responses.filter(delivery_index == 1))
    return store.contents()


def _snapshot_path() -> Column:
    return format_string("%s/%s.csv", "feed", safe_file_name(col("slot"))).alias("path")
