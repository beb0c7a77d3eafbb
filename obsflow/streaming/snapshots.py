"""Monitor the collector folders and ingest each new snapshot exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from obsflow.functions.paths import relative_path, unescape_path
from obsflow.operators.deliveries import assign_equal_size_deliveries
from obsflow.plans.warehouse.consolidate import validate_snapshot_rows
from obsflow.schemas import MARINE, Layout
from obsflow.sources.archive import restore_snapshots
from obsflow.sources.files import (
    find_files,
    make_folder,
    resolve_filesystem,
    qualify_path,
    read_files,
)
from obsflow.sources.scratch import new_scratch_folder
from obsflow.sources.snapshots import split_csv_files
from obsflow.sources.tables import read_table, read_text_table
from obsflow.streaming.running import (
    REPLAY_DELIVERIES,
    create_file_stream_reader,
    start,
)

_ARRIVAL_DDL = "path string"
_PATHS_PER_MANIFEST = 10_000
_VALIDATION_RESULT_DDL = (
    "file_path string, row_no int, reason string, field_no int, `values` array<string>"
)


class SnapshotIngest:
    """Ingests ``<collectors_dir>/<collector>/<feed>/*.csv`` into a typed table, quarantining invalid rows.

    Both outputs are partitions of one file sink, whose metadata log commits each batch exactly once for both.
    Spark's built-in file source would skip names starting with ``_`` or ``.`` and keep every file name in memory.
    Instead, tasks list the folders, new paths are appended to manifests in ``<folder>/arrivals``, and the stream
    reads the files listed in those manifests.
    """

    def __init__(
        self, spark: SparkSession, folder: str, layout: Layout = MARINE
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.layout = layout

    def start(
        self,
        collectors_dir: str,
        interval: str | None = None,
        files_per_batch: int = 100_000,
    ) -> StreamingQuery:
        """Start ingesting the files that previous runs have not loaded."""
        root = qualify_path(self.spark, collectors_dir)
        if interval is None:
            return self._catch_up(root, files_per_batch)
        trigger_df = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        writer = trigger_df.writeStream.foreachBatch(
            lambda *_: self._catch_up(root, files_per_batch).awaitTermination()
        )
        return start(writer, f"{self.folder}/clock", interval)

    def accepted(self) -> DataFrame:
        """Return the valid rows, each with its source file and its row number among that file's data lines."""
        return self._lines("accepted").select("file_path", "row_no", *self.layout.names)

    def quarantine(self) -> DataFrame:
        """Return the rejected rows with their raw field values."""
        return self._lines("rejected").drop("outcome", *self.layout.names)

    def _catch_up(self, root: str, files_per_batch: int) -> StreamingQuery:
        manifest_dir = f"{self.folder}/arrivals"
        paths_per_manifest = min(files_per_batch, _PATHS_PER_MANIFEST)
        make_folder(self.spark, manifest_dir)
        listed_paths_df = find_files(
            self.spark, [f"{root}/*/{self.layout.feed}"], "*.csv", missing_ok=True
        ).select("path")
        new_paths_df = listed_paths_df.join(
            self.spark.read.schema(_ARRIVAL_DDL).parquet(manifest_dir),
            "path",
            "left_anti",
        )
        new_paths_df.hint("rebalance").write.option(
            "maxRecordsPerFile", paths_per_manifest
        ).parquet(manifest_dir, mode="append")

        manifest_reader = create_file_stream_reader(self.spark).option(
            "maxFilesPerTrigger", files_per_batch // paths_per_manifest
        )
        files_df = read_files(
            manifest_reader.schema(_ARRIVAL_DDL).parquet(manifest_dir), root
        )
        files_df = files_df.withColumn(
            "file_path", relative_path(col("file_path"), resolve_filesystem(root)[1])
        )
        validated_df = validate_snapshot_rows(
            split_csv_files(files_df), self.layout
        ).withColumns(
            {
                "values": expr("if(reason IS NULL, NULL, `values`)"),
                "outcome": expr("if(reason IS NULL, 'accepted', 'rejected')"),
            }
        )
        writer = (
            validated_df.writeStream.format("parquet")
            .partitionBy("outcome")
            .option("path", f"{self.folder}/lines")
        )
        return start(writer, self.folder, None)

    def _lines(self, outcome: str) -> DataFrame:
        reader = self.spark.read.schema(
            f"{_VALIDATION_RESULT_DDL}, {self.layout.ddl}, outcome string"
        )
        return reader.parquet(f"{self.folder}/lines").filter(col("outcome") == outcome)


def stream_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived marine snapshots into the collector folders, oldest first, and return the ingested rows."""
    work_dir = new_scratch_folder(spark, "snapshot-ingest")
    ingest = SnapshotIngest(spark, work_dir)
    delivery_col = assign_equal_size_deliveries(
        read_table(spark, data_dir, "snapshot_files"), REPLAY_DELIVERIES, "modified_at"
    )
    files_df = read_text_table(spark, data_dir, "snapshot_files")
    for delivery_index in range(REPLAY_DELIVERIES):
        restore_snapshots(
            files_df.filter(delivery_col == delivery_index),
            MARINE.feed,
            f"{work_dir}/collectors",
        )
        ingest.start(f"{work_dir}/collectors").awaitTermination()
    return ingest.accepted().withColumn("file_path", unescape_path(col("file_path")))
