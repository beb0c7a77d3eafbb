"""Streaming jobs for surface observations. Late data is never dropped, since revisions can arrive months later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, year
from pyspark.sql.streaming import StreamingQuery

from obsflow.functions.validity import meets_temperature_floor
from obsflow.operators.upsert import Period, period_partition, get_affected_partitions
from obsflow.operators.versions import (
    STATION_DAY_KEY,
    has_complete_key,
    keep_latest_fetch,
)
from obsflow.operators.yearly import temperature_means
from obsflow.plans.warehouse.marts import SURFACE_MART_MEASURES, transform_surface_daily
from obsflow.schemas import SURFACE_OBS_DDL
from obsflow.session import session_settings
from obsflow.sources.scratch import new_scratch_folder
from obsflow.sources.stored import StoredTable
from obsflow.sources.tables import read_table
from obsflow.streaming.running import replay, start

_MART_COLUMN_NAMES = {
    "tm": "obs_date",
    "stn": "station_id",
    **SURFACE_MART_MEASURES,
    "fetched_at": "fetched_at",
}


class LiveSurfaceMart:
    """Maintains the daily surface mart with the latest record for each station and day.

    The stored mart serves as the state: it retains each row's ``fetched_at``, and a micro-batch rewrites only
    the partitions it affects. Replaying a micro-batch after a restart is therefore idempotent.
    """

    INPUT = tuple(_MART_COLUMN_NAMES)

    def __init__(
        self, stations: DataFrame, folder: str, period: Period = "week"
    ) -> None:
        self.stations = stations
        self.folder = folder
        self.period = period
        self.table = StoredTable(stations.sparkSession, f"{folder}/mart")

    def start(
        self, observations_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job on a stream of surface observations."""
        valid_df = observations_df.filter(has_complete_key(STATION_DAY_KEY)).select(
            *self.INPUT
        )
        return start(
            valid_df.writeStream.foreachBatch(self.apply), self.folder, interval
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch into the mart."""
        affected_partitions = get_affected_partitions(
            batch_df, period_partition("tm", self.period)
        )
        stored_df = self.table.read(
            affected_partitions,
            like=transform_surface_daily(batch_df, self.stations, "fetched_at"),
        )
        existing_df = stored_df.selectExpr(
            *(
                f"{mart_col} AS {source_col}"
                for source_col, mart_col in _MART_COLUMN_NAMES.items()
            )
        )
        mart_df = transform_surface_daily(
            keep_latest_fetch(existing_df.unionByName(batch_df), STATION_DAY_KEY),
            self.stations,
            "fetched_at",
        )
        self.table.replace_parts(
            affected_partitions,
            mart_df,
            period_partition("obs_date", self.period),
            batch_id,
        )


class RunningAnnualMeans:
    """Maintains running annual temperature means. Spark's state store holds one small entry per year."""

    INPUT = ("tm", "ta_max", "ta_avg", "ta_min", "fetched_at")
    _STATE_PARTITIONS = "4"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.table = StoredTable(spark, f"{folder}/years")

    def start(
        self, observations_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job on a stream of surface observations."""
        means_df = (
            observations_df.filter(meets_temperature_floor())
            .groupBy(year("tm").alias("year"))
            .agg(count("*").alias("observations"), *temperature_means())
        )
        writer = means_df.writeStream.outputMode("complete").foreachBatch(
            self.table.replace
        )
        # Each state partition writes a file per micro-batch, so a cluster's usual thousands would only add overhead.
        with session_settings(
            observations_df.sparkSession,
            {"spark.sql.shuffle.partitions": self._STATE_PARTITIONS},
        ):
            return start(writer, self.folder, interval)


def stream_surface_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the surface observations as a stream and return the resulting daily mart."""
    work_dir = new_scratch_folder(spark, "live-mart")
    job = LiveSurfaceMart(read_table(spark, data_dir, "surface_stations"), work_dir)
    replay(
        read_table(spark, data_dir, "surface_obs").select(*job.INPUT),
        SURFACE_OBS_DDL,
        f"{work_dir}/inbox",
        job.start,
    )
    return job.table.read().drop("fetched_at")


def stream_annual_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the surface observations as a stream and return the final annual means."""
    work_dir = new_scratch_folder(spark, "running-means")
    job = RunningAnnualMeans(spark, work_dir)
    replay(
        read_table(spark, data_dir, "surface_obs").select(*job.INPUT),
        SURFACE_OBS_DDL,
        f"{work_dir}/inbox",
        job.start,
    )
    return job.table.read()
