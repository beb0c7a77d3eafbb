"""Structured Streaming jobs for marine observations.

Readings can arrive weeks late and must still be counted, which rules out watermarks. State that would grow
unbounded without one is therefore kept in the output tables, where each micro-batch reads and rewrites only
the data it affects. Spark's state store is used only where the state is one entry per station.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, struct, when, window
from pyspark.sql.streaming import StreamingQuery

from obsflow.functions.validity import is_plausible, null_if_implausible
from obsflow.operators.sequences import aggregate_block_spans, merge_spans
from obsflow.operators.upsert import Period, upsert_by_period, period_partition
from obsflow.operators.versions import (
    SEA_READING_KEY,
    keep_earliest_fetch,
    has_complete_key,
)
from obsflow.schemas import MARINE, MARINE_OBS_DDL
from obsflow.session import run_concurrently, session_settings
from obsflow.sources.scratch import new_scratch_folder
from obsflow.sources.stored import StoredTable
from obsflow.sources.tables import read_table
from obsflow.streaming.running import replay, start


class FirstArrivals:
    """Deduplicates a stream ordered by ``fetched_at``, keeping the earliest fetch of each reading.

    Rows with an incomplete key, or fetched more than ``max_lateness`` after their event time, are quarantined in
    ``set_aside``. Any further duplicate of a reading that old would also be late, so ``recent`` retains only the
    newer keys. Spark's ``dropDuplicates`` is unsuitable because it keeps an arbitrary version within a micro-batch.
    """

    INPUT = (*MARINE.names, "fetched_at")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_lateness: timedelta = timedelta(hours=24),
    ) -> None:
        self.folder = folder
        self.patience = max_lateness
        self.table = StoredTable(spark, f"{folder}/readings")
        self.set_aside = StoredTable(spark, f"{folder}/set_aside")
        self.recent = StoredTable(spark, f"{folder}/recent")

    def start(
        self, readings_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of marine readings."""
        return start(
            readings_df.writeStream.foreachBatch(self.apply), self.folder, interval
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append one micro-batch. Each table commits the batch ID with its rows, so retries are idempotent.

        Spark rescans all rows and columns of a micro-batch for every action, so only the two appends read it.
        """
        if self.recent.has_batch(batch_id):
            return
        is_late = col("fetched_at") - col("tm_kst") > lit(self.patience)
        reject_reason = when(~has_complete_key(SEA_READING_KEY), "keyless").when(
            is_late, "late"
        )
        seen_keys_df = self.recent.read(like=batch_df.select(*SEA_READING_KEY))
        new_df = keep_earliest_fetch(
            batch_df.filter(reject_reason.isNull()), SEA_READING_KEY
        ).join(seen_keys_df, list(SEA_READING_KEY), "left_anti")
        appended_df, max_fetched_at = run_concurrently(
            batch_df.sparkSession,
            lambda: self.table.append(new_df.selectExpr(*batch_df.columns), batch_id),
            lambda: self._divert(
                batch_df.withColumn("reason", reject_reason), batch_id
            ),
        )

        # Each on-time key was either already seen or just appended, so the union has no duplicates.
        keys_df = seen_keys_df.unionByName(appended_df.select(*SEA_READING_KEY))
        if max_fetched_at is not None:
            keys_df = keys_df.filter(
                col("tm_kst")
                >= lit(max_fetched_at).cast("timestamp_ntz") - lit(self.patience)
            )
        self.recent.replace(keys_df, batch_id)

    def _divert(self, batch_df: DataFrame, batch_id: int) -> str | None:
        """Quarantine rows with a ``reason``, and return the whole batch's maximum ``fetched_at`` as a string."""
        max_fetched_at = F.max("fetched_at").cast("string").alias("newest")
        if self.set_aside.has_batch(batch_id):
            return batch_df.agg(max_fetched_at).first()["newest"]
        observation = Observation()
        self.set_aside.append(
            batch_df.observe(observation, max_fetched_at).filter("reason IS NOT NULL"),
            batch_id,
        )
        return observation.get["newest"]


class SeaWindows:
    """Aggregates max wave height, max gust and min pressure per station in six-hour windows with a three-hour slide."""

    INPUT = (*SEA_READING_KEY, "wh_m", "ws_gst", "pa_hpa", "fetched_at")
    _TOTALS = {
        "arrivals": F.sum,
        "max_wave": F.max,
        "max_gust": F.max,
        "min_pressure": F.min,
    }

    def __init__(
        self, spark: SparkSession, folder: str, period: Period = "week"
    ) -> None:
        self.folder = folder
        self.period = period
        self.table = StoredTable(spark, f"{folder}/windows")

    def start(
        self, readings_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of marine readings."""
        return start(
            readings_df.select(*self.INPUT).writeStream.foreachBatch(self.apply),
            self.folder,
            interval,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch into the stored windows. Its ID is committed with them to prevent double counting."""
        if self.table.has_batch(batch_id):
            return
        windowed_df = batch_df.filter(has_complete_key(SEA_READING_KEY)).select(
            "stn_id",
            window("tm_kst", "6 hours", "3 hours")["start"].alias("window_start"),
            lit(1).cast("bigint").alias("arrivals"),
            null_if_implausible("wh_m").alias("max_wave"),
            null_if_implausible("ws_gst").alias("max_gust"),
            null_if_implausible("pa_hpa").alias("min_pressure"),
        )
        upsert_by_period(
            self.table,
            windowed_df,
            period_partition("window_start", self.period),
            self._add_up,
            batch_id,
        )

    def _add_up(self, df: DataFrame) -> DataFrame:
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in self._TOTALS.items()
        )
        return df.groupBy("stn_id", "window_start").agg(*agg_exprs)


class SeaStateBoard:
    """Tracks each station's latest plausible wave height, wind speed and sea temperature, with their timestamps."""

    _TIME_OF = {"wh_m": "wave_at", "ws_m_s": "wind_at", "tw_c": "sea_temp_at"}
    INPUT = (*SEA_READING_KEY, *_TIME_OF, "fetched_at")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.table = StoredTable(spark, f"{folder}/board")

    def start(
        self, readings_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of marine readings, using one state partition per core."""
        agg_exprs = [
            F.max(
                when(is_plausible(measure), struct("tm_kst", "fetched_at", measure))
            ).alias(measure)
            for measure in self._TIME_OF
        ]
        select_exprs = [
            expr
            for measure, time_col in self._TIME_OF.items()
            for expr in (f"{measure}.{measure}", f"{measure}.tm_kst AS {time_col}")
        ]
        latest_df = (
            readings_df.filter(has_complete_key(SEA_READING_KEY))
            .groupBy("stn_id")
            .agg(F.max("tm_kst").alias("last_seen"), *agg_exprs)
            .selectExpr("stn_id", "last_seen", *select_exprs)
        )
        spark = readings_df.sparkSession
        writer = latest_df.writeStream.outputMode("complete").foreachBatch(
            self.table.replace
        )
        with session_settings(
            spark,
            {"spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism},
        ):
            return start(writer, self.folder, interval)


class SilenceAlerts:
    """Emits an alert for each station reporting gap longer than ``max_gap``, revising alerts as late data arrives.

    The state table ``spans`` holds the intervals in which a station had no such gap. A late reading can only
    extend, merge or add spans, so individual reading timestamps do not need to be stored.
    """

    INPUT = (*SEA_READING_KEY, "fetched_at")

    def __init__(
        self, spark: SparkSession, folder: str, max_gap: timedelta = timedelta(hours=48)
    ) -> None:
        self.folder = folder
        self.limit = max_gap
        self.table = StoredTable(spark, f"{folder}/alerts")
        self.spans = StoredTable(spark, f"{folder}/spans")

    def start(
        self, readings_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of marine readings."""
        return start(
            readings_df.select(*SEA_READING_KEY).writeStream.foreachBatch(self.apply),
            self.folder,
            interval,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the spans and recompute the alerts. Retries are idempotent."""
        batch_spans_df = aggregate_block_spans(
            batch_df.filter(has_complete_key(SEA_READING_KEY)),
            ["stn_id"],
            "tm_kst",
            self.limit,
        )
        merged_df = merge_spans(
            self.spans.read(like=batch_spans_df).unionByName(batch_spans_df),
            ["stn_id"],
            self.limit,
        )
        self.table.replace(
            self._gaps(self.spans.replace(merged_df, batch_id)), batch_id
        )

    def _gaps(self, spans_df: DataFrame) -> DataFrame:
        """Return the gaps between spans, and from each station's last span to the latest event time of any station."""
        max_event_time = spans_df.agg(F.max("last_at")).scalar()
        return (
            spans_df.withColumn(
                "heard_again",
                lead("first_at").over(Window.partitionBy("stn_id").orderBy("first_at")),
            )
            .withColumn(
                "silence", coalesce("heard_again", max_event_time) - col("last_at")
            )
            .filter(col("silence") > lit(self.limit))
            .selectExpr(
                "stn_id",
                "last_at AS last_heard",
                "heard_again",
                "silence div INTERVAL 1 MINUTE AS minutes",
            )
        )


def stream_marine_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the marine readings as a stream and return the deduplicated on-time readings."""
    return _replay_stream(
        spark,
        data_dir,
        FirstArrivals(spark, new_scratch_folder(spark, "first-arrivals")),
    )


def stream_marine_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the marine readings as a stream and return the final sliding-window aggregates."""
    return _replay_stream(
        spark, data_dir, SeaWindows(spark, new_scratch_folder(spark, "sea-windows"))
    )


def stream_latest_sea_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the marine readings as a stream and return the latest sea state per station."""
    return _replay_stream(
        spark, data_dir, SeaStateBoard(spark, new_scratch_folder(spark, "sea-state"))
    )


def stream_station_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the marine readings as a stream and return the final reporting-gap alerts."""
    return _replay_stream(
        spark, data_dir, SilenceAlerts(spark, new_scratch_folder(spark, "silences"))
    )


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    job: FirstArrivals | SeaWindows | SeaStateBoard | SilenceAlerts,
) -> DataFrame:
    history_df = read_table(spark, data_dir, "marine_obs").select(*job.INPUT)
    replay(history_df, MARINE_OBS_DDL, f"{job.folder}/inbox", job.start)
    return job.table.read()
