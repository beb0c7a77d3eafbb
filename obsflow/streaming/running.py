"""Helpers for starting streaming queries and replaying historical data through them."""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from obsflow.operators.deliveries import assign_equal_size_deliveries, write_deliveries

REPLAY_DELIVERIES = 3


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader with ``maxFileAge`` effectively disabled.

    By default Spark ignores files more than a week older than the newest one, which could skip files copied in late.
    """
    return spark.readStream.option("maxFileAge", "36500d")


def start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a streaming query, checkpointing to ``<folder>/checkpoint``.

    With a trigger ``interval`` such as "5 minutes", the query runs until stopped. Otherwise it processes all
    available data and terminates.
    """
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", f"{folder}/checkpoint").start()


def replay(
    history_df: DataFrame,
    schema: str,
    landing_dir: str,
    start_job: Callable[[DataFrame], StreamingQuery],
    num_deliveries: int = REPLAY_DELIVERIES,
) -> None:
    """Backfill a new streaming job by replaying ``history_df`` in arrival order.

    The job is started once per delivery. Each run sees the folders delivered so far and resumes from its
    checkpoint, as a scheduled run would.
    """
    delivery_names = write_deliveries(
        history_df,
        assign_equal_size_deliveries(history_df, num_deliveries),
        landing_dir,
    )
    for delivered_names in accumulate(
        delivery_names, lambda acc, name: f"{acc},{name}"
    ):
        start_job(
            create_file_stream_reader(history_df.sparkSession)
            .schema(schema)
            .parquet(f"{landing_dir}/{{{delivered_names}}}")
        ).awaitTermination()
