"""Update surface tables incrementally, one batch at a time, instead of rebuilding them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, year

from obsflow.functions.validity import meets_temperature_floor
from obsflow.operators.deliveries import split_by_year
from obsflow.operators.upsert import Period, upsert_by_period, period_partition
from obsflow.operators.versions import (
    STATION_DAY_KEY,
    has_complete_key,
    keep_latest_fetch,
)
from obsflow.operators.yearly import temperature_means
from obsflow.session import run_concurrently
from obsflow.sources.scratch import new_scratch_folder
from obsflow.sources.stored import StoredTable
from obsflow.sources.tables import read_table


def upsert_station_days(
    table: StoredTable, batch: DataFrame, period: Period
) -> list[str]:
    """Upsert ``batch`` into ``table`` by station-day and return the names of the rewritten partitions.

    The latest fetch is kept regardless of arrival order, so batches may be applied out of order or replayed.
    """
    valid_df = batch.filter(has_complete_key(STATION_DAY_KEY))
    return upsert_by_period(
        table,
        valid_df,
        period_partition("tm", period),
        lambda df: keep_latest_fetch(df, STATION_DAY_KEY),
    )


class CurrentObservations:
    """The latest fetch of each surface station-day, with rows that have an incomplete key quarantined per batch.

    A batch rewrites every partition it touches, so a short ``period`` makes late-arriving rows cheap to apply and
    a long one produces larger files. Do not change ``period`` for an existing folder.
    """

    def __init__(
        self, spark: SparkSession, folder: str, period: Period = "month"
    ) -> None:
        self.table = StoredTable(spark, f"{folder}/station_days")
        self.keyless = StoredTable(spark, f"{folder}/keyless")
        self.period = period

    def apply(self, batch_id: str, batch: DataFrame) -> None:
        """Upsert one batch. After a failure, retry with the same ``batch_id``."""
        run_concurrently(
            batch.sparkSession,
            lambda: upsert_station_days(self.table, batch, self.period),
            lambda: self.keyless.put(
                batch_id, batch.filter(~has_complete_key(STATION_DAY_KEY))
            ),
        )


class AnnualMeans:
    """Annual mean temperatures over station-days deduplicated to their latest fetch."""

    INPUT = (*STATION_DAY_KEY, "ta_max", "ta_avg", "ta_min", "fetched_at")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.temperatures = StoredTable(spark, f"{folder}/temperatures")
        self.table = StoredTable(spark, f"{folder}/years")

    def apply(self, batch: DataFrame) -> None:
        """Upsert one batch and recompute the means of the affected years. Other partitions are not rewritten."""
        affected_years = upsert_station_days(
            self.temperatures, batch.select(*self.INPUT), "year"
        )
        means = (
            self.temperatures.read(affected_years)
            .filter(meets_temperature_floor())
            .groupBy(year("tm").alias("year"))
            .agg(count("*").alias("station_days"), *temperature_means())
        )
        self.table.replace_parts(
            affected_years,
            means,
            period_partition(expr("make_date(year, 1, 1)"), "year"),
        )


def surface_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the surface observations into an empty table, one batch per arrival year, and return the table."""
    observations = CurrentObservations(
        spark, new_scratch_folder(spark, "upsert"), period="quarter"
    )
    for batch_id, batch in split_by_year(
        read_table(spark, data_dir, "surface_obs")
    ).items():
        observations.apply(batch_id, batch)
    return observations.table.read()


def annual_means_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the annual means incrementally, one batch per arrival year, and return the final table."""
    means = AnnualMeans(spark, new_scratch_folder(spark, "annual-means"))
    for batch in split_by_year(read_table(spark, data_dir, "surface_obs")).values():
        means.apply(batch)
    return means.table.read()
