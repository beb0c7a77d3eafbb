"""Weather service interface for backfills: takes a DataFrame of requests and returns a DataFrame of responses."""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, repeat
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from obsflow.functions.csv_text import strip_byte_order_mark
from obsflow.operators.deliveries import write_deliveries
from obsflow.operators.joins import with_join_hint
from obsflow.operators.reports import arrival_order, is_valid_report, parse_reports
from obsflow.sources.http import RESPONSE_DDL, HttpClient
from obsflow.sources.scratch import materialize, new_scratch_folder
from obsflow.sources.stored import StoredTable

# A wave size large enough to cover every slot of every run.
UNLIMITED_SLOTS = 2**31 - 1

_MAX_BATCHES_PER_COMMIT = 32
_RESPONSE_COLUMNS = ["response_id", "fetched_at", "status", "body"]
_STORED_RESPONSE_DDL = (
    "response_id bigint, run_id bigint, feed string, network string, tm string, query_string string, "
    f"{RESPONSE_DDL}, intact boolean"
)
# Catalogue requests may have a null slot, so coalesce the join key to match their responses too.
_RESPONSE_JOIN_CONDITION = (
    "run_id = answered_run AND coalesce(slot, '') = answered_slot"
)


class Service(Protocol):
    """Fetches responses for requests (``run_id``, ``feed``, ``network``, ``slot``, ``query_string``, any extras).

    A response row has the request columns plus ``response_id``, ``fetched_at``, ``status`` and ``body``.
    Re-evaluating the returned DataFrame must not resend the requests.
    """

    def waves(self) -> Iterator[int]:
        """Yield wave sizes: the number of slots to request per run before checking which runs have stopped."""

    def ask(self, requests_df: DataFrame) -> DataFrame:
        """Return exactly one row per request, with its first response or nulls if there was none."""

    def ask_with_retries(self, requests_df: DataFrame) -> DataFrame:
        """Return one row per attempt, retrying at least until a request has a valid response or runs out of attempts."""


@dataclass(frozen=True)
class RecordedService:
    """Replays recorded responses in their original arrival order by joining them to the requests.

    Reports compress so well that Spark would mistake them for a small table. Join hints prevent broadcasting
    them, which would also concentrate all parsing in the few tasks that hold the requests. Replaying makes no
    API calls, so the default is a single wave.
    """

    api_responses: DataFrame
    wave_slots: int = UNLIMITED_SLOTS

    def waves(self) -> Iterator[int]:
        return repeat(self.wave_slots)

    def ask(self, requests_df: DataFrame) -> DataFrame:
        response = struct(*_RESPONSE_COLUMNS)
        earliest_df = (
            self._answers()
            .groupBy("answered_run", "answered_slot")
            .agg(min_by(response, arrival_order()).alias("first"))
        )
        return requests_df.join(
            earliest_df.hint("merge"), expr(_RESPONSE_JOIN_CONDITION), "left"
        ).select(*requests_df.columns, "first.*")

    def ask_with_retries(self, requests_df: DataFrame) -> DataFrame:
        attempts_df = with_join_hint(requests_df, "requests").join(
            self._answers(), expr(_RESPONSE_JOIN_CONDITION)
        )
        return attempts_df.select(*requests_df.columns, *_RESPONSE_COLUMNS)

    def _answers(self) -> DataFrame:
        return self.api_responses.selectExpr(
            "run_id AS answered_run",
            "coalesce(tm, '') AS answered_slot",
            *_RESPONSE_COLUMNS,
        )


@dataclass(frozen=True)
class LiveService:
    """Calls the live API from ``tasks`` Spark tasks and persists every response before it is read downstream.

    Concurrency is capped at ``tasks * client.threads`` requests regardless of cluster size. Responses are committed
    after each batch of about ``requests_per_task`` requests per task. When responses are so fast that commit
    overhead would dominate, one commit covers as many batches as fit into ``commit_seconds`` at the latest
    throughput, up to 32. A task retry or an interruption repeats at most one commit's requests. Unless ``refetch``
    is set, slots that already have a valid response in the store are not requested again.
    """

    client: HttpClient
    store: StoredTable
    tasks: int = 8
    attempts: int = 3
    retry_pause: float = 5.0
    wave_slots: int = 256
    requests_per_task: int = 256
    refetch: bool = False
    commit_seconds: float = 10.0

    def waves(self) -> Iterator[int]:
        """Start at one slot, so an invalid API key costs one request per run, then grow 4x up to ``wave_slots``."""
        size = 1
        while True:
            yield size
            size = min(4 * size, self.wave_slots)

    def ask(self, requests_df: DataFrame) -> DataFrame:
        spark = requests_df.sparkSession
        request_key = ["run_id", "slot", "query_string"]
        stored_df = self.store.read(
            like=spark.read.schema(_STORED_RESPONSE_DDL).parquet()
        )
        # A request with a null slot asks for current data, so it never matches a stored response.
        reusable_df = stored_df.filter(
            col("intact") & lit(not self.refetch)
        ).withColumnRenamed("tm", "slot")
        cached_ids_df = reusable_df.groupBy(request_key).agg(
            max_by("response_id", arrival_order()).alias("known")
        )
        response_id = coalesce("known", xxhash64(lit(uuid.uuid4().hex), *request_key))
        planned_df = materialize(
            requests_df.join(cached_ids_df, request_key, "left").withColumn(
                "response_id", response_id
            ),
            "requests",
        )

        uncached_df = planned_df.filter("known IS NULL").dropDuplicates(["response_id"])
        responses_df = spark.read.schema(_STORED_RESPONSE_DDL).parquet(
            *self._fetch(uncached_df, stored_df.columns)
        )
        if not planned_df.filter("known IS NOT NULL").isEmpty():
            responses_df = responses_df.unionByName(stored_df)
        joined_df = with_join_hint(planned_df, "requests").join(
            responses_df.select(*_RESPONSE_COLUMNS), "response_id"
        )
        return joined_df.select(*requests_df.columns, *_RESPONSE_COLUMNS)

    def ask_with_retries(self, requests_df: DataFrame) -> DataFrame:
        attempt_dfs = [self.ask(requests_df)]
        for retry in range(1, self.attempts):
            failed_df = (
                parse_reports(attempt_dfs[-1])
                .filter(~is_valid_report())
                .select(*requests_df.columns)
            )
            if failed_df.isEmpty():
                break
            time.sleep(self.retry_pause * retry)
            attempt_dfs.append(self.ask(failed_df))
        return reduce(DataFrame.unionByName, attempt_dfs)

    def _fetch(
        self, requests_df: DataFrame, stored_columns: list[str]
    ) -> Iterator[str]:
        """Send the requests in bounded batches, commit the responses, and yield the output folder of each commit."""
        spark = requests_df.sparkSession
        num_batches = math.ceil(
            requests_df.count() / (self.tasks * self.requests_per_task)
        )
        if not num_batches:
            return
        requests_df = requests_df.selectExpr(
            "response_id", "run_id", "feed", "network", "slot AS tm", "query_string"
        )
        folder = new_scratch_folder(spark, "lots")
        output_ddl = f"{requests_df.schema.toNullable().toDDL()}, {RESPONSE_DDL}"
        batch_key = pmod("response_id", lit(num_batches))
        # Repartition by batch so that each task does not write a small file to every batch.
        pending_batches = iter(
            write_deliveries(requests_df.repartition(batch_key), batch_key, folder)
        )
        batches_per_commit = 1
        while batch_paths := [
            f"{folder}/{batch}" for batch in islice(pending_batches, batches_per_commit)
        ]:
            start_time = time.perf_counter()
            batch_df = (
                spark.read.schema(requests_df.schema)
                .parquet(*batch_paths)
                .repartition(self.tasks, "response_id")
            )
            responses_df = parse_reports(
                batch_df.mapInArrow(self.client.answer_batches, output_ddl)
            )
            responses_df = responses_df.withColumn("intact", is_valid_report()).select(
                stored_columns
            )
            version = self.store.write_version(responses_df)
            self.store.append_version(version, responses_df.schema)
            batches_per_second = len(batch_paths) / (time.perf_counter() - start_time)
            batches_per_commit = max(
                1,
                int(
                    min(
                        batches_per_second * self.commit_seconds,
                        _MAX_BATCHES_PER_COMMIT,
                    )
                ),
            )
            yield self.store.path(version)


def read_stored_responses(store: StoredTable) -> DataFrame:
    """Read all responses stored by ``LiveService``, with the ``api_responses`` columns plus the request ``error``."""
    columns = [
        "response_id",
        "run_id",
        "feed",
        "network",
        "tm",
        "fetched_at",
        "status",
        "body",
        "error",
    ]
    return store.read().select(*columns)


def read_saved_reports(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read reports saved as text files into the schema that ``parse_reports`` expects."""
    return spark.read.text(path, wholetext=True).select(
        col("_metadata.file_path"),
        lit(feed).alias("feed"),
        lit(200).alias("status"),
        strip_byte_order_mark(col("value")).alias("body"),
    )
