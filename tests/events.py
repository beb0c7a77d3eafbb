"""Inspect executed plans and task metrics by capturing Spark's event log for a block of test code."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

_LOG_SETTINGS = {
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
}


@dataclass
class Execution:
    """A SQL execution (action or write), with its modified session configs and the nodes of its final plan."""

    settings: dict[str, str]
    nodes: list[dict]


class EventRecording:
    """Incrementally parses an event log into SQL executions and per-task metric updates."""

    def __init__(self, spark_context, folder: Path) -> None:
        self._context = spark_context
        self._folder = folder
        self._bytes_read = 0
        self._executions: dict[int, Execution] = {}
        self._task_values: dict[int, list[int]] = defaultdict(list)

    def executions(self) -> list[Execution]:
        self._context.listenerBus().waitUntilEmpty(120_000)
        with next(self._folder.glob("recording*")).open("rb") as log:
            log.seek(self._bytes_read)
            for line in log:
                if not line.endswith(b"\n"):
                    break
                self._bytes_read += len(line)
                self._take(json.loads(line))
        return list(self._executions.values())

    def nodes(self, substring: str) -> list[dict]:
        """Return the plan nodes whose description or input path contains ``substring``."""
        nodes = (node for execution in self.executions() for node in execution.nodes)
        return [
            node
            for node in nodes
            if substring in node["simpleString"] + node["metadata"].get("Location", "")
        ]

    def per_task(
        self, node: dict, metric_name: str = "number of output rows"
    ) -> list[int]:
        """Return the non-zero per-task values of a plan node's metric."""
        (accumulator_id,) = (
            metric["accumulatorId"]
            for metric in node["metrics"]
            if metric["name"] == metric_name
        )
        return [value for value in self._task_values[accumulator_id] if value]

    def shuffles(self) -> list[list[int]]:
        """Return the number of records read per task for each non-empty shuffle."""
        exchanges = (
            node for node in self.nodes("Exchange") if node["nodeName"] == "Exchange"
        )
        return [
            row_counts
            for node in exchanges
            if (row_counts := self.per_task(node, "records read"))
        ]

    def _take(self, event: dict) -> None:
        if "sparkPlanInfo" in event:
            execution = self._executions.setdefault(
                event["executionId"], Execution({}, [])
            )
            execution.settings |= event.get("modifiedConfigs", {})
            execution.nodes = list(_flatten_plan(event["sparkPlanInfo"]))
        elif event["Event"] == "SparkListenerTaskEnd":
            for accumulable in event["Task Info"]["Accumulables"]:
                if accumulable.get("Metadata") == "sql":
                    self._task_values[accumulable["ID"]].append(
                        int(accumulable["Update"])
                    )


@contextmanager
def recording(spark, folder: Path) -> Iterator[EventRecording]:
    """Write Spark's event log to a new folder for the duration of the ``with`` block."""
    folder.mkdir()
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    conf = spark_context.getConf()
    for name, value in _LOG_SETTINGS.items():
        conf.set(name, value)
    log_dir_uri = jvm.java.net.URI(folder.as_uri())
    app_attempt_id = jvm.scala.Option.empty()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "recording", app_attempt_id, log_dir_uri, conf
    )
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield EventRecording(spark_context, folder)
    finally:
        spark_context.listenerBus().waitUntilEmpty(120_000)
        spark_context.removeSparkListener(listener)
        listener.stop()


def _flatten_plan(node: dict) -> Iterator[dict]:
    yield node
    if node["nodeName"] != "ReusedExchange":
        for child in node["children"]:
            yield from _flatten_plan(child)
