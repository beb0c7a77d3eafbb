"""Spark session helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession for running jobs. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("obsflow").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override SQL settings inside a ``with`` block, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_scan_session(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    """Create an isolated session for file scans, with the current SQL settings overridden by ``settings``.

    A scan plans its file splits at execution time, using the settings of the session that created it.
    A temporary override would therefore be reverted before a lazy scan could use it.
    """
    scan_session = spark.newSession()
    defaults = scan_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if defaults.get(key) != value:
            scan_session.conf.set(key, value)
    return scan_session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently to make use of otherwise idle cores.

    All actions run to completion. Results are returned in input order; if any action fails, the exception of
    the first failed action in that order is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
