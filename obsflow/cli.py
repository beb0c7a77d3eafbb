"""Run the jobs from a shell or a scheduler. Each command prints its result, or writes it with --output."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from obsflow.operators.reports import OBSERVATION_FEEDS
from obsflow.plans.extract.backfill import run_backfill
from obsflow.plans.extract.catalogues import NETWORKS, refresh_catalogues
from obsflow.plans.extract.dictionary import refresh_dictionary
from obsflow.plans.extract.requests import (
    fetch_all,
    plan_requests,
    find_runs_without_slots,
    build_single_run,
)
from obsflow.plans.extract.resume import resume_backfills
from obsflow.plans.staging.merge import merge_snapshots
from obsflow.plans.staging.publish import publish
from obsflow.plans.warehouse.adhoc import run_script, run_sql
from obsflow.plans.warehouse.chains import run_marine_pipeline, run_surface_pipeline
from obsflow.plans.warehouse.loads import load_table
from obsflow.plans.warehouse.refresh import refresh_tables, summarize_tables
from obsflow.plans.warehouse.statements import split_statements
from obsflow.plans.warehouse.tables import RAW_STATIONS, TABLES
from obsflow.queries import QUERIES
from obsflow.schemas import (
    MARINE,
    MARINE_OBS_DDL,
    SURFACE_OBS_DDL,
    get_observation_layout,
)
from obsflow.session import build_session
from obsflow.sources.catalog import Warehouse
from obsflow.sources.http import HttpClient
from obsflow.sources.service import (
    LiveService,
    RecordedService,
    Service,
    read_stored_responses,
)
from obsflow.sources.stored import StoredTable
from obsflow.sources.tables import read_table
from obsflow.streaming.land import LiveSurfaceMart, RunningAnnualMeans
from obsflow.streaming.running import create_file_stream_reader
from obsflow.streaming.sea import (
    FirstArrivals,
    SeaStateBoard,
    SeaWindows,
    SilenceAlerts,
)
from obsflow.streaming.snapshots import SnapshotIngest

ACCESS_KEY_ENV_VAR = "OBSFLOW_ACCESS_KEY"

_SEA_STREAMS = {
    "sea-dedup": FirstArrivals,
    "sea-windows": SeaWindows,
    "sea-state": SeaStateBoard,
    "sea-silences": SilenceAlerts,
}

Command = Callable[[SparkSession, Namespace], DataFrame]

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Errors are raised, so a scheduler sees a failed job."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s",
        filename=options.log_file,
        encoding="utf-8",
    )
    logging.getLogger("obsflow").setLevel(logging.INFO)
    result = options.command(build_session(options.master), options)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)


def _fetch(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fetch a range and store the answers, without parsing them."""
    return fetch_all(_resolve_runs(spark, options), _create_service(spark, options))


def _answers(spark: SparkSession, options: Namespace) -> DataFrame:
    """Everything fetched into FOLDER so far, as the input table api_responses."""
    return read_stored_responses(_get_answer_store(spark, options))


def _backfill(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fetch a range into one CSV snapshot per slot, and tell where it stopped."""
    layout = get_observation_layout(options.feed)
    return run_backfill(
        _resolve_runs(spark, options),
        layout,
        _create_service(spark, options),
        options.folder,
    ).stops


def _resume(spark: SparkSession, options: Namespace) -> DataFrame:
    """Backfill with retries, going on from where the last call stopped."""
    return resume_backfills(
        _resolve_runs(spark, options), _create_service(spark, options), options.folder
    )


def _chain(spark: SparkSession, options: Namespace) -> DataFrame:
    """Backfill, merge, publish, load and build a feed's marts. Land needs its catalogue in FOLDER/stage."""
    runs = _resolve_runs(spark, options)
    service = _create_service(spark, options)
    folder = options.folder
    if options.feed == MARINE.feed:
        return run_marine_pipeline(runs, service, folder)
    stations = load_table(
        Warehouse(spark, f"{folder}/warehouse"), RAW_STATIONS, f"{folder}/stage"
    )
    return run_surface_pipeline(runs, stations, service, folder)


def _dictionary(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fetch reports and write the descriptions of their fields to FOLDER/catalogues."""
    answers = _create_service(spark, options).ask(
        plan_requests(_resolve_runs(spark, options), describe_fields=True)
    )
    return refresh_dictionary(answers, f"{options.folder}/catalogues")


def _catalogues(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fetch the station catalogues of some networks into FOLDER/catalogues."""
    if options.runs:
        runs = spark.read.parquet(options.runs).filter("feed = 'stations'")
    else:
        each = (
            build_single_run(
                spark, "stations", options.start, None, options.stations, name
            )
            for name in options.networks
        )
        runs = reduce(DataFrame.unionByName, each)
    return refresh_catalogues(
        _create_service(spark, options).ask(plan_requests(runs)),
        f"{options.folder}/catalogues",
    )


def _merge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge folders of snapshots by column name into one CSV export."""
    return merge_snapshots(spark, options.folders, options.feed, options.export)


def _publish(spark: SparkSession, options: Namespace) -> DataFrame:
    """Copy a file to a key, or a folder or an export to the stage, where new or resized."""
    return publish(spark, options.source, options.target)


def _refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild some or all warehouse tables from the staged files."""
    warehouse = Warehouse(spark, options.warehouse)
    refresh_tables(warehouse, options.stage, options.tables or TABLES)
    return summarize_tables(warehouse)


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run SQL over the warehouse. A script goes on past failures, then raises them or shows its last result."""
    text = (
        options.file.read_text(encoding="utf-8") if options.file else options.statement
    )
    warehouse = Warehouse(spark, options.warehouse)
    if options.into or len(split_statements(text)) < 2:
        return run_sql(warehouse, text, options.into)
    outcomes = run_script(warehouse, text)
    if errors := [outcome.error for outcome in outcomes if outcome.error]:
        raise ExceptionGroup(
            f"{len(errors)} of {len(outcomes)} statements failed", errors
        )
    return outcomes[-1].rows


def _ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load each new snapshot under COLLECTORS/<collector>/<feed>/ once into a typed table."""
    job = SnapshotIngest(spark, options.folder, get_observation_layout(options.feed))
    job.start(options.collectors, options.interval).awaitTermination()
    return job.accepted()


def _stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Keep a table current from the Parquet files of observations that appear in INBOX."""
    if options.job in _SEA_STREAMS:
        job = _SEA_STREAMS[options.job](spark, options.folder)
    elif options.job == "annual-means":
        job = RunningAnnualMeans(spark, options.folder)
    elif options.catalogue:
        job = LiveSurfaceMart(spark.read.parquet(options.catalogue), options.folder)
    else:
        raise ValueError("The land mart needs --catalogue")
    schema = MARINE_OBS_DDL if options.job in _SEA_STREAMS else SURFACE_OBS_DDL
    job.start(
        create_file_stream_reader(spark).schema(schema).parquet(options.inbox),
        options.interval,
    ).awaitTermination()
    return job.table.read()


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a ready-made query over a folder of input tables."""
    return QUERIES[options.name](spark, options.data)


def _resolve_runs(spark: SparkSession, options: Namespace) -> DataFrame:
    """The feed's stored runs, whose bad bounds are only logged, or the one range given, which must be good."""
    if options.runs:
        runs = spark.read.parquet(options.runs).filter(f"feed = '{options.feed}'")
        if unusable := find_runs_without_slots(runs).count():
            log.warning(
                "%d runs have unreadable or reversed bounds; the query unusable_runs lists them",
                unusable,
            )
        return runs
    run = build_single_run(
        spark, options.feed, options.start, options.end, options.stations
    )
    if unusable := find_runs_without_slots(run).first():
        raise ValueError(
            f"Cannot fetch {unusable.start_text} to {unusable.end_text}: {unusable.problem}"
        )
    return run


def _create_service(spark: SparkSession, options: Namespace) -> Service:
    if options.replay:
        return RecordedService(read_table(spark, options.replay, "api_responses"))
    if ACCESS_KEY_ENV_VAR not in os.environ:
        raise ValueError(
            f"Put the service's access key in the environment variable {ACCESS_KEY_ENV_VAR}"
        )
    client = HttpClient(options.url, os.environ[ACCESS_KEY_ENV_VAR], options.timeout)
    return LiveService(
        client,
        _get_answer_store(spark, options),
        options.tasks,
        refetch=options.refetch,
    )


def _get_answer_store(spark: SparkSession, options: Namespace) -> StoredTable:
    return StoredTable(spark, f"{options.folder}/answers")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="obsflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command) -> ArgumentParser:
        subparser = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        common = subparser.add_argument_group("options of all commands")
        common.add_argument(
            "--master", help="where Spark runs, unless spark-submit says so"
        )
        common.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of printing it",
        )
        common.add_argument(
            "--show", type=int, default=20, help="rows to print (default 20)"
        )
        common.add_argument("--log-file", help="append the log to this local file")
        return subparser

    _add_fetch_commands(add)
    _add_table_commands(add)
    _add_streaming_commands(add)
    return parser


def _add_fetch_commands(add: Callable[[Command], ArgumentParser]) -> None:
    for command in (_fetch, _backfill, _resume, _chain, _dictionary, _catalogues):
        parser = add(command)
        parser.add_argument(
            "--folder", required=True, help="where everything is written"
        )
        source = parser.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--url",
            help=f"base address of the service; its key is read from {ACCESS_KEY_ENV_VAR}",
        )
        source.add_argument(
            "--replay",
            metavar="DATA",
            help="answer --runs from the answers in this data folder",
        )
        parser.add_argument(
            "--tasks",
            type=int,
            default=LiveService.tasks,
            help="Spark tasks that call the service",
        )
        parser.add_argument(
            "--timeout",
            type=float,
            default=HttpClient.timeout,
            help="seconds allowed per request",
        )
        parser.add_argument(
            "--refetch",
            action="store_true",
            help="ask again for slots that have a stored answer",
        )
        parser.add_argument(
            "--runs",
            help="a Parquet table of fetch runs, instead of the one range given here",
        )
        parser.add_argument("--stations", help="ids joined by colons (default all)")
        parser.add_argument(
            "--start",
            help="20240301, or 202403011400 at sea; ranges may use dashes (default now)",
        )
        if command is _catalogues:
            parser.add_argument(
                "--networks", nargs="+", choices=NETWORKS, default=["SFC"]
            )
        else:
            parser.add_argument(
                "--end", help="the last slot, in the form of --start (default the same)"
            )
            parser.add_argument("feed", choices=OBSERVATION_FEEDS)
    add(_answers).add_argument("--folder", required=True)


def _add_table_commands(add: Callable[[Command], ArgumentParser]) -> None:
    merge = add(_merge)
    merge.add_argument("feed", help="surface (or SFC) or marine, in any case")
    merge.add_argument(
        "folders", nargs="+", help="folders of snapshots, or quoted glob patterns"
    )
    merge.add_argument("--export", required=True)

    copy = add(_publish)
    copy.add_argument("source")
    copy.add_argument("target")

    rebuild = add(_refresh)
    rebuild.add_argument("tables", nargs="*", help="table names (default all six)")
    rebuild.add_argument("--stage", required=True)
    rebuild.add_argument("--warehouse", required=True)

    sql = add(_sql)
    text = sql.add_mutually_exclusive_group(required=True)
    text.add_argument("statement", nargs="?")
    text.add_argument(
        "--file",
        type=Path,
        help="read it from a UTF-8 file; spark-submit may garble Korean arguments",
    )
    sql.add_argument("--warehouse", required=True)
    sql.add_argument(
        "--into",
        metavar="DATABASE.TABLE",
        help="create or replace this table with the result",
    )

    query = add(_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of %(choices)s"
    )
    query.add_argument("--data", required=True)


def _add_streaming_commands(add: Callable[[Command], ArgumentParser]) -> None:
    ingest = add(_ingest)
    ingest.add_argument("feed", choices=OBSERVATION_FEEDS)
    ingest.add_argument("collectors")

    stream = add(_stream)
    stream.add_argument("job", choices=["land-mart", "annual-means", *_SEA_STREAMS])
    stream.add_argument("inbox")
    stream.add_argument(
        "--catalogue", help="the Parquet table of land stations, for land-mart"
    )

    for parser in (ingest, stream):
        parser.add_argument(
            "--folder",
            required=True,
            help="where the job keeps its tables and its progress",
        )
        parser.add_argument(
            "--interval",
            help="such as '5 minutes'; without it the job ends once it has caught up",
        )
