"""Tests comparing the block-wise sequence operators with plain Python loops over each key's rows."""

from __future__ import annotations

import itertools
import random
from collections import namedtuple
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from obsflow.operators.sequences import (
    aggregate_block_spans,
    find_constant_runs,
    merge_spans,
    add_time_position,
    with_previous,
    with_recent_previous,
)

Reading = namedtuple("Reading", "key at restless steady")
GAP = timedelta(hours=30)


@pytest.fixture(scope="module")
def histories() -> list[list[Reading]]:
    """Return each key's readings in time order, with nulls and with gaps ranging from one second to several weeks."""
    rng = random.Random(3)
    gaps = [
        timedelta(seconds=1),
        timedelta(hours=5),
        GAP,
        GAP + timedelta(seconds=1),
        timedelta(days=20),
    ]

    def generate_history(key: int, num_readings: int):
        timestamp, steady_value = datetime(1969, 10, 6), 0
        for _ in range(num_readings):
            steady_value += rng.random() < 0.03
            yield Reading(
                key,
                timestamp,
                rng.choice([None, 1, 1, 2, 3]),
                rng.choice([None, steady_value, steady_value]),
            )
            timestamp += rng.choices(gaps, [8, 8, 2, 2, 1])[0]

    return [
        list(generate_history(key, num_readings))
        for key, num_readings in enumerate([1, 2, 60, 1500])
    ]


@pytest.fixture(scope="module")
def rows(spark, histories):
    readings = [reading._asdict() for history in histories for reading in history]
    random.Random(4).shuffle(readings)
    schema = "key long, at timestamp_ntz, restless long, steady long"
    return spark.createDataFrame(pa.Table.from_pylist(readings), schema)


def collect_sorted(df, *columns: str) -> list[tuple]:
    return sorted(tuple(row) for row in df.select(*columns).collect())


def pair_with_previous(histories):
    return [pair for history in histories for pair in zip(history, [None, *history])]


def test_adds_previous_row_values(rows, histories):
    result = with_previous(rows, ["key"], "at", ["at", "restless"])
    assert collect_sorted(result, "key", "at", "previous_at", "previous_restless") == [
        (row.key, row.at, prev_row and prev_row.at, prev_row and prev_row.restless)
        for row, prev_row in pair_with_previous(histories)
    ]


@pytest.mark.parametrize("max_gap", [GAP, timedelta(days=20)])
def test_adds_previous_row_values_only_within_max_gap(rows, histories, max_gap):
    assert collect_sorted(
        with_recent_previous(rows, ["key"], "at", ["at"], max_gap),
        "key",
        "at",
        "previous_at",
    ) == [
        (
            row.key,
            row.at,
            prev_row.at if prev_row and row.at - prev_row.at <= max_gap else None,
        )
        for row, prev_row in pair_with_previous(histories)
    ]


def test_adds_row_number_and_next_timestamp(rows, histories):
    assert collect_sorted(
        add_time_position(rows, ["key"], "at"), "key", "at", "position", "next_time"
    ) == [
        (row.key, row.at, position, next_row and next_row.at)
        for history in histories
        for position, (row, next_row) in enumerate(
            zip(history, [*history[1:], None]), start=1
        )
    ]


@pytest.mark.parametrize("min_readings", [1, 2, 4])
def test_finds_runs_of_equal_values(rows, histories, min_readings):
    expected = []
    for history, series in itertools.product(histories, ["restless", "steady"]):
        non_null_entries = [
            (getattr(row, series), row.at)
            for row in history
            if getattr(row, series) is not None
        ]
        for value, group in itertools.groupby(non_null_entries, lambda entry: entry[0]):
            timestamps = [timestamp for _, timestamp in group]
            if len(timestamps) >= min_readings:
                expected.append(
                    (
                        history[0].key,
                        series,
                        timestamps[0],
                        timestamps[-1],
                        value,
                        len(timestamps),
                    )
                )
    runs = find_constant_runs(rows, ["key"], "at", ["restless", "steady"], min_readings)
    assert (
        collect_sorted(
            runs, "key", "series", "first_at", "last_at", "value", "readings"
        )
        == expected
    )


def test_spans_split_when_max_gap_is_exceeded(rows, histories):
    expected_spans: list[list[Reading]] = []
    for row, prev_row in pair_with_previous(histories):
        if prev_row is None or row.at - prev_row.at > GAP:
            expected_spans.append([])
        expected_spans[-1].append(row)
    block_spans = aggregate_block_spans(
        rows.withColumn("size", lit(1)), ["key"], "at", GAP, size=F.sum
    )
    assert collect_sorted(
        merge_spans(block_spans, ["key"], GAP, size=F.sum),
        "key",
        "first_at",
        "last_at",
        "size",
    ) == [(span[0].key, span[0].at, span[-1].at, len(span)) for span in expected_spans]
