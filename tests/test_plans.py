"""Tests that physical plans avoid unnecessary reads and shuffles, and that results hold without broadcast joins."""

from __future__ import annotations

import re

import pytest

from obsflow.operators import joins
from obsflow.plain_sql import get_plain_sql
from obsflow.plans.warehouse.marts import transform_surface_daily
from obsflow.queries import QUERIES
from obsflow.session import session_settings
from obsflow.sources.tables import read_table
from tests.compare import assert_same_rows, query_duckdb, get_physical_plan


def test_surface_mart_prunes_columns_and_avoids_shuffle(spark, sample_dir):
    tables = (
        read_table(spark, sample_dir, name)
        for name in ("surface_obs", "surface_stations")
    )
    plan = get_physical_plan(transform_surface_daily(*tables))
    assert [
        len(schema.split(",")) for schema in re.findall(r"ReadSchema: (.*)", plan)
    ] == [7, 4]
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "name", ["wind_rose", "marine_daily_slot_pick", "monthly_station_climate"]
)
def test_rows_are_deduplicated_map_side_before_first_shuffle(spark, sample_dir, name):
    operator_details = get_physical_plan(QUERIES[name](spark, sample_dir)).split(
        "\n\n(1) "
    )[1]
    assert re.search(
        "partial_max_by|Partial", operator_details.partition(") Exchange")[0]
    )


@pytest.mark.parametrize(
    "name", ["parse_surface_reports", "parse_marine_reports", "parse_station_reports"]
)
def test_reports_are_parsed_once_without_python_udfs(spark, sample_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert plan.count("[# ]*+(.*)") == 1
    assert "EqualTo(feed," in plan and not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    "name",
    ["backfill_resume", "surface_revisions", "drifter_tracks", "buoy_catalogue_match"],
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = QUERIES[name](spark, awkward_dir)
        assert_same_rows(result, query_duckdb(awkward_dir, get_plain_sql(name)))
        assert "Broadcast" not in get_physical_plan(result)
