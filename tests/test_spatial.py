"""Spatial joins and groups, against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, lit

from obsflow.functions.geo import EARTH_RADIUS_KM
from obsflow.operators.components import find_component_roots
from obsflow.operators.nearest import nearest, join_within_radius
from obsflow.plain_sql import get_plain_sql
from obsflow.plans.spatial.neighbours import station_groups
from obsflow.session import session_settings
from tests.builders import make_station, write_tables
from tests.compare import assert_same_rows, query_duckdb, to_sorted_rows
from tests.events import recording


def generate_positions(rng: random.Random, count: int) -> list[tuple[float, float]]:
    """Positions all over the globe, around a pole and the date line, in a tight cluster, and on one spot."""
    places = [
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
        lambda: (rng.uniform(89.5, 90), rng.uniform(-180, 180)),
        lambda: (rng.uniform(0, 1), rng.choice([-1, 1]) * rng.uniform(179.5, 180)),
        lambda: (rng.uniform(34, 36), rng.uniform(126, 128)),
        lambda: (35 + rng.random() / 1000, 127 + rng.random() / 1000),
        lambda: (35.2, 127.2),
    ]
    return [place() for place in rng.choices(places, [1, 1, 1, 1, 4, 1], k=count)]


def haversine_distances(origins, targets) -> np.ndarray:
    (lat_a, lon_a), (lat_b, lon_b) = (
        np.radians(origins).T[:, :, None],
        np.radians(targets).T[:, None, :],
    )
    haversine = (
        np.sin((lat_b - lat_a) / 2) ** 2
        + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(haversine))


def points(spark, positions, *names: str):
    return spark.createDataFrame(
        pa.table([range(len(positions)), *zip(*positions)], names)
    )


ORIGINS = generate_positions(random.Random(5), 150)
TARGETS = generate_positions(random.Random(6), 900)
DISTANCES_KM = haversine_distances(ORIGINS, TARGETS)


@pytest.fixture(scope="module")
def origins(spark):
    return points(spark, ORIGINS, "origin", "lat", "lon")


@pytest.fixture(scope="module")
def targets(spark):
    return points(spark, TARGETS, "target", "target_lat", "target_lon")


def rank_nearest_targets(
    origin: int, candidates, k: int, within_km: float | None
) -> list[tuple[int, int]]:
    reachable = [
        target
        for target in candidates
        if within_km is None or DISTANCES_KM[origin, target] <= within_km
    ]
    return list(
        enumerate(
            sorted(
                reachable, key=lambda target: (DISTANCES_KM[origin, target], target)
            )[:k],
            start=1,
        )
    )


@pytest.mark.parametrize("within_km", [None, 40.0, 30_000.0])
def test_nearest_targets(origins, targets, within_km):
    found = nearest(origins, targets, ["origin"], 3, within_km=within_km)
    assert to_sorted_rows(found.select("origin", "place", "target")) == [
        (origin, *hit)
        for origin in range(len(ORIGINS))
        for hit in rank_nearest_targets(origin, range(len(TARGETS)), 3, within_km)
    ]


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_nearest_among_the_targets_of_the_same_day(
    origins, targets, monkeypatch, may_broadcast
):
    if not may_broadcast:
        monkeypatch.setattr("obsflow.operators.nearest._BROADCAST_ROWS", -1)
        monkeypatch.setattr("obsflow.operators.joins.BROADCAST_BYTES", -1)
    # On day n, every n-th target reports.
    days = (2, 7, 500)
    origin_days, target_days = (
        rows.withColumn("day", explode(lit(list(days)))) for rows in (origins, targets)
    )
    reporting = target_days.filter("target % day = 0")
    found = nearest(
        origin_days,
        reporting,
        ["origin", "day"],
        2,
        within_km=60.0,
        by=["day"],
        sites=targets,
    )
    assert to_sorted_rows(found.select("origin", "day", "place", "target")) == [
        (origin, day, *hit)
        for origin in range(len(ORIGINS))
        for day in days
        for hit in rank_nearest_targets(origin, range(0, len(TARGETS), day), 2, 60.0)
    ]


def test_a_dense_network_shuffles_each_row_about_once(spark, tmp_path):
    rng = random.Random(9)
    at_sea, on_land = (
        [(rng.uniform(35, 36), rng.uniform(127, 128)) for _ in range(2000)]
        for _ in range(2)
    )
    sites = points(spark, on_land, "target", "target_lat", "target_lon")
    sides = (points(spark, at_sea, "origin", "lat", "lon"), sites)
    days = (side.withColumn("day", explode(lit([1, 2, 3]))) for side in sides)
    with recording(spark, tmp_path / "events") as events:
        found = nearest(
            *days, ["origin", "day"], 1, within_km=30.0, by=["day"], sites=sites
        )
        partners = to_sorted_rows(found.select("origin", "day", "target"))
        exchanges = [
            node for node in events.nodes("Exchange") if node["nodeName"] == "Exchange"
        ]
        shuffled = sum(
            sum(events.per_task(node, "shuffle records written")) for node in exchanges
        )
    closest = haversine_distances(at_sea, on_land).argmin(axis=1)
    assert partners == [
        (origin, day, target)
        for origin, target in enumerate(closest)
        for day in (1, 2, 3)
    ]
    assert shuffled < 1.5 * 3 * (len(at_sea) + len(on_land))


@pytest.mark.parametrize("k", [1, 3, 20])
def test_a_tile_may_span_many_batches(spark, origins, targets, k):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        found = to_sorted_rows(
            nearest(origins, targets, ["origin"], k, within_km=40.0).select(
                "origin", "place", "target"
            )
        )
    assert found == [
        (n, *hit)
        for n in range(len(ORIGINS))
        for hit in rank_nearest_targets(n, range(len(TARGETS)), k, 40.0)
    ]


@pytest.mark.parametrize(
    ("limit", "rows"), [("TILE_CAPACITY", 200), ("_BUSY_ORIGINS", 1)]
)
def test_a_tile_too_full_for_one_task_loses_no_neighbour(
    origins, targets, monkeypatch, limit, rows
):
    monkeypatch.setattr(f"obsflow.operators.nearest.{limit}", rows)
    found = to_sorted_rows(
        nearest(origins, targets, ["origin"], 3, within_km=40.0).select(
            "origin", "place", "target"
        )
    )
    assert found == [
        (n, *hit)
        for n in range(len(ORIGINS))
        for hit in rank_nearest_targets(n, range(len(TARGETS)), 3, 40.0)
    ]


def test_rows_without_a_day_or_a_position_meet_nothing(spark):
    rows = [
        (1, None, 0.0, 0.0),
        (2, 1, None, 0.0),
        (3, 1, 0.0, None),
        (4, 1, 0.0, 0.0),
        (5, 1, 0.0, 0.0),
    ]
    asking = spark.createDataFrame(rows, "origin int, day int, lat double, lon double")
    offered = asking.toDF("target", "day", "target_lat", "target_lon")
    found = nearest(asking, offered, ["origin"], 1, within_km=30.0, by=["day"])
    assert to_sorted_rows(found.select("origin", "target", "distance_km")) == [
        (4, 4, 0.0),
        (5, 4, 0.0),
    ]


def test_all_targets_within_a_radius(origins, targets):
    found = to_sorted_rows(
        join_within_radius(origins, targets, 25.0).select(
            "origin", "target", "distance_km"
        )
    )
    assert [[origin, target] for origin, target, _ in found] == np.argwhere(
        DISTANCES_KM <= 25
    ).tolist()
    assert np.allclose(
        [km for _, _, km in found], DISTANCES_KM[DISTANCES_KM <= 25], rtol=0, atol=1e-9
    )


def test_components_of_a_long_chain_a_star_and_a_loop(spark):
    chain = random.Random(7).sample(range(200), 200)
    links = [
        *zip(chain, chain[1:]),
        *((1050, leaf) for leaf in range(1000, 1100)),
        (-1, -2),
        (-2, -1),
        (7000, 7000),
    ]
    roots = find_component_roots(
        spark.createDataFrame(pa.table(list(zip(*links)), ["a", "b"]))
    )
    assert to_sorted_rows(roots) == [
        (-1, -2),
        *((node, 0) for node in range(1, 200)),
        *((n, 1000) for n in range(1001, 1100)),
    ]


def test_station_groups_in_a_dense_network(spark, tmp_path):
    rng = random.Random(8)
    positions = generate_positions(rng, 320) + [
        (rng.uniform(34.5, 35.7), rng.uniform(126.5, 127.9)) for _ in range(180)
    ]
    data_dir = write_tables(
        tmp_path,
        surface_stations=[make_station(n, *place) for n, place in enumerate(positions)],
    )
    assert_same_rows(
        station_groups(spark, data_dir),
        query_duckdb(data_dir, get_plain_sql("station_groups")),
    )
