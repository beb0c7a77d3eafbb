"""Neighbour-based imputation, correlation and clustering of land stations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    datediff,
    dayofmonth,
    expr,
    greatest,
    lag,
    lit,
    map_from_entries,
    rint,
    struct,
    try_element_at,
    when,
)

from obsflow.functions.clock import month_start
from obsflow.functions.geo import cartesian_km, chord_km
from obsflow.functions.salts import explode_salt_mask, compute_salt, collect_salt_mask
from obsflow.functions.validity import null_if_implausible
from obsflow.operators.components import find_component_roots
from obsflow.operators.nearest import grid_cell, nearest, join_within_radius
from obsflow.operators.versions import (
    STATION_DAY_KEY,
    get_mean_temperatures,
    station_days,
)
from obsflow.plans.spatial.positions import to_join_targets, get_land_positions
from obsflow.sources.scratch import materialize
from obsflow.sources.tables import read_table

# Donor distances are clamped to this minimum so that a co-located station has a finite weight.
MIN_DONOR_KM = 0.1


def impute_from_neighbours(
    surface_obs: DataFrame,
    stations: DataFrame,
    max_donors: int = 3,
    within_km: float = 50.0,
) -> DataFrame:
    """Impute missing daily means from the nearest reporting stations, weighted by inverse squared distance."""
    positions = get_land_positions(stations)
    daily_obs = station_days(surface_obs, "ta_avg").withColumn(
        "ta_avg", null_if_implausible("ta_avg")
    )
    missing = daily_obs.filter("ta_avg IS NULL").drop("ta_avg")
    donors = nearest(
        missing.join(positions, "stn"),
        to_join_targets(daily_obs.filter("ta_avg IS NOT NULL").join(positions, "stn")),
        STATION_DAY_KEY,
        max_donors,
        within_km=within_km,
        by=["tm"],
        sites=to_join_targets(positions),
    )
    weight = 1 / greatest("distance_km", lit(MIN_DONOR_KM)) ** 2
    # The union preserves station-days that have no donor.
    return (
        donors.select(*STATION_DAY_KEY, "ta_avg", weight.alias("weight"))
        .unionByName(missing, allowMissingColumns=True)
        .groupBy(*STATION_DAY_KEY)
        .agg(
            expr("int(count(weight)) AS donors"),
            expr("sum(weight * ta_avg) / sum(weight) AS estimate"),
        )
    )


def compute_change_correlations(
    surface_obs: DataFrame,
    stations: DataFrame,
    within_km: float = 25.0,
    min_days: int = 30,
) -> DataFrame:
    """Correlate day-to-day temperature changes for each pair of stations at most ``within_km`` apart.

    Changes are collected into one map per station-month before the join. Each row is shuffled once per grid cell
    in range rather than once per neighbour and day, and the maps are exploded directly into the aggregation.
    Pairs in dense areas are generated in blocks, spread across many tasks.
    """
    station_window = Window.partitionBy("stn").orderBy("tm")
    # Round to whole billionths of a degree so that floating-point error does not make equal changes differ.
    change = rint((col("ta_avg") - lag("ta_avg").over(station_window)) * 1e9)
    monthly_changes = (
        get_mean_temperatures(surface_obs)
        .withColumn(
            "change", when(datediff("tm", lag("tm").over(station_window)) == 1, change)
        )
        .filter("change IS NOT NULL")
        .groupBy("stn", month_start("tm").alias("month"))
        .agg(
            map_from_entries(collect_list(struct(dayofmonth("tm"), "change"))).alias(
                "changes"
            )
        )
        .join(get_land_positions(stations), "stn")
    )
    targets = to_join_targets(monthly_changes).withColumnRenamed(
        "changes", "target_changes"
    )
    correlation_sql = "if(min(a) < max(a) AND min(b) < max(b), covar_pop(a, b) / sqrt(var_pop(a) * var_pop(b)), NULL)"
    return (
        join_within_radius(
            monthly_changes,
            targets,
            within_km,
            by=["month"],
            sites=to_join_targets(get_land_positions(stations)),
        )
        .filter("stn < target")
        .selectExpr(
            "stn AS stn_a",
            "target AS stn_b",
            "distance_km",
            "target_changes",
            "explode(changes) AS (day, a)",
        )
        .withColumn("b", try_element_at("target_changes", "day"))
        .filter("b IS NOT NULL")
        .groupBy("stn_a", "stn_b", "distance_km")
        .agg(count("*").alias("days"), expr(correlation_sql).alias("correlation"))
        .filter(col("days") >= min_days)
    )


def find_connected_components(
    stations: DataFrame, max_edge_km: float = 10.0
) -> DataFrame:
    """Group stations connected by edges of at most ``max_edge_km``, labelling each group with its minimum id.

    Each grid cell is a cube with a diagonal shorter than ``max_edge_km``, so its stations are all connected and
    collapse into one node. Two cells share an edge if some station's nearest neighbour in the other cell is in
    range. This avoids enumerating all station pairs in dense areas.
    """
    cell_size_km = 0.999 * chord_km(max_edge_km) / math.sqrt(3)
    positions = get_land_positions(stations).withColumn(
        "point", cartesian_km("lat", "lon")
    )
    positions = positions.withColumn("cube", grid_cell("point", cell_size_km)).drop(
        "point"
    )
    cell_nodes = positions.groupBy("cube").agg(F.min("stn").alias("node"))
    members = materialize(positions.join(cell_nodes, "cube").drop("cube"), "cubes")

    # A cell's stations are within max_edge_km of its representative, so their neighbours are within twice that.
    representatives = to_join_targets(members.filter("stn = node").drop("node"))
    candidates = (
        join_within_radius(
            members.withColumnRenamed("node", "home"), representatives, 2 * max_edge_km
        )
        .filter("home < target")
        .selectExpr("stn", "lat", "lon", "home", "target AS node")
    )
    edges = nearest(
        candidates,
        to_join_targets(members),
        ["stn", "node"],
        1,
        within_km=max_edge_km,
        by=["node"],
    )
    roots = find_component_roots(edges.selectExpr("home AS a", "node AS b"))

    components = members.join(roots, "node", "left").selectExpr(
        "stn AS stn_id", "coalesce(root, node) AS group_id"
    )
    salted = components.withColumn("salt", compute_salt("stn_id"))
    sizes = salted.groupBy("group_id").agg(
        count("*").alias("group_size"), collect_salt_mask(col("salt")).alias("salts")
    )
    with_sizes = salted.join(
        sizes.withColumn("salt", explode_salt_mask("salts")), ["group_id", "salt"]
    )
    return with_sizes.select("stn_id", "group_id", "group_size")


def neighbour_temperature_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing daily mean temperatures from up to three stations within 50 km."""
    stations = read_table(spark, data_dir, "surface_stations")
    return impute_from_neighbours(read_table(spark, data_dir, "surface_obs"), stations)


def station_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily temperature changes between land stations within 25 km of each other."""
    stations = read_table(spark, data_dir, "surface_stations")
    return compute_change_correlations(
        read_table(spark, data_dir, "surface_obs"), stations
    )


def station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group land stations into connected components, treating stations within 10 km as adjacent."""
    return find_connected_components(read_table(spark, data_dir, "surface_stations"))
