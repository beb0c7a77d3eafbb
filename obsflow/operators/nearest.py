"""Exact nearest-neighbour and radius joins on the sphere, partitioned by grid cell.

Points are assigned to a 3D grid of cubic cells. A nearest-neighbour search with a radius uses tiles, which are
cells many radii wide. Each origin is assigned to its own tile and each target is replicated to every tile within
the radius, so shuffle volume does not depend on point density. Each tile is then searched within a task.

Without a radius, or in a tile with more than ``TILE_CAPACITY`` target sites, a hierarchical search joins through
progressively finer grids, at each level pruning the cells that cannot contain one of an origin's nearest targets.
Neither strategy compares all pairs in a dense cluster, and pruning is always exact, never heuristic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, AtomicType, StructType

from obsflow.functions.evaluation import typed_literal
from obsflow.functions.geo import (
    EARTH_RADIUS_KM,
    cartesian_km,
    chord_km,
    great_circle_km,
    great_circle_sql,
)
from obsflow.operators.joins import with_join_hint
from obsflow.operators.tile_search import shortlists
from obsflow.operators.versions import has_complete_key
from obsflow.sources.scratch import materialize

CELL_CAPACITY = 128
TILE_CAPACITY = 250_000
_TILE_RADII = 16
_BUSY_ORIGINS = 50_000
_BROADCAST_ROWS = 200_000
_REFINEMENT_FACTOR = 4
_MIN_CELL_KM = 1e-6
_TOLERANCE_KM = (
    1e-7  # well above floating-point error, so pruning never drops a tied candidate
)
_AXES = "xyz"
_CELL_COLUMNS = [f"_{axis}" for axis in _AXES]


def nearest(
    origins: DataFrame,
    targets: DataFrame,
    origin_key: Sequence[str],
    k: int,
    *,
    within_km: float | None = None,
    by: Sequence[str] = (),
    sites: DataFrame | None = None,
) -> DataFrame:
    """Join each origin to its ``k`` nearest targets, adding ``distance_km`` and the 1-based rank ``place``.

    ``origins`` must have ``lat`` and ``lon`` and be unique by ``origin_key``. ``targets`` must have ``target``
    (an ID used as the tiebreaker), ``target_lat`` and ``target_lon``. The ``by`` columns are additional
    equi-join keys, such as a date. If targets repeat across those groups, pass the distinct targets as
    ``sites``, which is then used to size the grid.
    """
    grid = _SearchGrid(within_km, tuple(by))
    sites = _assign_cells(targets if sites is None else sites, grid.side_km)

    def search_hierarchically(origin_subset: DataFrame) -> DataFrame:
        return _search_grid_levels(
            grid,
            _repartition_origins(origin_subset, origin_key),
            targets,
            sites,
            origin_key,
            k,
        ).drop("_spread")

    if within_km is None:
        return search_hierarchically(origins)

    origins = materialize(origins, "origins").withColumn(
        "_point", cartesian_km("lat", "lon")
    )
    tile = grid_cell("_point", grid.tile_km)
    origins = origins.withColumns({f"_{axis}": tile[axis] for axis in _AXES}).drop(
        "_point"
    )
    tile_counts = grid.in_tiles(sites).groupBy(_CELL_COLUMNS).count()
    dense_tiles = tile_counts.filter(col("count") > TILE_CAPACITY).select(_CELL_COLUMNS)
    if dense_tiles.isEmpty():
        return _search_tiles(grid, origins, grid.in_tiles(targets), k)

    dense_tiles, targets = materialize(dense_tiles, "crowded-tiles"), materialize(
        targets, "targets"
    )
    sparse_inputs = (
        df.join(dense_tiles, _CELL_COLUMNS, "left_anti")
        for df in (origins, grid.in_tiles(targets))
    )
    dense_origins = origins.join(dense_tiles, _CELL_COLUMNS, "left_semi").drop(
        *_CELL_COLUMNS
    )
    return _search_tiles(grid, *sparse_inputs, k).unionByName(
        search_hierarchically(dense_origins)
    )


def join_within_radius(
    origins: DataFrame,
    targets: DataFrame,
    radius_km: float,
    *,
    by: Sequence[str] = (),
    sites: DataFrame | None = None,
) -> DataFrame:
    """Join each origin to every target within ``radius_km``. See ``nearest`` for the columns and ``sites``.

    In a dense cell, both sides are salted into one block per ``CELL_CAPACITY`` sites and joined per pair of blocks.
    """
    grid = _SearchGrid(radius_km, tuple(by))
    cell_counts = (
        _assign_cells(targets if sites is None else sites, grid.side_km)
        .groupBy("_cell")
        .count()
    )
    dense_cells = cell_counts.selectExpr(
        "_cell.*", f"ceil(count / {CELL_CAPACITY}) AS _blocks"
    ).filter("_blocks > 1")
    dense_cells = with_join_hint(dense_cells, "crowded-cells").select(
        struct(*_AXES).alias("_cell"), "_blocks"
    )
    spark = origins.sparkSession
    salt_cols = ("_origin_block", "_target_block")
    cell_cols = {f"_{axis}": col(f"_cell.{axis}") for axis in _AXES}
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )

    def salt_and_repartition(
        df: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        atomic_cols = [
            field.name for field in df.schema if isinstance(field.dataType, AtomicType)
        ]
        num_blocks = coalesce("_blocks", lit(1))
        df = df.join(dense_cells, "_cell", "left").withColumn(
            salt_col, pmod(xxhash64(*atomic_cols), num_blocks)
        )
        df = df.withColumn(replica_col, explode(sequence(lit(0), num_blocks - 1))).drop(
            "_blocks"
        )
        # Few input rows produce many pairs, so Spark's size-based partitioning would run the whole join in one task.
        return (
            df.withColumns(cell_cols)
            .drop("_cell")
            .repartition(num_partitions, *by, *salt_cols, *cell_cols)
        )

    salted_origins = salt_and_repartition(grid.in_reach(origins), *salt_cols)
    salted_targets = salt_and_repartition(
        _assign_cells(targets, grid.side_km), *reversed(salt_cols)
    )
    return grid.measured(
        salted_origins.join(salted_targets.hint("merge"), [*by, *salt_cols, *cell_cols])
    ).drop(*salt_cols, *cell_cols)


def grid_cell(point_col: str, side_km: float) -> Column:
    """Return the grid cell of the given size that contains a point from ``cartesian_km``."""
    return expr(f"struct({_per_axis_sql(f'floor({point_col}.@ / {side_km!r}D) AS @')})")


class _GridLevel(NamedTuple):
    """Statistics for one grid level: site and occupied-cell counts, max positions per cell, max sites per position."""

    side_km: float
    sites: int
    cells: int
    fullest: int
    most_in_one_place: int


@dataclass(frozen=True)
class _SearchGrid:
    """The coarsest search grid, with cells as wide as the search diameter, or as the Earth if there is no radius."""

    within_km: float | None
    by: tuple[str, ...]

    @property
    def reach_km(self) -> float:
        """The maximum chord distance between an origin and a matching target."""
        return (
            chord_km(math.inf if self.within_km is None else self.within_km)
            + _TOLERANCE_KM
        )

    @property
    def side_km(self) -> float:
        return 2 * (min(self.reach_km, EARTH_RADIUS_KM) + _TOLERANCE_KM)

    @property
    def tile_km(self) -> float:
        return _TILE_RADII * self.reach_km

    def in_reach(self, origins: DataFrame) -> DataFrame:
        """Replicate each origin to every ``_cell`` that its search radius overlaps (at most eight)."""
        points_df = origins.withColumn("_point", cartesian_km("lat", "lon"))
        if self.within_km is None:
            return points_df.withColumn("_cell", grid_cell("_point", self.side_km))
        points_df = self.touching(points_df, "_point", self.side_km)
        return points_df.withColumn(
            "_cell", expr(f"struct({_per_axis_sql('_@ AS @')})")
        ).drop(*_CELL_COLUMNS)

    def in_tiles(self, targets: DataFrame) -> DataFrame:
        """Replicate each target to every tile within the search radius, which is usually just its own."""
        points_df = targets.withColumn(
            "_target_point", cartesian_km("target_lat", "target_lon")
        )
        return self.touching(points_df, "_target_point", self.tile_km).drop(
            "_target_point"
        )

    def touching(self, df: DataFrame, point_col: str, side_km: float) -> DataFrame:
        """Replicate each row to every cell (``_x``, ``_y``, ``_z``) of the given size that its radius overlaps."""
        for axis in _AXES:
            first, last = (
                f"floor(({point_col}.{axis} {sign} {self.reach_km!r}D) / {side_km!r}D)"
                for sign in "-+"
            )
            df = df.selectExpr("*", f"explode(sequence({first}, {last})) AS _{axis}")
        return df

    def pairs(
        self, frontier: DataFrame, targets: DataFrame, side_km: float
    ) -> DataFrame:
        """Join each origin to the targets in its cells that are within the radius, adding ``distance_km``."""
        return self.measured(
            frontier.join(_assign_cells(targets, side_km), [*self.by, "_cell"])
        )

    def measured(self, pairs: DataFrame) -> DataFrame:
        """Add ``distance_km`` to the candidate pairs and keep those within the radius."""
        pairs = pairs.withColumn(
            "distance_km", great_circle_km("lat", "lon", "target_lat", "target_lon")
        )
        if self.within_km is not None:
            # The cheap chord distance check filters out most candidates before any trigonometry runs.
            chord_squared = expr(
                _per_axis_sql(
                    "(_point.@ - _target_point.@) * (_point.@ - _target_point.@)", " + "
                )
            )
            pairs = pairs.filter(
                (chord_squared <= self.reach_km**2)
                & (col("distance_km") <= self.within_km)
            )
        return pairs.drop("_cell", "_point", "_target_point")


def _search_tiles(
    grid: _SearchGrid, origins: DataFrame, targets: DataFrame, k: int
) -> DataFrame:
    """Find the ``k`` nearest targets in each origin's tile, shuffling both inputs once and never their pairs."""
    group_cols = [*grid.by, *_CELL_COLUMNS]
    origin_cols, target_cols = (
        [name for name in df.columns if name not in group_cols]
        for df in (origins, targets)
    )
    origins, targets = (
        df.filter(has_complete_key(group_cols)) for df in (origins, targets)
    )
    skewed_groups = broadcast(_find_skewed_groups(origins, group_cols))
    num_blocks = coalesce("_blocks", lit(1))
    atomic_cols = [
        field.name for field in origins.schema if isinstance(field.dataType, AtomicType)
    ]
    salted_origins = origins.join(skewed_groups, group_cols, "left").select(
        *group_cols,
        pmod(xxhash64(*atomic_cols), num_blocks).alias("_block"),
        struct(*origin_cols).alias("_origin"),
    )
    replicated_targets = targets.join(skewed_groups, group_cols, "left").select(
        *group_cols,
        explode(sequence(lit(0), num_blocks - 1)).alias("_block"),
        struct(*target_cols).alias("_target"),
    )

    sort_cols = [
        asc_nulls_last("_target.target_lat"),
        "_target.target_lon",
        "_target.target",
    ]
    coord_exprs = (
        f"coalesce(_origin.{name}, _target.target_{name})" for name in ("lat", "lon")
    )
    sorted_df = (
        salted_origins.unionByName(replicated_targets, allowMissingColumns=True)
        .withColumn(
            "_first",
            row_number().over(
                Window.partitionBy(*group_cols, "_block").orderBy(*sort_cols)
            )
            == 1,
        )
        .sortWithinPartitions(*group_cols, "_block", *sort_cols)
        .withColumn("_point", cartesian_km(*coord_exprs))
        .select(
            "_first",
            "_point",
            struct(*grid.by, "_origin.*").alias("_origin"),
            "_target",
        )
    )
    input_schema = sorted_df.schema.toNullable()
    output_schema = StructType([input_schema["_origin"]]).add(
        "_found", ArrayType(input_schema["_target"].dataType)
    )
    candidates = sorted_df.mapInArrow(
        partial(shortlists, k=k, reach_km=grid.reach_km, slack_km=_TOLERANCE_KM),
        output_schema,
    )

    distance_sql = great_circle_sql(
        "_origin.lat", "_origin.lon", "one.target_lat", "one.target_lon"
    )
    ranked_sql = f"sort_array(transform(_found, (one, number) -> struct({distance_sql} AS distance_km, one.target, number AS at)))"
    return (
        candidates.selectExpr("*", f"posexplode({ranked_sql}) AS (_ahead, _hit)")
        .filter((col("_ahead") < k) & (col("_hit.distance_km") <= grid.within_km))
        .withColumn("_target", expr("_found[_hit.at]"))
        .selectExpr("_origin.*", "_target.*", "_hit.distance_km", "_ahead + 1 AS place")
    )


def _find_skewed_groups(origins: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the groups with more than one core's share of the origins, and their salt bucket count ``_blocks``.

    There are fewer such groups than cores, so the result is always safe to broadcast.
    """
    rows_per_block = max(
        _BUSY_ORIGINS,
        math.ceil(
            origins.count() / origins.sparkSession.sparkContext.defaultParallelism
        ),
    )
    block_counts = origins.groupBy(*group_cols).agg(
        ceil(count("*") / rows_per_block).alias("_blocks")
    )
    return materialize(block_counts.filter("_blocks > 1"), "busy-tiles")


def _select_k_nearest(pairs: DataFrame, origin_key: Sequence[str], k: int) -> DataFrame:
    rank_window = Window.partitionBy(*origin_key).orderBy("distance_km", "target")
    return pairs.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= k
    )


def _repartition_origins(origins: DataFrame, origin_key: Sequence[str]) -> DataFrame:
    """Repartition the origins across all cores.

    Each row is only a few bytes but joins to hundreds of bounding boxes, a fan-out that Spark cannot estimate.
    A plain repartition by key would be optimized away after an aggregate, hence the hash column ``_spread``.
    """
    num_partitions = origins.sparkSession.sparkContext.defaultParallelism
    return origins.withColumn("_spread", xxhash64(*origin_key)).repartition(
        num_partitions, "_spread"
    )


def _search_grid_levels(
    grid: _SearchGrid,
    origins: DataFrame,
    targets: DataFrame,
    sites: DataFrame,
    origin_key: Sequence[str],
    k: int,
) -> DataFrame:
    """Refine each origin's candidate cells until none is over capacity, then select the ``k`` nearest targets."""
    levels = _build_grid_levels(sites, grid.side_km)
    if levels[0].most_in_one_place > max(k, _REFINEMENT_FACTOR):
        # Among targets with identical coordinates, only the k lowest IDs can appear in the result.
        position_window = Window.partitionBy(
            *grid.by, "target_lat", "target_lon"
        ).orderBy("target")
        targets = (
            targets.withColumn("_rank", row_number().over(position_window))
            .filter(f"_rank <= {k}")
            .drop("_rank")
        )
    num_groups = targets.select(*grid.by).distinct().count() if grid.by else 1

    def hint_by_row_count(max_rows_per_group: int, df: DataFrame) -> DataFrame:
        """Add a join hint based on row count, so origins are shuffled by cell only if ``df`` is large."""
        return df.hint(
            "broadcast"
            if max_rows_per_group * num_groups <= _BROADCAST_ROWS
            else "merge"
        )

    frontier = grid.in_reach(origins)
    partition_cols = ["_spread", *origin_key]
    for level, next_level in zip(levels, levels[1:]):
        boxes = hint_by_row_count(
            next_level.cells,
            _compute_bounding_boxes(
                targets, grid.by, level.side_km, next_level.side_km
            ),
        )
        frontier = _prune_boxes(
            frontier.join(boxes, [*grid.by, "_cell"]), partition_cols, k, grid.reach_km
        )
    return _select_k_nearest(
        grid.pairs(
            frontier, hint_by_row_count(levels[0].sites, targets), levels[-1].side_km
        ),
        partition_cols,
        k,
    )


def _build_grid_levels(sites: DataFrame, root_side_km: float) -> list[_GridLevel]:
    """Return the grid levels to search, from ``root_side_km`` down to the first with no cell over capacity."""
    depth = max(1, math.ceil(math.log(root_side_km / _MIN_CELL_KM, _REFINEMENT_FACTOR)))
    cell_sizes = typed_literal(
        [root_side_km / _REFINEMENT_FACTOR**level for level in range(depth + 1)],
        "array<double>",
    )
    level_stats = (
        sites.groupBy("_target_point")
        .agg(count("*").alias("sharing"))
        .withColumn("side", explode(cell_sizes))
        .groupBy(
            "side", expr(f"struct({_per_axis_sql('floor(_target_point.@ / side)')})")
        )
        .agg(
            F.sum("sharing").alias("sites"),
            count("*").alias("positions"),
            F.max("sharing").alias("sharing"),
        )
        .groupBy("side")
        .agg(F.sum("sites"), count("*"), F.max("positions"), F.max("sharing"))
    )
    root, *finer_levels = sorted(
        (_GridLevel(*row) for row in level_stats.collect()), reverse=True
    ) or [_GridLevel(root_side_km, 0, 0, 0, 0)]
    finer_levels = finer_levels[
        : sum(level.fullest > CELL_CAPACITY for level in (root, *finer_levels))
    ]
    # A level can be skipped when the next one has only a few occupied cells in total.
    intermediate_levels = [
        level
        for level, next_level in zip(finer_levels, finer_levels[1:])
        if next_level.cells > CELL_CAPACITY
    ]
    return [root, *intermediate_levels, *finer_levels[-1:]]


def _compute_bounding_boxes(
    targets: DataFrame, by: Sequence[str], side_km: float, child_side_km: float
) -> DataFrame:
    """Return the target count and bounding box for each occupied child cell of each cell."""
    bounds = _per_axis_sql(
        "min(_target_point.@) AS low_@, max(_target_point.@) AS high_@"
    )
    return (
        _assign_cells(targets, side_km)
        .groupBy(
            *by, "_cell", grid_cell("_target_point", child_side_km).alias("_finer")
        )
        .agg(expr(f"struct(count(*) AS targets, {bounds}) AS _box"))
    )


def _prune_boxes(
    candidates: DataFrame, origin_key: Sequence[str], k: int, reach_km: float
) -> DataFrame:
    """Keep the boxes whose minimum distance is within the radius and the upper bound for the k-th nearest target."""
    min_dist_squared = _per_axis_sql(
        "pow(greatest(_box.low_@ - _point.@, _point.@ - _box.high_@, 0), 2)", " + "
    )
    max_dist_squared = _per_axis_sql(
        "pow(greatest(_point.@ - _box.low_@, _box.high_@ - _point.@), 2)", " + "
    )
    origin_window = Window.partitionBy(*origin_key)
    covers_k_targets = F.sum("_box.targets").over(origin_window.orderBy("_far")) >= k
    return (
        candidates.selectExpr(
            "*",
            f"sqrt({min_dist_squared}) AS _near",
            f"sqrt({max_dist_squared}) AS _far",
        )
        .filter(col("_near") <= reach_km)
        .withColumn("_certain", when(covers_k_targets, col("_far")))
        .withColumn("_certain", F.min("_certain").over(origin_window))
        .filter(
            col("_certain").isNull() | (col("_near") <= col("_certain") + _TOLERANCE_KM)
        )
        .withColumn("_cell", col("_finer"))
        .drop("_finer", "_box", "_near", "_far", "_certain")
    )


def _assign_cells(targets: DataFrame, side_km: float) -> DataFrame:
    points_df = targets.withColumn(
        "_target_point", cartesian_km("target_lat", "target_lon")
    )
    return points_df.withColumn("_cell", grid_cell("_target_point", side_km))


def _per_axis_sql(template: str, separator: str = ", ") -> str:
    """Return SQL that repeats ``template`` for each axis, substituting the axis name for ``@``."""
    return separator.join(template.replace("@", axis) for axis in _AXES)
