"""Cluster land stations into climate zones by their seasonal high and low temperatures.

Implements deterministic k-means. MLlib's KMeans samples its initial centroids per partition, so its results
would depend on the file layout. Here the initial clusters are equal-sized groups of stations ordered by
temperature, and all sums use exact integer arithmetic, so the same data always produces the same zones.

Cluster assignments are represented as a column expression that evaluates to each station's label, so each
iteration is a single aggregation that returns one row per zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    col,
    desc,
    lit,
    map_from_arrays,
    map_values,
    percentile_approx,
    size,
    sqrt,
    struct,
    transform_values,
    when,
    zip_with,
)

from obsflow.functions.evaluation import typed_literal
from obsflow.functions.validity import null_if_implausible
from obsflow.operators.versions import station_days
from obsflow.sources.scratch import truncate_lineage
from obsflow.sources.tables import read_table

Profile = list[float]
Centroids = dict[int, Profile]

_MEASURES = ("ta_max", "ta_min")
_QUARTER_MEASURES = [
    (quarter, measure) for quarter in (1, 2, 3, 4) for measure in _MEASURES
]
_PROFILE_VALUES = [f"profile[{i}]" for i in range(len(_QUARTER_MEASURES))]

# Stop iterating once at most this fraction of stations would be reassigned to another zone.
CONVERGENCE_TOLERANCE = 0.002


def build_seasonal_profiles(surface_obs: DataFrame) -> DataFrame:
    """Build each station's ``profile`` of quarterly mean highs and lows, dropping stations missing any of the eight values."""
    return (
        station_days(surface_obs, *_MEASURES)
        .withColumns({measure: null_if_implausible(measure) for measure in _MEASURES})
        .groupBy("stn")
        .agg(
            _deterministic_means(
                [
                    f"if(quarter(tm) = {quarter}, {measure}, NULL)"
                    for quarter, measure in _QUARTER_MEASURES
                ]
            )
        )
        .withColumn(
            "profile_mean",
            F.expr(f"({' + '.join(_PROFILE_VALUES)}) / {len(_QUARTER_MEASURES)}"),
        )
        .filter("profile_mean IS NOT NULL")
    )


def assign_zones(profiles: DataFrame, num_zones: int = 4) -> DataFrame:
    """Assign each station a ``zone``, numbered from the coldest, and compute its ``distance`` to the zone's centroid.

    Returns fewer than ``num_zones`` zones only if there are fewer distinct profiles than that.
    """
    profiles = truncate_lineage(profiles)
    label = _initial_labels_by_temperature(profiles, num_zones)
    centroids, _ = _compute_centroids(profiles, label, label)
    while centroids:
        if len(centroids) < num_zones and (
            outlier := _find_farthest_profile(profiles, label, centroids)
        ):
            label = when(
                col("profile") == typed_literal(outlier, "array<double>"),
                max(centroids) + 1,
            ).otherwise(label)
            centroids, _ = _compute_centroids(profiles, label, label)
            continue
        new_label = _nearest(centroids)
        new_centroids, reassigned_fraction = _compute_centroids(
            profiles, new_label, label
        )
        if reassigned_fraction <= CONVERGENCE_TOLERANCE:
            break
        label, centroids = new_label, new_centroids

    labels_coldest_first = typed_literal(
        sorted(
            centroids,
            key=lambda cluster_id: (sum(centroids[cluster_id]), centroids[cluster_id]),
        ),
        "array<int>",
    )
    zone = array_position(labels_coldest_first, col("label")).cast("int")
    return _with_distance(profiles, label, centroids).select(
        "stn", "profile_mean", zone.alias("zone"), "distance"
    )


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the land stations into four climate zones."""
    return assign_zones(
        build_seasonal_profiles(read_table(spark, data_dir, "surface_obs"))
    )


def _initial_labels_by_temperature(profiles: DataFrame, num_zones: int) -> Column:
    """Return a label expression that splits stations, coldest first, into near-equal buckets, larger buckets first."""
    num_stations = profiles.count()
    bucket_size, remainder = divmod(num_stations, num_zones)
    quantiles = (
        [
            (bucket_size * i + min(i, remainder) - 0.5) / num_stations
            for i in range(1, num_zones)
        ]
        if num_stations
        else []
    )
    boundaries = (
        profiles.agg(percentile_approx("profile_mean", quantiles)).first()[0]
        if quantiles
        else []
    )
    return size(
        F.filter(
            typed_literal(boundaries, "array<double>"),
            lambda boundary: boundary < col("profile_mean"),
        )
    )


def _nearest(centroids: Centroids) -> Column:
    """Return a label expression that assigns each station to its nearest centroid."""
    distances = transform_values(
        _centroid_map(centroids),
        lambda label, centroid: struct(
            _euclidean_distance(centroid), label.alias("name")
        ),
    )
    return array_min(map_values(distances))["name"]


def _compute_centroids(
    profiles: DataFrame, label: Column, previous_label: Column
) -> tuple[Centroids, float]:
    """Return the centroid for each label, and the fraction of stations whose label differs from ``previous_label``."""
    clusters = (
        profiles.withColumns({"label": label, "before": previous_label})
        .groupBy("label")
        .agg(
            _deterministic_means(_PROFILE_VALUES),
            F.expr("count(*) AS size"),
            F.expr("count_if(label <> before) AS moved"),
        )
        .collect()
    )
    num_reassigned = sum(cluster.moved for cluster in clusters)
    num_stations = sum(cluster.size for cluster in clusters)
    return {
        cluster.label: cluster.profile for cluster in clusters
    }, num_reassigned / max(num_stations, 1)


def _find_farthest_profile(
    profiles: DataFrame, label: Column, centroids: Centroids
) -> Profile | None:
    """Return the profile farthest from its centroid, to seed an empty cluster, or None if all distances are zero."""
    candidates = _with_distance(profiles, label, centroids).filter("distance > 0")
    farthest = candidates.orderBy(desc("distance"), "profile").first()
    return farthest.profile if farthest else None


def _with_distance(
    profiles: DataFrame, label: Column, centroids: Centroids
) -> DataFrame:
    """Add ``label`` and ``distance`` columns. Centroids are rounded, so distances below 1e-9 are treated as zero."""
    return (
        profiles.withColumn("label", label)
        .withColumn(
            "distance", _euclidean_distance(_centroid_map(centroids)[col("label")])
        )
        .withColumn("distance", F.expr("if(distance < 1e-9, 0D, distance)"))
    )


def _euclidean_distance(centroid: Column) -> Column:
    squared_diffs = zip_with("profile", centroid, lambda x, y: F.pow(x - y, 2))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _centroid_map(centroids: Centroids) -> Column:
    labels = typed_literal(list(centroids), "array<int>")
    profiles = typed_literal(list(centroids.values()), "array<array<double>>")
    return map_from_arrays(labels, profiles)


def _deterministic_means(exprs: list[str]) -> Column:
    """Average each expression into a ``profile`` array, using fixed-point sums (1e-12 degrees) to be independent of row order."""
    sums = {
        expr: f"sum(cast(bigint(rint({expr} * 1e12)) AS decimal(20, 0)))"
        for expr in exprs
    }
    means = (
        f"double(try_divide({total}, count({expr}))) / 1e12"
        for expr, total in sums.items()
    )
    return F.expr(f"array({', '.join(means)}) AS profile")
