"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, and in
practice a path of any length converges in a logarithmic number of iterations. Both steps use a salted join to
handle skew, because the root of a giant component is an endpoint of most edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from obsflow.functions.salts import explode_salt_mask, compute_salt, collect_salt_mask
from obsflow.sources.scratch import truncate_lineage


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component, given undirected edges (``a``, ``b``).

    Roots, including isolated nodes, have no row of their own in the output.
    """
    edges = input_edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = truncate_lineage(edges.distinct())
    while not _is_star_forest(edges):
        edges = truncate_lineage(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    salted_df = edges.withColumn("salt", compute_salt("high"))
    endpoints_df = salted_df.selectExpr(
        "stack(2, high, low, NULL, low, NULL, salt) AS (node, lesser, salt)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.min("lesser").alias("least"), collect_salt_mask(col("salt")).alias("salts")
    )
    min_neighbours_df = (
        nodes_df.filter("least IS NOT NULL")
        .withColumnRenamed("node", "low")
        .withColumn("salt", explode_salt_mask("salts"))
    )
    return salted_df.join(min_neighbours_df, ["low", "salt"], "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    salted_df = edges.withColumn("salt", compute_salt("low"))
    nodes_df = salted_df.groupBy("high").agg(
        F.min("low").alias("least"), collect_salt_mask(col("salt")).alias("salts")
    )
    joined_df = salted_df.join(
        nodes_df.select("high", "least", explode_salt_mask("salts").alias("salt")),
        ["high", "salt"],
    )
    return joined_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that has a smaller neighbour has degree 1."""
    endpoints_df = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        count("*").alias("edges"), F.max("points_down").alias("points_down")
    )
    return degrees_df.filter("points_down AND edges > 1").isEmpty()
