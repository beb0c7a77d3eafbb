"""Approximate nearest neighbour search by cosine similarity, using a kd-tree over a few Gaussian projections.

Based on Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional Euclidean Space with
a Tiny Index" (2014). Under m Gaussian (2-stable) projections, the squared projected distance of two unit vectors
is their true squared distance times a chi-square variable with m degrees of freedom. A query visits candidates in
order of projected distance and scores them on the original vectors. It terminates early once any vector better
than its current k-th result would already have been visited with probability ``confidence``.

The tree is distributed. Its top levels are fitted on a bounded sample and partition the vectors into cells. Large
cells are split into shards (the ``piece`` column), and each task searches one shard's subtree for one query block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from obsflow.llm.kdtree import KDTreePartitioner, assign_leaves, iter_nearest_candidates
from obsflow.llm.tables import read_embeddings
from obsflow.sources.scratch import materialize

# Limits the partitioner to 2**12 cells, which bounds the size of every per-cell table.
MAX_DEPTH = 12
LEAF_SIZE = 64
_ROUNDING_TOLERANCE = 1e-12
_PAIR_BATCH_SIZE = 1024


@dataclass(frozen=True)
class GaussianProjection:
    """Seeded Gaussian random projection of L2-normalised vectors."""

    dimensions: int
    seed: int

    def of(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Normalise and project the vectors, returning one point per vector."""
        matrix = _to_scaled_matrix(vectors)
        directions = np.random.default_rng(self.seed).standard_normal(
            (matrix.shape[1], self.dimensions)
        )
        return np.einsum("vd,dp->vp", matrix / _row_norms(matrix)[:, None], directions)


@dataclass(frozen=True)
class ProjectionIndex:
    """Index of valid vectors by ``cell``, shard (``piece``) and ``leaf``, with each cell's shard count (``pieces``)."""

    projection: GaussianProjection
    top: KDTreePartitioner
    cells: DataFrame
    entries: DataFrame

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        *,
        confidence: float = 0.97,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        queries_per_task: int = 2048,
    ) -> DataFrame:
        """Return each query's top ``k`` neighbours as ``query_id``, ``rank``, ``vec_id`` and exact cosine ``score``.

        Each true neighbour is found with probability at least ``confidence``; 1 makes the search exact. Ties are
        broken by the smaller ID. Entries with the query's own ID are excluded. Invalid and duplicate queries are
        handled as in ``build_index``, and queries with no candidates produce no rows.
        """
        projection = self.projection
        partitioner = self.top
        radius_scale = chi_square_quantile(confidence, projection.dimensions)

        @arrow_udf("array<int>")
        def find_secondary_cells(vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
            points = projection.of(vectors)
            squared_radii = _squared_search_radius(min_scores.to_numpy(), radius_scale)
            nearby_cells = (
                partitioner.cells_within(point, squared_radius)
                for point, squared_radius in zip(points, squared_radii)
            )
            cells = [
                cell_ids[cell_ids != primary_cell]
                for cell_ids, primary_cell in zip(
                    nearby_cells, partitioner.cell_of(points)
                )
            ]
            return pa.array(cells, pa.list_(pa.int64())).cast(pa.list_(pa.int32()))

        # Search each query's own cell first: its k-th best score is a lower bound used to prune entire cells.
        valid_queries_df = _select_valid_vectors(queries, id_col, vector_col)
        no_min_score = lit(-math.inf)
        primary_df = valid_queries_df.select(
            "*",
            no_min_score.alias("floor"),
            array(_assign_cell(projection, partitioner)).alias("cells"),
        )
        primary_df = materialize(primary_df, "queries")
        primary_results_df = materialize(
            _select_top_k(
                self._visit(primary_df, k, radius_scale, queries_per_task), k
            ),
            "neighbours",
        )
        min_scores_df = primary_results_df.filter(col("rank") == k).selectExpr(
            "query_id AS id", "score"
        )
        secondary_df = primary_df.join(min_scores_df, "id", "left").select(
            "id", "vector", coalesce("score", no_min_score).alias("floor")
        )
        secondary_df = materialize(
            secondary_df.withColumn("cells", find_secondary_cells("vector", "floor")),
            "queries",
        )
        return _select_top_k(
            primary_results_df.drop("rank").unionByName(
                self._visit(secondary_df, k, radius_scale, queries_per_task)
            ),
            k,
        )

    def _visit(
        self, queries: DataFrame, k: int, radius_scale: float, queries_per_task: int
    ) -> DataFrame:
        """Search every shard of each query's ``cells``, returning up to ``k`` per shard that score at least ``floor``."""
        projection = self.projection
        query_cells_df = queries.select(
            "id", "vector", "floor", explode("cells").alias("cell")
        )
        block_counts_df = query_cells_df.groupBy("cell").agg(
            ceil(F.count("*") / queries_per_task).alias("blocks")
        )
        layout_df = broadcast(block_counts_df.join(broadcast(self.cells), "cell"))
        routed_queries_df = query_cells_df.join(layout_df, "cell").selectExpr(
            "cell AS asked_cell",
            "explode(sequence(0L, pieces - 1)) AS asked_piece",
            "pmod(xxhash64(id), blocks) AS asked_block",
            "id AS query_id",
            "vector AS query",
            "floor",
        )
        entries_df = self.entries.join(layout_df, "cell").selectExpr(
            "cell",
            "piece",
            "explode(sequence(0L, blocks - 1)) AS block",
            "leaf",
            "id",
            "vector",
        )

        def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
            # Duplicate vectors tie, so only the k smallest IDs can rank. Keep one extra in case the query is among them.
            return _search_subtree(
                query_block,
                limit_duplicate_vectors(shard, k + 1).sort_by("leaf"),
                projection,
                k,
                radius_scale,
            )

        grouped_queries = routed_queries_df.groupBy(
            "asked_cell", "asked_piece", "asked_block"
        )
        cogrouped = grouped_queries.cogroup(
            entries_df.groupBy("cell", "piece", "block")
        )
        return cogrouped.applyInArrow(
            search_shard, "query_id long, vec_id long, score double"
        )


def build_index(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    projections: int = 12,
    rows_per_cell: int = 2048,
    rows_per_piece: int = 16_384,
    sample_size: int = 8192,
    seed: int = 0,
) -> ProjectionIndex:
    """Index all valid vectors. Only the top-level splits are fitted on a sample, of at most ``sample_size`` rows.

    Rows are dropped if their integer ID is null, or their vector is null, empty, all zeros or contains a null or
    non-finite component. Rows are deduplicated by ID, keeping the smallest vector. Shorter vectors are treated as
    zero-padded. Other columns are ignored, and empty input produces an index that returns no results.
    """
    projection = GaussianProjection(projections, seed)
    valid_df = materialize(
        _select_valid_vectors(vectors, id_col, vector_col), "vectors"
    )
    count = valid_df.count()
    sampled_df = valid_df.filter(pmod(xxhash64("id"), lit(max(count, 1))) < sample_size)
    sample = (
        sampled_df.orderBy(F.hash("id"), "id")
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"]
    )
    partitioner = KDTreePartitioner.fit(
        projection.of(sample), min((count // rows_per_cell).bit_length(), MAX_DEPTH)
    )

    routed_df = materialize(
        valid_df.withColumn("cell", _assign_cell(projection, partitioner)), "routed"
    )
    cells_df = materialize(
        routed_df.groupBy("cell").agg(
            ceil(F.count("*") / rows_per_piece).alias("pieces")
        ),
        "cells",
    )
    sharded_df = routed_df.join(broadcast(cells_df), "cell").selectExpr(
        "cell", "pmod(xxhash64(id), pieces) AS piece", "id", "vector"
    )

    def build_subtree(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        return shard.append_column(
            "leaf", pa.array(assign_leaves(projection.of(shard["vector"]), LEAF_SIZE))
        )

    schema = "cell int, piece long, id long, vector array<double>, leaf int"
    entries_df = materialize(
        sharded_df.groupBy("cell", "piece").applyInArrow(build_subtree, schema), "index"
    )
    return ProjectionIndex(projection, partitioner, cells_df, entries_df)


def compute_recall(results_df: DataFrame, ground_truth_df: DataFrame) -> float:
    """Return the fraction of ground-truth (``query_id``, ``vec_id``) pairs retrieved, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    joined_df = ground_truth_df.select(join_keys).join(
        results_df.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    hits, total = joined_df.agg(F.count("hit"), F.count("*")).first()
    return hits / total if total else 1.0


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""
    if not 0 < probability <= 1:
        raise ValueError(
            f"The probability must be above 0 and at most 1, not {probability}"
        )
    if probability == 1:
        return math.inf

    def cdf(value: float) -> float:
        powers = (degrees_of_freedom / 2 + term for term in range(int(value) + 50))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 10.0 * degrees_of_freedom + 100
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def limit_duplicate_vectors(entries: pa.Table, limit: int) -> pa.Table:
    """Keep at most ``limit`` entries per distinct ``vector``, preferring the smallest ``id`` values."""
    matrix = _to_scaled_matrix(entries["vector"])
    _, group_ids = np.unique(
        matrix.view(f"V{matrix.itemsize * matrix.shape[1]}").ravel(),
        return_inverse=True,
    )
    order = np.lexsort((entries["id"].to_numpy(), group_ids))
    rank_in_group = np.arange(len(order)) - np.searchsorted(
        group_ids[order], group_ids[order]
    )
    return entries.take(order[rank_in_group < limit])


def _search_subtree(
    query_block: pa.Table,
    shard: pa.Table,
    projection: GaussianProjection,
    k: int,
    radius_scale: float,
) -> pa.Table:
    """Score each query's candidates in one subtree until its early termination condition is met."""
    query_ids = query_block["query_id"].to_numpy()
    min_scores = query_block["floor"].to_numpy()
    ids = shard["id"].to_numpy()
    best_scores = np.full((len(query_block), k), -np.inf)
    best_ids = np.zeros((len(query_block), k), np.int64)
    if len(query_block) and len(shard):
        queries = _to_scaled_matrix(query_block["query"])
        vectors = _to_scaled_matrix(shard["vector"])
        query_norms = _row_norms(queries)
        norms = _row_norms(vectors)
        squared_radii = _squared_search_radius(min_scores, radius_scale)
        points = projection.of(shard["vector"])
        query_points = projection.of(query_block["query"])
        for query_idx, entry_idx in iter_nearest_candidates(
            points, shard["leaf"].to_numpy(), query_points, squared_radii
        ):
            scores = _dot_products(queries, query_idx, vectors, entry_idx) / (
                query_norms[query_idx] * norms[entry_idx]
            )
            is_eligible = (scores >= min_scores[query_idx]) & (
                ids[entry_idx] != query_ids[query_idx]
            )
            _update_top_k(
                best_scores,
                best_ids,
                query_idx[is_eligible],
                scores[is_eligible],
                ids[entry_idx[is_eligible]],
            )
            min_scores = np.maximum(min_scores, best_scores[:, -1])
            squared_radii[:] = _squared_search_radius(min_scores, radius_scale)
    has_result = np.isfinite(best_scores)
    columns = [
        query_ids[has_result.nonzero()[0]],
        best_ids[has_result],
        best_scores[has_result],
    ]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def _squared_search_radius(min_scores: np.ndarray, radius_scale: float) -> np.ndarray:
    """Return the squared projected distance beyond which a cosine similarity of ``min_scores`` is unlikely."""
    return radius_scale * (np.maximum(2 - 2 * min_scores, 0) + _ROUNDING_TOLERANCE)


def _update_top_k(
    best_scores: np.ndarray,
    best_ids: np.ndarray,
    query_idx: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
):
    """Merge scored candidates into each query's top-k results in place."""
    updated_rows = np.unique(query_idx)
    k = best_scores.shape[1]
    query_idx = np.concatenate([np.repeat(updated_rows, k), query_idx])
    scores = np.concatenate([best_scores[updated_rows].ravel(), scores])
    ids = np.concatenate([best_ids[updated_rows].ravel(), ids])
    order = np.lexsort((ids, -scores, query_idx))
    top_k_idx = order[
        np.searchsorted(query_idx[order], updated_rows)[:, None] + np.arange(k)
    ]
    best_scores[updated_rows], best_ids[updated_rows] = (
        scores[top_k_idx],
        ids[top_k_idx],
    )


def _dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute each pair's dot product separately, so identical vectors get identical scores regardless of position."""
    width = min(left.shape[1], right.shape[1])
    products = np.empty(len(left_rows))
    for start in range(0, len(products), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        products[batch] = np.einsum(
            "pd,pd->p", left[left_rows[batch], :width], right[right_rows[batch], :width]
        )
    return products


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Build a zero-padded matrix. Each row is scaled by a power of two, which preserves cosines and avoids overflow."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("vd,vd->v", matrix, matrix))


def _select_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    typed_df = vectors.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast("array<double>").alias("v"),
    )
    is_finite = forall(
        "v", lambda component: coalesce(F.abs(component) < math.inf, lit(False))
    )
    valid_df = typed_df.filter(
        col("id").isNotNull()
        & is_finite
        & exists("v", lambda component: component != 0)
    )
    return valid_df.groupBy("id").agg(F.min("v").alias("vector"))


def _assign_cell(
    projection: GaussianProjection, partitioner: KDTreePartitioner
) -> Column:
    @arrow_udf("int")
    def find_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(partitioner.cell_of(projection.of(vectors)), pa.int32())

    return find_cell("vector")


def _select_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose ID is divisible by 50, excluding itself."""
    embeddings = read_embeddings(spark, data_dir)
    return build_index(embeddings).search(
        embeddings.filter(col("vec_id") % 50 == 0), k=5
    )
