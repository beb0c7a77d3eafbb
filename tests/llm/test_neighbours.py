"""Test projection-based nearest-neighbour search against brute force."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from obsflow.llm.kdtree import KDTreePartitioner, assign_leaves, iter_nearest_candidates
from obsflow.llm.neighbours import (
    build_index,
    chi_square_quantile,
    limit_duplicate_vectors,
    nearest_embeddings,
    compute_recall,
)
from obsflow.llm.tables import read_embeddings
from tests.compare import to_sorted_rows
from tests.llm.corpus import with_colliding_columns

SMALL_INDEX_PARAMS = {"rows_per_cell": 100, "rows_per_piece": 150, "sample_size": 200}


def create_vectors_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(3)


def brute_force_knn(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    def cosine(a: list[float], b: list[float]) -> float:
        return math.fsum(x * y for x, y in zip(a, b)) / (
            math.hypot(*a) * math.hypot(*b)
        )

    def top_k(query_id: int) -> list[tuple[float, int]]:
        return sorted(
            (-cosine(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )[:k]

    return [
        (q, rank, vec_id, -neg_score)
        for q in query_ids
        for rank, (neg_score, vec_id) in enumerate(top_k(q), start=1)
    ]


def assert_same_neighbours(actual: list[tuple], expected: list[tuple]) -> None:
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-12
    )


@pytest.mark.parametrize(
    ("probability", "degrees", "value"),
    [(0.95, 1, 3.841), (0.5, 7, 6.346), (0.99, 12, 26.217)],
)
def test_chi_square_quantile_matches_reference_values(probability, degrees, value):
    assert chi_square_quantile(probability, degrees) == pytest.approx(value, abs=1e-3)


def test_kdtree_radius_search_is_exact_and_visits_few_leaves():
    rng = np.random.default_rng(1)
    points = rng.random((2000, 3))
    queries = rng.random((20, 3))
    leaves = assign_leaves(points, 16)
    points = points[leaves.argsort()]
    leaves = np.sort(leaves)
    batches = list(iter_nearest_candidates(points, leaves, queries, np.full(20, 0.01)))
    within_radius = np.square(queries[:, None] - points).sum(axis=2) <= 0.01
    assert sorted(pair for batch in batches for pair in zip(*batch)) == list(
        zip(*within_radius.nonzero())
    )
    assert len(batches) < leaves.max() / 4

    partitioner = KDTreePartitioner.fit(points[::10], 4)
    for query, mask in zip(queries, within_radius):
        assert (
            set(partitioner.cell_of(points[mask]))
            <= set(partitioner.cells_within(query, 0.01))
            != set(range(16))
        )


def test_limit_duplicate_vectors_keeps_smallest_ids():
    ids = list(range(99, -1, -1))
    entries = pa.table(
        {"id": ids, "vector": [[3.0, 0.0 if n % 2 else n + 1.0] for n in ids]}
    )
    assert sorted(limit_duplicate_vectors(entries, 3)["id"].to_pylist()) == sorted(
        [1, 3, 5, *range(0, 100, 2)]
    )
    assert len(limit_duplicate_vectors(entries[:0], 3)) == 0


def test_search_meets_recall_target_with_exact_scores_on_sample_data(spark, sample_dir):
    vectors = {
        row.vec_id: row.embedding
        for row in read_embeddings(spark, sample_dir).collect()
    }
    expected = {
        (q, vec_id): score
        for q, _, vec_id, score in brute_force_knn(
            vectors, [q for q in vectors if q % 50 == 0], 5
        )
    }
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in nearest_embeddings(spark, sample_dir).collect()
    }
    assert len(actual) == len(expected) and len(
        actual.keys() & expected.keys()
    ) >= 0.9 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-12)
        for pair in actual.keys() & expected.keys()
    )


def test_search_across_many_partitions_when_a_third_of_vectors_are_duplicates(spark):
    rng = np.random.default_rng(2)
    matrix = rng.standard_normal((30, 24)).repeat(
        30, axis=0
    ) + 0.3 * rng.standard_normal((900, 24))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_vectors_df(spark, vectors.items())
    expected = brute_force_knn(vectors, list(range(0, 900, 10)), 5)
    index = build_index(vectors_df, **SMALL_INDEX_PARAMS)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    assert index.entries.count() == 900
    assert (
        max(
            row["count"]
            for row in index.entries.groupBy("cell", "piece").count().collect()
        )
        < 200
    )

    exact_df = index.search(queries_df, confidence=1, queries_per_task=40)
    assert_same_neighbours(to_sorted_rows(exact_df), expected)
    assert (
        compute_recall(index.search(queries_df, queries_per_task=40), exact_df) >= 0.9
    )
    assert compute_recall(index.search(queries_df, confidence=0.01), exact_df) < 1


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid = {0: [1.0, 0.0], 1: [2.0, 2.0], 2: [1.0, 1.0], 3: [-1.0], 4: [0.0, 0.0, 5.0]}
    invalid = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    rows = [
        *valid.items(),
        (1, [2.0, 2.0]),
        (2, [7.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid, start=10),
    ]
    vectors_df = with_colliding_columns(create_vectors_df(spark, rows))
    assert_same_neighbours(
        to_sorted_rows(build_index(vectors_df).search(vectors_df)),
        brute_force_knn(valid, list(valid), 5),
    )


def test_cosine_is_stable_for_extreme_magnitudes_and_high_dimensions(spark):
    vectors_df = create_vectors_df(spark, [(0, [1e300] * 5000), (1, [1e-300] * 5000)])
    assert_same_neighbours(
        to_sorted_rows(build_index(vectors_df).search(vectors_df)),
        [(0, 1, 1, 1.0), (1, 1, 0, 1.0)],
    )


def test_empty_index_or_empty_queries_return_no_rows(spark):
    empty_df = create_vectors_df(spark, [])
    single_row_df = create_vectors_df(spark, [(0, [1.0])])
    assert (
        build_index(empty_df).search(single_row_df).collect()
        == build_index(single_row_df).search(empty_df).collect()
        == []
    )
