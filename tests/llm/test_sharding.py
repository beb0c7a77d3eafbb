"""Tests that the shuffle is uniform, yields exact shard sizes and is independent of input partitioning."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from obsflow.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    shuffled_shards,
    write_shards,
)
from obsflow.llm.tables import read_documents
from tests.compare import get_physical_plan, to_sorted_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    with_colliding_columns,
)


def assert_balanced_and_contiguous(
    assignments: list[tuple[int, int]], num_shards: int
) -> None:
    assert sorted(assignments) == sorted(
        (i % num_shards, i // num_shards) for i in range(len(assignments))
    )


def test_matrix_entries_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    row_sums = np.array([3, 0, 5, 4])
    column_sums = np.array([6, 4, 2])
    histogram = Counter(
        sample_communication_matrix(row_sums, column_sums, rng)[2, 1]
        for _ in range(4000)
    )
    for count in range(5):
        expected = math.comb(4, count) * math.comb(8, 5 - count) / math.comb(12, 5)
        assert histogram[count] / 4000 == pytest.approx(expected, abs=0.025)


def test_matrix_marginals_are_exact_for_a_trillion_rows():
    row_sums = np.full(100, 10**10)
    column_sums = np.full(8, 10**12 // 8)
    matrix = sample_communication_matrix(
        row_sums, column_sums, np.random.default_rng(0)
    )
    assert (matrix.sum(axis=1) == row_sums).all() and (
        matrix.sum(axis=0) == column_sums
    ).all()
    assert matrix.std() == pytest.approx(math.sqrt(10**10 * 7 / 64), rel=0.15)


def test_shuffle_is_uniform_and_depends_only_on_ids_and_seed(spark):
    def get_assignments(df, **options) -> list[tuple]:
        return to_sorted_rows(
            shuffle_into_shards(df, 7, id_col="id", partitions=16, **options)
        )

    assignments = get_assignments(spark.range(7003))
    ids, shards, slots = np.array(assignments).T
    assert_balanced_and_contiguous(list(zip(shards, slots)), 7)
    assert abs(np.corrcoef(ids, slots)[0, 1]) < 0.05
    assert (np.diff(shards) == 0).mean() == pytest.approx(1 / 7, abs=0.02)
    assert (
        get_assignments(spark.range(7003).repartition(5), rows_per_task=300)
        == assignments
        != get_assignments(spark.range(7003), seed=1)
    )


def test_shuffles_full_rows_once_and_writes_files_in_slot_order(
    spark, sample_dir, tmp_path
):
    sharded_df = shuffle_into_shards(
        read_documents(spark, sample_dir), 3, rows_per_task=100
    )
    assert get_physical_plan(sharded_df).count(") Exchange") == 1
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(Path(tmp_path, "shards/shard=1").glob("*.parquet"))
    assert len(files) == 4
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(333))


def test_sample_documents_round_trip(spark, sample_dir):
    texts = {
        row.doc_id: row.text.encode()
        for row in read_documents(spark, sample_dir).collect()
    }
    rows = to_sorted_rows(shuffled_shards(spark, sample_dir))
    assert [row[:4] for row in rows] == [
        (i, len(t) + 1, zlib.crc32(t), "rows") for i, t in sorted(texts.items())
    ]
    assert_balanced_and_contiguous([row[4:6] for row in rows], 8)


@pytest.mark.parametrize("shards", [1, 4, 40])
def test_edge_case_rows_get_unique_slots(spark, shards):
    rows = [
        (1, None),
        (2, ""),
        (3, "long " * 200_000),
        (None, "a"),
        (None, "a"),
        (4, "b"),
        *[(4, "c")] * 9,
    ]
    docs_df = with_colliding_columns(documents(spark, rows)).selectExpr(
        "*", "'old' AS Shard", "'old' AS slot"
    )
    sharded_df = shuffle_into_shards(docs_df, shards, partitions=2)
    assert to_sorted_rows(sharded_df.select("doc_id", "text")) == to_sorted_rows(
        docs_df.select("doc_id", "text")
    )
    assert_balanced_and_contiguous(
        to_sorted_rows(sharded_df.select("shard", "slot")), shards
    )
    assert_colliding_columns_preserved(sharded_df)


def test_handles_empty_input_and_rejects_zero_shards(spark, tmp_path):
    assert (
        write_shards(
            shuffle_into_shards(documents(spark, []), 8), str(tmp_path / "shards")
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="shards"):
        shuffle_into_shards(documents(spark, []), 0)
