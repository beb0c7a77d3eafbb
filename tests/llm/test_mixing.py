"""Test mix targets against reference water-filling, and that rounding is unbiased and accurate to one document."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from obsflow.llm.mixing import (
    mix_sources,
    weights_by_name,
    plan_mix,
    round_robin_weights,
    source_mix,
)
from obsflow.llm.tables import read_documents
from obsflow.session import session_settings
from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    with_colliding_columns,
)

CYCLIC_WEIGHTS = round_robin_weights([5, 2, 1])


def reference_targets(
    sizes: dict[str | None, int], budget: float
) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: [5, 2, 1][rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        budget_per_weight = (budget * sum(sizes.values()) - sum(targets.values())) / (
            sum(weights.values()) or 1
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(plan: list, budget: float) -> None:
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    targets = reference_targets(
        {source: sum(row.size for row in rows) for source, rows in by_source.items()},
        budget,
    )
    for source, rows in by_source.items():
        source_size, copy_counts = sum(row.size for row in rows), {
            row.copies for row in rows
        }
        assert all(
            row.source_size == source_size
            and row.target == pytest.approx(targets[source])
            for row in rows
        )
        assert abs(sum(row.size * row.copies for row in rows) - targets[source]) <= max(
            row.size for row in rows
        )
        assert max(copy_counts) <= 2 and max(copy_counts) - min(copy_counts) <= 1


def test_plan_meets_targets_on_sample_data(spark, sample_dir):
    sizes = {
        row.doc_id: len(row.text.encode().split())
        for row in read_documents(spark, sample_dir).collect()
    }
    plan = source_mix(spark, sample_dir).collect()
    assert {row.doc_id: row.size for row in plan} == sizes and all(
        row.taken == row.size * row.copies for row in plan
    )
    assert_meets_targets(plan, 1.5)


def test_plan_is_deterministic_with_deep_tree_and_skewed_sources(spark):
    rng = random.Random(11)
    sources = [None, "", "Z", "a", "é", "\uffff", "😀", *(f"s{i}" for i in range(60))]
    rows = [
        (n, "w " * rng.randint(0, 40), "hot" if n % 3 == 0 else rng.choice(sources))
        for n in range(1500)
    ]
    docs_df = documents(spark, rows, "source")
    plan = plan_mix(docs_df, CYCLIC_WEIGHTS, budget=0.9, fan_in=4).collect()
    assert_meets_targets(plan, 0.9)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert Counter(
            plan_mix(
                docs_df.repartition(7), CYCLIC_WEIGHTS, budget=0.9, fan_in=4
            ).collect()
        ) == Counter(plan)


def test_sampling_rate_is_independent_of_document_size(spark):
    sizes = [0, 1, 3, 10, 40]
    rows = [(n, "w " * sizes[n % 5], str(n // 5)) for n in range(10_000)]
    plan = plan_mix(
        documents(spark, rows, "source"), round_robin_weights([1]), budget=1.3, fan_in=2
    ).collect()
    assert [
        np.mean([row.copies for row in plan if row.size == s]) for s in sizes
    ] == pytest.approx([1.3] * 5, abs=0.04)


def test_equal_size_documents_meet_integer_target_exactly(spark):
    docs_df = documents(spark, [(n, "a b", "only") for n in range(1000)], "source")
    assert (
        mix_sources(
            docs_df, weights_by_name({"only": 1}), budget=0.25, fan_in=8
        ).count()
        == 250
    )


def test_source_meets_target_when_a_third_of_rows_are_duplicates(spark):
    rows = [(None, "x y z", "web", f"twin {n}") for n in range(300)]
    rows += [(n, "w " * (1 + n % 5), "web", "single") for n in range(600)]
    docs_df = documents(spark, rows, "source", "note")
    plan, mixed_rows = (
        transform(docs_df, CYCLIC_WEIGHTS, budget=0.505).collect()
        for transform in (plan_mix, mix_sources)
    )
    assert_meets_targets(plan, 0.505)
    assert Counter(row.doc_id for row in mixed_rows) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )
    assert len(set(mixed_rows)) == len(mixed_rows)


def test_handles_edge_case_rows(spark):
    upsampled = [
        (1, None, "a"),
        (2, "", "a"),
        *[(3, "x y", "a")] * 2,
        (3, "z", "a"),
        (None, "w " * 300_000, None),
    ]
    excluded = [(4, "unweighted " * 9, "b"), (5, None, "wordless")]
    docs_df = with_colliding_columns(documents(spark, upsampled + excluded, "source"))
    options = {
        "weighting": weights_by_name({"a": 1, None: 3, "wordless": 1}),
        "budget": 9,
    }
    mixed_df = mix_sources(docs_df, **options)
    assert Counter(
        to_sorted_rows(mixed_df.select("doc_id", "text", "source"))
    ) == Counter(2 * upsampled)
    assert_colliding_columns_preserved(mixed_df)
    plan = to_sorted_rows(
        plan_mix(docs_df, **options).filter("source = 'a'").drop("source")
    )
    assert plan == [
        (doc_id, size, 5, 10.0, 2)
        for doc_id, size in [(1, 0), (2, 0), (3, 1), (3, 2), (3, 2)]
    ]


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, [], "source"), CYCLIC_WEIGHTS).collect() == []
