"""Data skew tests: no single task receives every row of a hot id or duplicated row that makes up a third of a table."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from obsflow.llm import copies
from obsflow.llm.decontamination import drop_contaminated
from obsflow.llm.mixing import mix_sources, plan_mix, round_robin_weights
from obsflow.llm.repeated_spans import remove_repeated_spans
from obsflow.llm.sharding import shuffle_into_shards
from obsflow.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from obsflow.llm.token_store import (
    default_tokenizer_file,
    summarize_store,
    write_token_store,
)
from obsflow.session import session_settings
from tests.compare import to_sorted_rows
from tests.events import recording
from tests.llm.corpus import random_text

BUSY, TASKS = 800, 8
HOT_KEY_TEXT = random_text(random.Random(-1), 30)


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    rng = random.Random(11)
    data_dir = tmp_path_factory.mktemp("busy")
    rows = [(None, HOT_KEY_TEXT, "web")] * BUSY + [
        (doc_id, random_text(rng, 30), "web") for doc_id in range(2 * BUSY)
    ]
    for part in range(TASKS):
        table = pa.table(
            list(zip(*rows[part::TASKS])), names=["doc_id", "text", "source"]
        )
        pq.write_table(table, data_dir / f"{part}.parquet")
    return spark.read.parquet(str(data_dir))


@pytest.fixture
def events(spark, tmp_path):
    settings = {
        "spark.sql.shuffle.partitions": TASKS,
        "spark.sql.files.minPartitionNum": TASKS,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings), recording(
        spark, tmp_path / "events"
    ) as event_log:
        yield event_log


def max_shuffle_records_per_task(events) -> int:
    exchanges = [
        node for node in events.nodes("Exchange") if node["nodeName"] == "Exchange"
    ]
    return max(
        count for node in exchanges for count in events.per_task(node, "records read")
    )


def test_copy_index_is_consecutive_across_buckets_of_a_key(spark):
    df = spark.range(60, numPartitions=2).selectExpr(
        "nullif(id % 3, 0) AS key", "id DIV 7 AS piece", "id AS place"
    )
    indexed_df = copies.add_copy_index(df, "key", "piece", "place")
    assert to_sorted_rows(indexed_df.select("place", "copy")) == [
        (position, position // 3) for position in range(60)
    ]


def test_sharding_handles_skew(docs, events):
    assignments = to_sorted_rows(
        shuffle_into_shards(docs, 8).select("shard", "slot", "doc_id")
    )
    assert max_shuffle_records_per_task(events) < BUSY
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(8) for slot in range(3 * BUSY // 8)
    ]
    assert Counter(row[2:] for row in assignments) == Counter(
        to_sorted_rows(docs.select("doc_id"))
    )
    assert (
        to_sorted_rows(
            shuffle_into_shards(docs.coalesce(3), 8).select("shard", "slot", "doc_id")
        )
        == assignments
    )


def test_write_token_store_handles_skew(spark, docs, events, tmp_path):
    small_file_options = {"shard_bytes": 30_000, "keys_per_part": 50}
    store = write_token_store(
        docs, str(tmp_path / "store"), default_tokenizer_file(), **small_file_options
    )
    stored_rows = summarize_store(spark, store).collect()
    assert max_shuffle_records_per_task(events) < BUSY
    expected = [(doc_id, 0) for doc_id in range(2 * BUSY)] + [
        (None, copy) for copy in range(BUSY)
    ]
    assert [
        (row.doc_id, row["copy"])
        for row in sorted(stored_rows, key=lambda row: row.start)
    ] == expected
    assert (
        store.get(None, BUSY - 1).tolist() == store.get(None).tolist()
        and store.get(None, BUSY) is None
    )


def test_drop_near_duplicates_handles_skew(spark, docs, events):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        deduplicated_rows = drop_near_duplicates(docs).collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [None, *range(2 * BUSY)]
    )
    doc_exchanges = events.nodes("Exchange hashpartitioning(doc#")
    assert (
        max(
            count
            for node in doc_exchanges
            for count in events.per_task(node, "records read")
        )
        < BUSY
    )


def test_find_near_duplicate_groups_handles_skew(spark, docs, events):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        groups = to_sorted_rows(
            find_near_duplicate_groups(docs).select("doc_id", "component_id")
        )
    fingerprint_exchanges = events.nodes("Exchange hashpartitioning(fingerprint#")
    assert (
        max(
            count
            for node in fingerprint_exchanges
            for count in events.per_task(node, "records read")
        )
        < BUSY
    )
    assert groups == to_sorted_rows(docs.selectExpr("doc_id", "doc_id AS component_id"))


def test_decontamination_handles_skew(spark, docs, events):
    items_df = spark.createDataFrame(
        [(1, HOT_KEY_TEXT)], "item_id long, text string"
    ).coalesce(1)
    assert to_sorted_rows(drop_contaminated(docs, items_df).select("doc_id")) == [
        (doc_id,) for doc_id in range(2 * BUSY)
    ]
    assert max_shuffle_records_per_task(events) < BUSY


def test_remove_repeated_spans_handles_skew(spark, docs, events):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        cleaned_df = remove_repeated_spans(docs)
    assert max_shuffle_records_per_task(events) < BUSY
    assert to_sorted_rows(cleaned_df.drop("removed")) == to_sorted_rows(docs)


def test_plan_mix_handles_skew(docs, events, monkeypatch):
    monkeypatch.setattr(copies, "COPIES_AT_ONCE", 30)
    plan = (
        plan_mix(docs, round_robin_weights([1]))
        .select("doc_id", spark_partition_id().alias("task"))
        .collect()
    )
    assert Counter((row.doc_id,) for row in plan) == Counter(
        to_sorted_rows(docs.select("doc_id"))
    )
    assert max(Counter(row.task for row in plan).values()) < BUSY


def test_mix_sources_handles_skew(spark, docs, events):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        mixed_rows = mix_sources(
            docs, round_robin_weights([1]), budget=1.5, fan_in=64
        ).collect()
    assert max_shuffle_records_per_task(events) < BUSY
    assert (len(mixed_rows), sum(row.doc_id is None for row in mixed_rows)) == (
        4.5 * BUSY,
        1.5 * BUSY,
    )
