"""Tests for file I/O, stored tables and the shared scratch directory."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from obsflow.session import session_settings
from obsflow.sources.files import list_files, resolve_filesystem, replacing, write_files
from obsflow.sources.scratch import new_scratch_folder, get_shared_folder
from obsflow.sources.stored import StoredTable
from tests.builders import read_text_files, write_text_files
from tests.compare import to_sorted_rows
from tests.faults import INJECTED_FAILURE_MESSAGE


def test_interrupted_overwrite_preserves_original_file(spark, tmp_path):
    folder = write_text_files(tmp_path, {"day.csv": "old"})
    with pytest.raises(InterruptedError), replacing(
        *resolve_filesystem(f"file://{folder}/day.csv")
    ) as stream:
        stream.write(b"half of the new")
        raise InterruptedError(INJECTED_FAILURE_MESSAGE)
    assert (tmp_path / "day.csv").read_text() == "old"
    assert to_sorted_rows(list_files(spark, folder)) == [("day.csv", 3)]


def test_task_retries_do_not_lose_or_duplicate_files(spark, tmp_path):
    def fail_on_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 5 and TaskContext.get().attemptNumber() == 0:
                raise InterruptedError(INJECTED_FAILURE_MESSAGE)
            yield batch

    files_df = spark.range(0, 200, 1, 2).selectExpr(
        "concat(id, '.csv') AS path", "string(id) AS content"
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}):
        assert (
            write_files(
                files_df.mapInArrow(fail_on_first_attempt, files_df.schema),
                str(tmp_path),
            )
            == 200
        )
    assert list_files(spark, str(tmp_path)).count() == 200
    assert (
        read_text_files(tmp_path).items()
        >= {f"{number}.csv": str(number) for number in range(200)}.items()
    )


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="leaves its folder"):
        write_files(
            spark.sql("SELECT 'a/../../outside' AS path, 'x' AS content"),
            str(tmp_path / "inside"),
        )
    assert not (tmp_path / "outside").exists()


def test_failed_write_leaves_previous_table_readable(spark, warehouse):
    warehouse.replace("analytics.numbers", spark.range(3))
    failing_df = spark.range(100).selectExpr(
        f"if(id = 99, raise_error('{INJECTED_FAILURE_MESSAGE}'), id) AS id"
    )
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        warehouse.replace("analytics.numbers", failing_df)
    for df in (spark.table("analytics.numbers"), warehouse.read("analytics.numbers")):
        assert to_sorted_rows(df) == [(0,), (1,), (2,)]


def test_existing_reader_is_isolated_from_overwrite_with_new_schema(spark, warehouse):
    original_df = warehouse.replace("analytics.numbers", spark.range(1))
    original_location = warehouse.table("analytics.numbers").location()
    warehouse.replace("analytics.numbers", spark.sql("SELECT 'new' AS word"))
    assert (
        to_sorted_rows(original_df),
        to_sorted_rows(spark.table("analytics.numbers")),
    ) == ([(0,)], [("new",)])
    assert warehouse.table("analytics.numbers").superseded() == [original_location]


def test_partitions_are_overwritten_or_cleared_independently(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    partition_key = col("id") % 3
    table.replace_parts(["0", "1", "2"], spark.range(6), partition_key)
    untouched_partition = table.parts()["0"]
    table.replace_parts(["1", "2"], spark.range(10, 11), partition_key)
    assert to_sorted_rows(StoredTable(spark, str(tmp_path)).read()) == [
        (0,),
        (3,),
        (10,),
    ]
    assert table.parts()["0"] == untouched_partition


def test_appended_partitions_are_compacted_to_keep_manifest_small(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for batch_id in range(17):
        for _ in range(2):
            table.append(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
    assert to_sorted_rows(table.read()) == [(number,) for number in range(17)]
    assert len(table.parts()) == len(table.read().inputFiles()) == 3


def make_fake_cluster_session(checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: checkpoint_dir
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_scratch_folder_uses_checkpoint_dir_without_local_fallback():
    assert new_scratch_folder(
        make_fake_cluster_session("hdfs://main/shared/"), "job"
    ).startswith("hdfs://main/shared/obsflow/app-1/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session(None))
