"""Tests for merging snapshot folders and publishing files."""

from __future__ import annotations

import csv
import logging
from pathlib import Path

import pytest
from obsflow.plans.staging.merge import merge_snapshots
from obsflow.plans.staging.publish import publish, publish_archive, publish_folder
from obsflow.plans.warehouse.consolidate import consolidate_snapshots
from obsflow.schemas import MARINE
from obsflow.sources.checked import ValidatedTable
from obsflow.sources.files import find_files, list_files
from obsflow.sources.staged import read_data_lines
from obsflow.sources.stored import VersionedFolder
from obsflow.sources.tables import read_table
from obsflow.streaming.snapshots import SnapshotIngest
from tests.builders import get_file_fingerprints, read_text_files, write_text_files
from tests.compare import to_sorted_rows
from tests.events import recording


def read_exported_records(spark, folder: Path) -> list[dict[str, str]]:
    """Read an export with a standard CSV reader and return the non-empty fields of each record."""
    part_files = Path(
        VersionedFolder(spark, str(folder)).location().removeprefix("file://")
    ).glob("*.csv")
    records = [
        record
        for part_file in part_files
        for record in csv.DictReader(part_file.read_text("utf-8").splitlines())
    ]
    assert all(None not in (*record, *record.values()) for record in records)
    return sorted(
        (
            {column: value for column, value in record.items() if value}
            for record in records
        ),
        key=str,
    )


def test_export_unions_by_name_and_keeps_all_columns(spark, tmp_path):
    files = {
        "a/1.csv": "\ufeffTM_KST,STN_ID\r\n202401011400,0005\r\n202401011400,0005\r\n",
        "b/2.csv": 'STN_KO,NOTE,TM_KST\n"가,나",x,202401021359\n',
        "b/notes.txt": "STN_ID\n9\n",
        "b/old/3.csv": "STN_ID\n9\n",
    }
    write_text_files(tmp_path, files)
    merge_snapshots(
        spark,
        [str(tmp_path / "a"), str(tmp_path / "b")],
        "MARINE",
        str(tmp_path / "export"),
    )
    assert read_exported_records(spark, tmp_path / "export") == [
        {"TM_KST": "20240101", "STN_ID": "0005"},
        {"TM_KST": "20240101", "STN_ID": "0005"},
        {"TM_KST": "20240102", "STN_KO": "가,나", "NOTE": "x"},
    ]


def test_rerun_overwrites_export_and_logs_five_row_preview(spark, tmp_path, caplog):
    folder = write_text_files(tmp_path / "land", {"1.csv": "TM\n20230101\n"})
    merge_snapshots(spark, [folder], "SFC", str(tmp_path / "export"))
    write_text_files(tmp_path / "land", {"1.csv": "TM\n" + "20240101\n" * 7})
    with caplog.at_level(logging.INFO, "obsflow"):
        merge_snapshots(spark, [folder], "Surface", str(tmp_path / "export"))
    assert read_exported_records(spark, tmp_path / "export") == [{"TM": "20240101"}] * 7
    assert caplog.text.count("20240101,") == 5


@pytest.mark.parametrize("folder", ["absent", "no-csv"])
def test_merge_raises_when_no_csv_files_are_found(spark, tmp_path, folder):
    write_text_files(tmp_path, {"no-csv/1.txt": "TM\n20240101\n"})
    with pytest.raises(FileNotFoundError):
        merge_snapshots(
            spark, [str(tmp_path / folder)], "surface", str(tmp_path / "export")
        )


def test_only_new_and_resized_files_are_published(spark, tmp_path):
    nested_files = {f"deep/{i}/_day.csv": "\ufeff가\r\n" for i in range(40)}
    source = write_text_files(
        tmp_path / "local",
        {"empty": "", "same-size": "new", "resized": "longer", **nested_files},
    )
    target = write_text_files(
        tmp_path / "store", {"same-size": "old", "resized": "old", "only-there": "old"}
    )
    actions = dict(
        to_sorted_rows(publish_folder(spark, source, target).select("path", "action"))
    )
    assert actions == {"same-size": "skip", "resized": "replace"} | dict.fromkeys(
        ["empty", *nested_files], "upload"
    )
    expected_files = {
        "empty": "",
        "same-size": "old",
        "resized": "longer",
        "only-there": "old",
        **nested_files,
    }
    assert read_text_files(tmp_path / "store") == expected_files

    fingerprints_before = get_file_fingerprints(tmp_path / "store")
    assert to_sorted_rows(
        publish_folder(spark, source, target).select("action").distinct()
    ) == [("skip",)]
    assert get_file_fingerprints(tmp_path / "store") == fingerprints_before


def test_publish_archive_preserves_content_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    files_df, objects_df = (
        read_table(spark, awkward_dir, name)
        for name in ("snapshot_files", "store_objects")
    )
    plan = publish_archive(files_df, objects_df, str(tmp_path))
    changed_keys = {row.object_key for row in plan.collect() if row.action != "skip"}
    content_by_key = {
        f"raw/{file.file_path}": file.file_text for file in files_df.collect()
    }
    assert changed_keys and read_text_files(tmp_path) == {
        key: content_by_key[key] for key in changed_keys
    }
    fingerprints_before = get_file_fingerprints(tmp_path)
    publish_archive(files_df, objects_df, str(tmp_path))
    assert get_file_fingerprints(tmp_path) == fingerprints_before


def test_reading_published_export_returns_only_latest_version(spark, tmp_path):
    for day in ("20230101", "20240101"):
        folder = write_text_files(tmp_path / "land", {"1.csv": f"TM\n{day}\n"})
        merge_snapshots(spark, [folder], "surface", str(tmp_path / "export"))
        publish_folder(spark, str(tmp_path / "export"), str(tmp_path / "stage"))
    assert [
        row.line_text[:8]
        for row in read_data_lines(spark, str(tmp_path / "stage")).collect()
    ] == ["20240101"]


@pytest.mark.parametrize(("source", "target"), [("absent", "store"), ("local", "loop")])
def test_errors_other_than_a_missing_object_are_raised(spark, tmp_path, source, target):
    write_text_files(tmp_path, {"local/1.csv": "x"})
    (tmp_path / "loop").symlink_to(tmp_path / "loop")
    with pytest.raises(OSError):
        publish_folder(spark, str(tmp_path / source), f"file://{tmp_path / target}")


def test_merge_handles_six_thousand_extra_columns(spark, tmp_path):
    wide_record = {"TM": "20240101"} | {f"X{i}": str(i) for i in range(6000)}
    files = {
        "1.csv": f"{','.join(wide_record)}\n{','.join(wide_record.values())}\n",
        "2.csv": '\ufeff\r\n\nTM,"a,b"\r\n20240102,c',
    }
    merged_df = merge_snapshots(
        spark,
        [write_text_files(tmp_path / "land", files)],
        "surface",
        str(tmp_path / "export"),
    )
    assert to_sorted_rows(merged_df.select("tm")) == [("20240101",), ("20240102",)]
    assert read_exported_records(spark, tmp_path / "export") == [
        wide_record,
        {"TM": "20240102", "a,b": "c"},
    ]


def test_hidden_and_special_character_paths_are_merged_consolidated_and_ingested(
    spark, tmp_path
):
    paths = [
        "a/marine/1.csv",
        "a/marine/_2.csv",
        "a/marine/.3.csv",
        "_b/marine/4:00 [%41].csv",
    ]
    root = write_text_files(
        tmp_path / "in",
        {path: f"STN_ID\n{stn_id}\n" for stn_id, path in enumerate(paths)},
    )
    assert (
        merge_snapshots(
            spark, [f"{root}/*/marine"], "marine", str(tmp_path / "export")
        ).count()
        == 4
    )
    assert (
        consolidate_snapshots(
            [f"{root}/{{a,_b}}/marine"],
            MARINE,
            ValidatedTable(spark, str(tmp_path / "table")),
        ).count()
        == 4
    )
    ingest = SnapshotIngest(spark, str(tmp_path / "job"))
    ingest.start(root).awaitTermination()
    assert to_sorted_rows(ingest.accepted().select("stn_id", "file_path")) == list(
        enumerate(paths)
    )


def test_flat_folders_are_listed_on_executors(spark, tmp_path):
    files = {
        f"{folder}{i}.csv": "x" for folder in ("", "a/", "a/b/c/d/") for i in range(50)
    }
    root = write_text_files(tmp_path / "in", files)
    with recording(spark, tmp_path / "events") as events:
        assert to_sorted_rows(list_files(spark, root)) == [
            (path, 1) for path in sorted(files)
        ]
        assert find_files(spark, [root, f"{root}/?"], "1*.csv").count() == 22
        assert [
            sum(events.per_task(node)) for node in events.nodes("LocalTableScan")
        ] == [1, 2]


def test_single_file_is_published_to_the_given_object_key(spark, tmp_path):
    for content, expected_action, expected_content in [
        ("one", "upload", "one"),
        ("two", "skip", "one"),
        ("three", "replace", "three"),
    ]:
        write_text_files(tmp_path, {"local.csv": content})
        plan = publish(
            spark, str(tmp_path / "local.csv"), str(tmp_path / "store/raw/key.csv")
        )
        assert to_sorted_rows(plan.select("path", "action")) == [
            ("key.csv", expected_action)
        ]
        assert read_text_files(tmp_path / "store") == {"raw/key.csv": expected_content}
