"""Tests for typed table loads and snapshot consolidation. The invalid lines are synthetic."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from obsflow.plans.warehouse.consolidate import consolidate_snapshots
from obsflow.plans.warehouse.loads import load_table, read_rejected_lines
from obsflow.plans.warehouse.tables import RAW_MARINE
from obsflow.schemas import MARINE, SURFACE
from obsflow.sources.checked import ValidatedTable
from obsflow.sources.staged import read_data_lines
from tests.builders import make_csv_line, write_text_files
from tests.compare import to_sorted_rows
from tests.faults import stopping_before_commit

VALID_LINES = [
    make_csv_line(MARINE, tm_kst="20240229", stn_id="1", stn_ko='"가,나"', tw_c="-99"),
    make_csv_line(MARINE),
]
INVALID_LINES = {
    make_csv_line(MARINE, tm_kst="20230229"): ("date", 1),
    make_csv_line(MARINE, tm_kst="202402291400"): ("date", 1),
    make_csv_line(MARINE, stn_id="1.5", tw_c="x"): ("integer", 2),
    make_csv_line(MARINE, hm_percent="NaN"): ("number", 13),
    make_csv_line(MARINE, hm_percent='"1'): ("shape", None),
    make_csv_line(MARINE) + ",": ("shape", None),
    "": ("shape", None),
}


def stage(base_dir: Path, *lines: str) -> str:
    return write_text_files(
        base_dir / "stage",
        {MARINE.staged_name: "\r\n".join(["\ufeffany header", *lines, ""])},
    )


def test_every_line_is_loaded_or_rejected(spark, warehouse, tmp_path):
    load_table(warehouse, RAW_MARINE, stage(tmp_path, *INVALID_LINES, *VALID_LINES))
    loaded_df = spark.table(RAW_MARINE)
    assert to_sorted_rows(loaded_df.select("tm_kst", "stn_ko", "tw_c")) == [
        (date(2024, 2, 29), "가,나", -99.0),
        (None, None, None),
    ]
    assert (
        loaded_df.count()
        == len(loaded_df.select("stn_ko").collect())
        == len(VALID_LINES)
    )
    rejected_df = read_rejected_lines(warehouse, RAW_MARINE)
    assert to_sorted_rows(
        rejected_df.select("line_no", "line_text", "reason", "field_no")
    ) == [
        (line_no, line, *expected_error)
        for line_no, (line, expected_error) in enumerate(INVALID_LINES.items(), start=2)
    ]


def test_reload_overwrites_table_atomically(spark, warehouse, tmp_path):
    load_table(warehouse, RAW_MARINE, stage(tmp_path, *VALID_LINES))
    with stopping_before_commit("marine_kor"):
        load_table(warehouse, RAW_MARINE, stage(tmp_path, VALID_LINES[0]))
    assert spark.table(RAW_MARINE).count() == 2
    load_table(warehouse, RAW_MARINE, stage(tmp_path, VALID_LINES[0]))
    assert spark.table(RAW_MARINE).count() == 1


@pytest.mark.parametrize("split_size", ["5", "64", "1m"])
def test_skips_only_first_line_of_each_file_for_any_split_size(
    spark, tmp_path, split_size
):
    lines = ["header", "", *(f"{'가' * (number % 4)}{number}" for number in range(15))]
    files = {
        "a.csv": "\n".join(["header", *lines]),
        "b.csv": "header\r\nlast\r\n",
        "c.csv": "h",
        "d.csv": "h\n1",
    }
    lines_df = read_data_lines(spark, write_text_files(tmp_path, files), split_size)
    assert to_sorted_rows(lines_df.select("line_no", "line_text")) == sorted(
        [*enumerate(lines, start=2), (2, "last"), (2, "1")]
    )


def test_consolidation_partitions_by_year_and_rejects_invalid_lines(spark, tmp_path):
    files = {
        "1.csv": "TM,STN\n20230101,1\n20240101,err\n",
        "2.csv": "STN,TM\n2,20240101\n3\n",
    }
    snapshot_dir = write_text_files(tmp_path / "land", files)
    table = ValidatedTable(spark, str(tmp_path / "table"))
    for _ in range(2):
        consolidate_snapshots([snapshot_dir], SURFACE, table)
    with stopping_before_commit("table"):
        consolidate_snapshots(
            [write_text_files(tmp_path / "other", {"1.csv": "STN\n9\n"})],
            SURFACE,
            table,
        )
    assert to_sorted_rows(table.read().select("stn", "year")) == [
        (1, 2023),
        (2, 2024),
        (3, None),
    ]
    assert {Path(file).parent.name for file in table.read().inputFiles()} > {
        "year=2023",
        "year=2024",
    }
    rejected_df = table.rejected().select("row_no", "reason", "field_no", "values")
    assert to_sorted_rows(rejected_df) == [(2, "integer", 2, ["20240101", "err"])]
