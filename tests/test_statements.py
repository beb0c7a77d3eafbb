"""Tests that SQL write statements are applied to the warehouse atomically."""

from __future__ import annotations

import logging

import pytest

from obsflow.plans.warehouse.adhoc import CORRECT_SEA_READINGS_SQL, run_script, run_sql
from obsflow.plans.warehouse.statements import (
    UnsupportedStatementError,
    split_statements,
)
from obsflow.plans.warehouse.tables import RAW_MARINE
from obsflow.sources.catalog import Warehouse
from obsflow.sources.tables import read_table, table_path
from tests.builders import get_file_fingerprints
from tests.compare import to_sorted_rows

THREE_ROWS = [(1, "a"), (2, "b"), (3, None)]


@pytest.fixture
def filled(warehouse) -> Warehouse:
    rows = "VALUES (1, 'a'), (2, 'b'), (3, NULL)"
    run_sql(
        warehouse,
        f'create or replace table ANALYTICS."t" as select * from {rows} AS v(n, "the word")',
    )
    return warehouse


def read_tables_in_new_session(warehouse: Warehouse) -> dict[str, list[tuple]]:
    for name in warehouse.names():
        warehouse.spark.sql(f"DROP TABLE {name}")
    reopened = Warehouse(warehouse.spark.newSession(), warehouse.folder)
    return {
        name: to_sorted_rows(run_sql(reopened, f"SELECT * FROM {name}"))
        for name in reopened.names()
    }


@pytest.mark.parametrize(
    ("statement", "rows"),
    [
        ("INSERT INTO analytics.t (n) VALUES (4);", [*THREE_ROWS, (4, None)]),
        (
            "WITH m AS (SELECT max(n), '' FROM analytics.t) INSERT OVERWRITE INTO analytics.t TABLE m",
            [(3, "")],
        ),
        (
            """DELETE FROM analytics.t WHERE "the word" <> 'a' -- a null keeps its row""",
            [(1, "a"), (3, None)],
        ),
        (
            "DELETE FROM analytics.t x WHERE x.n IN (SELECT n + 1 FROM analytics.t WHERE n = 1)",
            [(1, "a"), (3, None)],
        ),
        (
            """/* note */ UPDATE analytics.t SET n = -n, "The Word" = concat(n, ', where') WHERE "the word" > 'a'""",
            [(-2, "2, where"), (1, "a"), (3, None)],
        ),
        ("TRUNCATE analytics.t", []),
        ("CREATE TABLE IF NOT EXISTS analytics.t (other INT)", THREE_ROWS),
        (
            "CREATE OR REPLACE TABLE analytics.t AS (SELECT count(*) AS n FROM analytics.t)",
            [(3,)],
        ),
    ],
)
def test_write_statement_is_persisted(filled, statement, rows):
    assert run_sql(filled, statement).collect() == []
    assert read_tables_in_new_session(filled) == {"analytics.t": rows}


def test_failed_and_unsupported_statements_leave_tables_unchanged(filled, tmp_path):
    failing = [
        "INSERT OVERWRITE analytics.t SELECT if(n = 3, raise_error('made to fail'), n), '' FROM analytics.t",
        "INSERT INTO analytics.t VALUES (1)",
        "UPDATE analytics.t SET n = 1 / (n - 2)",
        "UPDATE analytics.t SET absent = 1",
        "CREATE TABLE analytics.t AS SELECT 1 AS n",
        "CREATE TABLE analytics.u AS INSERT OVERWRITE analytics.t VALUES (1, '')",
        "DROP TABLE analytics.absent",
    ]
    unsupported = [
        "ALTER TABLE analytics.t ADD COLUMNS (x INT)",
        "MERGE INTO analytics.t USING analytics.t s ON true WHEN MATCHED THEN DELETE",
        f"INSERT OVERWRITE DIRECTORY '{tmp_path}' USING parquet SELECT 1",
        f"CREATE TABLE analytics.u USING parquet LOCATION '{tmp_path}' AS SELECT 1",
        "FROM analytics.t INSERT INTO analytics.t SELECT * INSERT OVERWRITE analytics.t SELECT *",
        "EXECUTE IMMEDIATE 'TRUNCATE TABLE analytics.t'",
        "DELETE FROM analytics.t WHERE true) OR (true",
        "DROP DATABASE analytics CASCADE",
    ]
    *failures, last = run_script(
        filled, ";".join([*failing, *unsupported, "SELECT * FROM analytics.t"])
    )
    assert (
        all(result.error for result in failures)
        and to_sorted_rows(last.rows) == THREE_ROWS
    )
    assert [
        result.statement
        for result in failures
        if isinstance(result.error, UnsupportedStatementError)
    ] == unsupported
    assert read_tables_in_new_session(filled) == {"analytics.t": THREE_ROWS}


def test_dropped_table_is_absent_until_recreated(filled):
    run_sql(filled, "DROP TABLE analytics.t")
    run_sql(filled, "DROP TABLE IF EXISTS analytics.t")
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        run_sql(filled, "SELECT * FROM analytics.t")
    assert read_tables_in_new_session(filled) == {}
    run_sql(filled, 'CREATE TABLE analytics.t ("a, b" DECIMAL(5, 2), c DATE)')
    assert filled.read("analytics.t").dtypes == [
        ("a, b", "decimal(5,2)"),
        ("c", "date"),
    ]


def test_writing_to_linked_table_does_not_modify_source_files(
    spark, warehouse, tmp_path
):
    spark.range(2).write.parquet(str(tmp_path / "input"))
    fingerprints_before = get_file_fingerprints(tmp_path / "input")
    warehouse.link("raw_data.linked", str(tmp_path / "input"), spark.range(0).schema)
    run_sql(warehouse, "INSERT INTO raw_data.linked VALUES (7)")
    assert read_tables_in_new_session(warehouse) == {
        "raw_data.linked": [(0,), (1,), (7,)]
    }
    assert get_file_fingerprints(tmp_path / "input") == fingerprints_before


def test_script_continues_after_failures_and_is_idempotent(
    spark, warehouse, awkward_dir, caplog
):
    readings_df = read_table(spark, awkward_dir, "marine_obs")
    warehouse.link(
        RAW_MARINE, table_path(awkward_dir, "marine_obs"), readings_df.schema
    )
    with caplog.at_level(logging.INFO, "obsflow"):
        results = run_script(warehouse, CORRECT_SEA_READINGS_SQL)
    assert [
        number for number, result in enumerate(results, start=1) if result.error
    ] == [9, 11]
    assert "fails on purpose" in str(results[8].error) and "sea_work" in str(
        results[10].error
    )
    logged_statuses = [
        record.message.split()[0]
        for record in caplog.records
        if record.name.startswith("obsflow")
    ]
    assert logged_statuses == [
        "failed" if result.error else "succeeded" for result in results
    ]
    tables = read_tables_in_new_session(warehouse)
    run_script(warehouse, CORRECT_SEA_READINGS_SQL)
    assert read_tables_in_new_session(warehouse) == tables and list(tables) == [
        "analytics.sea_fixed"
    ]


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    first = """SELECT ';\\';', "a;b", `c;d`, r'\\' /* ; */ -- ;\nFROM t"""
    assert split_statements(f"{first}; ;SELECT 2; -- the end") == [first, "SELECT 2"]
