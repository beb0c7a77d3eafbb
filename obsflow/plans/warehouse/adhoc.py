"""Run ad hoc SQL against the raw and analytics tables."""

from __future__ import annotations

import time
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from obsflow.plans.warehouse import marts
from obsflow.plans.warehouse.journal import logged
from obsflow.plans.warehouse.statements import execute, split_statements
from obsflow.plans.warehouse.tables import RAW_MARINE, RAW_STATIONS, RAW_SURFACE
from obsflow.session import run_concurrently, session_settings
from obsflow.sources.catalog import MissingTableError, Warehouse
from obsflow.sources.scratch import truncate_lineage, new_scratch_folder
from obsflow.sources.tables import read_table, table_path

# By default Spark parses "해수면 온도" as a string literal, so a query would silently return that text.
_ANSI_QUOTING_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}

LAND_AND_SEA_BY_DAY_SQL = """
WITH land AS (
    SELECT "관측시각" AS obs_date,
           count(*) AS land_rows,
           avg("평균기온") FILTER (WHERE "평균기온" BETWEEN -60 AND 60) AS land_temp
    FROM analytics.surface_kor_daily_analytics
    WHERE "관측시각" IS NOT NULL
    GROUP BY "관측시각"
), sea AS (
    SELECT "관측시각" AS obs_date,
           count(*) AS sea_rows,
           avg("해수면 온도") FILTER (WHERE "해수면 온도" BETWEEN -5 AND 40) AS sea_temp
    FROM analytics.marine_kor_daily_analytics
    WHERE "관측시각" IS NOT NULL
    GROUP BY "관측시각"
)
SELECT obs_date, coalesce(land_rows, 0) AS land_rows, land_temp, coalesce(sea_rows, 0) AS sea_rows, sea_temp
FROM land FULL JOIN sea USING (obs_date)
"""

# Cleans the marine readings in a work table. Two statements fail on purpose, to show that failed writes change nothing.
CORRECT_SEA_READINGS_SQL = """
CREATE OR REPLACE TABLE analytics.sea_work (
    tm_kst TIMESTAMP_NTZ, stn_id BIGINT, stn_ko STRING, "해수면 온도" DOUBLE, "기온" DOUBLE
);
INSERT INTO analytics.sea_work SELECT tm_kst, stn_id, stn_ko, tw_c, ta_c FROM raw_data.marine_kor;
TRUNCATE TABLE analytics.sea_work;
INSERT INTO analytics.sea_work SELECT tm_kst, stn_id, stn_ko, tw_c, ta_c FROM raw_data.marine_kor;
DELETE FROM analytics.sea_work WHERE "해수면 온도" = -99 AND "기온" = -99;
UPDATE analytics.sea_work SET "기온" = NULL WHERE "기온" = -99;
CREATE OR REPLACE TABLE analytics.sea_fixed AS SELECT * FROM analytics.sea_work;
CREATE OR REPLACE TABLE analytics.sea_fixed AS
    SELECT to_date(tm_kst) AS obs_date, stn_id, stn_ko, "해수면 온도", "기온" FROM analytics.sea_fixed;
INSERT OVERWRITE analytics.sea_fixed
    SELECT * FROM analytics.sea_fixed UNION ALL SELECT NULL, NULL, raise_error('fails on purpose'), NULL, NULL;
DROP TABLE analytics.sea_work;
INSERT INTO analytics.sea_fixed SELECT to_date(tm_kst), stn_id, stn_ko, "해수면 온도", "기온" FROM analytics.sea_work;
"""


@dataclass(frozen=True)
class StatementResult:
    """The result of one statement in a script: ``rows`` on success, ``error`` on failure."""

    statement: str
    seconds: float
    rows: DataFrame | None
    error: Exception | None


def run_sql(warehouse: Warehouse, statement: str, into: str | None = None) -> DataFrame:
    """Run one Spark SQL statement with double-quoted identifiers enabled, and log its outcome and duration.

    ``CREATE [OR REPLACE] TABLE``, ``INSERT``, ``UPDATE``, ``DELETE``, ``TRUNCATE`` and ``DROP TABLE`` are applied
    to the warehouse atomically. Other write statements raise ``UnsupportedStatementError``.

    The statement is executed eagerly so that the logged outcome and duration are accurate. A query result may be
    of any size: it is checkpointed, or it creates or replaces the warehouse table ``into``.
    """
    warehouse.offer()
    return _run_statement(warehouse, statement, into)


def run_script(warehouse: Warehouse, script: str) -> list[StatementResult]:
    """Run semicolon-separated statements sequentially as ``run_sql`` does, continuing after failures."""
    warehouse.offer()
    results = []
    for statement in split_statements(script):
        start_time = time.perf_counter()
        rows = None
        error = None
        try:
            rows = _run_statement(warehouse, statement)
        except (
            PySparkException,
            Py4JJavaError,
            MissingTableError,
            ValueError,
            OSError,
        ) as exc:
            error = exc
        results.append(
            StatementResult(statement, time.perf_counter() - start_time, rows, error)
        )
    return results


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = LAND_AND_SEA_BY_DAY_SQL
) -> DataFrame:
    """Register the input tables as the raw tables, build the marts from them, and run ``statement``."""
    warehouse = Warehouse(spark, new_scratch_folder(spark, "warehouse"))
    inputs = {
        RAW_STATIONS: "surface_stations",
        RAW_SURFACE: "surface_obs",
        RAW_MARINE: "marine_obs",
    }
    raw_dfs = {
        table: read_table(spark, data_dir, name) for table, name in inputs.items()
    }
    for table, name in inputs.items():
        warehouse.link(table, table_path(data_dir, name), raw_dfs[table].schema)
    run_concurrently(
        spark,
        lambda: marts.build_surface_daily(
            warehouse, raw_dfs[RAW_SURFACE], raw_dfs[RAW_STATIONS]
        ),
        lambda: marts.build_marine_daily(warehouse, raw_dfs[RAW_MARINE]),
    )
    marts.build_annual_trend(warehouse)
    return run_sql(warehouse, statement)


def sql_write_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the marine readings with a DDL/DML script and return the resulting table."""
    warehouse = Warehouse(spark, new_scratch_folder(spark, "warehouse"))
    warehouse.link(
        RAW_MARINE,
        table_path(data_dir, "marine_obs"),
        read_table(spark, data_dir, "marine_obs").schema,
    )
    run_script(warehouse, CORRECT_SEA_READINGS_SQL)
    return warehouse.read("analytics.sea_fixed").withColumnsRenamed(
        {"해수면 온도": "sea_temp", "기온": "air_temp"}
    )


def _run_statement(
    warehouse: Warehouse, statement: str, into: str | None = None
) -> DataFrame:
    with logged(" ".join(statement.split())), session_settings(
        warehouse.spark, _ANSI_QUOTING_SETTINGS
    ):
        result = execute(warehouse, statement)
        if into is not None:
            return warehouse.replace(into, result)
        return truncate_lineage(result) if result.columns else result
