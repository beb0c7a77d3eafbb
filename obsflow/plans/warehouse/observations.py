"""Parse stored API responses into the observation tables read by the audit, statistics and streaming jobs.

Unlike the raw tables, these keep the fetch timestamp, which distinguishes a revision from a duplicate, and
marine readings keep minute precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.operators.field_types import convert_fields
from obsflow.operators.records import bind_by_name
from obsflow.operators.reports import parse_valid_reports
from obsflow.schemas import MARINE_BY_MINUTE, SURFACE, Layout
from obsflow.sources.checked import ValidatedTable
from obsflow.sources.scratch import new_scratch_folder
from obsflow.sources.tables import read_text_table


def load_observations(
    responses_df: DataFrame, layout: Layout, table: ValidatedTable
) -> DataFrame:
    """Overwrite ``table`` with the typed records of all valid reports, including ``fetched_at``, and return them."""
    reports_df = parse_valid_reports(responses_df, [layout.feed])
    records_df = bind_by_name(reports_df, layout.fields, "response_id", "fetched_at")
    validated_df = convert_fields(
        records_df, layout, "response_id", "row_no", "`values`", "fetched_at"
    )
    return table.load(validated_df, [*layout.names, "fetched_at"])


def surface_reports_to_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every fetched version of each surface station-day from the stored API responses."""
    return _load_from_stored_responses(spark, data_dir, SURFACE)


def marine_reports_to_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every fetched version of each marine reading from the stored API responses."""
    return _load_from_stored_responses(spark, data_dir, MARINE_BY_MINUTE)


def _load_from_stored_responses(
    spark: SparkSession, data_dir: str, layout: Layout
) -> DataFrame:
    table = ValidatedTable(spark, new_scratch_folder(spark, "observations"))
    return load_observations(
        read_text_table(spark, data_dir, "api_responses"), layout, table
    )
