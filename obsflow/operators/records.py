"""Map arrays of string values to named columns.

A document (a report or a CSV file) is a row with the arrays ``names`` and ``records``. A record is a row
with the array ``values``. Binding adds ``texts``: the values in schema field order, with null for empty
and missing values.

Records are kept as arrays until the final projection. Operating on 56 separate columns would make codegen
emit a method too large for the JVM to compile, which makes a load three times slower.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, size, transform, when

from obsflow.functions.evaluation import typed_literal
from obsflow.schemas import Field


def explode_records(documents: DataFrame, *columns: str) -> DataFrame:
    """Explode ``records`` into one row per record, with ``columns``, a 1-based ``row_no`` and ``values``."""
    # An inner explode makes Catalyst infer a filter for empty arrays, which parses each document two more times.
    return (
        documents.selectExpr(
            *columns, "posexplode_outer(records) AS (row_index, `values`)"
        )
        .filter("row_index IS NOT NULL")
        .selectExpr(*columns, "row_index + 1 AS row_no", "`values`")
    )


def bind_by_name(
    documents: DataFrame, fields: Sequence[Field], *columns: str
) -> DataFrame:
    """Return one row per record, with ``columns``, ``row_no``, ``values``, ``texts`` and ``surplus``.

    Each field maps to the first occurrence of its header. ``surplus`` is the number of values minus the number
    of names. Headers are resolved once per document, so documents with different headers can share one scan.
    """
    headers = typed_literal([field.header for field in fields], "array<string>")
    header_indices = transform(
        headers, lambda header: array_position("names", header).cast("int") - 1
    )
    # Skip reordering when the document already has the expected header.
    indexed_df = documents.withColumns(
        {
            "places": when(col("names") != headers, header_indices),
            "width": size("names"),
        }
    )
    padded_sql = (
        "slice(concat(`values`, array_repeat('', width - size(`values`))), 1, width)"
    )
    reordered_sql = f"if(places IS NULL, {padded_sql}, transform(places, place -> get(`values`, place)))"
    records = explode_records(indexed_df, *columns, "places", "width").selectExpr(
        *columns,
        "row_no",
        "`values`",
        f"{reordered_sql} AS texts",
        "size(`values`) - width AS surplus",
    )
    return _blanks_to_null(records, "texts")


def bind_by_position(records: DataFrame) -> DataFrame:
    """Add ``texts`` to records whose ``values`` are already in field order."""
    return _blanks_to_null(records, "`values`")


def text_column_exprs(fields: Sequence[Field]) -> list[str]:
    """Return SQL expressions that project each element of a bound record's ``texts`` to a named column."""
    return [
        f"get(texts, {index}) AS {field.name}" for index, field in enumerate(fields)
    ]


def _blanks_to_null(records: DataFrame, values_col: str) -> DataFrame:
    nullified_sql = f"transform({values_col}, value -> if(value = '', NULL, value))"
    return records.withColumn(
        "texts",
        expr(f"if(array_contains({values_col}, ''), {nullified_sql}, {values_col})"),
    )
