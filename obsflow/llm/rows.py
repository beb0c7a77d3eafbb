"""Shared column helpers for document keys, pass-through columns and let bindings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, struct, transform, xxhash64


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null composite key that distinguishes documents even when IDs are duplicated or null.

    The key sorts by ``id``, with nulls last. Rows share a key only if they have the same ID and text.
    """
    return struct(
        col(id_col).isNull().alias("anonymous"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("digest"),
    )


def pack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, then append the given columns."""
    return df.select(struct("*").alias("row"), *_alias_columns(columns))


def unpack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the struct created by ``pack_row`` and append the given columns, replacing any with the same name."""
    row = col("row").dropFields(*columns) if columns else col("row")
    return df.select(row.alias("row"), *_alias_columns(columns)).select(
        "row.*", *columns
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it for every array element."""
    return transform(array(value), lambda bound: func(bound))[0]


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
