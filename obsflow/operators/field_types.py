"""Validate a record's string values against their declared types and cast them.

Spark's casts and CSV parser are too permissive for this: they accept " 1", "1d", "0x1p3" and "NaN" as numbers.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from obsflow.schemas import Layout

# The accepted format for each type, and the reject reason for a field that does not match it.
_TYPE_PATTERNS = {
    "date": r"(?!0000)\d{8}",
    "timestamp_ntz": r"(?!0000)\d{12}",
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
}
_REJECT_REASONS = {
    "date": "date",
    "timestamp_ntz": "date",
    "bigint": "integer",
    "double": "number",
}

# Common formats, including the empty string, that cannot overflow or represent an invalid date.
_FAST_PATH_DATE = r"[12]\d{3}(?!0229|0230)(?:0[1-9]|1[0-2])(?:0[1-9]|[12]\d|30)"
_FAST_PATH_PATTERNS = {
    "date": rf"(?:{_FAST_PATH_DATE})?+",
    "timestamp_ntz": rf"(?:{_FAST_PATH_DATE}(?:[01]\d|2[0-3])[0-5]\d)?+",
    "bigint": r"\d{0,18}+",
    "double": r"(?:-?+\d{1,99}+\.?+\d{0,99}+)?+",
    "string": r"[^,]*+",
}


def convert_fields(records: DataFrame, layout: Layout, *columns: str) -> DataFrame:
    """Cast a bound record's ``texts`` to typed columns, keeping ``columns`` and adding ``reason`` and ``field_no``.

    The last two are null for a valid record; see ``misfit_reason`` and ``misfit_position``.
    """
    fields = layout.fields
    cast_exprs = [
        f"{_try_cast_sql(f'get(texts, {index})', field.type)} AS {field.name}"
        for index, field in enumerate(fields)
    ]
    return records.selectExpr(
        *columns, *cast_exprs, f"{misfit_position(layout)} AS misfit"
    ).selectExpr(
        "* EXCEPT (misfit)",
        f"{misfit_reason(layout)} AS reason",
        "if(misfit > 0, misfit, NULL) AS field_no",
    )


def misfit_position(layout: Layout) -> str:
    """Return SQL for the 1-based position of the first value in ``texts`` that fails type validation.

    The result is 0 if all values are valid, and null unless there is exactly one value per field.
    """
    # Fast path: one regex match validates most records, and only the rest are checked field by field. An embedded
    # comma cannot cause a false match, because the pattern allows only the commas between fields.
    fast_path_pattern = ",".join(
        _FAST_PATH_PATTERNS[field.type] for field in layout.fields
    )
    type_checks = " ".join(
        f"WHEN '{sql_type}' THEN {matches_type_sql('text', sql_type)}"
        for sql_type in _TYPE_PATTERNS
    )
    types = _sql_array(field.type for field in layout.fields)
    valid_flags = f"zip_with(texts, {types}, (text, kind) -> text IS NULL OR CASE kind {type_checks} ELSE true END)"
    return rf"""CASE WHEN size(texts) IS DISTINCT FROM {len(layout.fields)} THEN NULL
                     WHEN array_join(texts, ',', '') RLIKE r'^{fast_path_pattern}\z' THEN 0
                     ELSE int(array_position({valid_flags}, false)) END"""


def misfit_reason(layout: Layout) -> str:
    """Return SQL for the reject reason at position ``misfit``: ``shape``, ``date``, ``integer`` or ``number``."""
    reasons = _sql_array(_REJECT_REASONS.get(field.type, "") for field in layout.fields)
    return f"if(misfit IS NULL, 'shape', get({reasons}, misfit - 1))"


def matches_type_sql(text_expr: str, sql_type: str) -> str:
    """Return a SQL predicate for a valid digits-only date or timestamp, 64-bit integer or finite decimal number."""
    cast_expr = _try_cast_sql(text_expr, sql_type)
    is_valid = (
        f"abs({cast_expr}) < double('inf')"
        if sql_type == "double"
        else f"{cast_expr} IS NOT NULL"
    )
    return rf"({text_expr} RLIKE r'^{_TYPE_PATTERNS[sql_type]}\z' AND {is_valid})"


def _try_cast_sql(text_expr: str, sql_type: str) -> str:
    iso_date = f"concat(substr({text_expr}, 1, 4), '-', substr({text_expr}, 5, 2), '-', substr({text_expr}, 7, 2))"
    iso_exprs = {
        "date": iso_date,
        "timestamp_ntz": f"concat({iso_date}, ' ', substr({text_expr}, 9, 2), ':', substr({text_expr}, 11))",
    }
    return f"try_cast({iso_exprs.get(sql_type, text_expr)} AS {sql_type})"


def _sql_array(values: Iterable[str]) -> str:
    return f"array({', '.join(map(repr, values))})"
