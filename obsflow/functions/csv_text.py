"""Parse and serialize CSV lines whose field count is not known in advance.

``from_csv`` requires a schema and pads or truncates lines to fit it, but here each file has its own header and a
field count mismatch must be reported as a data quality issue. Dialect: one record per line, comma-delimited, with
optional double quotes and ``""`` as an escaped quote. An unclosed quote extends to the end of the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf',((?:"{_QUOTED_TEXT})?+[^,]*+)'
_CLOSED_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte-order mark (BOM), if present."""
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def normalize_line_endings(text: Column) -> Column:
    """Convert CRLF line endings to LF."""
    return replace(text, lit("\r\n"), lit("\n"))


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Only lines that contain a quote take the slower regex path."""

    def unquote(field: Column) -> Column:
        content, suffix = (
            regexp_extract(field, f'(?s)^"({_QUOTED_TEXT})"?(.*)', group)
            for group in (1, 2)
        )
        unescaped = concat(replace(content, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA))
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ",")
    )


def has_unclosed_quote(line: Column) -> Column:
    """Return true if the line ends inside a quoted field."""
    return line.contains('"') & line.rlike(rf'^(?:{_CLOSED_FIELD},)*+"{_QUOTED_TEXT}\z')


def to_csv_line(fields: Column) -> Column:
    """Serialize an array of strings as a CSV line, writing nulls as empty fields and quoting only where needed."""

    def quote(field: Column) -> Column:
        escaped = replace(field, lit('"'), lit('""'))
        return when(
            field.rlike('[",\r]'), concat(lit('"'), escaped, lit('"'))
        ).otherwise(field)

    return (
        # Quote a single empty field so that readers do not skip it as a blank line.
        when(fields == array(lit("")), lit('""'))
        .when(
            array_join(fields, "").rlike('[",\r]'),
            array_join(transform(fields, quote), ",", ""),
        )
        .otherwise(array_join(fields, ",", ""))
    )


def to_csv_document(header: Column, records: Column) -> Column:
    """Serialize a header and records as CSV file content, truncating each record to the header's field count."""
    lines = transform(
        records, lambda values: to_csv_line(F.slice(values, 1, size(header)))
    )
    return concat(concat_ws("\n", to_csv_line(header), lines), lit("\n"))
