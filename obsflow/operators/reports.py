"""Parse the service's text reports with column expressions.

A report consists of data lines surrounded by comment lines, which contain the column names. Lines end in LF or
CRLF, tokens are separated by spaces and tabs, and a comment's tokens follow its leading ``#`` and spaces.

surface
    Four header comments, one comment per field (its second token is the name), five more comments, the
    comma-separated data, and one footer comment.
marine
    The third-last and second-last comments hold names and units, which are combined as ``name_unit``. In data
    lines, commas are ignored and the first and last tokens (platform type and terminator) are dropped.
    Optional field descriptions start at the sixth comment.
stations
    Any line that contains ``#`` is a comment. Names and units are combined as in the marine feed, but a unit
    containing ``-`` is a placeholder and is omitted. The tokens of a data line are its values.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from obsflow.functions.csv_text import to_csv_document, normalize_line_endings
from obsflow.functions.evaluation import with_pushdown_barrier


def _split_words_sql(text_expr: str) -> str:
    return rf"regexp_extract_all({text_expr}, r'[^ \t]+', 0)"


def _slice_sql(array_expr: str, start: int | str, drop_last: int) -> str:
    """Return SQL that slices an array from ``start``, omitting the final ``drop_last`` items; empty if too short."""
    return f"slice({array_expr}, {start}, greatest(size({array_expr}) - {drop_last} - {start} + 1, 0))"


def _paired_names_sql(combine_expr: str) -> str:
    """Return SQL that combines each ``name`` with its ``unit``, truncated to the shorter header comment."""
    names, units = (
        _split_words_sql(f"coalesce(try_element_at(comments, {index}), '')")
        for index in (-3, -2)
    )
    return f"array_compact(zip_with({names}, {units}, (name, unit) -> {combine_expr}))"


@dataclass(frozen=True)
class _ReportFormat:
    """A feed's report format, as SQL expressions over ``text`` and the ``comments`` extracted from it."""

    required_name: str
    comments: str
    names: str
    data_lines: str
    values_of_line: str
    descriptions: str


_LEADING_COMMENTS = r"regexp_extract_all(text, r'(?dm)^#[# ]*+(.*)')"

_FORMATS = {
    "surface": _ReportFormat(
        required_name="'TM'",
        comments=_LEADING_COMMENTS,
        names=(
            f"transform({_slice_sql('comments', 5, 6)},"
            r" entry -> regexp_extract(entry, r'^[ \t]*+[^ \t]++[ \t]++([^ \t]++)'))"
        ),
        data_lines=_slice_sql(r"split(text, '\n')", "greatest(size(comments), 1)", 1),
        values_of_line="split(line, ',')",
        descriptions=_slice_sql("comments", 5, 6),
    ),
    "marine": _ReportFormat(
        required_name="'TM_KST'",
        comments=_LEADING_COMMENTS,
        names=_paired_names_sql("concat(name, '_', unit)"),
        data_lines=r"regexp_extract_all(text, r'(?dm)^(?!#)[ \t]*+.++', 0)",
        values_of_line=_split_words_sql(
            r"regexp_extract(trim(BOTH ' \t' FROM replace(line, ',', '')), r'(?s)^[^ \t]++(.*)[ \t]')"
        ),
        descriptions=_slice_sql("comments", 6, 3),
    ),
    "stations": _ReportFormat(
        required_name="'STN_ID'",
        comments=r"regexp_extract_all(text, r'(?dm)^(?=[^#\n]*+#)[# ]*+(.*)')",
        names=_paired_names_sql(
            "if(contains(unit, '-'), name, concat(name, '_', unit))"
        ),
        data_lines=r"regexp_extract_all(text, r'(?dm)^[ \t]*+[^#\n]++$', 0)",
        values_of_line=_split_words_sql("line"),
        descriptions="cast(array() AS array<string>)",
    ),
}

FEEDS = tuple(_FORMATS)
OBSERVATION_FEEDS = ("surface", "marine")
FAILURE_REASONS = (
    "no_answer",
    "http_error",
    "no_header",
    "repeated_name",
    "short_line",
)


def parse_reports(responses: DataFrame, feeds: Collection[str] = FEEDS) -> DataFrame:
    """Parse the responses (``feed``, ``status``, ``body``) for ``feeds``, returning one row per response.

    Adds ``names``, ``records`` (the values of each data line, including extra values), ``descriptions``
    (the comments that describe fields) and ``reason``. The reason is null for a valid report, and otherwise
    the first of ``FAILURE_REASONS`` that applies. A short line invalidates the whole report, because there is
    no way to tell which of its values is missing.
    """

    def get_format_sql(attr_name: str) -> str:
        if len(feeds) == 1:
            return getattr(_FORMATS[next(iter(feeds))], attr_name)
        return f"CASE feed {' '.join(f'WHEN {feed!r} THEN {getattr(_FORMATS[feed], attr_name)}' for feed in feeds)} END"

    reason = expr(f"""
        CASE WHEN status IS NULL THEN 'no_answer'
             WHEN status >= 400 THEN 'http_error'
             WHEN array_contains(names, '') OR NOT array_contains(names, {get_format_sql("required_name")})
                 THEN 'no_header'
             WHEN size(array_distinct(names)) < size(names) THEN 'repeated_name'
             WHEN exists(records, record -> size(record) < size(names)) THEN 'short_line'
        END""")
    return (
        responses.filter(col("feed").isin(*feeds))
        .withColumn("text", normalize_line_endings(coalesce("body", lit(""))))
        .withColumn(
            "text",
            expr(r"if(endswith(text, '\n'), substr(text, 1, length(text) - 1), text)"),
        )
        .withColumn("comments", expr(get_format_sql("comments")))
        .selectExpr(
            *responses.columns,
            f"{get_format_sql('names')} AS names",
            f"transform({get_format_sql('data_lines')}, line -> {get_format_sql('values_of_line')}) AS records",
            f"{get_format_sql('descriptions')} AS descriptions",
        )
        .withColumn("reason", with_pushdown_barrier(reason))
    )


def parse_valid_reports(
    responses: DataFrame, feeds: Collection[str] = FEEDS
) -> DataFrame:
    """Parse the responses and keep only the valid reports."""
    return parse_reports(responses, feeds).filter(is_valid_report())


def is_valid_report() -> Column:
    """Return a predicate that is true for a parsed report with no failure reason."""
    return col("reason").isNull()


def arrival_order() -> Column:
    """Return a sort key that orders responses by fetch time, with the response ID as tiebreaker."""
    return struct("fetched_at", "response_id")


def report_to_csv() -> Column:
    """Serialize a parsed report as CSV text, using the report's own header."""
    return to_csv_document(col("names"), col("records"))
