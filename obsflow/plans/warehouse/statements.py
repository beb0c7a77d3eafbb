"""Route DDL and DML statements through the warehouse so that each write is atomic.

Spark writes to a table's files in place, deleting them first on overwrite, and does not support REPLACE, UPDATE or
DELETE on Parquet tables. This module therefore parses a statement's leading keywords to identify the operation and
target table. Queries, predicates, expressions and column lists are passed to Spark unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame

from obsflow.sources.catalog import MissingTableError, Warehouse

_QUOTED_OR_COMMENT = re.compile(
    r"""\b[rR]'[^']*'|'(?:\\.|[^'\\])*'|"[^"]*"|`[^`]*`|(?P<comment>--(?:\\\n|[^\r\n])*|/\*.*?\*/)""",
    re.DOTALL,
)
_IDENTIFIER_PATTERN = r'(?:\w+|(?:"_*")+|(?:`_*`)+)'
_TABLE_PATTERN = rf"(?P<table>(?>{_IDENTIFIER_PATTERN}(?:\.{_IDENTIFIER_PATTERN})*))"
_ALIAS_PATTERN = rf"(?P<alias>\s+(?:AS\s+)?(?!SET\b|WHERE\b){_IDENTIFIER_PATTERN})?"
_WHERE_PATTERN = r"(?:\s*\bWHERE\b(?P<condition>.+))?"
# Statements that do not modify stored tables and are passed to Spark unchanged.
_PASSTHROUGH_PATTERN = (
    r"(?:\(|(?:SELECT|WITH|FROM|VALUES|TABLE|SHOW|DESC|DESCRIBE|EXPLAIN|USE|SET|RESET|DECLARE|REFRESH)\b"
    r"|CREATE\s+(?:OR\s+REPLACE\s+)?TEMP(?:ORARY)?\s+(?:VIEW|FUNCTION)\b|DROP\s+(?:VIEW|TEMPORARY)\b).*"
)
_INSERT_PATTERN = (
    r"\bINSERT\s+(?:(?P<overwrite>OVERWRITE)(?:\s+INTO)?|INTO)\s+(?:TABLE\s+)?"
)

StatementParts = dict[str, str]


class UnsupportedStatementError(ValueError):
    """Raised before execution for a statement that could bypass the warehouse and modify stored files directly."""


def split_statements(script: str) -> list[str]:
    """Split a script into statements on semicolons outside quotes and comments."""
    statements = _split_on_separator(script, _mask_quotes_and_comments(script), ";")
    return [
        statement.strip()
        for statement in statements
        if _mask_quotes_and_comments(statement).strip()
    ]


def execute(warehouse: Warehouse, statement: str) -> DataFrame:
    """Execute a single statement. Writes are committed eagerly and return an empty DataFrame."""
    statements = split_statements(statement)
    if len(statements) != 1:
        raise UnsupportedStatementError(
            f"Expected one statement, but got {len(statements)}"
        )
    statement, masked_sql = statements[0], _mask_nested_sql(statements[0])
    for pattern, handler in _WRITE_HANDLERS:
        if match := _match_statement(pattern, masked_sql):
            handler(
                warehouse,
                {
                    name: statement[slice(*match.span(name))]
                    for name in match.groupdict()
                },
            )
            return warehouse.spark.range(0).drop("id")
    if not _match_statement(_PASSTHROUGH_PATTERN, masked_sql):
        raise UnsupportedStatementError(
            "Only queries and the plain forms of CREATE [OR REPLACE] TABLE, INSERT, UPDATE, DELETE, TRUNCATE and "
            f"DROP TABLE can run, not: {' '.join(statement.split()[:6])} ..."
        )
    return warehouse.spark.sql(statement)


def _execute_create(warehouse: Warehouse, parts: StatementParts) -> None:
    table_name = _qualify_table_name(warehouse, parts)
    if warehouse.has(table_name) and not parts["replace"]:
        if parts["if_not_exists"]:
            return
        raise ValueError(
            f"Table {table_name} exists already; use CREATE OR REPLACE TABLE"
        )
    empty_table_sql = f"SELECT s.* FROM (SELECT CAST(NULL AS STRUCT<{parts['columns']}\n>) AS s) LIMIT 0"
    warehouse.replace(
        table_name,
        warehouse.spark.sql(
            f"({parts['query']}\n)" if parts["query"] else empty_table_sql
        ),
    )


def _execute_insert(warehouse: Warehouse, parts: StatementParts) -> None:
    targets_directory = parts["table"].upper() in ("DIRECTORY", "LOCAL")
    if targets_directory or _match_statement(
        rf".*{_INSERT_PATTERN}.*", _mask_nested_sql(parts["source"])
    ):
        raise UnsupportedStatementError(
            "An INSERT must write to exactly one warehouse table"
        )

    def insert_into_staging(staging_table: str) -> None:
        warehouse.spark.sql(
            f"{parts['before']} INSERT INTO {staging_table} {parts['source']}"
        )

    warehouse.insert(
        _require_existing_table(warehouse, parts),
        insert_into_staging,
        overwrite=bool(parts["overwrite"]),
    )


def _execute_update(warehouse: Warehouse, parts: StatementParts) -> None:
    table_name = _require_existing_table(warehouse, parts)
    fields = {
        field.name.lower(): field for field in warehouse.spark.table(table_name).schema
    }
    set_exprs = {}
    for assignment in _split_on_separator(
        parts["assignments"], _mask_nested_sql(parts["assignments"]), ","
    ):
        match = _match_statement(
            rf"(?:{_IDENTIFIER_PATTERN}\.)?(?P<column>{_IDENTIFIER_PATTERN})\s*=(?P<value>.+)",
            _mask_nested_sql(assignment),
        )
        column = (
            match
            and _unquote_identifier(assignment[slice(*match.span("column"))]).lower()
        )
        if column not in fields or column in set_exprs:
            raise ValueError(
                f"Expected each column of {table_name} to be set at most once, not: {assignment.strip()}"
            )
        set_exprs[column] = assignment[match.start("value") :]

    def build_select_expr(column: str) -> str:
        quoted_col = "`" + fields[column].name.replace("`", "``") + "`"
        if column not in set_exprs:
            return quoted_col
        new_value = (
            f"CAST(({set_exprs[column]}\n) AS {fields[column].dataType.simpleString()})"
        )
        return f"CASE WHEN ({parts['condition'] or 'true'}\n) THEN {new_value} ELSE {quoted_col} END AS {quoted_col}"

    updated_rows_sql = f"SELECT {', '.join(map(build_select_expr, fields))} FROM {table_name} {parts['alias']}"
    warehouse.replace(table_name, warehouse.spark.sql(updated_rows_sql))


def _execute_delete(warehouse: Warehouse, parts: StatementParts) -> None:
    table_name = _require_existing_table(warehouse, parts)
    condition = parts.get("condition") or "true"
    remaining_rows_sql = f"SELECT * FROM {table_name} {parts.get('alias', '')} WHERE ({condition}\n) IS NOT TRUE"
    warehouse.replace(table_name, warehouse.spark.sql(remaining_rows_sql))


def _execute_drop(warehouse: Warehouse, parts: StatementParts) -> None:
    if warehouse.has(_qualify_table_name(warehouse, parts)) or not parts["if_exists"]:
        warehouse.drop(_require_existing_table(warehouse, parts))


_WRITE_HANDLERS: list[tuple[str, Callable[[Warehouse, StatementParts], None]]] = [
    (
        rf"CREATE\s+(?P<replace>OR\s+REPLACE\s+)?TABLE\s+(?P<if_not_exists>IF\s+NOT\s+EXISTS\s+)?{_TABLE_PATTERN}\s*"
        r"(?:\((?P<columns>_+)\)(?:\s*USING\s+PARQUET)?|(?:USING\s+PARQUET\s+)?AS\b(?P<query>.+))",
        _execute_create,
    ),
    (
        rf"(?P<before>(?:(?:WITH|FROM)\b.*?)?){_INSERT_PATTERN}{_TABLE_PATTERN}(?P<source>.+)",
        _execute_insert,
    ),
    (
        rf"UPDATE\s+{_TABLE_PATTERN}{_ALIAS_PATTERN}\s+SET\b(?P<assignments>.+?){_WHERE_PATTERN}",
        _execute_update,
    ),
    (
        rf"DELETE\s+FROM\s+{_TABLE_PATTERN}{_ALIAS_PATTERN}{_WHERE_PATTERN}",
        _execute_delete,
    ),
    (rf"TRUNCATE\s+(?:TABLE\s+)?{_TABLE_PATTERN}", _execute_delete),
    (rf"DROP\s+TABLE\s+(?P<if_exists>IF\s+EXISTS\s+)?{_TABLE_PATTERN}", _execute_drop),
]


def _qualify_table_name(warehouse: Warehouse, parts: StatementParts) -> str:
    table_name = ".".join(map(_unquote_identifier, parts["table"].lower().split(".")))
    return (
        table_name
        if "." in table_name
        else f"{warehouse.spark.catalog.currentDatabase()}.{table_name}"
    )


def _require_existing_table(warehouse: Warehouse, parts: StatementParts) -> str:
    table_name = _qualify_table_name(warehouse, parts)
    if not warehouse.has(table_name):
        raise MissingTableError(f"There is no table {table_name} in {warehouse.folder}")
    return table_name


def _unquote_identifier(word: str) -> str:
    return (
        word[1:-1].replace(2 * word[0], word[0])
        if word.startswith(('"', "`"))
        else word
    )


def _match_statement(pattern: str, masked_sql: str) -> re.Match | None:
    return re.fullmatch(rf"\s*{pattern}\s*", masked_sql, re.IGNORECASE | re.DOTALL)


def _mask_quotes_and_comments(sql: str) -> str:
    """Replace comments with spaces and quoted text with underscores, preserving character offsets."""

    def mask_match(match: re.Match) -> str:
        text = match[0]
        if text.startswith("/*") and "/*" in text[2:]:
            raise UnsupportedStatementError("Comments may not be nested")
        return (
            " " * len(text)
            if match["comment"]
            else text[-1] + "_" * (len(text) - 2) + text[-1]
        )

    return _QUOTED_OR_COMMENT.sub(mask_match, sql)


def _mask_nested_sql(sql: str) -> str:
    """Like ``_mask_quotes_and_comments``, but also mask text inside parentheses, leaving only top-level tokens."""
    depth, masked_chars = 0, []
    for char in _mask_quotes_and_comments(sql):
        depth -= char == ")"
        if depth < 0:
            raise UnsupportedStatementError(
                "The statement closes a parenthesis that it never opened"
            )
        masked_chars.append("_" if depth else char)
        depth += char == "("
    return "".join(masked_chars)


def _split_on_separator(sql: str, masked_sql: str, separator: str) -> list[str]:
    boundaries = [
        -1,
        *(index for index, char in enumerate(masked_sql) if char == separator),
        len(sql),
    ]
    return [sql[start + 1 : end] for start, end in pairwise(boundaries)]
