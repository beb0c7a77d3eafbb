"""Reference implementations of the queries in plain DuckDB SQL, used by the tests to check results.

The statements favour clarity over performance. Each is stored next to its query as ``<query>.sql``.
A ``{{name}}`` placeholder expands to the file ``name.sql`` elsewhere in the package, or to one of the
column lists generated below, which are too long to write by hand.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from obsflow.schemas import MARINE, STATIONS, SURFACE, Layout


def get_plain_sql(name: str) -> str:
    """Return a query's SQL with all placeholders expanded. It expects a view named after each input table."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda placeholder: get_plain_sql(placeholder[1]),
        _pieces()[name],
    ).strip()


def has_plain_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Approximations and ML models have no single correct result."""
    return name in _pieces()


@cache
def _pieces() -> dict[str, str]:
    sql_files = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
    return (
        sql_files
        | _build_column_lists(SURFACE)
        | _build_column_lists(MARINE)
        | _build_column_lists(STATIONS)
    )


def _build_column_lists(layout: Layout) -> dict[str, str]:
    """Build SQL fragments for a layout's headers, types and measures, and projections of ``texts`` in field order."""
    text_exprs = {
        field: f"nullif(texts[{index}], '')"
        for index, field in enumerate(layout.fields, start=1)
    }
    typed_exprs = {
        field: (
            f"strptime({expr}, '%Y%m%d')::date"
            if field.type == "date"
            else f"{expr}::{field.type}"
        )
        for field, expr in text_exprs.items()
    }
    return {
        f"{layout.feed}_headers": repr(layout.headers),
        f"{layout.feed}_types": repr([field.type for field in layout.fields]),
        f"{layout.feed}_measures": ", ".join(layout.measures),
        f"{layout.feed}_as_text": ", ".join(
            f"{expr} AS {field.name}" for field, expr in text_exprs.items()
        ),
        f"{layout.feed}_as_typed": ", ".join(
            f"{expr} AS {field.name}" for field, expr in typed_exprs.items()
        ),
    }
