"""Helpers that avoid repeated evaluation of expressions."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, from_json, lit


def with_pushdown_barrier(column: Column) -> Column:
    """Block predicate pushdown through ``column`` so that downstream filters do not recompute it.

    Catalyst pushes a filter below a projection by inlining the projected expressions. For a parser's
    result, that would repeat the whole parse many times per row. Filters on a generator's output are
    not pushed down, and exploding a single-element array yields exactly one row.
    """
    return explode(array(column))


def typed_literal(value: list | dict, ddl: str) -> Column:
    """Build a nested literal of the given DDL type in a single call, which Catalyst constant-folds once."""
    return from_json(lit(json.dumps(value)), ddl)
