"""Join helpers that measure one side before broadcasting it, with a fallback when it is too large.

Catalyst relies on compressed size, which is a poor estimate for repetitive text, and it cannot estimate
the selectivity of a filter on an aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat_ws, octet_length

from obsflow.sources.scratch import materialize

BROADCAST_BYTES = 32 * 2**20


def with_join_hint(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it is small, or a sort-merge join hint otherwise.

    In both cases the other side is never broadcast, and adaptive query execution can split its skewed keys.
    """
    materialized_df, size_bytes = _materialize_with_size(df, label)
    return materialized_df.hint(
        "broadcast" if size_bytes <= BROADCAST_BYTES else "merge"
    )


def prefilter(
    df: DataFrame, filter_df: DataFrame, on: Column | list[str], label: str
) -> DataFrame:
    """Semi-join ``df`` with ``filter_df`` if the latter can be broadcast; otherwise return ``df`` unfiltered.

    Use this only for filters that are purely an optimization. Shuffling ``df`` to apply one would cancel out
    the savings and send all rows of a skewed key to one task.
    """
    materialized_df, size_bytes = _materialize_with_size(filter_df, label)
    return (
        df.join(broadcast(materialized_df), on, "left_semi")
        if size_bytes <= BROADCAST_BYTES
        else df
    )


def _materialize_with_size(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize a DataFrame with a flat schema and return it with its estimated uncompressed size in bytes."""
    string_cols = [name for name, sql_type in df.dtypes if sql_type == "string"]
    row_bytes = octet_length(concat_ws("", *string_cols)) + 8 * (len(df.columns) + 1)
    materialized_df = materialize(df, label)
    return materialized_df, materialized_df.agg(F.sum(row_bytes)).first()[0] or 0
