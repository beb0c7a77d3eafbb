"""Read folders of small CSV snapshots, each with its own header.

Spark's CSV reader applies one file's header to every file in a scan, which silently swaps reordered
columns. Each snapshot holds a single report, so it is instead read whole and parsed with column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    expr,
    get,
    regexp_extract,
    split,
    substring_index,
    transform,
    when,
)

from obsflow.functions.csv_text import (
    split_fields,
    strip_byte_order_mark,
    normalize_line_endings,
)
from obsflow.sources.files import find_files, get_glob_base, qualify_path, read_files
from obsflow.sources.scratch import materialize


def read_snapshots(
    spark: SparkSession, folders: Sequence[str], *, required: bool = True
) -> DataFrame:
    """Parse the files found by ``read_snapshot_texts`` into ``file_path``, ``names`` and ``records``."""
    return split_csv_files(read_snapshot_texts(spark, folders, required=required))


def read_snapshot_texts(
    spark: SparkSession, folders: Sequence[str], *, required: bool = True
) -> DataFrame:
    """Return ``file_path`` and ``file_text`` for the ``*.csv`` files directly in ``folders``.

    Folders may be glob patterns. Empty files and names starting with ``_`` or ``.`` are included.
    Raises ``FileNotFoundError`` if ``required`` is set and no files match.
    """
    listing_df = find_files(
        spark, folders, "*.csv", missing_ok=not required and len(folders) == 1
    )
    if required and (listing_df := materialize(listing_df, "listing")).isEmpty():
        raise FileNotFoundError(f"No CSV files in {', '.join(folders)}")
    return read_files(listing_df, get_glob_base(qualify_path(spark, folders[0])))


def parse_header_names(file_text: Column) -> Column:
    """Return the same header ``names`` as ``split_csv_files`` without parsing the rest of the file."""
    first_line = regexp_extract(file_text, r"\A\ufeff?+(?:\r?\n)*+([^\n]*+\n?)", 1)
    header = substring_index(normalize_line_endings(first_line), "\n", 1)
    return when(header != "", split_fields(header)).otherwise(array())


def split_csv_files(files_df: DataFrame) -> DataFrame:
    """Replace ``file_text`` with the header ``names`` and the ``records`` parsed from the data lines.

    A leading byte-order mark and empty lines are ignored. A file with no lines has an empty ``names`` array.
    """
    text = normalize_line_endings(strip_byte_order_mark(col("file_text")))
    return files_df.withColumn("lines", array_remove(split(text, "\n"), "")).select(
        *(name for name in files_df.columns if name != "file_text"),
        coalesce(split_fields(get("lines", 0)), array()).alias("names"),
        transform(expr("slice(lines, 2, size(lines))"), split_fields).alias("records"),
    )


def extract_snapshot_feed(file_path: Column) -> Column:
    """Extract the feed from a ``<collector>/<feed>/<name>.csv`` path. Any other path gives an empty string."""
    return regexp_extract(file_path, r"^[^/]+/(surface|marine)/[^/]+\.csv\z", 1)
