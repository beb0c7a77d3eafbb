"""Column expressions for file names and paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    replace,
    sha2,
    substr,
    url_decode,
    when,
)


def safe_file_name(text: Column) -> Column:
    """Return the text unchanged if it is a safe, non-hidden file name, otherwise its SHA-256 hash."""
    return when(text.rlike(r"^[A-Za-z0-9][\w-]{0,62}\z"), text).otherwise(
        sha2(text, 256)
    )


def escape_path(path: Column) -> Column:
    """Percent-encode ``%`` and the directory names ``.`` and ``..``, which file systems reserve."""
    return regexp_replace(
        replace(path, lit("%"), lit("%25")), r"(?<![^/])\.(?=\.?/)", "%2E"
    )


def unescape_path(path: Column) -> Column:
    """Decode a percent-encoded path."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def relative_path(path: Column, root: str) -> Column:
    """Return the path relative to the ``root`` directory."""
    return substr(path, lit(len(root.rstrip("/")) + 2))
