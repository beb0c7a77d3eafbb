"""Restore files from archive tables for jobs that read from directories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    create_map,
    expr,
    format_string,
    lit,
    sort_array,
    struct,
)

from obsflow.functions.paths import escape_path
from obsflow.schemas import Layout
from obsflow.sources.files import make_folder, write_files
from obsflow.sources.snapshots import extract_snapshot_feed

LINES_PER_PART = 50_000


def restore_snapshots(snapshot_files_df: DataFrame, feed: str, folder: str) -> str:
    """Restore a feed's snapshots to ``<folder>/<collector>/<feed>/`` and return a glob matching those folders.

    Paths are escaped with ``escape_path`` so that any collector name yields a valid folder name.
    """
    feed_df = snapshot_files_df.filter(extract_snapshot_feed(col("file_path")) == feed)
    make_folder(snapshot_files_df.sparkSession, folder)
    write_files(
        feed_df.withColumns(
            {"path": escape_path(col("file_path")), "content": col("file_text")}
        ),
        folder,
    )
    return f"{folder}/*/{feed}"


def restore_stage(
    stage_lines_df: DataFrame, layouts: Sequence[Layout], folder: str
) -> None:
    """Restore the staged lines of ``layouts`` to CSV files in ``<folder>/<staged name>/``.

    Each batch is split into part files of up to ``LINES_PER_PART`` data lines, each with a header line.
    """
    headers_by_file = create_map(
        *(
            lit(text)
            for layout in layouts
            for text in (layout.staged_name, ",".join(layout.headers))
        )
    )
    part_files_df = (
        stage_lines_df.filter(
            col("file_name").isin([layout.staged_name for layout in layouts])
        )
        .filter("line_no > 1")
        .groupBy("file_name", "batch_id", expr(f"line_no div {LINES_PER_PART} AS part"))
        .agg(sort_array(collect_list(struct("line_no", "line_text"))).alias("lines"))
        .select(
            format_string(
                "%s/batch-%d-part-%d.csv", "file_name", "batch_id", "part"
            ).alias("path"),
            concat_ws(
                "\r\n", headers_by_file[col("file_name")], "lines.line_text", lit("")
            ).alias("content"),
        )
    )
    for layout in layouts:
        make_folder(stage_lines_df.sparkSession, f"{folder}/{layout.staged_name}")
    write_files(part_files_df, folder)
