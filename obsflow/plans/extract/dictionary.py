"""Build a data dictionary from the field descriptions in API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    format_string,
    inline,
    lit,
    regexp_extract,
    sort_array,
    struct,
    transform,
    trim,
)

from obsflow.operators.reports import (
    OBSERVATION_FEEDS,
    arrival_order,
    parse_valid_reports,
)
from obsflow.sources.files import write_files
from obsflow.sources.scratch import materialize, new_scratch_folder
from obsflow.sources.tables import read_text_table

# Captures the ordinal, field and description of an entry such as "11. TA_AVG : mean temperature (C)".
_ENTRY_PATTERN = r"(?s)^(\d{1,9})\. +([^ \t:]+) *:(.*)"
_ENTRY_COLUMNS = ["feed", "ordinal", "field", "description"]


def refresh_dictionary(api_responses: DataFrame, folder: str) -> DataFrame:
    """Return each distinct field description in valid reports, with the number of ``reports`` containing it.

    ``is_current`` marks the entries in the feed's latest report that has any entries. Current entries are
    written to ``<folder>/<feed>/fields.txt``; reports without entries do not affect that file.
    """
    # Nearly all reports repeat the same comment block, so deduplicate the blocks before parsing them.
    comment_blocks = (
        parse_valid_reports(api_responses, OBSERVATION_FEEDS)
        .groupBy("feed", "descriptions")
        .agg(count("*").alias("reports"), F.max(arrival_order()).alias("last_seen"))
    )
    parsed_entries = transform(
        F.filter("descriptions", lambda comment: comment.rlike(_ENTRY_PATTERN)),
        lambda entry: struct(
            regexp_extract(entry, _ENTRY_PATTERN, 1).cast("int").alias("ordinal"),
            regexp_extract(entry, _ENTRY_PATTERN, 2).alias("field"),
            trim(regexp_extract(entry, _ENTRY_PATTERN, 3)).alias("description"),
        ),
    )
    entries = (
        comment_blocks.select(
            "feed", "reports", "last_seen", inline(array_distinct(parsed_entries))
        )
        .groupBy(*_ENTRY_COLUMNS)
        .agg(F.sum("reports").alias("reports"), F.max("last_seen").alias("last_seen"))
    )
    entries = materialize(entries, "dictionary")
    latest_per_feed = entries.groupBy("feed").agg(
        F.max("last_seen").alias("latest")
    )  # at most two rows
    dictionary = entries.join(broadcast(latest_per_feed), "feed").select(
        *_ENTRY_COLUMNS,
        "reports",
        (col("last_seen") == col("latest")).alias("is_current"),
    )
    write_files(_render_dictionary_files(dictionary.filter("is_current")), folder)
    return dictionary


def field_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field descriptions from all stored surface and marine reports."""
    return refresh_dictionary(
        read_text_table(spark, data_dir, "api_responses"),
        new_scratch_folder(spark, "fields"),
    )


def _render_dictionary_files(current_entries: DataFrame) -> DataFrame:
    """Render one file per feed. Its entries all come from one report, which bounds the collected list."""
    line = format_string("%d. %s : %s\n", "ordinal", "field", "description")
    lines = sort_array(collect_list(struct("ordinal", line.alias("line"))))["line"]
    return (
        current_entries.groupBy("feed")
        .agg(array_join(lines, "").alias("content"))
        .select(concat("feed", lit("/fields.txt")).alias("path"), "content")
    )
