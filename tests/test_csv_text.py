"""Tests for the CSV dialect, compared against Python's ``csv`` reader. The malformed lines are synthetic."""

from __future__ import annotations

import csv
import itertools

import pyarrow as pa
from pyspark.sql.functions import col, expr

from obsflow.functions.csv_text import has_unclosed_quote, to_csv_line, split_fields


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(1, max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def test_split_fields_matches_csv_module_for_all_short_lines(spark):
    lines_df = spark.createDataFrame(pa.table({"line": generate_all_strings('a,"', 7)}))
    line = col("line")
    for text, fields, is_unclosed in lines_df.select(
        line, split_fields(line), has_unclosed_quote(line)
    ).collect():
        assert fields == next(csv.reader([text])), text
        # An unclosed quote makes csv.reader treat the next line as part of the same record.
        assert is_unclosed == (
            len(list(csv.reader([f"{text}\n", "next\n"]))) == 1
        ), text


def test_fields_round_trip_through_csv_line(spark):
    values = ["", *generate_all_strings('가," \r', 2)]
    records = [[value] for value in values] + [
        list(pair) for pair in itertools.product(values, repeat=2)
    ]
    lines_df = spark.createDataFrame(pa.table({"fields": records})).withColumn(
        "line", to_csv_line(col("fields"))
    )
    for fields, line, parsed_fields in lines_df.withColumn(
        "again", split_fields(col("line"))
    ).collect():
        assert line and parsed_fields == fields


def test_long_quoted_field_is_not_truncated(spark):
    line = expr("""concat('1,"', repeat('a"",', 200000))""")
    fields, is_unclosed = (
        spark.range(1).select(split_fields(line), has_unclosed_quote(line)).first()
    )
    assert is_unclosed and fields == ["1", 'a",' * 200_000]
