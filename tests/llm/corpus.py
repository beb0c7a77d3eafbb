"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "ri", "so", "we"],
    "bb": ["sch", "ung", "ber", "ein", "ü", "keit", "zwa", "pf"],
    "cc": ["при", "вет", "мир", "ска", "да", "но", "щи", "ёж"],
}
# Intermediate column names used by the operators, which input columns could collide with.
INTERNAL_COLUMN_NAMES = "row doc id copy count salt hash found unit size cuts result task first partition cell vector v".split()


def random_words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def random_text(rng: random.Random, count: int, lang: str = "aa") -> str:
    return " ".join(random_words(rng, count, lang))


def sentences(rng: random.Random, count: int, length: int = 8) -> list[str]:
    return [f"{random_text(rng, length).capitalize()}." for _ in range(count)]


def documents(spark, rows: Iterable[tuple], *extra_columns: str) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any extra string columns."""
    schema = ", ".join(
        ["doc_id long", *(f"{name} string" for name in ("text", *extra_columns))]
    )
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(lit(f"own {name}").alias(name) for name in [*INTERNAL_COLUMN_NAMES, "a.b"]),
    )


def assert_colliding_columns_preserved(result_df: DataFrame) -> None:
    rows = [row.asDict() for row in result_df.collect()]
    assert rows and all(
        row[name] == f"own {name}"
        for row in rows
        for name in [*INTERNAL_COLUMN_NAMES, "a.b"]
    )
