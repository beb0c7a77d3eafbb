"""Test language profiles against a reference implementation, and predictions on held-out documents."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import regex

from obsflow.llm.language import (
    TextProfiler,
    document_languages,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from obsflow.llm.tables import read_documents
from tests.compare import get_physical_plan, to_sorted_rows
from tests.llm.corpus import (
    SYLLABLES,
    assert_colliding_columns_preserved,
    documents,
    random_text,
    with_colliding_columns,
)


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(7)
    rows = [
        (n, random_text(rng, 40, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 40)
    ]
    edge_cases = [
        (None, random_text(rng, 9), "aa"),
        (500, None, "xx"),
        (501, "123", "xx"),
        (502, random_text(rng, 9), None),
    ]
    return documents(spark, [*rows, *edge_cases, *rows[:3]], "lang")


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(with_colliding_columns(training), texts_per_language=15)


@pytest.mark.parametrize(
    "text",
    [
        "a",
        "Ab, ab!  AB7c",
        "한국어 текст",
        random_text(random.Random(1), 900, "bb") + " z" * 700,
    ],
)
def test_profile_is_normalized_weighted_sum_of_trigram_hypervectors(text):
    profiler = TextProfiler(512, seed=3)
    padded_text = " ".join(["", *regex.findall(r"\p{L}+", text.lower()), ""])
    letter_vectors = {
        letter: 1 - 2 * profiler.letter_bits(ord(letter)).astype(int)
        for letter in set(padded_text)
    }
    weighted_sum = sum(
        math.sqrt(count)
        * np.prod(
            [
                np.roll(letter_vectors[letter], shift)
                for shift, letter in enumerate(trigram)
            ],
            axis=0,
        )
        for trigram, count in Counter(
            zip(padded_text, padded_text[1:], padded_text[2:])
        ).items()
    )
    assert profiler.profile(text) == pytest.approx(
        weighted_sum / np.linalg.norm(weighted_sum), abs=1e-5
    )


def test_identifies_languages_of_held_out_sample_documents(spark, sample_dir):
    labels = dict(
        to_sorted_rows(read_documents(spark, sample_dir).select("doc_id", "lang"))
    )
    result_df = document_languages(spark, sample_dir)
    rows = to_sorted_rows(result_df)
    assert [row[:2] for row in rows] == [
        (n, zlib.crc32(str(n).encode()) % 4 == 2) for n in sorted(labels)
    ]
    assert (
        np.mean(
            [lang == labels[doc_id] for doc_id, held_out, lang, _ in rows if held_out]
        )
        >= 0.98
    )
    assert all(
        0 <= row[3] <= 1 for row in rows
    ) and "Exchange" not in get_physical_plan(result_df)


def test_model_is_independent_of_ids_duplicates_and_partitioning(training, model):
    refitted = fit_language_model(
        training.union(training).drop("doc_id").repartition(7), texts_per_language=15
    )
    assert (
        model.languages == refitted.languages == tuple(SYLLABLES)
        and (model.prototypes == refitted.prototypes).all()
    )


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(8)
    mostly_cc_text = f"{random_text(rng, 2000, 'aa')} {random_text(rng, 150_000, 'cc')}"
    identifiable = [
        (1, mostly_cc_text, "cc"),
        *[(2, "SCHUNG EINKEIT", "bb")] * 2,
        (None, "kalomi sowe", "aa"),
    ]
    non_alphabetic = [(3, None, "und"), (4, "", "und"), (5, "12 + 3 = 😀", "und")]
    rows = [row[:2] for row in identifiable + non_alphabetic] + [
        (6, "αυτό είναι μια άλλη γλώσσα")
    ]
    docs_df = with_colliding_columns(documents(spark, rows)).selectExpr(
        "*", "'old' AS score", "'old' AS lang_pred"
    )
    predictions_df = identify_languages(
        docs_df.filter("doc_id IS DISTINCT FROM 6"), model
    )
    actual = to_sorted_rows(
        predictions_df.selectExpr("doc_id", "lang_pred", "score = 0")
    )
    assert Counter(actual) == Counter(
        (doc_id, lang, lang == "und")
        for doc_id, _, lang in identifiable + non_alphabetic
    )
    assert_colliding_columns_preserved(predictions_df)
    assert to_sorted_rows(
        filter_by_language(docs_df, model).select("doc_id", "score")
    ) == [(row[0], "old") for row in identifiable]
    assert to_sorted_rows(
        filter_by_language(docs_df, model, languages=["cc", "und"], min_lead=0).select(
            "doc_id"
        )
    ) == [(1,)]


def test_ties_predict_first_language_but_are_filtered_out_and_empty_model_predicts_und(
    spark,
):
    docs_df = documents(spark, [(1, "same text", "zz"), (2, "same text", "yy")], "lang")
    assert to_sorted_rows(
        identify_languages(docs_df, fit_language_model(docs_df))
        .select("lang_pred")
        .distinct()
    ) == [("yy",)]
    assert filter_by_language(docs_df, fit_language_model(docs_df)).collect() == []
    empty_model = fit_language_model(docs_df.limit(0))
    assert to_sorted_rows(
        identify_languages(docs_df, empty_model).select("lang_pred", "score").distinct()
    ) == [("und", 0.0)]
    assert identify_languages(documents(spark, []), empty_model).collect() == []
