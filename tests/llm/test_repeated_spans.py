"""Test repeated span removal against a sequential, single-pass reference implementation."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import groupby, pairwise, product

import pytest

from obsflow.llm.repeated_spans import (
    SENTENCE_END,
    SpanRule,
    deduplicated_texts,
    remove_repeated_spans,
)
from obsflow.llm.tables import read_documents
from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    random_text,
    sentences,
    with_colliding_columns,
)


def reference_spans(
    words: list[str], boundaries: list[int], rule: SpanRule
) -> list[tuple[int, int]]:
    forward_spans = {}
    backward_spans = set()
    anchored_spans = set()
    for start_index, start in enumerate(boundaries):
        for num_sentences, end in enumerate(boundaries[start_index:]):
            if end - start >= (
                rule.min_words if num_sentences >= rule.sentences else rule.enough_words
            ):
                forward_spans[start] = end
                break
    for end_index, end in enumerate(boundaries):
        for num_sentences, start in enumerate(boundaries[end_index::-1]):
            if end - start >= (
                rule.min_words if num_sentences >= rule.sentences else rule.enough_words
            ):
                backward_spans.add((start, end))
                break
    for start in range(len(words) - 2 * rule.enough_words):
        end = start + 2 * rule.enough_words + 1
        if not any(
            forward_spans.get(inner_start, end) < end
            for inner_start in range(start + 1, end)
        ):
            anchor = max(
                range(start, end - rule.enough_words + 1),
                key=lambda position: len(words[position]),
            )
            anchored_spans.add((anchor, anchor + rule.enough_words))
    return sorted(forward_spans.items() | backward_spans | anchored_spans)


def brute_force_remove_spans(docs: dict[int, str], rule: SpanRule) -> dict[int, str]:
    seen, cleaned = set(), {}
    for doc_id, text in sorted(docs.items()):
        body, raw_words, boundaries, to_remove = text.lstrip(), [], [0], set()
        for begin, end in pairwise(
            sorted(
                {0, len(body), *(match.end() for match in SENTENCE_END.finditer(body))}
            )
        ):
            raw_words += re.findall(r"\S+\s*", body[begin:end])
            boundaries.append(len(raw_words))
        words = [word.rstrip() for word in raw_words]
        for start, end in reference_spans(words, boundaries, rule):
            if tuple(words[start:end]) in seen:
                to_remove.update(range(start, end))
            seen.add(tuple(words[start:end]))
        for run in [
            list(run)
            for is_repeated, run in groupby(range(len(words)), to_remove.__contains__)
            if is_repeated
        ]:
            run_boundaries = [
                boundary for boundary in boundaries if run[0] <= boundary <= run[-1] + 1
            ]
            fragments = (
                [
                    range(run[0], run_boundaries[0]),
                    range(run_boundaries[-1], run[-1] + 1),
                ]
                if len(run_boundaries) > 1
                else []
            )
            to_remove.difference_update(
                *(fragment for fragment in fragments if len(fragment) < rule.min_words)
            )
        remaining_words = (
            word for position, word in enumerate(raw_words) if position not in to_remove
        )
        cleaned[doc_id] = text[: len(text) - len(body)] + "".join(remaining_words)
    return cleaned


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = dict(
        to_sorted_rows(read_documents(spark, sample_dir).select("doc_id", "text"))
    )
    expected = [
        (d, text, len(docs[d]) - len(text))
        for d, text in brute_force_remove_spans(docs, SpanRule()).items()
    ]
    assert (
        to_sorted_rows(deduplicated_texts(spark, sample_dir).drop("removed_spans"))
        == expected
    )
    assert (
        0.05
        < sum(removed_chars > 0 for *_, removed_chars in expected) / len(docs)
        < 0.3
    )


@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(2, 1, 1000), SpanRule(4, 9, 12)])
def test_matches_brute_force_on_highly_repetitive_documents(spark, rule):
    rng = random.Random(9)
    pool = [
        random_text(rng, rng.choice([1, 7, 12, 30]))
        + rng.choice([".", '?"', "!!", "。", "\n"])
        for _ in range(7)
    ]
    docs = {
        n: "".join(
            rng.choice([" ", "\n", "\u00a0 "]) + s for s in rng.choices(pool, k=n % 12)
        )
        for n in range(90)
    }
    cleaned_df = remove_repeated_spans(
        documents(spark, rng.sample(list(docs.items()), len(docs))), rule
    )
    assert dict(
        to_sorted_rows(cleaned_df.select("doc_id", "text"))
    ) == brute_force_remove_spans(docs, rule)


def test_detects_repeated_51_word_passage_at_any_sentence_length_without_false_positives(
    spark,
):
    rng = random.Random(14)

    def make_text(num_words: int, words_per_sentence: int) -> str:
        separators = rng.choices(
            [" ", ". ", "\n"], [2 * words_per_sentence - 2, 1, 1], k=num_words
        )
        return "".join(random_text(rng, 1) + separator for separator in separators)

    rows, passage_offsets = [], {}
    for words_per_sentence in [2, 8, 15, 30, 60, 10_000] * 50:
        passage = make_text(51, words_per_sentence)
        for _ in range(2):
            prefix, suffix = (
                make_text(rng.randint(0, 80), words_per_sentence) for _ in range(2)
            )
            rows.append((len(rows), prefix + passage + suffix))
        passage_offsets[len(rows) - 1] = len(prefix), len(prefix + passage)
    removed = {
        row.doc_id: row.removed
        for row in remove_repeated_spans(documents(spark, rows)).collect()
    }
    assert {
        doc_id for doc_id, ranges in removed.items() if ranges
    } == passage_offsets.keys()
    assert all(
        lower <= start < end <= upper
        for d, (lower, upper) in passage_offsets.items()
        for start, end in removed[d]
    )


def test_later_exact_duplicate_is_emptied_if_it_meets_min_span_length(spark):
    rng = random.Random(15)
    length_combinations = [
        lengths
        for count in range(1, 5)
        for lengths in product([1, 7, 23, 28], repeat=count)
    ]
    rows, expected = [], []
    for i, lengths in enumerate(length_combinations):
        text = " ".join(f"{random_text(rng, length)}." for length in lengths)
        has_span = sum(lengths) >= (20 if len(lengths) >= 3 else 25)
        rows += [(2 * i, text), (2 * i + 1, text)]
        expected += [(2 * i, text), (2 * i + 1, "" if has_span else text)]
    assert (
        to_sorted_rows(
            remove_repeated_spans(documents(spark, rows)).select("doc_id", "text")
        )
        == expected
    )


def test_removes_three_repeated_sentences_of_varying_length_from_surrounding_text(
    spark,
):
    rng = random.Random(16)
    length_combinations = [
        lengths
        for lengths in product([1, 7, 12, 23, 28, 60], repeat=3)
        if sum(lengths) >= 20
    ]
    rows, expected = [], []
    for lengths in length_combinations:
        passage = "".join(f"{random_text(rng, length)}. " for length in lengths)
        for expected_passage in (passage, ""):
            prefix, suffix = sentences(rng, 2)
            expected.append((len(rows), f"{prefix} {expected_passage}{suffix}"))
            rows.append((len(rows), f"{prefix} {passage}{suffix}"))
    assert (
        to_sorted_rows(
            remove_repeated_spans(documents(spark, rows)).select("doc_id", "text")
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(10)
    passage, other_passage, long_text = (
        " ".join(sentences(rng, count)) for count in (4, 3, 20_000)
    )
    cases = [
        *[(1, f"😀 Hi. {passage}", f"😀 Hi. {passage}")] * 2,
        (1, passage, passage),
        (2, f"😀 Yo. {passage} Bye.", "😀 Yo. Bye."),
        (3, passage.replace(" ", "  "), ""),
        (4, f"{long_text} {passage}", f"{long_text} "),
        (None, f"{passage} {other_passage} {other_passage}", f"{other_passage} "),
        *[(5, None, None), (6, "", ""), (7, " \n", " \n")],
        *[(doc_id, "No. No. No.", "No. No. No.") for doc_id in (8, 9)],
    ]
    docs_df = with_colliding_columns(documents(spark, [case[:2] for case in cases]))
    cleaned_df = remove_repeated_spans(docs_df.selectExpr("*", "0 AS removed"))
    assert Counter(to_sorted_rows(cleaned_df.select("doc_id", "text"))) == Counter(
        case[::2] for case in cases
    )
    assert cleaned_df.filter("doc_id = 2").first().removed == [(6, 7 + len(passage))]
    assert_colliding_columns_preserved(cleaned_df)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
