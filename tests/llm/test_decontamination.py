"""Test decontamination against a brute-force comparison of every window with every (synthetic) benchmark item."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
import regex
import xxhash

from obsflow.llm import decontamination
from obsflow.llm.decontamination import (
    FULL_WEIGHT,
    WORD_PATTERN,
    benchmark_contamination,
    drop_contaminated,
    find_benchmark_items,
)
from obsflow.llm.tables import read_benchmark, read_documents
from obsflow.operators import joins
from obsflow.session import session_settings
from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    random_text,
    with_colliding_columns,
    random_words,
)


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string").coalesce(1)


def make_shingles(text: str) -> list[str]:
    words = regex.findall(WORD_PATTERN, text.lower())
    return (
        [" ".join(words[start : start + 5]) for start in range(max(len(words) - 4, 1))]
        if words
        else []
    )


def brute_force_matches(
    docs: dict[int, str], items: dict[int, str], threshold: float, radius: int
) -> list[tuple]:
    item_freq = Counter(
        shingle for text in items.values() for shingle in set(make_shingles(text))
    )

    def total_weight(counts: Counter) -> int:
        return sum(
            n * math.ceil(FULL_WEIGHT / (1 + math.log(item_freq[s] or 1)))
            for s, n in counts.items()
        )

    def simhash(shingles: list[str]) -> int:
        hashes = [
            xxhash.xxh64_intdigest(shingle.encode(), 42)
            for shingle in shingles
            if shingle in item_freq
        ]
        return sum(
            (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
            for bit in range(64)
        )

    def iter_matches(doc: list[str], item: list[str]):
        for start in (
            position for position, shingle in enumerate(doc) if shingle in item_freq
        ):
            window = (doc[start:] + ["?"] * len(item))[: len(item)]
            similarity = total_weight(Counter(window) & Counter(item)) / total_weight(
                Counter(window) | Counter(item)
            )
            if (
                similarity >= threshold
                and (distance := (simhash(window) ^ simhash(item)).bit_count())
                <= radius
            ):
                yield -similarity, start, distance

    pairs = (
        (d, i, list(iter_matches(make_shingles(docs[d]), make_shingles(items[i]))))
        for d in docs
        for i in items
    )
    return [
        (d, i, -min(matches)[0], *min(matches)[1:])
        for d, i, matches in pairs
        if matches
    ]


@pytest.mark.parametrize(
    ("threshold", "radius", "broadcast_bytes", "starts"),
    [(0.8, 15, 2**25, 512), (0.5, 11, -1, 7), (0.6, 5, 2**25, 30)],
)
def test_finds_all_matches_within_hamming_radius(
    spark, monkeypatch, threshold, radius, broadcast_bytes, starts
):
    rng = random.Random(3)
    template = random_words(rng, 9)
    items = {
        n: " ".join(template * (n % 3) + random_words(rng, rng.randint(12, 90)))
        for n in range(12)
    }

    def apply_random_edits(text: str) -> str:
        words = text.split()
        for _ in range(rng.randint(0, 3)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = random_words(
                rng, rng.randint(0, 1)
            )
        return " ".join(words)

    def make_document() -> str:
        return " ".join(
            f"{random_text(rng, rng.choice([0, 2, 40]))} {apply_random_edits(rng.choice(items))}"
            for _ in range(2)
        )

    docs = {n: make_document() for n in range(60)}
    expected = brute_force_matches(docs, items, threshold, radius)
    assert len({row[4] for row in expected}) > 3
    monkeypatch.setattr(decontamination, "PASSAGE_STARTS", starts)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        input_dfs = documents(spark, docs.items()), make_benchmark_df(
            spark, items.items()
        )
        assert (
            to_sorted_rows(
                find_benchmark_items(*input_dfs, threshold=threshold, radius=radius)
            )
            == expected
        )


def test_flags_only_contaminated_documents_in_sample_data(spark, sample_dir):
    item_shingles = [
        set(make_shingles(row.text))
        for row in read_benchmark(spark, sample_dir).collect()
    ]
    doc_shingles = {
        row.doc_id: set(make_shingles(row.text))
        for row in read_documents(spark, sample_dir).collect()
    }
    overlap = {
        doc_id: max(len(item & doc) / len(item) for item in item_shingles)
        for doc_id, doc in doc_shingles.items()
    }
    flags = dict(
        to_sorted_rows(
            benchmark_contamination(spark, sample_dir).select("doc_id", "contaminated")
        )
    )
    flagged_ids = {doc_id for doc_id, flag in flags.items() if flag}
    assert flags.keys() == doc_shingles.keys()
    assert (
        set()
        < {d for d in overlap if overlap[d] == 1}
        <= flagged_ids
        <= {d for d in overlap if overlap[d] >= 0.8}
    )


def test_single_mid_item_edit_matches_only_for_items_of_at_least_49_words(spark):
    rng = random.Random(5)
    items = {length: random_words(rng, length) for length in (15, 48, 49, 80)}
    rows, expected = [], []
    for length, item in items.items():
        head, (middle, *tail) = item[: length // 2], item[length // 2 :]
        for replacement in ([middle], ["other"], ["other", middle], []):
            if replacement == [middle]:
                expected.append((len(rows), length, 1.0))
            elif length >= 49:
                expected.append((len(rows), length, (length - 9) / (length + 1)))
            rows.append(
                (
                    len(rows),
                    " ".join(
                        random_words(rng, 30)
                        + head
                        + replacement
                        + tail
                        + random_words(rng, 30)
                    ),
                )
            )
    input_dfs = documents(spark, rows), make_benchmark_df(
        spark, ((length, " ".join(item)) for length, item in items.items())
    )
    assert (
        to_sorted_rows(
            find_benchmark_items(*input_dfs).select("doc_id", "item_id", "similarity")
        )
        == expected
    )
    contaminated_ids = {doc_id for doc_id, *_ in expected}
    assert to_sorted_rows(drop_contaminated(*input_dfs)) == [
        row for row in rows if row[0] not in contaminated_ids
    ]


def test_handles_edge_case_documents_and_items(spark):
    rng = random.Random(4)
    item = random_text(rng, 20)
    long_item = random_text(rng, 1500)
    items_df = make_benchmark_df(
        spark,
        [
            (1, item),
            (1, item),
            (None, item),
            (2, None),
            (3, "?!"),
            (4, "Yes"),
            (5, long_item),
        ],
    )
    contaminated = [
        (1, item.upper().replace(" ", ",\n")),
        (
            2,
            f"{random_text(rng, 100_000)} {item} {random_text(rng, 9)}"
            + f" {item}" * 1000,
        ),
        *[(3, item)] * 2,
        (None, f"so {item}"),
        (4, "yes."),
        (5, f"a {long_item} b"),
    ]
    clean = [
        (3, random_text(rng, 30)),
        (None, random_text(rng, 30)),
        (6, None),
        (7, ""),
        *[(8, "Yes it is")] * 2,
        (9, item[:60]),
    ]
    docs_df = with_colliding_columns(documents(spark, contaminated + clean))
    matches_df = find_benchmark_items(docs_df, with_colliding_columns(items_df)).select(
        "doc_id", "item_id", "first_word"
    )
    match_offsets = [(1, 0), (2, 100_000), (3, 0), (None, 1)]
    expected = [
        (doc_id, item_id, offset)
        for doc_id, offset in match_offsets
        for item_id in (1, None)
    ] + [(4, 4, 0), (5, 5, 1)]
    assert Counter(to_sorted_rows(matches_df)) == Counter(expected)
    decontaminated_df = drop_contaminated(docs_df, items_df)
    assert Counter(
        to_sorted_rows(decontaminated_df.select("doc_id", "text"))
    ) == Counter(clean)
    assert_colliding_columns_preserved(decontaminated_df)


def test_no_matches_when_either_input_is_empty(spark):
    rows = [(1, "one two three four five six")]
    assert (
        to_sorted_rows(
            drop_contaminated(documents(spark, rows), make_benchmark_df(spark, []))
        )
        == rows
    )
    assert (
        find_benchmark_items(
            documents(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
