"""Tests that token stores match the tokenizer output and that index lookups find exactly the stored keys."""

from __future__ import annotations

import random
import zlib
from dataclasses import replace
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from obsflow.llm import token_store
from obsflow.llm.encoding import Encoder
from obsflow.llm.perfect_hash import PerfectHash, build_perfect_hash, make_bytes_gather
from obsflow.llm.tables import read_documents
from obsflow.llm.token_store import (
    TokenStore,
    default_tokenizer_file,
    summarize_store,
    token_files,
    write_token_store,
)
from tests.compare import to_sorted_rows
from tests.llm.corpus import documents, random_text, with_colliding_columns

FRAGMENTS = [
    *" \n\t\r.,'<!1aZé한\u00a0\u0085 \u2003\u3000\x1f\x00😀",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder_and_tokenizer(request):
    tokenizer_json = (
        Path(default_tokenizer_file())
        .with_name(request.param)
        .read_text(encoding="utf-8")
    )
    return Encoder(tokenizer_json, "<u2", 7), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(encoder_and_tokenizer, texts):
    encoder, tokenizer = encoder_and_tokenizer
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    ids, counts = encoder.encode(pa.array(["before", *texts, "after"])[1:-1])
    assert (ids.tolist(), counts.tolist()) == (
        list(chain(*expected)),
        list(map(len, expected)),
    )


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    digests = np.random.default_rng(count).integers(0, 2**64, (count, 2), np.uint64)
    serialized = build_perfect_hash(digests)
    assert sorted(
        PerfectHash.open(make_bytes_gather(serialized)).slots(digests)
    ) == list(range(count))
    assert len(serialized) < 1000 + count


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        build_perfect_hash(np.ones((2, 2), np.uint64))


def test_stored_sample_matches_tokenizer_output(spark, sample_dir, ids_of):
    ids = {
        row.doc_id: ids_of(row.text)
        for row in read_documents(spark, sample_dir).orderBy("doc_id").collect()
    }
    offsets = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (d, offset, len(ids[d]), zlib.crc32(np.array(ids[d], "<u4")), 0)
        for d, offset in zip(ids, offsets)
    ]
    assert to_sorted_rows(token_files(spark, sample_dir)) == expected


def test_edge_case_rows_round_trip_through_files_and_index(spark, tmp_path, ids_of):
    rng = random.Random(6)
    sorted_rows = [
        (-5, 0, None),
        (0, 0, ""),
        (1, 0, "a"),
        (1, 1, "a"),
        (1, 2, "b"),
        (2, 0, random_text(rng, 150_000)),
    ]
    sorted_rows += [(doc_id, 0, random_text(rng, 20)) for doc_id in range(10, 200)] + [
        (None, 0, "x"),
        (None, 1, "y 😀"),
    ]
    docs_df = with_colliding_columns(
        documents(
            spark,
            [(i, text) for i, _, text in rng.sample(sorted_rows, len(sorted_rows))],
        )
    )
    store_dir = tmp_path / "store"
    written_store = write_token_store(
        docs_df,
        str(store_dir),
        default_tokenizer_file(),
        shard_bytes=250_000,
        keys_per_part=8,
    )
    store = TokenStore.open(f"file://{store_dir}")
    assert (
        store == written_store
        and store.shards > 3
        and store.documents == len(sorted_rows)
    )

    payload = b"".join(
        file.read_bytes() for file in sorted((store_dir / "ids").glob("*.bin"))
    )
    assert np.frombuffer(payload, "<u2").tolist() == list(
        chain(*(ids_of(text) for *_, text in sorted_rows))
    )
    assert store.tokens == len(payload) // 2
    single_task_rows = (
        replace(store, shards=1).read(store.keys(spark)).orderBy("start").collect()
    )
    assert (
        b"".join(row.ids for row in single_task_rows)
        == np.frombuffer(payload, "<u2").astype("<u4").tobytes()
    )
    assert all(
        store.get(doc_id, copy).tolist() == ids_of(text)
        for doc_id, copy, text in sorted_rows
    )
    assert (
        all(store.get(doc_id) is None for doc_id in range(200, 1200))
        and store.get(1, copy=3) is None
    )

    keys_df = spark.createDataFrame(
        [(1, 2), (1, 2), (None, 1), (3, 0)], "doc_id long, copy int"
    )
    lookup_rows = store.read(keys_df).orderBy("start").collect()
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in lookup_rows
    ]
    assert actual == [(1, ids_of("b")), (1, ids_of("b")), (None, ids_of("y 😀"))]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_store(docs_df.limit(1), str(store_dir), default_tokenizer_file())
    assert store.get(1, 2).tolist() == ids_of("b")


def test_task_retry_after_partial_shard_write_produces_identical_store(
    spark, tmp_path, monkeypatch
):
    def fail_on_first_attempt(encoder, texts):
        encoder.calls = getattr(encoder, "calls", 0) + 1
        if encoder.calls == 3 and TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("stopped for the test")
        return original_encode(encoder, texts)

    def write_and_read_files(name: str) -> dict[Path, bytes]:
        write_token_store(docs_df, str(tmp_path / name), default_tokenizer_file())
        return {
            file.relative_to(tmp_path / name): file.read_bytes()
            for file in (tmp_path / name).rglob("*.bin")
        }

    docs_df = documents(
        spark, [(n, random_text(random.Random(n), 30)) for n in range(50)]
    )
    original_encode = Encoder.encode
    expected_files = write_and_read_files("undisturbed")
    monkeypatch.setattr(token_store, "_BYTES_AT_ONCE", 1000)
    monkeypatch.setattr(Encoder, "encode", fail_on_first_attempt)
    assert write_and_read_files("retried") == expected_files and list(
        (tmp_path / "retried/ids").glob(".unfinished-*")
    )


def test_supports_string_keys_and_end_id_above_uint16_range(spark, tmp_path):
    docs_df = spark.createDataFrame(
        [("페이지/1", "a"), ("", "")], "url string, body string"
    )
    options = {
        "id_col": "url",
        "text_col": "body",
        "end_id": 70_000,
        "keys_per_part": 1,
    }
    store = write_token_store(
        docs_df, str(tmp_path / "store"), default_tokenizer_file(), **options
    )
    assert (
        store.get("페이지/1").tolist(),
        store.get("").tolist(),
        store.get(None),
    ) == ([64, 70_000], [70_000], None)


def test_empty_input_produces_empty_store(spark, tmp_path):
    store = write_token_store(
        documents(spark, []), str(tmp_path / "store"), default_tokenizer_file()
    )
    assert (store.tokens, store.get(1), summarize_store(spark, store).collect()) == (
        0,
        None,
        [],
    )
