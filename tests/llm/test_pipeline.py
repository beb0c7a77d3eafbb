"""End-to-end tests that each pipeline stage's output is reflected in the token store, using a synthetic corpus."""

from __future__ import annotations

import random
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from obsflow.llm.tables import read_documents
from obsflow.llm.token_store import TokenStore, default_tokenizer_file
from obsflow.session import session_settings
from obsflow.sources.scratch import materialize
from tests.compare import to_sorted_rows
from tests.llm.corpus import documents, random_text, with_colliding_columns


def write_input_data(spark, data_dir, rows: list[tuple], benchmark_text: str) -> str:
    with_colliding_columns(documents(spark, rows, "lang", "source")).write.parquet(
        str(data_dir / "documents.parquet")
    )
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    rng = random.Random(12)
    benchmark_text = random_text(rng, 25)
    long_text = random_text(rng, 60_000)
    clean = [
        (n, random_text(rng, 30, lang), lang, f"s{n % 3}")
        for n, lang in enumerate(["aa", "bb"] * 30)
    ]
    clean += [(60, long_text, None, None), (None, random_text(rng, 30), "aa", "s0")]
    unknown_language = [
        (70, None, "aa", "s0"),
        (71, "", None, None),
        (72, "1 2 3", "aa", "s0"),
        (73, "γλώσσα", None, "s0"),
    ]
    duplicates = [clean[0], (80, *clean[1][1:]), (81, f"{long_text} more", "aa", "s1")]
    contaminated = [
        (
            90,
            f"{random_text(rng, 50)} {benchmark_text} {random_text(rng, 50)}",
            "aa",
            "s0",
        )
    ]
    data_dir = write_input_data(
        spark,
        tmp_path,
        clean + unknown_language + duplicates + contaminated,
        benchmark_text,
    )

    docs_df = read_documents(spark, data_dir)
    stage_outputs = []
    *transform_stages, (_, write_tokens) = corpus_pipeline.STAGES
    for name, stage in transform_stages:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == read_documents(spark, data_dir).dtypes
        stage_outputs.append(
            Counter(to_sorted_rows(docs_df.select("doc_id", "text", "lang", "source")))
        )
    *filter_outputs, mix_output = stage_outputs
    assert filter_outputs == [
        Counter(clean + duplicates + contaminated),
        Counter(clean + contaminated),
        Counter(clean),
    ]
    assert set(mix_output) <= set(clean) and max(mix_output.values()) == 2

    with session_settings(
        spark, {"spark.obsflow.tokenStore": str(tmp_path / "tokens")}
    ):
        assert write_tokens(spark, docs_df, data_dir).count() == mix_output.total()
    store = TokenStore.open(f"file://{tmp_path}/tokens")
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    for (doc_id, text, *_), count in mix_output.items():
        assert [
            tokenizer.decode(store.get(doc_id, copy)[:-1].tolist())
            for copy in range(count)
        ] == [text] * count


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_data(spark, tmp_path, [], "one item")
        ).collect()
        == []
    )
