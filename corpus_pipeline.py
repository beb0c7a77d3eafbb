"""Five-stage pipeline that turns raw documents into token files for training.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its result is materialized as
Parquet before the next stage starts, so losing an executor recomputes at most part of one stage.

All stages process texts without truncation and return an empty DataFrame for empty input. All but the last pass
every column through unchanged, regardless of its name.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from obsflow.llm.decontamination import drop_contaminated
from obsflow.llm.language import fit_language_model, is_held_out, filter_by_language
from obsflow.llm.mixing import mix_sources, round_robin_weights
from obsflow.llm.simhash import drop_near_duplicates
from obsflow.llm.tables import read_benchmark, read_documents
from obsflow.llm.token_store import (
    default_tokenizer_file,
    summarize_store,
    write_token_store,
)
from obsflow.session import build_session
from obsflow.sources.scratch import materialize, new_scratch_folder

TOKEN_STORE_CONF_KEY = "spark.obsflow.tokenStore"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents it cannot clearly classify.

    Texts that are null, empty, contain no letters or tie between two languages are dropped. A null id, source or
    label does not exclude a row, and duplicate rows are treated alike. If no document is labelled, the result is empty.
    """
    return filter_by_language(docs, fit_language_model(docs.filter(~is_held_out())))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    Null and empty texts form one cluster, null ids sort last, and identical rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in the data directory.

    Matching uses only the text: null and empty texts are kept, rows with null ids are still checked, and duplicate
    rows are treated alike.
    """
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with round-robin weights 5, 2, 1 to a budget of 150% of the total word count.

    Each document is sampled at most twice and keeps its id, even if null. The null source sorts last, null and empty
    texts count as zero words, and copies are distributed evenly across duplicate rows.
    """
    return mix_sources(docs, round_robin_weights([5, 2, 1]), budget=1.5, max_repeats=2)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to a token store and return a per-row summary read back from it.

    Rows that share an id get a copy index, null ids sort last, and a null or empty text encodes to just the end token.
    The store is written to the new directory set by ``TOKEN_STORE_CONF_KEY``, or to a scratch directory if unset.
    """
    store_dir = spark.conf.get(TOKEN_STORE_CONF_KEY, None) or new_scratch_folder(
        spark, "tokens"
    )
    return summarize_store(
        spark, write_token_store(docs, store_dir, default_tokenizer_file(), end_id=0)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory and return the final stage's output."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("tokens", help="a new folder for the token store")
    options = parser.parse_args()
    run(
        build_session(settings={TOKEN_STORE_CONF_KEY: options.tokens}), options.data
    ).show()
