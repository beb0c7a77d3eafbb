"""Uniformly shuffle rows into exactly sized shards using a hypergeometric communication matrix.

Based on Gustedt, "Efficient sampling of random permutations" (2008). The matrix holds the number of rows each
partition sends to each shard, sampled from the distribution a uniform permutation would produce. Each partition is
permuted and split into runs of those lengths, the runs are exchanged, and each shard is permuted again.

Partition assignments and permutations come from seeded hashes of the ids, so the result is independent of input
partitioning and task retries. The first permutation sorts only the keys and records the start key of each run. Full
rows look up their shard from those boundaries and are shuffled only once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    crc32,
    get,
    lit,
    md5,
    octet_length,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from obsflow.llm.copies import add_copy_index_in_read_order
from obsflow.llm.rows import pack_row, unpack_row
from obsflow.llm.tables import read_documents
from obsflow.operators.joins import with_join_hint
from obsflow.sources.scratch import materialize, new_scratch_folder

# Caps the partition count when there are many shards, so the matrix is always small enough to broadcast.
MAX_MATRIX_CELLS = 2**20


def shuffle_into_shards(
    df: DataFrame,
    shards: int,
    *,
    id_col: str = "doc_id",
    seed: int = 0,
    partitions: int = 1024,
    rows_per_task: int = 20_000,
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` in it. Shard sizes differ by at most one row.

    Each output partition holds consecutive slots of one shard, in order; ``rows_per_task`` does not affect the
    assignment. Only the id is used, so null, empty and long texts need no special handling. If any id is duplicated
    (including null), rows are keyed by content instead and each still gets its own slot, at the cost of an extra
    write and shuffle. Existing ``shard`` and ``slot`` columns are overwritten, and empty input gives empty output.
    """
    if not 0 < shards <= MAX_MATRIX_CELLS:
        raise ValueError(f"shards must be from 1 to {MAX_MATRIX_CELLS}, not {shards}")
    partitions = min(partitions, MAX_MATRIX_CELLS // shards)
    keyed_df = _with_unique_keys(df, id_col).withColumns(
        _random_shuffle_keys(seed, partitions)
    )
    keys_df = materialize(keyed_df.select("id", "copy"), "keys").withColumns(
        _random_shuffle_keys(seed, partitions)
    )

    partition_sizes = np.zeros(partitions, np.int64)
    for partition, count in keys_df.groupBy("partition").count().collect():
        partition_sizes[partition] = count
    shard_sizes = partition_sizes.sum() // shards + (
        np.arange(shards) < partition_sizes.sum() % shards
    )
    runs_df = _compute_run_boundaries(
        keys_df,
        sample_communication_matrix(
            partition_sizes, shard_sizes, np.random.default_rng(seed)
        ),
    )

    # A shard is too large for one task, so range-partition it on the second sort key and sort each range independently.
    min_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks_per_shard = max(
        math.ceil(shard_sizes.max() / rows_per_task), math.ceil(min_tasks / shards)
    )

    def assign_tasks(input_df: DataFrame) -> DataFrame:
        range_index = shiftright(shiftright("second", 32) * tasks_per_shard, 31)
        input_df = (
            input_df.join(broadcast(runs_df), "partition")
            .withColumn("shard", _lookup_shard(shards))
            .drop("runs")
        )
        return input_df.withColumn(
            "task", (col("shard") * tasks_per_shard + range_index).cast("int")
        )

    task_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("task")
    ) - col("count")
    offsets_df = (
        assign_tasks(keys_df)
        .groupBy("shard", "task")
        .count()
        .select("task", task_offset.alias("start"))
    )
    shuffled_df = (
        assign_tasks(keyed_df)
        .join(with_join_hint(offsets_df, "starts"), "task")
        .repartitionById(shards * tasks_per_shard, col("task"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "task").orderBy("second", "first")
    )
    return unpack_row(
        shuffled_df, shard=col("shard"), slot=col("start") + row_number - 1
    )


def write_shards(sharded_df: DataFrame, folder: str) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to a new folder and read it back. File name order matches slot order."""
    sharded_df.write.partitionBy("shard").parquet(folder)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(folder)


def sample_communication_matrix(
    partition_sizes: np.ndarray, shard_sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample counts with row sums ``partition_sizes`` and column sums ``shard_sizes``, as under a uniform permutation."""
    matrix = np.zeros((len(partition_sizes), len(shard_sizes)), np.int64)
    remaining_capacity = shard_sizes.copy()
    for partition in np.flatnonzero(partition_sizes):
        matrix[partition] = _sample_hypergeometric(
            remaining_capacity, partition_sizes[partition], rng
        )
        remaining_capacity -= matrix[partition]
    return matrix


def _sample_hypergeometric(
    category_sizes: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw ``sample_size`` items without replacement and return the count per category (multivariate hypergeometric).

    NumPy's sampler is limited to 10**9 items. This one uses binomial draws to add or remove roughly the current
    deficit or surplus until the total is exact. Items are treated symmetrically, so every subset of that size is
    equally likely.
    """
    counts = np.zeros_like(category_sizes)
    while deficit := sample_size - counts.sum():
        pool = category_sizes - counts if deficit > 0 else counts
        counts = counts + np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return counts


def _with_unique_keys(df: DataFrame, id_col: str) -> DataFrame:
    """Pack each row into a ``row`` struct and add a unique composite key (``id``, ``copy``)."""
    packed_df = pack_row(df, id=col(id_col))
    if packed_df.groupBy("id").count().filter("count > 1").isEmpty():
        return packed_df.withColumn("copy", lit(0).cast("long"))
    return add_copy_index_in_read_order(
        packed_df.withColumn("id", md5(to_json("row"))), "id"
    )


def _random_shuffle_keys(seed: int, partitions: int) -> dict[str, Column]:
    """Return columns for a row's partition and its sort keys in the first and second permutations."""

    def seeded_hash(label: str) -> Column:
        return xxhash64(lit(f"{label} {seed}"), "id", "copy").alias(label)

    return {
        "partition": pmod(seeded_hash("partition"), lit(partitions)),
        "first": struct(seeded_hash("high"), seeded_hash("low")),
        "second": shiftrightunsigned(seeded_hash("second"), 1),
    }


def _compute_run_boundaries(keys_df: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Permute each partition and collect the start key and target shard of each run into ``runs``."""
    partition, shard = matrix.nonzero()
    start_position = (matrix.cumsum(axis=1) - matrix)[partition, shard] + 1
    run_starts_df = keys_df.sparkSession.createDataFrame(
        pa.table({"partition": partition, "place": start_position, "shard": shard})
    )
    permuted_df = keys_df.withColumn(
        "place", F.row_number().over(Window.partitionBy("partition").orderBy("first"))
    )
    boundaries_df = permuted_df.join(broadcast(run_starts_df), ["partition", "place"])
    runs = array_sort(
        collect_list(struct("first", col("shard").cast("int").alias("shard")))
    )
    return materialize(
        boundaries_df.groupBy("partition").agg(runs.alias("runs")), "runs"
    )


def _lookup_shard(shards: int) -> Column:
    """Binary search for the last run that starts at or before the row's key, and return its shard."""

    def advance(run_index: Column, step: Column) -> Column:
        return when(
            get("runs", run_index + step)["first"] <= col("first"), run_index + step
        ).otherwise(run_index)

    steps = [2**power for power in reversed(range(shards.bit_length()))]
    return get("runs", aggregate(lit(steps), lit(0), advance))["shard"]


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to eight shards balanced by row count, then read them back and summarize each document."""
    sharded_df = shuffle_into_shards(read_documents(spark, data_dir), 8)
    return write_shards(sharded_df, new_scratch_folder(spark, "shards")).select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("long") + 1).alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
