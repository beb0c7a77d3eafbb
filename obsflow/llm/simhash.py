"""SimHash near-duplicate detection using an inverted index of positional bytes and a count filter.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The index maps each (position, byte)
to a posting list of fingerprints. Scanning the posting lists counts the matching bytes of each pair. Pairs that meet
the threshold become candidates, and their Hamming distance is then verified.

A corpus-wide posting list would hold 1 in 256 fingerprints. However, one half of the fingerprint must contain at
least half of a close pair's matching bytes (three of four for d = 3). Fingerprints are therefore bucketed on such
bytes, the index is built per bucket, and those bytes are included in the count. Identical fingerprints are
deduplicated first, oversized buckets are split into blocks that are compared pairwise, and each task emits a
spanning forest instead of all its edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    lpad,
    min_by,
    spark_partition_id,
    to_json,
)

from obsflow.functions.salts import explode_salt_mask, compute_salt, collect_salt_mask
from obsflow.llm.batches import compute_run_ids, align_batches_to_keys
from obsflow.llm.rows import document_key, pack_row, unpack_row
from obsflow.llm.tables import read_documents
from obsflow.operators.components import find_component_roots
from obsflow.operators.joins import with_join_hint
from obsflow.sources.scratch import materialize

FINGERPRINT_BYTES = 8
HASH_SEED = 42
_BUCKET_KEYS = ["mask", "shared", "low_block", "high_block"]
_PROBE_BATCH_SIZE = 128
_SHINGLE_BATCH_SIZE = 2**16


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 1024,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Null texts and texts with no words have fingerprint zero and are matched like any other. Long texts are not
    truncated. Duplicate rows are preserved, and sharing an id does not connect different texts. Null ids sort
    last, so ``component_id`` is null only if every id in the group is null. Other columns are ignored, and empty
    input gives empty output. ``block_size`` bounds the work per task and does not affect the result.
    """
    fingerprints_df = _fingerprint_documents(docs, id_col, text_col, shingle_words)
    representatives_df = _find_group_representatives(
        fingerprints_df, max_distance, block_size
    ).withColumn("salt", explode_salt_mask("salts"))
    joined_df = fingerprints_df.join(representatives_df, ["fingerprint", "salt"])
    return joined_df.select(
        col("doc.id").alias(id_col),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 1024,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group: the one with the minimum id, columns unchanged."""
    fingerprints_df = _fingerprint_documents(docs, id_col, text_col, shingle_words)
    representatives_df = (
        _find_group_representatives(fingerprints_df, max_distance, block_size)
        .filter("node = leader")
        .selectExpr("node AS doc")
    )
    # Match the stored key's exact type so the join needs no cast and can reuse the aggregation's shuffle of the texts.
    packed_df = pack_row(
        docs,
        doc=document_key(id_col, text_col).cast(fingerprints_df.schema["doc"].dataType),
    )
    if not fingerprints_df.groupBy("doc").count().filter("count > 1").isEmpty():
        # Partial aggregation deduplicates rows map-side, before they can all be shuffled to a single task.
        packed_df = packed_df.groupBy("doc").agg(
            min_by("row", to_json(col("row").dropFields(text_col))).alias("row")
        )
    return unpack_row(packed_df.join(representatives_df, "doc", "left_semi"))


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Only A to Z are lowercased, and words are split on ASCII whitespace. Repeated shingles count once per
    occurrence, and a text with fewer than ``shingle_words`` words is treated as a single shingle.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text.as_py() or b"", shingle_words)
                for text in texts
            ],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int = 3, block_size: int = 1024
) -> DataFrame:
    """Return edges (``a``, ``b``) between the ``node`` ids of distinct fingerprints within Hamming ``max_distance``.

    The edges produce the same connected components as the full set of such pairs.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(
            f"max_distance must be from 0 to {FINGERPRINT_BYTES - 1}, not {max_distance}"
        )
    masks = explode(
        array(*[lit(mask).cast("long") for mask in _build_byte_masks(max_distance)])
    )
    bucketed_df = fingerprints_df.select(
        "node", "fingerprint", masks.alias("mask")
    ).selectExpr("*", "fingerprint & mask AS shared")
    block_counts_df = bucketed_df.groupBy("mask", "shared").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    oversized_buckets_df = with_join_hint(
        block_counts_df.filter("blocks > 1"), "crowded-cells"
    )
    blocked_df = bucketed_df.join(
        oversized_buckets_df, ["mask", "shared"], "left"
    ).fillna(1, ["blocks"])
    block_pairs_df = blocked_df.selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), blocks) AS own",
        "explode(sequence(0L, blocks - 1)) AS other",
    ).selectExpr(
        *bucketed_df.columns,
        "least(own, other) AS low_block",
        "greatest(own, other) AS high_block",
    )

    def build_spanning_forest(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in align_batches_to_keys(batches, _BUCKET_KEYS):
            roots = np.arange(len(rows))
            for left, right in _find_close_pairs(rows, max_distance):
                _union_pairs(roots, left, right)
            non_roots = np.flatnonzero(roots != np.arange(len(rows)))
            yield from pa.table(
                {
                    "a": rows["node"].take(non_roots),
                    "b": rows["node"].take(roots[non_roots]),
                }
            ).to_batches()

    sorted_df = block_pairs_df.repartition(*_BUCKET_KEYS).sortWithinPartitions(
        *_BUCKET_KEYS, "node"
    )
    return sorted_df.mapInArrow(
        build_spanning_forest,
        fingerprints_df.selectExpr("node AS a", "node AS b").schema.toNullable(),
    )


def _fingerprint_documents(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int
) -> DataFrame:
    """Compute and materialize each row's document key ``doc``, ``fingerprint`` and ``salt``."""
    fingerprint = simhash(col(text_col), shingle_words).alias("fingerprint")
    fingerprints_df = docs.select(
        document_key(id_col, text_col).alias("doc"), fingerprint
    )
    # Salting by partition id spreads even duplicate rows. Salts are materialized so both sides of the join agree.
    return materialize(
        fingerprints_df.withColumn("salt", compute_salt("doc", spark_partition_id())),
        "fingerprints",
    )


def _find_group_representatives(
    fingerprints_df: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``salts``, minimum key ``node`` and group minimum ``leader``."""
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc").alias("node"), collect_salt_mask(col("salt")).alias("salts")
    )
    distinct_df = materialize(distinct_df, "distinct-fingerprints")
    components_df = distinct_df.join(
        find_component_roots(
            find_spanning_edges(distinct_df, max_distance, block_size)
        ),
        "node",
        "left",
    )
    return components_df.select(
        "fingerprint", "salts", "node", coalesce("root", "node").alias("leader")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(8 * FINGERPRINT_BYTES, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 8 * FINGERPRINT_BYTES).sum(
            axis=0, dtype=np.int32
        )
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _build_byte_masks(max_distance: int) -> list[int]:
    """Build signed byte masks such that fingerprints within ``max_distance`` match under at least one of them."""
    halves = range(FINGERPRINT_BYTES // 2), range(
        FINGERPRINT_BYTES // 2, FINGERPRINT_BYTES
    )
    subsets = [
        subset
        for half in halves
        for subset in combinations(
            half, math.ceil((FINGERPRINT_BYTES - max_distance) / 2)
        )
    ]
    return [
        int.from_bytes(
            bytes(255 * (position in subset) for position in range(FINGERPRINT_BYTES)),
            signed=True,
        )
        for subset in subsets
    ]


def _find_close_pairs(
    rows: pa.Table, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs within ``max_distance``, using an inverted index per block pair on the bytes outside the mask."""
    fingerprints = rows["fingerprint"].to_numpy().view(np.uint64)
    row_indices, byte_positions = np.nonzero(
        rows["mask"].to_numpy().view(np.uint8).reshape(-1, FINGERPRINT_BYTES) == 0
    )
    byte_values = fingerprints.view(np.uint8).reshape(-1, FINGERPRINT_BYTES)[
        row_indices, byte_positions
    ]
    terms = (
        compute_run_ids(rows, _BUCKET_KEYS)[row_indices] * FINGERPRINT_BYTES
        + byte_positions
    ) * 256 + byte_values
    order = np.argsort(terms, kind="stable")
    postings = row_indices[order]
    terms_per_row = len(row_indices) // len(rows)
    # A row's candidates for a term are the entries after its own in the posting list.
    candidate_starts = np.argsort(order) + 1
    candidate_counts = (
        np.searchsorted(terms[order], terms, side="right") - candidate_starts
    )

    for start in range(0, len(row_indices), _PROBE_BATCH_SIZE * terms_per_row):
        probes = slice(start, start + _PROBE_BATCH_SIZE * terms_per_row)
        counts = candidate_counts[probes]
        if not counts.any():
            continue
        posting_indices = np.repeat(
            candidate_starts[probes] - (counts.cumsum() - counts), counts
        ) + np.arange(counts.sum())
        pairs, match_counts = np.unique(
            np.repeat(row_indices[probes], counts) * len(rows)
            + postings[posting_indices],
            return_counts=True,
        )
        shared_bytes = match_counts + (FINGERPRINT_BYTES - terms_per_row)
        left, right = np.divmod(
            pairs[shared_bytes >= FINGERPRINT_BYTES - max_distance], len(rows)
        )
        within_distance = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield left[within_distance], right[within_distance]


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths so every row points to the lowest index in its set."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint (3-word shingles) and near-duplicate group (Hamming distance <= 3)."""
    groups_df = find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 2 * FINGERPRINT_BYTES, "0"))
    )
