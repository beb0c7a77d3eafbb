"""Detect benchmark contamination in documents using sliding-window SimHash, implemented in pure Spark SQL.

Texts are lower-cased and split into word shingles. A window is a run of consecutive shingles with the same length
as some benchmark item.

1. Each window gets a 64-bit SimHash, computed only from known shingles (those that occur in the benchmark).
2. Items are indexed by the eight blocks of their SimHash. Fingerprints within the Hamming radius differ by at most
   ``radius // 8`` bits in some block, so the index lookup has no false negatives (Norouzi et al., "Fast Search in
   Hamming Space with Multi-Index Hashing", 2012).
3. Candidates are verified by the exact weighted Jaccard similarity of their shingles. Shingles that occur in more
   items get lower weights, so a shared question template contributes little.

A window whose fraction of known shingles is below ``threshold`` cannot pass step 3. Pruning those windows does not
affect recall, and means that the corpus is scanned once and only passages of known shingles are shuffled. Passages
are deduplicated, so each is processed once regardless of how many documents contain it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_repeat,
    bit_count,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    flatten,
    get,
    getbit,
    greatest,
    inline,
    lag,
    least,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    reverse,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from obsflow.functions.salts import explode_salt_mask, compute_salt, collect_salt_mask
from obsflow.llm.rows import document_key, let, pack_row, unpack_row
from obsflow.llm.tables import read_benchmark, read_documents
from obsflow.operators.joins import with_join_hint
from obsflow.sources.scratch import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
BITS, BLOCKS, BLOCK_BITS = 64, 8, 8
# Weight of a shingle that occurs in at most one item. Integer weights keep the sums exact.
FULL_WEIGHT = 1000
# Maximum size of the Bloom filter of benchmark shingles, in 64-bit words, regardless of benchmark size.
FILTER_SIZE_WORDS = 2**21
# Window start positions per passage. Longer runs of known shingles are split into overlapping passages.
PASSAGE_STARTS = 512


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    radius: int = 15,
) -> DataFrame:
    """Return the best-matching window for each benchmark item (``item_id``, ``text``) found in each document.

    Output columns: ``id_col``, ``item_id``, ``similarity``, ``first_word`` (zero-based) and the Hamming ``distance``
    between fingerprints. Ties go to the earliest window. A window that extends past the end of a text is padded
    with unknown shingles.

    Null texts and texts without words never match. A text shorter than a shingle is treated as a single shingle, so
    an item that short only matches documents consisting of exactly those words. Texts are never truncated. Duplicate
    rows count once; other rows with a null or duplicate id are processed independently. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    matches = _find_matches(
        docs, items, id_col, text_col, shingle_words, threshold, radius
    )
    return matches.select(
        col("doc.id").alias(id_col), "item_id", "similarity", "first_word", "distance"
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    radius: int = 15,
) -> DataFrame:
    """Return the rows for which ``find_benchmark_items`` finds no match, with all columns unchanged."""
    matches = _find_matches(
        docs, items, id_col, text_col, shingle_words, threshold, radius
    )
    contaminated = with_join_hint(
        matches.select("doc.*").distinct(), "contaminated"
    ).select(struct("*").alias("doc"))
    return unpack_row(
        pack_row(docs, doc=document_key(id_col, text_col)).join(
            contaminated, "doc", "left_anti"
        )
    )


def _find_matches(
    docs: DataFrame,
    items: DataFrame,
    id_col: str,
    text_col: str,
    shingle_words: int,
    threshold: float,
    radius: int,
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    item_shingles = _build_weighted_shingles(items, shingle_words)
    item_fingerprints = _compute_item_fingerprints(item_shingles)
    # Safe to collect: a benchmark of n words has fewer than sqrt(2 n) distinct lengths.
    lengths = sorted(
        row.length for row in item_fingerprints.select("length").distinct().collect()
    ) or [1]

    texts = docs.select(
        document_key(id_col, text_col).alias("doc"), col(text_col).alias("text")
    )
    hits = _find_matching_shingles(texts, item_shingles, shingle_words)
    occurrences = materialize(_build_passages(hits, lengths[-1], threshold), "places")
    salts = collect_salt_mask(col("salt")).alias("salts")
    passages = materialize(
        occurrences.groupBy("passage").agg(F.first("cells").alias("cells"), salts),
        "passages",
    )

    candidates = _join_within_hamming_radius(
        _compute_window_fingerprints(passages, lengths, threshold),
        item_fingerprints,
        radius,
    )
    verified = _add_jaccard_similarity(candidates, passages, item_shingles).filter(
        col("similarity") >= threshold
    )
    matches = occurrences.drop("cells").join(
        verified.withColumn("salt", explode_salt_mask("salts")), ["passage", "salt"]
    )
    sort_key = struct(
        (-col("similarity")).alias("loss"),
        expr("begin + start AS first_word"),
        "distance",
    )
    best = matches.groupBy("doc", "item").agg(F.min(sort_key).alias("best"))
    return best.selectExpr(
        "doc",
        "item.id AS item_id",
        "-best.loss AS similarity",
        "best.first_word",
        "best.distance",
    )


def _build_shingles(text_col: str, width: int) -> Column:
    def to_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - width + 1, lit(1)))
        shingles = transform(
            starts, lambda start: array_join(F.slice(words, start, width), " ")
        )
        return when(size(words) > 0, shingles)

    return let(regexp_extract_all(lower(text_col), lit(WORD_PATTERN), 0), to_shingles)


def _build_weighted_shingles(items: DataFrame, width: int) -> DataFrame:
    """Return one row per ``item`` and ``shingle``, with its count in the item (``times``) and its ``weight``."""
    distinct_items = items.select(
        document_key("item_id", "text").alias("item"), "text"
    ).distinct()
    shingles = distinct_items.select(
        "item", explode(_build_shingles("text", width)).alias("shingle")
    )
    shingle_counts = shingles.groupBy("item", "shingle").agg(
        F.count("*").alias("times")
    )
    weights = shingle_counts.groupBy("shingle").agg(
        ceil(FULL_WEIGHT / (1 + log(F.count("*")))).alias("weight")
    )
    return materialize(shingle_counts.join(weights, "shingle"), "item-shingles")


def _compute_item_fingerprints(item_shingles: DataFrame) -> DataFrame:
    """Return each ``item`` with its ``length`` in shingles, total ``item_weight`` and SimHash (``item_print``)."""
    shingle_counts = collect_list(struct("shingle", "times"))
    votes = aggregate(
        shingle_counts,
        _zero_bit_votes(),
        lambda acc, x: _add_bit_votes(acc, x["shingle"], x["times"]),
    )
    fingerprints = item_shingles.groupBy("item").agg(
        F.sum("times").cast("int").alias("length"),
        F.sum(col("times") * col("weight")).alias("item_weight"),
        _fingerprint_from_votes(_zero_bit_votes(), votes).alias("item_print"),
    )
    return materialize(fingerprints, "item-prints")


def _zero_bit_votes() -> Column:
    return array_repeat(lit(0).cast("long"), BITS)


def _add_bit_votes(votes: Column, shingle: Column, count: Column) -> Column:
    """Update the SimHash votes: add ``count`` for each set bit of the shingle's hash and subtract it for the rest."""
    return let(
        xxhash64(shingle),
        lambda h: transform(votes, lambda n, bit: n + count * (2 * getbit(h, bit) - 1)),
    )


def _fingerprint_from_votes(before: Column, after: Column) -> Column:
    """Build a SimHash from two cumulative vote arrays, setting each bit where ``after`` exceeds ``before``."""
    bits = reverse(zip_with(before, after, lambda old, new: (new > old).cast("long")))
    return aggregate(
        bits, lit(0).cast("long"), lambda acc, bit: shiftleft(acc, 1).bitwiseOR(bit)
    )


def _find_matching_shingles(
    texts: DataFrame, item_shingles: DataFrame, width: int
) -> DataFrame:
    """Return ``doc``, ``position``, ``shingle`` and ``weight`` for each document shingle found in the benchmark."""
    word_index = expr(f"shiftrightunsigned(hash, 18) % {FILTER_SIZE_WORDS}")
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    hashed = item_shingles.select(xxhash64("shingle").alias("hash"))
    bloom_filter = hashed.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )

    shingles = texts.select(
        "doc", posexplode(_build_shingles("text", width)).alias("position", "shingle")
    )
    probes = shingles.withColumn("hash", xxhash64("shingle")).withColumn(
        "word", word_index
    )
    candidates = probes.join(broadcast(bloom_filter), "word").filter(
        col("bits").bitwiseAND(bit_mask) == bit_mask
    )
    vocabulary = with_join_hint(
        item_shingles.select("shingle", "weight").distinct(), "vocabulary"
    )
    return candidates.select("doc", "position", "shingle").join(vocabulary, "shingle")


def _build_passages(
    hits: DataFrame, max_item_length: int, threshold: float
) -> DataFrame:
    """Group nearby hits into passages: ``doc``, ``begin``, ``cells`` (null if unknown) and their hash ``passage``."""
    doc_window = Window.partitionBy("doc").orderBy("position")
    max_gap = math.ceil((1 - threshold) * max_item_length)
    gap = col("position") - lag("position").over(doc_window) - 1
    # Hits from duplicate rows are deduplicated map-side, so a document's task receives at most one per word.
    with_gap = hits.distinct().withColumn("gap", when(gap <= max_gap, gap))
    with_begin = with_gap.withColumn(
        "begin", F.max(when(col("gap").isNull(), col("position"))).over(doc_window)
    )
    first, last = (
        f"greatest(position - begin - {overlap}, 0) DIV {PASSAGE_STARTS}"
        for overlap in (max_item_length - 1, 0)
    )
    tiled = with_begin.selectExpr("*", f"explode(sequence({first}, {last})) AS tile")
    tiled = tiled.withColumn("begin", expr(f"int(begin + tile * {PASSAGE_STARTS})"))
    cell = struct("shingle", "weight")
    pad_length = least("gap", col("position") - col("begin"))
    padded = array_append(array_repeat(when(lit(False), cell), pad_length), cell)
    cells = flatten(
        sort_array(collect_list(struct("position", padded.alias("padded"))))["padded"]
    )
    passages = tiled.groupBy("doc", "begin").agg(cells.alias("cells"))
    return passages.withColumns(
        {"passage": unhex(sha2(to_json("cells"), 256)), "salt": compute_salt("doc")}
    )


def _compute_window_fingerprints(
    passages: DataFrame, lengths: list[int], threshold: float
) -> DataFrame:
    """Return ``passage``, ``start``, ``length`` and ``fingerprint`` for each window with enough known shingles.

    Windows only start at known shingles, since advancing past a leading unknown shingle never lowers similarity.
    Prefix sums make the cost of a fingerprint independent of the window length.
    """

    def append_prefix_sum(acc: Column, cell: Column) -> Column:
        last = element_at(acc, -1)
        is_known = cell.isNotNull().cast("int")
        return array_append(
            acc,
            make_prefix_sum(
                last["known"] + is_known,
                _add_bit_votes(last["votes"], cell["shingle"], is_known),
            ),
        )

    def make_prefix_sum(known_count: Column, votes: Column) -> Column:
        return struct(known_count.alias("known"), votes.alias("votes"))

    def prefix_sum_at(start: Column, length: Column | int = 0) -> Column:
        return get("tallies", least(start + length, size("tallies") - 1))

    def is_candidate_start(start: Column) -> Column:
        known_count = (
            prefix_sum_at(start, col("length"))["known"] - prefix_sum_at(start)["known"]
        )
        return (prefix_sum_at(start, 1)["known"] > prefix_sum_at(start)["known"]) & (
            known_count / col("length") >= threshold
        )

    def build_window(start: Column) -> Column:
        fingerprint = _fingerprint_from_votes(
            prefix_sum_at(start)["votes"], prefix_sum_at(start, col("length"))["votes"]
        )
        return struct(start.alias("start"), fingerprint.alias("fingerprint"))

    # A passage is small but expands to hundreds of windows, so size-based partitioning would create too few tasks.
    num_partitions = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prefix_sums = aggregate(
        "cells", array(make_prefix_sum(lit(0), _zero_bit_votes())), append_prefix_sum
    )
    with_prefix_sums = passages.repartition(num_partitions, "passage").select(
        "passage", prefix_sums.alias("tallies")
    )
    eligible_lengths = F.filter(
        lit(lengths), lambda length: (size("tallies") - 1) / length >= threshold
    )
    with_length = with_prefix_sums.select(
        "*", explode(eligible_lengths).alias("length")
    )
    starts = F.filter(
        sequence(lit(0), least(size("tallies") - 1, lit(PASSAGE_STARTS)) - 1),
        is_candidate_start,
    )
    return with_length.select(
        "passage", "length", inline(transform(starts, build_window))
    )


def _join_within_hamming_radius(
    windows: DataFrame, item_fingerprints: DataFrame, radius: int
) -> DataFrame:
    """Join windows to items of the same length whose fingerprints differ in at most ``radius`` bits."""

    def explode_blocks(fingerprint_col: str) -> Column:
        shifts = range(0, BITS, BLOCK_BITS)
        values = [
            shiftright(fingerprint_col, shift).bitwiseAND(2**BLOCK_BITS - 1)
            for shift in shifts
        ]
        return posexplode(array(*values)).alias("block", "value")

    flip_masks = [
        mask for mask in range(2**BLOCK_BITS) if mask.bit_count() <= radius // BLOCKS
    ]
    item_blocks = item_fingerprints.select(
        "item.*", "length", "item_weight", "item_print", explode_blocks("item_print")
    )
    index = item_blocks.withColumn(
        "value", explode(array(*[col("value").bitwiseXOR(mask) for mask in flip_masks]))
    )
    pairs = windows.select("*", explode_blocks("fingerprint")).join(
        with_join_hint(index, "index"), ["length", "block", "value"]
    )
    distance = bit_count(col("fingerprint").bitwiseXOR(col("item_print"))).alias(
        "distance"
    )
    item = struct("anonymous", "id", "digest").alias("item")
    within_radius = pairs.filter(distance <= radius)
    return within_radius.select(
        "passage", "start", "length", item, "item_weight", distance
    ).distinct()


def _add_jaccard_similarity(
    candidates: DataFrame, passages: DataFrame, item_shingles: DataFrame
) -> DataFrame:
    """Add the weighted Jaccard ``similarity`` between the window and item shingles of each candidate."""
    keys = [*candidates.columns, "salts"]
    cells = inline(array_compact(F.slice("cells", col("start") + 1, col("length"))))
    window_shingles = (
        candidates.join(passages, "passage")
        .select(*keys, cells)
        .groupBy(*keys, "shingle", "weight")
        .count()
    )
    joined = window_shingles.join(
        item_shingles.drop("weight"), ["item", "shingle"], "left"
    )
    intersection = F.sum(least("count", coalesce("times", lit(0))) * col("weight"))
    window_weight = (
        F.sum(col("count") * col("weight"))
        + (col("length") - F.sum("count")) * FULL_WEIGHT
    )
    return joined.groupBy(*keys).agg(
        (intersection / (window_weight + col("item_weight") - intersection)).alias(
            "similarity"
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, number of matched items and highest ``similarity``."""
    docs = read_documents(spark, data_dir)
    matches = find_benchmark_items(docs, read_benchmark(spark, data_dir))
    match_stats = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    doc_stats = (
        docs.select("doc_id")
        .join(match_stats, "doc_id", "left")
        .fillna(0, ["n_items", "similarity"])
    )
    return doc_stats.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "similarity"
    )
