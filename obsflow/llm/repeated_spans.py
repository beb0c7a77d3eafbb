"""Deduplicate passages across documents using a sliding window of sentences.

Based on the span deduplication in Raffel et al., "Exploring the Limits of Transfer Learning with a Unified Text-to-Text
Transformer" (2020). Each sentence starts one span and ends another. Spans are hashed and joined across the corpus; the
first occurrence is kept, and every sentence covered by a later occurrence is removed. Where sentences are long enough
for a duplicate passage to go undetected, extra spans start mid-sentence, selected by winnowing (Schleimer,
Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", 2003).

The join shuffles hashes and offsets rather than text. The first document containing a span is found with a partial
aggregate, and the join back is salted to avoid skew, even if a passage appears in a third of the documents.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    spark_partition_id,
    when,
)

from obsflow.functions.salts import explode_salt_mask, compute_salt, collect_salt_mask
from obsflow.llm.batches import slice_by_weight
from obsflow.llm.rows import document_key, pack_row, unpack_row
from obsflow.llm.tables import read_documents
from obsflow.sources.scratch import materialize

# Matches a newline or CJK terminator, or another terminator followed by optional closing punctuation and whitespace.
SENTENCE_END = re.compile(r"""[.!?…。！？\n](?:(?<=[。！？\n])\s*|["')\]”’»]*+\s+)""")
_WORD = re.compile(r"\S+")
_HASH_COLUMNS = ["high", "low"]
_BYTES_AT_ONCE = 2**20


@dataclass(frozen=True)
class SpanRule:
    """Window size settings for spans, which extend forwards from each sentence start and backwards from each end.

    A span contains ``sentences`` sentences by default. It is extended until it has ``min_words`` words, because a few
    short sentences can repeat by chance. It ends early once it has ``enough_words`` words, so duplicates of one or two
    long sentences are also detected. Spans that would extend past either end of the text are dropped.

    Any run of sentences long enough to form a span is therefore fully covered by spans contained within it.
    Forward spans alone would miss the final sentences, because spans starting there extend beyond the run.

    Every passage longer than twice ``enough_words`` contains a span determined only by its content, not its position.
    If no sentence-aligned span fits, it is the ``enough_words`` words starting at the longest word that leaves room.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 25

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Return the start and end word offsets of the sorted spans, and a 128-bit hash of each span's words."""
        sentences = [text[begin:end].split() for begin, end in _sentence_ranges(text)]
        words = list(chain.from_iterable(sentences))
        boundaries = np.cumsum([0, *map(len, sentences)])
        starts, ends = self._of_whole_sentences(boundaries)
        reversed_spans = self._of_whole_sentences(len(words) - boundaries[::-1])
        backward_spans = zip(
            *((len(words) - offsets).tolist() for offsets in reversed(reversed_spans))
        )
        winnowed_spans = [
            (start, start + self.enough_words)
            for start in self._inner_starts(words, starts, ends)
        ]
        ranges = sorted(
            {*zip(starts.tolist(), ends.tolist()), *backward_spans, *winnowed_spans}
        )
        hashes = [
            xxhash.xxh3_128_digest(" ".join(words[start:end]).encode())
            for start, end in ranges
        ]
        return (
            *np.fromiter(chain.from_iterable(ranges), np.int32).reshape(-1, 2).T,
            hashes,
        )

    def cut(
        self, text: str, spans: list[list[int]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Remove sentences covered by the sorted spans, returning the new text and the removed code point ranges.

        A partially covered sentence is kept intact, unless at least ``min_words`` of its words are duplicated or the
        duplicate contains no complete sentence. In those cases only the duplicated words are removed.
        """
        sentences = [
            [word.start() for word in _WORD.finditer(text, *char_range)]
            for char_range in _sentence_ranges(text)
        ]
        word_offsets = [*chain.from_iterable(sentences), len(text)]
        boundaries = [0, *accumulate(map(len, sentences))]
        removed = []
        for start, end in _merge_ranges(spans):
            aligned_start = boundaries[bisect_left(boundaries, start)]
            aligned_end = boundaries[bisect_right(boundaries, end) - 1]
            if aligned_start < aligned_end:
                start = (
                    aligned_start if aligned_start - start < self.min_words else start
                )
                end = aligned_end if end - aligned_end < self.min_words else end
            removed.append((word_offsets[start], word_offsets[end]))
        gaps = pairwise([(0, 0), *removed, (len(text), len(text))])
        return (
            "".join(
                text[prev_range[1] : next_range[0]] for prev_range, next_range in gaps
            ),
            removed,
        )

    def _of_whole_sentences(
        self, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = boundaries[:-1]
        min_ends, max_ends = (
            boundaries.searchsorted(starts + num_words)
            for num_words in (self.min_words, self.enough_words)
        )
        ends = np.minimum(
            np.maximum(np.arange(len(starts)) + self.sentences, min_ends), max_ends
        )
        return starts[ends < len(boundaries)], boundaries[ends[ends < len(boundaries)]]

    def _inner_starts(
        self, words: list[str], starts: np.ndarray, ends: np.ndarray
    ) -> set[int]:
        window_size = 2 * self.enough_words + 1
        window_starts = np.arange(len(words) - window_size + 1)
        # Ignore spans that touch a window's edge, because a sentence boundary there depends on the surrounding text.
        next_end = np.append(ends, len(words))[
            starts.searchsorted(window_starts, side="right")
        ]
        uncovered_starts = window_starts[next_end >= window_starts + window_size]
        if not len(uncovered_starts):
            return set()
        word_lengths = sliding_window_view(
            np.fromiter(map(len, words), np.int32), window_size - self.enough_words + 1
        )
        return set(
            (uncovered_starts + word_lengths[uncovered_starts].argmax(axis=1)).tolist()
        )


def remove_repeated_spans(
    docs: DataFrame,
    rule: SpanRule = SpanRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate sentences from each row's text and add the ranges ``removed`` from the original text.

    Ranges run from ``start`` to ``end`` (exclusive), in code points. Spans are compared by their words, ignoring
    whitespace. The occurrence kept is the earliest in the document with the smallest ID. A fully duplicated document
    keeps its row, with an empty text.

    Null texts and texts too short to form a span are unchanged, and long texts are not truncated. Rows with the same
    ID are not deduplicated against each other, and null IDs sort last. An existing ``removed`` column is overwritten,
    other columns are preserved, and empty input produces empty output.
    """
    packed_df = pack_row(docs, doc=document_key(id_col, text_col))
    text = make_valid_utf8(col("row")[text_col])
    hashed_df = _hash_spans(
        packed_df.select("doc", coalesce(text, lit("")).alias("text")), rule
    )
    # Salt by partition ID too, to spread out duplicate rows. Materialize so both sides of the join see the same salts.
    spans_df = materialize(
        hashed_df.withColumn("salt", compute_salt("doc", spark_partition_id())), "spans"
    )

    first_in_doc_df = spans_df.filter(~col("again"))
    span_stats_df = first_in_doc_df.groupBy(*_HASH_COLUMNS).agg(
        F.min("doc.id").alias("first_id"),
        count("*").alias("holders"),
        collect_salt_mask(col("salt")).alias("salts"),
    )
    shared_spans_df = span_stats_df.filter("holders > 1").select(
        *_HASH_COLUMNS, "first_id", explode_salt_mask("salts").alias("salt")
    )
    cross_doc_duplicates_df = first_in_doc_df.join(
        shared_spans_df, [*_HASH_COLUMNS, "salt"]
    ).filter("doc.id IS DISTINCT FROM first_id")
    duplicates_df = cross_doc_duplicates_df.select("doc", "start", "end").unionByName(
        spans_df.filter("again").select("doc", "start", "end")
    )
    removal_ranges_df = duplicates_df.groupBy("doc").agg(
        sort_array(collect_set(array("start", "end"))).alias("cuts")
    )

    @arrow_udf("struct<text: string, removed: array<struct<start: int, end: int>>>")
    def remove_spans(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        removed_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        pairs = zip(texts, ranges)
        results = [
            (
                rule.cut(text.as_py(), doc_ranges.as_py())
                if doc_ranges.is_valid
                else (None, [])
            )
            for text, doc_ranges in pairs
        ]
        return pa.array(
            results, pa.struct([("text", pa.string()), ("removed", removed_type)])
        )

    # Pass null for texts without duplicates to avoid serialising them from the JVM to Python.
    result = remove_spans(when(col("cuts").isNotNull(), text), "cuts")
    deduplicated_df = packed_df.join(
        materialize(removal_ranges_df, "cuts"), "doc", "left"
    ).select("row", result.alias("result"))
    updated_row = col("row").withField(
        text_col, coalesce("result.text", col("row")[text_col])
    )
    return unpack_row(
        deduplicated_df.withColumn("row", updated_row), removed=col("result.removed")
    )


def _hash_spans(texts_df: DataFrame, rule: SpanRule) -> DataFrame:
    """Return one row per span: ``doc``, word offsets, hash halves and a within-document duplicate flag (``again``)."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_weight(
                pc.binary_length(batch["text"]).to_numpy(), _BYTES_AT_ONCE
            ):
                starts, ends, hashes = zip(
                    *(rule.spans(text) for text in batch["text"][chunk].to_pylist())
                )
                doc_indices = np.repeat(
                    np.arange(chunk.start, chunk.stop),
                    [len(doc_hashes) for doc_hashes in hashes],
                )
                hash_halves = np.frombuffer(
                    b"".join(map(b"".join, hashes)), "<i8"
                ).reshape(-1, 2)
                is_duplicate = pa.array(
                    [
                        flag
                        for doc_hashes in hashes
                        for flag in _flag_duplicates(doc_hashes)
                    ],
                    pa.bool_(),
                )
                columns = [
                    batch["doc"].take(doc_indices),
                    np.concatenate(starts),
                    np.concatenate(ends),
                    *hash_halves.T,
                    is_duplicate,
                ]
                yield pa.record_batch(
                    columns, names=["doc", "start", "end", *_HASH_COLUMNS, "again"]
                )

    doc_type = texts_df.schema["doc"].dataType.simpleString()
    return texts_df.mapInArrow(
        hash_batches,
        f"doc {doc_type}, start int, end int, high long, low long, again boolean",
    )


def _flag_duplicates(hashes: list[bytes]) -> list[bool]:
    first_seen: dict[bytes, int] = {}
    return [
        first_seen.setdefault(digest, index) < index
        for index, digest in enumerate(hashes)
    ]


def _sentence_ranges(text: str) -> Iterator[tuple[int, int]]:
    """Return each sentence's character range, from its first word to the start of the next sentence."""
    begin = len(text) - len(text.lstrip())
    boundaries = [begin, *(match.end() for match in SENTENCE_END.finditer(text, begin))]
    return pairwise(
        boundaries if boundaries[-1] == len(text) else [*boundaries, len(text)]
    )


def _merge_ranges(ranges: list[list[int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges. The input must be sorted."""
    merged: list[tuple[int, int]] = []
    for start, end in ranges:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's deduplicated text with the number of passages and characters removed."""
    deduplicated_df = remove_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    removed_chars = aggregate(
        "removed", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return deduplicated_df.select(
        "doc_id",
        "text",
        size("removed").alias("removed_spans"),
        removed_chars.alias("removed_chars"),
    )
