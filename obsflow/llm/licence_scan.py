"""Detect licences by sentence matching.

Based on German, Manabe and Inoue, "A sentence-matching method for automatic license identification of source code
files" (2010). Comment markers are stripped and the text is split into sentences. Each sentence is normalised and
mapped to the IDs of the known licence sentences it contains, then ordered rules map sequences of IDs to licences.

All logic is built from column expressions, so the scan runs in a single pass in the JVM without a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    trim,
    upper,
    when,
)

from obsflow.llm.licence_rules import (
    LICENCE_KEYWORDS,
    NORMALISATION_RULES,
    LEGAL_WORDING,
    RESERVATION,
    RESERVED,
    RULES,
    SENTENCE_PATTERNS,
)
from obsflow.llm.rows import let, pack_row, unpack_row
from obsflow.llm.tables import read_documents

# Placeholder IDs for a non-licence sentence and for an unrecognised licence-related sentence.
ORDINARY, UNKNOWN = ".", "unknown"
# Maximum placeholders allowed between two steps of a rule. List numbers and abbreviations produce such sentences.
MAX_SKIPPED_SENTENCES = 3
_COMMENT_MARKER = r"(?m)^[ \t]*+(?:[#;%*/!-]++|<!--|(?i:rem|dnl)\b)"
_SENTENCE_BREAK = r"[.!?](?<!\b(?i:v|ver)\.)[\"')]*+\s++|\n[ \t\r]*+\n"
_SPDX_TAG = r"SPDX-License-Identifier:([\w.+() \t-]+)"
_SPDX_NAME = r"(?<![\w.+-])(?<!WITH )(?!(?:AND|OR|WITH)\b)\w[\w.+-]*"


def find_licences(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add the ``licences`` declared in each row's text and the IDs of its ``licence_sentences``.

    Both arrays are in text order, and licences are deduplicated. A licence is not reported if it is only mentioned,
    is negated, or has its sentences out of order. If two rules match the same sentences, the earlier one applies.

    Null and empty texts produce empty arrays, and long texts are not truncated. Only the text column is read, so
    duplicate rows get the same result. Existing columns with either output name are overwritten, and empty input
    produces empty output.
    """
    text = col(text_col)
    sentences = split(regexp_replace(text, _COMMENT_MARKER, ""), _SENTENCE_BREAK)
    sentence_ids = when(
        _has_licence_keyword(text), flatten(transform(sentences, _match_sentence_ids))
    ).otherwise(array())
    scanned_df = pack_row(docs, found=let(sentence_ids, _apply_rules))
    return unpack_row(
        scanned_df,
        licences=col("found.licences"),
        licence_sentences=col("found.sentences"),
    )


def _has_licence_keyword(text: Column) -> Column:
    return let(
        lower(text),
        lambda lowered: reduce(
            Column.__or__, [lowered.contains(keyword) for keyword in LICENCE_KEYWORDS]
        ),
    )


def _normalise_sentence(sentence: Column) -> Column:
    cleaned = regexp_replace(lower(sentence), r"(?<!\d)\.|\.(?!\d)", " ")
    cleaned = trim(regexp_replace(cleaned, r"[^\p{L}\p{N}.]+", " "))
    return reduce(
        lambda text, rule: regexp_replace(text, *rule),
        NORMALISATION_RULES.items(),
        cleaned,
    )


def _match_sentence_ids(sentence: Column) -> Column:
    """Return a sentence's IDs in order. Several can match, as headings and list items often lack a full stop."""

    def find_matches(normalised: Column) -> Column:
        matches = []
        for priority, (identifier, pattern) in enumerate(SENTENCE_PATTERNS):
            name, colon, template = identifier.partition(":")
            suffix = (
                regexp_replace(
                    regexp_extract(normalised, pattern, 0), pattern, template
                )
                if colon
                else lit("")
            )
            identifier = concat(lit(name + colon), upper(translate(suffix, " ", "-")))
            position = regexp_instr(normalised, lit(pattern))
            match = struct(
                position.alias("place"),
                lit(priority).alias("order"),
                identifier.alias("identifier"),
            )
            matches.append(when(normalised.rlike(pattern), match))
        return sort_array(array_compact(array(*matches)))

    def deduplicate_by_position(matches: Column) -> Column:
        return F.filter(
            matches,
            lambda match, i: ~match["place"].eqNullSafe(get(matches, i - 1)["place"]),
        )

    def classify_sentence(normalised: Column) -> Column:
        spdx_tags = array_join(regexp_extract_all(sentence, lit(_SPDX_TAG)), " ")
        spdx_ids = transform(
            regexp_extract_all(spdx_tags, lit(_SPDX_NAME), 0),
            lambda name: concat(lit("spdx:"), name),
        )
        matched_ids = concat(
            spdx_ids,
            let(find_matches(normalised), deduplicate_by_position)["identifier"],
        )
        fallback_ids = array(
            when(normalised.rlike(LEGAL_WORDING), UNKNOWN).otherwise(ORDINARY)
        )
        return let(
            matched_ids,
            lambda identifiers: when(size(identifiers) > 0, identifiers).otherwise(
                fallback_ids
            ),
        )

    return when(
        _has_licence_keyword(sentence),
        let(_normalise_sentence(sentence), classify_sentence),
    ).otherwise(array(lit(ORDINARY)))


def _apply_rules(sentence_ids: Column) -> Column:
    """Resolve sentence IDs to licences by applying each rule in order, replacing the matched IDs with ``=licence``."""
    gap_pattern = rf"(?: (?:\{ORDINARY}|{UNKNOWN})){{0,{MAX_SKIPPED_SENTENCES}}} "
    rewritten = array_join(sentence_ids, " ")
    for licence, steps in RULES:
        rewritten = regexp_replace(
            rewritten, rf"(?<!\S){gap_pattern.join(steps)}(?!\S)", f"={licence}"
        )

    def fall_back_to_reserved(matched_licences: Column) -> Column:
        is_reserved = (size(matched_licences) == 0) & array_contains(
            sentence_ids, RESERVATION
        )
        return when(is_reserved, array(lit(RESERVED))).otherwise(matched_licences)

    matched_licences = array_distinct(regexp_extract_all(rewritten, lit(r"=(\S+)")))
    licences = when(
        size(sentence_ids) > 0, let(matched_licences, fall_back_to_reserved)
    ).otherwise(array())
    return struct(
        licences.alias("licences"),
        array_remove(sentence_ids, ORDINARY).alias("sentences"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence count, plus its licences and licence sentence IDs as comma-separated strings."""
    return find_licences(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        size("licences").alias("n_licences"),
        array_join("licences", ",").alias("licences"),
        array_join("licence_sentences", ",").alias("licence_sentences"),
    )
