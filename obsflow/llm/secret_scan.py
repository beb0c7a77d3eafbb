"""Detect secrets in text by analyzing the variables that literals are assigned to.

Three base regexes match obvious secrets. In addition, assignments are tokenized into names and literals, constants
are propagated through aliases, concatenation and interpolation, and each literal is scored by the most sensitive
name it flows into. For example, ``a = "q7Lx"; b = a + "9fTz2"; db_password = b`` flags both literals, while
``password = os.environ["PW"]`` and ``token_url = "https://example.org"`` flag none.

Documents are scanned independently, so the scan is a single pass with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    make_valid_utf8,
    sha2,
    size,
    transform,
)

from obsflow.llm.assignments import Assignment, parse_assignments
from obsflow.llm.tables import read_documents

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "literal")
_ASSIGN_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{24,}")
MIN_SECRET_LENGTH = 6

# Confidence that a name with each suffix holds a secret. Names are normalized to snake_case before matching.
SENSITIVE_SUFFIX_WEIGHTS = {
    r"password|passwd|passphrase|secret|(?:api|access|private|secret|signing|encryption|master|account)_?key": 1.0,
    r"token|credentials?|authorization|secret_key_base": 0.9,
    r"(?:^|_)(?:pwd|pass|pw|auth|bearer|psk|dsn|connection_string)": 0.8,
    r"(?:^|_)(?:key|salt|cookie|session_id)": 0.5,
}
# Qualifiers that may follow a sensitive suffix without changing the meaning of the name.
_QUALIFIERS = (
    r"(?:_(?:\d+|value|string|str|text|plain|b64|base_64|hex|prod|dev|live|old|new))*$"
)
_SENSITIVE_NAME_PATTERNS = [
    (re.compile(f"(?:{suffix}){_QUALIFIERS}"), weight)
    for suffix, weight in SENSITIVE_SUFFIX_WEIGHTS.items()
]
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")
# Placeholder values that documentation and templates use instead of real secrets.
_PLACEHOLDER = re.compile(
    r"<.*>|\{\{.*\}\}|%\(?\w+\)?[s%]|(?:your|example|dummy|sample|insert|enter)[\s_-].*"
    r"|change[_-]?me|redacted|placeholder|password|undefined|required|optional",
    re.IGNORECASE,
)
_CHARACTER_CLASSES = [
    frozenset(range(ord(first), ord(last) + 1)) for first, last in ("az", "AZ", "09")
]
_SECRET_SCHEMA = (
    "struct<kind: string, start: int, end: int, target: string, score: double>"
)


def find_secrets(
    docs: DataFrame, *, text_col: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Add a ``secrets`` array of (``kind``, ``start``, ``end``, ``target``, ``score``), sorted by start, then kind.

    Offsets are in code points and ``end`` is exclusive. A base span covers the full regex match (leftmost and
    non-overlapping within its kind) and has score 1 and no target. A ``literal`` span excludes the quotes, and its
    ``target`` is the name that gave it the highest score, with ties going to the first one.

    Null and empty texts have no secrets, and long texts are not truncated. Only ``text_col`` is read, so duplicate
    rows get the same result. An existing ``secrets`` column is overwritten, and empty input gives empty output.
    """

    @arrow_udf(f"array<{_SECRET_SCHEMA}>")
    def scan_batch(texts: pa.Array) -> pa.Array:
        field_types = {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "target": pa.string(),
        }
        spans_per_text = [_scan_text(text.as_py() or "", min_score) for text in texts]
        return pa.array(
            spans_per_text, pa.list_(pa.struct(field_types | {"score": pa.float64()}))
        )

    return docs.withColumn("secrets", scan_batch(make_valid_utf8(text_col)))


def _scan_text(text: str, min_score: float) -> list[tuple]:
    assign_matches = (
        _ASSIGN_PATTERN.finditer(text) if "=" in text or ":" in text else []
    )
    matches_by_kind = {
        "assign": [
            match for match in assign_matches if len(match[2]) >= MIN_SECRET_LENGTH
        ],
        "access": _ACCESS_KEY_PATTERN.finditer(text),
        "hex": _HEX_PATTERN.finditer(text),
    }
    base_spans = [
        (kind, *match.span(), None, 1.0)
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    spans = [*base_spans, *_find_secret_literals(text, min_score)]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _find_secret_literals(text: str, min_score: float) -> Iterator[tuple]:
    """Trace sensitive assignments back to their literals, highest score first, visiting each literal once."""
    scored_targets = [
        (_score_name(target.name) * _score_value(target), target)
        for target in parse_assignments(text)
    ]
    visited: set[int] = set()
    for score, target in sorted(scored_targets, key=lambda pair: -pair[0]):
        stack = [target] if score >= min_score and score > 0 else []
        while stack:
            if id(source := stack.pop()) not in visited:
                visited.add(id(source))
                stack += source.sources
                for start, end in source.literals:
                    if not _PLACEHOLDER.fullmatch(text, start, end):
                        yield "literal", start, end, target.name, round(score, 4)


def _score_name(name: str) -> float:
    normalized_name = "_".join(_NAME_WORD.findall(name)).lower()
    return next(
        (
            weight
            for pattern, weight in _SENSITIVE_NAME_PATTERNS
            if pattern.search(normalized_name)
        ),
        0.0,
    )


def _score_value(value: Assignment) -> float:
    """Score a constant-folded value from 0 to 1, higher if it is quoted, mixes character classes and is long."""
    if value.length < MIN_SECRET_LENGTH or len(value.alphabet) < 4:
        return 0.0
    has_lower, has_upper, has_digits = (
        not value.alphabet.isdisjoint(char_class) for char_class in _CHARACTER_CLASSES
    )
    is_complex = value.length >= 16 and len(value.alphabet) >= 10 and has_digits
    points = (
        3
        + 3 * value.quoted
        + 3 * has_digits
        + (has_lower and has_upper)
        + 2 * is_complex
        - 2 * (ord(" ") in value.alphabet)
    )
    return min(points, 10) / 10


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts by kind, their SHA-256 digest, and all spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )
