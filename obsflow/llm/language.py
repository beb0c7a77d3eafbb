"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter has a random vector
of +1 and -1. An n-gram vector is the product of its letter vectors, each rotated by its position, and a text's profile
is the sum of its n-gram vectors. A language's prototype is the sum of its texts' normalised profiles, and a text is
assigned to the prototype with the highest cosine similarity. An n-gram that occurs c times has weight sqrt(c), so
that one repeated word does not dominate the profile.

Letter vectors are derived from the code point and a seed, so any script is supported and the model does not need
to store them.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from obsflow.llm.rows import pack_row, unpack_row
from obsflow.llm.tables import read_documents

UNDETERMINED = "und"
# A column with more distinct labels is unlikely to hold languages. Also bounds the model size sent to each task.
MAX_LANGUAGES = 2000
NGRAM_SIZE = 3
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
# The sum of this many bits fits in a byte, so eight dimensions can be added as one 64-bit integer.
_NGRAM_BATCH_SIZE = 255


class TextProfiler:
    """Computes text profiles. Vectors are stored as bits (1 represents -1), so binding (multiplication) is an XOR."""

    def __init__(self, dimensions: int, seed: int):
        self._dimensions, self._seed = dimensions, seed
        self._row_of = np.full(2**_CODE_POINT_BITS, -1, np.int32)
        self._rotations = np.zeros((NGRAM_SIZE, 64, dimensions // 8), np.uint8)
        self._letters = 0

    def letter_bits(self, code_point: int) -> np.ndarray:
        """Return the deterministic pseudorandom bit vector for a letter."""
        digest = hashlib.shake_128(f"{self._seed} {code_point}".encode()).digest(
            self._dimensions // 8
        )
        return np.unpackbits(np.frombuffer(digest, np.uint8))

    def profile(self, text: str | None) -> np.ndarray | None:
        """Return the L2-normalised profile of a text, or ``None`` if it has no letters."""
        ngrams, counts = _count_ngrams(text or "")
        if not len(ngrams):
            return None
        shifts = _CODE_POINT_BITS * np.arange(NGRAM_SIZE)[:, None]
        rows = self._rows((ngrams >> shifts) % 2**_CODE_POINT_BITS)
        batch_starts = {
            *range(0, len(ngrams), _NGRAM_BATCH_SIZE),
            *(np.flatnonzero(np.diff(counts)) + 1).tolist(),
        }
        weights = np.sqrt(counts, dtype=np.float32)
        negative_weights = np.zeros(self._dimensions, np.float32)
        for start, end in pairwise([*sorted(batch_starts), len(ngrams)]):
            ngram_bits = self._rotations[0].take(rows[0, start:end], axis=0)
            for position in range(1, NGRAM_SIZE):
                ngram_bits ^= self._rotations[position].take(
                    rows[position, start:end], axis=0
                )
            lanes = np.unpackbits(ngram_bits).view(np.uint64).reshape(end - start, -1)
            negative_weights += weights[start] * np.add.reduce(lanes).view(np.uint8)
        vector = weights.sum(dtype=np.float64) - 2 * negative_weights
        return vector / np.linalg.norm(vector)

    def _rows(self, code_points: np.ndarray) -> np.ndarray:
        """Return each letter's row index in the cache of rotated vectors, adding any letters not yet cached."""
        for code_point in set(code_points[self._row_of[code_points] < 0].tolist()):
            if self._letters == self._rotations.shape[1]:
                self._rotations = np.concatenate(
                    [self._rotations, self._rotations], axis=1
                )
            bits = self.letter_bits(code_point)
            self._rotations[:, self._letters] = [
                np.packbits(np.roll(bits, position)) for position in range(NGRAM_SIZE)
            ]
            self._row_of[code_point], self._letters = self._letters, self._letters + 1
        return self._row_of[code_points]


@dataclass(frozen=True)
class LanguageModel:
    """Fitted classifier: sorted language labels, one normalised prototype row per language, and the letter seed."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    seed: int

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred``, ``score`` (see ``identify_languages``) and ``lead``, the top-two margin."""

        @arrow_udf("struct<lang_pred: string, score: double, lead: double>")
        def nearest_prototype(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            profiler = TextProfiler(self.prototypes.shape[1], self.seed)
            result_type = pa.struct(
                [
                    ("lang_pred", pa.string()),
                    ("score", pa.float64()),
                    ("lead", pa.float64()),
                ]
            )
            for texts in batches:
                yield pa.array(
                    [self._nearest(profiler.profile(text.as_py())) for text in texts],
                    result_type,
                )

        return nearest_prototype(make_valid_utf8(text))

    def _nearest(self, profile: np.ndarray | None) -> tuple[str, float, float]:
        if profile is None or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        similarities = np.einsum("ld,d->l", self.prototypes, profile)
        second_best, best = sorted([0.0, *similarities.clip(0, 1).tolist()])[-2:]
        return self.languages[similarities.argmax()], best, best - second_best


def fit_language_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = 1000,
    dimensions: int = 2048,
    seed: int = 0,
) -> LanguageModel:
    """Fit a prototype for each label on a deterministic sample of at most ``texts_per_language`` full texts.

    Rows with a null label or no letters are skipped, and duplicate texts count once. Other columns are ignored.
    If there are no usable rows, the model has no languages.
    """
    if dimensions <= 0 or dimensions % 8:
        raise ValueError(
            f"dimensions must be a positive multiple of 8, not {dimensions}"
        )
    labelled = docs.select(
        col(lang_col).cast("string").alias("lang"),
        make_valid_utf8(text_col).alias("text"),
        xxhash64(lit(seed), text_col).alias("draw"),
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    distinct_counts = labelled.groupBy("lang").agg(
        approx_count_distinct("draw").alias("count")
    )
    lang_counts = distinct_counts.limit(MAX_LANGUAGES + 1).toArrow()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} different labels")

    # Downsample before the shuffle, so each language's task receives little more than its final sample.
    with_counts = labelled.join(
        broadcast(docs.sparkSession.createDataFrame(lang_counts)), "lang"
    )
    downsampled = (
        with_counts.filter(pmod("draw", "count") < 2 * texts_per_language)
        .drop("count")
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = downsampled.withColumn("place", row_number).filter(
        col("place") <= texts_per_language
    )

    def compute_prototype(group: pa.Table) -> pa.Table:
        profiler = TextProfiler(dimensions, seed)
        profiles = (
            profiler.profile(text.as_py()) for text in group.sort_by("place")["text"]
        )
        total = sum(
            (profile for profile in profiles if profile is not None),
            np.zeros(dimensions),
        )
        return pa.table(
            {
                "lang": group["lang"][:1],
                "prototype": [total / (np.linalg.norm(total) or 1)],
            }
        )

    rows = sorted(
        sample.groupBy("lang")
        .applyInArrow(compute_prototype, "lang string, prototype array<double>")
        .collect()
    )
    prototypes = np.array([row.prototype for row in rows]).reshape(-1, dimensions)
    return LanguageModel(tuple(row.lang for row in rows), prototypes, seed)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine similarity (0 to 1) to the predicted prototype, to every row.

    The prediction depends only on the text, which is never truncated, so duplicate rows get the same result. Null
    texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages. Ties
    are broken by language name. Existing columns with those two names are replaced, and empty input gives empty
    output.
    """
    predictions = pack_row(docs, found=model.predict(col(text_col)))
    return unpack_row(
        predictions, lang_pred=col("found.lang_pred"), score=col("found.score")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    languages: list[str] | None = None,
    min_score: float = 0.1,
    min_lead: float = 0.02,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language is in ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages; ``und`` is always excluded. Text unrelated to a prototype
    scores around 1 / sqrt(dimensions), so the default ``min_score`` is over four times the noise level. Rows whose
    margin over the second-best language is below ``min_lead``, by default about the noise level, are also dropped
    because they usually mix both languages.
    """
    allowed_languages = [
        lang
        for lang in (model.languages if languages is None else languages)
        if lang != UNDETERMINED
    ]
    predictions = pack_row(docs, found=model.predict(col(text_col)))
    is_confident = (col("found.score") >= min_score) & (col("found.lead") >= min_lead)
    return unpack_row(
        predictions.filter(
            col("found.lang_pred").isin(allowed_languages) & is_confident
        )
    )


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct bit-packed n-grams of the lower-cased, single-spaced words and their counts, rarest first."""
    characters = np.frombuffer(
        f" {unicodedata.normalize('NFC', text).lower()} ".encode("utf-32-le"), "<U1"
    )
    is_letter = np.strings.isalpha(characters)
    keep_mask = np.concatenate([[True], is_letter[1:] | is_letter[:-1]])
    code_points = np.where(is_letter, characters.view("<u4"), _SPACE)[keep_mask].astype(
        np.int64
    )
    num_ngrams = max(len(code_points) - NGRAM_SIZE + 1, 0)
    packed = sum(
        code_points[i : i + num_ngrams] << (_CODE_POINT_BITS * i)
        for i in range(NGRAM_SIZE)
    )
    ngrams, counts = np.unique(packed, return_counts=True)
    order = np.argsort(counts, kind="stable")
    return ngrams[order], counts[order]


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return a predicate selecting the 25% of documents held out from training for evaluation."""
    return coalesce(
        crc32(col(id_col).cast("string").cast("binary")) % 4 == 2, lit(False)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, using a model trained without the ``held_out`` documents."""
    docs = read_documents(spark, data_dir)
    model = fit_language_model(docs.filter(~is_held_out()))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
