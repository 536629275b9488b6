"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword of +1/-1 bits. One logistic classifier over hashed byte n-grams predicts
each bit, and a text is assigned the language with the nearest codeword under loss-weighted decoding
(Escalera, Pujol and Radeva, 2010): each bit's loss is weighted by its classifier's training accuracy
on that language. A text that is nearly as close to a second codeword is flagged as ambiguous.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricemart.llm.workers import map_texts, sanitized_text, ship_package
from pricemart.operators.evaluation import literal

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_FEATURE_BITS = 14
_MAX_NGRAM_LENGTH = 4
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_PUNCTUATION_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)
# Augment each training text with passages of these word counts so the model also learns short texts.
_PASSAGE_WORDS = (2, 8)
_EPOCHS = 4
_MIN_UPDATES = 5_000
_LEARNING_RATE = 2.0


class NgramProfile(NamedTuple):
    """A text's n-grams as an L2-normalized sparse vector."""

    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained ECOC language classifier.

    ``codewords`` and ``bit_weights`` have shape (languages, bits); ``classifiers`` is (features, bits).
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    bit_weights: np.ndarray
    classifiers: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert the classifiers' signed margins to a probability per language."""
        distances = (self.bit_weights * np.logaddexp(0, -self.codewords * margins)).sum(
            axis=1
        )
        # Two codewords differ in half their bits, so their log odds are the mean margin of those bits.
        scores = np.exp(2 * (distances.min() - distances))
        return scores / scores.sum()

    def identify(self, text: str, min_lead: float) -> tuple[str, float, bool]:
        """Return the top language, its probability, and whether it leads by less than ``min_lead``."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        probabilities = self.decode(
            _margins(build_ngram_profile(text), self.classifiers)
        )
        second, best = np.sort(np.append(probabilities, 0))[-2:]
        return (
            self.languages[probabilities.argmax()],
            float(best),
            bool(best - second < min_lead),
        )


def fit_languages(labelled: DataFrame, sample_rows: int = 4_000) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``sample_rows`` rows, balanced across languages.

    Rows with no language or no letters are ignored, and duplicates count once. Sampling uses a hash
    of ``doc_id`` and ``text``, so it is independent of partitioning. If there are no usable rows, the
    model has no languages. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` labels.
    """
    sample = _balanced_sample(labelled.where("lang IS NOT NULL"), sample_rows)
    schema = "profiles array<struct<features binary, values binary>>"
    examples = (
        map_texts(sample, _training_profiles, schema)
        .selectExpr("lang", "place", "posexplode(profiles) AS (passage, profile)")
        .select("lang", "place", "passage", "profile.*")
        .collect()
    )
    examples.sort()
    profiles = [
        NgramProfile(
            np.frombuffer(row.features, np.uint16),
            np.frombuffer(row.values, np.float32),
        )
        for row in examples
    ]
    languages, labels = np.unique([row.lang for row in examples], return_inverse=True)
    codes = codewords(len(languages))
    classifiers = _train(profiles, labels, codes)

    correct_counts = np.ones(codes.shape)
    for profile, label in zip(profiles, labels):
        correct_counts[label] += _margins(profile, classifiers) * codes[label] > 0
    bit_weights = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageModel(tuple(languages.tolist()), codes, bit_weights, classifiers)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.2
) -> DataFrame:
    """Return each document's ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` flag.

    Predictions use only the text, without truncation. Text that is null or has no letters is labelled
    ``und``, scores 0 and is ambiguous. Ties go to the first language in sort order. Duplicate rows and
    null ids are preserved.
    """
    prediction = _predict_language(docs.sparkSession, model, min_lead)
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.2
) -> DataFrame:
    """Drop rows whose language is undetermined or ambiguous, leaving the rest unchanged."""
    return docs.where(
        ~_predict_language(docs.sparkSession, model, min_lead)["ambiguous"]
    )


def codewords(num_languages: int) -> np.ndarray:
    """Return a +1/-1 codeword per language; any two differ in over half of their bits.

    Uses an exhaustive code (one bit per binary split) for up to five languages, otherwise a Hadamard code.
    """
    rows = np.arange(num_languages)[:, None]
    if num_languages <= 5:
        bits = np.arange(1, 2**num_languages // 2) >> rows
    else:
        bits = np.bitwise_count(
            np.arange(1, 1 << (num_languages - 1).bit_length()) & rows
        )
    return np.where(bits & 1, 1.0, -1.0)


def build_ngram_profile(text: str) -> NgramProfile:
    """Return square-rooted relative frequencies of hashed byte n-grams, ignoring case and punctuation."""
    words = text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split()
    ngrams = data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(
        np.uint32
    )
    hashes = []
    for offset in range(1, _MAX_NGRAM_LENGTH):
        ngrams = ngrams[:-1] << 8 | data[offset:]
        hashes.append(ngrams * _GOLDEN_RATIO >> 32 - _FEATURE_BITS)
    features, counts = np.unique(np.concatenate(hashes), return_counts=True)
    return NgramProfile(
        features.astype(np.uint16), np.sqrt(counts / counts.sum(), dtype=np.float32)
    )


def _margins(profile: NgramProfile, classifiers: np.ndarray) -> np.ndarray:
    return profile.values @ classifiers.take(profile.features, axis=0)


def _predict_language(
    spark: SparkSession, model: LanguageModel, min_lead: float
) -> Column:
    ship_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)
    result_type = pa.struct(
        {"lang_pred": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}
    )

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
    def identify(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_model.value.identify(text.as_py(), min_lead) for text in texts],
            result_type,
        )

    return identify(sanitized_text())


def _balanced_sample(labelled: DataFrame, sample_rows: int) -> DataFrame:
    """Sample ``text`` rows per language, ranked by ``place``. Shuffles only about twice the sample size."""
    counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(counts) > min(MAX_LANGUAGES, sample_rows):
        raise ValueError(
            f"there are more than {min(MAX_LANGUAGES, sample_rows)} language labels"
        )
    quota = sample_rows // max(len(counts), 1)
    fractions = literal(
        {lang: 2 * quota / count for lang, count in counts.items()},
        "map<string,double>",
    )
    return (
        labelled.select(
            "lang", "text", (F.xxhash64("doc_id", "text") / 2.0**64 + 0.5).alias("draw")
        )
        .where(
            (F.col("draw") <= fractions[F.col("lang")]) & F.col("text").rlike(r"\p{L}")
        )
        .groupBy("lang", "text")
        .agg(F.min("draw").alias("draw"))
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(F.col("place") <= quota)
        .drop("draw")
    )


def _training_profiles(texts: pa.Array) -> list:
    def build_examples(text: str) -> list[tuple[bytes, bytes]]:
        words = text.split()
        passages = [
            text,
            *(" ".join(words[len(words) // size :][:size]) for size in _PASSAGE_WORDS),
        ]
        return [
            (features.tobytes(), values.tobytes())
            for features, values in map(build_ngram_profile, passages)
        ]

    return [[build_examples(text) for text in texts.to_pylist()]]


def _train(
    profiles: Sequence[NgramProfile], labels: np.ndarray, codes: np.ndarray
) -> np.ndarray:
    """Fit one logistic regression per bit by stochastic gradient descent, sampling languages uniformly."""
    classifiers = np.zeros((2**_FEATURE_BITS, codes.shape[1]), np.float32)
    if not classifiers.size:
        return classifiers
    sample_probs = 1 / (np.bincount(labels)[labels] * len(codes))
    num_updates = max(_EPOCHS * len(profiles), _MIN_UPDATES)
    for iteration, index in enumerate(
        np.random.default_rng(0).choice(len(profiles), num_updates, p=sample_probs)
    ):
        profile = profiles[index]
        target = codes[labels[index]]
        error = (target - np.tanh(_margins(profile, classifiers) / 2)) / 2
        step = (_LEARNING_RATE * (1 - iteration / num_updates) * error).astype(
            np.float32
        )
        classifiers[profile.features] += profile.values[:, None] * step
    return classifiers
