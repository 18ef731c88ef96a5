"""Hierarchical language identification: predict the language family, then the language within it.

Both stages use one-vs-one voting among linear SVMs over hashed byte n-grams. A classifier trained on just two related
languages can concentrate its weights on the few features that distinguish them.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewright.llm.batches import tokenize_words, text_udf
from farewright.llm.classifiers import fit_svm
from farewright.llm.rows import (
    ID_ONLY,
    join_group_columns,
    pack_passthrough,
    text_or_empty,
    unpack_passthrough,
)
from farewright.sources.scratch import materialize

UNDETERMINED = "und"

# Closely related languages, by ISO 639-1 code. An unlisted language is treated as its own family.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Malayic": ("id", "ms"),
    "Romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
}

_MAX_NGRAM_LENGTH = 4
_TEXTS_PER_MATRIX = 256
_NGRAM_MULTIPLIER = np.uint32(0x9E3779B1)
_PREDICTION_TYPE = pa.struct(
    {"lang": pa.string(), "family": pa.string(), "score": pa.float64()}
)


class OneVsOneClassifier(NamedTuple):
    """A multiclass classifier with one linear SVM, stored as a row of `weights`, per pair of classes."""

    classes: list[str]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's most-voted class and a score in [0, 1] that increases with its minimum margin.

        Ties are broken by the larger minimum margin, then by class order.
        """
        votes = np.zeros((len(self.classes), len(features)))
        min_margins = np.full(votes.shape, np.inf)
        for pair, margins in zip(
            combinations(range(len(self.classes)), 2), self.weights @ features.T
        ):
            for class_idx, class_margins in zip(pair, (margins, -margins)):
                votes[class_idx] += class_margins > 0
                min_margins[class_idx] = np.minimum(
                    min_margins[class_idx], class_margins
                )
        scores = (1 + np.tanh(2 * min_margins)) / 2
        best_indices = (2 * votes + scores).argmax(axis=0)
        return (
            np.array(self.classes, object)[best_indices],
            scores[best_indices, np.arange(len(features))],
        )


class LanguageModel(NamedTuple):
    feature_bits: int
    between_families: OneVsOneClassifier
    within_family: dict[str, OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> list[tuple[str, str, float]]:
        predictions = []
        for start in range(0, len(texts), _TEXTS_PER_MATRIX):
            features = ngram_features(
                texts[start : start + _TEXTS_PER_MATRIX], self.feature_bits
            )
            families, scores = self.between_families.decide(features)
            languages = np.empty(len(features), object)
            for family, classifier in self.within_family.items():
                in_family = families == family
                languages[in_family], language_scores = classifier.decide(
                    features[in_family]
                )
                scores[in_family] *= language_scores
            predictions += zip(languages, families, scores)
        return predictions


def fit_language_model(
    labelled_docs: DataFrame,
    sample_rows: int = 4000,
    feature_bits: int = 12,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train a language classifier on `text` and `lang`, ignoring rows with a null language or no letters.

    Uses at most `sample_rows` rows, roughly balanced across languages so that rare ones are represented.
    Each sampled row takes `4 * 2**feature_bits` bytes of memory during training.
    """
    df = labelled_docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text"), "doc_id"
    )
    df = df.filter(F.col("lang").isNotNull())
    lang_counts = materialize(df.groupBy("lang").count())
    sampling_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11).cast(
        "double"
    ) * F.col("count")
    keyed_df = join_group_columns(df, lang_counts, ["lang"], "count").withColumn(
        "ticket", sampling_key
    )
    # Sort only the sampling keys, so text is never shuffled and is not read until the cutoff is known.
    cutoff = (
        keyed_df.select("ticket")
        .orderBy("ticket")
        .limit(sample_rows)
        .agg(F.max("ticket"))
        .first()[0]
    )
    features_udf = text_udf(
        lambda texts: map(np.ndarray.tobytes, ngram_features(texts, feature_bits)),
        pa.binary(),
    )
    sample = keyed_df.filter((F.col("ticket") <= F.lit(cutoff)) & _has_letter("text"))
    examples = sorted(
        set(
            materialize(sample.select("lang", features_udf("text").alias("x"))).take(
                sample_rows
            )
        )
    )

    features = np.frombuffer(b"".join(row.x for row in examples), np.float32).reshape(
        -1, 1 << feature_bits
    )
    family_by_lang = {
        lang: family for family, langs in families.items() for lang in langs
    }
    langs = np.array([row.lang for row in examples], object)
    family_ids = np.array([family_by_lang.get(lang, lang) for lang in langs], object)
    models = {
        family: _fit_one_vs_one(features, langs, set(langs[family_ids == family]))
        for family in set(family_ids)
    }
    return LanguageModel(
        feature_bits, _fit_one_vs_one(features, family_ids, set(family_ids)), models
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ID_ONLY
) -> DataFrame:
    """Predict `lang_pred`, its `family` and a `score` in [0, 1] for each row, using only its full text.

    Text that is null or has no letters gets `und`, a null family and a score of 0, as does every text if the model
    has no trained languages. Ties are broken by name in code point order. No shuffle is required.
    """
    df = docs.select(pack_passthrough(docs, keep), text_or_empty().alias("text"))
    pred = F.expr(
        f"named_struct('lang', '{UNDETERMINED}', 'family', STRING(NULL), 'score', 0D)"
    )
    if model.within_family:
        pred = F.when(
            _has_letter("text"), text_udf(model.predict, _PREDICTION_TYPE)("text")
        ).otherwise(pred)
    lang, family, score = (F.col("best")[name] for name in _PREDICTION_TYPE.names)
    return unpack_passthrough(
        df.withColumn("best", pred), lang_pred=lang, score=score, family=family
    )


def ngram_features(texts: pa.Array, bits: int) -> np.ndarray:
    """Return one unit vector per text: the square roots of the relative frequencies of its hashed byte 1- to 4-grams."""
    counts = np.zeros((len(texts), 1 << bits), np.float32)
    for row, words in zip(counts, tokenize_words(texts)):
        text_bytes = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(
            np.uint32
        )
        hashes = [text_bytes * _NGRAM_MULTIPLIER]
        for length in range(1, _MAX_NGRAM_LENGTH):
            hashes.append((hashes[-1][:-1] + text_bytes[length:]) * _NGRAM_MULTIPLIER)
        row[:] = np.bincount(np.concatenate(hashes) >> (32 - bits), minlength=len(row))
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def _fit_one_vs_one(
    features: np.ndarray, labels: np.ndarray, classes: set[str]
) -> OneVsOneClassifier:
    pairs = combinations(sorted(classes), 2)
    weights = [
        fit_svm(features, (labels == first).astype(int) - (labels == second))
        for first, second in pairs
    ]
    return OneVsOneClassifier(
        sorted(classes), np.reshape(weights, (-1, features.shape[1]))
    )


def _has_letter(col_name: str) -> Column:
    return F.col(col_name).rlike(r"\p{L}")
