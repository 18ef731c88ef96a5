"""Document classification with empirical Bayes site priors.

One logistic regression per label scores a document from its text statistics and lexicon features. The predicted
probabilities are then summed per path and per host across the corpus. Each path's rate is shrunk towards its host's,
and each host's towards the corpus rate, with the shrinkage estimated from the variance between sites. That rate is the
prior for the document's own log odds, so a borderline page is accepted on a good site and rejected on a low-quality one.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewright.functions.sql import column
from farewright.llm.batches import (
    as_bytes,
    as_matrix,
    hash_words,
    tokenize_words,
    run_starts,
    text_udf,
    window_hashes,
)
from farewright.llm.classifiers import fit_softmax
from farewright.llm.lexicon import LEXICON_FEATURES, Lexicon, learn_lexicon
from farewright.llm.rows import (
    ID_ONLY,
    join_group_columns,
    pack_passthrough,
    text_or_empty,
    unpack_passthrough,
)
from farewright.sources.scratch import materialize

# Label columns, and the value each must have for a document to be accepted.
TARGET_LABELS = {"quality": 1, "toxic": 0}

# Byte classes whose proportions are used as features. All remaining bytes (symbols) form one additional class.
_BYTE_CLASSES = (
    range(97, 123),
    range(65, 91),
    range(48, 58),
    range(128, 256),
    b" \t\r",
    b"\n",
    b".,",
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)],
    np.float32,
)
_FEATURES = len(_BYTE_CLASSES) + 6 + LEXICON_FEATURES
_SHINGLE_WORDS = 5
# Prior strength bounds: at least one document, and at most high enough that sites that don't differ use the parent rate.
_LEAST_STRENGTH, _GREATEST_STRENGTH = 1.0, 1e9


class Classifier(NamedTuple):
    """Linear model for the log odds of the target label. `weights` covers text statistics, then lexicon features."""

    bias: float
    weights: np.ndarray
    lexicon: Lexicon

    def log_odds(self, text_stats: np.ndarray, words: str) -> float:
        return float(
            self.bias
            + np.append(text_stats, self.lexicon.features(words)) @ self.weights
        )


def fit_classifiers(
    docs: DataFrame,
    labels: DataFrame,
    target_labels: Mapping[str, int] = TARGET_LABELS,
    sample_rows: int = 20_000,
    max_cues: int = 400,
) -> dict[str, Classifier]:
    """Fit a classifier for each column of `labels` named in `target_labels`, on at most `sample_rows` documents.

    Near duplicates count once, to avoid overfitting to the vocabulary of a widely copied page. Null labels are ignored,
    and conflicting labels resolve to the non-target value. A label with only one observed class accepts every document.
    """
    label_matches = [
        F.min(column(name).cast("int") == value)
        for name, value in target_labels.items()
    ]
    labelled_df = (
        labels.groupBy("doc_id")
        .agg(F.array(*label_matches).alias("verdicts"))
        .join(docs, "doc_id", "left_semi")
    )
    sampled_labels_df = labelled_df.orderBy(F.xxhash64("doc_id")).limit(sample_rows)
    features_type = pa.struct(
        {"form": pa.list_(pa.float32()), "words": pa.string(), "likeness": pa.int64()}
    )
    examples_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    examples_df = examples_df.select(
        "doc_id", "verdicts", text_udf(describe, features_type)("text").alias("traits")
    )
    examples_df = materialize(examples_df.select("doc_id", "verdicts", "traits.*"))
    deduplicated_ids_df = (
        examples_df.groupBy("likeness", "verdicts")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
    )
    train_df = examples_df.join(F.broadcast(deduplicated_ids_df), "doc_id", "left_semi")
    return {
        name: _fit_classifier(
            train_df.withColumn("good", F.col("verdicts")[label_idx]).dropna(
                subset="good"
            ),
            sample_rows,
            max_cues,
        )
        for label_idx, name in enumerate(target_labels)
    }


def classify_documents(
    docs: DataFrame,
    classifiers: Mapping[str, Classifier],
    host: Column,
    path: Column,
    keep: Sequence[str] = ID_ONLY,
) -> DataFrame:
    """Classify each document's full text. `host` and `path` are expressions over `docs` (see `parse_host_and_path`).

    Returns `score`, the minimum posterior probability of the target value across labels; `accepted`, true if the score
    is at least 0.5; and `details`, with the classifier probability, host rate, path rate and posterior for each label.
    Null or blank text is rejected with a score of 0. A null host or path is treated as a regular site. Site rates
    exclude the document's own prediction (leave-one-out), but not those of its duplicates.
    """

    def predict_log_odds(texts: pa.Array) -> list[list[float]]:
        return [
            [model.log_odds(text_stats, words) for model in classifiers.values()]
            for text_stats, words, _ in describe(texts)
        ]

    scored_df = docs.select(
        pack_passthrough(docs, keep),
        host.cast("string").alias("host"),
        path.cast("string").alias("path"),
        text_or_empty().rlike(r"[^\x20\x09-\x0D]").alias("has_words"),
        text_udf(predict_log_odds, pa.list_(pa.float64()))(text_or_empty()).alias(
            "evidence"
        ),
    )
    posteriors_df = with_site_posteriors(materialize(scored_df), len(classifiers))
    score = F.when(
        F.col("has_words"), F.array_min(F.col("posteriors.posterior"))
    ).otherwise(0.0)
    details = F.struct(
        *(
            F.col("posteriors")[label_idx].alias(name)
            for label_idx, name in enumerate(classifiers)
        )
    )
    return unpack_passthrough(
        posteriors_df, accepted=score >= 0.5, score=score, details=details
    )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's lowercased host and the first directory of its path, or nulls if the URL is invalid."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return F.lower(host), F.regexp_extract(path, "^/([^/]*)/", 1)


def with_site_posteriors(df: DataFrame, num_labels: int) -> DataFrame:
    """Add `posteriors`, one struct for each of the `num_labels` log odds in `evidence`, using `host` and `path` priors."""
    label_indices = range(num_labels)
    probabilities = [
        _sigmoid(F.col("evidence")[label_idx]) for label_idx in label_indices
    ]

    def sum_as_decimal(values: list[Column]) -> Column:
        # Sum as decimals so that the result doesn't depend on row order.
        return F.array(
            *(F.sum(value.cast("decimal(28, 9)")).cast("double") for value in values)
        )

    paths_df = df.groupBy("host", "path").agg(
        F.count("*").alias("path_rows"), sum_as_decimal(probabilities).alias("path_sum")
    )
    paths_df = materialize(paths_df)
    host_sum = sum_as_decimal(
        [F.col("path_sum")[label_idx] for label_idx in label_indices]
    ).alias("host_sum")
    hosts_df = materialize(
        paths_df.groupBy("host").agg(F.sum("path_rows").alias("host_rows"), host_sum)
    )
    corpus_rows, corpus_sums = hosts_df.agg(
        F.sum("host_rows"),
        sum_as_decimal([F.col("host_sum")[label_idx] for label_idx in label_indices]),
    ).first()
    hosts_df = hosts_df.withColumns(
        {
            "all_rows": F.lit(corpus_rows or 1),
            "all_sum": F.lit([total or 0.0 for total in corpus_sums]),
        }
    )
    sites_df = materialize(
        join_group_columns(paths_df, hosts_df, ["host"], "host_rows")
    )
    host_strengths = _estimate_prior_strengths(hosts_df, "host", "all", num_labels)
    path_strengths = _estimate_prior_strengths(sites_df, "path", "host", num_labels)

    def compute_posterior(label_idx: int) -> Column:
        def shrink_rate(level: str, strength: float, prior: Column) -> Column:
            leave_one_out_sum = (
                F.col(f"{level}_sum")[label_idx] - probabilities[label_idx]
            )
            return (leave_one_out_sum + strength * prior) / (
                F.col(f"{level}_rows") - 1 + strength
            )

        corpus_rate = F.col("all_sum")[label_idx] / F.col("all_rows")
        host_rate = shrink_rate("host", host_strengths[label_idx], corpus_rate)
        path_rate = shrink_rate("path", path_strengths[label_idx], host_rate)
        posterior = _sigmoid(
            F.col("evidence")[label_idx] + _logit(path_rate) - _logit(corpus_rate)
        )
        fields = {
            "classifier": probabilities[label_idx],
            "host": host_rate,
            "path": path_rate,
            "posterior": posterior,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    joined_df = join_group_columns(df, sites_df, ["host", "path"], "path_rows")
    return joined_df.withColumn(
        "posteriors", F.array(*map(compute_posterior, label_indices))
    )


def _estimate_prior_strengths(
    groups_df: DataFrame, level: str, parent_level: str, num_labels: int
) -> list[float]:
    """Estimate the parent rate's prior strength (in documents) per label, by the beta-binomial method of moments."""
    group_rows = F.col(f"{level}_rows")
    parent_rows = F.col(f"{parent_level}_rows")

    def chi_squared(label_idx: int) -> Column:
        rate = F.col(f"{level}_sum")[label_idx] / group_rows
        expected = F.col(f"{parent_level}_sum")[label_idx] / parent_rows
        return F.sum(
            group_rows
            * (rate - expected) ** 2
            / F.greatest(expected * (1 - expected), F.lit(1e-6))
        )

    degrees_of_freedom = 1 - group_rows / parent_rows
    expected_chi2, scale, *chi2_values = groups_df.agg(
        F.sum(degrees_of_freedom),
        F.sum((group_rows - 1) * degrees_of_freedom),
        *map(chi_squared, range(num_labels)),
    ).first()
    estimates = [
        scale / (chi2 - expected_chi2) - 1 if scale and chi2 > expected_chi2 else np.inf
        for chi2 in chi2_values
    ]
    return [
        round(min(max(estimate, _LEAST_STRENGTH), _GREATEST_STRENGTH), 3)
        for estimate in estimates
    ]


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(rate: Column) -> Column:
    return F.log((rate + 1e-6) / (1 - rate + 1e-6))


def describe(texts: pa.Array) -> Iterator[tuple[np.ndarray, str, int]]:
    """Yield each text's statistics vector, space-joined word tokens and minimum shingle hash (MinHash)."""
    for text, words in zip(as_bytes(texts), tokenize_words(texts)):
        word_hashes = hash_words([words]).hashes
        smoothed_word_count = len(words) + 1
        shingles = np.sort(
            window_hashes(word_hashes, min(_SHINGLE_WORDS, len(words)))
        ).view(np.int64)
        class_counts = (
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            @ _BYTE_CLASS_MATRIX
        )
        # Smooth the ratios for very short texts, where a single character or repeat would make them extreme.
        class_ratios = np.append(class_counts, len(text) - class_counts.sum()) / (
            len(text) + 20
        )
        repetition_counts = (
            np.count_nonzero(~run_starts(word_hashes)),
            np.count_nonzero(~run_starts(shingles)),
            len(set(words)),
        )
        text_stats = [
            *np.sqrt(class_ratios),
            *np.divide(repetition_counts, smoothed_word_count + 4),
            np.log1p(len(text) / smoothed_word_count),
            np.log(smoothed_word_count),
        ]
        yield np.float32(text_stats), b" ".join(words).decode(), int(shingles[0])


def _fit_classifier(train_df: DataFrame, sample_rows: int, max_cues: int) -> Classifier:
    num_positive, num_negative = train_df.agg(
        F.count_if("good"), F.count_if(~F.col("good"))
    ).first()
    if not num_positive or not num_negative:
        return Classifier(np.log(num_positive + 2), np.zeros(_FEATURES), Lexicon({}))
    lexicon = learn_lexicon(train_df, max_cues)
    lexicon_features_udf = text_udf(
        lambda texts: map(lexicon.features, texts.to_pylist()), pa.list_(pa.float32())
    )
    examples_df = train_df.select(
        "doc_id",
        "good",
        F.concat("form", lexicon_features_udf("words")).alias("features"),
    )
    table = examples_df.orderBy("doc_id", "features").limit(sample_rows).toArrow()

    features = as_matrix(table["features"], _FEATURES)
    is_positive = table["good"].to_numpy()
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-3
    weights, biases = fit_softmax(
        (features - mean) / std, np.float32([~is_positive, is_positive]).T, penalty=2.0
    )
    weights = (weights[:, 1] - weights[:, 0]) / std
    return Classifier(biases[1] - biases[0] - weights @ mean, weights, lexicon)
