"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class is a Gaussian over the transformed statistics. Its covariance is shrunk towards the
pooled covariance and the identity, to keep the fit stable with few labels or a constant feature.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr

from stallwise.llm.common.ragged import (
    distinct_pairs,
    parent_indices,
    run_start_mask,
    to_list_array,
)
from stallwise.llm.common.selection import binary_labels
from stallwise.llm.common.tasks import Columns, annotate
from stallwise.llm.common.words import (
    WHITE_SPACE_TABLE,
    MULTIPLIER,
    TokenizedBatch,
    character_classes,
    to_code_points,
)

POOLING = 0.1
SHRINKAGE = 0.1
MIN_VARIANCE = 1e-3
# Smoothing pseudocounts, about one ordinary sentence, so short texts do not get extreme ratios.
PRIOR_WORDS = 10
PRIOR_CHARACTERS = 50

CHARACTER_CLASSES = {
    "capitals": r"\p{Lu}",
    "other_letters": r"[\p{L}\p{M}]",
    "digits": r"\p{N}",
    "line_breaks": r"\n",
    "spaces": r"\s",
    "stops": r"[.,;:。，、]",
}

# Counts and averages are log-transformed. Ratios in [0, 1] use the arcsine square root transform,
# which stabilizes their variance and is finite at 0 and 1.
LOG_STATISTICS = ("words", "characters_per_word", "words_per_line")
RATIO_STATISTICS = (
    "capitals",
    "digits",
    "symbols",
    "stops",
    "repeated_words",
    "commonest_word",
    "immediate_repeats",
    "repeated_trigrams",
)
STATISTICS = (*LOG_STATISTICS, *RATIO_STATISTICS)


@dataclass(frozen=True)
class ClassDensity:
    """A class-conditional Gaussian density, weighted by the class prior."""

    prior: float
    mean: np.ndarray
    covariance: np.ndarray

    @cached_property
    def cholesky(self) -> np.ndarray:
        """The lower triangular Cholesky factor of the covariance matrix."""
        return np.linalg.cholesky(self.covariance)

    @cached_property
    def log_density_sql(self) -> str:
        """SQL for log(prior * density) at ``statistics``, up to a constant shared by all classes."""
        whitening = np.linalg.inv(self.cholesky)
        whitened_terms = (
            " + ".join(
                f"{weight:.17e} * statistics[{i}]"
                for i, weight in enumerate(row[: n + 1])
            )
            + f" + {-shift:.17e}"
            for n, (row, shift) in enumerate(zip(whitening, whitening @ self.mean))
        )
        squared_mahalanobis = " + ".join(f"pow({term}, 2)" for term in whitened_terms)
        offset = np.log(self.prior) - np.log(np.diag(self.cholesky)).sum()
        return f"({offset:.17e} - ({squared_mahalanobis}) / 2)"


@dataclass(frozen=True)
class QualityModel:
    """Class densities for low-quality (label 0) and high-quality (label 1) documents."""

    poor: ClassDensity
    good: ClassDensity

    def score(self, statistics_df: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that a document is high quality.

        ``statistics_df`` is the output of :func:`add_text_statistics`.
        """
        log_odds = f"{self.good.log_density_sql} - {self.poor.log_density_sql}"
        return statistics_df.withColumn("score", expr(f"1 / (1 + exp(-({log_odds})))"))


def add_text_statistics(documents: DataFrame) -> DataFrame:
    """Add or replace ``statistics``, the transformed ``STATISTICS`` of each full ``text``.

    A null text is treated as empty: all its ratios are 0, and it is scored like any other text.
    """
    return annotate(documents, _compute_statistics, "statistics array<double>")


def train_quality_model(
    statistics_df: DataFrame,
    labels_df: DataFrame,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> QualityModel:
    """Fit the model on all documents with a ``quality`` of 0 or 1 in ``labels_df``.

    ``statistics_df`` is the output of :func:`add_text_statistics`. Class moments are computed in a
    single aggregation. ``pooling`` is the weight of the pooled covariance, and ``shrinkage`` is the
    weight of the identity matrix scaled by each statistic's overall variance.

    Documents are not deduplicated. If either class has no examples, the classes cannot be
    separated, and every score is the smoothed fraction of positive examples (0.5 with no examples).
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must be in [0, 1] and shrinkage in (0, 1]")
    n_features = len(STATISTICS)
    pairs = list(itertools.combinations_with_replacement(range(n_features), 2))
    features = col("statistics")
    moments_df = (
        statistics_df.select("doc_id", "statistics")
        .join(binary_labels(labels_df, "quality"), "doc_id")
        .groupBy("label")
        .agg(
            F.count("*"),
            array(*(avg(features[i]) for i in range(n_features))),
            array(*(avg(features[i] * features[j]) for i, j in pairs)),
        )
    )
    counts = np.zeros(2)
    means = np.zeros((2, n_features))
    covariances = np.zeros((2, n_features, n_features))
    rows, columns = np.transpose(pairs)
    for label, count, mean, second_moments in moments_df.collect():
        counts[label], means[label] = count, mean
        covariances[label, rows, columns] = covariances[label, columns, rows] = (
            second_moments
        )
        covariances[label] -= np.outer(mean, mean)

    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return QualityModel(
            *(ClassDensity(p, np.zeros(n_features), np.eye(n_features)) for p in priors)
        )
    class_fractions = counts / counts.sum()
    pooled_cov = np.tensordot(class_fractions, covariances, 1)
    total_variance = (
        np.diag(pooled_cov) + class_fractions @ (means - class_fractions @ means) ** 2
    )
    target_cov = np.diag(np.maximum(total_variance, MIN_VARIANCE))
    shrunk_covs = (1 - shrinkage) * (
        (1 - pooling) * covariances + pooling * pooled_cov
    ) + shrinkage * target_cov
    return QualityModel(*map(ClassDensity, priors, means, shrunk_covs))


def _compute_statistics(texts: pa.Array) -> Columns:
    code_points, text_offsets = to_code_points(texts)
    char_classes = character_classes(*CHARACTER_CLASSES.values())[code_points]
    char_counts = {
        name: np.add.reduceat(
            char_classes == class_id, text_offsets[:-1], dtype=np.int32
        )
        for class_id, name in enumerate(["symbols", *CHARACTER_CLASSES])
    }
    n_non_whitespace = (
        np.diff(text_offsets) - char_counts["spaces"] - char_counts["line_breaks"]
    )

    words = TokenizedBatch.by_bytes(texts, WHITE_SPACE_TABLE)
    n_words = words.counts
    text_idx = parent_indices(words.counts)

    def count_per_text(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts))

    word_keys = text_idx << 32 | words.codes
    sorted_keys = np.sort(word_keys)
    run_starts = np.flatnonzero(run_start_mask(sorted_keys))
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(
        top_word_counts,
        sorted_keys[run_starts] >> 32,
        np.diff(run_starts, append=len(sorted_keys)),
    )

    codes = words.codes.astype(np.uint64)
    trigram_starts = np.flatnonzero(text_idx[2:] == text_idx[:-2])
    hashes = np.zeros(len(trigram_starts), np.uint64)
    for offset in range(3):
        hashes = (hashes + codes[trigram_starts + offset]) * MULTIPLIER
    n_trigrams = count_per_text(text_idx[trigram_starts])
    distinct_trigram_text_idx, _ = distinct_pairs(
        text_idx[trigram_starts], (hashes >> np.uint64(33)).view(np.int64)
    )

    smoothed_n_chars = n_non_whitespace + PRIOR_CHARACTERS
    smoothed_n_words = n_words + PRIOR_WORDS
    raw_stats = {
        "words": smoothed_n_words,
        "characters_per_word": smoothed_n_chars / smoothed_n_words,
        "words_per_line": smoothed_n_words / (char_counts["line_breaks"] + 1),
        "capitals": char_counts["capitals"] / smoothed_n_chars,
        "digits": char_counts["digits"] / smoothed_n_chars,
        "symbols": char_counts["symbols"] / smoothed_n_chars,
        "stops": char_counts["stops"] / smoothed_n_chars,
        "repeated_words": (n_words - count_per_text(sorted_keys[run_starts] >> 32))
        / smoothed_n_words,
        "commonest_word": top_word_counts / smoothed_n_words,
        "immediate_repeats": count_per_text(text_idx[~run_start_mask(word_keys)])
        / smoothed_n_words,
        "repeated_trigrams": (n_trigrams - count_per_text(distinct_trigram_text_idx))
        / smoothed_n_words,
    }
    feature_matrix = np.column_stack(
        [np.log1p(raw_stats[name]) for name in LOG_STATISTICS]
        + [np.arcsin(raw_stats[name] ** 0.5) for name in RATIO_STATISTICS]
    )
    return {
        "statistics": to_list_array(
            feature_matrix.ravel(), np.arange(len(texts) + 1) * len(STATISTICS)
        )
    }
