"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

Each feature indicates the presence of a hashed n-gram from the UTF-8 bytes of a text's lowercased
words. It is scaled by the n-gram's log-count ratio between toxic and non-toxic texts, so n-grams
that naive Bayes finds discriminative are regularized less.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, xxhash64
from pyspark.sql.types import StructType

from stallwise.llm.common.ragged import (
    lengths_to_offsets,
    distinct_pairs,
    parent_indices,
    concat_ranges,
    to_list_array,
)
from stallwise.llm.common.selection import binary_labels
from stallwise.llm.common.tasks import (
    Columns,
    annotate,
    map_batches,
    text_chunks,
    sanitize_text,
)
from stallwise.llm.common.words import ALPHANUMERIC_TABLE, TokenizedBatch
from stallwise.llm.duplicates.jobs import duplicate_groups
from stallwise.sources.scratch import materialize, scratch_scope

NGRAM_SIZES = (3, 4, 5, 6, 7, 8, 9)
NGRAM_BITS = 22
MAX_EXAMPLES_PER_CLASS = 20_000
# Minimum likelihood-ratio test statistic for selecting an n-gram (p = 0.001).
MIN_CHI_SQUARED = 10.83
L2_PENALTY = 1.0
EXAMPLES_PER_TASK = 5_000
# Each byte of text yields several n-grams, so these chunks are smaller than other operators'.
COUNTING_CHUNK_BYTES = 2**17
FEATURIZATION_CHUNK_BYTES = 2**19


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-gram hash buckets, their log-count ratios and the regression coefficients."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples_per_class: int = MAX_EXAMPLES_PER_CLASS,
    max_features: int | None = None,
) -> ToxicityModel:
    """Fit the model on documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Each class is downsampled by id hash to at most ``max_examples_per_class`` labels, and the
    intercept is corrected for the sampling. Texts are deduplicated, with nulls treated as empty.
    Near-duplicates with the same label share a total weight of 1.

    All statistically significant n-grams are used, or only the top ``max_features`` if given.
    If there are none, for example when a class has no examples, every score is the smoothed
    fraction of toxic labels.
    """
    with scratch_scope(documents.sparkSession):
        valid_labels = materialize(binary_labels(labels, "toxic"))
        n_labeled = _compute_class_sizes(valid_labels.withColumn("weight", lit(1.0)))
        examples = _add_sample_weights(
            materialize(
                _sample_examples(documents, valid_labels, max_examples_per_class)
            )
        )
        class_sizes = _compute_class_sizes(examples)
        buckets, ratios = _select_features(examples, class_sizes, max_features)
        if len(buckets) == 0:
            return ToxicityModel(buckets, ratios, ratios, _log_odds(n_labeled + 1))
        weights, intercept = _fit_logistic_regression(
            examples, buckets, ratios, float(class_sizes.sum())
        )
    n_sampled = np.minimum(n_labeled, max_examples_per_class)
    return ToxicityModel(
        buckets, ratios, weights, intercept + _log_odds(n_labeled / n_sampled)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability that each document's full ``text`` is toxic.

    Null and empty texts score the same as a text with no selected n-grams. Rows are scored
    independently, without a shuffle.
    """

    def score_batch(texts: pa.Array) -> Columns:
        text_ids, feature_ids = _extract_features(
            texts, _build_bucket_index(model.buckets)
        )
        margins = np.bincount(
            text_ids, (model.ratios * model.weights)[feature_ids], len(texts)
        )
        return {"score": np.exp(-np.logaddexp(0, -(margins + model.intercept)))}

    return annotate(documents, score_batch, "score double")


def _log_odds(counts: np.ndarray) -> float:
    return math.log(counts[1] / counts[0])


def _compute_class_sizes(labeled: DataFrame) -> np.ndarray:
    totals = (
        f"coalesce(sum(weight) FILTER (WHERE label = {label}), 0)" for label in (0, 1)
    )
    return np.array(labeled.selectExpr(*totals).first())


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    harmless, toxic = (
        labels.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    return (
        documents.select("doc_id", sanitize_text())
        .join(broadcast(harmless.union(toxic)), "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("doc_id", xxhash64("text"))
    )


def _add_sample_weights(examples: DataFrame) -> DataFrame:
    """Add a ``weight`` column that sums to 1 per near-duplicate group and label."""
    groups = duplicate_groups(examples).join(
        examples.select("doc_id", "label"), "doc_id"
    )
    group_weights = groups.groupBy("component_id", "label").agg(
        (1 / count("*")).alias("weight")
    )
    weights = groups.join(broadcast(group_weights), ["component_id", "label"]).select(
        "doc_id", "weight"
    )
    return examples.join(broadcast(materialize(weights)), "doc_id").drop("doc_id")


def _build_bucket_index(buckets: np.ndarray) -> np.ndarray:
    """Map every hash bucket to its index in ``buckets``, or to -1 if it was not selected."""
    bucket_index = np.full(2**NGRAM_BITS, -1, np.int32)
    bucket_index[buckets] = np.arange(len(buckets))
    return bucket_index


def _extract_features(
    texts: pa.Array, bucket_index: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text, bucket) pairs, or (text, selected feature) given ``bucket_index``."""
    words = TokenizedBatch.by_bytes(pc.utf8_lower(texts), ALPHANUMERIC_TABLE)
    pairs = []
    for word_ids, feature_ids in words.character_ngrams(NGRAM_SIZES, NGRAM_BITS):
        if bucket_index is not None:
            feature_ids = bucket_index.take(feature_ids)
            word_ids = word_ids[feature_ids >= 0]
            feature_ids = feature_ids[feature_ids >= 0]
        pairs.append(np.stack([word_ids, feature_ids]))
    feature_word_ids, feature_ids = distinct_pairs(*np.hstack(pairs))
    n_features = np.bincount(feature_word_ids, minlength=len(words.vocabulary))
    has_features = n_features[words.codes] > 0
    text_ids, word_ids = distinct_pairs(
        parent_indices(words.counts)[has_features], words.codes[has_features]
    )
    text_features = feature_ids[
        concat_ranges(lengths_to_offsets(n_features)[word_ids], n_features[word_ids])
    ]
    return distinct_pairs(np.repeat(text_ids, n_features[word_ids]), text_features)


def _count_document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = np.zeros(2 << NGRAM_BITS)
    for chunk in text_chunks(batches, COUNTING_CHUNK_BYTES):
        text_ids, buckets = _extract_features(chunk["text"])
        labels, weights = (
            chunk[name].to_numpy()[text_ids] for name in ("label", "weight")
        )
        np.add.at(counts, buckets << 1 | labels, weights)
    harmless, toxic = counts[0::2], counts[1::2]
    nonzero = np.flatnonzero(np.logical_or(harmless, toxic))
    yield {"bucket": nonzero, "harmless": harmless[nonzero], "toxic": toxic[nonzero]}


def _select_features(
    examples: DataFrame, class_sizes: np.ndarray, max_features: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the significant buckets, by descending test statistic, and their log-count ratios."""
    if not class_sizes.all():
        return np.empty(0, np.int64), np.empty(0)

    def log_likelihood(count_expr: str, total: float) -> str:
        terms = (f"({count_expr})", f"({total}D - ({count_expr}))")
        return " + ".join(
            f"{term} * ln(greatest({term}, 1e-12) / {total}D)" for term in terms
        )

    per_class_ll = f"{log_likelihood('harmless', class_sizes[0])} + {log_likelihood('toxic', class_sizes[1])}"
    pooled_ll = log_likelihood("harmless + toxic", class_sizes.sum())
    significant = (
        map_batches(
            examples,
            _count_document_frequencies,
            "bucket int, harmless double, toxic double",
        )
        .groupBy("bucket")
        .agg(F.sum("harmless").alias("harmless"), F.sum("toxic").alias("toxic"))
        .withColumn("evidence", expr(f"2 * ({per_class_ll} - ({pooled_ll}))"))
        .filter(col("evidence") >= MIN_CHI_SQUARED)
        .toArrow()
    )
    selected = significant.sort_by(
        [("evidence", "descending"), ("bucket", "ascending")]
    )[:max_features]
    # Smooth both class frequencies equally so that rare n-grams are not biased towards either.
    smoothing = 1 / class_sizes.sum()
    harmless_freq, toxic_freq = (
        selected[name].to_numpy() / size + smoothing
        for name, size in zip(("harmless", "toxic"), class_sizes)
    )
    return selected["bucket"].to_numpy(), np.log(toxic_freq / harmless_freq)


def _fit_logistic_regression(
    examples: DataFrame, buckets: np.ndarray, ratios: np.ndarray, total_weight: float
) -> tuple[np.ndarray, float]:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        bucket_index = _build_bucket_index(buckets)
        for chunk in text_chunks(batches, FEATURIZATION_CHUNK_BYTES):
            text_ids, feature_ids = _extract_features(chunk["text"], bucket_index)
            offsets = np.searchsorted(text_ids, np.arange(len(chunk) + 1))
            indicators = _build_indicator_vectors(feature_ids, offsets, len(buckets))
            yield {
                "label": chunk["label"],
                "weight": chunk["weight"],
                "indicators": indicators,
            }

    schema = StructType.fromDDL("label int, weight double").add(
        "indicators", VectorUDT()
    )
    featurized = materialize(map_batches(examples, featurize, schema))
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(ratios), inputCol="indicators", outputCol="features"
    )
    train_df = featurized.coalesce(math.ceil(featurized.count() / EXAMPLES_PER_TASK))
    # Standardizing the features would undo their scaling.
    regression = LogisticRegression(
        regParam=L2_PENALTY / total_weight,
        standardization=False,
        tol=1e-5,
        weightCol="weight",
    )
    model = regression.fit(scaler.transform(train_df))
    return model.coefficients.toArray(), model.intercept


def _build_indicator_vectors(
    feature_ids: np.ndarray, offsets: np.ndarray, size: int
) -> pa.Array:
    """Build a binary sparse vector per text from its sorted feature ids, in MLlib's layout."""
    n_texts = len(offsets) - 1
    fields = {
        "type": np.zeros(n_texts, np.int8),
        "size": np.full(n_texts, size, np.int32),
        "indices": to_list_array(feature_ids, offsets),
        "values": to_list_array(np.ones(len(feature_ids)), offsets),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
