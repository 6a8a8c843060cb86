"""Tests for quality scoring by quadratic discriminant analysis (QDA) of document statistics."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from stallwise.llm.quality import STATISTICS, add_text_statistics, train_quality_model
from stallwise.llm.queries import quality_scores
from stallwise.llm.tables import LABELS
from stallwise.sources.small_tables import small_table
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_corpus, random_text


def labels(spark, rows):
    return small_table(spark, rows, "doc_id bigint, quality int")


def test_statistics_match_hand_computed_values(spark):
    actual = collect_by_id(
        add_text_statistics(make_corpus(spark, ["go", "Go go go go\nto #42.", "to"], 1))
    )[1].statistics
    ratios = [1 / 64, 2 / 64, 1 / 64, 1 / 64, 3 / 16, 4 / 16, 3 / 16, 1 / 16]
    expected = [
        *map(math.log1p, (16, 4, 8)),
        *(math.asin(ratio**0.5) for ratio in ratios),
    ]
    assert actual == pytest.approx(expected)


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(0)
    n_features = len(STATISTICS)
    label = (np.arange(300) % 3 > 0).astype(int)
    features = (
        rng.normal(size=(300, n_features)) * (1 + 0.3 * label[:, None])
        + 0.2 * label[:, None]
    )
    features = features @ rng.normal(size=(n_features, n_features))
    stats_df = small_table(
        spark, enumerate(features.tolist()), "doc_id long, statistics array<double>"
    )
    model = train_quality_model(
        stats_df, labels(spark, enumerate(label.tolist())), 0.3, 0.2
    )

    class_covs = [
        np.cov(features[label == class_id].T, bias=True) for class_id in (0, 1)
    ]
    densities = []
    for class_id, prior in enumerate((101, 201)):
        pooled = (
            0.7 * class_covs[class_id] + 0.3 * (class_covs[0] + 2 * class_covs[1]) / 3
        )
        covariance = 0.8 * pooled + 0.2 * np.diag(features.var(axis=0))
        centred = features - features[label == class_id].mean(axis=0)
        distance = np.sum(centred @ np.linalg.inv(covariance) * centred, axis=1)
        densities.append(
            prior * np.exp(-distance / 2) / np.linalg.det(covariance) ** 0.5
        )
    scores = [row.score for row in sorted(model.score(stats_df).collect())]
    assert scores == pytest.approx(densities[1] / sum(densities))


def test_handles_edge_case_texts_and_labels(spark):
    clean_texts = [random_text(40, seed) for seed in range(5)]
    docs_df = make_corpus(
        spark, [*clean_texts, "$$$ " * 40, *EDGE_CASE_TEXTS]
    ).withColumn("score", lit("x"))
    stats_df = add_text_statistics(docs_df.union(docs_df))
    label_rows = [
        (0, 1),
        (1, 1),
        (1, 0),
        (2, 1),
        (3, None),
        (4, 9),
        (5, 0),
        (5, 0),
        (99, 0),
        (None, 1),
    ]
    rows = (
        train_quality_model(stats_df, labels(spark, label_rows))
        .score(stats_df)
        .collect()
    )
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == 2 * len(scores) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[4] > 0.9 and scores[5] < 0.1 and scores[6] == scores[7]


def test_score_falls_back_to_prior_when_class_is_missing(spark):
    stats_df = add_text_statistics(make_corpus(spark, ["some words", "other words"]))
    for label_rows, prior in (([], 1 / 2), ([(0, 1)], 2 / 3)):
        model = train_quality_model(stats_df, labels(spark, label_rows))
        assert [row.score for row in model.score(stats_df).collect()] == pytest.approx(
            [prior] * 2
        )
    assert model.score(add_text_statistics(make_corpus(spark, []))).count() == 0


def test_held_out_recall_of_both_classes(spark, sample_data):
    scored_df = quality_scores(spark, sample_data).filter("held_out")
    joined_df = scored_df.join(LABELS.read(spark, sample_data), "doc_id")
    recalls = (
        joined_df.groupBy("quality")
        .agg(expr("avg(int(quality = predicted))"))
        .collect()
    )
    assert len(recalls) == 2 and all(recall > 0.9 for _, recall in recalls)
