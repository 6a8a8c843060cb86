"""Tests for evaluation metrics and prediction browsing on small datasets."""

import pytest

from stallwise.evaluation import metrics, queries, sql
from stallwise.sources.small_tables import small_table

OUTCOMES_SCHEMA = "feature_set string, model string, label string, predicted_label string, n_rows bigint"


def test_metrics_include_predicted_class_with_zero_support(spark):
    counts = [("A", "A", 3), ("A", "C", 1), ("B", "A", 2)]
    outcomes_df = small_table(
        spark, [("full", "KNN", *count) for count in counts], OUTCOMES_SCHEMA
    )
    report = {
        row[2]: tuple(row[3:])
        for row in metrics.build_classification_report(outcomes_df).collect()
    }
    assert report == {
        "A": pytest.approx((0.6, 0.75, 2 / 3, 4)),
        "B": (0, 0, 0, 2),
        "C": (0, 0, 0, 0),
        "macro avg": pytest.approx((0.2, 0.25, 2 / 9, 6)),
        "weighted avg": pytest.approx((0.4, 0.5, 4 / 9, 6)),
    }
    cells = metrics.build_confusion_matrix(outcomes_df).collect()
    assert sorted(cell.n_rows for cell in cells) == [0] * 6 + [1, 2, 3]


def test_model_ranking_breaks_ties_by_classifier_order(spark):
    expected_order = ["Decision Tree", "KNN", "Ada", "Boosting"]
    perfect_outcomes = [
        ("realistic", name, "A", "A", 1) for name in sorted(expected_order)
    ]
    outcomes_df = small_table(spark, perfect_outcomes, OUTCOMES_SCHEMA)
    comparison = metrics.compare_models(outcomes_df).orderBy("rank_in_set").collect()
    assert [(row.model, row.is_best) for row in comparison] == [
        (n, n == expected_order[0]) for n in expected_order
    ]


def test_leakage_requires_saved_comparison_with_realistic_baseline(spark, folder):
    assert metrics.measure_leakage(metrics.read_comparison(folder)).isEmpty()
    outcomes_df = small_table(spark, [("full", "KNN", "A", "A", 1)], OUTCOMES_SCHEMA)
    metrics.write_comparison(metrics.compare_models(outcomes_df), folder)
    leakage_df = metrics.measure_leakage(metrics.read_comparison(folder))
    assert leakage_df.collect() == [("full", "KNN", 1, None)]
