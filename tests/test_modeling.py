"""Test the classifiers against NumPy reference implementations and on held-out accuracy."""

from collections import Counter
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import classification
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import lit

from stallwise.columns import LABELS, NORMAL, NUMERIC_FEATURES, PRODUCT_ID, RULE_SCORES
from stallwise.modeling import classifiers, queries, regression
from stallwise.modeling.models import LEARNERS, Model
from stallwise.modeling.regression import LogisticRegression
from stallwise.modeling.training_set import training_set
from stallwise.preparation.encoding import CLASS_ID, FEATURE_SETS
from stallwise.preparation.sql import ENCODED_ROWS
from stallwise.sources.small_tables import small_table
from tests.support import (
    assert_same_records,
    get_physical_plan,
    collect_as_dicts,
    run_sql,
    spark_jobs,
)

PROBABILITY_COLUMNS = ["p_best_deal", "p_best_seller", "p_hot_trend", "p_normal"]


@pytest.fixture(scope="module")
def truth(sample_data):
    """Compute the realistic feature set for both folds in DuckDB, sorted by product ID."""
    encoded_pdf = pd.DataFrame(run_sql(sample_data, ENCODED_ROWS)).sort_values(
        PRODUCT_ID
    )
    scaled_columns = [
        f"{name}_scaled" for name in NUMERIC_FEATURES if name not in RULE_SCORES
    ]

    def get_fold(name):
        fold_pdf = encoded_pdf[encoded_pdf.fold == name]
        features = np.hstack(
            [fold_pdf[scaled_columns].fillna(0), np.stack(fold_pdf.one_hot)]
        )
        return SimpleNamespace(
            ids=list(fold_pdf[PRODUCT_ID]), x=features, y=fold_pdf[CLASS_ID].to_numpy()
        )

    train, test = get_fold("train"), get_fold("test")
    distances = sum((a[:, None] - b) ** 2 for a, b in zip(test.x.T, train.x.T))
    neighbour_classes = train.y[distances.argsort(axis=1, kind="stable")[:, :15]]
    return SimpleNamespace(
        train=train,
        test=test,
        distances=distances,
        votes=np.eye(4)[neighbour_classes].sum(axis=1) / 15,
        good_accuracy=np.bincount(test.y).max() / len(test.y) + 0.25,
    )


def collect_test_predictions(predictions_df, truth):
    predictions_pdf = pd.DataFrame(collect_as_dicts(predictions_df)).sort_values(
        PRODUCT_ID
    )
    assert list(predictions_pdf[PRODUCT_ID]) == truth.test.ids
    assert list(predictions_pdf.label) == [
        LABELS[class_id] for class_id in truth.test.y
    ]
    return predictions_pdf


def argmax_labels(probabilities):
    return [LABELS[class_id] for class_id in np.argmax(probabilities, axis=1)]


def softmax(scores):
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


@pytest.fixture
def two_clusters(spark):
    """Build rows labelled by the sign of x, with a constant feature and some missing values."""
    rng = np.random.default_rng(9)
    rows = [
        (
            f"p{i}",
            i % 2,
            (i % 2 * 2 - 1) * rng.uniform(1, 2),
            3.0,
            [None, np.nan, 0.5][i % 3],
        )
        for i in range(120)
    ]
    schema = f"{PRODUCT_ID} string, {CLASS_ID} int, x double, c double, n double"
    return small_table(spark, rows, schema)


def test_logistic_regression_matches_mllib_regardless_of_partitioning(two_clusters):
    with training_set(two_clusters, ["x", "n"], ["low", "high"]) as data:
        weights = np.array(LogisticRegression.fit(data).weights)
        mllib_model = classification.LogisticRegression(
            family="multinomial",
            regParam=1 / data.n_rows,
            standardization=False,
            tol=1e-12,
        ).fit(
            data.rows.select(array_to_vector("point"), "class_id").toDF(
                "features", "label"
            )
        )
    np.testing.assert_allclose(
        weights[:, :-1], mllib_model.coefficientMatrix.toArray(), atol=1e-5
    )
    np.testing.assert_allclose(weights[:, -1], mllib_model.interceptVector, atol=1e-5)

    with training_set(two_clusters.repartition(3), ["x", "n"], ["low", "high"]) as data:
        np.testing.assert_allclose(
            LogisticRegression.fit(data).weights, weights, atol=1e-12
        )


@pytest.mark.parametrize("learner", LEARNERS)
def test_model_trains_across_partitions_and_predicts_identically_after_reload(
    two_clusters, folder, monkeypatch, learner
):
    monkeypatch.setattr(classifiers, "TREE_PARTITION_ROWS", 40)
    monkeypatch.setattr(classifiers, "FOREST_PARTITION_ROWS", 40)
    with training_set(two_clusters, ["x", "c", "n"], ["low", "high"]) as data:
        model = Model.train(learner, data)
    model.save(folder)
    predictions = collect_as_dicts(model.predict(two_clusters))
    assert Counter((row["x"] > 0, row["predicted_label"]) for row in predictions) == {
        (False, "low"): 60,
        (True, "high"): 60,
    }
    assert_same_records(
        collect_as_dicts(Model.load(folder).predict(two_clusters)), predictions
    )


@pytest.mark.parametrize("learner", LEARNERS)
def test_model_handles_single_class_and_empty_training_sets(
    two_clusters, folder, learner
):
    with training_set(
        two_clusters.withColumn(CLASS_ID, lit(0)), ["x"], [NORMAL]
    ) as data:
        Model.train(learner, data).save(folder)
    model = Model.load(folder)
    predictions_df = model.predict(two_clusters).select(
        "predicted_label", *model.probability_columns()
    )
    assert predictions_df.distinct().collect() == [(NORMAL, 0, 0, 0, 1)]

    with training_set(two_clusters.limit(0), ["x"], []) as data:
        assert Model.train(learner, data).predict(two_clusters).isEmpty()


def test_naive_bayes_handles_features_whose_squares_overflow(spark):
    rows = [(f"p{i}", i % 2, (i % 5 - 2.0) * (1 + 9 * (i % 2))) for i in range(40)]
    train_df = small_table(
        spark, rows, f"{PRODUCT_ID} string, {CLASS_ID} int, x double"
    )
    with training_set(train_df, ["x"], ["narrow", "wide"]) as data:
        model = Model.train("Naive Bayes", data)
    predictions_df = model.predict(
        small_table(spark, [[1e200], [-1.7e308]], "x double")
    )
    assert (
        predictions_df.select("predicted_label", "confidence").collect()
        == [("wide", 1.0)] * 2
    )


def test_random_forest_seeds_are_independent_of_partitioning(two_clusters):
    with training_set(two_clusters, ["x"], ["low", "high"]) as data:
        forests = [
            classifiers.RandomForest.fit(data, 3, partition_rows=n) for n in (40, 1000)
        ]
    seeds_40, seeds_1000 = (
        [subforest.getSeed() for subforest in forest.groves] for forest in forests
    )
    assert seeds_40 == seeds_1000 and len(set(seeds_40)) == 3


def test_random_forest_save_and_load_trigger_no_spark_jobs(spark, two_clusters, folder):
    with training_set(two_clusters, ["x"], ["low", "high"]) as data:
        model = Model.train("Random Forest", data, trees=11)
    with spark_jobs(spark) as count_jobs:
        model.save(folder)
        loaded_model = Model.load(folder)
    expected, actual = (
        collect_as_dicts(m.predict(two_clusters)) for m in (model, loaded_model)
    )
    assert_same_records(actual, expected)
    assert count_jobs() == 0


def test_newton_steps_read_all_points_from_a_few_cached_rows(two_clusters, monkeypatch):
    calls = []
    sum_derivatives = regression._sum_derivatives

    def spy_sum_derivatives(df, *args):
        with spark_jobs(df.sparkSession) as count_jobs:
            sums = sum_derivatives(df, *args)
        calls.append((df.is_cached, df.count(), count_jobs(), sums[0]))
        return sums

    monkeypatch.setattr(regression, "_sum_derivatives", spy_sum_derivatives)
    with training_set(two_clusters.coalesce(1), ["x", "n"], ["low", "high"]) as data:
        LogisticRegression.fit(data, max_iterations=2)
    assert calls[0][3] == pytest.approx(120 * np.log(2)) and calls[1][:3] == (
        True,
        4,
        1,
    )


def test_logistic_regression_is_independent_of_partial_sum_limit(
    two_clusters, monkeypatch
):
    with training_set(
        two_clusters.repartition(5, CLASS_ID), ["x", "n"], ["low", "high"]
    ) as data:
        weights = LogisticRegression.fit(data).weights
        monkeypatch.setattr(regression, "MAX_PARTIAL_SUMS", 2)
        np.testing.assert_allclose(
            LogisticRegression.fit(data).weights, weights, atol=1e-12
        )


@pytest.mark.parametrize("learner", ["Logistic Regression", "Naive Bayes"])
def test_scoring_avoids_interpreted_higher_order_functions(two_clusters, learner):
    with training_set(two_clusters, ["x", "n"], ["low", "high"]) as data:
        model = Model.train(learner, data)
    assert "lambdafunction" not in get_physical_plan(
        model.predict(two_clusters.repartition(2))
    )
    assert model.predict(two_clusters.repartition(2).where("x > 9")).collect() == []


@pytest.fixture
def three_bands(spark):
    """Build two large classes that are nearly separable on x, plus a four-row minority class."""
    rng = np.random.default_rng(4)
    rows = [
        (f"p{i}", 2 if i < 4 else int(x + noise / 20 > 0), x, y)
        for i, (x, y, noise) in enumerate(rng.normal(size=(30_000, 3)).tolist())
    ]
    schema = f"{PRODUCT_ID} string, {CLASS_ID} int, x double, y double"
    return small_table(spark, rows, schema).coalesce(2)


def assert_at_loss_minimum(weights, df):
    pdf, weights = df.toPandas(), np.array(weights)
    features = pdf[["x", "y"]].to_numpy()
    targets = np.eye(3)[pdf[CLASS_ID]]
    residuals = softmax(features @ weights[:, :-1].T + weights[:, -1]) - targets
    np.testing.assert_allclose(residuals.T @ features + weights[:, :-1], 0, atol=1e-6)
    np.testing.assert_allclose(residuals.sum(axis=0), 0, atol=1e-6)


def test_logistic_regression_converges_in_few_passes_on_large_input(
    three_bands, monkeypatch
):
    calls = []
    sum_derivatives = regression._sum_derivatives

    def spy_sum_derivatives(*args):
        calls.append(args)
        return sum_derivatives(*args)

    monkeypatch.setattr(regression, "_sum_derivatives", spy_sum_derivatives)
    with training_set(three_bands, ["x", "y"], ["low", "high", "rare"]) as data:
        assert_at_loss_minimum(LogisticRegression.fit(data).weights, three_bands)
    assert len(calls) <= 6


def test_logistic_regression_converges_from_bad_initial_weights(
    three_bands, monkeypatch
):
    bad_weights = np.array([[1e6, 0, 0], [-1e6, 0, 0], [0, 0, 0]])
    monkeypatch.setattr(regression, "_starting_weights", lambda *_: bad_weights)
    with training_set(three_bands, ["x", "y"], ["low", "high", "rare"]) as data:
        assert_at_loss_minimum(
            LogisticRegression.fit(data, max_iterations=25).weights, three_bands
        )
