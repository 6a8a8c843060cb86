"""Queries over the prediction log in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stallwise.columns import PRODUCT_ID, PRODUCT_KEY
from stallwise.evaluation import metrics
from stallwise.evaluation.metrics import MODEL_KEY
from stallwise.evaluation.predictions import (
    DETAIL_COLUMNS,
    decode,
    enrich,
    get_latest_product_details,
)
from stallwise.features.queries import build_product_features
from stallwise.preparation.encoding import REALISTIC
from stallwise.sources.scratch import materialize, stores_result
from stallwise.sources.tables import PREDICTION_LOG, STAGED_LISTINGS
from stallwise.sources.workspace import Workspace

_LOG_COLUMNS = ("prediction_id", *MODEL_KEY, *PRODUCT_KEY, "label", "predicted_label")
_DISPLAY_COLUMNS = (
    "prediction_id",
    *PRODUCT_KEY,
    "product_name",
    "label",
    "predicted_label",
)


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid logged predictions with their labels, confidence and class probability map."""
    decoded = decode(PREDICTION_LOG.read(spark, data_dir))
    return decoded.select(*_LOG_COLUMNS, "confidence", "probability_map", "correct")


def enrich_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid logged predictions with the latest product details, where available."""
    prediction_log = PREDICTION_LOG.read(spark, data_dir)
    enriched = enrich(
        decode(prediction_log), STAGED_LISTINGS.read(spark, data_dir), prediction_log
    )
    return enriched.select(*_LOG_COLUMNS, "correct", "matched", *DETAIL_COLUMNS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of each logged model, including zero counts."""
    return metrics.build_confusion_matrix(_load_outcome_counts(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged model's per-class precision, recall, F1 and support, plus averages."""
    return metrics.build_classification_report(_load_outcome_counts(spark, data_dir))


def model_comparison(
    spark: SparkSession, data_dir: str, workspace: str = ""
) -> DataFrame:
    """Rank logged models within each feature set and save the result to ``workspace`` as CSV."""
    with Workspace.at(spark, workspace).writing("comparison") as output:
        ranked = output.write_table(
            "models", metrics.compare_models(_load_outcome_counts(spark, data_dir))
        )
        metrics.write_comparison(ranked, output)
    return ranked


def accuracy_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged model's accuracy, pivoted by feature set."""
    return metrics.pivot_accuracy(
        metrics.compare_models(_load_outcome_counts(spark, data_dir))
    )


def leakage_gap(spark: SparkSession, data_dir: str, workspace: str = "") -> DataFrame:
    """Return each feature set's accuracy gap to the realistic set, using the saved comparison."""
    resolved_workspace = Workspace.at(spark, workspace)
    if resolved_workspace.find("comparison") is None:
        with resolved_workspace.writing("comparison") as output:
            metrics.write_comparison(
                metrics.compare_models(_load_outcome_counts(spark, data_dir)), output
            )
    return metrics.measure_leakage(
        metrics.read_comparison(resolved_workspace.latest("comparison"))
    )


def _load_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.count_outcomes(decode(PREDICTION_LOG.read(spark, data_dir)))


def _load_best_model_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the best realistic model's log, collecting its name first for predicate pushdown."""
    prediction_log = PREDICTION_LOG.read(spark, data_dir).filter(
        col("feature_set") == REALISTIC
    )
    best_model = metrics.compare_models(
        metrics.count_outcomes(decode(prediction_log))
    ).filter("is_best")
    return prediction_log.filter(
        col("model").isin([row.model for row in best_model.collect()])
    )


def _load_enriched_best_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    prediction_log = _load_best_model_log(spark, data_dir)
    return enrich(
        decode(prediction_log), STAGED_LISTINGS.read(spark, data_dir), prediction_log
    )
