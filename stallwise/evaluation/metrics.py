"""Classification metrics per feature set and model.

Predictions are scanned once, by :func:`count_outcomes`. All metrics are derived from that
aggregate, which has at most one row per model and class pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    bround,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    nullifzero,
    row_number,
)

from stallwise.functions.numbers import ratio_or_zero
from stallwise.modeling.models import LEARNERS
from stallwise.operators.firsts import first_per_key
from stallwise.preparation.encoding import FEATURE_SETS, REALISTIC
from stallwise.sources.folders import Folder

MODEL_KEY = ("feature_set", "model")
METRIC_COLUMNS = ("accuracy", "precision_macro", "recall_macro", "f1_macro")

_SCORES = ("precision_score", "recall_score", "f1_score")
_COMPARISON_FILE = "model_comparison.csv"
_COMPARISON_TYPES = {
    "feature_set": "string",
    "model": "string",
    "n_rows": "bigint",
    **dict.fromkeys(METRIC_COLUMNS, "double"),
    "rank_in_set": "int",
    "is_best": "boolean",
}


def count_outcomes(predictions: DataFrame) -> DataFrame:
    """Count predictions per model and observed (``label``, ``predicted_label``) pair."""
    grouped = predictions.groupBy(*MODEL_KEY, "label", "predicted_label")
    return grouped.agg(count("*").alias("n_rows"))


def build_confusion_matrix(outcome_counts: DataFrame) -> DataFrame:
    """Build each model's confusion matrix, filling unobserved class pairs with zero."""
    counts_by_model = outcome_counts.groupBy(*MODEL_KEY).agg(
        expr(
            "array_union(collect_set(label), collect_set(predicted_label)) AS classes"
        ),
        expr(
            "map_from_entries(collect_list((array(label, predicted_label), n_rows))) AS counts"
        ),
    )
    return (
        counts_by_model.withColumn("label", explode("classes"))
        .withColumn("predicted_label", explode("classes"))
        .withColumn(
            "n_rows", expr("coalesce(counts[array(label, predicted_label)], 0)")
        )
        .select(*outcome_counts.columns)
    )


def build_classification_report(outcome_counts: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus macro and weighted averages."""
    # Each class contributes to three report rows: its own and the macro and weighted averages.
    report_rows = _score_classes(outcome_counts).selectExpr(
        *MODEL_KEY,
        *_SCORES,
        "support",
        "stack(3, class_name, 1L, 'macro avg', 1L, 'weighted avg', support) AS (line, weight)",
    )
    return report_rows.groupBy(*MODEL_KEY, col("line").alias("class_name")).agg(
        *[expr(f"sum({score} * weight) / sum(weight) AS {score}") for score in _SCORES],
        F.sum("support").alias("support"),
    )


def compare_models(outcome_counts: DataFrame) -> DataFrame:
    """Compute accuracy and macro metrics, and rank models by F1 within each feature set.

    ``is_best`` flags the top model of the realistic set; the full set only measures label leakage.
    """
    model_metrics = (
        _score_classes(outcome_counts)
        .groupBy(*MODEL_KEY)
        .agg(
            F.sum("support").alias("n_rows"),
            bround(expr("sum(correct) / sum(support)"), 4).alias("accuracy"),
            *[
                bround(avg(score), 4).alias(name)
                for score, name in zip(_SCORES, METRIC_COLUMNS[1:])
            ],
        )
    )
    learner_position = nullifzero(array_position(lit(list(LEARNERS)), col("model")))
    order_by = [desc("f1_macro"), learner_position.asc_nulls_last(), "model"]
    rank = row_number().over(Window.partitionBy("feature_set").orderBy(*order_by))
    is_best = (col("rank_in_set") == 1) & (col("feature_set") == REALISTIC)
    return model_metrics.withColumn("rank_in_set", rank).withColumn("is_best", is_best)


def pivot_accuracy(comparison: DataFrame) -> DataFrame:
    """Pivot to one row per model, with an accuracy column for each known feature set."""
    column_names = {
        feature_set: f"accuracy_{feature_set}" for feature_set in sorted(FEATURE_SETS)
    }
    pivoted = (
        comparison.groupBy("model")
        .pivot("feature_set", list(column_names))
        .max("accuracy")
    )
    return pivoted.withColumnsRenamed(column_names)


def measure_leakage(comparison: DataFrame) -> DataFrame:
    """Return each feature set's most accurate model and its accuracy gap.

    The gap is in percentage points, relative to the most accurate model of the realistic set.
    """
    top_models = first_per_key(
        comparison, ["feature_set"], [desc("accuracy"), "rank_in_set"]
    )
    baseline = comparison.filter(col("feature_set") == REALISTIC).select(
        F.max("accuracy")
    )
    gap = bround(100 * (col("accuracy") - baseline.scalar()), 2)
    return top_models.select(*MODEL_KEY, "accuracy", gap.alias("gap_points"))


def write_comparison(comparison: DataFrame, output: Folder) -> None:
    """Write ``model_comparison.csv``, sorted by feature set and rank."""
    output.write_csv(_COMPARISON_FILE, comparison.orderBy("feature_set", "rank_in_set"))


def read_comparison(folder: Folder) -> DataFrame:
    """Read the :func:`compare_models` output from CSV; return no rows if the file is missing."""
    return folder.read_csv(_COMPARISON_FILE, _COMPARISON_TYPES).fillna(
        "", list(MODEL_KEY)
    )


def _score_classes(outcome_counts: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per model for every actual or predicted class."""
    unpivoted = outcome_counts.selectExpr(
        *MODEL_KEY,
        "stack(2, label, n_rows, 0L, IF(label = predicted_label, n_rows, 0L), "
        "predicted_label, 0L, n_rows, 0L) AS (class_name, support, predicted, correct)",
    )
    totals = [F.sum(name).alias(name) for name in ("support", "predicted", "correct")]
    support = col("support")
    predicted = col("predicted")
    correct = col("correct")
    return (
        unpivoted.groupBy(*MODEL_KEY, "class_name")
        .agg(*totals)
        .withColumns(
            {
                "precision_score": ratio_or_zero(correct, predicted),
                "recall_score": ratio_or_zero(correct, support),
                "f1_score": ratio_or_zero(2 * correct, support + predicted),
            }
        )
    )
