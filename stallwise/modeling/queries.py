"""Modelling queries over a data folder. Models are trained on the stored labels and folds.

Each query takes a ``workspace`` path for its models, defaulting to a temporary directory.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stallwise.columns import PRODUCT_ID, PRODUCT_KEY
from stallwise.evaluation.metrics import METRIC_COLUMNS, MODEL_KEY
from stallwise.features.queries import build_product_features
from stallwise.modeling import models
from stallwise.modeling.models import Model
from stallwise.modeling.training_set import training_set
from stallwise.preparation.encoding import FEATURE_SETS, REALISTIC, Encoder
from stallwise.preparation.queries import load_labelled_features, training_rows
from stallwise.preparation.split import with_stored_labels, without_stored_labels
from stallwise.sources.folders import Folder
from stallwise.sources.scratch import materialize, scratch_scope, stores_result
from stallwise.sources.small_tables import small_table
from stallwise.sources.tables import LISTING_LABELS
from stallwise.sources.workspace import Workspace

# An approximate neighbour can be up to twice as far as the true one; nearly all are exact.
NEIGHBOUR_TOLERANCE = 1.0

_PREDICTION_COLUMNS = (PRODUCT_ID, "label", "predicted_label")


def _get_stage_name(learner: str) -> str:
    """Return the name of the workspace stage dedicated to this learner's model."""
    return f"model_{models.to_snake_case(learner)}"


def _predict_with_probabilities(model: Model, test_df: DataFrame) -> DataFrame:
    return model.predict(test_df).select(
        *_PREDICTION_COLUMNS, *model.probability_columns()
    )
