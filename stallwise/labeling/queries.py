"""Labelling queries over a data directory.

Queries that persist data take a ``workspace`` path and default to a temporary workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.columns import (
    LABEL_COLUMNS,
    PRODUCT_ID,
    PRODUCT_KEY,
    RECORD_NO,
    RULE_SCORES,
)
from stallwise.evaluation.metrics import MODEL_KEY
from stallwise.evaluation.predictions import decode
from stallwise.features.queries import build_product_features
from stallwise.labeling.frozen import get_or_create_frozen_rules
from stallwise.labeling.rules import (
    RULE_FEATURES,
    THRESHOLD_PERCENTILES,
    estimate_thresholds,
    compute_thresholds,
    with_seed_labels,
)
from stallwise.sources.scratch import materialize, scratch_scope, stores_result
from stallwise.sources.small_tables import small_table
from stallwise.sources.tables import LATER_LISTINGS, PREDICTION_LOG, STAGED_LISTINGS
from stallwise.sources.workspace import Workspace


@stores_result
def label_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact score percentiles used as thresholds by the labelling rules."""
    scores = materialize(
        build_product_features(spark, data_dir).select(*THRESHOLD_PERCENTILES)
    )
    thresholds = compute_thresholds(scores)
    return small_table(
        spark,
        [
            (score, *pair)
            for score, values in thresholds.items()
            for pair in values.items()
        ],
        "feature string, percentile int, threshold double",
    )


@stores_result
def approx_label_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the thresholds in one pass (0.01% rank error) without materializing features."""
    return estimate_thresholds(build_product_features(spark, data_dir))


def _load_rule_features(spark: SparkSession, data_dir: str) -> DataFrame:
    features = build_product_features(spark, data_dir)
    return materialize(features.select(PRODUCT_ID, *RULE_FEATURES))
