"""Report queries over a data directory.

Queries that persist output take a ``workspace`` path and default to a temporary workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from stallwise.columns import (
    BANDS,
    LISTING_METRICS,
    NUMERIC_FEATURES,
    RULE_SCORES,
    TRAIN,
)
from stallwise.features.queries import build_product_features
from stallwise.preparation.encoding import Encoder
from stallwise.preparation.queries import materialize_train_fold, training_rows
from stallwise.preparation.scaling import Scaler
from stallwise.preparation.split import in_fold
from stallwise.session import run_concurrently
from stallwise.sources.scratch import materialize, stores_result
from stallwise.sources.tables import RAW_LISTINGS, STAGED_LISTINGS
from stallwise.sources.workspace import Workspace
