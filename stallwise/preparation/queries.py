"""Splitting, scaling and encoding queries over a data directory.

Queries that write output take a ``workspace`` path and default to a temporary workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.columns import BANDS, NUMERIC_FEATURES, PRODUCT_ID, PRODUCT_KEY, TRAIN
from stallwise.features.queries import build_product_features
from stallwise.preparation.encoding import CLASS_ID, FEATURE_SETS, Encoder
from stallwise.preparation.scaling import SCALED_SUFFIX, Scaler
from stallwise.preparation.split import (
    in_fold,
    with_stored_labels,
    with_stratified_fold,
)
from stallwise.sources.scratch import materialize, scratch_scope, stores_result
from stallwise.sources.small_tables import small_table
from stallwise.sources.tables import LISTING_LABELS
from stallwise.sources.workspace import Workspace

SCALED_FEATURES = tuple(name + SCALED_SUFFIX for name in NUMERIC_FEATURES)


def load_labelled_features(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Load features and ``extra_cols`` of products with a stored label, for downstream queries."""
    features = build_product_features(spark, data_dir, *PRODUCT_KEY, *extra_cols)
    return with_stored_labels(features, LISTING_LABELS.read(spark, data_dir))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of each labelled product, with its latest stored label and fold."""
    labelled = load_labelled_features(spark, data_dir)
    return labelled.select(PRODUCT_ID, "label", "fold", *NUMERIC_FEATURES, *BANDS)


def materialize_train_fold(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize ``columns`` of the training set, for queries that scan it more than once."""
    return materialize(
        training_rows(spark, data_dir).filter(in_fold(TRAIN)).select(*columns)
    )


@stores_result
def scaler_fit(spark: SparkSession, data_dir: str, workspace: str = "") -> DataFrame:
    """Fit and save each numeric feature's mean and standard deviation on the training set."""
    scaler = Scaler.fit(materialize_train_fold(spark, data_dir, *NUMERIC_FEATURES))
    with Workspace.at(spark, workspace).writing("scaler") as output:
        scaler.save(output)
    return scaler.as_table(spark)


@stores_result
def feature_mapping(
    spark: SparkSession, data_dir: str, workspace: str = ""
) -> DataFrame:
    """Fit the encoder on the training set and save its band levels and class ids."""
    encoder = Encoder.fit(training_rows(spark, data_dir).filter(in_fold(TRAIN)))
    with Workspace.at(spark, workspace).writing("mapping") as output:
        encoder.save(output)
    return encoder.as_table(spark)


@stores_result
def feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input columns of each feature set, in order."""
    encoder = Encoder.fit(training_rows(spark, data_dir).filter(in_fold(TRAIN)))
    return small_table(
        spark,
        [
            (
                feature_set,
                name,
                position,
                "scaled" if name in SCALED_FEATURES else "one_hot",
            )
            for feature_set in FEATURE_SETS
            for position, name in enumerate(
                encoder.model_inputs(feature_set, SCALED_FEATURES)
            )
        ],
        "feature_set string, column_name string, position int, kind string",
    )
