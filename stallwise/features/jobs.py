"""Feature engineering job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stallwise.columns import (
    FEATURE_COLUMNS,
    LISTING_METRICS,
    PRODUCT_ID,
    present_columns,
    require_columns,
)
from stallwise.features.market import MarketStats
from stallwise.sources.folders import Folder
from stallwise.sources.scratch import scratch_scope

REQUIRED_COLUMNS = (PRODUCT_ID, "crawl_date", *LISTING_METRICS)


def build_feature_table(products: DataFrame) -> DataFrame:
    """Compute the 20 numeric features and five bands for materialized, integrated products.

    Descriptive columns are passed through when present. Without a ``category`` column,
    products are ranked globally.
    """
    require_columns(products, REQUIRED_COLUMNS, "Building features")
    scored = MarketStats.measure(products).score(products)
    features = scored.withColumn("crawl_date", col("crawl_date").cast("date"))
    return features.select(*present_columns(features, FEATURE_COLUMNS))


def run_features(products: DataFrame, output: Folder) -> DataFrame:
    """Build and write the ``features`` table."""
    with scratch_scope(output.spark):
        return output.write_table("features", build_feature_table(products))
