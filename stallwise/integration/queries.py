"""Integration queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from stallwise.integration.products import summarize_integration
from stallwise.integration.validation import find_invalid_listings, validate
from stallwise.sources.tables import STAGED_LISTINGS
from stallwise.sources.workspace import Workspace


def validate_listings(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count the staged listings that fail each check. With ``strict``, raise on any failure."""
    return validate(STAGED_LISTINGS.read_checked(spark, data_dir), strict)


def rejected_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged listings rejected by validation, each with its failed columns."""
    rejected = find_invalid_listings(STAGED_LISTINGS.read(spark, data_dir))
    return rejected.select("record_no", "platform", "id", "failed_columns")


def integration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize integrated products and dropped duplicates, per marketplace and overall."""
    return summarize_integration(STAGED_LISTINGS.read(spark, data_dir))
