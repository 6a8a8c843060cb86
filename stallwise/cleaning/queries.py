"""Cleaning queries over a data directory.

Queries that write output take a ``workspace`` path and default to a temporary workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from stallwise.cleaning.records import (
    audit_missing_values,
    deduplicate_records,
    parse_numeric_fields,
    repair_raw_records,
    standardize,
)
from stallwise.columns import LISTING_METRICS
from stallwise.functions.numbers import first_match
from stallwise.sources.scratch import scratch_scope, stores_result
from stallwise.sources.tables import RAW_LISTINGS
from stallwise.sources.workspace import Workspace


def standardize_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw records to the standard schema. Mapped fields are null for unknown marketplaces."""
    return standardize(RAW_LISTINGS.read(spark, data_dir))


def parse_listing_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's prices, discount, rating and review count without repairing them."""
    return parse_numeric_fields(standardize_schema(spark, data_dir)).select(
        "record_no",
        "current_price",
        "original_price",
        "discount_rate",
        "rating_average",
        "num_reviews",
    )


def parse_sold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's units sold from both its numeric field and its display text."""
    parsed_df = parse_numeric_fields(
        standardize_schema(spark, data_dir), always_read_text=True
    )
    return parsed_df.select("record_no", "from_value", "from_text", "quantity_sold")


def repair_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usable records with metrics clipped to valid ranges and brand and location filled."""
    return repair_raw_records(RAW_LISTINGS.read(spark, data_dir))


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing metrics, dropped records and inconsistent records per marketplace."""
    return audit_missing_values(
        parse_numeric_fields(standardize_schema(spark, data_dir))
    )


def dedup_best_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one repaired record per product: most sales, then most reviews, then earliest."""
    return deduplicate_records(repair_listings(spark, data_dir))
