"""Normalize and deduplicate listings from all marketplaces into one row per product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    min_by,
    struct,
)

from stallwise.columns import LISTING_COLUMNS, PRODUCT_ID, RECORD_NO, require_columns
from stallwise.functions.numbers import round_to
from stallwise.integration.validation import is_valid
from stallwise.operators.firsts import first_per_key, with_hash_prefix
from stallwise.sources.small_tables import small_table

DECIMAL_PLACES = {"current_price": 0, "discount_rate": 1, "rating_average": 2}


def normalize_listings(
    listings: DataFrame, order_columns: Sequence[str] = RECORD_NO
) -> DataFrame:
    """Filter to valid listings, add the global id and round metrics. Supports streaming input.

    Marketplaces assign product ids independently, so the id is prefixed with the platform.
    """
    require_columns(listings, [*order_columns, *LISTING_COLUMNS], "Integration")
    global_id = expr("concat(lower(platform), '_', coalesce(id, 'None'))").alias(
        PRODUCT_ID
    )
    rounded_metrics = {
        name: round_to(col(name), places) for name, places in DECIMAL_PLACES.items()
    }
    valid_listings = listings.filter(is_valid()).withColumns(rounded_metrics)
    return valid_listings.select(global_id, *order_columns, *LISTING_COLUMNS)


def integrate_listings(
    listings: DataFrame, order_columns: Sequence[str] = RECORD_NO, cleaned: bool = False
) -> DataFrame:
    """Deduplicate listings, keeping the earliest valid listing for each product.

    Set ``cleaned`` for the materialized output of cleaning, which is unique by platform and id.
    Only a null id and the id 'None' can then share a global id, so other rows skip the shuffle.
    """
    valid_listings = normalize_listings(listings, order_columns)
    if not cleaned:
        return first_per_key(
            valid_listings, with_hash_prefix(PRODUCT_ID), order_columns
        )
    may_collide = expr("id IS NULL OR id = 'None'")
    deduplicated = first_per_key(
        valid_listings.filter(may_collide), [PRODUCT_ID], order_columns
    )
    return valid_listings.filter(~may_collide).union(deduplicated)


def summarize_integration(
    listings: DataFrame, order_columns: Sequence[str] = RECORD_NO
) -> DataFrame:
    """Count products, categories, crawl days and dropped duplicates per platform and for 'ALL'."""
    first_listing = min_by(
        struct("platform", "category", "crawl_date"), struct(*order_columns)
    )
    counts = (
        normalize_listings(listings, order_columns)
        .groupBy(PRODUCT_ID)
        .agg(first_listing.alias("place"), count("*").alias("n_listings"))
        .groupBy("place.platform", "place.category", "place.crawl_date")
        .agg(count("*").alias("n_products"), F.sum("n_listings").alias("n_listings"))
        .withColumn("platform", explode(array("platform", lit("ALL"))))
    )
    zero_counts = small_table(
        listings.sparkSession,
        [("ALL", None, None, 0, 0)],
        "platform string, category string, crawl_date string, n_products long, n_listings long",
    )
    return (
        counts.unionByName(zero_counts)
        .groupBy("platform")
        .agg(
            F.sum("n_products").alias("n_products"),
            count_distinct("category").alias("n_categories"),
            count_distinct("crawl_date").alias("n_crawl_days"),
            expr("sum(n_listings - n_products) AS n_repeats_dropped"),
        )
    )
