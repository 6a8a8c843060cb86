"""Decode logged class probabilities and enrich predictions with product details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_size,
    col,
    desc,
    expr,
    lit,
    map_from_arrays,
)

from stallwise.columns import LABELS, LISTING_METRICS, PRODUCT_KEY
from stallwise.functions.numbers import finite, is_finite_sql, argmax_class
from stallwise.operators.firsts import first_per_key, with_hash_prefix
from stallwise.operators.lookups import salted_join

DETAIL_COLUMNS = ("category", "brand", "product_name", *LISTING_METRICS)


def decode(prediction_log: DataFrame) -> DataFrame:
    """Return valid, deduplicated predictions with their argmax label and a ``correct`` flag.

    A prediction is valid if it has a known label and a finite probability for every class.
    Supports streaming input, where deduplication keeps the seen prediction IDs in state.
    """
    probabilities = col("probabilities")
    finite_checks = [
        is_finite_sql(f"get(probabilities, {i})") for i in range(len(LABELS))
    ]
    is_valid = (
        col("label").isin(*LABELS)
        & (array_size(probabilities) == len(LABELS))
        & expr(" AND ".join(finite_checks))
    )
    predicted_label = argmax_class(probabilities, LABELS)
    return (
        prediction_log.filter(is_valid)
        .dropDuplicates(["prediction_id"])
        .withColumns(
            {
                "predicted_label": predicted_label,
                "confidence": array_max(probabilities),
                "probability_map": map_from_arrays(lit(list(LABELS)), probabilities),
                "correct": predicted_label == col("label"),
            }
        )
    )


def get_latest_product_details(listings: DataFrame) -> DataFrame:
    """Return each product's details from its latest staged listing, even if it is invalid."""
    keyed_listings = listings.dropna(subset=list(PRODUCT_KEY))
    latest = first_per_key(
        keyed_listings, with_hash_prefix(*PRODUCT_KEY), [desc("record_no")]
    )
    float_columns = ("current_price", "discount_rate", "rating_average")
    sanitized = latest.withColumns({name: finite(col(name)) for name in float_columns})
    return sanitized.select(*PRODUCT_KEY, *DETAIL_COLUMNS)


def enrich(
    predictions: DataFrame, listings: DataFrame, prediction_log: DataFrame | None = None
) -> DataFrame:
    """Left-join the latest product details to each prediction and add a ``matched`` flag.

    If the source ``prediction_log`` is given, it is used to detect hot keys for the salted join.
    """
    details = get_latest_product_details(listings).withColumn("matched", lit(True))
    joined = salted_join(
        predictions, details, PRODUCT_KEY, "prediction_id", counted_on=prediction_log
    )
    return joined.fillna(False, "matched")
