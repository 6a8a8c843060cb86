"""Data quality checks that a typed listing must pass to be included in the product table."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_agg,
    array_compact,
    array_sort,
    col,
    count,
    explode_outer,
    expr,
    when,
)

from stallwise.columns import (
    LISTING_COLUMNS,
    LISTING_METRICS,
    PLATFORMS,
    require_columns,
)
from stallwise.functions.numbers import is_finite
from stallwise.functions.text import parse_iso_date
from stallwise.sources.small_tables import small_table


class InvalidListingsError(ValueError):
    """Raised when strict validation finds listings that fail a check."""


def is_valid() -> Column:
    """Return whether a listing passes every check. A null result means it is invalid."""
    return reduce(and_, _build_checks().values())


def find_invalid_listings(listings: DataFrame) -> DataFrame:
    """Return invalid listings with their ``failed_columns``. Supports streaming input."""
    failed_columns = [
        when(check, None).otherwise(column) for column, check in _build_checks().items()
    ]
    invalid_listings = listings.filter(~is_valid().eqNullSafe(True))
    return invalid_listings.withColumn(
        "failed_columns", array_compact(array(*failed_columns))
    )


def validate(listings: DataFrame, strict: bool = False) -> DataFrame:
    """Report the invalid row count per checked column, along with any invalid platform values.

    Missing columns always raise an error. With ``strict``, so does any failed check.
    """
    require_columns(listings, LISTING_COLUMNS, "Validation")
    failure_counts = (
        find_invalid_listings(listings)
        .select("platform", explode_outer("failed_columns").alias("column_name"))
        .groupBy(
            "column_name", expr("IF(column_name = 'platform', platform, NULL) AS value")
        )
        .agg(count("*").alias("n_bad"))
    )
    zero_counts = small_table(
        listings.sparkSession,
        [(column, None, 0) for column in _build_checks()],
        "column_name string, value string, n_bad bigint",
    )
    report = (
        failure_counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum("n_bad").alias("n_bad"),
            array_sort(array_agg("value")).alias("bad_values"),
        )
        .withColumn("passed", col("n_bad") == 0)
    )
    if strict:
        failed_checks = sorted(
            report.filter("NOT passed").select("column_name", "n_bad").collect()
        )
        if failed_checks:
            details = ", ".join(
                f"{n_bad} in {column}" for column, n_bad in failed_checks
            )
            raise InvalidListingsError(f"Invalid values: {details}")
    return report


def _build_checks() -> dict[str, Column]:
    return {
        **{metric: is_finite(col(metric).cast("double")) for metric in LISTING_METRICS},
        "crawl_date": parse_iso_date(col("crawl_date")).isNotNull(),
        "platform": col("platform").isin(*PLATFORMS),
    }
