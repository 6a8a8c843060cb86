"""Record-level cleaning: standardize, parse, repair and deduplicate."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    lower,
    nullifzero,
    when,
)

from stallwise.columns import LISTING_COLUMNS, PLATFORMS, PRODUCT_KEY, RECORD_NO
from stallwise.functions.listing_values import (
    discount_of,
    parse_sold_count,
    number_of,
    price_of,
)
from stallwise.functions.numbers import clip, finite, first_match, truncate
from stallwise.functions.text import or_unknown, strip
from stallwise.operators.filters import where_computed
from stallwise.operators.firsts import first_per_key, with_hash_prefix
from stallwise.sources.tables import RAW_FIELD_TYPES

# Lowercase platform -> standard field -> raw source column.
FieldMaps = Mapping[str, Mapping[str, str]]

# Standard fields whose source depends on the marketplace, mapped to the crawlers' column names.
CRAWLER_FIELDS = {
    "current_price": "price",
    "original_price": "original_price",
    "discount_rate": "discount_rate",
    "rating_average": "rating_average",
    "num_reviews": "review_count",
    "quantity_sold": "quantity_sold_value",
    "quantity_sold_text": "quantity_sold_text",
    "brand": "brand",
    "seller_location": "location",
}
FIELD_MAPS: FieldMaps = {platform.lower(): CRAWLER_FIELDS for platform in PLATFORMS}

# Defaults for a missing brand or location, and the ways sellers write "no brand".
NO_BRAND = "No Brand"
UNKNOWN_LOCATION = "Unknown Location"
NO_BRAND_SPELLINGS = ("", "n/a", "no brand", "no.brand", "nobrand", "none")

_BIGINT_LIMIT = 2.0**63


def standardize(
    raw_df: DataFrame,
    arrival: Sequence[str] = RECORD_NO,
    field_maps: FieldMaps = FIELD_MAPS,
) -> DataFrame:
    """Map raw records to the standard schema.

    A field is null if the record's marketplace has no field map or its map lacks the field,
    because the value's units are unknown.
    """
    marketplace = lower("platform")

    def map_field(field: str) -> Column:
        platforms_by_source = defaultdict(list)
        for platform, field_map in field_maps.items():
            if field in field_map:
                platforms_by_source[field_map[field]].append(platform)
        cases = [
            (marketplace.isin(names), col(source))
            for source, names in platforms_by_source.items()
        ]
        typed_null = expr(f"CAST(NULL AS {RAW_FIELD_TYPES[CRAWLER_FIELDS[field]]})")
        return (first_match(cases) if cases else typed_null).alias(field)

    return raw_df.select(
        *arrival,
        "crawl_date",
        "platform",
        expr("category_name AS category"),
        "id",
        expr("name AS product_name"),
        *map(map_field, CRAWLER_FIELDS),
        expr("url AS product_url"),
    )


def parse_numeric_fields(
    standardized_df: DataFrame, always_read_text: bool = False
) -> DataFrame:
    """Parse the mixed-type fields as doubles. Unparseable values become null.

    A rating of 0 means "not rated yet" and becomes null. Units sold use ``from_value`` when
    available. The display text is less precise, so ``from_text`` is only parsed as a fallback,
    unless ``always_read_text`` is set.
    """
    parsed_cols = {
        "current_price": price_of(col("current_price")),
        "original_price": price_of(col("original_price")),
        "discount_rate": discount_of(col("discount_rate")),
        "rating_average": number_of(col("rating_average")),
        "num_reviews": number_of(col("num_reviews")),
        "from_value": number_of(col("quantity_sold")),
    }
    sold_text = col("quantity_sold_text")
    if not always_read_text:
        sold_text = when(isnull("from_value"), sold_text)
    return (
        standardized_df.withColumns(parsed_cols)
        .withColumns({name: finite(col(name)) for name in parsed_cols})
        .withColumn("rating_average", nullifzero("rating_average"))
        .withColumn("from_text", parse_sold_count(sold_text))
        .withColumn("from_text", truncate(col("from_text")))
        .withColumn("quantity_sold", coalesce("from_value", "from_text"))
    )


def has_required_metrics() -> Column:
    """Whether a parsed record has all four required metrics, with counts that fit in a bigint."""
    return expr(
        f"quantity_sold < {_BIGINT_LIMIT!r}D AND num_reviews < {_BIGINT_LIMIT!r}D "
        "AND rating_average IS NOT NULL AND discount_rate IS NOT NULL"
    )


def repair_records(
    parsed_df: DataFrame, arrival: Sequence[str] = RECORD_NO
) -> DataFrame:
    """Drop unusable records, clip metrics to valid ranges and fill missing brands and locations."""
    brand = strip(col("brand"))
    has_brand = ~lower(brand).isin(*NO_BRAND_SPELLINGS)
    repaired_df = where_computed(parsed_df, has_required_metrics()).withColumns(
        {
            "discount_rate": clip(col("discount_rate"), 0, 100),
            "rating_average": clip(col("rating_average"), 1, 5),
            "num_reviews": when(
                _has_sales(), _to_non_negative_bigint("num_reviews")
            ).otherwise(0),
            "quantity_sold": _to_non_negative_bigint("quantity_sold"),
            "brand": when(has_brand, brand).otherwise(NO_BRAND),
            "seller_location": coalesce(
                strip(col("seller_location")), lit(UNKNOWN_LOCATION)
            ),
        }
    )
    return repaired_df.select(*arrival, *LISTING_COLUMNS)


def repair_raw_records(
    raw_df: DataFrame,
    arrival: Sequence[str] = RECORD_NO,
    field_maps: FieldMaps = FIELD_MAPS,
) -> DataFrame:
    """Standardize, parse and repair raw records without a shuffle. Supports streaming input."""
    return repair_records(
        parse_numeric_fields(standardize(raw_df, arrival, field_maps)), arrival
    )


def dedup_order(arrival: Sequence[str] = RECORD_NO) -> list[Column | str]:
    """Return the deduplication sort order. Counts only increase, so the highest are the latest."""
    return [desc("quantity_sold"), desc("num_reviews"), *arrival]


def deduplicate_records(
    repaired_df: DataFrame, arrival: Sequence[str] = RECORD_NO
) -> DataFrame:
    """Keep the top-ranked record per product. All null ids on a platform count as one product."""
    return first_per_key(
        repaired_df, with_hash_prefix(*PRODUCT_KEY), dedup_order(arrival)
    )


def audit_missing_values(parsed_df: DataFrame) -> DataFrame:
    """Count missing metrics, dropped records and usable but inconsistent records per platform."""
    is_usable = has_required_metrics()
    has_sales = _has_sales()
    num_reviews = col("num_reviews")
    null_checks = {
        "no_sold": "quantity_sold",
        "no_reviews": "num_reviews",
        "no_rating": "rating_average",
        "no_discount": "discount_rate",
    }
    return parsed_df.groupBy(or_unknown("platform")).agg(
        count("*").alias("n_records"),
        *[count_if(isnull(column)).alias(name) for name, column in null_checks.items()],
        (count("*") - count_if(is_usable)).alias("n_dropped"),
        count_if(is_usable & ~has_sales & (num_reviews > 0)).alias("reviews_zeroed"),
        count_if(is_usable & (~has_sales | (num_reviews < 1))).alias(
            "rated_without_reviews"
        ),
    )


def summarize_daily_quality(parsed_df: DataFrame) -> DataFrame:
    """Count total records, usable records and missing prices per crawl date and platform."""
    return parsed_df.groupBy(or_unknown("crawl_date"), or_unknown("platform")).agg(
        count("*").alias("n_records"),
        count_if(has_required_metrics()).alias("n_usable"),
        count_if(isnull("current_price")).alias("no_price"),
    )


def _has_sales() -> Column:
    """Whether at least one unit was sold. A product without sales cannot have reviews."""
    return expr("quantity_sold >= 1")


def _to_non_negative_bigint(column: str) -> Column:
    return expr(f"try_cast(greatest({column}, 0) AS bigint)")
