"""Row-level feature transformations based on precomputed market-wide statistics.

``cuts`` holds the percentile cutoffs defined in :data:`CUTOFF_PERCENTILES`. Counts and rates are
scaled to 0..100 with the 98th percentile mapped to 100, so outliers do not compress the range.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, expr, greatest, lit, try_divide, when

from stallwise.functions.numbers import clip, first_match, look_up, percent_of, round_to
from stallwise.operators.percentiles import Percentiles

FULL_SCALE_PERCENTILE = 98

# With this many crawl days or fewer, time since the crawl is not a usable proxy for product age.
CRAWL_DAYS_WARNING_THRESHOLD = 5

# Band thresholds, evaluated in order: the first matching level applies.
AGE_MAX_DAYS = {"Brand New": 7, "New": 30, "Recent": 90, "Established": 365}
DISCOUNT_INTENSITY_UPPER_BOUNDS = {
    "No Discount": 5,
    "Mild": 15,
    "Moderate": 30,
    "Aggressive": 50,
}
SEGMENT_MAX_PERCENTILES = {"Budget": 25, "Economy": 50, "Mid-Range": 75}
POPULARITY_MIN_PERCENTILES = {"Viral": 90, "Hot": 75, "Trending": 50, "Normal": 25}
QUALITY_MIN_RATINGS = {"High": 4, "Good": 3.5, "Average": 3}
PREMIUM_MIN_RATING = 4.5

# Engagement multiplier per age band, used to compute trend momentum.
TREND_WEIGHTS = {
    "Brand New": 1.5,
    "New": 1.3,
    "Recent": 1.0,
    "Established": 0.7,
    "Mature": 0.5,
}

# Minimum discount percentages for a deal and for a deep discount.
DEAL_DISCOUNT = 15
DEEP_DISCOUNT = 30

CUTOFF_PERCENTILES = {
    "sales_velocity": (FULL_SCALE_PERCENTILE,),
    "review_velocity": (FULL_SCALE_PERCENTILE,),
    "quantity_sold": (FULL_SCALE_PERCENTILE,),
    "num_reviews": (50, FULL_SCALE_PERCENTILE),
    "discount_rate": (FULL_SCALE_PERCENTILE,),
    "absolute_saving": (FULL_SCALE_PERCENTILE,),
    "current_price": tuple(SEGMENT_MAX_PERCENTILES.values()),
    "popularity_score": tuple(POPULARITY_MIN_PERCENTILES.values()),
}


@dataclass(frozen=True)
class CrawlCalendar:
    """The latest crawl date (yyyy-MM-dd) and the number of distinct crawl dates."""

    latest_day: str | None
    n_days: int


def with_age_and_velocity(products: DataFrame, calendar: CrawlCalendar) -> DataFrame:
    """Add ``days_active``, ``product_age`` and the daily sales and review velocities."""
    latest_date = lit(calendar.latest_day).cast("date")
    # Clamp to zero so listings crawled after the calendar's latest date get days_active = 1.
    days_since_crawl = greatest(datediff(latest_date, "crawl_date"), lit(0))
    with_days_active = products.withColumn(
        "days_active", (days_since_crawl + 1).cast("long")
    )

    days = col("days_active")
    age_band = first_match(
        [(days <= max_days, level) for level, max_days in AGE_MAX_DAYS.items()],
        "Mature",
    )
    return with_days_active.withColumns(
        {
            "product_age": (
                age_band
                if calendar.n_days > CRAWL_DAYS_WARNING_THRESHOLD
                else lit("Brand New")
            ),
            "sales_velocity": round_to(col("quantity_sold") / days),
            "review_velocity": round_to(col("num_reviews") / days),
        }
    )


def with_savings(products: DataFrame) -> DataFrame:
    """Add the implied list price, absolute saving, price per rating and discount intensity."""
    price = col("current_price")
    discount = col("discount_rate")
    rating = col("rating_average")
    list_price = round_to(try_divide(price, 1 - discount / 100))
    intensity_cases = [
        (discount < bound, level)
        for level, bound in DISCOUNT_INTENSITY_UPPER_BOUNDS.items()
    ]
    return products.withColumns(
        {
            "original_price": when(discount > 0, list_price).otherwise(price),
            "price_per_rating": when(rating > 0, round_to(price / rating)),
            "discount_intensity": first_match(intensity_cases, "Heavy"),
        }
    ).withColumn("absolute_saving", round_to(col("original_price") - price))


def with_price_standing(products: DataFrame, cuts: Percentiles) -> DataFrame:
    """Add ``discount_score`` and the quartile-based ``price_segment``."""
    price = col("current_price")
    quartiles = cuts["current_price"]
    segment_cases = [
        (price <= quartiles[p], level) for level, p in SEGMENT_MAX_PERCENTILES.items()
    ]
    return products.withColumns(
        {
            "discount_score": round_to(_scaled("discount_rate", cuts)),
            "price_segment": first_match(segment_cases, "Premium"),
        }
    )


def with_popularity(products: DataFrame, cuts: Percentiles) -> DataFrame:
    """Add ``popularity_score`` (from lifetime sales, reviews and rating) and ``quality_tier``."""
    score = _weighted_sum(
        (_scaled("quantity_sold", cuts), 0.5),
        (_scaled("num_reviews", cuts), 0.3),
        (rating_percent(), 0.2),
    )
    rating = col("rating_average")
    has_enough_reviews = col("num_reviews") >= cuts["num_reviews"][50]
    tier_cases = [
        ((rating >= PREMIUM_MIN_RATING) & has_enough_reviews, "Premium"),
        *(
            (rating >= min_rating, level)
            for level, min_rating in QUALITY_MIN_RATINGS.items()
        ),
    ]
    return products.withColumns(
        {"popularity_score": score, "quality_tier": first_match(tier_cases, "Low")}
    )


def with_popularity_band(products: DataFrame, cuts: Percentiles) -> DataFrame:
    """Add ``popularity_category``. Must run after :func:`with_popularity`."""
    score = col("popularity_score")
    thresholds = cuts["popularity_score"]
    band_cases = [
        (score >= thresholds[p], level)
        for level, p in POPULARITY_MIN_PERCENTILES.items()
    ]
    return products.withColumn("popularity_category", first_match(band_cases, "Low"))


def with_trend(products: DataFrame, cuts: Percentiles) -> DataFrame:
    """Add normalized velocities, ``engagement_score`` and ``trend_momentum``.

    Must run after :func:`with_age_and_velocity`.
    """
    velocity_columns = ("sales_velocity", "review_velocity")
    engagement = _weighted_sum(
        (col("review_velocity_normalized"), 0.4),
        (col("sales_velocity_normalized"), 0.4),
        (rating_percent(), 0.2),
    )
    weight = look_up(TREND_WEIGHTS, col("product_age"))
    return (
        products.withColumns(
            {f"{c}_normalized": round_to(_scaled(c, cuts)) for c in velocity_columns}
        )
        .withColumn("engagement_score", engagement)
        .withColumn("trend_momentum", round_to(col("engagement_score") * weight))
        .withColumn("trend_momentum", clip(col("trend_momentum"), 0, 150))
    )


def with_deal_scores(products: DataFrame, cuts: Percentiles) -> DataFrame:
    """Add ``value_score`` and ``deal_quality_score``.

    Requires ``absolute_saving``, ``discount_score`` and the competition features ``price_rank``
    and ``relative_rating``.
    """
    rating = col("relative_rating")
    discount = col("discount_rate")
    value_score = _weighted_sum(
        (col("discount_score"), 0.45),
        (rating, 0.2),
        ((1 - col("price_rank")) * 100, 0.35),
    )
    deal_quality = _weighted_sum(
        (_scaled("absolute_saving", cuts), 0.45),
        (rating, 0.2),
        (_scaled("num_reviews", cuts), 0.2),
        (when(discount >= DEEP_DISCOUNT, 100.0).otherwise(50.0), 0.15),
    )
    return products.withColumns(
        {
            "value_score": value_score,
            "deal_quality_score": when(discount < DEAL_DISCOUNT, 0.0).otherwise(
                deal_quality
            ),
        }
    )


def rating_percent() -> Column:
    """Convert the five-star rating to a percentage."""
    return expr("rating_average / 5 * 100")


def _scaled(column: str, cuts: Percentiles) -> Column:
    return percent_of(col(column), cuts[column][FULL_SCALE_PERCENTILE])


def _weighted_sum(*weighted_terms: tuple[Column, float]) -> Column:
    """Return the rounded weighted sum, added left to right, or null if any term is null."""
    return round_to(reduce(add, (term * weight for term, weight in weighted_terms)))
