"""Feature queries over a data directory. Each computes only the statistics it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwise.columns import LISTING_METRICS, PRODUCT_ID
from stallwise.features import formulas
from stallwise.features.competition import CompetitionStats, compute_category_stats
from stallwise.features.jobs import build_feature_table, run_features
from stallwise.features.market import compute_crawl_calendar, compute_cutoffs
from stallwise.features.price_sketch import with_price_percentile
from stallwise.integration.products import integrate_listings
from stallwise.session import run_concurrently
from stallwise.sources.scratch import materialize, stores_result
from stallwise.sources.tables import STAGED_LISTINGS
from stallwise.sources.workspace import Workspace


def build_product_features(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Build all features for staged products, keeping ``extra_columns`` for downstream queries."""
    products = _load_products(
        spark, data_dir, "crawl_date", "category", *LISTING_METRICS, *extra_columns
    )
    return build_feature_table(products)


def age_and_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's age and its daily sales and reviews, raw and normalized to 0..100."""
    return _compute_trend_scores(spark, data_dir).select(
        PRODUCT_ID,
        "days_active",
        "product_age",
        "sales_velocity",
        "sales_velocity_normalized",
        "review_velocity",
        "review_velocity_normalized",
    )


def trend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's engagement score and its momentum, which favors newer products."""
    trends = _compute_trend_scores(spark, data_dir)
    return trends.select(
        PRODUCT_ID, "product_age", "engagement_score", "trend_momentum"
    )


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's list price, savings, discount intensity and price segment."""
    products = _load_products(
        spark, data_dir, "current_price", "discount_rate", "rating_average"
    )
    cutoffs = compute_cutoffs(products, "current_price", "discount_rate")
    return formulas.with_price_standing(
        formulas.with_savings(products), cutoffs
    ).select(
        PRODUCT_ID,
        "original_price",
        "absolute_saving",
        "price_per_rating",
        "discount_score",
        "discount_intensity",
        "price_segment",
    )


def popularity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's popularity score, popularity category and quality tier."""
    products = _load_products(
        spark, data_dir, "rating_average", "num_reviews", "quantity_sold"
    )
    cutoffs = compute_cutoffs(products, "num_reviews", "quantity_sold")
    scored = formulas.with_popularity(products, cutoffs)
    banded = formulas.with_popularity_band(
        scored, compute_cutoffs(scored, "popularity_score")
    )
    return banded.select(
        PRODUCT_ID, "popularity_score", "popularity_category", "quality_tier"
    )


@stores_result
def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product count, units sold, rating median and stddev, and sales rank per category."""
    return compute_category_stats(
        _load_products(spark, data_dir, "category", *LISTING_METRICS)
    )


def category_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's in-category price rank, relative rating and category sales rank."""
    products = _load_products(spark, data_dir, "category", *LISTING_METRICS)
    ranked = CompetitionStats.measure(products).place(products)
    return ranked.select(
        PRODUCT_ID,
        "category",
        "price_rank",
        "category_price_percentile",
        "category_popularity_rank",
        "relative_rating",
    )


def approx_category_price_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price percentile within its category from a percentile sketch."""
    return with_price_percentile(
        _load_products(spark, data_dir, "category", "current_price")
    )


def deal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's value and deal quality scores, relative to its category."""
    deals = _compute_deal_scores(
        _load_products(spark, data_dir, "category", *LISTING_METRICS)
    )
    return deals.select(PRODUCT_ID, "value_score", "deal_quality_score")


def scores_without_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deal scores for a source without categories, ranking products market-wide."""
    return _compute_deal_scores(
        _load_products(spark, data_dir, *LISTING_METRICS)
    ).select(
        PRODUCT_ID,
        "price_rank",
        "value_score",
        "deal_quality_score",
        "category_popularity_rank",
        "category_price_percentile",
    )


def _load_products(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load selected columns of the integrated products, materialized for reuse across passes."""
    products = integrate_listings(STAGED_LISTINGS.read(spark, data_dir))
    return materialize(products.select(PRODUCT_ID, *columns))


def _compute_trend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    input_columns = ("crawl_date", "rating_average", "num_reviews", "quantity_sold")
    products = _load_products(spark, data_dir, *input_columns)
    velocities = formulas.with_age_and_velocity(
        products, compute_crawl_calendar(products)
    )
    return formulas.with_trend(
        velocities, compute_cutoffs(velocities, "sales_velocity", "review_velocity")
    )


def _compute_deal_scores(products: DataFrame) -> DataFrame:
    with_savings = formulas.with_savings(products)
    metrics = ("current_price", "discount_rate", "absolute_saving", "num_reviews")
    cutoffs, competition_stats = run_concurrently(
        products.sparkSession,
        lambda: compute_cutoffs(with_savings, *metrics),
        lambda: CompetitionStats.measure(products),
    )
    ranked = competition_stats.place(
        formulas.with_price_standing(with_savings, cutoffs)
    )
    return formulas.with_deal_scores(ranked, cutoffs)
