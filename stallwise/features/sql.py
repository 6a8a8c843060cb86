"""DuckDB reference queries used to verify the feature results in tests."""

from __future__ import annotations

from stallwise.columns import FEATURE_COLUMNS
from stallwise.functions.sql import clipped, percentile, percentile_subquery, rounded
from stallwise.integration.sql import INTEGRATED_PRODUCTS

_SCALED_COLUMNS = (
    "sales_velocity",
    "review_velocity",
    "quantity_sold",
    "num_reviews",
    "discount_rate",
    "absolute_saving",
)


def _scaled(column: str) -> str:
    percent = clipped(f"{column} / top_{column} * 100", 0, 100)
    return f"IF({column} = 0 AND top_{column} = 0, NULL, {percent})"


def _mean_rank(order_by: str, partition_by: str) -> str:
    tie_count = f"count(*) OVER (PARTITION BY {partition_by}, {order_by})"
    min_rank = f"rank() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    return f"(({min_rank} + ({tie_count} - 1) / 2) / count(*) OVER (PARTITION BY {partition_by}))"


def _category_stats_query(products_query: str) -> str:
    return f"""
SELECT *, {rounded(_mean_rank("total_sold", "true") + " * 100")} AS category_popularity_rank
FROM (
    SELECT category, count(*) AS n_products, sum(quantity_sold)::BIGINT AS total_sold,
        {percentile("rating_average", 50)} AS rating_median,
        stddev_samp(rating_average) * (count(DISTINCT rating_average) > 1)::INT AS rating_std
    FROM ({products_query}) WHERE category IS NOT NULL GROUP BY category
)
"""


_RATING_POINTS = (
    "(rating_average - rating_median) / greatest(rating_std, 0.01) * 20 + 50"
)
_CATEGORY_RANKING = f"""
SELECT *, {rounded("price_rank * 100")} AS category_price_percentile FROM (
    SELECT *, IF(category IS NULL, NULL, {_mean_rank("current_price", "category")}) AS price_rank,
        IF(rating_std IS NULL, 50, {clipped(_RATING_POINTS, 0, 100)}) AS relative_rating
    FROM products LEFT JOIN ({_category_stats_query("FROM products")}) USING (category)
)
"""
_MARKET_RANKING = f"""
SELECT *, {_mean_rank("current_price", "true")} AS price_rank,
    rating_average / 5 * 100 AS relative_rating, 50::DOUBLE AS category_popularity_rank,
    50::DOUBLE AS category_price_percentile
FROM products
"""

_WEIGHTED_RATING = "rating_average / 5 * 100 * 0.2"
_POPULARITY = f"{_scaled('quantity_sold')} * 0.5 + {_scaled('num_reviews')} * 0.3 + {_WEIGHTED_RATING}"
_ENGAGEMENT = f"review_velocity_normalized * 0.4 + sales_velocity_normalized * 0.4 + {_WEIGHTED_RATING}"
_VALUE = "discount_score * 0.45 + relative_rating * 0.2 + (1 - price_rank) * 100 * 0.35"
_DEAL = f"""{_scaled("absolute_saving")} * 0.45 + relative_rating * 0.2
    + {_scaled("num_reviews")} * 0.2 + IF(discount_rate >= 30, 100, 50)::DOUBLE * 0.15"""
_MOMENTUM = """engagement_score * CASE product_age WHEN 'Brand New' THEN 1.5 WHEN 'New' THEN 1.3
    WHEN 'Recent' THEN 1.0 WHEN 'Established' THEN 0.7 ELSE 0.5 END"""


def _scores_query(products_query: str, ranking_query: str = _CATEGORY_RANKING) -> str:
    p98_columns = ", ".join(
        f"{percentile_subquery('saved', name, 98)} AS top_{name}"
        for name in _SCALED_COLUMNS
    )
    return f"""
WITH products AS MATERIALIZED ({products_query}),
dated AS (
    SELECT * REPLACE (crawl_date::DATE AS crawl_date),
        max(crawl_date::DATE) OVER () - crawl_date::DATE + 1 AS days_active,
        CASE WHEN discount_rate <= 0 THEN current_price WHEN discount_rate <> 100
            THEN {rounded("current_price / (1 - discount_rate / 100)")} END AS original_price
    FROM ({ranking_query})
),
saved AS MATERIALIZED (
    SELECT *, {rounded("original_price - current_price")} AS absolute_saving,
        {rounded("quantity_sold / days_active")} AS sales_velocity,
        {rounded("num_reviews / days_active")} AS review_velocity
    FROM dated
),
scaled AS MATERIALIZED (
    SELECT *, {rounded(_scaled("sales_velocity"))} AS sales_velocity_normalized,
        {rounded(_scaled("review_velocity"))} AS review_velocity_normalized,
        {rounded(_scaled("discount_rate"))} AS discount_score,
        {rounded(_POPULARITY)} AS popularity_score,
        CASE WHEN days_active <= 7 OR (SELECT count(DISTINCT crawl_date) FROM products) <= 5
            THEN 'Brand New' WHEN days_active <= 30 THEN 'New' WHEN days_active <= 90 THEN 'Recent'
            WHEN days_active <= 365 THEN 'Established' ELSE 'Mature' END AS product_age
    FROM (SELECT *, {p98_columns} FROM saved)
)
SELECT *, {clipped(rounded(_MOMENTUM), 0, 150)} AS trend_momentum, {rounded(_VALUE)} AS value_score,
    IF(discount_rate < 15, 0, {rounded(_DEAL)}) AS deal_quality_score,
    IF(rating_average > 0, {rounded("current_price / rating_average")}, NULL) AS price_per_rating,
    CASE WHEN discount_rate < 5 THEN 'No Discount' WHEN discount_rate < 15 THEN 'Mild'
        WHEN discount_rate < 30 THEN 'Moderate' WHEN discount_rate < 50 THEN 'Aggressive'
        ELSE 'Heavy' END AS discount_intensity,
    CASE WHEN current_price <= {percentile_subquery("products", "current_price", 25)} THEN 'Budget'
        WHEN current_price <= {percentile_subquery("products", "current_price", 50)} THEN 'Economy'
        WHEN current_price <= {percentile_subquery("products", "current_price", 75)} THEN 'Mid-Range'
        ELSE 'Premium' END AS price_segment,
    CASE WHEN popularity_score >= {percentile_subquery("scaled", "popularity_score", 90)} THEN 'Viral'
        WHEN popularity_score >= {percentile_subquery("scaled", "popularity_score", 75)} THEN 'Hot'
        WHEN popularity_score >= {percentile_subquery("scaled", "popularity_score", 50)} THEN 'Trending'
        WHEN popularity_score >= {percentile_subquery("scaled", "popularity_score", 25)} THEN 'Normal'
        ELSE 'Low' END AS popularity_category,
    CASE WHEN rating_average >= 4.5 AND num_reviews >= {percentile_subquery("saved", "num_reviews", 50)}
        THEN 'Premium' WHEN rating_average >= 4 THEN 'High' WHEN rating_average >= 3.5 THEN 'Good'
        WHEN rating_average >= 3 THEN 'Average' ELSE 'Low' END AS quality_tier
FROM (SELECT *, {rounded(_ENGAGEMENT)} AS engagement_score FROM scaled)
"""


def build_features_query(products_query: str, *extra_columns: str) -> str:
    """Build the feature table SQL from an integrated products query, keeping ``extra_columns``."""
    return f"SELECT {', '.join((*FEATURE_COLUMNS, *extra_columns))} FROM ({_scores_query(products_query)})"


_SCORES = _scores_query(INTEGRATED_PRODUCTS)

PRODUCT_FEATURES = build_features_query(INTEGRATED_PRODUCTS)

CATEGORY_STATS = _category_stats_query(INTEGRATED_PRODUCTS)

AGES_AND_VELOCITIES = f"""
SELECT global_product_id, days_active, product_age, sales_velocity, sales_velocity_normalized,
    review_velocity, review_velocity_normalized
FROM ({_SCORES})
"""

PRICE_FEATURES = f"""
SELECT global_product_id, original_price, absolute_saving, price_per_rating, discount_score,
    discount_intensity, price_segment
FROM ({_SCORES})
"""

POPULARITY_FEATURES = f"""
SELECT global_product_id, popularity_score, popularity_category, quality_tier FROM ({_SCORES})
"""

TREND_SCORES = f"""
SELECT global_product_id, product_age, engagement_score, trend_momentum FROM ({_SCORES})
"""

CATEGORY_CONTEXT = f"""
SELECT global_product_id, category, price_rank, category_price_percentile,
    category_popularity_rank, relative_rating
FROM ({_SCORES})
"""

DEAL_SCORES = (
    f"SELECT global_product_id, value_score, deal_quality_score FROM ({_SCORES})"
)

MARKET_WIDE_SCORES = f"""
SELECT global_product_id, price_rank, value_score, deal_quality_score, category_popularity_rank,
    category_price_percentile
FROM ({_scores_query(INTEGRATED_PRODUCTS, _MARKET_RANKING)})
"""
