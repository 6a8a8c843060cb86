"""Column groups and value sets shared across pipeline stages."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

PLATFORMS = ("Alvio", "Bazuno", "Chovia")

PRODUCT_ID = "global_product_id"
PRODUCT_KEY = ("platform", "id")

# Default arrival-order columns, used to break ties between records.
RECORD_NO = ("record_no",)

# Raw crawler record fields. A mixed-type field holds either a JSON number or a JSON string.
RAW_MIXED_FIELDS = (
    "price",
    "original_price",
    "discount_rate",
    "rating_average",
    "review_count",
    "quantity_sold_value",
)
RAW_FIELDS = (
    "crawl_date",
    "platform",
    "category_name",
    "id",
    "name",
    *RAW_MIXED_FIELDS,
    "quantity_sold_text",
    "brand",
    "location",
    "seller_name",
    "url",
)

# Cleaned listing columns.
LISTING_METRICS = (
    "current_price",
    "discount_rate",
    "rating_average",
    "num_reviews",
    "quantity_sold",
)
LISTING_COLUMNS = (
    "id",
    "crawl_date",
    "platform",
    "category",
    "product_name",
    *LISTING_METRICS,
    "brand",
    "seller_location",
    "product_url",
)

# Feature table columns: descriptive attributes, numeric features and categorical bands.
DESCRIPTIVE_COLUMNS = (
    PRODUCT_ID,
    "id",
    "crawl_date",
    "platform",
    "category",
    "brand",
    "product_name",
)
NUMERIC_FEATURES = (
    "current_price",
    "original_price",
    "absolute_saving",
    "discount_rate",
    "rating_average",
    "num_reviews",
    "quantity_sold",
    "days_active",
    "sales_velocity",
    "sales_velocity_normalized",
    "review_velocity",
    "review_velocity_normalized",
    "popularity_score",
    "engagement_score",
    "trend_momentum",
    "discount_score",
    "value_score",
    "deal_quality_score",
    "category_popularity_rank",
    "category_price_percentile",
)
BAND_LEVELS = {
    "popularity_category": ("Viral", "Hot", "Trending", "Normal", "Low"),
    "price_segment": ("Budget", "Economy", "Mid-Range", "Premium"),
    "quality_tier": ("Premium", "High", "Good", "Average", "Low"),
    "discount_intensity": ("Heavy", "Aggressive", "Moderate", "Mild", "No Discount"),
    "product_age": ("Brand New", "New", "Recent", "Established", "Mature"),
}
BANDS = tuple(BAND_LEVELS)
FEATURE_COLUMNS = (*DESCRIPTIVE_COLUMNS, *NUMERIC_FEATURES, *BANDS)

# Scores used by the labelling rules. Training on them causes label leakage.
RULE_SCORES = (
    "popularity_score",
    "engagement_score",
    "trend_momentum",
    "value_score",
    "deal_quality_score",
)

BEST_DEAL = "Best Deal"
BEST_SELLER = "Best Seller"
HOT_TREND = "Hot Trend"
NORMAL = "Normal"
LABELS = (BEST_DEAL, BEST_SELLER, HOT_TREND, NORMAL)

# Columns added by labelling: the label and its provenance.
LABEL_COLUMNS = (
    "seed_label",
    "label_source",
    "label",
    "model_label",
    "confidence",
    "val_accuracy",
)

TRAIN = "train"
TEST = "test"


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing columns required by a job."""


def require_columns(df: DataFrame, required: Iterable[str], job_name: str) -> None:
    """Raise :class:`MissingColumnsError` listing any required columns missing from ``df``."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{job_name} needs the missing columns: {', '.join(missing)}"
        )


def present_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``, in the order given."""
    return [name for name in columns if name in df.columns]
