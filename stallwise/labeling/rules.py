"""Rule-based labelling that compares product scores with market percentile thresholds."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from stallwise.columns import BEST_DEAL, BEST_SELLER, HOT_TREND, NORMAL, present_columns
from stallwise.functions.numbers import first_match
from stallwise.operators.percentiles import (
    Percentiles,
    exact_percentiles,
    percentile_sketch,
)

log = logging.getLogger(__name__)

THRESHOLD_PERCENTILES = {
    "trend_momentum": (70, 75, 80),
    "engagement_score": (65, 70),
    "popularity_score": (55, 60, 65, 70),
    "sales_velocity_normalized": (65, 70),
    "deal_quality_score": (70, 75, 80, 85),
    "value_score": (65, 70, 75),
}
RULE_FEATURES = (*THRESHOLD_PERCENTILES, "product_age", "discount_intensity")

NEW_PRODUCT_AGES = ("Brand New", "New")
STRONG_DISCOUNTS = ("Moderate", "Aggressive", "Heavy")

# Points above the engagement threshold required for a Hot Trend label at any product age.
ENGAGEMENT_MARGIN = 4


def compute_thresholds(features: DataFrame) -> Percentiles:
    """Compute exact percentiles of the materialized ``features``, with None for missing scores."""
    defaults = {
        score: dict.fromkeys(pcts) for score, pcts in THRESHOLD_PERCENTILES.items()
    }
    scores = present_columns(features, THRESHOLD_PERCENTILES)
    return defaults | exact_percentiles(
        features, {s: THRESHOLD_PERCENTILES[s] for s in scores}
    )


def estimate_thresholds(features: DataFrame) -> DataFrame:
    """Estimate the thresholds in one pass using mergeable sketches, with non-null value counts."""
    summaries = [
        struct(
            lit(score).alias("feature"),
            lit(list(percentiles)).alias("percentiles"),
            count(score).alias("n_values"),
            percentile_sketch(score, percentiles).alias("thresholds"),
        )
        for score, percentiles in THRESHOLD_PERCENTILES.items()
    ]
    return (
        features.agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .selectExpr("*", "posexplode(percentiles) AS (i, percentile)")
        .selectExpr("feature", "percentile", "n_values", "thresholds[i] AS threshold")
    )


def with_seed_labels(features: DataFrame, thresholds: Percentiles) -> DataFrame:
    """Add ``seed_label``, set only for high-confidence cases, and ``label_source``.

    Rules that depend on a missing feature column never match, and a warning is logged.
    """
    missing = [name for name in RULE_FEATURES if name not in features.columns]
    if missing:
        log.warning("Labelling without the rule features %s", ", ".join(missing))
    source = expr("IF(seed_label IS NULL, 'unlabeled', 'rule_seed')")
    seeded = features.withColumn("seed_label", _seed_rules(features, thresholds))
    return seeded.withColumn("label_source", source)


def with_rule_labels(features: DataFrame, thresholds: Percentiles) -> DataFrame:
    """Add ``label`` and ``label_source`` to every product using the full rule set."""
    label = _full_rules(features, thresholds)
    return features.withColumns({"label_source": lit("rule_full"), "label": label})


def _seed_rules(features: DataFrame, thresholds: Percentiles) -> Column:
    meets = partial(_meets_threshold, thresholds)
    has_level = partial(_has_level, features)
    strong_discount = has_level("discount_intensity", STRONG_DISCOUNTS)
    return first_match(
        [
            (meets("trend_momentum", 80), HOT_TREND),
            (
                meets("trend_momentum", 75)
                & has_level("product_age", NEW_PRODUCT_AGES),
                HOT_TREND,
            ),
            (meets("popularity_score", 65), BEST_SELLER),
            (meets("deal_quality_score", 85), BEST_DEAL),
            (meets("deal_quality_score", 80) & strong_discount, BEST_DEAL),
            (meets("deal_quality_score", 75) & meets("value_score", 70), BEST_DEAL),
        ]
    )


def _full_rules(features: DataFrame, thresholds: Percentiles) -> Column:
    meets = partial(_meets_threshold, thresholds)
    has_level = partial(_has_level, features)
    is_new = has_level("product_age", NEW_PRODUCT_AGES)
    is_recent = has_level("product_age", ["Recent"])
    is_good_deal = meets("deal_quality_score", 85) | (
        meets("deal_quality_score", 70) & meets("value_score", 65)
    )
    return first_match(
        [
            (meets("trend_momentum", 80), HOT_TREND),
            (meets("trend_momentum", 75) & (is_new | is_recent), HOT_TREND),
            (meets("engagement_score", 70) & is_new, HOT_TREND),
            (meets("engagement_score", 70, ENGAGEMENT_MARGIN), HOT_TREND),
            (meets("popularity_score", 65), BEST_SELLER),
            (
                is_good_deal & has_level("discount_intensity", STRONG_DISCOUNTS),
                BEST_DEAL,
            ),
        ],
        otherwise=NORMAL,
    )


def _meets_threshold(
    thresholds: Percentiles, score: str, percentile: int, margin: float = 0
) -> Column:
    threshold = thresholds[score][percentile]
    return lit(False) if threshold is None else col(score) >= threshold + margin


def _has_level(features: DataFrame, band: str, levels: Sequence[str]) -> Column:
    return col(band).isin(*levels) if band in features.columns else lit(False)
