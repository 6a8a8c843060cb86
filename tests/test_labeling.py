"""Tests for rule-based labeling, prediction acceptance and hybrid labeling."""

import pandas as pd
import pytest

from stallwise.columns import BEST_DEAL, BEST_SELLER, HOT_TREND, NORMAL
from stallwise.features.queries import build_product_features
from stallwise.labeling import queries, sql
from stallwise.labeling.rules import (
    THRESHOLD_PERCENTILES,
    with_rule_labels,
    with_seed_labels,
)
from stallwise.sources.scratch import materialize
from stallwise.sources.small_tables import small_table

PREDICTIONS_SCHEMA = (
    "id int, run string, seed_label string, model_label string, confidence double"
)


@pytest.fixture(scope="module")
def features(spark, tiny_data):
    return materialize(build_product_features(spark, tiny_data))


def test_first_matching_rule_takes_precedence(spark):
    # Set each threshold to its percentile so the test cases mirror the rule definitions.
    thresholds = {
        score: {p: p for p in percentiles}
        for score, percentiles in THRESHOLD_PERCENTILES.items()
    }
    trend = "trend_momentum"
    engagement = "engagement_score"
    popularity = "popularity_score"
    deal, value = "deal_quality_score", "value_score"
    cases = [
        ({trend: 80, popularity: 99}, "Mature", "Mild", HOT_TREND, HOT_TREND),
        ({trend: 75}, "New", "Mild", HOT_TREND, HOT_TREND),
        ({trend: 75}, "Recent", "Mild", None, HOT_TREND),
        ({engagement: 70}, "Brand New", "Mild", None, HOT_TREND),
        ({engagement: 73}, "Recent", "Mild", None, NORMAL),
        ({engagement: 74, popularity: 65}, "Mature", "Mild", BEST_SELLER, HOT_TREND),
        ({popularity: 65, deal: 99}, "New", "Heavy", BEST_SELLER, BEST_SELLER),
        ({deal: 85}, "New", "Mild", BEST_DEAL, NORMAL),
        ({deal: 80}, "New", "Moderate", BEST_DEAL, NORMAL),
        ({deal: 70, value: 65}, "New", "Heavy", None, BEST_DEAL),
        ({}, "Brand New", "Heavy", None, NORMAL),
    ]
    df = small_table(
        spark,
        [
            [*map(scores.get, thresholds), age, discount]
            for scores, age, discount, *_ in cases
        ],
        "".join(f"{s} int, " for s in thresholds)
        + "product_age string, discount_intensity string",
    )
    labeled_df = with_rule_labels(with_seed_labels(df, thresholds), thresholds)
    assert labeled_df.select("seed_label", "label").collect() == [
        case[3:] for case in cases
    ]
