"""Tests for feature formula edge cases and for saving and reusing market statistics."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import explode, lit

from stallwise.columns import FEATURE_COLUMNS, MissingColumnsError
from stallwise.features import formulas
from stallwise.features.competition import CompetitionStats
from stallwise.features.formulas import CrawlCalendar
from stallwise.features.jobs import build_feature_table
from stallwise.features.market import MarketStats
from stallwise.features.price_ladder import PriceRankIndex
from stallwise.integration.products import normalize_listings
from stallwise.operators import lookups
from stallwise.sources.small_tables import small_table
from stallwise.sources.tables import STAGED_LISTINGS
from tests.support import (
    assert_same_records,
    collect_column_by_key,
    make_input_df,
    listing,
    collect_as_dicts,
    count_shuffled_rows,
)


@pytest.fixture
def products(spark):
    return lambda *row_overrides: normalize_listings(
        make_input_df(
            spark,
            STAGED_LISTINGS,
            [listing(i, **overrides) for i, overrides in enumerate(row_overrides)],
        )
    )


def test_age_bucket_boundaries(products):
    buckets = {
        1: "Brand New",
        7: "Brand New",
        8: "New",
        30: "New",
        31: "Recent",
        90: "Recent",
    }
    buckets |= {91: "Established", 365: "Established", 366: "Mature"}
    df = products(
        *({"crawl_date": str(date(2026, 7, 1) - timedelta(days))} for days in buckets)
    )
    age_df = formulas.with_age_and_velocity(df, CrawlCalendar("2026-06-30", n_days=6))
    assert collect_column_by_key(age_df, "days_active", "product_age") == buckets


def test_too_few_crawl_days_marks_all_products_brand_new(products, caplog):
    features_df = build_feature_table(
        products({"crawl_date": "2025-01-01"}, {"crawl_date": "2026-01-01"})
    )
    assert collect_column_by_key(features_df, "days_active", "product_age") == {
        1: "Brand New",
        366: "Brand New",
    }
    assert "Only 2 crawl days" in caplog.text


def test_discount_buckets_and_absolute_savings(products):
    buckets = {
        0: "No Discount",
        4.9: "No Discount",
        5: "Mild",
        15: "Moderate",
        30: "Aggressive",
    }
    buckets |= {50: "Heavy", 100: "Heavy"}
    savings_df = formulas.with_savings(
        products(*({"discount_rate": float(d)} for d in buckets))
    )
    assert (
        collect_column_by_key(savings_df, "discount_rate", "discount_intensity")
        == buckets
    )
    savings = collect_column_by_key(savings_df, "discount_rate", "absolute_saving")
    assert [savings[discount] for discount in (0, 30, 50, 100)] == [
        0,
        21428.57,
        50_000,
        None,
    ]


def test_tied_prices_share_rank_and_singleton_categories_get_neutral_scores(products):
    same_category_rows = [{"current_price": price} for price in (1.0, 2.0, 2.0, 4.0)]
    df = products(*same_category_rows, {"category": "Diều"}, {"category": None})
    ranked_df = CompetitionStats.measure(df).place(df).orderBy("record_no")
    assert ranked_df.select(
        "price_rank", "category_popularity_rank", "relative_rating"
    ).collect() == [
        (0.25, 100, 50),
        (0.625, 100, 50),
        (0.625, 100, 50),
        (1, 100, 50),
        (1, 50, 50),
        (None, None, 50),
    ]


def test_popularity_score_is_null_when_market_has_no_sales(products):
    features_df = build_feature_table(
        products(*[{"quantity_sold": 0, "num_reviews": 0}] * 3)
    )
    popularity_df = features_df.select(
        "popularity_score", "popularity_category", "trend_momentum"
    )
    assert popularity_df.distinct().collect() == [(None, "Low", None)]


def test_category_is_optional_but_metric_columns_are_required(products):
    features_df = build_feature_table(products({}, {}).drop("category"))
    assert features_df.columns == [
        name for name in FEATURE_COLUMNS if name != "category"
    ]
    assert features_df.first().category_price_percentile == 50
    with pytest.raises(MissingColumnsError, match="quantity_sold"):
        build_feature_table(products({}).drop("quantity_sold"))


def test_saved_market_stats_score_existing_and_new_products(products, folder):
    existing_df = products(
        *({"current_price": 1000.0 * i, "quantity_sold": 7 * i} for i in (1, 2, 3, 4))
    )
    stats = MarketStats.measure(existing_df)
    stats.save(folder)
    loaded_stats = MarketStats.load(folder)
    assert_same_records(
        collect_as_dicts(loaded_stats.score_newcomers(existing_df)),
        collect_as_dicts(stats.score(existing_df)),
    )

    new_df = products(
        {"current_price": 2500.0, "crawl_date": "2026-04-01"},
        {"current_price": 9000.0},
        {"category": "Diều"},
    )
    scored_df = loaded_stats.score_newcomers(new_df)
    assert collect_column_by_key(scored_df, "record_no", "price_rank") == {
        0: 0.625,
        1: 1,
        2: None,
    }
    assert set(
        collect_column_by_key(scored_df, "record_no", "days_active").values()
    ) == {1}


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_price_rank_index_matches_brute_force_rank(
    spark, folder, many_partitions, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    schema = "category string, current_price double"
    counts = {2 * n: n % 7 + 1 for n in range(99)}
    rows = [("a", *pair) for pair in counts.items()] + [("b", 50, 1000)]
    rank_index = PriceRankIndex.write(
        small_table(spark, rows, f"{schema}, n_rows long"), folder
    )
    ranked_df = rank_index.rank(
        small_table(spark, [("a", price) for price in range(-2, 200)], schema)
    )

    def expected_rank(price):
        n_cheaper = sum(n for other_price, n in counts.items() if other_price < price)
        return min(
            1, (n_cheaper + (counts.get(price, 0) + 1) / 2) / sum(counts.values())
        )

    assert collect_column_by_key(ranked_df, "current_price", "price_rank") == {
        p: expected_rank(p) for p in range(-2, 200)
    }
    assert (count_shuffled_rows(ranked_df) == 0) == (broadcast_bytes > 0)


def test_weighted_scores_match_hand_calculated_values(products):
    percentiles = {
        "quantity_sold": {98: 200},
        "num_reviews": {50: 10, 98: 50},
        "discount_rate": {98: 50},
        "absolute_saving": {98: 125_000},
        "sales_velocity": {98: 10},
        "review_velocity": {98: 8},
        "current_price": {25: 1, 50: 2, 75: 3},
    }
    base_fields = {"current_price": 60_000.0, "rating_average": 4.0, "num_reviews": 20}
    df = products(
        *(
            {**base_fields, "quantity_sold": 50, "discount_rate": d}
            for d in (40, 20, 14.9)
        )
    )
    df = formulas.with_savings(
        formulas.with_age_and_velocity(df, CrawlCalendar("2026-03-17", 9))
    )
    df = df.withColumns({"price_rank": lit(0.25), "relative_rating": lit(70.0)})
    for step in (
        "with_price_standing",
        "with_popularity",
        "with_trend",
        "with_deal_scores",
    ):
        df = getattr(formulas, step)(df, percentiles)
    high_discount, medium_discount, low_discount = df.orderBy("record_no").collect()
    assert high_discount.popularity_score == 40.5  # .5 * 25 + .3 * 40 + .2 * 80
    assert high_discount.engagement_score == 46.0  # .4 * 25 + .4 * 50 + .2 * 80
    assert high_discount.value_score == 76.25  # .45 * 80 + .2 * 70 + .35 * 75
    assert (
        high_discount.deal_quality_score == 51.4
    )  # .45 * 32 + .2 * 70 + .2 * 40 + .15 * 100
    assert (
        medium_discount.deal_quality_score == 34.9
    )  # .45 * 12 + .2 * 70 + .2 * 40 + .15 * 50
    assert low_discount.deal_quality_score == 0

    expected_momentum = {
        "Brand New": 69,
        "New": 59.8,
        "Recent": 46,
        "Established": 32.2,
        "Mature": 23,
    }
    age_df = df.limit(1).withColumn(
        "product_age", explode(lit(list(expected_momentum)))
    )
    assert (
        collect_column_by_key(
            formulas.with_trend(age_df, percentiles), "product_age", "trend_momentum"
        )
        == expected_momentum
    )


def test_quality_tier_boundaries(products):
    tiers = {(4.5, 10): "Premium", (4.5, 9): "High", (4.49, 10): "High", (4, 0): "High"}
    tiers |= {
        (3.99, 0): "Good",
        (3.5, 0): "Good",
        (3.49, 0): "Average",
        (3, 0): "Average",
    }
    tiers |= {(2.99, 99): "Low"}
    df = products(
        *({"rating_average": rating, "num_reviews": n} for rating, n in tiers)
    )
    percentiles = {"quantity_sold": {98: 1}, "num_reviews": {50: 10, 98: 50}}
    actual = collect_column_by_key(
        formulas.with_popularity(df, percentiles), "record_no", "quality_tier"
    )
    assert actual == dict(enumerate(tiers.values()))
