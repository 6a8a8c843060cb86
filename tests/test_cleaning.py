"""Tests for record repair, deduplication and outlier removal. The invalid data is synthetic."""

import math

import pytest
from stallwise.cleaning.records import (
    CRAWLER_FIELDS,
    FIELD_MAPS,
    deduplicate_records,
    repair_raw_records,
    standardize,
)
from stallwise.sources.tables import RAW_LISTINGS
from tests.support import (
    collect_column_by_key,
    make_input_df,
    to_mixed_value,
    make_raw_record,
)


@pytest.fixture
def raw(spark):
    return lambda *row_overrides: make_input_df(
        spark,
        RAW_LISTINGS,
        [make_raw_record(i, **overrides) for i, overrides in enumerate(row_overrides)],
    )


def test_standardize_supports_custom_platform_field_map(raw):
    platforms = ("ALVIO", "Alvio ", None, "Dexmira")
    raw_df = raw(*({"platform": p, "price": 1, "original_price": 2} for p in platforms))
    field_maps = {
        **FIELD_MAPS,
        "dexmira": {**CRAWLER_FIELDS, "current_price": "original_price"},
    }
    prices = collect_column_by_key(
        standardize(raw_df, field_maps=field_maps), "platform", "current_price"
    )
    assert prices == {
        "ALVIO": to_mixed_value(1),
        "Alvio ": None,
        None: None,
        "Dexmira": to_mixed_value(2),
    }


def test_drops_records_missing_required_numeric_fields(raw):
    raw_df = raw(
        {"price": None},
        {"quantity_sold_value": "n/a", "quantity_sold_text": "1.5K sold"},
        {"quantity_sold_value": 0, "quantity_sold_text": "1.5K sold"},
        {"rating_average": 0},
        {"discount_rate": ""},
        {"review_count": math.nan},
        {"review_count": "1e999"},
        {"quantity_sold_value": None},
        {"quantity_sold_value": 2.0**63},
    )
    assert collect_column_by_key(
        repair_raw_records(raw_df), "record_no", "quantity_sold"
    ) == {0: 20, 1: 1500, 2: 0}


def test_clips_numeric_fields_to_valid_ranges(raw):
    raw_df = raw(
        {
            "quantity_sold_value": 0.9,
            "review_count": 7,
            "discount_rate": 140,
            "rating_average": 9,
        },
        {
            "quantity_sold_value": 3.9,
            "review_count": -2,
            "discount_rate": -5,
            "rating_average": -1,
        },
    )
    numeric_columns = (
        "quantity_sold",
        "num_reviews",
        "discount_rate",
        "rating_average",
    )
    assert sorted(repair_raw_records(raw_df).select(*numeric_columns).collect()) == [
        (0, 0, 100, 5),
        (3, 0, 0, 1),
    ]


def test_normalizes_and_fills_brands_and_locations(raw):
    cases = [
        (" NoBrand\N{NO-BREAK SPACE}", None),
        (None, "\t"),
        ("\tnonE such ", " Lam Vệ"),
    ]
    repaired_df = repair_raw_records(
        raw(*({"brand": brand, "location": location} for brand, location in cases))
    )
    assert repaired_df.orderBy("record_no").select(
        "brand", "seller_location"
    ).collect() == [
        ("No Brand", "Unknown Location"),
        ("No Brand", ""),
        ("nonE such", "Lam Vệ"),
    ]


def test_deduplication_prefers_most_sales_then_most_reviews_then_first_record(raw):
    raw_df = raw(
        {"id": "a", "review_count": 19},
        {"id": "a", "quantity_sold_value": 21},
        {"id": "a", "quantity_sold_value": 21, "review_count": 6},
        {"id": "a", "quantity_sold_value": 21, "review_count": 6},
        {"id": "a", "platform": "Bazuno"},
        {"id": None},
        {"id": None},
    )
    deduplicated_df = deduplicate_records(repair_raw_records(raw_df))
    assert sorted(
        row.record_no for row in deduplicate_records(deduplicated_df).collect()
    ) == [2, 4, 5]
