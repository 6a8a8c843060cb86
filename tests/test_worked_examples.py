"""Test queries end to end on small synthetic datasets against hand-computed results."""

import math

import pytest

from stallwise.cleaning.queries import missing_value_audit
from stallwise.evaluation import queries as evaluation
from stallwise.integration.products import integrate_listings
from stallwise.preparation.queries import training_rows
from stallwise.sources import tables
from stallwise.streaming.sql import SCORES_AND_LABELS
from tests.support import (
    NOON,
    add_file,
    make_input_df,
    listing,
    make_prediction,
    make_raw_record,
    count_shuffled_rows,
)

# Four products that differ only in price, so all score 98 for popularity and engagement.
STAGED = [
    listing(n, current_price=price) for n, price in enumerate([1000, 2000, 2000, 4000])
]
STAGED[0]["seller_location"] = "Unknown Location"

LATER = [
    *(listing(n, current_price=price) for n, price in enumerate([0, 2000, 3000, 9000])),
    listing(4, category="Diều", crawl_date="2026-07-31"),
    listing(5, crawl_date="2026-03-01"),
    listing(6, platform="Nowhere"),
]

STORED_LABELS = [
    ("0", "Normal", "test"),
    ("0", "Best Deal", "train"),
    ("0", "hot trend", "test"),
    ("1", "Normal", "train"),
    ("2", "Normal", None),
    ("3", "Normal", "test"),
    ("9", "Normal", "train"),
]

RAW = [
    make_raw_record(0),
    make_raw_record(1, quantity_sold_value=None, review_count="many"),
    make_raw_record(2, rating_average=0),
    make_raw_record(3, discount_rate=""),
    make_raw_record(4, quantity_sold_value=0),
    make_raw_record(5, review_count=0, brand=None, price=math.nan),
    make_raw_record(6, brand=None),
    make_raw_record(7, brand=""),
]

LOG = [
    make_prediction(0, "Normal", [0.1, 0.1, 0.1, 0.7], id="9"),
    *[make_prediction(1, "Best Seller", [0.1, 0.4, 0.4, 0.1])] * 2,
    make_prediction(2, "Normal", [0.9, 0.1, 0.0, 0.0]),
    make_prediction(3, "Normal", [0.5, 0.5, math.nan, 0.0]),
    make_prediction(4, "Hot Trend", [0.0, 0.0, 1.0, 0.0], feature_set="full", id="3"),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("worked"))
    labels = [
        dict(
            label_no=n,
            platform="Alvio",
            id=listing_id,
            label=label,
            fold=fold,
            labeled_at=NOON,
        )
        for n, (listing_id, label, fold) in enumerate(STORED_LABELS)
    ]
    add_file(data_dir, tables.STAGED_LISTINGS, STAGED)
    add_file(data_dir, tables.LATER_LISTINGS, LATER)
    add_file(data_dir, tables.LISTING_LABELS, labels)
    add_file(data_dir, tables.RAW_LISTINGS, RAW)
    add_file(data_dir, tables.PREDICTION_LOG, LOG)
    return lambda query, *args: query(spark, data_dir, *args)


def test_logged_predictions_are_decoded_enriched_and_evaluated(run):
    decoded_df = run(evaluation.decode_predictions)
    assert sorted(
        decoded_df.select("prediction_id", "predicted_label", "confidence").collect()
    ) == [
        (0, "Normal", 0.7),
        (1, "Best Seller", 0.4),
        (2, "Best Deal", 0.9),
        (4, "Hot Trend", 1.0),
    ]
    enriched_df = run(evaluation.enrich_predictions).orderBy("prediction_id")
    assert enriched_df.select("correct", "matched", "current_price").collect() == [
        (True, False, None),
        (True, True, 2000),
        (False, True, 2000),
        (True, True, 4000),
    ]
    assert run(evaluation.accuracy_pivot).collect() == [
        ("Decision Tree", 1.0, 0.6667, None)
    ]


def test_integrating_cleaned_listings_shuffles_only_rows_with_missing_ids(spark):
    rows = [listing(0, id="None"), listing(1, id=None), *map(listing, range(2, 30))]
    products_df = integrate_listings(
        make_input_df(spark, tables.STAGED_LISTINGS, rows), cleaned=True
    )
    assert count_shuffled_rows(products_df) <= 2
    assert sorted(row.record_no for row in products_df.collect()) == [0, *range(2, 30)]
