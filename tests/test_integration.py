"""Tests for validating typed listings and assigning global product IDs."""

import math

import pytest

from stallwise.columns import MissingColumnsError
from stallwise.integration.products import integrate_listings, summarize_integration
from stallwise.integration.queries import validate_listings
from stallwise.sources.tables import STAGED_LISTINGS
from tests.support import make_input_df, listing


@pytest.fixture
def listings(spark):
    rows = [
        listing(1, id="a", current_price=math.nan, platform="alvio"),
        listing(
            2, id="a", current_price=2.5, discount_rate=12.25, rating_average=4.125
        ),
        listing(3, id="a"),
        listing(4, id="a", platform="Bazuno"),
        listing(5, id=None),
        listing(6, crawl_date="2026-02-30"),
    ]
    return make_input_df(spark, STAGED_LISTINGS, rows)


def test_error_message_lists_missing_columns(spark, listings, tmp_path):
    with pytest.raises(MissingColumnsError, match="num_reviews, brand"):
        integrate_listings(listings.drop("brand", "num_reviews"))
    listings.drop("discount_rate").write.parquet(STAGED_LISTINGS.path(tmp_path))
    with pytest.raises(MissingColumnsError, match="discount_rate"):
        validate_listings(spark, tmp_path)


def test_summary_of_empty_input_includes_total_row(listings):
    assert summarize_integration(listings.limit(0)).collect() == [("ALL", 0, 0, 0, 0)]
