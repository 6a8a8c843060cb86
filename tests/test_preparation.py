"""Test train/test splitting, scaling and encoding."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from stallwise.columns import PRODUCT_ID
from stallwise.preparation import queries, split
from stallwise.preparation.scaling import Scaler
from stallwise.sources.small_tables import small_table
from tests.support import collect_column_by_key, get_physical_plan

CLASS_SIZES = {"one": 1, "two": 2, "three": 3, "twelve": 12, None: 13, "most": 2000}


@pytest.fixture
def labelled(spark):
    rows = [
        (f"{label}-{i:04d}", label)
        for label, size in CLASS_SIZES.items()
        for i in range(size)
    ]
    return small_table(spark, rows, f"{PRODUCT_ID} string, label string")


def held_out(df, **options):
    split_df = split.with_stratified_fold(df, **options)
    return collect_column_by_key(split_df.where("fold = 'test'"), PRODUCT_ID, "label")


def test_stratified_split_is_exact_seeded_and_independent_of_partitioning(
    labelled, monkeypatch
):
    baseline = held_out(labelled)
    reseeded = held_out(labelled, seed=7)
    expected_counts = {"three": 1, "twelve": 2, None: 3, "most": 400}
    assert Counter(baseline.values()) == Counter(reseeded.values()) == expected_counts
    assert len(baseline.keys() & reseeded.keys()) < 130
    assert 160 < sum("most" < product_id < "most-1000" for product_id in baseline) < 240

    monkeypatch.setattr(split, "_SLAB_BITS", 2)
    assert held_out(labelled.repartition(9)) == baseline


def test_stratified_split_does_not_shuffle_rows(labelled):
    assert "Exchange" not in get_physical_plan(split.with_stratified_fold(labelled))
    assert held_out(labelled, test_share=0) == {}


def test_scaler_is_accurate_and_bit_identical_after_repartitioning(spark, folder):
    rng = np.random.default_rng(8)
    prices = rng.lognormal(10, 3, 999).round()
    savings = (1e9 + rng.random(999)).round(2)
    df = small_table(
        spark,
        [
            *((p, s, 0.1, None) for p, s in zip(prices, savings)),
            (None, None, 0.1, None),
        ],
        "current_price double, absolute_saving double, discount_rate double, value_score double",
    )
    scaler = Scaler.fit(df)
    assert scaler == Scaler.fit(df.repartition(7))
    assert scaler.scalings == {
        "current_price": pytest.approx((999, prices.mean(), prices.std()), rel=1e-13),
        "absolute_saving": pytest.approx(
            (999, savings.mean(), (savings - 1e9).std()), rel=1e-13
        ),
        "discount_rate": (1000, 0.1, 1.0),
        "value_score": (0, None, None),
    }
    scaler.save(folder)
    assert Scaler.load(folder).unscale(scaler.scale(df)).collect() == df.collect()
