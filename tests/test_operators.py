"""Test the distributed operators against brute-force results on skewed and edge-case data."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, spark_partition_id

from stallwise.operators import lookups, percentiles, ranking, sieve
from stallwise.operators.firsts import first_per_key, top_per_key
from stallwise.operators.lookups import LookupTable, salted_join
from stallwise.sources.small_tables import small_table
from tests.support import (
    assert_same_records,
    collect_column_by_key,
    get_physical_plan,
    collect_as_dicts,
)

PERCENTILES = (0, 0.1, 25, 50, 70, 99.7, 100)


@pytest.fixture
def skewed(spark):
    """Build a DataFrame where half the rows share one shop and a third share one price."""
    rng = random.Random(1)
    rows = [
        (
            i,
            "hot" if i % 2 else rng.choice(["a", "b", None, f"single-{i}"]),
            7.0 if i % 3 == 0 else float(round(rng.gauss(0, 900))),
        )
        for i in range(1500)
    ]
    return small_table(spark, rows, "id int, shop string, price double").repartition(5)


def test_exact_percentiles_match_numpy_on_edge_case_columns(spark, monkeypatch):
    monkeypatch.setattr(percentiles, "ZOOM_BUCKETS", 8)
    rng = np.random.default_rng(2)
    columns = {
        "heavy_tail": rng.lognormal(10, 3, 3000),
        "crowded": 1e9 + rng.random(3000) * 1e-3,
        "tiny": rng.normal(0, 1e-300, 3000),
        "tied": rng.integers(-2, 3, 3000).astype(float),
        "constant": np.full(3000, 0.1),
    }
    invalid_rows = [
        [value] * len(columns) for value in (None, math.nan, math.inf, -math.inf)
    ]
    df = small_table(
        spark,
        [*zip(*columns.values()), *invalid_rows],
        ", ".join(f"{name} double" for name in columns),
    )
    actual = percentiles.exact_percentiles(df, dict.fromkeys(columns, PERCENTILES))
    for name, values in columns.items():
        expected = np.percentile(values, PERCENTILES)
        assert list(actual[name].values()) == pytest.approx(expected, rel=1e-12, abs=0)
    assert set(actual["constant"].values()) == {0.1}


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(-1e150, 1e150), min_size=5, max_size=5))
def test_quartiles_of_five_values_equal_the_sorted_values(spark, values):
    df = small_table(spark, [[value] for value in values], "x double")
    actual = percentiles.exact_percentiles(df, {"x": (0, 25, 50, 75, 100)})
    assert list(actual["x"].values()) == sorted(values)


@pytest.mark.parametrize(
    "find", [percentiles.exact_percentiles, percentiles.approximate_percentiles]
)
def test_percentiles_of_all_null_column_are_none(spark, find):
    df = small_table(spark, [(None, 3)], "empty double, single bigint")
    assert find(df, {"empty": [50], "single": [98]}) == {
        "empty": {50: None},
        "single": {98: 3},
    }


def test_value_ranks_and_group_percentiles_match_pandas(skewed, many_partitions):
    ranked_df = ranking.rank_values(
        ranking.count_values(skewed, ["shop"], "price"), ["shop"], "price"
    )
    pdf = pd.DataFrame(collect_as_dicts(skewed)).dropna()
    prices = pdf.groupby("shop")["price"]

    actual_df = ranked_df.select(
        "shop", "price", ranking.percentile_rank().alias("rank")
    )
    expected_pdf = (
        pdf.assign(rank=prices.rank(pct=True)).drop(columns="id").drop_duplicates()
    )
    assert_same_records(collect_as_dicts(actual_df), expected_pdf.to_dict("records"))

    p70_df = ranking.group_percentiles(ranked_df, ["shop"], "price", {"p70": 70})
    assert collect_column_by_key(p70_df, "shop", "p70") == pytest.approx(
        prices.quantile(0.7).to_dict()
    )


def test_row_numbers_are_consecutive_across_range_partitions(skewed, many_partitions):
    numbered_df = ranking.with_row_number(
        skewed.dropna(), ["shop"], [desc("price"), "id"]
    )
    sorted_pdf = pd.DataFrame(
        collect_as_dicts(skewed.dropna().orderBy(desc("price"), "id"))
    )
    expected = dict(zip(sorted_pdf.id, sorted_pdf.groupby("shop").cumcount() + 1))
    assert collect_column_by_key(numbered_df, "id", "position") == expected


def test_first_rows_per_key_are_selected_before_the_shuffle(skewed):
    first_rows_df = first_per_key(skewed, ["shop"], ["id"])
    assert "row_number(), 1, Partial" in get_physical_plan(first_rows_df)
    assert {"hot": 1}.items() <= collect_column_by_key(
        first_rows_df, "shop", "id"
    ).items()
    assert None in collect_column_by_key(first_rows_df, "shop", "id")
    hot_key_df = top_per_key(skewed, ["shop"], ["id"], 3).where("shop = 'hot'")
    assert collect_column_by_key(hot_key_df, "position", "id") == {1: 1, 2: 3, 3: 5}


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_broadcast_and_salted_lookup_joins_give_the_same_result(
    spark, skewed, many_partitions, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 20)
    owners = {"hot": "Hà", "a": "An", "unused": "Út"}
    lookup = LookupTable.of(
        small_table(spark, owners.items(), "shop string, owner string"), ["shop"]
    )
    joined_df = lookup.attach_to(skewed, spread_by="id")
    assert ("_salt" in get_physical_plan(joined_df)) == (broadcast_bytes == 0)
    shops = collect_column_by_key(skewed, "id", "shop")
    assert collect_column_by_key(joined_df, "id", "owner") == {
        i: owners.get(shop) for i, shop in shops.items()
    }


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_salted_join_distributes_hot_key_across_partitions(
    spark, many_partitions, monkeypatch, hot_key
):
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 10)
    df = small_table(spark, [(i, hot_key) for i in range(1400)], "id int, shop string")
    lookup_df = small_table(spark, [("hot", 1)], "shop string, owner int")
    partition_ids_df = salted_join(df, lookup_df, ["shop"], "id").select(
        spark_partition_id(), "owner"
    )
    assert max(Counter(partition_ids_df.collect()).values()) < 1400 / 3


def test_salted_join_splits_every_hot_key_and_no_others(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 1)
    monkeypatch.setattr(lookups, "MIN_SALT_SHARE", 0.004)
    df = spark.range(5000).selectExpr("id", "IF(id < 4000, id % 20, id DIV 10) AS shop")
    joined_df = salted_join(df, spark.range(500).toDF("shop"), ["shop"], "id")
    shop_partitions = set(joined_df.select("shop", spark_partition_id()).collect())
    partition_counts = Counter(shop for shop, _ in shop_partitions)
    assert {shop for shop, count in partition_counts.items() if count > 1} == set(
        range(20)
    )


@pytest.mark.parametrize("words, most_others", [(1, 1000), (sieve.SIEVE_WORDS, 0)])
def test_key_bitmap_has_no_false_negatives_at_any_load(
    spark, monkeypatch, words, most_others
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    all_keys = [None, *range(1000)]
    target_keys = [None, *range(0, 1000, 20)]
    df, keys_df = (
        small_table(spark, zip(ids), "key bigint")
        for ids in (all_keys, target_keys * 2)
    )
    candidates, unmatched = (
        [row.key for row in split_df.collect()]
        for split_df in sieve.split_by_key_bitmap(df, keys_df)
    )
    assert Counter(candidates + unmatched) == Counter(all_keys)
    assert (
        set(target_keys) <= set(candidates)
        and len(candidates) <= len(target_keys) + most_others
    )
