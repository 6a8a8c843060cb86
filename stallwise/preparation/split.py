"""Stratified train/test splitting of labelled products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    isnotnull,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from stallwise.columns import LABELS, PRODUCT_ID, PRODUCT_KEY, TEST, TRAIN
from stallwise.functions.numbers import first_match
from stallwise.operators.firsts import first_per_key
from stallwise.operators.ranking import compute_bucket_offsets
from stallwise.sources.small_tables import collect_small

TEST_SHARE = 0.2
SEED = 42

_SLAB_BITS = 13


def with_stratified_fold(
    rows: DataFrame,
    label: str = "label",
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``fold`` column with exactly ``test_share`` of each class in the test fold.

    Counts are rounded to whole rows. The products with the lowest seeded hash of their id in each
    class go to test, so the split is independent of row order and partitioning. The cutoffs are
    found with two narrow scans of the materialized ``rows``, which are never shuffled.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")
    id_hash = xxhash64(lit(seed), PRODUCT_ID)
    sampling_key = _sampling_key(id_hash, col(PRODUCT_ID))
    keys_df = rows.select(
        col(label).alias("stratum"),
        sampling_key.alias("ticket"),
        shiftright(id_hash, 64 - _SLAB_BITS).alias("slab"),
    )
    is_test = lit(False)
    for stratum, (cutoff_hash, cutoff_id) in _find_test_cutoffs(keys_df, test_share):
        cutoff_key = _sampling_key(lit(cutoff_hash).cast("long"), lit(cutoff_id))
        is_test |= col(label).eqNullSafe(stratum) & (sampling_key <= cutoff_key)
    return rows.withColumn("fold", when(is_test, TEST).otherwise(TRAIN))


def with_stored_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join products to their latest valid stored ``label`` and its ``fold``."""
    return features.join(get_latest_labels(labels), list(PRODUCT_KEY))


def without_stored_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the products that have no valid stored label."""
    return features.join(get_latest_labels(labels), list(PRODUCT_KEY), "anti")


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return each product's latest label among those with a valid class and fold."""
    is_valid = (
        col("label").isin(*LABELS) & col("fold").isin(TRAIN, TEST) & isnotnull("id")
    )
    latest_df = first_per_key(labels.filter(is_valid), PRODUCT_KEY, [desc("label_no")])
    return latest_df.select(*PRODUCT_KEY, "label", "fold")


def in_fold(fold: str) -> Column:
    """Return a predicate that matches the rows in ``fold``."""
    return col("fold") == fold


def _sampling_key(id_hash: Column, product_id: Column) -> Column:
    return struct(id_hash.alias("draw"), product_id.alias("id"))


def _find_test_cutoffs(keys_df: DataFrame, test_share: float) -> list[Row]:
    """Return the highest test-fold key per class with test rows, sorting only one bucket each."""
    cutoff_rank = expr(f"floor(group_rows * {test_share!r}D + 0.5) - slab_offset")
    cutoff_buckets = collect_small(
        compute_bucket_offsets(keys_df, ["stratum"], lit(1))
        .filter(cutoff_rank.between(1, col("slab_rows")))
        .select("stratum", "slab", cutoff_rank)
    )
    if not cutoff_buckets:
        return []
    target_rank = first_match(
        [
            (col("stratum").eqNullSafe(stratum) & (col("slab") == bucket), rank)
            for stratum, bucket, rank in cutoff_buckets
        ]
    )
    row_number = F.row_number().over(
        Window.partitionBy("stratum", "slab").orderBy("ticket")
    )
    ranked_df = keys_df.filter(target_rank.isNotNull()).withColumn("number", row_number)
    return (
        ranked_df.filter(col("number") == target_rank)
        .select("stratum", "ticket")
        .collect()
    )
