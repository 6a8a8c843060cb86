"""Top-N selection and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

Keys = Sequence[str | Column]


def with_hash_prefix(*key_cols: str | Column) -> Keys:
    """Prefix the key columns with their hash, which makes sorting by them much faster.

    Spark compares an eight-byte sort prefix where it can, and many keys share the same prefix.
    """
    return [xxhash64(*key_cols), *key_cols]


def top_per_key(
    df: DataFrame,
    key_cols: Keys,
    order_by: Keys,
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    Spark plans a limit on ``row_number`` as a partial ``WindowGroupLimit`` before the shuffle.
    Each map task therefore emits at most ``limit`` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(df: DataFrame, key_cols: Keys, order_by: Keys) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``. Null is a regular key value."""
    return top_per_key(df, key_cols, order_by, 1, "_position").drop("_position")
