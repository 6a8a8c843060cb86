"""Exact ranks within groups of any size.

A window over a group sorts the whole group in one task. Here each group is first split into
order-preserving range buckets (the ``slab`` column). A row's rank is the number of rows in
earlier buckets, computed from the bucket sizes alone, plus its rank within its own bucket. No
task processes more than one bucket of a group at a time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from stallwise.operators.percentiles import log_bucket
from stallwise.sources.scratch import materialize


def compute_bucket_offsets(
    df: DataFrame, group_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Compute each bucket's size (``slab_rows``), offset (``slab_offset``) and ``group_rows``."""
    group_window = Window.partitionBy(*group_cols)
    running_total = F.sum("slab_rows").over(group_window.orderBy("slab"))
    bucket_sizes = df.groupBy(*group_cols, "slab").agg(F.sum(weight).alias("slab_rows"))
    return bucket_sizes.withColumns(
        {
            "slab_offset": running_total - col("slab_rows"),
            "group_rows": F.sum("slab_rows").over(group_window),
        }
    )


def count_values(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Count rows per group and distinct value as ``n_rows``, excluding null groups and values."""
    grouped = df.dropna(subset=[*group_cols, value_col]).groupBy(*group_cols, value_col)
    return grouped.agg(count("*").alias("n_rows"))


def with_range_buckets(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Range-partition by ``order_by`` and materialize with the partition id as ``slab``.

    This works for any value distribution. The partition bounds come from a sample, so the rows
    are materialized before they are counted: a retried task must not see different bounds.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("slab", spark_partition_id())
    )


def rank_values(
    counts: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``rows_below`` and ``group_rows`` to each value in the output of :func:`count_values`.

    Ties are already aggregated and a bucket spans under 1% of a value, so neither a huge group
    nor a very frequent value creates a large window partition. Without group columns, Spark warns
    about an unpartitioned window; it has one row per bucket, and the bucket count is bounded.

    Unrounded values can be concentrated in any 1% range. Pass their counts through
    :func:`with_range_buckets` to avoid skew.
    """
    has_buckets = "slab" in counts.columns
    bucketed = (
        counts if has_buckets else counts.withColumn("slab", log_bucket(col(value_col)))
    )
    running_total = F.sum("n_rows").over(
        Window.partitionBy(*group_cols, "slab").orderBy(value_col)
    )
    return (
        bucketed.withColumn("rows_below", running_total - col("n_rows"))
        .join(
            compute_bucket_offsets(bucketed, group_cols, col("n_rows")),
            [*group_cols, "slab"],
        )
        .withColumn("rows_below", expr("slab_offset + rows_below"))
        .drop("slab", "slab_rows", "slab_offset")
    )


def percentile_rank() -> Column:
    """Return the 1-based rank (ties averaged) over group size, for :func:`rank_values` output."""
    return expr("try_divide(rows_below + (n_rows + 1) / 2, group_rows)")


def group_percentiles(
    ranked: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Aggregate :func:`rank_values` output to ``group_rows`` and named integer percentiles."""

    def value_at(rank: Column) -> Column:
        return F.max(when(col("rows_below") <= rank, col(value_col)))

    def interpolate(percentile: int) -> Column:
        rank_hundredths = f"(group_rows - 1) * {percentile}"
        rank = expr(f"{rank_hundredths} DIV 100")
        lower, upper = value_at(rank), value_at(rank + 1)
        return lower + (upper - lower) * expr(f"{rank_hundredths} % 100 / 100")

    return ranked.groupBy(*group_cols, "group_rows").agg(
        *[
            interpolate(percentile).alias(name)
            for name, percentile in percentiles.items()
        ]
    )


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add a 1-based ``position`` within each non-null group. ``order_by`` must be a total order."""
    bucketed = with_range_buckets(df, [*group_cols, *order_by])
    bucket_row_number = row_number().over(
        Window.partitionBy(*group_cols, "slab").orderBy(*order_by)
    )
    return (
        bucketed.withColumn("position", bucket_row_number)
        .join(
            compute_bucket_offsets(bucketed, group_cols, lit(1)), [*group_cols, "slab"]
        )
        .withColumn("position", expr("slab_offset + position"))
        .drop("slab", "slab_rows", "slab_offset", "group_rows")
    )
