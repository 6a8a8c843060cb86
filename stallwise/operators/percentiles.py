"""Exact and approximate percentiles over entire columns.

Spark's exact ``percentile`` collects every distinct value in one task. :func:`exact_percentiles`
instead refines histograms iteratively: the first pass counts values in logarithmic buckets, and
each later pass subdivides only the buckets that contain a target rank. Every pass is a map-side
hash aggregate of bounded size, no sort is needed, and two passes are usually enough.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, log1p, percentile_approx, signum

from stallwise.functions.numbers import double_sql, doubles_sql, finite, is_finite_sql

# Column name -> percentile (0..100) -> value, which is None for a column without values.
Percentiles = dict[str, dict[float, float | None]]

BUCKETS_PER_E_FOLD = 128
ZOOM_BUCKETS = 8192
SKETCH_ACCURACY = 10_000


class _Bucket(NamedTuple):
    """A histogram bucket of ``column``, covering values ``low..high`` and ranks ``first..last``."""

    column: str
    low: float
    high: float
    first: int
    last: int

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank``, or None if the bucket bounds do not determine it."""
        if rank == self.first or self.low == self.high:
            return self.low
        return self.high if rank == self.last else None


def log_bucket(number: Column) -> Column:
    """Return an order-preserving log bucket, under 1% wide. 182,000 buckets cover all doubles."""
    return floor(signum(number) * log1p(F.abs(number)) * BUCKETS_PER_E_FOLD)


def exact_percentiles(
    table: DataFrame, wanted: Mapping[str, Sequence[float]]
) -> Percentiles:
    """Compute exact, linearly interpolated percentiles over the finite values of several columns.

    ``table`` is scanned more than once, so materialize it if it is expensive to compute.
    """
    histograms = _build_initial_histograms(table, list(wanted)) if wanted else {}
    positions = {
        (column, percentile): buckets[-1].last * Fraction(str(percentile)) / 100
        for column, buckets in histograms.items()
        for percentile in wanted[column]
    }
    rank_buckets = {
        (column, rank): _find_bucket_for_rank(rank, histograms[column])
        for (column, _), position in positions.items()
        for rank in (math.floor(position), math.ceil(position))
    }
    values = _resolve_ranks(table, rank_buckets)

    result: Percentiles = {column: dict.fromkeys(wanted[column]) for column in wanted}
    for (column, percentile), position in positions.items():
        lower = values[column, math.floor(position)]
        upper = values[column, math.ceil(position)]
        result[column][percentile] = lower + (upper - lower) * float(position % 1)
    return result


def approximate_percentiles(
    table: DataFrame, wanted: Mapping[str, Sequence[float]]
) -> Percentiles:
    """Estimate percentiles in one pass, with relative rank error up to ``1 / SKETCH_ACCURACY``."""
    if not wanted:
        return {}
    sketches = [
        percentile_sketch(column, percentiles) for column, percentiles in wanted.items()
    ]
    (estimates,) = table.agg(*sketches).collect()
    return {
        column: dict(zip(percentiles, values or [None] * len(percentiles)))
        for (column, percentiles), values in zip(wanted.items(), estimates)
    }


def percentile_sketch(column: str, percentiles: Sequence[float]) -> Column:
    """Build an aggregate that estimates percentiles of a column's finite values, as an array."""
    fractions = expr(doubles_sql(percentile / 100 for percentile in percentiles))
    return percentile_approx(
        finite(col(column).cast("double")), fractions, SKETCH_ACCURACY
    )


def percentiles_from_json(
    saved: Mapping[str, Mapping[str, float | None]],
) -> Percentiles:
    """Restore percentiles loaded from JSON, converting their string keys back to floats."""
    return {
        column: {float(p): v for p, v in values.items()}
        for column, values in saved.items()
    }


def _build_initial_histograms(
    table: DataFrame, columns: list[str]
) -> dict[str, list[_Bucket]]:
    """Build a logarithmic histogram for each column that has finite values."""
    bucket_stats = _count_buckets(
        table, [f"double(`{column}`)" for column in columns], log_bucket(col("value"))
    )
    return {
        columns[slot]: _with_ranks(columns[slot], 0, stats)
        for slot, stats in bucket_stats.items()
    }


def _resolve_ranks(
    table: DataFrame, rank_buckets: dict[tuple[str, int], _Bucket]
) -> dict[tuple[str, int], float]:
    """Refine the bucket for each (column, rank) until its bounds determine the value."""
    while True:
        values = {key: bucket.value_at(key[1]) for key, bucket in rank_buckets.items()}
        unresolved = [key for key, value in values.items() if value is None]
        if not unresolved:
            return values
        sub_buckets = _subdivide(
            table, sorted({rank_buckets[key] for key in unresolved})
        )
        rank_buckets = rank_buckets | {
            key: _find_bucket_for_rank(key[1], sub_buckets[rank_buckets[key]])
            for key in unresolved
        }


def _subdivide(
    table: DataFrame, buckets: list[_Bucket]
) -> dict[_Bucket, list[_Bucket]]:
    """Split each bucket into equal-width sub-buckets.

    A bucket's minimum and maximum fall in different sub-buckets, so every pass makes progress.
    """
    predicates = [
        f"`{column}` >= {double_sql(low)} AND `{column}` <= {double_sql(high)}"
        for column, low, high, *_ in buckets
    ]
    lows = doubles_sql(bucket.low for bucket in buckets)
    widths = doubles_sql(bucket.high - bucket.low for bucket in buckets)
    bucket_stats = _count_buckets(
        table,
        [
            f"IF({predicate}, double(`{bucket.column}`), NULL)"
            for predicate, bucket in zip(predicates, buckets)
        ],
        expr(f"floor((value - {lows}[slot]) / {widths}[slot] * {ZOOM_BUCKETS})"),
    )
    return {
        bucket: _with_ranks(bucket.column, bucket.first, bucket_stats[slot])
        for slot, bucket in enumerate(buckets)
    }


def _count_buckets(
    table: DataFrame, exprs: list[str], bucket: Column
) -> dict[int, list[tuple]]:
    """Return each bucket's (low, high, count), keyed by the SQL expression's index in ``exprs``."""
    counts = (
        table.selectExpr(f"posexplode(array({', '.join(exprs)})) AS (slot, value)")
        .filter(is_finite_sql("value"))
        .groupBy("slot", bucket)
        .agg(F.min("value"), F.max("value"), F.count("value"))
    )
    bucket_stats = defaultdict(list)
    for slot, _, low, high, count in counts.collect():
        bucket_stats[slot].append((low, high, count))
    return bucket_stats


def _with_ranks(
    column: str, first_rank: int, bucket_stats: list[tuple]
) -> list[_Bucket]:
    buckets = []
    for low, high, count in sorted(bucket_stats):
        buckets.append(_Bucket(column, low, high, first_rank, first_rank + count - 1))
        first_rank += count
    return buckets


def _find_bucket_for_rank(rank: int, buckets: list[_Bucket]) -> _Bucket:
    return next(bucket for bucket in buckets if rank <= bucket.last)
