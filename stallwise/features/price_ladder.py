"""Price rank lookups against a market snapshot, with a cost that scales with the batch size.

The distinct prices of each category are split into buckets (``rungs``), and an index stores the
lower bound of each bucket. For n products, the index and each bucket have O(sqrt(n)) entries.
Ranking a price takes two lookups and never modifies the snapshot tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    sort_array,
    struct,
    try_element_at,
)

from stallwise.functions.numbers import clip
from stallwise.operators.lookups import LookupTable, salted_join
from stallwise.operators.ranking import rank_values, percentile_rank
from stallwise.sources.folders import Folder

_PRICE = "current_price"


@dataclass(frozen=True)
class PriceRankIndex:
    """Persisted price buckets (``rungs``) and their lower bounds (``index``) per category."""

    rungs: DataFrame
    index: DataFrame

    @classmethod
    def write(cls, price_counts: DataFrame, folder: Folder) -> PriceRankIndex:
        """Build and write both tables from ``n_rows`` per ``category`` and ``current_price``."""
        entries = sort_array(collect_list(struct(_PRICE, "rows_below", "n_rows")))
        bucket_id = expr("rows_below DIV ceil(sqrt(group_rows)) AS rung")
        grouped = rank_values(price_counts, ["category"], _PRICE).groupBy(
            "category", bucket_id, "group_rows"
        )
        buckets = folder.write_table("price_rungs", grouped.agg(entries.alias("steps")))
        lower_bound = struct(col("steps")[0][_PRICE].alias(_PRICE), "rung")
        index = buckets.groupBy("category").agg(
            sort_array(collect_list(lower_bound)).alias("starts")
        )
        return cls(buckets, folder.write_table("price_index", index))

    @classmethod
    def load(cls, folder: Folder) -> PriceRankIndex:
        """Load the tables saved by :meth:`write`."""
        return cls(folder.read_table("price_rungs"), folder.read_table("price_index"))

    def rank(self, prices: DataFrame) -> DataFrame:
        """Compute ``price_rank`` for distinct pairs of ``category`` and ``current_price``.

        A price above all snapshot prices has rank 1. Unknown categories are not ranked.
        """
        bucket_id = coalesce(_floor_price_entry("starts"), get("starts", 0))[
            "rung"
        ].alias("rung")
        bucketed = _join_frozen(prices, self.index, ["category"]).select(
            "category", _PRICE, bucket_id
        )
        joined = _join_frozen(bucketed, self.rungs, ["category", "rung"])
        rows_equal = expr(f"IF(step.{_PRICE} = {_PRICE}, step.n_rows, 0)")
        rows_below = expr("coalesce(step.rows_below + step.n_rows, 0)") - rows_equal
        return (
            joined.withColumn("step", _floor_price_entry("steps"))
            .withColumns({"rows_below": rows_below, "n_rows": rows_equal})
            .select(
                "category", _PRICE, clip(percentile_rank(), 0, 1).alias("price_rank")
            )
        )


def _floor_price_entry(array_column: str) -> Column:
    return try_element_at(
        F.filter(array_column, lambda entry: entry[_PRICE] <= col(_PRICE)), lit(-1)
    )


def _join_frozen(
    prices: DataFrame, snapshot: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Broadcast a small batch to avoid shuffling the snapshot; otherwise use a salted join."""
    batch = LookupTable.of(prices, [*join_keys, _PRICE])
    if batch.is_small:
        return snapshot.join(broadcast(batch.table), join_keys)
    return salted_join(batch.table, snapshot, join_keys, spread_by=_PRICE)
