"""Rank products within their category, or globally if there is no category column."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, isnotnull, lit, when

from stallwise.columns import PRODUCT_ID, present_columns
from stallwise.features.formulas import rating_percent
from stallwise.features.price_ladder import PriceRankIndex
from stallwise.functions.numbers import clip, round_to
from stallwise.operators.lookups import LookupTable, salted_join
from stallwise.operators.ranking import (
    count_values,
    group_percentiles,
    rank_values,
    percentile_rank,
)
from stallwise.session import run_concurrently
from stallwise.sources.folders import Folder
from stallwise.sources.scratch import materialize, scratch_folder

# Midpoint of the 0..100 scale, used when a product has no comparison group.
NEUTRAL_SCORE = 50.0
POINTS_PER_STDDEV = 20
MIN_RATING_STDDEV = 0.01


def compute_category_stats(products: DataFrame) -> DataFrame:
    """Compute product count, units sold, rating median and stddev, and sales rank per category.

    ``products`` should already be materialized.
    """
    keys = ["category"]
    ratings = rank_values(
        count_values(products, keys, "rating_average"), keys, "rating_average"
    )
    medians = group_percentiles(ratings, keys, "rating_average", {"rating_median": 50})
    rating_std = expr(
        "CASE WHEN min(rating_average) < max(rating_average) THEN stddev_samp(rating_average) "
        "WHEN count(*) > 1 THEN 0 END"
    )
    totals = products.groupBy(*keys).agg(
        count("*").alias("n_products"),
        F.sum("quantity_sold").alias("total_sold"),
        rating_std.alias("rating_std"),
    )
    columns = (*keys, "n_products", "total_sold", "rating_median", "rating_std")
    stats = materialize(totals.join(medians, keys).select(*columns))
    ranks = rank_values(count_values(stats, [], "total_sold"), [], "total_sold").select(
        "total_sold",
        round_to(percentile_rank() * 100).alias("category_popularity_rank"),
    )
    ranked = salted_join(stats, ranks, ["total_sold"], spread_by="category")
    return ranked.select(*columns, "category_popularity_rank")


@dataclass(frozen=True)
class CompetitionStats:
    """Lookup tables of price ranks and, if the source has categories, category statistics.

    When loaded from saved statistics, ``ladder`` holds the index for ranking new products' prices.
    """

    prices: LookupTable
    categories: LookupTable | None
    ladder: PriceRankIndex | None = None

    @classmethod
    def measure(cls, products: DataFrame) -> CompetitionStats:
        """Compute statistics from materialized ``products``, shuffling only per-value counts."""
        group_keys = present_columns(products, ["category"])
        return cls(
            *run_concurrently(
                products.sparkSession,
                lambda: _rank_prices(
                    count_values(products, group_keys, "current_price")
                ),
                lambda: (
                    LookupTable.of(compute_category_stats(products), group_keys)
                    if group_keys
                    else None
                ),
            )
        )

    @classmethod
    def load(cls, folder: Folder) -> CompetitionStats:
        """Load the statistics written by :meth:`save`."""
        return cls(
            *run_concurrently(
                folder.spark,
                lambda: LookupTable.load(folder, "price_ranks"),
                lambda: (
                    LookupTable.load(folder, "categories")
                    if folder.has("categories")
                    else None
                ),
                lambda: (
                    PriceRankIndex.load(folder) if folder.has("price_index") else None
                ),
            )
        )

    def save(self, folder: Folder) -> None:
        """Write the ``price_ranks`` and ``categories`` tables and the price rank index."""
        run_concurrently(
            folder.spark,
            lambda: self.prices.save(folder, "price_ranks"),
            lambda: self.categories and self.categories.save(folder, "categories"),
            lambda: self._write_ladder(folder),
        )

    def covering(self, new_products: DataFrame) -> CompetitionStats:
        """Return a copy with price ranks for ``new_products``, keeping reference ranks fixed."""
        join_keys = list(self.prices.key)
        price_index = self.ladder or self._write_ladder(
            scratch_folder(new_products.sparkSession)
        )
        ranks = price_index.rank(
            _with_default_category(new_products.select(*join_keys).dropna().distinct())
        )
        prices = LookupTable.of(ranks.select(*join_keys, "price_rank"), join_keys)
        return CompetitionStats(prices, self.categories, price_index)

    def place(self, products: DataFrame) -> DataFrame:
        """Add ``price_rank``, ``relative_rating`` and the two category features."""
        ranked = self.prices.attach_to(products, spread_by=PRODUCT_ID).drop("n_rows")
        if self.categories is None:
            return ranked.withColumns(
                {
                    "relative_rating": rating_percent(),
                    "category_popularity_rank": lit(NEUTRAL_SCORE),
                    "category_price_percentile": lit(NEUTRAL_SCORE),
                }
            )
        stddev = greatest("rating_std", lit(MIN_RATING_STDDEV))
        standardized_rating = expr("rating_average - rating_median") / stddev
        score_offset = when(
            isnotnull("rating_std"), standardized_rating * POINTS_PER_STDDEV
        ).otherwise(0)
        joined = self.categories.attach_to(ranked, PRODUCT_ID, counted_on=products)
        return joined.withColumn(
            "relative_rating", score_offset + NEUTRAL_SCORE
        ).withColumns(
            {
                "relative_rating": clip(col("relative_rating"), 0, 100),
                "category_price_percentile": round_to(col("price_rank") * 100),
            }
        )

    def _write_ladder(self, folder: Folder) -> PriceRankIndex:
        return PriceRankIndex.write(_with_default_category(self.prices.table), folder)


def _with_default_category(df: DataFrame) -> DataFrame:
    """Add an empty ``category`` if the column is missing, so all products rank in one group."""
    return df if "category" in df.columns else df.withColumn("category", lit(""))


def _rank_prices(price_counts: DataFrame) -> LookupTable:
    group_keys = present_columns(price_counts, ["category"])
    keys = [*group_keys, "current_price"]
    rank = percentile_rank().alias("price_rank")
    return LookupTable.of(
        rank_values(price_counts, group_keys, "current_price").select(
            *keys, "n_rows", rank
        ),
        keys,
    )
