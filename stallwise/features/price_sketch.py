"""Approximate price percentiles within categories, using a fixed-size sketch per category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from stallwise.columns import PRODUCT_ID
from stallwise.functions.numbers import clip
from stallwise.operators.lookups import LookupTable
from stallwise.operators.percentiles import percentile_sketch

_SEARCH_STEPS = 7
GRID_POINTS = 2**_SEARCH_STEPS - 1


def with_price_percentile(products: DataFrame) -> DataFrame:
    """Add ``price_percentile``, within half a point of the exact average rank in the category.

    Each category's sketch holds its prices at evenly spaced percentiles. The counts of grid points
    ``<`` and ``<=`` a price bound the ranks of the products at that price, so the estimate is as
    accurate for heavily tied prices as for rare ones. The sketch size is independent of price
    cardinality, so it can still be broadcast at scales where exact ranks require a shuffle.
    """
    midpoints = [(i + 0.5) * 100 / GRID_POINTS for i in range(GRID_POINTS)]
    sketches = (
        products.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(
            percentile_sketch("current_price", midpoints).alias("grid"),
            count("*").alias("n"),
        )
    )
    joined = LookupTable.of(sketches, ["category"]).attach_to(
        products, spread_by=PRODUCT_ID
    )

    # Two binary searches, unrolled to stay within whole-stage codegen.
    comparisons = {"below": "<", "up_to": "<="}
    joined = joined.withColumns(dict.fromkeys(comparisons, lit(0)))
    for step in (2**power for power in reversed(range(_SEARCH_STEPS))):
        joined = joined.withColumns(
            {
                bound: expr(
                    f"{bound} + IF(grid[{bound} + {step - 1}] {op} current_price, {step}, 0)"
                )
                for bound, op in comparisons.items()
            }
        )
    estimate = expr(f"50 * ((below + up_to) / {GRID_POINTS} + 1 / n)")
    return joined.select(
        *products.columns, clip(estimate, 0, 100).alias("price_percentile")
    )
