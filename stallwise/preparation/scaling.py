"""Standardization of numeric features, using statistics from the training set only."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stallwise.columns import NUMERIC_FEATURES, present_columns
from stallwise.functions.numbers import double_sql, doubles_sql, is_finite_sql, round_to
from stallwise.sources.folders import Folder
from stallwise.sources.small_tables import small_table

SCALED_SUFFIX = "_scaled"

_FILE_NAME = "scaler.json"
_FIXED_POINT_UNIT = 2**62
_DIGIT_BITS = 21


class FeatureStats(NamedTuple):
    """The mean and population standard deviation of one feature; None if it has no values."""

    n_values: int
    mean: float | None
    scale: float | None


@dataclass(frozen=True)
class Scaler:
    """A standard scaler. Unlike MLlib's, it uses the population variance and preserves nulls."""

    scalings: dict[str, FeatureStats]

    @classmethod
    def fit(cls, train: DataFrame) -> Scaler:
        """Fit on the materialized ``train`` rows in two scans. A constant feature gets scale 1.

        Floating-point sums depend on row order, and a last-bit difference can send a product down
        another branch of a tree. Each value is therefore min-max normalized and converted to a
        fixed-point integer, which makes the sums deterministic.
        """
        features = present_columns(train, NUMERIC_FEATURES)
        casts_sql = ", ".join(f"double({feature})" for feature in features)
        unpivoted = train.selectExpr(f"posexplode(array({casts_sql})) AS (slot, value)")
        values = unpivoted.filter(is_finite_sql("value"))
        bounds = values.groupBy("slot").agg(F.min("value"), F.max("value")).collect()
        lows = [0.0] * len(features)
        spans = [0.0] * len(features)
        for slot, low, high in bounds:
            lows[slot], spans[slot] = low, high - low

        normalized_sql = (
            f"try_divide(value - {doubles_sql(lows)}[slot], {doubles_sql(spans)}[slot])"
        )
        sums = [_fixed_point_sum(term) for term in ("share", "share * share")]
        normalized = values.selectExpr("slot", f"{normalized_sql} AS share")
        feature_stats = dict.fromkeys(features, FeatureStats(0, None, None))
        for slot, *totals in (
            normalized.groupBy("slot").agg(F.count("*"), *sums).collect()
        ):
            feature_stats[features[slot]] = _compute_feature_stats(
                lows[slot], spans[slot], *totals
            )
        return cls(feature_stats)

    @classmethod
    def load(cls, folder: Folder) -> Scaler:
        """Load a scaler written by :meth:`save`."""
        return cls(
            {
                name: FeatureStats(**stats)
                for name, stats in folder.read_json(_FILE_NAME).items()
            }
        )

    def save(self, folder: Folder) -> None:
        """Write ``scaler.json``."""
        folder.write_json(
            _FILE_NAME, {name: s._asdict() for name, s in self.scalings.items()}
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted statistics, one row per feature."""
        return small_table(
            spark,
            [
                (position, name, *s)
                for position, (name, s) in enumerate(self.scalings.items())
            ],
            "position int, feature string, n_values bigint, mean double, scale double",
        )

    def with_scaled(self, df: DataFrame, fill_value: float | None = None) -> DataFrame:
        """Add ``X_scaled`` for each feature ``X``, imputing nulls with ``fill_value`` first."""
        scaled_exprs = [
            f"(coalesce({name}, {double_sql(fill_value)}) - {double_sql(mean)}) / {double_sql(scale)} "
            f"AS {name}{SCALED_SUFFIX}"
            for name, (_, mean, scale) in self.scalings.items()
        ]
        return df.selectExpr("*", *scaled_exprs)

    def scale(self, df: DataFrame) -> DataFrame:
        """Replace each feature ``X`` with ``X_scaled``."""
        return self.with_scaled(df).drop(*self.scalings)

    def unscale(self, df: DataFrame) -> DataFrame:
        """Invert :meth:`scale`. No feature has more than two decimal places, so this is exact."""
        restored = {
            name: expr(
                f"{name}{SCALED_SUFFIX} * {double_sql(scale)} + {double_sql(mean)}"
            )
            for name, (_, mean, scale) in self.scalings.items()
        }
        # A tiny negative error rounds to -0.0; adding zero normalizes it to 0.0.
        rounded = {name: round_to(value) + 0.0 for name, value in restored.items()}
        return df.withColumns(rounded).drop(
            *(name + SCALED_SUFFIX for name in restored)
        )


def _fixed_point_sum(value_sql: str) -> Column:
    """Return the exact sum of values in [0, 1], in fixed-point units.

    Decimal addition is slow, so each value is split into three 21-bit digits that are summed
    separately as longs. This avoids overflow for up to 2**42 rows.
    """
    fixed_point = f"bigint({value_sql} * {_FIXED_POINT_UNIT}D)"
    mask = 2**_DIGIT_BITS - 1
    digit_sums = (
        f"CAST(sum(shiftright({fixed_point}, {shift}) & {mask}) AS decimal(19)) * {2**shift}"
        for shift in range(0, _FIXED_POINT_UNIT.bit_length(), _DIGIT_BITS)
    )
    return expr(" + ".join(digit_sums))


def _compute_feature_stats(
    low: float, span: float, count: int, total: int, sum_of_squares: int
) -> FeatureStats:
    if span == 0:
        return FeatureStats(count, low, 1.0)
    mean = Fraction(total) / (count * _FIXED_POINT_UNIT)
    mean_square = Fraction(sum_of_squares) / (count * _FIXED_POINT_UNIT)
    return FeatureStats(
        count, low + span * float(mean), span * math.sqrt(mean_square - mean**2)
    )
