"""Numeric helpers that preserve nulls and never raise under ANSI mode."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    rint,
    try_divide,
    when,
)


def is_finite(number: Column) -> Column:
    """Check that ``number`` is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def is_finite_sql(number: str) -> str:
    """Return the SQL equivalent of :func:`is_finite`, for use in generated expressions."""
    return f"abs({number}) < double('Infinity')"


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), number)


def double_literal(number: float | None) -> Column:
    """Create a literal of type double, even if the value is null."""
    return lit(number).cast("double")


def double_sql(number: float | None) -> str:
    """Format a finite double or null as a SQL literal without losing precision."""
    return "double(NULL)" if number is None else f"{number!r}D"


def doubles_sql(numbers: Iterable[float | None]) -> str:
    """Format ``numbers`` as a SQL array of doubles."""
    return f"array({', '.join(map(double_sql, numbers))})"


def clip(number: Column, low: float, high: float) -> Column:
    """Clip ``number`` to ``low..high``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(number.isNotNull(), _clamp(number, low, high))


def round_to(number: Column, places: int = 2) -> Column:
    """Scale by ``10 ** places`` in double precision, round half to even and scale back.

    This matches numpy and pandas. ``bround`` uses the decimal representation instead and
    differs on near ties: 1.015 rounds to 1.01 here and to 1.02 with ``bround``.
    """
    factor = float(10**places)
    return rint(number * factor) / factor


def truncate(number: Column) -> Column:
    """Truncate toward zero, returning a double to preserve finite values beyond bigint range."""
    integer_part = number.cast("bigint").cast("double")
    return when(F.abs(number) < 2.0**52, integer_part).when(is_finite(number), number)


def percent_of(number: Column, full_scale: float | None) -> Column:
    """Return ``number`` as a percentage of ``full_scale``, clipped to 0..100.

    If ``full_scale`` is zero, positive values map to 100, negative values to 0 and zero to null.
    """
    if full_scale is None:
        return double_literal(None)
    if full_scale == 0:
        return when(number > 0, 100.0).when(number < 0, 0.0)
    return when(number.isNotNull(), _clamp(number / full_scale * 100, 0, 100))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 where it is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def first_match(
    cases: Sequence[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from (condition, result) pairs, evaluated in order."""
    case_expr = when(*cases[0])
    for condition, result in cases[1:]:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(otherwise)


def look_up(mapping: Mapping[str, float], key: Column) -> Column:
    """Look up ``key`` in a small map literal; return null if it is missing."""
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[key]


def argmax_class(probabilities: Column, classes: Sequence[str]) -> Column:
    """Return the class with the highest value in ``probabilities``, taking the first on ties."""
    position = array_position(probabilities, array_max(probabilities)).cast("int")
    return get(lit(list(classes)).cast("array<string>"), position - 1)


def _clamp(number: Column, low: float, high: float) -> Column:
    return least(greatest(number, lit(float(low))), lit(float(high)))
