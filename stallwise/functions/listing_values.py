"""Parsers for listing metrics, which arrive as numbers or as display strings.

Strings that overflow a double parse to infinity. Callers discard those values in a
separate step, because checking here would evaluate each regex twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    isnan,
    regexp_extract,
    replace,
    translate,
    when,
)

from stallwise.functions.numbers import finite, look_up
from stallwise.functions.text import (
    SPACES,
    decimal_number,
    first_digits,
    joined_digits,
    cast_if_numeric,
)

# Multiplier for each unit suffix in a sold count string.
SOLD_UNIT_MULTIPLIERS = {"": 1.0, "K": 1e3, "M": 1e6, "B": 1e9}

# Patterns for the first sequence of digits and dots in a sold count string.
_NON_NUMERIC_PREFIX = r"\A[^0-9.]*+"
_HAS_DIGIT_PATTERN = rf"{_NON_NUMERIC_PREFIX}\.*+[0-9]"
_UNIT_SUFFIX_PATTERN = rf"{_NON_NUMERIC_PREFIX}[0-9.]++{SPACES}([KMBkmb])"
_THOUSANDS_SEPARATOR_PATTERN = (
    rf"{_NON_NUMERIC_PREFIX}[0-9]*+\.[0-9]*+\.[0-9.]*+(?!{SPACES}[KMBkmb])"
)


def price_of(value: Column) -> Column:
    """Parse a mixed price. Dots in strings are thousands separators, so all digits are joined."""
    return _parse_mixed(value, joined_digits)


def plain_price_of(value: Column) -> Column:
    """Like :func:`price_of`, but return null for strings with multiple amounts, such as ranges."""
    return _parse_mixed(value, lambda text: decimal_number(translate(text, "₫.,", "")))


def discount_of(value: Column) -> Column:
    """Parse a mixed discount percentage, taking the first digits of text like '-23%' or '23% Off'."""
    return _parse_mixed(value, first_digits)


def number_of(value: Column) -> Column:
    """Parse a mixed rating or count. Strings must be plain decimal numbers."""
    return _parse_mixed(value, decimal_number)


def is_blank(value: Column) -> Column:
    """Check whether a mixed value has a null ``txt`` and a null or NaN ``num``."""
    return value["txt"].isNull() & (value["num"].isNull() | isnan(value["num"]))


def parse_sold_count(text: Column) -> Column:
    """Parse a sold count string such as '3.4K sold', without truncating the result.

    A unit suffix applies even if it starts a word, and a dot before it is a decimal point.
    Without a suffix, two or more dots are treated as thousands separators ('2.345.678').
    """
    separator = when(text.rlike(_THOUSANDS_SEPARATOR_PATTERN), ".").otherwise("")
    digits = replace(regexp_extract(text, "[0-9.]+", 0), separator)
    unit = translate(regexp_extract(text, _UNIT_SUFFIX_PATTERN, 1), "kmb", "KMB")
    return cast_if_numeric(text.rlike(_HAS_DIGIT_PATTERN), digits) * look_up(
        SOLD_UNIT_MULTIPLIERS, unit
    )


def _parse_mixed(value: Column, parse_text: Callable[[Column], Column]) -> Column:
    return coalesce(finite(value["num"]), parse_text(value["txt"]))
