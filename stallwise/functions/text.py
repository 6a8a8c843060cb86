"""Strict parsers for numbers and dates in string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

SPACES = f"[{WHITE_SPACE}]*+"

_DECIMAL_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strip(text: Column) -> Column:
    """Trim Unicode whitespace. Spark's ``trim`` removes plain spaces only."""
    return btrim(text, lit(WHITE_SPACE))


def cast_if_numeric(is_numeric: Column, text: Column) -> Column:
    """Cast to double where ``is_numeric``, avoiding the exception cost of a failed ``try_cast``."""
    return when(is_numeric, text).try_cast("double")


def decimal_number(text: Column) -> Column:
    """Parse a string holding only a decimal number; a plain cast also accepts '4d' and 'nan'."""
    return cast_if_numeric(
        text.rlike(f"\\A{SPACES}{_DECIMAL_NUMBER}{SPACES}\\z"), strip(text)
    )


def joined_digits(text: Column) -> Column:
    """Concatenate all ASCII digits into one number: '189.000 ₫' becomes 189000."""
    return cast_if_numeric(text.rlike("[0-9]"), regexp_replace(text, "[^0-9]+", ""))


def first_digits(text: Column) -> Column:
    """Extract the first sequence of ASCII digits as a number: '-23%' becomes 23."""
    return cast_if_numeric(text.rlike("[0-9]"), regexp_extract(text, "[0-9]+", 0))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date; return null for other formats and invalid dates."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def or_unknown(column: str) -> Column:
    """Replace nulls in ``column`` with 'unknown', for use as a grouping key in reports."""
    return coalesce(column, lit("unknown")).alias(column)
