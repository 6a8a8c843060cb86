"""Fragments of DuckDB SQL.

Each package's ``sql`` module states the results of its queries a second time, as plain
single-machine SQL over views named after the input tables. The tests compare the two.
"""

from __future__ import annotations

WHITE_SPACE_CLASS = r"[\t-\r\x{85}\p{Z}]"
MIXED_TYPE = "STRUCT(num DOUBLE, txt VARCHAR)"


def stripped(text: str) -> str:
    """The text without white space at either end."""
    return f"regexp_replace({text}, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')"


def finite_or_null(number: str) -> str:
    """The number if it is finite."""
    return f"(CASE WHEN isfinite({number}) THEN {number} END)"


def parse_decimal(text: str) -> str:
    """The finite number that the text spells in plain decimal notation."""
    pattern = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    return finite_or_null(
        f"TRY_CAST(regexp_extract({stripped(text)}, '{pattern}') AS DOUBLE)"
    )


def rounded(number: str, places: int = 2) -> str:
    """The number scaled in doubles, rounded half to even and scaled back."""
    return f"(round_even(({number})::DOUBLE * {10**places}, 0) / {10**places})"


def rounded_decimal(number: str, places: int) -> str:
    """The number rounded half to even on its decimal digits."""
    return (
        f"(round_even(round(({number})::DOUBLE * {10**places}, 8), 0) / {10**places})"
    )


def clipped(number: str, low: int, high: int) -> str:
    """The number forced into a range; null stays null."""
    return f"(CASE WHEN ({number}) IS NOT NULL THEN least(greatest({number}, {low}), {high}) END)"


def percentile(column: str, percent: float) -> str:
    """An aggregate: the linearly interpolated percentile, located in whole thousandths."""
    values = f"list({column}::DOUBLE ORDER BY {column}) FILTER ({column} IS NOT NULL)"
    place = f"((count({column}) - 1) * {round(percent * 10)})"
    below, above = (f"({values})[({place} + {up}) // 1000 + 1]" for up in (0, 999))
    return f"({below} + ({above} - {below}) * ({place} % 1000 / 1000))"


def percentile_subquery(table: str, column: str, percent: float) -> str:
    """The percentile of a table's column, as a scalar subquery."""
    return f"(SELECT {percentile(column, percent)} FROM {table})"


def histogram(values: str, key: str) -> str:
    """Equal-width bins of a query with the columns ``key``, ``bins`` and ``v``."""
    return f"""
WITH shown AS (SELECT * FROM ({values}) WHERE isfinite(v)),
ranges AS (
    SELECT {key}, bins,
        min(v) - IF(min(v) = max(v), 0.5, 0) AS lo, max(v) + IF(min(v) = max(v), 0.5, 0) AS hi
    FROM shown GROUP BY {key}, bins
),
filled AS (
    SELECT {key}, least(floor((v - lo) / (hi - lo) * bins), bins - 1) AS bin, count(*) AS n
    FROM shown JOIN ranges USING ({key}, bins) GROUP BY ALL
)
SELECT {key}, bin::INT AS bin, lo + (hi - lo) * bin / bins AS bin_low,
    lo + (hi - lo) * (bin + 1) / bins AS bin_high, coalesce(n, 0) AS n_rows
FROM (SELECT *, unnest(range(bins)) AS bin FROM ranges) LEFT JOIN filled USING ({key}, bin)
"""
