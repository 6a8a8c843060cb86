"""Helpers to create, collect and format small DataFrames on the driver, with a row limit."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_SMALL_ROWS = 100_000


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_small(df: DataFrame, max_rows: int = MAX_SMALL_ROWS) -> list[Row]:
    """Collect ``df`` to the driver, raising rather than truncating if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows} rows of {', '.join(df.columns)}")
    return rows


def as_text_table(df: DataFrame) -> str:
    """Format a small DataFrame as an aligned text table with a header."""

    def format_cell(value: object) -> str:
        return f"{value:.4f}" if isinstance(value, float) else str(value)

    lines = [df.columns, *([*map(format_cell, row)] for row in collect_small(df))]
    widths = [max(map(len, column)) for column in zip(*lines)]
    return "\n".join("  ".join(map(str.ljust, line, widths)).rstrip() for line in lines)


def as_text_report(sections: Mapping[str, str]) -> str:
    """Format ``sections`` as a text report with underlined headings."""
    blocks = (
        f"{heading}\n{'=' * len(heading)}\n{text}\n"
        for heading, text in sections.items()
    )
    return "\n".join(blocks)
