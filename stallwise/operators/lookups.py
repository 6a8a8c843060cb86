"""Many-to-one left joins that handle key skew by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from stallwise.sources.folders import Folder
from stallwise.sources.scratch import scratch_folder

MAX_BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 50_000
# Minimum fraction of all rows per salt bucket, which bounds the number of hot keys and salts.
MIN_SALT_SHARE = 1e-5


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with at most one row per join key, and its measured in-memory size."""

    table: DataFrame
    key: tuple[str, ...]
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str]) -> LookupTable:
        """Materialize ``df`` to scratch storage, measuring its size during the write."""
        folder = scratch_folder(df.sparkSession)
        materialized_df, metrics = folder.write_measured(
            "rows", df, size=F.sum(_estimate_row_bytes(df))
        )
        return cls(materialized_df, tuple(key), metrics["size"] or 0)

    @classmethod
    def load(cls, folder: Folder, name: str) -> LookupTable:
        """Load a lookup table written by :meth:`save`."""
        metadata = folder.read_json(f"{name}.json")
        return cls(
            folder.read_table(name), tuple(metadata["key"]), metadata["size_bytes"]
        )

    def save(self, folder: Folder, name: str) -> None:
        """Write the table, plus a JSON sidecar file with its join key and size."""
        folder.write_table(name, self.table)
        folder.write_json(
            f"{name}.json", {"key": self.key, "size_bytes": self.size_bytes}
        )

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self.size_bytes == 0

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= MAX_BROADCAST_BYTES

    @property
    def joinable(self) -> DataFrame:
        """The table hinted for a non-skewed join, using its measured size, not Spark's estimate."""
        return self.table.hint("broadcast" if self.is_small else "merge")

    def attach_to(
        self, rows: DataFrame, spread_by: str, counted_on: DataFrame | None = None
    ) -> DataFrame:
        """Left join ``rows`` to the table, by broadcast if small, else by :func:`salted_join`."""
        if self.is_small:
            return rows.join(broadcast(self.table), list(self.key), "left")
        return salted_join(rows, self.table, self.key, spread_by, counted_on)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    spread_by: str,
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Left join ``rows`` to a ``lookup_df`` with at most one row per key, salting every hot key.

    Rows with a hot key are salted by the hash of their ``spread_by`` column, and only the lookup
    rows for hot keys are replicated. Rows with a null in their key never match, so their salt is
    the full hash. Only the list of hot keys is broadcast, and ``MIN_SALT_SHARE`` bounds its length.

    If ``rows`` is expensive to compute, pass its source table as ``counted_on`` to count key
    frequencies there instead.
    """
    key = list(key)
    source_df = rows if counted_on is None else counted_on
    rows_per_salt_df = source_df.select(
        greatest(count("*") * MIN_SALT_SHARE, lit(ROWS_PER_SALT))
    )
    hot_keys_df = broadcast(
        source_df.groupBy(*key)
        .agg(count("*").alias("_salts"))
        .withColumn("_salts", ceil(col("_salts") / rows_per_salt_df.scalar()))
        .filter("_salts > 1")
    )
    n_salts = coalesce("_salts", lit(1))
    salt_hash = xxhash64(spread_by)
    has_null_key = expr(" OR ".join(f"`{column}` IS NULL" for column in key))
    salt = when(has_null_key, salt_hash).otherwise(pmod(salt_hash, n_salts))

    salted_df = (
        rows.join(hot_keys_df, key, "left").withColumn("_salt", salt).drop("_salts")
    )
    replicated_df = (
        lookup_df.join(hot_keys_df, key, "left")
        .withColumn("_salt", explode(sequence(lit(0).cast("bigint"), n_salts - 1)))
        .drop("_salts")
    )
    return salted_df.join(replicated_df, [*key, "_salt"], "left").drop("_salt")


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate Spark's in-memory size, in bytes, for a row of scalars, strings and numeric arrays."""
    terms = [str(8 * (len(df.columns) + 4))]
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            terms.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, ArrayType):
            terms.append(f"8 * coalesce(array_size(`{field.name}`), 0)")
    return expr(" + ".join(terms))
