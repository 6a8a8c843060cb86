"""A merge-on-read table with one row per key, supporting upserts on plain Parquet."""

from __future__ import annotations

import math
import time
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, xxhash64
from pyspark.sql.types import StructType

from stallwise.operators.firsts import Keys, first_per_key
from stallwise.sources.workspace import MissingStageError, Workspace

GRACE_SECONDS = 3600
MAX_BROADCAST_KEYS = 2_000_000

_PARTS_FILE = "parts.json"


@dataclass(frozen=True)
class KeyedTable:
    """A table that keeps the first row per ``key`` by ``order``; ties keep the existing row.

    Each upsert writes a new part instead of rewriting the table, and reads deduplicate across
    parts. Small parts are compacted as they accumulate, so the part count grows only
    logarithmically. Upserts are idempotent, so replaying a micro-batch is safe, and atomic, so
    an interrupted upsert is never visible to readers.

    Parts written by this instance are retained for ``grace_seconds`` after compaction, and
    readers must finish within that period. Parts from other writers are never deleted.
    """

    workspace: Workspace
    name: str
    key: Keys
    order: Keys
    grace_seconds: float = GRACE_SECONDS
    _folded_at: dict[str, float] = field(default_factory=dict, init=False, repr=False)

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return bool(self._parts())

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Return a snapshot of the current rows. ``schema`` is required before the first upsert.

        When the newer parts are small, only rows with matching keys are shuffled from the oldest.
        """
        parts = self._parts()
        if not parts and schema is None:
            raise MissingStageError(
                f"Nothing has been stored in the table {self.name} yet"
            )
        if not parts:
            return self.workspace.spark.createDataFrame([], schema)
        base_df, *delta_dfs = self._read_parts(parts)
        if not delta_dfs:
            return base_df
        if sum(size for _, size in parts[1:]) > MAX_BROADCAST_KEYS:
            return self._winners([base_df, *delta_dfs])
        changes = reduce(DataFrame.unionByName, delta_dfs)
        unmatched, matched = (
            self._by_keys(base_df, changes, how) for how in ("anti", "semi")
        )
        return unmatched.unionByName(self._winners([matched, *delta_dfs]))

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the current rows that join to the materialized ``keys_df``."""
        if keys_df.count() > MAX_BROADCAST_KEYS:
            return self.read()
        part_dfs = self._read_parts(self._parts())
        return self._winners(
            [self._by_keys(part_df, keys_df, "semi") for part_df in part_dfs]
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, keeping the first row per key by ``order`` and compacting small parts."""
        parts = self._parts()
        sizes = [size for _, size in parts]
        compaction_candidates = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        compact_from = next(compaction_candidates, len(parts))
        compacted_df = self._winners([*self._read_parts(parts[compact_from:]), df])
        with self.workspace.writing(self.name) as output:
            _, metrics = output.write_measured("rows", compacted_df, size=count("*"))
            output.write_json(
                _PARTS_FILE, [*parts[:compact_from], (output.name, metrics["size"])]
            )
        self._folded_at[output.name] = math.inf
        self._retire([name for name, _ in parts[compact_from:]])

    def _retire(self, compacted_parts: list[str]) -> None:
        """Record when this instance's parts were compacted; delete those past the grace period."""
        now = time.monotonic()
        self._folded_at.update(
            {name: now for name in compacted_parts if name in self._folded_at}
        )
        for name, compacted_at in list(self._folded_at.items()):
            if now - compacted_at >= self.grace_seconds:
                (self.workspace.root / self.name / name).remove()
                del self._folded_at[name]

    def _by_keys(self, part_df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        """Apply a broadcast semi or anti join, using key hashes to make it null-safe."""
        key_hashes = broadcast(keys_df.select(xxhash64(*self.key).alias("_key_hash")))
        return part_df.join(key_hashes, xxhash64(*self.key) == col("_key_hash"), how)

    def _parts(self) -> list[tuple[str, int]]:
        """Return the directory name and row count of each active part, oldest first."""
        latest = self.workspace.find(self.name)
        return latest.read_json(_PARTS_FILE) if latest else []

    def _read_parts(self, parts: list[tuple[str, int]]) -> list[DataFrame]:
        return [
            (self.workspace.root / self.name / name).read_table("rows")
            for name, _ in parts
        ]

    def _winners(self, dfs_oldest_first: list[DataFrame]) -> DataFrame:
        indexed_dfs = (
            df.withColumn("_part", lit(i)) for i, df in enumerate(dfs_oldest_first)
        )
        union_df = reduce(DataFrame.unionByName, indexed_dfs)
        return first_per_key(union_df, self.key, [*self.order, "_part"]).drop("_part")
