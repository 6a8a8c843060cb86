"""Helpers for splitting and filtering documents by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from stallwise.llm.common.tasks import sanitize_text

MAX_BROADCAST_IDS = 2_000_000


def fold(n_folds: int) -> Column:
    """Return a deterministic, zero-based fold index derived only from ``doc_id``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def fingerprint() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish rows even when ids are null or duplicated."""
    return xxhash64(col("doc_id").cast("bigint"), sanitize_text()).alias("fingerprint")


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``. Other values are dropped; conflicts resolve to 1."""
    valid_labels = labels.filter(col(column).cast("double").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(
        F.max(col(column).cast("int")).alias("label")
    )


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with the materialized ``excluded`` rows on ``doc_id``."""
    ids = _broadcast_if_small(excluded.select("doc_id").toDF("unwanted_id"))
    return documents.join(ids, documents["doc_id"] == ids["unwanted_id"], "left_anti")


def exclude_rows(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` and ``fingerprint`` match a materialized ``excluded`` row."""
    keys = excluded.select("doc_id", "fingerprint").toDF(
        "unwanted_id", "unwanted_fingerprint"
    )
    keys = _broadcast_if_small(keys)
    same_id = coalesce(documents["doc_id"] == keys["unwanted_id"], lit(True))
    join_condition = (fingerprint() == keys["unwanted_fingerprint"]) & same_id
    return documents.join(keys, join_condition, "left_anti")


def _broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Broadcast ``keys`` if the row count is small enough, to avoid shuffling document text."""
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_IDS else keys
