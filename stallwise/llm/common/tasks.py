"""Run vectorized kernels in Spark tasks on size-bounded chunks of text."""

from __future__ import annotations

import ctypes
import functools
import io
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import stallwise
from stallwise.sources.scratch import shared_folder

BATCH_BYTES = 4 * 2**20
CHUNK_BYTES = 2 * 2**20
# Smaller inputs free too little memory to be worth releasing to the OS.
MIN_RELEASE_BYTES = 2**16
ARCHIVE_NAME = "stallwise-kernels.zip"

type Columns = Mapping[str, Any]


def sanitize_text(column: str = "text") -> Column:
    """Prepare a text column for kernels: map null to an empty string and replace invalid UTF-8."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias("text")


def annotate(
    documents: DataFrame,
    kernel: Callable[[pa.Array], Columns],
    columns: str,
    keep_if_null: bool = False,
) -> DataFrame:
    """Add or replace the ``columns`` that ``kernel`` computes from ``text``.

    Only the text is serialized to Python. With ``keep_if_null``, the kernel updates existing
    columns and returns null to leave a value unchanged.
    """
    schema, as_batch = _prepare_execution(documents.sparkSession, columns)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        batches = [
            as_batch(kernel(texts[chunk]))
            for chunk in _chunk_slices(texts, CHUNK_BYTES)
        ]
        _release_memory()
        return pa.concat_batches(batches).to_struct_array()

    # Marked nondeterministic so the optimizer does not rerun the UDF for a filter on its result.
    kernel_udf = arrow_udf(apply_in_chunks, schema).asNondeterministic()
    tmp_col = f"derived_{uuid.uuid4().hex}"
    values = {name: col(tmp_col)[name] for name in schema.names}
    if keep_if_null:
        values = {name: coalesce(value, name) for name, value in values.items()}
    return (
        documents.withColumn(tmp_col, kernel_udf(sanitize_text()))
        .withColumns(values)
        .drop(tmp_col)
    )


def map_batches(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    columns: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a kernel that yields arrays or lists keyed by column name."""
    schema, as_batch = _prepare_execution(df.sparkSession, columns)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(as_batch, kernel(batches))
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: list[str], kernel: Callable[[pa.Table], Columns], columns: str
) -> DataFrame:
    """Group by ``keys`` and apply ``kernel`` to each group. The caller must bound group sizes."""
    schema, as_batch = _prepare_execution(df.sparkSession, columns)
    return df.groupBy(*keys).applyInArrow(
        lambda group: _apply_kernel(kernel, as_batch, group), schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    kernel: Callable[[pa.Table, pa.Table], Columns],
    columns: str,
) -> DataFrame:
    """Like :func:`map_groups`, but for two DataFrames cogrouped by ``key``."""
    schema, as_batch = _prepare_execution(left_df.sparkSession, columns)
    groups = left_df.groupBy(key).cogroup(right_df.groupBy(key))
    return groups.applyInArrow(
        lambda left, right: _apply_kernel(kernel, as_batch, left, right), schema
    )


def text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most ``max_bytes`` of ``text``, not counting the last row."""
    for batch in batches:
        yield from (batch[chunk] for chunk in _chunk_slices(batch["text"], max_bytes))


def bounded_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return slices whose ``sizes``, excluding each slice's last, sum to less than ``limit``."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = [
        *np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist(),
        len(sizes),
    ]
    return [slice(start, stop) for start, stop in zip(boundaries, boundaries[1:])]


def _chunk_slices(texts: pa.Array, max_bytes: int) -> list[slice]:
    return bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def _apply_kernel(
    kernel: Callable[..., Columns],
    as_batch: Callable[[Columns], pa.RecordBatch],
    *groups: pa.Table,
) -> pa.Table:
    result = pa.table(as_batch(kernel(*groups)))
    if sum(group.nbytes for group in groups) >= MIN_RELEASE_BYTES:
        _release_memory()
    return result


def _release_memory() -> None:
    """Release memory freed by a kernel to the operating system.

    Spark reuses its Python workers. The Arrow and libc allocators cannot share free pages, so a
    worker would otherwise retain the sum of their peak usage through all later stages.
    """
    pa.default_memory_pool().release_unused()
    _load_malloc_trim()(0)


@functools.cache
def _load_malloc_trim() -> Callable[[int], int]:
    """Return libc's ``malloc_trim``, or a no-op if it is unavailable."""
    libc = ctypes.CDLL(None) if sys.platform == "linux" else None
    return getattr(libc, "malloc_trim", lambda padding: 0)


def _prepare_execution(
    spark: SparkSession, columns: str | StructType
) -> tuple[StructType, Callable[[Columns], pa.RecordBatch]]:
    _ship_library(spark)
    _limit_arrow_batch_size(spark)
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    return schema, functools.partial(_as_batch, to_arrow_schema(schema))


def _as_batch(schema: pa.Schema, columns: Columns) -> pa.RecordBatch:
    def as_array(values: Any, dtype: pa.DataType) -> pa.Array:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [as_array(columns[f.name], f.type) for f in schema], schema=schema
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size well below Spark's default, unless the session already sets it.

    Each batch is buffered off-heap several times, both in the JVM and in Python.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, str(BATCH_BYTES))


def _ship_library(spark: SparkSession) -> None:
    """Ship the library's source to the executors once, so it need not be installed there."""
    sc = spark.sparkContext
    if any(path.endswith(ARCHIVE_NAME) for path in sc.listFiles):
        return
    package_dir = Path(stallwise.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = shared_folder(spark).new_temporary("stallwise")
    folder.write_bytes(ARCHIVE_NAME, buffer.getvalue())
    sc.addPyFile(folder.path_of(ARCHIVE_NAME))
