"""Intermediate tables written to shared storage so that they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stallwise.sources.folders import Folder

_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = Folder(spark, f"file://{tempfile.gettempdir()}").new_temporary(
        "stallwise"
    )
    sc.setCheckpointDir(temp_dir.path)
    return Folder(spark, sc.getCheckpointDir())


def scratch_folder(spark: SparkSession) -> Folder:
    """Return a new shared directory, kept until its :func:`scratch_scope` or application ends."""
    scope = _scope.get()
    return (
        scope / uuid.uuid4().hex
        if scope
        else shared_folder(spark).new_temporary("stallwise")
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit. They must not be read afterwards."""
    with shared_folder(spark).short_lived("stallwise") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage.

    It is written as Parquet rather than checkpointed, so that later scans benefit from column
    pruning and the planner has accurate size statistics.
    """
    return scratch_folder(df.sparkSession).write_table("rows", df)


def stores_result[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job to materialize its result and delete its intermediate scratch tables.

    One of the job's arguments must be a SparkSession or a DataFrame. A local relation depends on
    no table, so it is returned unchanged, preserving its row order.
    """

    @functools.wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        all_args = (*args, *kwargs.values())
        spark_arg = next(
            arg for arg in all_args if isinstance(arg, SparkSession | DataFrame)
        )
        spark = (
            spark_arg.sparkSession if isinstance(spark_arg, DataFrame) else spark_arg
        )
        result_dir = scratch_folder(spark)
        with scratch_scope(spark):
            result = job(*args, **kwargs)
            return (
                result if result.isLocal() else result_dir.write_table("rows", result)
            )

    return wrapper
