"""Spark session setup and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every column operation makes building plans far slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Many plans repeat within a run; the default codegen cache is too small to hold them all.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Longer methods are not JIT-compiled, so such stages run faster without whole-stage codegen.
    _METHOD_LIMIT: "8000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("stallwise")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit whole-stage codegen to methods small enough to be JIT-compiled.

    Intended for sessions not created by :func:`start_session`. An existing limit is preserved.
    """
    if spark.conf.get(_METHOD_LIMIT, None):
        yield
        return
    spark.conf.set(_METHOD_LIMIT, DEFAULT_SETTINGS[_METHOD_LIMIT])
    try:
        yield
    finally:
        spark.conf.unset(_METHOD_LIMIT)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    The threads only submit jobs and wait. They inherit the caller's scratch scope, scheduler
    pool and job group, so cancelling the caller's jobs cancels theirs too.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
