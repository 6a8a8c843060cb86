"""Streaming sinks that write to a workspace, with a separate checkpoint per query."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stallwise.sources.keyed_table import KeyedTable
from stallwise.sources.workspace import Workspace

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamJob:
    """A job's running streaming queries and a reader for its output table."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the table. If one fails, all are stopped."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries. A restart in the same workspace resumes from their checkpoints."""
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class Sinks:
    """Sinks for a workspace. ``every`` is the trigger interval, or empty for ``availableNow``."""

    workspace: Workspace
    every: str = ""

    def append(self, stream: DataFrame, name: str) -> StreamingQuery:
        """Append to the Parquet table ``name``. Its commit log ensures exactly-once output."""
        writer = self._writer(stream, name).format("parquet")
        return writer.start(self.workspace.root.path_of(name))

    def upsert(self, stream: DataFrame, table: KeyedTable) -> StreamingQuery:
        """Upsert the new or changed rows of every micro-batch."""
        return self.each_batch(stream, table.name, table.upsert)

    def each_batch(
        self, stream: DataFrame, name: str, write_batch: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Call ``write_batch`` at least once with each micro-batch's new or changed rows."""
        writer = self._writer(stream, name).outputMode("update")
        return writer.foreachBatch(lambda batch_df, _: write_batch(batch_df)).start()

    def _writer(self, stream: DataFrame, name: str) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint = self.workspace.root.path_of(f"checkpoints/{name}")
        return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
            **trigger
        )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless a provider is set."""
    if spark.conf.get(_STATE_STORE, None):
        yield
        return
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE)
