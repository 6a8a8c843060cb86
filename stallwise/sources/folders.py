"""Directory I/O on any Hadoop-compatible file system: local, HDFS or an object store.

Nothing is ever overwritten: writing to an existing path raises an error. Only directories
created by this application can be deleted.
"""

from __future__ import annotations

import csv
import io
import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from stallwise.sources.small_tables import collect_small, small_table

BYTE_ORDER_MARK = "\ufeff"

_made_here: set[str] = set()


@dataclass(frozen=True)
class Folder:
    """A directory that holds Parquet tables and small text files."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, self.path_of(name))

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path.rstrip('/')}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        fs, path = self._resolve(self.path_of(name))
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        fs, path = self._resolve(self.path)
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def new(self, name: str) -> Folder:
        """Create a subdirectory, raising ``FileExistsError`` if it already exists."""
        if self.has(name):
            raise FileExistsError(self.path_of(name))
        fs, path = self._resolve(self.path_of(name))
        fs.mkdirs(path)
        _made_here.add(self.path_of(name))
        return self / name

    def remove(self) -> None:
        """Delete this directory, raising unless :meth:`new` created it in this application."""
        if self.path not in _made_here:
            raise PermissionError(f"{self.path} was not made by this application")
        fs, path = self._resolve(self.path)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)
        _made_here.discard(self.path)

    def new_temporary(self, prefix: str) -> Folder:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        folder = self.new(f"{prefix}-{uuid.uuid4().hex}")
        fs, path = self._resolve(folder.path)
        fs.deleteOnExit(path)
        return folder

    @contextmanager
    def short_lived(self, prefix: str) -> Iterator[Folder]:
        """Yield a uniquely named subdirectory that is deleted when the block exits."""
        folder = self.new_temporary(prefix)
        try:
            yield folder
        finally:
            folder.remove()

    @contextmanager
    def publishing(self, name: str) -> Iterator[Folder]:
        """Yield a staging directory hidden from Spark scans; rename it to ``name`` on success."""
        staging_dir = self.new(f"_draft-{uuid.uuid4().hex}")
        yield staging_dir
        fs, path = self._resolve(self.path_of(name))
        if fs.exists(path) or not fs.rename(self._resolve(staging_dir.path)[1], path):
            raise OSError(f"Could not write {self.path_of(name)}")

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
        df.write.parquet(self.path_of(name))
        return self.read_table(name, df.schema)

    def write_measured(
        self, name: str, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :meth:`write_table`, but also compute aggregate ``metrics`` in the same pass."""
        observation = Observation()
        metric_exprs = [metric.alias(key) for key, metric in metrics.items()]
        return (
            self.write_table(name, df.observe(observation, *metric_exprs)),
            observation.get,
        )

    def read_table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a Parquet table. Passing ``schema`` avoids a schema inference job."""
        return self.spark.read.load(self.path_of(name), "parquet", schema)

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a file atomically by renaming a staging file."""
        fs, path = self._resolve(self.path_of(name))
        if fs.exists(path):
            raise FileExistsError(self.path_of(name))
        _, staging_path = self._resolve(self.path_of(f".draft-{uuid.uuid4().hex}"))
        stream = fs.create(staging_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not fs.rename(staging_path, path):
            raise OSError(f"Could not write {self.path_of(name)}")

    def write_text(self, name: str, text: str) -> None:
        """Write a UTF-8 file."""
        self.write_bytes(name, text.encode("utf-8"))

    def read_bytes(self, name: str) -> bytes:
        """Read an entire file as bytes."""
        fs, path = self._resolve(self.path_of(name))
        if not fs.exists(path):
            raise FileNotFoundError(self.path_of(name))
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a UTF-8 file."""
        return self.read_bytes(name).decode("utf-8")

    def write_json(self, name: str, document: Any) -> None:
        """Write parameters or a summary as JSON."""
        self.write_text(name, json.dumps(document, ensure_ascii=False, indent=2) + "\n")

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        return json.loads(self.read_text(name))

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write a small report as a single CSV file with a header.

        The byte order mark makes spreadsheets read accented text as UTF-8.
        """
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerows(
            [df.columns, *collect_small(df)]
        )
        self.write_text(name, BYTE_ORDER_MARK + buffer.getvalue())

    def write_csv_parts(self, name: str, df: DataFrame) -> None:
        """Write a report of any size as a directory of CSV part files, each with a header."""
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        df.write.csv(self.path_of(name), header=True, escape='"', **whitespace_options)

    def read_csv(self, name: str, types: Mapping[str, str]) -> DataFrame:
        """Read and cast the given columns of a :meth:`write_csv` file; no rows if it is missing."""
        if not self.has(name):
            return small_table(self.spark, [], ", ".join(map(" ".join, types.items())))
        raw_df = self.spark.read.csv(
            self.path_of(name), header=True, multiLine=True, escape='"'
        )
        df = raw_df.toDF(
            *(column.removeprefix(BYTE_ORDER_MARK) for column in raw_df.columns)
        )
        return df.select(*(df[column].cast(dtype) for column, dtype in types.items()))

    def _resolve(self, location: str) -> tuple[Any, Any]:
        """Return the Hadoop FileSystem and Path for ``location``, using the session's config."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(location)
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )
