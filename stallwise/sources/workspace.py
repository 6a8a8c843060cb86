"""Versioned storage for job outputs.

Each run of a stage writes to a new numbered directory, ``WORKSPACE/STAGE/run-000001``, and
writes a commit marker last. Readers use the latest directory with a marker, so an interrupted
job leaves the previous output active, and related tables are always committed atomically.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from stallwise.sources.folders import Folder
from stallwise.sources.scratch import shared_folder

MARKER = "_COMPLETE.json"

_RUN_NAME = re.compile(r"run-(\d+)")


class MissingStageError(FileNotFoundError):
    """Raised when a stage has no committed output."""


@dataclass(frozen=True)
class Workspace:
    """The stored outputs of all stages. Each stage supports one writer at a time."""

    root: Folder

    @classmethod
    def at(cls, spark: SparkSession, path: str = "") -> Workspace:
        """Open the workspace at ``path``, or one in shared storage deleted on application exit."""
        return cls(
            Folder(spark, str(path))
            if path
            else shared_folder(spark).new_temporary("work")
        )

    @property
    def spark(self) -> SparkSession:
        """The session that reads and writes this workspace."""
        return self.root.spark

    @contextmanager
    def writing(self, stage: str, source: Folder | None = None) -> Iterator[Folder]:
        """Yield a new output directory and commit it if the block exits without an error.

        ``source`` is the upstream stage output, recorded for lineage.
        """
        run_number = max(self._run_numbers(stage), default=0) + 1
        output = (self.root / stage).new(self._run_folder(stage, run_number).name)
        yield output
        source_path = source and source.path.removeprefix(self.root.path_of(""))
        output.write_json(MARKER, {"source": source_path})

    def find(self, stage: str) -> Folder | None:
        """Return the latest committed output of ``stage``, or ``None`` if there is none."""
        run_numbers = sorted(self._run_numbers(stage), reverse=True)
        outputs = (self._run_folder(stage, run_number) for run_number in run_numbers)
        return next((output for output in outputs if output.has(MARKER)), None)

    def latest(self, stage: str) -> Folder:
        """Return the latest committed output of ``stage``, raising if there is none."""
        output = self.find(stage)
        if output is None:
            raise MissingStageError(
                f"Run the {stage} stage first: {self.root.path} has no output"
            )
        return output

    def source_of(self, output: Folder) -> Folder | None:
        """Return the recorded source of a committed ``output``, even if newer runs exist."""
        source_path = output.read_json(MARKER)["source"]
        return source_path and self.root / source_path

    def ancestor(self, output: Folder, stage: str) -> Folder:
        """Return the ``stage`` output in the lineage of ``output``, raising if there is none."""
        source = self.source_of(output)
        if source is None:
            raise MissingStageError(
                f"{output.path} was not made from an output of {stage}"
            )
        return (
            source
            if source == self.root / stage / source.name
            else self.ancestor(source, stage)
        )

    def _run_numbers(self, stage: str) -> list[int]:
        matches = map(_RUN_NAME.fullmatch, (self.root / stage).names())
        return [int(match[1]) for match in matches if match]

    def _run_folder(self, stage: str, run_number: int) -> Folder:
        return self.root / stage / f"run-{run_number:06d}"
