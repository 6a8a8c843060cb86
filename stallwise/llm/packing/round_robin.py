"""Deficit round-robin scheduling of token queues, computable independently for any window.

Each round adds a quantum of at most one token to every queue's deficit. A queue whose deficit
reaches a whole token is served one token and carries over the remainder. When a window is full, the
next one resumes with the same deficits at the same position in the round. Exhausted queues are
skipped, so their share is redistributed proportionally among the others.

After r rounds a queue has been served floor(r * quantum) tokens, and its deficit is the fractional
part. The state at the start of a window can therefore be derived from the window index, so deficits
carry across partitions without coordination between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stallwise.llm.common.ragged import lengths_to_offsets
from stallwise.llm.common.tasks import Columns, map_batches

WINDOW_BATCH_SIZE = 512
SLOTS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class DeficitRoundRobin:
    """A scheduler defined by each queue's total token count and quantum."""

    totals: np.ndarray
    quanta: np.ndarray

    @classmethod
    def of(cls, totals: np.ndarray, weights: np.ndarray) -> DeficitRoundRobin:
        """Create a scheduler that serves queues in proportion to their positive ``weights``."""
        quanta = weights / weights.max(initial=0)
        if np.any(totals / quanta >= 2**53):
            raise ValueError(
                "A weight is too small beside the others for its number of tokens"
            )
        return cls(totals, quanta)

    def served(self, token_counts: np.ndarray) -> np.ndarray:
        """Return the tokens served per queue, one row per cumulative total in ``token_counts``."""

        def served_after(rounds: np.ndarray) -> np.ndarray:
            return np.minimum(
                (rounds[:, None] * self.quanta).astype(np.int64), self.totals
            )

        full_rounds = np.zeros(len(token_counts), np.int64)
        for bit in reversed(
            range(int(np.max(self.totals / self.quanta) + 2).bit_length())
        ):
            full_rounds += (
                served_after(full_rounds + (1 << bit)).sum(axis=1) <= token_counts
            ) * (1 << bit)
        served = served_after(full_rounds)
        pending = served_after(full_rounds + 1) - served
        remaining = token_counts - served.sum(axis=1)
        return served + np.clip(
            remaining[:, None] - (np.cumsum(pending, axis=1) - pending), 0, pending
        )

    def slots(self, spark: SparkSession, window: int) -> DataFrame:
        """Return each queue's slot in each window: ``sequence_id``, ``offset`` and ``slot_length``.

        ``slot_start`` is the position of the slot's first token in the concatenation of all queues.
        """
        total_tokens = int(self.totals.sum())
        queue_offsets = lengths_to_offsets(self.totals)

        def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for first_window in (
                window_id for batch in batches for window_id in batch["id"].to_pylist()
            ):
                boundaries = np.minimum(
                    (first_window + np.arange(WINDOW_BATCH_SIZE + 1)) * window,
                    total_tokens,
                )
                served = self.served(boundaries)
                lengths = np.diff(served, axis=0)
                window_idx, queue_idx = np.nonzero(lengths)
                yield {
                    "sequence_id": first_window + window_idx,
                    "offset": (np.cumsum(lengths, axis=1) - lengths)[
                        window_idx, queue_idx
                    ],
                    "slot_start": queue_offsets[queue_idx]
                    + served[window_idx, queue_idx],
                    "slot_length": lengths[window_idx, queue_idx],
                }

        n_windows = -(-total_tokens // window)
        n_partitions = (
            n_windows * len(self.totals) // SLOTS_PER_TASK
            + spark.sparkContext.defaultParallelism
        )
        return map_batches(
            spark.range(0, n_windows, WINDOW_BATCH_SIZE, n_partitions),
            generate_slots,
            "sequence_id bigint, offset bigint, slot_start bigint, slot_length bigint",
        )
