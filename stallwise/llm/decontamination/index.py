"""A positional inverted index of a corpus, stored as a Parquet table.

The corpus is split into *segments* of a few megabytes, each with consecutive word positions. Each
term has one posting list per segment, so building the index needs no shuffle, and frequent terms
are spread across all segments instead of producing one very large posting list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from stallwise.llm.common.ragged import lengths_to_offsets, from_binary, to_binary
from stallwise.llm.common.selection import fingerprint
from stallwise.llm.common.tasks import Columns, map_batches, text_chunks, sanitize_text
from stallwise.llm.common.words import ALPHANUMERIC_TABLE, TokenizedBatch
from stallwise.sources.folders import Folder

SEGMENT_BYTES = 4 * 2**20

# A row holds either a term's posting list or a document's location within its segment.
COLUMNS = {
    "segment": "bigint",
    "term": "string",
    "gaps": "binary",
    "doc_id": "bigint",
    "first_position": "bigint",
    "n_words": "bigint",
    "fingerprint": "bigint",
}


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted inverted index. Terms are runs of letters and digits, with A-Z lowercased."""

    entries: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, folder: Folder, segment_bytes: int = SEGMENT_BYTES
    ) -> PositionalIndex:
        """Index every word in the ``text`` column and write the index to ``folder``."""

        def index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for segment in text_chunks(batches, segment_bytes):
                yield from _index_segment(segment)

        row_key = monotonically_increasing_id().alias("row_key")
        df = documents.select(
            row_key, col("doc_id").cast("bigint"), fingerprint(), sanitize_text()
        )
        entries = map_batches(
            df, index_segments, ", ".join(map(" ".join, COLUMNS.items()))
        )
        return cls(folder.write_table("index", entries))

    @classmethod
    def load(cls, folder: Folder) -> PositionalIndex:
        """Load an index written by :meth:`build` for reuse with another benchmark."""
        return cls(folder.read_table("index"))

    @property
    def postings(self) -> DataFrame:
        """Posting lists per ``segment`` and ``term``, delta-encoded as 32-bit integer ``gaps``."""
        return self.entries.filter("term IS NOT NULL").select("segment", "term", "gaps")

    @property
    def documents(self) -> DataFrame:
        """Each row's ``segment``, ``doc_id``, ``first_position``, ``n_words`` and fingerprint."""
        doc_entries = self.entries.filter("n_words IS NOT NULL")
        return doc_entries.select(
            "segment", "doc_id", "first_position", "n_words", "fingerprint"
        )


def decode_positions(gaps: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode delta-encoded posting lists into concatenated positions and list lengths."""
    deltas, offsets = from_binary(gaps, "<u4")
    prefix_sums = lengths_to_offsets(deltas)
    lengths = np.diff(offsets)
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], lengths), lengths


def _index_segment(batch: pa.RecordBatch) -> Iterator[Columns]:
    tokens = TokenizedBatch.by_bytes(batch["text"], ALPHANUMERIC_TABLE)
    by_term = np.sort(
        tokens.codes.astype(np.int64) << 32 | np.arange(len(tokens.codes))
    )
    positions = by_term.astype("<u4")
    offsets = lengths_to_offsets(np.bincount(tokens.codes))
    gaps = positions - np.roll(positions, 1)
    gaps[offsets[:-1]] = positions[offsets[:-1]]

    def make_entries(count: int, **values: object) -> Columns:
        null_columns = dict.fromkeys(COLUMNS, pa.nulls(count))
        return null_columns | {
            "segment": pa.repeat(batch["row_key"][0], count),
            **values,
        }

    yield make_entries(
        len(tokens.vocabulary), term=tokens.vocabulary, gaps=to_binary(gaps, offsets)
    )
    yield make_entries(
        len(batch),
        doc_id=batch["doc_id"],
        first_position=tokens.bounds[:-1],
        n_words=tokens.counts,
        fingerprint=batch["fingerprint"],
    )
