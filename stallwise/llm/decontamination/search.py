"""Phrase and proximity search for benchmark items in a positional index.

Spark selects the posting lists for the items' terms and groups them by segment. Within a segment,
the positions of a window's rarest term, minus that term's offset, give the candidate start
positions. The other terms' posting lists, rarest first, each prune most remaining candidates.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, least, lit, octet_length

from stallwise.llm.common.blocks import running_total
from stallwise.llm.common.ragged import (
    lengths_to_offsets,
    distinct_pairs,
    parent_indices,
    concat_ranges,
)
from stallwise.llm.common.tasks import (
    Columns,
    bounded_slices,
    map_cogroups,
    sanitize_text,
)
from stallwise.llm.common.words import ALPHANUMERIC_TABLE, TokenizedBatch
from stallwise.llm.decontamination.index import PositionalIndex, decode_positions
from stallwise.sources.scratch import materialize
from stallwise.sources.small_tables import small_table

WINDOW_WORDS = 10
SLOP = 2
ITEM_BLOCK_BYTES = 4 * 2**20
MAX_POSITIONS_PER_BATCH = 500_000
NO_TERM = -1


@dataclass(frozen=True)
class Windows:
    """The distinct sliding word windows in a block of items."""

    terms: np.ndarray  # one row of term ids per window, padded with NO_TERM
    n_terms: int
    item_ids: pa.Array
    items: np.ndarray  # flattened indices of the items that contain each window
    item_bounds: np.ndarray

    @classmethod
    def of(cls, item_ids: pa.Array, tokens: TokenizedBatch, size: int) -> Windows:
        """Build windows of ``size`` consecutive words. A shorter item yields a single window."""
        windows_per_item = np.maximum(tokens.counts - size + 1, tokens.counts > 0)
        item_idx = parent_indices(windows_per_item)
        positions = concat_ranges(tokens.bounds[:-1], windows_per_item)[
            :, None
        ] + np.arange(size)
        in_bounds = positions < tokens.bounds[item_idx + 1, None]
        all_windows = np.where(
            in_bounds, tokens.codes.take(positions, mode="clip"), NO_TERM
        )
        terms, window_idx = np.unique(all_windows, axis=0, return_inverse=True)
        window_idx, item_idx = distinct_pairs(window_idx.ravel(), item_idx)
        return cls(
            terms,
            len(tokens.vocabulary),
            item_ids,
            item_idx,
            lengths_to_offsets(np.bincount(window_idx)),
        )


def find_passages(
    index: PositionalIndex,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Find passages in the indexed documents that match word windows from ``items``.

    A window matches when its words appear in order with at most ``slop`` intervening words in
    total. Overlapping matches for an item are merged into one passage: ``doc_id``, ``item_id``,
    and zero-based ``first_word`` and ``last_word``. A passage is ``exact`` if its matches have no
    intervening words; exact and inexact matches are merged separately. ``segment`` and
    ``fingerprint`` identify the indexed row, since its id may be null or non-unique.

    Items are broadcast in blocks of at most ``block_bytes`` plus one item, and the index is
    scanned once per block.
    """
    spark = items.sparkSession
    schema = (
        f"doc_id bigint, item_id {items.schema['item_id'].dataType.simpleString()}, "
        "first_word bigint, last_word bigint, exact boolean, segment bigint, fingerprint bigint"
    )

    def search_block(block: pa.Table) -> DataFrame:
        tokens = TokenizedBatch.by_bytes(block["text"], ALPHANUMERIC_TABLE)
        windows = spark.sparkContext.broadcast(
            Windows.of(block["item_id"].combine_chunks(), tokens, window_words)
        )
        term_rows = enumerate(tokens.vocabulary.cast(pa.string()).to_pylist())
        terms = broadcast(small_table(spark, term_rows, "term_no int, term string"))
        posting_lists = index.postings.join(terms, "term").drop("term")
        passages = map_cogroups(
            posting_lists,
            index.documents.toDF(*index.documents.columns),
            "segment",
            lambda postings, documents: _search_segment(
                postings, documents, windows.value, slop
            ),
            schema,
        )
        materialized = materialize(passages)
        windows.destroy()
        return materialized

    results = (
        search_block(block)
        for block in _iter_item_blocks(items, block_bytes)
        if len(block)
    )
    return functools.reduce(DataFrame.union, results, small_table(spark, [], schema))


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield items in size-bounded blocks, skipping the sort if they all fit in one block."""
    items = items.select("item_id", sanitize_text())
    item_bytes = least(octet_length("text") + 1, lit(block_bytes))
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= block_bytes:
        yield items.toArrow()
        return
    positioned, total_bytes = running_total(items, ["item_id"], item_bytes)
    for start in range(0, total_bytes, block_bytes):
        yield positioned.filter(
            col("position").between(start, start + block_bytes - 1)
        ).toArrow()


def _search_segment(
    posting_lists: pa.Table, documents: pa.Table, windows: Windows, slop: int
) -> Columns:
    posting_lists = posting_lists.sort_by("term_no")
    positions, lengths = decode_positions(posting_lists["gaps"])
    term_ids = posting_lists["term_no"].to_numpy().astype(np.int64)
    # Pack all posting lists into one sorted array so a binary search finds a term's next position.
    postings = np.append(
        np.repeat(term_ids, lengths) << 32 | positions, np.iinfo(np.int64).max
    )
    term_freqs = np.zeros(windows.n_terms + 1, np.int32)
    term_freqs[term_ids], term_freqs[NO_TERM] = lengths, len(postings)

    documents = documents.sort_by(
        [("first_position", "ascending"), ("n_words", "ascending")]
    )
    document_starts = documents["first_position"].to_numpy()

    def find_document(position: np.ndarray) -> np.ndarray:
        return np.searchsorted(document_starts, position, "right") - 1

    min_freqs = term_freqs[windows.terms].min(axis=1)
    candidates = np.flatnonzero(min_freqs)
    passages = [np.empty((2, 0), np.int64)]
    for batch in bounded_slices(
        min_freqs[candidates] * (slop + 1), MAX_POSITIONS_PER_BATCH
    ):
        batch_windows = candidates[batch]
        matches = _intersect_postings(
            windows.terms[batch_windows], postings, term_freqs, slop
        )
        window_idx, first, last = matches[
            :, find_document(matches[1]) == find_document(matches[2])
        ]
        window_idx = batch_windows[window_idx]
        is_exact = last - first < (windows.terms[window_idx] != NO_TERM).sum(axis=1)
        n_items = np.diff(windows.item_bounds)[window_idx]
        for sub_batch in bounded_slices(n_items, MAX_POSITIONS_PER_BATCH):
            item_idx = windows.items[
                concat_ranges(
                    windows.item_bounds[window_idx[sub_batch]], n_items[sub_batch]
                )
            ]
            match_idx = sub_batch.start + parent_indices(n_items[sub_batch])
            # Pack the item and exact flag into the high bits so matches merge only if both agree.
            merge_key = (item_idx << 1 | is_exact[match_idx]) << 32
            passages.append(
                _merge_overlaps(
                    merge_key | first[match_idx], merge_key | last[match_idx]
                )
            )

    first, last = _merge_overlaps(*np.hstack(passages))
    merge_key = first >> 32
    first = first & 0xFFFFFFFF
    last = last & 0xFFFFFFFF
    doc_idx = find_document(first)
    return {
        **{
            name: documents[name].take(doc_idx)
            for name in ("doc_id", "segment", "fingerprint")
        },
        "item_id": windows.item_ids.take(merge_key >> 1),
        "first_word": first - document_starts[doc_idx],
        "last_word": last - document_starts[doc_idx],
        "exact": (merge_key & 1).astype(bool),
    }


def _intersect_postings(
    terms: np.ndarray, postings: np.ndarray, term_freqs: np.ndarray, slop: int
) -> np.ndarray:
    """Match the windows in ``terms``, returning rows of window index, first and last position."""
    terms = terms.astype(np.int64)
    rarity_order = np.argsort(term_freqs[terms], axis=1, kind="stable")

    def distance_to_next(term: np.ndarray, position: np.ndarray) -> np.ndarray:
        key = np.maximum(term, 0) << 32 | position
        return np.where(
            term == NO_TERM, 0, postings[np.searchsorted(postings, key)] - key
        )

    rarest = terms[np.arange(len(terms)), rarity_order[:, 0]]
    window_idx = parent_indices(term_freqs[rarest])
    anchors = postings[
        concat_ranges(np.searchsorted(postings, rarest << 32), term_freqs[rarest])
    ]
    starts = ((anchors & 0xFFFFFFFF) - rarity_order[window_idx, 0])[
        :, None
    ] - np.arange(slop + 1)
    window_idx, first = distinct_pairs(
        np.repeat(window_idx, slop + 1), np.maximum(starts.ravel(), 0)
    )
    for offsets in rarity_order.T[1:]:
        offset = offsets[window_idx]
        valid = distance_to_next(terms[window_idx, offset], first + offset) <= slop * (
            offset > 0
        )
        window_idx = window_idx[valid]
        first = first[valid]

    # Each term is within slop of its expected position. Now verify term order and the total gap.
    total_gap = np.zeros(len(window_idx), np.int64)
    for offset in range(terms.shape[1]):
        gap = distance_to_next(terms[window_idx, offset], first + offset + total_gap)
        valid = gap <= slop * (offset > 0) - total_gap
        window_idx = window_idx[valid]
        first = first[valid]
        total_gap = total_gap[valid] + gap[valid]
    return np.stack(
        [
            window_idx,
            first,
            first + (terms[window_idx] != NO_TERM).sum(axis=1) + total_gap - 1,
        ]
    )


def _merge_overlaps(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping closed intervals, returning a row of starts and a row of ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return np.stack([starts[is_boundary[:-1]], ends[is_boundary[1:]]])
