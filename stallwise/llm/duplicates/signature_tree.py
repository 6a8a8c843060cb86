"""Signature trees over sorted shingle sets, with dual-tree traversal.

Each node stores the bitwise OR of its sets' shingle bitmaps and bounds on their sizes. The overlap
of two sets is at most the number of bits their nodes share, plus the shingles that either set lost
to bit collisions. A node pair is pruned if this upper bound is too low even for their smallest
sets. Spark traverses the levels above the blocks, and each task traverses the levels within them.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.llm.common.blocks import SortedBlocks, aggregate_elementwise
from stallwise.llm.common.ragged import distinct_pairs, from_binary, parent_indices
from stallwise.llm.common.tasks import Columns, map_groups

SET_SIGNATURE_BITS = 2**13
BLOCK_SIGNATURE_BITS = 2**16
PAIR_BATCH_SIZE = 2048


class TreeLevel(NamedTuple):
    """The nodes at one tree level, stored as one array per field."""

    bitmap: np.ndarray
    folded: np.ndarray  # maximum number of shingles a set loses to bit collisions
    most_shared: (
        np.ndarray
    )  # maximum number of shingles a set shares with the rest of the corpus
    least_size: np.ndarray
    first_family: np.ndarray
    last_family: np.ndarray

    def parents(self) -> TreeLevel:
        """Build the parent level by merging adjacent pairs of nodes."""
        starts = np.arange(0, len(self.bitmap), 2)
        reducers = (
            np.bitwise_or,
            np.maximum,
            np.maximum,
            np.minimum,
            np.minimum,
            np.maximum,
        )
        return TreeLevel(
            *(ufunc.reduceat(field, starts) for ufunc, field in zip(reducers, self))
        )

    def may_link(self, a: np.ndarray, b: np.ndarray, min_percent: int) -> np.ndarray:
        """Check whether each node pair's overlap upper bound meets the similarity threshold."""
        common_bits = np.bitwise_count(self.bitmap[a] & self.bitmap[b]).sum(
            axis=1, dtype=np.int64
        )
        overlap = np.minimum(
            common_bits + np.minimum(self.folded[a], self.folded[b]),
            np.minimum(self.most_shared[a], self.most_shared[b]),
        )
        return 100 * overlap >= min_percent * (
            self.least_size[a] + self.least_size[b] - overlap
        )


def find_candidate_blocks(blocks: SortedBlocks, min_percent: int) -> DataFrame:
    """Find block pairs that may contain similar sets with different ``component`` values."""
    leaves = map_groups(
        blocks.rows,
        ["block"],
        _compute_block_signature,
        "block bigint, bitmap array<bigint>, folded bigint, most_shared bigint, least_size bigint, "
        "first_family bigint, last_family bigint, first_component bigint, last_component bigint",
    )
    aggregations = {
        "bitmap": aggregate_elementwise("bitmap", "x | y"),
        **{name: F.max(name) for name in ("folded", "most_shared", "last_component")},
        **{name: F.min(name) for name in ("least_size", "first_component")},
    }
    common_bitmap = "zip_with(a.bitmap, b.bitmap, (x, y) -> x & y)"
    common_bits = (
        f"aggregate({common_bitmap}, 0, (bits, word) -> bits + bit_count(word))"
    )
    overlap = f"least({common_bits} + least(a.folded, b.folded), a.most_shared, b.most_shared)"
    return blocks.traverse(
        leaves,
        aggregations,
        "least(a.first_component, b.first_component) < greatest(a.last_component, b.last_component)"
        f" AND {100 + min_percent} * {overlap} >= {min_percent} * (a.least_size + b.least_size)",
    )


def find_verified_edges(
    blocks: SortedBlocks, block_pairs: DataFrame, min_percent: int, spanning: bool
) -> DataFrame:
    """Return the similarity edges in ``block_pairs``, with exact intersection and union sizes.

    If ``spanning`` is set, each task skips pairs it already knows are connected, so a family of
    n near-duplicates takes about n comparisons instead of an all-pairs comparison.
    """
    return map_groups(
        blocks.meetings(block_pairs),
        ["one", "other"],
        functools.partial(_join_blocks, min_percent, spanning),
        "doc_id bigint, other_id bigint, n_common bigint, n_either bigint",
    )


def build_tree(sets: pa.Table) -> list[TreeLevel]:
    """Build a binary signature tree over the sets and return its levels from leaves to root."""
    hashes, offsets = from_binary(sets["shared"], np.int64)
    n_shared = np.diff(offsets)
    # Encoding shingles in order of first appearance makes bit collisions rare among nearby sets.
    bit_idx = (
        pa.array(hashes).dictionary_encode().indices.to_numpy() % SET_SIGNATURE_BITS
    )
    flags = np.zeros((len(sets), SET_SIGNATURE_BITS), bool)
    flags[parent_indices(n_shared), bit_idx] = True
    bitmap = np.packbits(flags, axis=1).view(np.uint64)
    collisions = n_shared - np.bitwise_count(bitmap).sum(axis=1, dtype=np.int64)
    family = sets["family"].to_numpy()
    levels = [
        TreeLevel(
            bitmap, collisions, n_shared, sets["n_shingles"].to_numpy(), family, family
        )
    ]
    while len(levels[-1].bitmap) > 1:
        levels.append(levels[-1].parents())
    return levels


def iter_candidate_pairs(
    levels: list[TreeLevel],
    components: np.ndarray,
    left: range,
    right: range,
    min_percent: int,
) -> Iterator[tuple[int, int]]:
    """Yield unpruned index pairs ``a < b``, with ``a`` in ``left`` and ``b`` in ``right``.

    The traversal is depth-first and picks up the caller's in-place updates to ``components``.
    """
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        height, a, b = stack.pop()
        level, starts = levels[height], np.arange(0, len(components), 1 << height)
        mask = (a <= b) & (b < len(starts))
        mask &= (a << height < left.stop) & ((b + 1) << height > right.start)
        a, b = a[mask], b[mask]
        low, high = (
            ufunc.reduceat(components, starts) for ufunc in (np.minimum, np.maximum)
        )
        mask = np.minimum(low[a], low[b]) < np.maximum(high[a], high[b])
        mask &= level.last_family[a] >= level.first_family[b]
        mask[mask] = level.may_link(a[mask], b[mask], min_percent)
        a, b = a[mask], b[mask]
        if height == 0:
            yield from zip(a.tolist(), b.tolist())
            continue
        a = (2 * a[:, None] + [0, 0, 1, 1]).ravel()
        b = (2 * b[:, None] + [0, 1, 0, 1]).ravel()
        for start in range(0, len(a), PAIR_BATCH_SIZE):
            batch = slice(start, start + PAIR_BATCH_SIZE)
            stack.append((height - 1, a[batch], b[batch]))


def _compute_block_signature(block: pa.Table) -> Columns:
    hashes, offsets = from_binary(block["shared"], np.int64)
    n_shared = np.diff(offsets)
    set_idx, bit_idx = distinct_pairs(
        parent_indices(n_shared), hashes % BLOCK_SIGNATURE_BITS
    )
    flags = np.zeros(BLOCK_SIGNATURE_BITS, bool)
    flags[bit_idx] = True
    signature = {
        "block": block["block"][0].as_py(),
        "bitmap": np.packbits(flags).view(np.int64),
        "folded": np.max(n_shared - np.bincount(set_idx)),
        "most_shared": n_shared.max(),
        "least_size": np.min(block["n_shingles"]),
        **{f"first_{name}": np.min(block[name]) for name in ("family", "component")},
        **{f"last_{name}": np.max(block[name]) for name in ("family", "component")},
    }
    return {name: [value] for name, value in signature.items()}


def _join_blocks(min_percent: int, spanning: bool, meeting: pa.Table) -> Columns:
    sets = meeting.sort_by("position")
    hashes, offsets = from_binary(sets["shared"], np.int64)
    shared = np.split(hashes, offsets[1:-1])
    set_sizes = sets["n_shingles"].to_pylist()
    components = sets["component"].to_numpy().copy()
    block_ids = sets["block"].to_numpy()
    left = range(np.searchsorted(block_ids, block_ids[0], "right"))
    right = range(np.searchsorted(block_ids, block_ids[-1]), len(sets))

    edges = []
    for a, b in iter_candidate_pairs(
        build_tree(sets), components, left, right, min_percent
    ):
        if components[a] == components[b]:
            continue
        intersection_size = len(
            np.intersect1d(shared[a], shared[b], assume_unique=True)
        )
        union_size = set_sizes[a] + set_sizes[b] - intersection_size
        if 100 * intersection_size >= min_percent * union_size:
            edges.append((a, b, intersection_size, union_size))
            if spanning:
                components[components == components[b]] = components[a]
    a, b, intersection_size, union_size = np.array(edges, np.int64).reshape(-1, 4).T
    doc_ids = sets["doc_id"].to_numpy()
    return {
        "doc_id": np.minimum(doc_ids[a], doc_ids[b]),
        "other_id": np.maximum(doc_ids[a], doc_ids[b]),
        "n_common": intersection_size,
        "n_either": union_size,
    }
