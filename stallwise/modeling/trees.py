"""Histogram building and split finding for a single tree of a random forest.

Rows are passed as a matrix of bin indices, with one column per feature.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Sentinel threshold that marks a leaf. No bin index exceeds it.
LEAF = 2**16 - 1
# Large enough to amortize per-node overhead, small enough for one feature to fit in CPU cache.
ROW_BATCH_SIZE = 131_072
# The number of binary features that fit in a row's flags bitmask.
MAX_INDICATORS = 32
# For levels with more nodes than this, per-node bitmaps cost more than per-row traversal.
_BITMAP_NODES = 64
# Up to this fraction, processing inactive rows is cheaper than filtering them out.
_MAX_INACTIVE_FRACTION = 0.3

# Lookup table from 16 random bits to a row's Poisson(1) bootstrap count.
_POISSON_TABLE = np.searchsorted(
    np.cumsum([2**16 / math.e / math.factorial(k) for k in range(10)]),
    np.arange(2**16) + 0.5,
).astype(np.uint32)
_MIN_IN_BAG_HASH = np.uint32(np.count_nonzero(_POISSON_TABLE == 0) << 16)


class Tree(NamedTuple):
    """A tree in level order. Rows go to ``lefts``, or to ``lefts + 1`` if above the threshold.

    A leaf is its own left child. ``counts`` holds each node's bootstrap row count per class.
    """

    inputs: np.ndarray
    cuts: np.ndarray
    lefts: np.ndarray
    counts: np.ndarray | None = None

    @classmethod
    def of_leaves(cls, counts: np.ndarray, first_id: int = 0) -> Tree:
        """Create one leaf per row of ``counts``, with node ids starting at ``first_id``."""
        node_ids = np.arange(first_id, first_id + len(counts), dtype=np.int32)
        return cls(
            np.zeros_like(node_ids),
            np.full(len(counts), LEAF, np.uint16),
            node_ids,
            counts,
        )

    def split(
        self,
        nodes: np.ndarray,
        inputs: np.ndarray,
        cuts: np.ndarray,
        counts: np.ndarray,
    ) -> Tree:
        """Return a tree with each of ``nodes`` split into two leaves with the given ``counts``."""
        leaves = Tree.of_leaves(counts, len(self.cuts))
        new_tree = Tree(*map(np.concatenate, zip(self, leaves)))
        new_tree.inputs[nodes], new_tree.cuts[nodes] = inputs, cuts
        new_tree.lefts[nodes], new_tree.counts[nodes] = (
            leaves.lefts[::2],
            counts[::2] + counts[1::2],
        )
        return new_tree


class BinnedFeatures(NamedTuple):
    """Per-feature bin indices (``numbers``) and bitmaps of the rows ``above`` each threshold."""

    numbers: np.ndarray
    above: np.ndarray

    @classmethod
    def of(cls, bin_indices: np.ndarray) -> BinnedFeatures:
        """Transpose a row-major matrix and build the bitmaps. No row exceeds the last threshold."""
        thresholds = np.arange(int(bin_indices.max(initial=0)) + 1).astype(
            bin_indices.dtype
        )[:, None]
        above = np.zeros(
            (
                bin_indices.shape[1],
                len(thresholds),
                math.ceil(len(bin_indices) / 64) * 8,
            ),
            np.uint8,
        )
        by_feature = bin_indices.T.copy()
        for bitmaps, column in zip(above, by_feature):
            packed = np.packbits(column > thresholds[: column.max(initial=0)], axis=1)
            bitmaps[: len(packed), : packed.shape[1]] = packed
        return cls(by_feature, above.view(np.uint64))


class TrainingBatch(NamedTuple):
    """A batch of training rows, each with a 32-bit id hash, a class id and binned features.

    ``flags`` holds a copy of each row's indicator features, packed into a bitmask.
    """

    keys: np.ndarray
    class_ids: np.ndarray
    binned: BinnedFeatures
    flags: np.ndarray | None = None


class LevelRouter:
    """Routes rows one level down a tree. Rows already in a leaf stay there."""

    def __init__(self, tree: Tree) -> None:
        self._inputs = tree.inputs.astype(np.intp)
        # Adding a bin index above the threshold carries into the left child id, incrementing it.
        self._carries = (tree.lefts.astype(np.intp) << 16) + (LEAF - tree.cuts)

    def below(
        self, nodes: np.ndarray, binned: BinnedFeatures, rows: np.ndarray
    ) -> np.ndarray:
        """Return the next node for each of ``rows``, given their current ``nodes``."""
        flat_indices = _take_unchecked(self._inputs * binned.numbers.shape[1], nodes)
        flat_indices += rows
        next_nodes = _take_unchecked(self._carries, nodes)
        next_nodes += _take_unchecked(binned.numbers, flat_indices)
        next_nodes >>= 16
        return next_nodes


class TreeRouter:
    """Routes rows to leaves, using bitmaps while levels are narrow and bin indices after that.

    If ``target_leaves`` is given, subtrees that contain none of them are skipped.
    """

    def __init__(
        self, tree: Tree, target_leaves: np.ndarray | slice = slice(None)
    ) -> None:
        lefts = tree.lefts.astype(np.intp)
        is_internal = tree.cuts != LEAF
        rights = lefts + is_internal
        level_offsets = [0, 1]
        while level_offsets[-1] < len(lefts):
            level_offsets.append(rights[: level_offsets[-1]].max() + 1)
        self._is_live = np.zeros(len(lefts), bool)
        self._is_live[target_leaves] = True
        for level in map(slice, level_offsets[-3::-1], level_offsets[-2::-1]):
            self._is_live[level] = (
                self._is_live[lefts[level]] | self._is_live[rights[level]]
            )
        self._leads_on = self._is_live & is_internal
        self._step = LevelRouter(tree)

        children = np.stack([lefts, rights])
        is_active_child = self._is_live[children]
        is_active_child[1] &= is_internal
        self._upper_levels = []
        self._lower_levels = len(level_offsets) - 2
        nodes = np.zeros(1, np.intp)
        while self._lower_levels and len(nodes) <= _BITMAP_NODES:
            active_children = np.flatnonzero(is_active_child.take(nodes, axis=1))
            self._upper_levels.append(
                (tree.inputs[nodes], tree.cuts[nodes], active_children)
            )
            nodes = _take_unchecked(children.take(nodes, axis=1), active_children)
            self._lower_levels -= 1
        self._upper_ends = nodes

    def leaves_of(
        self, binned: BinnedFeatures, chosen: np.ndarray | bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``chosen`` rows in target leaves, and their nodes. A few other rows may remain."""
        is_active, frontier_indices = self._upper_places(binned)
        rows = np.flatnonzero(is_active & chosen)
        nodes = _take_unchecked(
            self._upper_ends, _take_unchecked(frontier_indices, rows)
        )
        return _prune_inactive_rows(
            self._is_live, rows, self._lower(nodes, binned, rows, self._lower_levels)
        )

    def _upper_places(self, binned: BinnedFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each row reaches the bitmap traversal's frontier, and its index there."""
        _, n_thresholds, n_words = binned.above.shape
        bitmaps = np.full((1, n_words), ~np.uint64(0))
        for features, thresholds, active_children in self._upper_levels:
            child_bitmaps = np.empty((2 * len(thresholds), n_words), np.uint64)
            left = child_bitmaps[: len(thresholds)]
            right = child_bitmaps[len(thresholds) :]
            np.bitwise_and(
                bitmaps,
                binned.above[features, np.minimum(thresholds, n_thresholds - 1)],
                out=right,
            )
            np.bitwise_xor(bitmaps, right, out=left)
            bitmaps = (
                child_bitmaps
                if len(active_children) == len(child_bitmaps)
                else child_bitmaps.take(active_children, axis=0)
            )

        # Repeatedly OR the two halves of the bitmap list to decode each row's index bit by bit.
        frontier_indices = np.zeros(binned.numbers.shape[1], np.uint8)
        for bit in reversed(range((len(bitmaps) - 1).bit_length())):
            bitmaps, upper_half = bitmaps[: 1 << bit], bitmaps[1 << bit :]
            bitmaps[: len(upper_half)] |= upper_half
            frontier_indices += frontier_indices
            frontier_indices += np.unpackbits(
                np.bitwise_or.reduce(upper_half).view(np.uint8),
                count=len(frontier_indices),
            )
        return (
            np.unpackbits(bitmaps[0].view(np.uint8), count=len(frontier_indices)).view(
                bool
            ),
            frontier_indices,
        )

    def _lower(
        self, nodes: np.ndarray, binned: BinnedFeatures, rows: np.ndarray, n_levels: int
    ) -> np.ndarray:
        for remaining in range(n_levels if len(rows) else 0, 0, -1):
            if not _are_mostly_active(self._leads_on, nodes):
                active = np.flatnonzero(_take_unchecked(self._leads_on, nodes))
                nodes[active] = self._lower(
                    nodes[active], binned, rows[active], remaining
                )
                break
            nodes = self._step.below(nodes, binned, rows)
        return nodes


class RowRuns(NamedTuple):
    """A batch's ``rows`` grouped into contiguous runs, each with a size, a node and a class.

    Partitioning every run in two keeps the rows grouped from level to level without sorting.
    """

    rows: np.ndarray
    sizes: np.ndarray
    nodes: np.ndarray
    class_ids: np.ndarray

    @classmethod
    def at_root(
        cls, batch: TrainingBatch, chosen: np.ndarray, n_classes: int
    ) -> RowRuns:
        """Group the ``chosen`` rows into one run per class at the root node."""
        runs = [
            np.flatnonzero(chosen & (batch.class_ids == class_id))
            for class_id in range(n_classes)
        ]
        sizes = np.array([len(rows) for rows in runs])
        present_classes = np.flatnonzero(sizes)
        return cls(
            np.concatenate(runs),
            sizes[present_classes],
            np.zeros_like(present_classes),
            present_classes,
        )

    def below(self, tree: Tree, binned: BinnedFeatures) -> RowRuns:
        """Return the next level's runs, some of which may be empty. Rows in a leaf stay there."""
        feature_offsets = (
            tree.inputs[self.nodes].astype(np.intp) * binned.numbers.shape[1]
        )
        flat_indices = feature_offsets.repeat(self.sizes)
        flat_indices += self.rows
        is_above = _take_unchecked(binned.numbers, flat_indices) > tree.cuts[
            self.nodes
        ].repeat(self.sizes)
        left = np.flatnonzero(~is_above)
        right = np.flatnonzero(is_above)
        n_right = np.diff(right.searchsorted(self.sizes.cumsum()), prepend=0)
        return RowRuns(
            _take_unchecked(self.rows, np.concatenate([left, right])),
            np.concatenate([self.sizes - n_right, n_right]),
            np.concatenate(
                [tree.lefts[self.nodes], tree.lefts[self.nodes] + (n_right > 0)]
            ),
            np.concatenate([self.class_ids, self.class_ids]),
        )

    def take(self, run_indices: np.ndarray) -> RowRuns:
        """Select the runs at ``run_indices``, in that order."""
        sizes = self.sizes[run_indices]
        positions = (self.sizes.cumsum()[run_indices] - sizes.cumsum()).repeat(sizes)
        positions += np.arange(len(positions))
        return RowRuns(
            _take_unchecked(self.rows, positions),
            sizes,
            self.nodes[run_indices],
            self.class_ids[run_indices],
        )


class HistogramBuilder:
    """Builds ``histograms`` for splittable ``nodes``, by class, candidate feature, node and bin.

    Rows are sorted into runs by node and class. An indicator then needs just one sum per run, and
    only the remaining (wide) features are counted row by row. Nodes with more wide candidates come
    first, so for each candidate slot the rows of either kind are contiguous.
    """

    def __init__(
        self, grower: TreeGrower, tree: Tree, seed: int, nodes: np.ndarray
    ) -> None:
        candidates = grower.candidates(seed, nodes)
        n_classes = len(grower.class_weights)
        self.histograms = np.zeros(n_classes * candidates.size * grower.bins, np.uint32)
        self._factor = bootstrap_multiplier(seed)
        bitmasks = np.zeros(grower.n_inputs, np.uint32)
        bitmasks[list(grower.indicators)] = 1 << np.arange(len(grower.indicators))
        is_indicator = bitmasks[candidates] > 0
        node_order = is_indicator.sum(axis=0).argsort()
        candidate_order = is_indicator[:, node_order].argsort(axis=0)

        # Run ids are ordered by node, then class. Leaves that are not being split sort last.
        self._n_runs = len(nodes) * n_classes
        self._first_runs = np.full(len(tree.cuts), self._n_runs, np.uint32)
        self._first_runs[nodes[node_order]] = np.arange(len(nodes)) * n_classes
        self._inputs = candidates[candidate_order, node_order].repeat(n_classes, axis=1)
        self._bits = bitmasks[self._inputs]
        self._wide_runs = np.count_nonzero(self._bits == 0, axis=1)
        histogram_ids = (candidate_order * len(nodes) + node_order)[
            ..., None
        ] + np.arange(n_classes) * candidates.size
        self._first_bins = histogram_ids.reshape(len(candidate_order), -1) * grower.bins

    def add(self, batch: TrainingBatch, rows: np.ndarray, leaves: np.ndarray) -> None:
        """Add the batch's ``rows`` whose ``leaves`` are splittable to the histograms."""
        rows, run_ids, run_offsets = self._in_runs(batch, rows, leaves)
        self._count(
            batch,
            rows,
            compute_bootstrap_counts(_take_unchecked(batch.keys, rows), self._factor),
            run_ids,
            run_offsets,
        )

    def add_runs(
        self, batch: TrainingBatch, runs: RowRuns, bootstrap_counts: np.ndarray
    ) -> RowRuns:
        """Add and return the splittable nodes' runs. ``bootstrap_counts`` spans the whole batch."""
        run_ids = self._first_runs[runs.nodes] + runs.class_ids
        active = np.flatnonzero((run_ids < self._n_runs) & (runs.sizes > 0))
        active = active[run_ids[active].argsort()]
        active_runs = runs.take(active)
        run_offsets = np.append(0, active_runs.sizes.cumsum())
        self._count(
            batch,
            active_runs.rows,
            _take_unchecked(bootstrap_counts, active_runs.rows),
            run_ids[active],
            run_offsets,
        )
        return active_runs

    def _count(
        self,
        batch: TrainingBatch,
        rows: np.ndarray,
        bootstrap_counts: np.ndarray,
        run_ids: np.ndarray,
        run_offsets: np.ndarray,
    ) -> None:
        if not len(rows):
            return
        sizes = np.diff(run_offsets)
        for slot, n_wide in enumerate(np.searchsorted(run_ids, self._wide_runs)):
            if n_wide:
                feature_offsets = _take_unchecked(
                    self._inputs[slot], run_ids[:n_wide]
                ) * len(batch.keys)
                end = run_offsets[n_wide]
                flat_indices = feature_offsets.repeat(sizes[:n_wide])
                flat_indices += rows[:end]
                bins = _take_unchecked(self._first_bins[slot], run_ids[:n_wide]).repeat(
                    sizes[:n_wide]
                )
                bins += _take_unchecked(batch.binned.numbers, flat_indices)
                np.add.at(self.histograms, bins, bootstrap_counts[:end])
        if run_ids[-1] >= self._wide_runs[-1]:
            self._count_flags(
                _take_unchecked(batch.flags, rows),
                bootstrap_counts,
                run_ids,
                run_offsets,
            )

    def _count_flags(
        self,
        flags: np.ndarray,
        bootstrap_counts: np.ndarray,
        run_ids: np.ndarray,
        run_offsets: np.ndarray,
    ) -> None:
        """Update the indicator histograms, grouping a run's adjacent rows with equal flags."""
        is_boundary = np.ones(len(flags) + 1, bool)
        is_boundary[1:-1] = flags[1:] != flags[:-1]
        is_boundary[run_offsets] = True
        group_starts = np.flatnonzero(is_boundary[:-1])
        weights = np.add.reduceat(bootstrap_counts, group_starts, dtype=np.uint32)
        bitmasks = self._bits.take(run_ids, axis=1)
        run_offsets = group_starts.searchsorted(run_offsets)

        is_set = (
            bitmasks.repeat(np.diff(run_offsets), axis=1)
            & _take_unchecked(flags, group_starts)
            != 0
        )
        set_counts = np.add.reduceat(
            weights * is_set, run_offsets[:-1], axis=1, dtype=np.uint32
        )
        unset_counts = (
            np.add.reduceat(weights, run_offsets[:-1], dtype=np.uint32) - set_counts
        )
        indicator_indices = np.flatnonzero(bitmasks != 0)
        first_bins = _take_unchecked(
            self._first_bins.take(run_ids, axis=1), indicator_indices
        )
        np.add.at(
            self.histograms,
            first_bins,
            _take_unchecked(unset_counts, indicator_indices),
        )
        np.add.at(
            self.histograms,
            first_bins + 1,
            _take_unchecked(set_counts, indicator_indices),
        )

    def _in_runs(
        self, batch: TrainingBatch, rows: np.ndarray, leaves: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return splittable nodes' rows sorted by run, and the non-empty runs' ids and offsets."""
        shift = (len(batch.keys) - 1).bit_length()
        dtype = np.uint32 if (2 * self._n_runs) << shift <= 2**32 else np.uint64
        packed = _take_unchecked(self._first_runs, leaves).astype(dtype, copy=False)
        packed += _take_unchecked(batch.class_ids, rows).astype(dtype, copy=False)
        packed <<= shift
        packed |= rows.astype(dtype)
        packed.sort()
        packed = packed[: packed.searchsorted(dtype(self._n_runs << shift))]
        run_ids = packed >> shift
        is_boundary = np.ones(len(packed) + 1, bool)
        is_boundary[1:-1] = run_ids[1:] != run_ids[:-1]
        run_offsets = np.flatnonzero(is_boundary)
        packed &= (1 << shift) - 1
        return (
            packed.astype(np.intp),
            run_ids[run_offsets[:-1]].astype(np.intp),
            run_offsets,
        )


@dataclass(frozen=True)
class TreeGrower:
    """Grows decision trees. All randomness is determined by a tree's ``seed`` and the row keys.

    Listing binary features as ``indicators`` speeds up counting without changing the histograms.
    """

    n_inputs: int
    bins: int
    class_weights: tuple[float, ...]
    min_leaf_rows: int
    indicators: tuple[int, ...] = ()

    def batch(
        self, keys: np.ndarray, class_ids: np.ndarray, bin_indices: np.ndarray
    ) -> TrainingBatch:
        """Build a :class:`TrainingBatch` from row keys, class ids and a matrix of bin indices."""
        flags = np.zeros(len(keys), np.uint32)
        for bit, feature in enumerate(self.indicators):
            flags |= bin_indices[:, feature].astype(np.uint32) << bit
        # Rows with equal flags often share a node, so sorting by flags improves memory locality.
        order = flags.argsort()
        return TrainingBatch(
            keys[order],
            class_ids[order],
            BinnedFeatures.of(bin_indices[order]),
            flags[order],
        )

    def may_split(self, counts: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that are impure and have enough rows for two leaves."""
        is_impure = np.count_nonzero(counts, axis=1) > 1
        return is_impure & (counts.sum(axis=1) >= 2 * self.min_leaf_rows)

    def candidates(self, seed: int, nodes: np.ndarray) -> np.ndarray:
        """Sample ``ceil(sqrt(n_inputs))`` candidate split features, with one column per node."""
        features = np.tile(np.arange(self.n_inputs), (len(nodes), 1))
        shuffled = np.random.default_rng([nodes[0], seed]).permuted(features, axis=1)
        return shuffled.T[: math.ceil(math.sqrt(self.n_inputs))].copy()

    def count(
        self, tree: Tree, seed: int, nodes: np.ndarray, batches: Iterable[TrainingBatch]
    ) -> np.ndarray:
        """Count the bootstrap rows in the leaf ``nodes``, by class, candidate, node and bin."""
        builder = HistogramBuilder(self, tree, seed, nodes)
        router = TreeRouter(tree, nodes)
        multiplier = bootstrap_multiplier(seed)
        for batch in batches:
            builder.add(
                batch,
                *router.leaves_of(
                    batch.binned, batch.keys * multiplier >= _MIN_IN_BAG_HASH
                ),
            )
        return builder.histograms

    def sapling(self) -> tuple[Tree, np.ndarray]:
        """Return a root-only tree and its splittable nodes."""
        tree = Tree.of_leaves(np.zeros((1, len(self.class_weights)), np.int64))
        return tree, tree.lefts

    def deepen(
        self, tree: Tree, first_node_counts: np.ndarray, *splits: np.ndarray
    ) -> tuple[Tree, np.ndarray]:
        """Apply the result of :meth:`best_splits` and return the tree and its splittable nodes.

        ``first_node_counts`` holds the class counts of the first node considered for splitting.
        The root needs them even if it is not split.
        """
        if len(tree.cuts) == 1:
            tree.counts[0] = first_node_counts
        new_tree = tree.split(*splits)
        leaves = new_tree.lefts[len(tree.cuts) :]
        return new_tree, leaves[self.may_split(new_tree.counts[leaves])]

    def whole_tree(
        self, seed: int, depth: int, batches: Sequence[TrainingBatch]
    ) -> Tree:
        """Grow a tree from batches that hold all rows, reusing node assignments across levels."""
        (tree, nodes), multiplier = self.sapling(), bootstrap_multiplier(seed)
        bagged_batches = [
            (batch, compute_bootstrap_counts(batch.keys, multiplier))
            for batch in batches
        ]
        batch_runs = [
            RowRuns.at_root(batch, bootstrap_counts > 0, len(self.class_weights))
            for batch, bootstrap_counts in bagged_batches
        ]
        for level in range(depth):
            builder = HistogramBuilder(self, tree, seed, nodes)
            for i, (batch, bootstrap_counts) in enumerate(bagged_batches):
                runs = (
                    batch_runs[i].below(tree, batch.binned) if level else batch_runs[i]
                )
                batch_runs[i] = builder.add_runs(batch, runs, bootstrap_counts)
            first_node_counts = self.node_counts(nodes, builder.histograms)[:, 0]
            tree, nodes = self.deepen(
                tree,
                first_node_counts,
                *self.best_splits(seed, nodes, builder.histograms),
            )
            if not len(nodes):
                break
        return tree

    def node_counts(self, nodes: np.ndarray, histograms: np.ndarray) -> np.ndarray:
        """Sum the histograms into row counts by class and node."""
        shape = (len(self.class_weights), -1, len(nodes), self.bins)
        return histograms.reshape(shape)[:, 0].sum(axis=2, dtype=np.int64)

    def best_splits(
        self, seed: int, nodes: np.ndarray, histograms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Find the best splits from histograms of all rows, as arguments for :meth:`Tree.split`.

        Nodes are omitted if no split reduces their Gini impurity with enough rows on both sides.
        """
        candidates = self.candidates(seed, nodes)
        totals = self.node_counts(nodes, histograms)
        by_class = histograms.reshape(len(totals), -1)
        nonempty_bins = np.flatnonzero(by_class.sum(axis=0) > 0)
        histogram_ids, thresholds = np.divmod(nonempty_bins, self.bins)
        slots, node_indices = np.divmod(histogram_ids, len(nodes))
        cumulative_totals = (
            np.tile(totals, len(candidates)).cumsum(axis=1).take(histogram_ids, axis=1)
        )
        right_counts = cumulative_totals - by_class.take(nonempty_bins, axis=1).cumsum(
            axis=1, dtype=np.int64
        )
        left_counts = totals.take(node_indices, axis=1) - right_counts

        purities = self._purity(left_counts) + self._purity(right_counts)
        max_purities = np.full(len(nodes), -np.inf)
        np.maximum.at(max_purities, node_indices, purities)
        has_gain = max_purities > self._purity(totals) * (1 + 1e-12)
        ties = np.flatnonzero(
            (purities == max_purities[node_indices]) & has_gain[node_indices]
        )
        split_indices, first_ties = np.unique(node_indices[ties], return_index=True)
        best = ties[first_ties]
        counts = np.vstack([left_counts[:, best], right_counts[:, best]]).T.reshape(
            -1, len(totals)
        )
        return (
            nodes[split_indices],
            candidates[slots[best], split_indices],
            thresholds[best],
            counts,
        )

    def _purity(self, counts: np.ndarray) -> np.ndarray:
        """Return weight * (1 - Gini impurity) per column of class counts; -inf if too few rows."""
        weighted = counts * np.array(self.class_weights)[:, None]
        purity = (weighted * weighted).sum(axis=0) / weighted.sum(axis=0).clip(1e-300)
        return np.where(counts.sum(axis=0) >= self.min_leaf_rows, purity, -np.inf)


def bootstrap_multiplier(seed: int) -> np.uint32:
    """Return the odd multiplier used to rehash the row keys for one tree."""
    return np.uint32(np.random.default_rng(seed).integers(2**32) | 1)


def compute_bootstrap_counts(keys: np.ndarray, multiplier: np.uint32) -> np.ndarray:
    """Return each row's count in the bootstrap sample of the tree with this ``multiplier``."""
    # An unpickled array has its own dtype object, which makes np.add.at ten times slower.
    return _take_unchecked(_POISSON_TABLE, keys * multiplier >> 16).view(np.uint32)


def _prune_inactive_rows(
    is_active: np.ndarray, rows: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter ``rows`` and their ``nodes`` to active nodes, unless most rows are already active."""
    if _are_mostly_active(is_active, nodes):
        return rows, nodes
    active = np.flatnonzero(_take_unchecked(is_active, nodes))
    return _take_unchecked(rows, active), _take_unchecked(nodes, active)


def _are_mostly_active(is_active: np.ndarray, nodes: np.ndarray) -> bool:
    """Estimate from a sample whether most rows are in active nodes. Affects performance only."""
    sample = is_active[nodes[::61]]
    return np.count_nonzero(sample) >= (1 - _MAX_INACTIVE_FRACTION) * len(sample)


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at flat ``indices`` with NumPy's fastest mode. Indices must be in range."""
    return values.take(indices, mode="wrap")
