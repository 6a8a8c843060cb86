"""A k-d tree and helpers shared by nearest neighbour search tasks. All distances are squared."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np

LEAF_ROWS = 512
QUERY_BATCH = 512
_SPLIT_SAMPLE_ROWS = 1024

# Well above the floating-point error of a distance, so that rounding never drops a tie.
_TOLERANCE = 1e-12


@dataclass
class CellTree:
    """A k-d tree that partitions space into cells. Nodes not in ``splits`` are leaf cells."""

    splits: dict[int, tuple[int, float, int, int]]
    boxes: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    @classmethod
    def grow(cls, points: np.ndarray, max_cell_rows: int) -> CellTree:
        """Split until each cell has at most ``max_cell_rows`` points, or only identical points."""
        splits, stack = {}, [(0, points)]
        while stack:
            node, node_points = stack.pop()
            if len(node_points) <= max_cell_rows:
                continue
            axis, threshold = _find_best_split(
                node_points[:: len(node_points) // _SPLIT_SAMPLE_ROWS + 1]
            )
            is_left = node_points[:, axis] <= threshold
            if is_left.any() and not is_left.all():
                left = 2 * len(splits) + 1
                right = 2 * len(splits) + 2
                splits[node] = (axis, threshold, left, right)
                stack += [(left, node_points[is_left]), (right, node_points[~is_left])]
        return cls(splits)

    def with_boxes(
        self, cell_boxes: Iterable[tuple[int, np.ndarray, np.ndarray]]
    ) -> CellTree:
        """Return a tree with bounding boxes built from each non-empty (cell, lows, highs)."""
        boxes = {
            cell: (np.asarray(lows), np.asarray(highs))
            for cell, lows, highs in cell_boxes
        }
        for node in sorted(self.splits, reverse=True):
            if child_boxes := [
                boxes[child] for child in self.splits[node][2:] if child in boxes
            ]:
                lows, highs = zip(*child_boxes)
                boxes[node] = (np.min(lows, axis=0), np.max(highs, axis=0))
        return CellTree(self.splits, boxes)

    def route(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (cell, point indices) for each cell that contains any of ``points``."""
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if len(indices) and node in self.splits:
                axis, threshold, left, right = self.splits[node]
                is_left = points[indices, axis] <= threshold
                stack += [(left, indices[is_left]), (right, indices[~is_left])]
            elif len(indices):
                yield node, indices

    def near(
        self, points: np.ndarray, radii: np.ndarray, stretch: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of the points whose search ``radii`` overlap it.

        The distance to a cell's bounding box is multiplied by ``stretch`` before the comparison.
        """
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if node not in self.boxes:
                continue
            candidates = points[indices]
            deltas = candidates - np.clip(candidates, *self.boxes[node])
            distances = np.einsum("ij,ij->i", deltas, deltas) * (stretch - _TOLERANCE)
            indices = indices[distances <= radii[indices]]
            if len(indices) and node in self.splits:
                stack += [(child, indices) for child in self.splits[node][2:]]
            elif len(indices):
                yield node, indices


def find_nearest_neighbours(
    points: np.ndarray,
    queries: np.ndarray,
    radii: np.ndarray,
    count: int,
    stretch: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find up to ``count`` nearest points within each query's radius; ties go to the lower index.

    Returns query indices, point indices and distances, sorted by query and then by distance.
    """
    tree = CellTree.grow(points, LEAF_ROWS)
    leaves = dict(tree.route(points))
    tree = tree.with_boxes(
        (n, points[i].min(0), points[i].max(0)) for n, i in leaves.items()
    )
    radii, query_leaves = radii.copy(), np.empty(len(queries), dtype=int)
    matches = [(np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0))]

    def search_leaf(leaf: int, leaf_queries: np.ndarray) -> None:
        for start in range(0, len(leaf_queries), QUERY_BATCH):
            batch = leaf_queries[start : start + QUERY_BATCH]
            leaf_points = leaves[leaf]
            radii[batch], pairs = _find_candidates(
                points[leaf_points], queries[batch], radii[batch], count
            )
            query_idx = batch[pairs[0]]
            point_idx = leaf_points[pairs[1]]
            # Sum strictly in axis order, so that equal distances are bitwise identical.
            matches.append(
                (
                    query_idx,
                    point_idx,
                    sum(((queries[query_idx] - points[point_idx]) ** 2).T),
                )
            )

    for leaf, leaf_queries in tree.route(queries):
        query_leaves[leaf_queries] = leaf
        search_leaf(leaf, leaf_queries)
    for leaf, leaf_queries in tree.near(queries, radii, stretch):
        search_leaf(leaf, leaf_queries[query_leaves[leaf_queries] != leaf])

    query_idx, point_idx, distances = map(np.concatenate, zip(*matches))
    order = np.lexsort((point_idx, distances, query_idx))
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
        < count
    ]
    return query_idx[top_k], point_idx[top_k], distances[top_k]


def _find_best_split(points: np.ndarray) -> tuple[int, float]:
    """Return the split axis and its mean, favouring a wide spread or a large gap around the mean.

    Few neighbourhoods span an empty gap, such as the one between an indicator's 0 and 1.
    """
    means = points.mean(axis=0)
    is_left = points <= means
    right_min = np.where(is_left, points.max(axis=0), points).min(axis=0)
    left_max = np.where(is_left, points, points.min(axis=0)).max(axis=0)
    balance = 4 * is_left.var(axis=0)
    scores = np.abs(points - means).mean(axis=0) + (right_min - left_max) * balance
    axis = int(scores.argmax())
    return axis, float(means[axis])


def _find_candidates(
    points: np.ndarray, queries: np.ndarray, radii: np.ndarray, count: int
) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Return tightened radii and the (query, point) pairs within them, using a matrix product."""
    point_norms = (points**2).sum(axis=1)
    query_norms = (queries**2).sum(axis=1)
    margin = _TOLERANCE * (query_norms + point_norms.max())
    partial_distances = queries @ (-2 * points.T)
    partial_distances += point_norms
    is_candidate = partial_distances <= (radii + margin - query_norms)[:, None]

    saturated_idx = np.flatnonzero(np.count_nonzero(is_candidate, axis=1) >= count)
    if len(saturated_idx):
        kth_bounds = (
            np.partition(partial_distances[saturated_idx], count - 1, axis=1)[
                :, count - 1
            ]
            + 2 * margin[saturated_idx]
        )
        is_candidate[saturated_idx] &= (
            partial_distances[saturated_idx] <= kth_bounds[:, None]
        )
        radii[saturated_idx] = np.minimum(
            radii[saturated_idx], kth_bounds + query_norms[saturated_idx]
        )
    return radii, np.nonzero(is_candidate)
