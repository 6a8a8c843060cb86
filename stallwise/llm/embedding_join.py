"""Near-duplicate embedding detection using an epsilon grid order join.

Unit vectors with a cosine similarity of at least c are at most epsilon = sqrt(2 - 2c) apart, as are
their projections. Vectors are sorted by their cell in an epsilon grid over the leading principal
components. Intervals of that sequence are joined recursively, pruning pairs whose bounding boxes
are more than epsilon apart. Spark runs the recursion down to the block level, and a task runs the
rest for each block pair. Block pairs in which all vectors provably match, as in a large cluster of
near-duplicates, also skip comparison: their edge counts are derived from the block sizes.

The result is exact, but pruning depends on the data. If the vectors are spread evenly over many
dimensions, no bounding boxes are far apart and the cost is quadratic in the vectors per label.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    floor,
    lit,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stallwise.llm.common.blocks import SortedBlocks, aggregate_elementwise
from stallwise.llm.common.components import (
    connected_components,
    union_sets,
    with_component,
)
from stallwise.llm.common.ragged import parent_indices, concat_ranges, to_list_array
from stallwise.llm.common.tasks import Columns, map_batches, map_groups
from stallwise.operators.lookups import LookupTable, salted_join
from stallwise.sources.scratch import materialize, stores_result

MIN_COSINE = 0.93
GRID_DIMENSIONS = 8
# Longer vectors are truncated to this length for the grid. Cosine similarity uses the full vector.
MAX_PROJECTED_COMPONENTS = 1024
BLOCK_VECTORS = 4096
LEAF_VECTORS = 256
# Prevents floating-point error in the projections from pruning a pair exactly at the threshold.
ROUNDING_MARGIN = 1e-9


@stores_result
def embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Cluster vectors with the same ``label`` and length and cosine similarity >= ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows it matches
    directly), ``component_id`` (the smallest id in its connected component) and ``kept`` (whether
    it has that smallest id). Other input columns are ignored.

    A row never matches if its label is null, or if its ``embedding`` is null, empty, all zeros or
    has a null or non-finite element. Identical vectors, including duplicate rows, match each other
    and are deduplicated before the join. Edges are only counted; the full list is never built.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    rows = _with_family(embeddings)
    vectors = materialize(
        rows.filter("copy_key IS NOT NULL")
        .groupBy("copy_key", "family", "vector")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
    )
    edges = materialize(_grid_join(vectors.drop("copy_key"), min_cosine, block_vectors))
    degrees = (
        vectors.select("copy_key", "first_id", "copies")
        .join(
            edges.groupBy("first_id").agg(F.sum("n_links").alias("n_links")),
            "first_id",
            "left",
        )
        .withColumn("n_links", expr("coalesce(n_links, 0) + copies - 1"))
    )
    components = connected_components(edges.select("first_id", "root_id"))
    clustered = with_component(degrees, "first_id", components, "component_id")
    component_id = coalesce("component_id", "vec_id")
    keys = materialize(rows.select("vec_id", "copy_key"))
    return salted_join(
        keys, clustered.filter("n_links > 0"), ["copy_key"], "vec_id"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _with_family(embeddings: DataFrame) -> DataFrame:
    """Add the ``family`` blocking key and the ``copy_key`` deduplication key (null if invalid)."""
    is_valid = expr(
        "family IS NOT NULL AND exists(vector, x -> x != 0) "
        "AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    hash_parts = (F.hex(xxhash64(lit(seed), "family", "vector")) for seed in (1, 2))
    return embeddings.select(
        col("vec_id").cast("bigint"),
        expr("concat(array_size(embedding), ':', string(label))").alias("family"),
        col("embedding").alias("vector"),
    ).withColumn("copy_key", when(is_valid, concat_ws(":", *hash_parts)))


def _grid_join(vectors: DataFrame, min_cosine: float, block_vectors: int) -> DataFrame:
    """Return ``n_links`` and a connected ``root_id`` for each matched vector, per block pair."""
    squared_epsilon = 2 - 2 * min_cosine + ROUNDING_MARGIN
    mean, axes = _compute_principal_axes(vectors)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            points = (_normalize_vectors(batch["vector"], len(mean)) - mean) @ axes
            point = to_list_array(
                points.ravel(), np.arange(len(batch) + 1) * GRID_DIMENSIONS
            )
            yield dict(zip(batch.schema.names, batch.columns), point=point)

    schema = vectors.withColumn("point", lit(None).cast("array<double>")).schema
    cell = transform("point", lambda x: floor(x / math.sqrt(squared_epsilon)))
    projected = map_batches(vectors, project, schema).withColumn("cell", cell)
    blocks = SortedBlocks.of(
        projected, ["cell", "point", "first_id"], lit(1), block_vectors
    )

    def box_corner(agg_func: str) -> Column:
        return array(
            *(expr(f"{agg_func}(point[{axis}])") for axis in range(GRID_DIMENSIONS))
        )

    boxes = blocks.rows.groupBy("block").agg(
        F.min("family").alias("first_family"),
        F.max("family").alias("last_family"),
        box_corner("min").alias("low"),
        box_corner("max").alias("high"),
    )
    balls = _compute_bounding_balls(blocks, boxes, squared_epsilon)
    squared_gap = " + ".join(
        f"pow(greatest(a.low[{axis}] - b.high[{axis}], b.low[{axis}] - a.high[{axis}], 0), 2)"
        for axis in range(GRID_DIMENSIONS)
    )
    aggregations = {
        "low": aggregate_elementwise("low", "least(x, y)"),
        "high": aggregate_elementwise("high", "greatest(x, y)"),
    }
    pairs = blocks.traverse(
        boxes, aggregations, f"{squared_gap} <= double('{squared_epsilon!r}')"
    )

    def compare_blocks(candidate_pairs: DataFrame) -> DataFrame:
        return map_groups(
            blocks.meetings(candidate_pairs).drop("cell"),
            ["one", "other"],
            functools.partial(_join_blocks, min_cosine, squared_epsilon),
            "first_id bigint, n_links bigint, root_id bigint",
        )

    if balls.isEmpty():
        return compare_blocks(pairs)
    fully_connected = _find_fully_connected_pairs(pairs, balls, min_cosine)
    verified = compare_blocks(
        pairs.join(fully_connected, ["one", "other"], "left_anti")
    )
    return verified.unionByName(_count_edges(blocks, fully_connected))


def _compute_bounding_balls(
    blocks: SortedBlocks, boxes: DataFrame, squared_epsilon: float
) -> DataFrame:
    """Compute a full-dimensional bounding ball for each single-family block with a small box."""
    squared_side = array_max(
        zip_with("low", "high", lambda low, high: (high - low) ** 2)
    )
    small_boxes = boxes.filter("first_family = last_family").filter(
        squared_side <= squared_epsilon
    )

    def compute_ball(block: pa.Table) -> Columns:
        vectors = block["vector"].combine_chunks()
        unit_vectors = _normalize_vectors(vectors, len(vectors[0]))
        centroid = unit_vectors.mean(axis=0)
        return {
            "block": block["block"][:1],
            "centre": [centroid],
            "radius": [np.linalg.norm(unit_vectors - centroid, axis=1).max()],
            "copies": [block["copies"].to_numpy().sum()],
            "first_id": [block["first_id"].to_numpy().min()],
        }

    rows = blocks.rows.join(
        LookupTable.of(small_boxes.select("block"), ["block"]).joinable, "block"
    )
    schema = "block bigint, centre array<double>, radius double, copies bigint, first_id bigint"
    vector_rows = rows.select("block", "vector", "copies", "first_id")
    return materialize(map_groups(vector_rows, ["block"], compute_ball, schema))


def _find_fully_connected_pairs(
    pairs: DataFrame, balls: DataFrame, min_cosine: float
) -> DataFrame:
    """Find pairs of distinct blocks whose balls ``a`` and ``b`` have max distance below epsilon."""
    ball_structs = balls.select(
        "block", struct("centre", "radius", "copies", "first_id")
    ).hint("merge")
    squared_diffs = zip_with("a.centre", "b.centre", lambda x, y: (x - y) ** 2)
    centroid_distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    max_distance = centroid_distance + col("a.radius") + col("b.radius")
    return materialize(
        pairs.filter("one < other")
        .join(ball_structs.toDF("one", "a"), "one")
        .join(ball_structs.toDF("other", "b"), "other")
        .filter(max_distance**2 <= 2 - 2 * min_cosine - ROUNDING_MARGIN)
        .select(
            "one",
            "other",
            *(col(side).dropFields("centre").alias(side) for side in "ab"),
        )
    )


def _count_edges(blocks: SortedBlocks, fully_connected: DataFrame) -> DataFrame:
    """Derive join results for fully connected blocks, with one row per vector and per pair."""
    neighbor_stats = (
        fully_connected.selectExpr("stack(2, one, b, other, a) AS (block, partner)")
        .groupBy("block")
        .agg(
            F.sum("partner.copies").alias("n_links"),
            F.min("partner.first_id").alias("root_id"),
        )
    )
    edge_counts = blocks.rows.join(neighbor_stats, "block").select(
        "first_id", "n_links", "root_id"
    )
    return edge_counts.union(fully_connected.select("a.first_id", lit(0), "b.first_id"))


def _normalize_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalize the vectors in double precision, then truncate or zero-pad to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(float)
    row_idx = parent_indices(lengths)
    col_idx = concat_ranges(0, lengths)
    values /= np.maximum.reduceat(np.abs(values), np.flatnonzero(col_idx == 0))[row_idx]
    values /= np.sqrt(np.bincount(row_idx, values**2))[row_idx]
    matrix = np.zeros((len(vectors), width))
    in_bounds = col_idx < width
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = values[in_bounds]
    return matrix


def _compute_principal_axes(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean of the unit vectors and their leading principal axes (PCA) as columns."""
    max_length = vectors.agg(F.max(array_size("vector"))).first()[0] or 0
    width = min(max(max_length, GRID_DIMENSIONS), MAX_PROJECTED_COMPONENTS)

    def compute_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        gram = np.zeros((width + 1, width + 1))
        for batch in batches:
            augmented = np.column_stack(
                [_normalize_vectors(batch["vector"], width), np.ones(len(batch))]
            )
            gram += augmented.T @ augmented
        yield {"entry": np.flatnonzero(gram), "total": gram[gram != 0]}

    partial_sums = map_batches(
        vectors.select("vector"), compute_gram, "entry int, total double"
    )
    totals = partial_sums.groupBy("entry").agg(F.sum("total").alias("total")).toArrow()
    moments = np.zeros((width + 1, width + 1))
    moments.flat[totals["entry"].to_numpy()] = totals["total"].to_numpy()
    moments /= max(moments[-1, -1], 1)
    mean = moments[-1, :-1]
    _, axes = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))
    return mean, axes[:, ::-1][:, :GRID_DIMENSIONS].copy()


def iter_candidate_intervals(
    points: np.ndarray,
    families: np.ndarray,
    left: slice,
    right: slice,
    squared_epsilon: float,
) -> Iterator[tuple[slice, slice]]:
    """Yield leaf interval pairs that may contain matches. ``left`` must not follow ``right``."""
    if families[left.stop - 1] < families[right.start]:
        return
    a, b = points[left], points[right]
    gaps = np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0))
    if np.sum(np.maximum(gaps, 0) ** 2) > squared_epsilon:
        return
    if max(len(a), len(b)) <= LEAF_VECTORS:
        yield left, right
        return
    for sub_left, sub_right in itertools.product(
        _bisect_interval(left), _bisect_interval(right)
    ):
        if sub_left.start <= sub_right.start:
            yield from iter_candidate_intervals(
                points, families, sub_left, sub_right, squared_epsilon
            )


def _bisect_interval(interval: slice) -> list[slice]:
    if interval.stop - interval.start <= LEAF_VECTORS:
        return [interval]
    middle = (interval.start + interval.stop) // 2
    return [slice(interval.start, middle), slice(middle, interval.stop)]


def _join_blocks(
    min_cosine: float, squared_epsilon: float, meeting: pa.Table
) -> Columns:
    (rows,) = meeting.sort_by("position").combine_chunks().to_batches()
    unit_vectors = _normalize_vectors(
        rows["vector"], rows["vector"].value_lengths().to_numpy().max()
    )
    points = rows["point"].flatten().to_numpy().reshape(len(rows), -1)
    families = rows["family"].dictionary_encode().indices.to_numpy()
    n_copies = rows["copies"].to_numpy()
    block_ids = rows["block"].to_numpy()
    left_block = slice(0, np.searchsorted(block_ids, block_ids[0], "right"))
    right_block = slice(np.searchsorted(block_ids, block_ids[-1]), len(rows))

    degrees = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for left, right in iter_candidate_intervals(
        points, families, left_block, right_block, squared_epsilon
    ):
        adjacency = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        adjacency &= families[left, None] == families[right]
        if left == right:
            adjacency = np.triu(adjacency, 1)
        if adjacency.any():
            degrees[left] += adjacency @ n_copies[right]
            degrees[right] += n_copies[left] @ adjacency
            left_idx, right_idx = np.nonzero(
                adjacency & (roots[left, None] != roots[right])
            )
            union_sets(roots, left_idx + left.start, right_idx + right.start)
    matched_idx = np.flatnonzero(degrees)
    return {
        "first_id": rows["first_id"].take(matched_idx),
        "n_links": degrees[matched_idx],
        "root_id": rows["first_id"].take(roots[matched_idx]),
    }
