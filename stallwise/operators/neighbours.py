"""A k-nearest-neighbour (kNN) join that avoids a cross join.

Points are partitioned into spatial cells. Each query first searches its home cell, which gives
an upper bound on the distance to its neighbours. It is then replicated only to the other cells
whose bounding box lies within that search radius, so the result is exact. This is the two-phase
scheme of Lu et al., "Efficient processing of k nearest neighbor joins using MapReduce"
(VLDB 2012), with bounding boxes in place of Voronoi cells.

The cell tree is shipped to every task, so the number of cells is capped. Each skewed cell is
split into spatial *shards* by its own tree, stored in a table. Queries prune shards the same way
they prune cells.

Within the join, each point's doubles are packed into one binary value. Spark stores, compares and
transfers binary values as a whole, whereas it processes arrays element by element.
"""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    get,
    lit,
    sort_array,
    xxhash64,
)

from stallwise.operators import cell_tree
from stallwise.operators.cell_tree import CellTree, find_nearest_neighbours
from stallwise.operators.firsts import with_hash_prefix, top_per_key
from stallwise.operators.lookups import LookupTable
from stallwise.sources.scratch import materialize

TARGET_CELL_ROWS = 200_000
MAX_CELLS = 16_384
SAMPLE_ROWS_PER_CELL = 32
MAX_POINTS_PER_TASK = 500_000
MAX_QUERIES_PER_TASK = 100_000

_NEIGHBOURS_TYPE = "array<struct<distance:double,id:string,tag:int>>"
_TREE_SCHEMA = "cell int, tree binary"
_BOUNDING_BOX_SCHEMA = "lows array<double>, highs array<double>, n_points long"

# Pickle both modules with the task closure, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(cell_tree)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

type Destinations = Iterable[tuple[int, np.ndarray]]


@dataclass(frozen=True)
class SkewedCells:
    """The ``cells`` with too many points for one task, and their materialized shard ``trees``."""

    cells: frozenset[int]
    trees: DataFrame | None = None

    @classmethod
    def split(cls, points: DataFrame, cells: frozenset[int]) -> SkewedCells:
        """Build each cell's shard tree on an executor, from a sample of the cell's points."""
        if not cells:
            return cls(cells)
        sample_modulus = math.ceil(MAX_POINTS_PER_TASK / SAMPLE_ROWS_PER_CELL)
        samples_per_shard = MAX_POINTS_PER_TASK // sample_modulus

        def build_shard_tree(sample: pa.Table) -> pa.Table:
            sample_points = _to_matrix(sample.sort_by("id")["point"].combine_chunks())
            return _serialize_tree(
                sample, CellTree.grow(sample_points, samples_per_shard)
            )

        is_sampled = xxhash64("id", lit("shards")) % sample_modulus == 0
        samples = points.filter(col("cell").isin(*cells) & is_sampled).groupBy("cell")
        return cls(
            cells, materialize(samples.applyInArrow(build_shard_tree, _TREE_SCHEMA))
        )

    def with_boxes(self, points: DataFrame, n_dims: int) -> SkewedCells:
        """Return a copy whose trees include the bounding boxes of their shards."""

        def add_boxes(boxes: pa.Table, tree_table: pa.Table) -> pa.Table:
            rows = zip(
                *(boxes[name].to_pylist() for name in ("shard", "lows", "highs"))
            )
            return _serialize_tree(
                boxes, _deserialize_tree(tree_table).with_boxes(rows)
            )

        boxes = _compute_bounding_boxes(
            points.filter(self._holds_row()), ["cell", "shard"], n_dims
        )
        cogrouped = boxes.groupBy("cell").cogroup(self.trees.groupBy("cell"))
        return SkewedCells(
            self.cells, materialize(cogrouped.applyInArrow(add_boxes, _TREE_SCHEMA))
        )

    def send(
        self,
        rows: DataFrame,
        router: Callable[[CellTree, pa.RecordBatch], Destinations],
    ) -> DataFrame:
        """Replicate each row to every ``shard`` chosen by ``router``. Non-skewed cells use 0."""
        if not self.cells:
            return rows.withColumn("shard", lit(0))

        def route_chunk(chunk: pa.Table, tree_table: pa.Table) -> pa.Table:
            tree = _deserialize_tree(tree_table)
            batches = chunk.drop_columns("chunk").to_batches()
            routed = [
                part
                for batch in batches
                for part in _replicate_rows(batch, "shard", router(tree, batch))
            ]
            return pa.Table.from_batches(routed) if routed else pa.table({})

        rows = materialize(rows)
        non_skewed = rows.filter(~self._holds_row()).withColumn("shard", lit(0))
        row_groups, tree_groups = _group_in_chunks(
            rows.filter(self._holds_row()), self.trees, ["cell"]
        )
        return non_skewed.unionByName(
            row_groups.cogroup(tree_groups).applyInArrow(route_chunk, non_skewed.schema)
        )

    def _holds_row(self) -> Column:
        return col("cell").isin(*self.cells)


@dataclass(frozen=True)
class NeighbourIndex:
    """A spatial index over materialized points for finding ``count`` neighbours per query.

    Only the cell tree and the set of skewed cells are held in memory. Both are bounded by the
    size of the sample used to build the tree, regardless of the number of points.
    """

    points: DataFrame
    tree: CellTree
    crowded: SkewedCells
    count: int

    @classmethod
    def build(cls, points: DataFrame, count: int) -> NeighbourIndex:
        """Index materialized rows with a unique string ``id``, int ``tag`` and finite ``point``.

        Among duplicate points, only the ``count`` lowest ids can ever be neighbours, so only
        those are indexed. The packed ``points`` of another index are also accepted as is.
        """
        is_packed = ("point", "binary") in points.dtypes
        n_dims_expr = expr(
            "octet_length(point) DIV 8" if is_packed else "array_size(point)"
        )
        n_points, n_dims = points.agg(F.count("*"), F.max(n_dims_expr)).collect()[0]
        if not n_points:
            raise ValueError("A neighbour index needs at least one point")
        tree = _tree_from_sample(points, n_points)
        packed = _with_cell(points.select("id", "tag", "point"), tree)
        indexed = materialize(
            top_per_key(packed, with_hash_prefix("point"), ["id"], count).drop(
                "position"
            )
        )

        cell_boxes = _compute_bounding_boxes(indexed, ["cell"], n_dims).collect()
        skewed_ids = frozenset(
            cell for cell, _, _, n_rows in cell_boxes if n_rows > MAX_POINTS_PER_TASK
        )
        skewed = SkewedCells.split(indexed, skewed_ids)
        indexed = skewed.send(indexed, _route_to_shards)
        if skewed_ids:
            indexed = materialize(indexed)
            skewed = skewed.with_boxes(indexed, n_dims)
        return cls(
            indexed, tree.with_boxes(row[:3] for row in cell_boxes), skewed, count
        )

    def search(self, queries: DataFrame, tolerance: float = 0) -> DataFrame:
        """Return the ``id`` and ``neighbours`` of each query, given a unique ``id`` and ``point``.

        A neighbour is a struct of squared ``distance``, ``id`` and ``tag``. Neighbours are sorted
        by distance, then id. A ``tolerance`` above 0 searches fewer cells, and the n-th neighbour
        may then be up to ``1 + tolerance`` times as far as the true n-th.
        """
        stretch = (1 + tolerance) ** 2
        home_queries = _with_cell(queries.select("id", "point"), self.tree)
        home_queries = self.crowded.send(home_queries, _route_to_shards).withColumn(
            "reach", lit(math.inf)
        )
        home_results = materialize(self._visit(home_queries, stretch))
        remote_results = self._visit(self._onward(home_results, stretch), stretch)

        # Most neighbours are in the home shard, so only the others are exploded and ranked.
        candidates = remote_results.select(
            "id", explode("neighbours").alias("neighbour")
        )
        top_candidates = top_per_key(candidates, ["id"], ["neighbour"], self.count)
        combined = home_results.select("id", "neighbours").union(
            top_candidates.select("id", array("neighbour"))
        )
        ranked = sort_array(flatten(collect_list("neighbours")))
        return combined.groupBy("id").agg(
            F.slice(ranked, 1, self.count).alias("neighbours")
        )

    def _onward(self, home_results: DataFrame, stretch: float) -> DataFrame:
        """Return one row per query and unsearched shard within the query's search radius."""
        tree, skewed_ids = self.tree, self.crowded.cells

        def route_within_radius(
            search_tree: CellTree, batch: pa.RecordBatch
        ) -> Destinations:
            return search_tree.near(
                _to_matrix(batch["point"]), batch["reach"].to_numpy(), stretch
            )

        def fan_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                home_cells = batch["home"].to_numpy()
                unsearched = (
                    (
                        cell,
                        (
                            indices
                            if cell in skewed_ids
                            else indices[home_cells[indices] != cell]
                        ),
                    )
                    for cell, indices in route_within_radius(tree, batch)
                )
                yield from _replicate_rows(batch, "cell", unsearched)

        squared_radius = coalesce(
            get("neighbours", self.count - 1)["distance"], lit(math.inf)
        )
        queries = home_results.select("id", "point", squared_radius, "cell", "shard")
        queries = queries.toDF("id", "point", "reach", "home", "home_shard")
        by_cell = queries.mapInArrow(fan_out, queries.withColumn("cell", lit(0)).schema)
        return self.crowded.send(by_cell, route_within_radius).filter(
            "cell != home OR shard != home_shard"
        )

    def _visit(self, routed_queries: DataFrame, stretch: float) -> DataFrame:
        """Search each query's ``shard`` by cogrouping its points with each chunk of queries."""
        routed_queries = materialize(
            routed_queries.select("cell", "shard", "id", "point", "reach")
        )
        query_groups, point_groups = _group_in_chunks(
            routed_queries, self.points, ["cell", "shard"]
        )
        count = self.count
        return query_groups.cogroup(point_groups).applyInArrow(
            lambda queries, points: _search_task(queries, points, count, stretch),
            f"id string, point binary, cell int, shard int, neighbours {_NEIGHBOURS_TYPE}",
        )


def _group_in_chunks(
    probe_df: DataFrame, build_df: DataFrame, key: list[str]
) -> tuple[GroupedData, GroupedData]:
    """Salt materialized ``probe_df`` into bounded groups per key; replicate ``build_df`` to each."""
    n_chunks = ceil(F.count("*") / MAX_QUERIES_PER_TASK).alias("chunks")
    chunk_counts = LookupTable.of(probe_df.groupBy(*key).agg(n_chunks), key).joinable
    salt = expr("pmod(xxhash64(id), chunks)")
    all_salts = expr("explode(sequence(0, chunks - 1))")
    return tuple(
        df.join(chunk_counts, key)
        .select(*df.columns, chunk.alias("chunk"))
        .groupBy(*key, "chunk")
        for df, chunk in ((probe_df, salt), (build_df, all_salts))
    )


def _route_to_shards(tree: CellTree, batch: pa.RecordBatch) -> Destinations:
    return tree.route(_to_matrix(batch["point"]))


def _serialize_tree(cell_rows: pa.Table, tree: CellTree) -> pa.Table:
    serialized = pickle.dumps((tree.splits, tree.boxes))
    return pa.table({"cell": cell_rows["cell"][:1], "tree": [serialized]})


def _deserialize_tree(tree_table: pa.Table) -> CellTree:
    """Load a tree written by :func:`_serialize_tree`. A cell with an empty sample has one shard."""
    return (
        CellTree(*pickle.loads(tree_table["tree"][0].as_py()))
        if len(tree_table)
        else CellTree({})
    )


def _tree_from_sample(points: DataFrame, n_points: int) -> CellTree:
    """Build a tree of similarly sized cells. Sampling only sets boundaries; no point is dropped."""
    n_cells = min(
        MAX_CELLS, max(math.sqrt(n_points) / 16, n_points / TARGET_CELL_ROWS, 1)
    )
    sample_modulus = math.ceil(n_points / (n_cells * SAMPLE_ROWS_PER_CELL))
    sample = points.filter(xxhash64("id", lit("cells")) % sample_modulus == 0).select(
        "id", "point"
    )
    sample_points = sample.toArrow().sort_by("id")["point"].combine_chunks()
    return CellTree.grow(_to_matrix(sample_points), SAMPLE_ROWS_PER_CELL)


def _with_cell(rows: DataFrame, tree: CellTree) -> DataFrame:
    """Pack the ``point`` of each row and add its ``cell``."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            points = _to_matrix(batch["point"])
            packed = batch.drop_columns("point").append_column(
                "point", _pack_points(points)
            )
            yield from _replicate_rows(packed, "cell", tree.route(points))

    output_template = rows.drop("point").selectExpr(
        "*", "binary(NULL) AS point", "0 AS cell"
    )
    return rows.mapInArrow(assign_cells, output_template.schema)


def _compute_bounding_boxes(
    points: DataFrame, key: list[str], n_dims: int
) -> DataFrame:
    """Compute the bounding box (``lows``, ``highs``) and point count (``n_points``) per key."""

    def compute_partial_boxes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            batch = batch.sort_by([(name, "ascending") for name in key])
            keys = [batch[name].to_numpy() for name in key]
            matrix = _to_matrix(batch["point"])
            group_starts = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
            boxes = batch.select(key).take(group_starts)
            for name, ufunc in (("lows", np.minimum), ("highs", np.maximum)):
                boxes = boxes.append_column(
                    name, pa.array(list(ufunc.reduceat(matrix, group_starts)))
                )
            yield boxes.append_column(
                "n_points", pa.array(np.diff(group_starts, append=len(batch)))
            )

    schema = "".join(f"{name} int, " for name in key) + _BOUNDING_BOX_SCHEMA
    bound_exprs = [
        expr(
            f"array({', '.join(f'{agg}({name}[{axis}])' for axis in range(n_dims))}) AS {name}"
        )
        for agg, name in (("min", "lows"), ("max", "highs"))
    ]
    partial_boxes = points.select(*key, "point").mapInArrow(
        compute_partial_boxes, schema
    )
    return partial_boxes.groupBy(*key).agg(
        *bound_exprs, F.sum("n_points").alias("n_points")
    )


def _replicate_rows(
    batch: pa.RecordBatch, column: str, destinations: Destinations
) -> Iterator[pa.RecordBatch]:
    """Replicate rows to their destination cells or shards, in batches no larger than the input."""
    if not (destinations := list(destinations)):
        return
    row_indices = np.concatenate([indices for _, indices in destinations])
    cells = np.concatenate(
        [np.full(len(indices), cell, np.int32) for cell, indices in destinations]
    )
    for start in range(0, len(row_indices), len(batch)):
        part = slice(start, start + len(batch))
        yield batch.take(row_indices[part]).append_column(column, pa.array(cells[part]))


def _search_task(
    queries: pa.Table, points: pa.Table, count: int, stretch: float
) -> pa.Table:
    query_indices, point_indices, distances = (
        np.empty(0, dtype=int),
        np.empty(0, dtype=int),
        np.empty(0),
    )
    points = points.sort_by("id")
    if len(queries) and len(points):
        matrices = (
            _to_matrix(table["point"].combine_chunks()) for table in (points, queries)
        )
        query_indices, point_indices, distances = find_nearest_neighbours(
            *matrices, queries["reach"].to_numpy(), count, stretch
        )
    neighbour_fields = [
        points[name].combine_chunks().take(point_indices) for name in ("id", "tag")
    ]
    neighbours = pa.ListArray.from_arrays(
        np.searchsorted(query_indices, np.arange(len(queries) + 1)).astype(np.int32),
        pa.StructArray.from_arrays(
            [distances, *neighbour_fields], ["distance", "id", "tag"]
        ),
    )
    return queries.select(["id", "point", "cell", "shard"]).append_column(
        "neighbours", neighbours
    )


def _pack_points(points: np.ndarray) -> pa.BinaryArray:
    # Adding zero normalizes -0.0 to 0.0, so that equal points have equal bytes.
    buffer = pa.py_buffer(np.add(points, 0.0, dtype=float).tobytes())
    binary_type = pa.binary(buffer.size // len(points))
    return pa.Array.from_buffers(binary_type, len(points), [None, buffer]).cast(
        pa.binary()
    )


def _to_matrix(points: pa.ListArray | pa.BinaryArray) -> np.ndarray:
    """Convert packed or list-typed points to a matrix with one row per point."""
    if not len(points):
        return np.empty((0, 0))
    if pa.types.is_list(points.type):
        return points.flatten().to_numpy().reshape(len(points), -1)
    byte_width = points[0].as_buffer().size
    fixed_size = points.cast(pa.binary(byte_width))
    return np.ndarray(
        (len(points), byte_width // 8),
        float,
        fixed_size.buffers()[1],
        fixed_size.offset * byte_width,
    )
