"""Distributed connected components for graphs that do not fit on one machine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from stallwise.llm.common.tasks import Columns, map_batches
from stallwise.operators.lookups import salted_join
from stallwise.sources.scratch import scratch_folder

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the smallest id in its ``component``.

    The smallest id of a component has no row. Each iteration contracts every partition's edges to
    stars, then applies pointer jumping to the parent's smallest parent, which halves long chains.
    Edges are partitioned by their larger endpoint, so the centre of a large star is not a hot key.
    """
    endpoints = [col(name).cast("bigint") for name in edges.columns]
    edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("component")
    )
    edges, count = _materialize_and_count(edges.filter("node != component"))
    edges = edges.coalesce(max(1, math.ceil(count / edges_per_task)))
    while True:
        contracted = map_batches(
            edges,
            lambda batches: _contract_to_stars(batches, edges_per_task),
            edges.schema,
        )
        stars, count = _materialize_and_count(contracted)
        if _are_disjoint(stars):
            return stars
        parents = stars.groupBy(col("node").alias("parent")).agg(
            F.min("component").alias("next")
        )
        edges = (
            salted_join(
                stars.toDF("node", "parent"), parents, ["parent"], spread_by="node"
            )
            .select("node", coalesce("next", "parent").alias("component"))
            .repartition(math.ceil(count / edges_per_task), "node")
            .sortWithinPartitions("node")
        )


def with_component(
    df: DataFrame, id_column: str, components: DataFrame, name: str
) -> DataFrame:
    """Add each row's component id as column ``name``. Rows without edges get their own id."""
    joined = df.join(components.toDF(id_column, name), id_column, "left")
    return joined.withColumn(name, coalesce(name, id_column))


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each ``left`` and ``right`` pair in place. A set's root is its smallest index."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _materialize_and_count(edges: DataFrame) -> tuple[DataFrame, int]:
    folder = scratch_folder(edges.sparkSession)
    materialized, metrics = folder.write_measured("rows", edges, count=F.count("*"))
    return materialized, metrics["count"]


def _contract_to_stars(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[Columns]:
    """Contract edges in bounded chunks, linking each node to its local component's smallest id."""

    def contract(buffer: list[pa.RecordBatch]) -> Columns:
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.concat_batches(buffer).columns]
        )
        nodes, indices = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        union_sets(roots, *indices.reshape(2, -1))
        is_child = nodes[roots] != nodes
        return {"node": nodes[is_child], "component": nodes[roots[is_child]]}

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= 2 * max_edges:
            yield contract(buffer)
            buffer = []
    if buffer:
        yield contract(buffer)


def _are_disjoint(stars: DataFrame) -> bool:
    """Check that no node has multiple parents or is both a parent and a child."""
    roles = stars.selectExpr("stack(2, node, 1, component, 0) AS (id, as_child)")
    stats = roles.groupBy("id").agg(
        F.max("as_child").alias("as_child"), F.count("*").alias("times")
    )
    return stats.filter("as_child = 1 AND times > 1").count() == 0
