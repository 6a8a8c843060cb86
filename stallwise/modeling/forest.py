"""Random forest training that grows all trees together, with at most one Spark job per level.

Rows are partitioned into blocks of bounded size. Tasks compute per-block histograms for each tree's
open nodes, which are shuffled by tree and summed, so every split is chosen from all rows. Counts
are integers and bootstrap samples are derived from row ids, so the trees do not depend on row
order, partitioning or the cluster.

A single block needs no aggregation, so its tasks grow the same trees to full depth in one job.

MLlib's forest does the same work row by row, and is many times slower with hundreds of deep trees.
"""

from __future__ import annotations

import itertools
import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from stallwise.modeling import trees as tree_arithmetic
from stallwise.modeling.training_set import TrainingSet, cached
from stallwise.modeling.trees import (
    ROW_BATCH_SIZE,
    TrainingBatch,
    BinnedFeatures,
    TreeRouter,
    TreeGrower,
    Tree,
)
from stallwise.sources.scratch import materialize, scratch_scope

QUANTILE_SAMPLE_ROWS = 20_000

# Rows that keep their position between levels need no cached bitmaps, so batches can be larger.
_SCORING_BATCH_SIZE = 4 * ROW_BATCH_SIZE

_ROW_FIELDS = ("keys", "class_ids", "numbers")
_PACKED_ROW_SCHEMA = ", ".join(f"{field} binary" for field in _ROW_FIELDS)
_HISTOGRAM_SCHEMA = "tree long, n_bytes long, histograms binary"
_SPLIT_FIELDS = ("nodes", "inputs", "cuts", "counts")
_SPLIT_SCHEMA = "tree long, " + ", ".join(
    f"{field} array<long>" for field in _SPLIT_FIELDS
)
_TREE_SCHEMA = "tree long, " + ", ".join(f"{field} binary" for field in Tree._fields)

# Pickle both modules by value so that the package need not be installed on executors.
cloudpickle.register_pickle_by_value(tree_arithmetic)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_bin_edges(data: TrainingSet, bins: int) -> list[list[float]]:
    """Compute edges that split each feature into at most ``bins`` bins of about equal frequency.

    Sampling only affects the bin edges; histograms still count all rows.
    """
    modulus = math.ceil(data.n_rows / QUANTILE_SAMPLE_ROWS)
    sample = data.rows.filter(xxhash64("id", lit("bins")) % modulus == 0).select(
        "point"
    )
    edges = []
    for column in _to_matrix(
        sample.toArrow()["point"].combine_chunks(), len(data.inputs)
    ).T:
        values, counts = np.unique(column, return_counts=True)
        indices = np.arange(len(values) - 1)
        if len(values) > bins:
            quantiles = np.arange(1, bins) * len(column) / bins
            indices = np.unique(
                np.interp(quantiles, counts.cumsum()[:-1], indices).round().astype(int)
            )
        edges.append((values[indices] / 2 + values[indices + 1] / 2).tolist())
    return edges


def grow_trees(
    rows: DataFrame,
    edges: list[list[float]],
    grower: TreeGrower,
    seeds: Sequence[int],
    depth: int,
    blocks: int,
) -> list[Tree]:
    """Grow one tree per seed on all training rows, partitioned into at least ``blocks`` blocks."""
    # With fewer blocks than cores, replicate each block and divide the trees among the replicas.
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_replicas = max(n_cores // blocks, 1)
    blocks = math.ceil(blocks / n_cores) * n_cores // n_replicas
    with scratch_scope(rows.sparkSession):
        binned_df = _partition_binned_rows(rows, edges, blocks, n_replicas)
        if blocks == 1:
            return _grow_in_single_pass(binned_df, grower, seeds, depth, n_replicas)
        with cached(binned_df):
            return _grow_by_level(binned_df, grower, seeds, depth, n_replicas)


def predict_probabilities(
    spark: SparkSession,
    trees: Sequence[Tree],
    edges: list[list[float]],
    class_weights: Sequence[float],
) -> Column:
    """Return the class-weighted leaf probabilities of each ``point``, averaged over the trees."""
    tree_models = []
    for tree in trees:
        # A tree with an empty bootstrap sample predicts a uniform distribution.
        weighted = (
            tree.counts * class_weights
            if tree.counts.any()
            else np.ones(tree.counts.shape)
        )
        tree_models.append((tree[:3], weighted / weighted.sum(axis=1, keepdims=True)))
    models_bc = spark.sparkContext.broadcast(tree_models)
    n_classes = len(class_weights)

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predictors = [
            (TreeRouter(Tree(*nodes)), probs) for nodes, probs in models_bc.value
        ]
        for bin_ids in _coalesce_matrices(
            _assign_bins(points, edges) for points in batches
        ):
            binned = BinnedFeatures.of(bin_ids)
            prob_sums = np.zeros((len(bin_ids), n_classes))
            for router, probs in predictors:
                _, leaves = router.leaves_of(binned, chosen=True)
                prob_sums += probs.take(leaves, axis=0)
            offsets = np.arange(len(bin_ids) + 1, dtype=np.int32) * n_classes
            yield pa.ListArray.from_arrays(offsets, prob_sums.ravel() / len(predictors))

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    return arrow_udf(predict_batches, "array<double>").asNondeterministic()("point")


def _grow_by_level(
    binned_df: DataFrame,
    grower: TreeGrower,
    seeds: Sequence[int],
    depth: int,
    n_replicas: int,
) -> list[Tree]:
    sc = binned_df.sparkSession.sparkContext
    n_classes = len(grower.class_weights)
    initial_states = [grower.sapling() for _ in seeds]
    trees = [tree for tree, _ in initial_states]
    open_nodes = {tree_id: nodes for tree_id, (_, nodes) in enumerate(initial_states)}
    n_tasks = min(sc.defaultParallelism, len(seeds))
    for _ in range(depth):
        level_bc = sc.broadcast(
            {i: (trees[i][:3], seeds[i], nodes) for i, nodes in open_nodes.items()}
        )
        splits = _find_splits(
            _compute_histograms(binned_df, level_bc, grower, n_replicas),
            level_bc,
            grower,
            n_tasks,
        ).toArrow()
        level_bc.destroy()

        open_nodes = {}
        for tree_id, *fields in zip(splits["tree"].to_pylist(), *splits.columns[1:]):
            *best_splits, counts = (field.values.to_numpy() for field in fields)
            counts = counts.reshape(-1, n_classes)
            trees[tree_id], leaves = grower.deepen(
                trees[tree_id], counts[0], *best_splits, counts[1:]
            )
            if len(leaves):
                open_nodes[tree_id] = leaves
        if not open_nodes:
            break
    return trees


def _grow_in_single_pass(
    binned_df: DataFrame,
    grower: TreeGrower,
    seeds: Sequence[int],
    depth: int,
    n_replicas: int,
) -> list[Tree]:
    def grow_partition_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        replica_id, block = _unpack_partition(batches, grower, _SCORING_BATCH_SIZE)
        for tree_id in range(replica_id, len(seeds), n_replicas) if block else ():
            fields = (
                [arr.tobytes()]
                for arr in grower.whole_tree(seeds[tree_id], depth, block)
            )
            yield pa.record_batch([[tree_id], *fields], names=["tree", *Tree._fields])

    trees = [grower.sapling()[0] for _ in seeds]
    for tree_id, *buffers in binned_df.mapInArrow(
        grow_partition_trees, _TREE_SCHEMA
    ).collect():
        *nodes, counts = (
            np.frombuffer(buf, arr.dtype) for buf, arr in zip(buffers, trees[tree_id])
        )
        trees[tree_id] = Tree(*nodes, counts.reshape(-1, len(grower.class_weights)))
    return trees


def _partition_binned_rows(
    rows: DataFrame, edges: list[list[float]], blocks: int, n_replicas: int
) -> DataFrame:
    """Bin and pack rows into batches, with one partition per block and replica (``copy``)."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, class_ids, points in (batch.columns for batch in batches):
            arrays = keys.to_numpy(), class_ids.to_numpy(), _assign_bins(points, edges)
            yield pa.record_batch(
                [[arr.tobytes()] for arr in arrays], names=_ROW_FIELDS
            )

    keyed = rows.select(F.hash("id").alias("key"), col("class_id").cast("int"), "point")
    round_robin_id = F.hash(spark_partition_id()) + monotonically_increasing_id()
    # Materialize so that each batch's block assignment is stable across task retries.
    packed = materialize(
        keyed.mapInArrow(pack_batches, _PACKED_ROW_SCHEMA).withColumn(
            "turn", round_robin_id
        )
    )
    replicated = packed.withColumn(
        "copy", expr(f"explode(sequence(0, {n_replicas - 1}))")
    )
    partition_id = expr(f"int(pmod(turn, {blocks}) * {n_replicas} + copy)")
    return replicated.repartitionById(blocks * n_replicas, partition_id)


def _unpack_partition(
    batches: Iterator[pa.RecordBatch],
    grower: TreeGrower,
    batch_size: int = ROW_BATCH_SIZE,
) -> tuple[int, list[TrainingBatch]]:
    """Return the replica id and training batches of a :func:`_partition_binned_rows` partition."""
    buffers = {name: bytearray() for name in _ROW_FIELDS}
    replica_id = 0
    for batch in batches:
        replica_id = batch["copy"][0].as_py()
        for name, buffer in buffers.items():
            for packed in batch[name]:
                buffer += packed.as_py()
    if not buffers["keys"]:
        return replica_id, []
    keys = np.frombuffer(buffers["keys"], np.uint32)
    class_ids = np.frombuffer(buffers["class_ids"], np.int32)
    bin_dtype = f"u{len(buffers['numbers']) // len(keys) // grower.n_inputs}"
    bin_ids = np.frombuffer(buffers["numbers"], bin_dtype).reshape(len(keys), -1)
    slices = (
        slice(start, start + batch_size) for start in range(0, len(keys), batch_size)
    )
    return replica_id, [grower.batch(keys[s], class_ids[s], bin_ids[s]) for s in slices]


def _compute_histograms(
    binned_df: DataFrame, level_bc: Broadcast, grower: TreeGrower, n_replicas: int
) -> DataFrame:
    """Return one histogram row per block and active tree, compressed as most counts are zero."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica_id, block = _unpack_partition(batches, grower)
        for tree_id in sorted(level_bc.value)[replica_id::n_replicas] if block else ():
            tree, seed, nodes = level_bc.value[tree_id]
            counts = grower.count(Tree(*tree), seed, nodes, block)
            compressed = pa.compress(counts.data, "zstd", asbytes=True)
            yield pa.record_batch(
                {
                    "tree": [tree_id],
                    "n_bytes": [counts.nbytes],
                    "histograms": [compressed],
                }
            )

    return binned_df.mapInArrow(count_partition, _HISTOGRAM_SCHEMA)


def _find_splits(
    histograms: DataFrame, level_bc: Broadcast, grower: TreeGrower, n_tasks: int
) -> DataFrame:
    """Find each tree's best splits. ``counts`` starts with the first open node's class counts.

    Histograms are summed incrementally, so task memory does not grow with the number of blocks.
    """

    def select_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for tree_id, tree_histograms in itertools.groupby(
            rows, lambda row: row[0].as_py()
        ):
            _, seed, nodes = level_bc.value[tree_id]
            total = np.int64(0)
            for _, n_bytes, compressed in tree_histograms:
                counts = pa.decompress(compressed.as_buffer(), n_bytes.as_py(), "zstd")
                total += np.frombuffer(counts, np.uint32)
            first_node_counts = grower.node_counts(nodes, total)[:, 0]
            *splits, counts = grower.best_splits(seed, nodes, total)
            arrays = (
                arr.astype(np.int64)
                for arr in (*splits, np.append(first_node_counts, counts))
            )
            list_arrays = (
                pa.ListArray.from_arrays([0, len(arr)], arr) for arr in arrays
            )
            yield pa.record_batch(
                [[tree_id], *list_arrays], names=["tree", *_SPLIT_FIELDS]
            )

    by_tree = histograms.repartitionById(n_tasks, col("tree").cast("int"))
    return by_tree.sortWithinPartitions("tree").mapInArrow(select_splits, _SPLIT_SCHEMA)


def _coalesce_matrices(matrices: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small matrices to amortize each tree's fixed overhead per batch."""
    pending = []
    for matrix in matrices:
        if pending and sum(map(len, pending)) + len(matrix) > ROW_BATCH_SIZE:
            yield np.concatenate(pending)
            pending = []
        pending.append(matrix)
    if pending:
        yield np.concatenate(pending)


def _assign_bins(points: pa.ListArray, edges: list[list[float]]) -> np.ndarray:
    bin_ids = np.empty(
        (len(points), len(edges)), np.min_scalar_type(max(map(len, edges)))
    )
    for feature_id, column in enumerate(_to_matrix(points, len(edges)).T):
        bin_ids[:, feature_id] = np.searchsorted(edges[feature_id], column)
    return bin_ids


def _to_matrix(points: pa.ListArray, n_features: int) -> np.ndarray:
    return points.flatten().to_numpy().reshape(-1, n_features)
