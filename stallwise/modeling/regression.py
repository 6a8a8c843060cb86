"""Multinomial logistic regression by Newton's method, with one Spark aggregation per iteration.

On these strongly correlated features MLlib's L-BFGS needs several hundred passes over the data,
and its result depends on task completion order. With a few dozen features the exact Hessian is
cheap to aggregate. Newton's method then converges to the optimum in about a dozen passes, so every
run produces the same weights. On large datasets it warm-starts from a fit on a bounded sample,
which saves most of the passes and converges to the same weights.
"""

from __future__ import annotations

import itertools
import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from stallwise.modeling.training_set import TrainingSet, cached, softmax_column
from stallwise.sources.folders import Folder

# Convergence threshold on the predicted relative decrease of the objective.
TOLERANCE = 1e-10

# Spark caches and transfers thousands of rows per batch, so packed rows must stay small.
POINTS_PER_MATRIX = 32
# With more partitions than this, partial sums are pre-aggregated in this many tasks.
MAX_PARTIAL_SUMS = 32
# Approximate sample size for the warm start. The final weights are fitted on all rows.
WARM_START_SAMPLE_ROWS = 20_000

_POINT_BATCH_SIZE = 2048
_FILE_NAME = "weights.json"

# Ship this module's code in the task closure, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The log loss, and its gradient and Hessian with respect to the flattened weights.
type Derivatives = tuple[float, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LogisticRegression:
    """A fitted model that stores, per class, the feature weights followed by the intercept.

    The weights minimize the total log loss plus an L2 penalty of half the sum of squared feature
    weights. Intercepts are only defined up to a shared constant, so they are set to sum to zero.
    """

    weights: list[list[float]]

    @classmethod
    def fit(cls, data: TrainingSet, max_iterations: int = 2000) -> LogisticRegression:
        """Fit the model on all rows, packing them once for reuse across iterations."""
        initial_weights = _starting_weights(data, max_iterations)
        with cached(_pack_rows(data.rows)) as packed_df:
            partitions = packed_df.rdd.getNumPartitions()
            fitted_weights = _minimize(
                lambda weights: _sum_derivatives(packed_df, weights, partitions),
                initial_weights,
                max_iterations,
                loss_at_zero=data.n_rows * math.log(len(data.classes)),
            )
        return cls(fitted_weights.tolist())

    @classmethod
    def load(cls, folder: Folder) -> LogisticRegression:
        """Load a model written by :meth:`save`."""
        return cls(folder.read_json(_FILE_NAME))

    def save(self, folder: Folder) -> None:
        """Write ``weights.json``."""
        folder.write_json(_FILE_NAME, self.weights)

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        """Add a ``probabilities`` column with the softmax of the class scores."""
        *weights, intercepts = np.array(self.weights).T[:, :, None]

        def compute_scores(features: np.ndarray) -> np.ndarray:
            return (
                sum(weight * values for weight, values in zip(weights, features))
                + intercepts
            )

        return rows.withColumn(
            "probabilities", softmax_column(compute_scores, len(weights))
        )


def _starting_weights(data: TrainingSet, max_iterations: int) -> np.ndarray:
    """Return zeros for small datasets, else a fit on a stratified sample weighted by class size."""
    zeros = np.zeros((len(data.classes), len(data.inputs) + 1))
    if data.n_rows <= WARM_START_SAMPLE_ROWS:
        return zeros
    downsample_factors = [
        math.ceil(max(n_rows, 1) * len(zeros) / WARM_START_SAMPLE_ROWS)
        for n_rows in data.class_rows
    ]
    is_sampled = (
        xxhash64("id", lit("start")) % lit(downsample_factors)[col("class_id")] == 0
    )
    sample = data.rows.filter(is_sampled).toArrow().sort_by("id")
    class_ids = sample["class_id"].to_numpy()
    if len(np.unique(class_ids)) < len(zeros):
        return zeros
    points = (
        sample["point"].combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
    )
    strata = [
        (points[class_ids == class_id], class_ids[class_ids == class_id])
        for class_id in range(len(zeros))
    ]

    def estimate_derivatives(weights: np.ndarray) -> Derivatives:
        class_means = [
            _compute_derivatives(*stratum, weights) / len(stratum[0])
            for stratum in strata
        ]
        return _unpack_derivatives(np.dot(data.class_rows, class_means), weights.size)

    return _minimize(estimate_derivatives, zeros, max_iterations)


def _minimize(
    derivatives_fn: Callable[[np.ndarray], Derivatives],
    start: np.ndarray,
    max_iterations: int,
    loss_at_zero: float = math.inf,
) -> np.ndarray:
    """Minimize the regularized loss using Newton's method with backtracking line search.

    Restarts from zero weights if the objective at ``start`` exceeds ``loss_at_zero``.
    """
    shape = start.shape
    is_intercept = np.tile(np.arange(shape[1]) == shape[1] - 1, shape[0])
    penalty = np.diag(1.0 - is_intercept) + np.outer(is_intercept, is_intercept)

    weights = start.ravel()
    step = np.zeros(len(penalty))
    best_objective = np.inf
    for _ in range(max_iterations):
        candidate = weights + step
        loss, gradient, hessian = derivatives_fn(candidate.reshape(shape))
        objective = loss + candidate @ penalty @ candidate / 2
        if not np.isfinite(hessian).all():
            raise ValueError(
                "The inputs are too large to fit a regression; scale them first"
            )
        if best_objective == np.inf and objective > loss_at_zero and weights.any():
            weights = np.zeros(len(penalty))
            continue
        if objective > best_objective * (1 + TOLERANCE):
            step /= 2
            continue
        weights = candidate
        best_objective = objective
        gradient = gradient + penalty @ candidate
        step = -_solve(hessian + penalty, gradient)
        if -gradient @ step <= TOLERANCE * objective:
            return (weights + step).reshape(shape)
    return weights.reshape(shape)


def _pack_rows(rows: DataFrame) -> DataFrame:
    """Pack training rows into small binary matrices, which Spark transfers far faster than arrays.

    Each matrix row is a feature vector followed by its class id.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for points, class_ids in (batch.columns for batch in batches if len(batch)):
            features = points.flatten().to_numpy().reshape(len(points), -1)
            records = np.column_stack([features, class_ids.to_numpy()])
            offsets = range(0, len(records), POINTS_PER_MATRIX)
            matrices = [
                records[offset : offset + POINTS_PER_MATRIX].tobytes()
                for offset in offsets
            ]
            yield pa.record_batch({"matrix": matrices})

    return rows.select("point", "class_id").mapInArrow(pack_batches, "matrix binary")


def _sum_derivatives(
    rows: DataFrame, weights: np.ndarray, partitions: int
) -> Derivatives:
    """Sum the log loss, gradient and Hessian (for the flattened weights) over all packed rows."""
    size = weights.size

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + size + size**2)
        matrices = (
            matrix.as_buffer() for batch in batches for matrix in batch["matrix"]
        )
        for chunk in itertools.batched(
            matrices, _POINT_BATCH_SIZE // POINTS_PER_MATRIX
        ):
            records = np.frombuffer(b"".join(chunk)).reshape(-1, weights.shape[1])
            sums += _compute_derivatives(
                records[:, :-1], records[:, -1].astype(int), weights
            )
        yield pa.record_batch({"sums": [sums.tobytes()]})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            np.frombuffer(partial.as_py())
            for batch in batches
            for partial in batch["sums"]
        )
        yield pa.record_batch(
            {"sums": [sum(partials, np.zeros(1 + size + size**2)).tobytes()]}
        )

    partials_df = rows.mapInArrow(sum_partition, "sums binary")
    if partitions > MAX_PARTIAL_SUMS:
        partials_df = partials_df.repartition(MAX_PARTIAL_SUMS).mapInArrow(
            merge_partial_sums, "sums binary"
        )
    return _unpack_derivatives(
        sum(np.frombuffer(partial) for (partial,) in partials_df.collect()), size
    )


def _unpack_derivatives(totals: np.ndarray, size: int) -> Derivatives:
    loss, gradient, hessian = np.split(totals, [1, 1 + size])
    return loss[0], gradient, hessian.reshape(size, size)


def _compute_derivatives(
    points: np.ndarray, class_ids: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the loss, gradient and Hessian of one batch, concatenated into a flat vector."""
    features = np.column_stack([points, np.ones(len(points))])
    one_hot = np.eye(len(weights))[class_ids]
    scores = features @ weights.T
    log_probs = scores - np.logaddexp.reduce(scores, axis=1, keepdims=True)
    probs = np.exp(log_probs)

    # Probabilities sum to 1, so each diagonal block is minus the sum of its row's other blocks.
    # Multiplying a matrix by its own transpose takes half the work of a general product.
    hessian = np.zeros(weights.shape * 2)
    sqrt_probs = np.sqrt(probs)
    for a, b in itertools.combinations(range(len(weights)), 2):
        weighted = features * (sqrt_probs[:, a] * sqrt_probs[:, b])[:, None]
        block = weighted.T @ weighted
        hessian[a, :, b] = hessian[b, :, a] = -block
        hessian[a, :, a] += block
        hessian[b, :, b] += block
    gradient = (probs - one_hot).T @ features
    return np.concatenate(
        [[-(log_probs * one_hot).sum()], gradient.ravel(), hessian.ravel()]
    )


def _solve(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a linear system with diagonal scaling, to keep precision across feature scales."""
    scale = np.sqrt(matrix.diagonal())
    return (
        np.linalg.lstsq(matrix / np.outer(scale, scale), rhs / scale, rcond=None)[0]
        / scale
    )
