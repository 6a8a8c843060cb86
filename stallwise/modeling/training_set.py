"""Training data prepared and cached for repeated scans during model fitting."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, reverse

from stallwise.columns import PRODUCT_ID
from stallwise.functions.numbers import is_finite_sql
from stallwise.preparation.encoding import CLASS_ID

MAX_PARTITION_ROWS = 2_000_000
PARTITION_COUNT_CAP = 2048


@dataclass(frozen=True)
class TrainingSet:
    """Training ``rows`` with ``id``, ``class_id`` and ``point`` (features in ``inputs`` order)."""

    rows: DataFrame
    inputs: Sequence[str]
    classes: Sequence[str]
    class_rows: Sequence[int]

    @property
    def n_rows(self) -> int:
        """The number of training rows."""
        return sum(self.class_rows)

    def partitions_of(self, target_rows: int) -> int:
        """Return the partition count for ``target_rows`` each, with larger ones past the cap."""
        target_count, min_count = (
            math.ceil(self.n_rows / size) for size in (target_rows, MAX_PARTITION_ROWS)
        )
        return max(min(target_count, PARTITION_COUNT_CAP), min_count, 1)

    def laid_out(self, n_partitions: int) -> AbstractContextManager[DataFrame]:
        """Partition and sort the rows deterministically, and cache them within a ``with`` block.

        MLlib's random draws depend on partition and row position, so this makes a tree independent
        of the input order and the cluster configuration.
        """
        partitioned_df = self.rows.repartition(n_partitions, "id").drop("id")
        # Reverse before sorting: as a sort key, it would be re-evaluated for every comparison.
        reversed_point = reverse("point")
        sorted_df = partitioned_df.withColumn(
            "point", reversed_point
        ).sortWithinPartitions("class_id", "point")
        return cached(sorted_df.withColumn("point", reversed_point))


def assemble_features(inputs: Sequence[str]) -> Column:
    """Assemble the input columns into an array of doubles, with 0 for null, NaN and infinity."""
    # One expression per column, because Spark has no codegen for higher-order array functions.
    cast_exprs = (f"double(`{name}`)" for name in inputs)
    return expr(
        f"array({', '.join(f'IF({is_finite_sql(x)}, {x}, 0D)' for x in cast_exprs)})"
    )


def softmax_column(
    score_fn: Callable[[np.ndarray], np.ndarray], n_features: int
) -> Column:
    """Return a column of class probabilities: the softmax of the scores of each ``point``.

    ``score_fn`` maps an (n_features, n_points) matrix to an (n_classes, n_points) matrix. It runs
    in an Arrow UDF because Spark would evaluate such array sums term by term in interpreted mode.
    """

    def softmax(points: pa.Array) -> pa.Array:
        with np.errstate(over="ignore", invalid="ignore"):
            scores = score_fn(
                points.flatten().to_numpy().reshape(-1, n_features).T.copy()
            )
            exp_scores = np.exp(scores - scores.max(axis=0))
        offsets = np.arange(len(points) + 1, dtype=np.int32) * len(exp_scores)
        return pa.ListArray.from_arrays(
            offsets, (exp_scores / sum(exp_scores)).T.ravel()
        )

    return arrow_udf(softmax, "array<double>")("point")


@contextmanager
def training_set(
    train: DataFrame, inputs: Sequence[str], classes: Sequence[str]
) -> Iterator[TrainingSet]:
    """Build a :class:`TrainingSet` from encoded rows, cached within a ``with`` block."""
    features_df = train.select(PRODUCT_ID, CLASS_ID, assemble_features(inputs)).toDF(
        "id", "class_id", "point"
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
    with cached(features_df.withMetadata("class_id", label_metadata)) as cached_df:
        counts_by_class = dict(cached_df.groupBy("class_id").count().collect())
        class_rows = [
            counts_by_class.get(class_id, 0) for class_id in range(len(classes))
        ]
        yield TrainingSet(cached_df, inputs, classes, class_rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
