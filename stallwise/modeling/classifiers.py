"""The shared classifier interface and classifiers built on MLlib, the forest job or the k-NN join.

Each implements ``fit``, ``save``, ``load`` and ``with_probabilities``, which takes rows with a
``point`` column and adds ``probabilities``, an array with one entry per class id.
"""

from __future__ import annotations

import io
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Protocol

import numpy as np
from pyspark.ml import classification as ml
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stallwise.columns import PRODUCT_ID
from stallwise.modeling.forest import (
    compute_bin_edges,
    grow_trees,
    predict_probabilities,
)
from stallwise.modeling.training_set import TrainingSet, softmax_column
from stallwise.modeling.trees import MAX_INDICATORS, TreeGrower, Tree
from stallwise.operators.neighbours import NeighbourIndex
from stallwise.sources.folders import Folder

SEED = 42
MIN_LEAF_ROWS = 5
N_NEIGHBOURS = 15
N_TREE_GROUPS = 8
FOREST_DEPTH = 15
MIN_SCORING_TASKS = 8
# Number of quantile bins per feature, which determine the candidate splits.
TREE_BINS = 256
FOREST_BINS = 32
# A tree's seed is its group's seed plus its index, so this stride keeps random streams distinct.
TREE_GROUP_SEED_STRIDE = 2**32

# Every tree training task builds its own histogram for each open node. A forest has many nodes,
# so it needs large partitions to amortize that cost.
TREE_PARTITION_ROWS = 50_000
FOREST_PARTITION_ROWS = 1_000_000


class Classifier(Protocol):
    """Interface of a fitted classifier."""

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        """Add the class ``probabilities`` of each row's ``point``."""

    def save(self, folder: Folder) -> None:
        """Save the state that ``load`` needs to restore the classifier."""


@dataclass(frozen=True)
class _MLlibClassifier:
    """Base class for classifiers that wrap a single MLlib model."""

    fitted: ml.ProbabilisticClassificationModel
    model_type: ClassVar[type]

    @classmethod
    def load(cls, folder: Folder) -> Classifier:
        return cls(cls.model_type.load(folder.path_of("mllib")))

    def save(self, folder: Folder) -> None:
        self.fitted.save(folder.path_of("mllib"))

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        scored = _add_model_output(
            self.fitted, _with_features(rows), "probabilityCol", "probabilities"
        )
        return scored.drop("features")


class DecisionTree(_MLlibClassifier):
    """Decision tree with Gini impurity and max depth 12. Probabilities are leaf class fractions."""

    model_type = ml.DecisionTreeClassificationModel

    @classmethod
    def fit(cls, data: TrainingSet, bins: int = TREE_BINS) -> DecisionTree:
        """Fit the tree on the full training set."""
        tree = ml.DecisionTreeClassifier(
            labelCol="class_id",
            maxDepth=12,
            minInstancesPerNode=MIN_LEAF_ROWS,
            maxBins=bins,
            seed=SEED,
        )
        with data.laid_out(data.partitions_of(TREE_PARTITION_ROWS)) as rows:
            return cls(tree.fit(_with_features(rows)))


class NaiveBayes(_MLlibClassifier):
    """Gaussian naive Bayes, with 1e-9 of the largest feature variance added to every variance."""

    model_type = ml.NaiveBayesModel

    @classmethod
    def fit(cls, data: TrainingSet) -> NaiveBayes:
        """Fit the model on the full training set in a single aggregation."""
        estimator = ml.NaiveBayes(labelCol="class_id", modelType="gaussian")
        return cls(estimator.fit(_with_features(data.rows)))

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        """Add posterior probabilities that stay finite even if squaring a feature would overflow.

        Per-class squared distances are computed in units of the largest absolute feature value.
        Only their differences are scaled back, and a difference that overflows gives probability 0.
        """
        means = self.fitted.theta.toArray()
        variances = self.fitted.sigma.toArray().clip(1e-300)
        constants = self.fitted.pi.toArray() - np.log(variances).sum(axis=1) / 2

        def log_posteriors(features: np.ndarray) -> np.ndarray:
            scale = np.abs(features).max(axis=0, initial=1)
            sq_dists = sum(
                ((values - mean[:, None]) / scale) ** 2 / variance[:, None]
                for values, mean, variance in zip(features, means.T, variances.T)
            )
            return (
                constants[:, None]
                - (sq_dists - sq_dists.min(axis=0)) / 2 * scale * scale
            )

        return rows.withColumn(
            "probabilities", softmax_column(log_posteriors, means.shape[1])
        )


@dataclass(frozen=True)
class TreeGroup:
    """Trees that are serialized together, with consecutive seeds starting at ``seed``."""

    seed: int
    trees: Sequence[Tree]

    @classmethod
    def from_bytes(cls, content: bytes) -> TreeGroup:
        """Deserialize the output of :meth:`to_bytes`."""
        with np.load(io.BytesIO(content)) as saved:
            arrays = [
                np.split(saved[name], saved["sizes"].cumsum()[:-1])
                for name in Tree._fields
            ]
            return cls(int(saved["seed"]), [Tree(*tree) for tree in zip(*arrays)])

    def to_bytes(self) -> bytes:
        """Serialize the concatenated node arrays of all trees in compressed ``.npz`` format."""
        arrays = dict(zip(Tree._fields, map(np.concatenate, zip(*self.trees))))
        buffer = io.BytesIO()
        sizes = [len(tree.cuts) for tree in self.trees]
        np.savez_compressed(buffer, seed=self.seed, sizes=sizes, **arrays)
        return buffer.getvalue()

    def getSeed(self) -> int:
        """Return the seed. Named to match the getter on MLlib models."""
        return self.seed


@dataclass(frozen=True)
class RandomForest:
    """Trees of max depth 15 fitted on bootstrap samples. Probabilities are averaged over trees.

    Each node splits by Gini impurity at one of the bin ``edges`` of a random feature subset.
    """

    groves: Sequence[TreeGroup]
    edges: list[list[float]]
    class_weights: list[float]

    @classmethod
    def fit(
        cls,
        data: TrainingSet,
        trees: int = 300,
        balanced: bool = False,
        bins: int = FOREST_BINS,
        n_groups: int = N_TREE_GROUPS,
        partition_rows: int | None = None,
    ) -> RandomForest:
        """Fit on the full training set. With ``balanced``, all classes have equal total weight."""
        weights = (
            _compute_class_weights(data) if balanced else [1.0] * len(data.classes)
        )
        edges = compute_bin_edges(data, bins)
        indicators = [i for i, thresholds in enumerate(edges) if len(thresholds) == 1][
            :MAX_INDICATORS
        ]
        grower = TreeGrower(
            len(data.inputs), bins, tuple(weights), MIN_LEAF_ROWS, tuple(indicators)
        )
        seeds = [
            SEED + i % n_groups * TREE_GROUP_SEED_STRIDE + i // n_groups
            for i in range(trees)
        ]
        # A task holds one bit per row, feature and bin, so more bins require smaller partitions.
        max_rows = math.ceil(FOREST_PARTITION_ROWS * min(FOREST_BINS / bins, 1))
        blocks = data.partitions_of(partition_rows or max_rows)
        fitted_trees = grow_trees(data.rows, edges, grower, seeds, FOREST_DEPTH, blocks)
        groups = [
            TreeGroup(seed, fitted_trees[i::n_groups])
            for i, seed in enumerate(seeds[:n_groups])
        ]
        return cls(groups, edges, weights)

    @classmethod
    def load(cls, folder: Folder) -> RandomForest:
        """Load a forest written by :meth:`save`."""
        metadata = folder.read_json("forest.json")
        groups_dir = folder / "groves"
        return cls(
            [
                TreeGroup.from_bytes(groups_dir.read_bytes(name))
                for name in groups_dir.names()
            ],
            **metadata,
        )

    def save(self, folder: Folder) -> None:
        """Write one file per tree group, and the shared metadata to ``forest.json``."""
        for i, group in enumerate(self.groves):
            (folder / "groves").write_bytes(f"{i:03d}.npz", group.to_bytes())
        folder.write_json(
            "forest.json", {"edges": self.edges, "class_weights": self.class_weights}
        )

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        """Average the predictions of all trees in one pass over the materialized ``rows``."""
        spark = rows.sparkSession
        # Spark sizes partitions by bytes, but scoring is CPU-intensive even for a small file.
        min_partitions = max(MIN_SCORING_TASKS, spark.sparkContext.defaultParallelism)
        if rows.rdd.getNumPartitions() < min_partitions:
            rows = rows.repartition(min_partitions, PRODUCT_ID)
        trees = [tree for group in self.groves for tree in group.trees]
        probabilities = predict_probabilities(
            spark, trees, self.edges, self.class_weights
        )
        return rows.withColumn("probabilities", probabilities)


@dataclass(frozen=True)
class KNNClassifier:
    """Unweighted vote of the 15 nearest training products; exact unless ``tolerance`` is set."""

    index: NeighbourIndex
    n_classes: int
    tolerance: float = 0

    @classmethod
    def fit(cls, data: TrainingSet, tolerance: float = 0) -> KNNClassifier:
        """Build a neighbour index over the full training set."""
        points = data.rows.withColumnRenamed("class_id", "tag")
        return cls(
            NeighbourIndex.build(points, N_NEIGHBOURS), len(data.classes), tolerance
        )

    @classmethod
    def load(cls, folder: Folder) -> KNNClassifier:
        """Rebuild the index from the points written by :meth:`save`."""
        index = NeighbourIndex.build(folder.read_table("points"), N_NEIGHBOURS)
        return cls(index, **folder.read_json("vote.json"))

    def save(self, folder: Folder) -> None:
        """Save the training points and the classifier's parameters."""
        folder.write_table("points", self.index.points.drop("cell"))
        folder.write_json(
            "vote.json", {"n_classes": self.n_classes, "tolerance": self.tolerance}
        )

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        """Add the vote fractions as ``probabilities`` and the neighbour ids as ``neighbors``."""
        queries = rows.select(col(PRODUCT_ID).alias("id"), "point")
        votes = self.index.search(queries, self.tolerance).selectExpr(
            f"id AS {PRODUCT_ID}",
            "neighbours.id AS neighbors",
            f"transform(sequence(0, {self.n_classes - 1}), class_id -> "
            "size(filter(neighbours.tag, tag -> tag = class_id)) / size(neighbours)) "
            "AS probabilities",
        )
        return rows.join(votes, PRODUCT_ID)


@dataclass(frozen=True)
class ConstantClassifier:
    """Fallback for learners that cannot be fitted on a single-class or empty training set."""

    n_classes: int

    def save(self, folder: Folder) -> None:
        """Do nothing, as the model's class list is enough to restore this classifier."""

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        """Assign probability 1 to the only class, or return no rows if there are no classes."""
        return rows.withColumn("probabilities", lit([1.0])).filter(
            lit(self.n_classes == 1)
        )


def _compute_class_weights(data: TrainingSet) -> list[float]:
    """Return balanced class weights, in multiples of 1/1024 so that sums are exact in any order."""
    mean_class_size = data.n_rows / len(data.classes)
    return [
        round(mean_class_size / max(n_rows, 1) * 1024) / 1024
        for n_rows in data.class_rows
    ]


def _with_features(rows: DataFrame) -> DataFrame:
    return rows.withColumn("features", array_to_vector(col("point")))


def _add_model_output(
    model: ml.ProbabilisticClassificationModel,
    rows: DataFrame,
    output_param: str,
    name: str,
) -> DataFrame:
    """Add only the model output selected by ``output_param``, as the array column ``name``."""
    outputs = dict.fromkeys(("rawPredictionCol", "probabilityCol", "predictionCol"), "")
    params = {
        model.getParam(param): column
        for param, column in {**outputs, output_param: name}.items()
    }
    return model.transform(rows, params).withColumn(name, vector_to_array(col(name)))
