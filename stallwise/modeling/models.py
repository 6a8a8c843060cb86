"""A fitted classifier bundled with the metadata needed for inference."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, col, lit

from stallwise.columns import LABELS, require_columns
from stallwise.functions.numbers import argmax_class
from stallwise.modeling import classifiers, regression
from stallwise.modeling.classifiers import Classifier, ConstantClassifier
from stallwise.modeling.training_set import TrainingSet, assemble_features
from stallwise.sources.folders import Folder

DECISION_TREE = "Decision Tree"
RANDOM_FOREST = "Random Forest"
LOGISTIC_REGRESSION = "Logistic Regression"
KNN = "KNN"
NAIVE_BAYES = "Naive Bayes"

# Every learner here is trained and compared. The order breaks ties between equally good models.
LEARNERS = {
    DECISION_TREE: classifiers.DecisionTree,
    RANDOM_FOREST: classifiers.RandomForest,
    LOGISTIC_REGRESSION: regression.LogisticRegression,
    KNN: classifiers.KNNClassifier,
    NAIVE_BAYES: classifiers.NaiveBayes,
}

_FILE_NAME = "model.json"


@dataclass(frozen=True)
class Model:
    """A fitted classifier with its learner ``name``, input columns and classes ordered by id."""

    name: str
    inputs: Sequence[str]
    classes: Sequence[str]
    classifier: Classifier

    @classmethod
    def train(cls, name: str, data: TrainingSet, **options: Any) -> Model:
        """Fit the named learner, passing it ``options``."""
        classifier = _get_fallback_classifier(name, data.classes) or LEARNERS[name].fit(
            data, **options
        )
        return cls(name, list(data.inputs), list(data.classes), classifier)

    @classmethod
    def load(cls, folder: Folder) -> Model:
        """Load a model written by :meth:`save`."""
        metadata = folder.read_json(_FILE_NAME)
        name = metadata["name"]
        classes = metadata["classes"]
        classifier = _get_fallback_classifier(name, classes) or LEARNERS[name].load(
            folder
        )
        return cls(**metadata, classifier=classifier)

    @property
    def description(self) -> dict[str, Any]:
        """The model's metadata: its name, input columns and classes."""
        return {"name": self.name, "inputs": self.inputs, "classes": self.classes}

    def save(self, folder: Folder) -> None:
        """Save the classifier, writing ``model.json`` last so a partial save cannot be loaded."""
        self.classifier.save(folder)
        folder.write_json(_FILE_NAME, self.description)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``probabilities`` by class id, the ``predicted_label`` and its ``confidence``."""
        require_columns(rows, self.inputs, f"The {self.name} model")
        scored = self.classifier.with_probabilities(
            rows.withColumn("point", assemble_features(self.inputs))
        )
        probabilities = col("probabilities")
        return scored.drop("point").withColumns(
            {
                "predicted_label": argmax_class(probabilities, self.classes),
                "confidence": array_max(probabilities),
            }
        )

    def probability_columns(self) -> list[Column]:
        """Return per-label columns (``p_best_deal`` etc.) for predictions; unseen labels get 0."""
        by_label = {
            label: col("probabilities")[i] for i, label in enumerate(self.classes)
        }
        return [
            by_label.get(label, lit(0.0)).alias(f"p_{to_snake_case(label)}")
            for label in LABELS
        ]


def to_snake_case(name: str) -> str:
    """Convert a label or learner name to snake case for use in column and folder names."""
    return name.lower().replace(" ", "_")


def _get_fallback_classifier(
    learner: str, classes: Sequence[str]
) -> ConstantClassifier | None:
    """Return a constant classifier if there are too few classes: KNN needs one, the others two."""
    return (
        ConstantClassifier(len(classes))
        if len(classes) < (1 if learner == KNN else 2)
        else None
    )
