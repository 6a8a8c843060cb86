"""One-hot encoding of bands and label encoding of classes, fitted on the training set."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    equal_null,
    format_string,
    lit,
    raise_error,
    when,
)

from stallwise.columns import (
    BANDS,
    DESCRIPTIVE_COLUMNS,
    LABEL_COLUMNS,
    RULE_SCORES,
    present_columns,
)
from stallwise.preparation.scaling import SCALED_SUFFIX
from stallwise.sources.folders import Folder
from stallwise.sources.small_tables import collect_small, small_table

CLASS_ID = "label_encoded"
NON_FEATURE_COLUMNS = (*DESCRIPTIVE_COLUMNS, *LABEL_COLUMNS, "fold", CLASS_ID)

# Columns excluded from each feature set. Labels are derived from the rule scores, so training on
# the scores causes target leakage; the strict set also drops the bands that are proxies for them.
REALISTIC = "realistic"
FEATURE_SETS = {
    REALISTIC: RULE_SCORES,
    "full": (),
    "realistic_strict": (
        *RULE_SCORES,
        "quality_tier",
        "discount_intensity",
        "popularity_category",
    ),
}

_FILE_NAME = "feature_mapping.json"


class UnknownLabelError(ValueError):
    """Raised when a row has a label that is not in the training set."""


@dataclass(frozen=True)
class Encoder:
    """One-hot and label encoder, with band levels in column order and classes in id order."""

    levels: dict[str, Sequence[str]]
    classes: Sequence[str]

    @classmethod
    def fit(cls, train: DataFrame) -> Encoder:
        """Learn the distinct levels and labels of ``train`` in one scan, sorted by code point."""
        levels = {column: [] for column in (*present_columns(train, BANDS), "label")}
        values = train.unpivot([], list(levels), "column", "level").dropna().distinct()
        for column, level in sorted(collect_small(values)):
            levels[column].append(level)
        classes = levels.pop("label")
        return cls(levels, classes)

    @classmethod
    def load(cls, folder: Folder) -> Encoder:
        """Load an encoder written by :meth:`save`."""
        mapping = folder.read_json(_FILE_NAME)
        return cls(
            mapping["levels"],
            sorted(mapping["class_ids"], key=mapping["class_ids"].get),
        )

    def save(self, folder: Folder) -> None:
        """Write ``feature_mapping.json``."""
        mapping = {
            "levels": self.levels,
            "class_ids": {
                label: class_id for class_id, label in enumerate(self.classes)
            },
            "non_feature_columns": NON_FEATURE_COLUMNS,
        }
        folder.write_json(_FILE_NAME, mapping)

    @property
    def indicators(self) -> dict[str, tuple[str, str]]:
        """Mapping from each one-hot column name to its (band, level), in column order."""
        return {
            f"{band}_{level}": (band, level)
            for band, levels in self.levels.items()
            for level in levels
        }

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per level and class, with its position and output column."""
        levels = [
            (*source, i, name)
            for i, (name, source) in enumerate(self.indicators.items())
        ]
        classes = [
            ("label", label, i, CLASS_ID) for i, label in enumerate(self.classes)
        ]
        schema = (
            "source_column string, level string, position int, output_column string"
        )
        return small_table(spark, levels + classes, schema)

    def with_indicators(self, df: DataFrame) -> DataFrame:
        """Add the one-hot indicator columns. An unseen level is encoded as all zeros."""
        indicator_cols = {
            name: equal_null(band, lit(level)).cast("int")
            for name, (band, level) in self.indicators.items()
        }
        return df.withColumns(indicator_cols)

    def class_id(self, label_col: str = "label") -> Column:
        """Return the class id for ``label_col``. An unknown label fails the query."""
        position = array_position(
            lit(list(self.classes)).cast("array<string>"), col(label_col)
        )
        error = raise_error(format_string("No train row has the label %s", label_col))
        return when(position > 0, position - 1).otherwise(error).cast("int")

    def check_labels(self, df: DataFrame) -> None:
        """Raise :class:`UnknownLabelError` if ``df`` contains a label that has no class id."""
        labels = {label for (label,) in collect_small(df.select("label").distinct())}
        if unknown := labels.difference(self.classes):
            raise UnknownLabelError(
                f"No train row has the labels {sorted(map(str, unknown))}"
            )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the bands with their one-hot columns and add the class id."""
        return (
            self.with_indicators(df)
            .drop(*self.levels)
            .withColumn(CLASS_ID, self.class_id())
        )

    def model_inputs(self, feature_set: str, columns: Sequence[str]) -> list[str]:
        """Return a feature set's inputs: scaled features in ``columns``, then one-hot columns."""
        sources = {
            c: c.removesuffix(SCALED_SUFFIX)
            for c in columns
            if c.endswith(SCALED_SUFFIX)
        }
        sources |= {name: band for name, (band, _) in self.indicators.items()}
        return [
            name
            for name, source in sources.items()
            if source not in FEATURE_SETS[feature_set]
        ]
