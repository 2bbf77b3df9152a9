"""Train, save, load and apply classifiers.

The features have low cardinality, so duplicate examples are collapsed into one weighted row before
training. The cost of each training iteration is then independent of the number of readings.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    collect_set,
    count,
    lit,
)

from cuffline.storage import Location, spooled

SEED = 12345
EXAMPLES_PER_TASK = 50_000

_MODEL_TYPES = {
    model_cls.__name__: model_cls
    for model_cls in (DecisionTreeClassificationModel, LogisticRegressionModel)
}


def decision_tree() -> Estimator:
    """Return a decision tree with enough bins to split on any pressure value.

    A tree suits the threshold labels, where both low and high values are abnormal.
    """
    return DecisionTreeClassifier(
        maxDepth=10, maxBins=256, weightCol="weight", seed=SEED
    )


def logistic_regression() -> Estimator:
    return LogisticRegression(regParam=1e-4, tol=1e-4, weightCol="weight")


def as_vector(feature_cols: Sequence[str]) -> Column:
    return array_to_vector(array(*feature_cols).cast("array<double>"))


def collapse_to_weighted_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """Group by `columns`, setting `weight` to the row count or the sum of existing weights."""
    weight = F.sum("weight") if "weight" in rows.columns else count("*")
    return rows.groupBy(*columns).agg(weight.alias("weight"))


@contextmanager
def weighted_examples(rows: DataFrame, *columns: str) -> Iterator[DataFrame]:
    """Yield the output of `collapse_to_weighted_rows`, materialized for iterative training.

    Partitioning and sort order depend only on the values, so estimators that sample are reproducible.
    """
    with spooled(collapse_to_weighted_rows(rows, *columns)) as examples_df:
        num_partitions = examples_df.count() // EXAMPLES_PER_TASK + 1
        yield examples_df.repartition(num_partitions, *columns).sortWithinPartitions(
            *columns
        )


@dataclass(frozen=True)
class Classifier:
    """A fitted model with its feature columns and class labels."""

    model: Model
    features: list[str]
    labels: list[bool] | list[str]

    @classmethod
    def train(
        cls,
        rows: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        estimator: Estimator,
    ) -> Classifier:
        with weighted_examples(rows, *feature_cols, label_col) as examples_df:
            labels = sorted(examples_df.agg(collect_set(label_col)).first()[0])
            if not labels:
                raise ValueError("there are no rows to train on")
            label_index = array_position(lit(labels), col(label_col)) - 1
            label_metadata = {
                "ml_attr": {"type": "nominal", "num_vals": max(len(labels), 2)}
            }
            encoded_df = examples_df.select(
                as_vector(feature_cols).alias("features"),
                label_index.cast("double").alias("label", metadata=label_metadata),
                "weight",
            )
            return cls(estimator.fit(encoded_df), list(feature_cols), labels)

    @classmethod
    def load(cls, folder: Location) -> Classifier:
        metadata = json.loads((folder / "classifier.json").read_text())
        model = _MODEL_TYPES[metadata["type"]].load((folder / "model").path)
        return cls(model, metadata["features"], metadata["labels"])

    def save(self, folder: Location) -> None:
        """Save the model with its feature list and labels. Never overwrites an existing model."""
        self.model.save((folder / "model").path)
        metadata = {
            "type": type(self.model).__name__,
            "features": self.features,
            "labels": self.labels,
        }
        (folder / "classifier.json").write_text(json.dumps(metadata, indent=2))

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the `ml_prediction` and `ml_proba` columns.

        `ml_proba` is the probability of `True` for boolean labels, otherwise of the predicted class.
        """
        scored_df = self.model.transform(
            rows.withColumn("features", as_vector(self.features))
        )
        probabilities = vector_to_array(col("probability"))
        if isinstance(self.labels[0], bool):
            proba = (
                probabilities[self.labels.index(True)]
                if True in self.labels
                else lit(0.0)
            )
            prediction = proba >= 0.5
        else:
            proba = array_max(probabilities)
            prediction = lit(self.labels)[array_position(probabilities, proba) - 1]
        return scored_df.select(
            *rows.columns, proba.alias("ml_proba"), prediction.alias("ml_prediction")
        )
