"""Linear models trained with Spark ML, persisted as warehouse tables and scored with column expressions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from basketry.learning.evaluation import warn_if_max_iter_reached
from basketry.operators.frames import create_local_dataframe
from basketry.sources.warehouse import Table

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LinearModel:
    """Linear model weights keyed by feature name, including the intercept."""

    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        train_df: DataFrame,
        features: Mapping[str, Column],
        label_column: str,
    ):
        """Fit a linear or logistic regression. All weights are zero if the training set is empty."""
        if train_df.isEmpty():
            return cls(dict.fromkeys([INTERCEPT, *features], 0.0))
        vector = array_to_vector(
            array(*(value.cast("double") for value in features.values()))
        )
        model = estimator.fit(
            train_df.select(
                vector.alias("features"),
                col(label_column).cast("double").alias("label"),
            )
        )
        warn_if_max_iter_reached(
            type(estimator).__name__,
            model.summary.totalIterations,
            estimator.getMaxIter(),
        )
        return cls(
            {
                INTERCEPT: model.intercept,
                **dict(zip(features, map(float, model.coefficients.toArray()))),
            }
        )

    @classmethod
    def load(cls, table: Table):
        return cls(dict(table.read().collect()))

    def store(self, table: Table) -> None:
        table.replace(
            create_local_dataframe(
                table.spark, self.weights.items(), "feature string, weight double"
            )
        )

    def apply(self, features: Mapping[str, Column]) -> Column:
        """Return the linear predictor: a regression's prediction, or a classifier's log odds."""
        return sum(
            (value * self.weights[name] for name, value in features.items()),
            lit(self.weights[INTERCEPT]),
        )
