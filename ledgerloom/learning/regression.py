"""Base class and helpers for models backed by an MLlib regression."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import union_by_name

_PRIOR_WEIGHT = 0.01


@dataclass(frozen=True)
class RegressionModel:
    """Wraps a fitted regression. Feature extraction is stateless, so only the regression needs to be saved."""

    kind: ClassVar[type] = LogisticRegressionModel
    regression: LogisticRegressionModel | LinearRegressionModel

    def save(self, path: str) -> None:
        self.regression.save(path)

    @classmethod
    def load(cls, path: str) -> Self:
        return cls(cls.kind.load(path))


def add_prior_examples(examples: DataFrame, num_labels: int) -> DataFrame:
    """Add an empty, low-weight example per label in `range(num_labels)`, so unseen labels get a small nonzero probability."""
    prior = examples.sparkSession.range(num_labels, numPartitions=1).toDF("label")
    return (
        union_by_name([examples, prior.withColumn("weight", F.lit(_PRIOR_WEIGHT))])
        .fillna(0)
        .fillna("")
    )
