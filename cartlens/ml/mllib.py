"""Adapter for tuning, validating and ranking any MLlib regressor or binary classifier alongside built-in learners."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from cartlens.ml.stages import LearnedStage
from cartlens.ml.training import Learner, TrainingSet


class FeatureVector(LearnedStage):
    """Converts the ``features`` array to an MLlib vector."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("features", array_to_vector("features"))


class PositiveClassExtractor(LearnedStage):
    """Extracts the positive-class score (index 1) from the two-class vector in ``column`` into ``output``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.learned["output"], vector_to_array(self.learned["column"])[1]
        )


@dataclass(frozen=True)
class MllibLearner(Learner):
    """Wraps ``estimator``, which must use its default column names. Grid search tunes its params, e.g. ``regParam``."""

    estimator: Estimator

    @classmethod
    def fit_together(
        cls, learners: Sequence[Self], train: TrainingSet
    ) -> list[list[Transformer]]:
        vectorized = FeatureVector().transform(train.rows)
        return [
            [
                FeatureVector(),
                learner.estimator.fit(vectorized),
                *learner._class_scores(),
            ]
            for learner in learners
        ]

    def with_params(self, params: Mapping[str, Any]) -> Self:
        return type(self)(
            self.estimator.copy(
                {self.estimator.getParam(name): value for name, value in params.items()}
            )
        )

    def _class_scores(self) -> list[Transformer]:
        if self.estimator.hasParam("probabilityCol"):
            return [PositiveClassExtractor(column="probability", output="probability")]
        if self.estimator.hasParam("rawPredictionCol"):
            return [PositiveClassExtractor(column="rawPrediction", output="margin")]
        return []
