"""Pipeline stages that apply fitted parameters. They are saved and loaded with their enclosing ``PipelineModel``."""

from typing import Any

import numpy as np
from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    MLReader,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, lit, zip_with

from cartlens.functions.numbers import sigmoid
from cartlens.ml.persistence import StageReader, StageWriter


class LearnedStage(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for fitted stages whose state is their JSON-serializable constructor arguments.

    Subclasses with larger state, such as a category lookup table, override :meth:`save_tables` and :meth:`load_tables`.
    """

    state = Param(Params._dummy(), "state", "the stage's values by name")

    def __init__(self, **state: Any) -> None:
        super().__init__()
        self._set(state=state)

    @property
    def learned(self) -> dict[str, Any]:
        """The stage's fitted parameters, keyed by name."""
        return self.getOrDefault(self.state)

    def save_tables(self, spark: SparkSession, path: str) -> None:
        """Write state that is too large for JSON to the stage's directory."""

    def load_tables(self, spark: SparkSession, path: str) -> None:
        """Load the state written by :meth:`save_tables`."""

    def write(self) -> MLWriter:
        return StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return StageReader(cls)


class LinearScorer(LearnedStage):
    """Adds the ``output`` column: ``intercept`` plus the dot product of ``weights`` and ``features``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = zip_with(
            "features",
            lit(np.array(self.learned["weights"])),
            lambda x, weight: x * weight,
        )
        score = aggregate(
            terms, lit(self.learned["intercept"]), lambda acc, term: acc + term
        )
        return dataset.withColumn(self.learned["output"], score)


class ConstantScorer(LearnedStage):
    """Adds the ``output`` column with a constant ``value``. Used when the training data has only one distinct label."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.learned["output"], lit(self.learned["value"]))


class ThresholdClassifier(LearnedStage):
    """Adds ``prediction``: 1 where ``column`` exceeds ``threshold``, otherwise 0."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "prediction",
            (col(self.learned["column"]) > self.learned["threshold"]).cast("int"),
        )


class SigmoidTransformer(LearnedStage):
    """Adds ``probability``: the logistic function of ``slope * margin + intercept``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        score = col("margin") * self.learned["slope"] + self.learned["intercept"]
        return dataset.withColumn("probability", sigmoid(score))
