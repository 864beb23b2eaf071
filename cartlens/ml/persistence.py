"""Model persistence using Spark ML's native writers, compatible with ``PipelineModel.load``."""

from pyspark.ml import PipelineModel
from pyspark.ml.param import Params
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import SparkSession

from cartlens.sources import storage

_COMPLETION_MARKER = "_SUCCESS"


def save_model(model: PipelineModel, path: str) -> None:
    """Save a model, overwriting any existing one at ``path``, then write the completion marker."""
    writer = model.write().overwrite()
    writer.save(path)
    storage.write_text(writer.sparkSession, f"{path}/{_COMPLETION_MARKER}", "")


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether :func:`save_model` completed for this path."""
    return storage.exists(spark, f"{path}/{_COMPLETION_MARKER}")


class StageWriter(DefaultParamsWriter):
    """Writes a :class:`~cartlens.ml.stages.LearnedStage` with its tables."""

    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.save_tables(self.sparkSession, path)


class StageReader(DefaultParamsReader):
    """Loads a stage and its tables saved by :class:`StageWriter`."""

    def load(self, path: str) -> Params:
        stage = super().load(path)
        stage.load_tables(self.sparkSession, path)
        return stage
