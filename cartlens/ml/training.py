"""Supervised learning problem definition, training set and learner interface."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count

from cartlens.concurrency import run_concurrently
from cartlens.functions.names import quoted_col
from cartlens.ml.blocks import Blocks
from cartlens.ml.preparation import FeaturePreparation, get_feature_names
from cartlens.ml.stored_rows import RawRowBlocks

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Problem:
    """A task of predicting ``label`` from ``features``, for rows identified by ``key``. Class labels are 0 or 1."""

    key: str
    label: str
    features: tuple[str, ...]
    is_classification: bool

    @classmethod
    def over(
        cls,
        df: DataFrame,
        key: str,
        label: str,
        is_classification: bool,
        exclude: Sequence[str] = (),
    ) -> Self:
        """Create a problem whose features are all columns of ``df`` except ``key``, ``label`` and ``exclude``."""
        features = tuple(
            name for name in df.columns if name not in (key, label, *exclude)
        )
        return cls(key, label, features, is_classification)


@dataclass(frozen=True)
class TrainingSet:
    """Preprocessed training data, cached until the enclosing ``with`` block exits.

    Attributes:
        rows: a DataFrame with ``key``, the ``features`` array and ``label``.
        blocks: the same rows as NumPy arrays.
        width: the length of the ``features`` array.
    """

    preparation: PipelineModel
    rows: DataFrame
    blocks: Blocks
    width: int
    row_count: int
    mean_label: float
    has_one_label: bool

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        problem: Problem,
        get_raw_blocks: Callable[[], RawRowBlocks] | None = None,
        holdout_fold: int | None = None,
    ) -> Self:
        """Fit the preprocessing pipeline on ``df`` and apply it. ``df`` is scanned several times.

        Args:
            get_raw_blocks: returns cached blocks holding the rows of ``df`` plus those of ``holdout_fold``. By
                default the blocks are built from ``df``.
        """
        label = quoted_col(problem.label).cast("double")
        raw_blocks, preprocessor, (row_count, mean_label, min_label, max_label) = (
            run_concurrently(
                df.sparkSession,
                get_raw_blocks
                or (
                    lambda: RawRowBlocks(
                        df, problem.key, problem.label, problem.features
                    )
                ),
                lambda: FeaturePreparation(problem.features).fit(df),
                df.agg(count("*"), avg(label), F.min(label), F.max(label)).first,
            )
        )
        rows = preprocessor.transform(df).select(
            quoted_col(problem.key).alias("key"), "features", label.alias("label")
        )
        num_features = len(get_feature_names(preprocessor))
        blocks = raw_blocks.prepared(preprocessor, holdout_fold)
        return cls(
            preprocessor,
            rows,
            blocks,
            num_features,
            row_count,
            mean_label or 0.0,
            min_label == max_label,
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.blocks.release()


class Learner(ABC):
    """A model type and its hyperparameters. Subclasses are frozen dataclasses whose fields can be tuned.

    Fitted stages add ``prediction`` to preprocessed rows. Classifier stages also add the ``probability`` of class 1,
    the decision value ``margin``, or both.
    """

    @classmethod
    @abstractmethod
    def fit_together(
        cls, learners: Sequence[Self], train: TrainingSet
    ) -> list[list[Transformer]]:
        """Fit learners from one fit group and return, for each, the stages that map ``features`` to predictions."""

    @classmethod
    def predict_together(
        cls, fitted_stages: Sequence[list[Transformer]], df: DataFrame
    ) -> DataFrame:
        """Add a ``predictions`` array with one entry per model returned by :meth:`fit_together`, in a single scan."""
        scored = df
        prediction_cols = [
            f"_prediction_{index}" for index in range(len(fitted_stages))
        ]
        for name, stages in zip(prediction_cols, fitted_stages):
            scored = (
                PipelineModel(stages)
                .transform(scored)
                .select(*scored.columns, col("prediction").alias(name))
            )
        return scored.withColumn("predictions", array(*prediction_cols)).drop(
            *prediction_cols
        )

    def fit(self, train: TrainingSet) -> list[Transformer]:
        """Fit only this learner and return its stages."""
        return self.fit_together([self], train)[0]

    def fit_group(self) -> Hashable:
        """Return a grouping key. Learners with equal keys can share passes over the data in :meth:`fit_together`."""
        return self

    def with_params(self, params: Mapping[str, Any]) -> Self:
        """Return a copy of this learner with the given hyperparameters overridden."""
        return replace(self, **params)

    def for_comparison(self) -> Self:
        """Return a learner that produces the same ``prediction`` but may skip work only the final model needs."""
        return self


def train_model(learner: Learner, df: DataFrame, problem: Problem) -> PipelineModel:
    """Fit the preprocessing stages and the model on ``df``. The returned pipeline scores raw rows and can be saved."""
    with TrainingSet.prepare(df, problem) as train:
        return fit_model(learner, train)


def fit_model(learner: Learner, train: TrainingSet) -> PipelineModel:
    """Fit a model like :func:`train_model`, but on an already preprocessed training set."""
    if train.row_count == 0:
        log.warning("there are no rows to learn from; %s will predict 0", learner)
    return PipelineModel([*train.preparation.stages, *learner.fit(train)])
