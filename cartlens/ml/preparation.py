"""Feature preprocessing stages that are fitted on training data and can then be saved and applied to any DataFrame.

MLlib's built-in stages produce different results: ``Imputer`` uses an approximate median that never averages the two
middle values, and ``StandardScaler`` divides by the sample standard deviation.
"""

import math
from collections.abc import Sequence
from typing import Any

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    get,
    lit,
    stddev_pop,
)

from cartlens.concurrency import run_concurrently
from cartlens.functions.names import quoted_col, quoted
from cartlens.functions.numbers import double_literal
from cartlens.ml.stages import LearnedStage
from cartlens.operators.cleaning import fill_values
from cartlens.operators.columns import get_columns_by_type
from cartlens.operators.frequencies import get_column_modes
from cartlens.operators.joins import skew_join
from cartlens.operators.order_statistics import Moments, OrderStatistics, column_medians
from cartlens.operators.ranking import number_rows
from cartlens.operators.stacking import ColumnStack
from cartlens.sources.storage import materialize


class ImputerModel(LearnedStage):
    """Imputes nulls using the per-column values in ``fills``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return fill_values(dataset, self.learned["fills"])


class ScalerModel(LearnedStage):
    """Standardizes columns to ``(value - mean) / stddev`` using the per-column ``[mean, stddev]`` in ``scales``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                name: (quoted_col(name) - double_literal(mean)) / stddev
                for name, (mean, stddev) in self.learned["scales"].items()
            }
        )


class CategoryEncoderModel(LearnedStage):
    """Adds ``<column>_position``, the category index of the value, for each column in ``widths``.

    Null and unseen values get a null index. Categories are joined from a lookup table rather than held in memory.

    Attributes:
        categories: lookup table with the ``column_name``, ``value`` and ``position`` of every category.
    """

    def __init__(self, categories: DataFrame | None = None, **state: Any) -> None:
        super().__init__(**state)
        self.categories = categories

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded = dataset
        for name in self.learned["widths"]:
            lookup = self.categories.filter(col("column_name") == name).select(
                col("value").alias(name), col("position").alias(f"{name}_position")
            )
            encoded = skew_join(
                encoded, lookup, name, "left", unique="right", left_keys=dataset
            )
        position_columns = [f"{name}_position" for name in self.learned["widths"]]
        return encoded.select(*map(quoted, [*dataset.columns, *position_columns]))

    def save_tables(self, spark: SparkSession, path: str) -> None:
        self.categories.write.parquet(f"{path}/categories")

    def load_tables(self, spark: SparkSession, path: str) -> None:
        self.categories = spark.read.parquet(f"{path}/categories")


class OneHotTransformer(LearnedStage):
    """One-hot encodes each ``<column>_position`` into ``<column>_indicators``, a sparse vector sized by ``widths``.

    A null position produces an all-zero vector.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for name, width in self.learned["widths"].items():
            # Unseen values map to an extra, last category, which the encoder drops. Declaring the number of
            # categories in the column metadata lets the encoder fit without scanning the data.
            metadata = {"ml_attr": {"type": "nominal", "num_vals": width + 1}}
            index = coalesce(quoted(f"{name}_position"), lit(width)).alias(
                "_index", metadata=metadata
            )
            indexed = dataset.select("*", index)
            encoder = OneHotEncoder(
                inputCol="_index", outputCol=f"{name}_indicators", dropLast=True
            )
            dataset = encoder.fit(indexed).transform(indexed).drop("_index")
        return dataset


class FeatureAssembler(LearnedStage):
    """Assembles a ``features`` array: the ``numeric`` columns, then the one-hot vectors of the columns in ``widths``.

    Unlike MLlib vectors, plain arrays stay within whole-stage codegen and pass to Arrow without conversion.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        numeric_features = array(*map(quoted, self.learned["numeric"])).cast(
            "array<double>"
        )
        indicators = (
            vector_to_array(quoted_col(f"{name}_indicators"))
            for name in self.learned["widths"]
        )
        return dataset.withColumn("features", concat(numeric_features, *indicators))


class _ColumnEstimator(Estimator):
    def __init__(self, columns: Sequence[str]) -> None:
        super().__init__()
        self.columns = list(columns)


class MedianImputer(_ColumnEstimator):
    """Fits an imputer using the exact median of each numeric column. All-null columns are left unchanged."""

    def _fit(self, dataset: DataFrame) -> ImputerModel:
        return ImputerModel(fills=column_medians(dataset, self.columns))


class ModeImputer(_ColumnEstimator):
    """Fits an imputer using the mode of each text column, breaking ties by the smallest value."""

    def _fit(self, dataset: DataFrame) -> ImputerModel:
        return ImputerModel(fills=get_column_modes(dataset, self.columns))


class PopulationScaler(_ColumnEstimator):
    """Fits a scaler using each column's mean and population standard deviation.

    Constant columns use a scale of 1. Columns that are all null in the training data are transformed to null.
    """

    def _fit(self, dataset: DataFrame) -> ScalerModel:
        agg_exprs = (avg("value"), stddev_pop("value"), F.min("value"), F.max("value"))
        stats = (
            ColumnStack.of_columns(dataset, self.columns, "numeric")
            .values.groupBy("series")
            .agg(*agg_exprs)
        )
        scales = {name: [None, 1.0] for name in self.columns}
        for series, mean, stddev, min_value, max_value in stats.collect():
            scales[self.columns[series]] = (
                [min_value, 1.0] if min_value == max_value else [mean, stddev]
            )
        return ScalerModel(scales=scales)


class CategoryEncoder(_ColumnEstimator):
    """Indexes the distinct non-null values of each text column, in code point order."""

    def _fit(self, dataset: DataFrame) -> CategoryEncoderModel:
        distinct_values = ColumnStack.of_columns(
            dataset, self.columns, "text"
        ).values.distinct()
        categories = materialize(
            number_rows(distinct_values, "series", ["value"], "position").select(
                get(lit(self.columns), "series").alias("column_name"),
                "value",
                col("position").cast("int"),
            )
        )
        cardinalities = dict(categories.groupBy("column_name").count().collect())
        return CategoryEncoderModel(
            categories,
            widths={name: cardinalities.get(name, 0) for name in self.columns},
        )


class FeaturePreparation(_ColumnEstimator):
    """Fits the full preprocessing pipeline from input columns to a ``features`` array.

    The array holds the numeric columns (median-imputed and standardized), followed by the text columns (mode-imputed
    and one-hot encoded). Other column types are excluded. Imputation and scaling also overwrite the input columns.
    """

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        numeric_cols = [
            name
            for name in self.columns
            if name in get_columns_by_type(dataset, "numeric")
        ]
        text_cols = [
            name
            for name in self.columns
            if name in get_columns_by_type(dataset, "text")
        ]
        stages, mode_imputer, encoder = run_concurrently(
            dataset.sparkSession,
            lambda: (
                _fit_imputer_and_scaler(dataset, numeric_cols) if numeric_cols else []
            ),
            lambda: ModeImputer(text_cols).fit(dataset),
            lambda: (
                CategoryEncoder(text_cols).fit(dataset)
                if text_cols
                else CategoryEncoderModel(widths={})
            ),
        )
        widths = {
            name: width
            for name, width in encoder.learned["widths"].items()
            if width > 0
        }
        if text_cols:
            stages += [mode_imputer, encoder, OneHotTransformer(widths=widths)]
        return PipelineModel(
            [*stages, FeatureAssembler(numeric=numeric_cols, widths=widths)]
        )


def get_feature_names(model: PipelineModel) -> list[str]:
    """Return the name of each element of ``features``. One-hot indicators are named ``<column>[<position>]``."""
    (layout,) = (
        stage.learned for stage in model.stages if isinstance(stage, FeatureAssembler)
    )
    indicators = [
        f"{name}[{position}]"
        for name, width in layout["widths"].items()
        for position in range(width)
    ]
    return [*layout["numeric"], *indicators]


def explode_features(model: PipelineModel, df: DataFrame, key: str) -> DataFrame:
    """Apply a fitted :class:`FeaturePreparation` and return the feature vectors in long format.

    Each row of ``df`` produces one row per numeric feature and per active one-hot indicator, with its ``key``,
    ``position``, ``feature`` name and ``value``. Indicators are named ``<column>=<category>``.
    """
    numeric_cols = [
        name
        for stage in model.stages
        if isinstance(stage, ScalerModel)
        for name in stage.learned["scales"]
    ]
    entries = [
        (lit(position), lit(name), quoted_col(name))
        for position, name in enumerate(numeric_cols)
    ]
    offset = len(numeric_cols)
    for stage in model.stages:
        if isinstance(stage, OneHotTransformer):
            for name, width in stage.learned["widths"].items():
                feature_name = concat(lit(f"{name}="), quoted_col(name))
                entries.append(
                    (quoted_col(f"{name}_position") + offset, feature_name, lit(1.0))
                )
                offset += width
    stack_expr = F.stack(
        lit(len(entries)), *(column for entry in entries for column in entry)
    )
    long_form = model.transform(df).select(
        quoted(key), stack_expr.alias("position", "feature", "value")
    )
    return long_form.filter(col("position").isNotNull())


def _fit_imputer_and_scaler(
    dataset: DataFrame, columns: Sequence[str]
) -> list[Transformer]:
    """Fit the equivalent of :class:`MedianImputer` then :class:`PopulationScaler`, imputing 0 for all-null columns.

    The scaler needs no extra pass: imputation only adds copies of the median to the moments of the non-null values.
    """
    row_count_series = len(columns)
    stack = ColumnStack.of_columns(
        dataset.withColumn("_row", lit(0)), [*columns, "_row"], "numeric"
    )
    order_stats = OrderStatistics(stack, with_moments=True)
    medians = order_stats.quantiles([0.5])
    row_count = order_stats.counts.get(row_count_series, 0)
    fills, scales = {}, {}
    for series, name in enumerate(columns):
        (median,) = medians.get(series, [0.0])
        fills[name], scales[name] = median, [median, 1.0]
        if (
            observed := order_stats.moments.get(series)
        ) and observed.low < observed.high:
            null_count = row_count - observed.count
            imputed = Moments.pooled(
                [
                    observed,
                    Moments(null_count, null_count * median, 0.0, median, median),
                ]
            )
            scales[name] = [imputed.mean, math.sqrt(imputed.squares / row_count)]
    return [ImputerModel(fills=fills), ScalerModel(scales=scales)]
