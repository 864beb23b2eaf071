"""Cached raw training rows that tasks preprocess block by block.

Caching before preprocessing lets all folds of a hyperparameter search share one copy, and a string column needs only
one number per row regardless of its cardinality.
"""

from collections import ChainMap
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, lit

from cartlens.functions.names import quoted_col
from cartlens.ml.blocks import Block, Blocks, PickledOnce
from cartlens.ml.preparation import (
    CategoryEncoder,
    CategoryEncoderModel,
    ImputerModel,
    ScalerModel,
)
from cartlens.operators.columns import get_columns_by_type


class RawRowBlocks:
    """Blocks of raw rows holding numeric features, category indices and the fold index. Missing values are NaN."""

    def __init__(
        self,
        df: DataFrame,
        key: str,
        label: str,
        features: Sequence[str],
        fold: str | None = None,
    ) -> None:
        self._numeric = [
            name for name in features if name in get_columns_by_type(df, "numeric")
        ]
        string_cols = [
            name for name in features if name in get_columns_by_type(df, "text")
        ]
        encoder = (
            CategoryEncoder(string_cols).fit(df)
            if string_cols
            else CategoryEncoderModel(widths={})
        )
        self._categories = _categories(encoder)
        block_cols = [
            quoted_col(name)
            for name in (*self._numeric, *(f"{name}_position" for name in string_cols))
        ]
        block_cols.append(lit(None) if fold is None else quoted_col(fold))
        assembled_df = encoder.transform(df).select(
            quoted_col(key).alias("key"),
            array(
                *(coalesce(value.cast("double"), lit(np.nan)) for value in block_cols)
            ).alias("features"),
            quoted_col(label).cast("double").alias("label"),
        )
        self._blocks = Blocks.of(
            assembled_df,
            df.count(),
            len(self._numeric) + sum(map(len, self._categories.values())),
        )

    def prepared(
        self, preprocessor: PipelineModel, holdout_fold: int | None = None
    ) -> Blocks:
        """Return the rows outside ``holdout_fold``, transformed by a preprocessor that was fitted on those rows."""
        stages = preprocessor.stages
        fills = ChainMap(
            *(
                stage.learned["fills"]
                for stage in stages
                if isinstance(stage, ImputerModel)
            )
        )
        scales = next(
            (
                stage.learned["scales"]
                for stage in stages
                if isinstance(stage, ScalerModel)
            ),
            {},
        )
        vocabularies = next(
            (
                _categories(stage)
                for stage in stages
                if isinstance(stage, CategoryEncoderModel)
            ),
            {},
        )
        medians, means, stddevs = (
            np.array([[fills[name], *scales[name]] for name in self._numeric])
            .reshape(-1, 3)
            .T
        )
        encodings = [
            (
                col_index,
                category_to_id[fills[name]],
                np.array([category_to_id[value] for value in vocabularies[name]]),
            )
            for col_index, (name, category_to_id) in enumerate(
                self._categories.items(), len(medians)
            )
            if vocabularies[name]
        ]

        @PickledOnce
        def preprocess_block(block: Block) -> Block:
            mask = block.features[:, -1] != (
                np.nan if holdout_fold is None else holdout_fold
            )
            raw = block.features[mask]
            numeric = raw[:, : len(medians)]
            scaled = (np.where(np.isnan(numeric), medians, numeric) - means) / stddevs
            one_hot = [
                np.nan_to_num(raw[:, [col_index]], nan=mode) == ids
                for col_index, mode, ids in encodings
            ]
            features = np.hstack([scaled, *one_hot])
            return Block(
                number=block.number,
                places=block.places[mask],
                features=features,
                labels=block.labels[mask],
            )

        return replace(self._blocks, view=preprocess_block)

    def release(self) -> None:
        """Release the cached blocks."""
        self._blocks.release()


def _categories(encoder: CategoryEncoderModel) -> dict[str, dict[str, int]]:
    """Collect each column's category-to-index mapping, in index order. There is one entry per one-hot feature."""
    columns = encoder.learned["widths"]
    rows = encoder.categories.orderBy("position").collect() if columns else []
    return {
        name: {row.value: row.position for row in rows if row.column_name == name}
        for name in columns
    }
