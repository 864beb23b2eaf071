"""Tests that feature preparation is fitted on training data only and can be saved and reloaded."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from cartlens.ml.preparation import (
    CategoryEncoder,
    FeaturePreparation,
    MedianImputer,
    ModeImputer,
    PopulationScaler,
)
from cartlens.sources.local import local_table

DDL = "key int, number bigint, constant double, empty double, text string, no_text string, flag boolean"
FEATURES = ["text", "number", "constant", "empty", "no_text", "flag"]


@pytest.fixture
def training(spark):
    pairs = [(1, "b"), (2, "a"), (3, "b"), (4, "a"), (None, "c"), (None, None)]
    return local_table(
        spark, [(0, number, 0.1, None, text, None, True) for number, text in pairs], DDL
    )


@pytest.fixture
def later(spark):
    return local_table(
        spark,
        [
            (0, None, None, None, None, None, None),
            (1, 100, 1.1, 5.0, "z", "new", False),
        ],
        DDL,
    )


def collect_feature_vectors(prepared_df):
    return np.array([row.features for row in prepared_df.orderBy("key").collect()])


def test_each_stage_fits_expected_parameters(training):
    assert MedianImputer(["number", "empty"]).fit(training).learned == {
        "fills": {"number": 2.5}
    }
    assert ModeImputer(["text", "no_text"]).fit(training).learned == {
        "fills": {"text": "a"}
    }
    assert CategoryEncoder(["text", "no_text"]).fit(training).learned == {
        "widths": {"text": 3, "no_text": 0}
    }
    assert PopulationScaler(["number", "constant", "empty"]).fit(training).learned[
        "scales"
    ] == {
        "number": pytest.approx([2.5, 1.118034]),
        "constant": [0.1, 1.0],
        "empty": [None, 1.0],
    }


def test_stages_compose_in_spark_pipeline(training, later):
    model = Pipeline(
        stages=[MedianImputer(["number"]), PopulationScaler(["number"])]
    ).fit(training)
    assert [row.number for row in model.transform(later).collect()] == pytest.approx(
        [0, 97.5 / np.sqrt(5 / 6)]
    )


def test_vectors_have_numeric_then_one_hot_features_before_and_after_reload(
    training, later, tmp_path
):
    model = FeaturePreparation(FEATURES).fit(training)
    expected = np.array([[0, 0, 0, 1, 0, 0], [97.5 / np.sqrt(5 / 6), 1, 5, 0, 0, 0]])
    assert collect_feature_vectors(model.transform(later)) == pytest.approx(expected)
    model.save(str(tmp_path / "model"))
    assert collect_feature_vectors(
        PipelineModel.load(str(tmp_path / "model")).transform(later)
    ) == pytest.approx(expected)
