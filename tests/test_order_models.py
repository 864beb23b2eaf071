"""Test the order models with default parameters, against exact results where possible and held-out rows otherwise."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from cartlens.jobs.results_sql import ORDER_FEATURES
from cartlens.queries import features
from cartlens.queries.features_sql import SATISFACTION_LABELS
from tests.checks import run_sql

parametrize_datasets = pytest.mark.parametrize("tables", ["medium_dir", "messy_dir"])


def sort_by_order_id(pdf):
    return pdf.sort_values("order_id", ignore_index=True)


def load_features_and_labels(data_dir):
    orders = sort_by_order_id(run_sql(SATISFACTION_LABELS, data_dir).df())
    return orders.drop(columns=["order_id", "satisfied"]), orders.satisfied.to_numpy()


def get_train_test_sets(result):
    assert result.order_id.is_unique and (result.split == "test").sum() == math.ceil(
        len(result) / 5
    )
    return result[result.split == "train"], result[result.split == "test"]


def test_saved_pipeline_imputes_new_data_with_fitted_modes(spark, messy_dir, tmp_path):
    features.impute_modes(spark, messy_dir, str(tmp_path))
    new_df = spark.sql(
        "SELECT CAST(NULL AS STRING) AS order_status, 'new' AS customer_state"
    )
    assert tuple(
        PipelineModel.load(f"{tmp_path}/preparation").transform(new_df).first()
    ) == ("status0", "new")
