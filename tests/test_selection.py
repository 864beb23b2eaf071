"""Tests for cross-validation and grid search against a NumPy reference that refits each fold."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from cartlens.ml.splits import assign_folds, holdout_split
from cartlens.ml.stored_rows import RawRowBlocks
from cartlens.ml.training import Problem, TrainingSet
from cartlens.sources.local import local_table

PROBLEM = Problem("key", "y", ("x",), is_classification=False)


@pytest.fixture
def noisy_step(spark):
    rng = np.random.default_rng(0)
    points = enumerate(rng.lognormal(size=302))
    rows = [
        (key, None if key % 6 == 0 else x, 3.0 * (x > 2) + rng.normal())
        for key, x in points
    ]
    return local_table(spark, rows, "key int, x double, y double")


def test_shared_raw_blocks_apply_per_fold_feature_preparation(spark):
    colours = [None, "red", "red", "blue", "green", "green", "green", None, "amber"]
    rows = [
        (key, None if key == 2 else key**2, colour, key // 3, key)
        for key, colour in enumerate(colours)
    ]
    df = local_table(spark, rows, "key int, x int, colour string, fold int, y int")
    df = df.withColumn("blank", lit(None).cast("string"))
    problem = Problem("key", "y", ("colour", "blank", "x"), is_classification=False)
    raw_blocks = RawRowBlocks(df, "key", "y", problem.features, "fold")
    for fold in (1, 2):
        training_set = TrainingSet.prepare(
            df.filter(col("fold") != fold), problem, lambda: raw_blocks, fold
        )
        actual = training_set.blocks.reduce(
            lambda block: np.c_[block.labels, block.features], np.concatenate
        )
        assert sorted(actual.tolist()) == sorted(
            [row.label, *row.features] for row in training_set.rows.collect()
        )
    raw_blocks.release()
