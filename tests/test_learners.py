"""Test learners on synthetic data with a known signal, against brute-force solutions and held-out rows."""

import numpy as np
import pytest

from cartlens.ml import blocks
from cartlens.ml.training import Problem, TrainingSet
from cartlens.sources.local import local_table
from tests.checks import settings

REGRESSION_PROBLEM = Problem("key", "y", ("a", "b", "noise"), is_classification=False)
CLASSIFICATION_PROBLEM = Problem(
    "key", "y", ("a", "b", "noise"), is_classification=True
)


def get_learner_name(learner):
    return type(learner).__name__


def make_synthetic_df(spark, label_fn, seed=0, num_rows=800):
    """Generate rows labelled by ``label_fn(a, b)``. The ``noise`` feature is uninformative and often null."""
    samples = enumerate(np.random.default_rng(seed).normal(size=(num_rows, 3)).tolist())
    rows = [
        (key, a, b, None if key % 5 == 0 else noise, float(label_fn(a, b)))
        for key, (a, b, noise) in samples
    ]
    return local_table(
        spark, rows, "key int, a double, b double, noise double, y double"
    )


def nonlinear_target(a, b):
    return 3 * abs(a) + b


def ring(a, b):
    return a * a + b * b > 1.4


def collect_predictions(model, df):
    scored_df = model.transform(df).orderBy("key")
    return scored_df.select(
        "y", *sorted({"prediction", "probability", "margin"} & set(scored_df.columns))
    ).toPandas()


@pytest.mark.parametrize(("max_partitions", "partitions"), [(100, 10), (2, 2)])
def test_block_summaries_are_merged_by_tree_reduction(
    spark, monkeypatch, max_partitions, partitions
):
    monkeypatch.setattr(blocks, "_MAX_PARTITIONS", max_partitions)
    monkeypatch.setattr(blocks, "_MAX_CELLS_PER_BLOCK", 80 * 4)
    monkeypatch.setattr(blocks, "_FAN_IN", 3)

    def merge(summaries):
        if len(summaries) > 3:
            raise ValueError("too many summaries in one place")
        return sum(summaries, [])

    small_batches = settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1000"}
    )
    with small_batches, TrainingSet.prepare(
        make_synthetic_df(spark, ring), CLASSIFICATION_PROBLEM
    ) as train:
        block_sizes = dict(
            train.blocks.reduce(
                lambda block: [(block.number, len(block.labels))], merge
            )
        )
    assert (
        train.blocks.count == partitions
        and sum(block_sizes.values()) == 800
        and max(block_sizes.values()) < 200
    )
