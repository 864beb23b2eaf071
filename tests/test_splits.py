"""Tests that splits have exact sizes and that random assignment depends only on the seed."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, format_string

from cartlens.ml.splits import assign_folds, holdout_split, stratified_split
from cartlens.queries import features, features_sql
from tests.checks import assert_same_rows, run_sql


def make_labelled_df(spark, *class_sizes):
    label = sum((col("id") >= int(end)).cast("int") for end in np.cumsum(class_sizes))
    return spark.range(sum(class_sizes)).select(
        format_string("k%05d", "id").alias("key"), label.alias("label")
    )


def collect_test_keys(split_df):
    return {row.key for row in split_df.where("split = 'test'").collect()}


@pytest.mark.parametrize(
    ("rows", "share", "expected"),
    [(0, 0.2, 0), (1, 0.2, 1), (15, 0.2, 3), (100, 0.07, 7)],
)
def test_holdout_size_is_rounded_up_exactly(spark, rows, share, expected):
    assert (
        len(
            collect_test_keys(
                holdout_split(make_labelled_df(spark, rows), "key", share)
            )
        )
        == expected
    )


def test_split_assignment_depends_only_on_seed(spark):
    df = make_labelled_df(spark, 5001)
    test_keys = collect_test_keys(holdout_split(df, "key"))
    assert (
        collect_test_keys(holdout_split(df.orderBy(desc("key")).repartition(13), "key"))
        == test_keys
    )
    reseeded_keys = collect_test_keys(holdout_split(df, "key", seed=1))
    assert len(reseeded_keys) == len(test_keys) == 1001 and len(
        reseeded_keys & test_keys
    ) == pytest.approx(200, abs=60)
    assert np.mean([int(key[1:]) for key in test_keys]) == pytest.approx(2500, abs=200)


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [((7, 94), [1, 20]), ((9, 92), [2, 19]), ((11,), [3]), ((1, 2, 9), [0, 1, 2])],
)
def test_stratified_split_uses_largest_remainder_allocation(spark, sizes, quotas):
    split_pdf = stratified_split(
        make_labelled_df(spark, *sizes), "key", "label"
    ).toPandas()
    assert (split_pdf.split == "test").groupby(split_pdf.label).sum().tolist() == quotas


@pytest.mark.parametrize("sizes", [(1, 1), (4, 4), (5, 8), (100, 302, 2)])
def test_stratified_folds_are_balanced_overall_and_per_class(spark, sizes):
    folds_pdf = assign_folds(
        make_labelled_df(spark, *sizes), "key", 3, "label"
    ).toPandas()
    counts = pd.crosstab(folds_pdf.label, folds_pdf.fold).reindex(
        columns=range(3), fill_value=0
    )
    assert (counts.max(axis=1) - counts.min(axis=1) <= 1).all()
    assert counts.sum().tolist() == [
        len(fold) for fold in np.array_split(range(sum(sizes)), 3)
    ]


def test_rejects_invalid_split_parameters(spark):
    with pytest.raises(ValueError):
        holdout_split(make_labelled_df(spark, 5), "key", 1.0)
    with pytest.raises(ValueError):
        assign_folds(make_labelled_df(spark, 5), "key", 1)


def test_order_splits_contain_expected_orders(spark, messy_dir):
    labels_pdf = run_sql(features_sql.SATISFACTION_LABELS, messy_dir).df()
    delivered_pdf = labels_pdf.dropna(subset="delivery_time")
    for split_df, expected in [
        (
            features.holdout_split(spark, messy_dir),
            zip(delivered_pdf.order_id, delivered_pdf.delivery_time.tolist()),
        ),
        (
            features.stratified_split(spark, messy_dir),
            zip(labels_pdf.order_id, labels_pdf.satisfied),
        ),
    ]:
        assert_same_rows(split_df.drop("split").collect(), expected)
        assert split_df.where("split = 'test'").count() == math.ceil(
            split_df.count() / 5
        )


def test_search_and_validation_folds_are_independent(spark, medium_dir):
    folds_pdf = features.assign_folds(spark, medium_dir).toPandas()
    counts = pd.crosstab(folds_pdf.search_fold, folds_pdf.validation_fold)
    assert counts.sum().tolist() == [
        len(fold) for fold in np.array_split(folds_pdf.index, 5)
    ]
    assert counts.to_numpy() == pytest.approx(
        np.full((3, 5), len(folds_pdf) / 15), rel=0.2
    )
