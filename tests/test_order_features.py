"""Test order features against manually calculated values for five orders."""

import pytest

from cartlens.jobs.features import read_feature_inputs
from cartlens.plans.delivery import delivery_metrics
from cartlens.plans.features import order_features, satisfaction_labels
from tests import shop
from tests.checks import assert_same_rows


@pytest.fixture
def tables(spark, tmp_path):
    return read_feature_inputs(
        spark, shop.write_tables(tmp_path, shop.minimal_tables())
    )


def test_delivery_metrics(tables):
    metrics_df = delivery_metrics(tables["shop_orders"])
    columns = [
        "delivery_time",
        "estimated_delivery_time",
        "delivery_delay",
        "valid_delivery",
    ]
    assert_same_rows(
        metrics_df.select("order_id", *columns).collect(),
        [
            ("o1", 3, 8, -5, True),
            ("o2", 13, 8, 5, True),
            ("o3", None, 15, None, False),
            ("o4", -1, 2, -3, False),
            ("o5", 4, 6, -3, True),
        ],
    )


def test_review_fan_out_doubles_totals_and_missing_reviews_are_median_imputed(tables):
    features_df = order_features(tables)
    columns = [
        "delivery_diff",
        "review_score",
        "review_delay",
        "price",
        "freight_value",
        "product_weight_g",
    ]
    assert_same_rows(
        features_df.select("order_id", *columns, "items_count").collect(),
        [
            ("o1", 5, 3.5, 5.0, 300.0, 15.0, 200.0, 4),
            ("o2", -5, 1.0, 14.0, 80.0, 8.0, 100.0, 1),
            ("o3", None, 3.5, 5.0, 30.0, 5.0, None, 1),
            ("o4", 3, 5.0, 1.0, 20.0, 4.0, None, 1),
        ],
    )
    assert [
        row.order_id
        for row in satisfaction_labels(features_df).filter("satisfied = 1").collect()
    ] == ["o4"]


def test_fan_out_and_imputation_can_be_disabled(tables):
    features_df = order_features(tables, fan_out=False, fill_reviews=False).filter(
        "order_id IN ('o1', 'o3')"
    )
    actual = features_df.select(
        "order_id", "price", "items_count", "review_score"
    ).collect()
    assert_same_rows(actual, [("o1", 150.0, 2, 3.5), ("o3", 30.0, 1, None)])
