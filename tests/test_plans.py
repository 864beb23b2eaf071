"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest

from cartlens.queries import cleaning, exports, orders, profiling, sales, satisfaction
from tests.checks import executed_plan, settings


def count(pattern, plan):
    return len(re.findall(pattern, plan))


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        yield


@pytest.mark.parametrize(
    ("query", "scans", "shuffles"),
    [
        (orders.delivery_metrics, 1, 0),
        (profiling.price_outlier_rows, 1, 0),
        (cleaning.clean_customers, 1, 1),
        (exports.csv_infer_schema, 1, 1),
        (profiling.value_counts, 9, 1),
        (profiling.quality_report, 9, 2),
        (profiling.product_correlations, 1, 2),
        (satisfaction.order_satisfaction, 3, 3),
        (satisfaction.review_lag_by_score, 2, 4),
        (sales.order_detail, 4, 5),
    ],
)
def test_plan_has_expected_scans_and_shuffles_and_no_costly_operators(
    spark, small_dir, query, scans, shuffles
):
    plan = executed_plan(query(spark, small_dir))
    assert (count("FileScan", plan), count(r"\bExchange", plan)) == (scans, shuffles)
    assert count("Python|Cartesian|NestedLoop|SinglePartition", plan) == 0


def test_orders_by_month_prunes_columns_and_parses_timestamp_once(spark, small_dir):
    plan = executed_plan(orders.orders_by_month(spark, small_dir))
    assert (
        "ReadSchema: struct<order_purchase_timestamp:string>" in plan
        and count("RLIKE", plan) == 1
    )


def test_filters_are_pushed_down(spark, small_dir):
    plan = executed_plan(satisfaction.review_score_counts(spark, small_dir))
    assert "PushedFilters: [IsNotNull(review_score)]" in plan


def test_top_values_applies_window_group_limit_before_shuffle(spark, small_dir):
    assert (
        count(
            r"WindowGroupLimit .* Partial",
            executed_plan(profiling.top_values(spark, small_dir)),
        )
        == 1
    )


def test_export_files_are_split_into_records_once(spark, small_dir):
    assert (
        count(
            "StartsWith\\(file_text",
            executed_plan(exports.csv_infer_schema(spark, small_dir)),
        )
        == 1
    )
