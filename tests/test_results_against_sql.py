"""Tests that each deterministic query matches its DuckDB reference SQL on typical, messy and empty tables."""

import pytest

from cartlens.jobs import results_sql as job_sql
from cartlens.jobs.cleaning import run_cleaning
from cartlens.jobs.feature_store import refresh_order_features
from cartlens.jobs.features import build_cleaned_order_features, build_order_features
from cartlens.operators import frequencies, joins, numeric_profile, quality
from cartlens.operators.stacking import CountedTables
from cartlens.queries import (
    cleaning,
    cleaning_sql,
    features,
    features_sql,
    orders,
    orders_sql,
    profiling,
    profiling_sql,
    sales,
    sales_sql,
    satisfaction,
    satisfaction_sql,
)
from cartlens.sources.catalog import business_columns, read_tables
from cartlens.sources.schemas import SHOP_TABLES
from cartlens.streaming import results_sql as stream_sql
from cartlens.streaming.cleaning import stream_clean_reviews, stream_upsert_products
from cartlens.streaming.monitoring import stream_item_profile, stream_orders_by_month
from cartlens.streaming.review_lag import stream_review_lag
from tests.checks import assert_matches_sql, settings

SINGLE_TABLE_QUERIES = {
    cleaning.clean_orders: cleaning_sql.CLEAN_ORDERS,
    cleaning.clean_reviews: cleaning_sql.CLEAN_REVIEWS,
    cleaning.clean_customers: cleaning_sql.CLEAN_CUSTOMERS,
    cleaning.clean_sellers: cleaning_sql.CLEAN_SELLERS,
    cleaning.clean_geolocation: cleaning_sql.CLEAN_GEOLOCATION,
    cleaning.complete_product_measures: cleaning_sql.COMPLETE_PRODUCT_MEASURES,
    profiling.table_shapes: profiling_sql.TABLE_SHAPES,
    profiling.quality_report: profiling_sql.QUALITY_REPORT,
    profiling.distinct_counts: profiling_sql.DISTINCT_COUNTS,
    profiling.missing_report: profiling_sql.MISSING_REPORT,
    profiling.duplicate_report: profiling_sql.DUPLICATE_REPORT,
    profiling.missing_matrix: profiling_sql.MISSING_MATRIX,
    profiling.describe_numeric: profiling_sql.DESCRIBE_NUMERIC,
    profiling.outlier_report: profiling_sql.OUTLIER_REPORT,
    profiling.auto_histograms: profiling_sql.AUTO_HISTOGRAMS,
    profiling.density_curves: profiling_sql.DENSITY_CURVES,
    profiling.money_quantiles: profiling_sql.MONEY_QUANTILES,
    profiling.price_outlier_rows: profiling_sql.PRICE_OUTLIER_ROWS,
    profiling.value_counts: profiling_sql.VALUE_COUNTS,
    profiling.top_values: profiling_sql.TOP_VALUES,
    profiling.product_correlations: profiling_sql.PRODUCT_CORRELATIONS,
    profiling.ranked_product_correlations: profiling_sql.RANKED_PRODUCT_CORRELATIONS,
    orders.order_calendar: orders_sql.ORDER_CALENDAR,
    orders.orders_by_month: orders_sql.ORDERS_BY_MONTH,
    orders.orders_by_weekday: orders_sql.ORDERS_BY_WEEKDAY,
    orders.orders_by_hour: orders_sql.ORDERS_BY_HOUR,
    orders.delivery_metrics: orders_sql.DELIVERY_METRICS,
    orders.valid_deliveries: orders_sql.VALID_DELIVERIES,
    orders.delivery_time_distribution: orders_sql.DELIVERY_TIME_DISTRIBUTION,
    orders.delivery_time_density: orders_sql.DELIVERY_TIME_DENSITY,
    orders.estimated_vs_actual: orders_sql.ESTIMATED_VS_ACTUAL,
    orders.delivery_estimate_metrics: orders_sql.DELIVERY_ESTIMATE_METRICS,
    sales.order_item_totals: sales_sql.ORDER_ITEM_TOTALS,
    sales.customers_and_sellers_by_state: sales_sql.CUSTOMERS_AND_SELLERS_BY_STATE,
    satisfaction.review_score_counts: satisfaction_sql.REVIEW_SCORE_COUNTS,
    stream_orders_by_month: stream_sql.DISTINCT_ORDERS_BY_MONTH,
    stream_item_profile: stream_sql.ITEM_PROFILE,
    stream_clean_reviews: stream_sql.DISTINCT_REVIEWS,
}
JOINING_QUERIES = {
    run_cleaning: job_sql.CLEANING_SUMMARY,
    build_order_features: job_sql.ORDER_FEATURES,
    build_cleaned_order_features: job_sql.CLEANED_ORDER_FEATURES,
    refresh_order_features: job_sql.REFRESHED_ORDER_FEATURES,
    cleaning.clean_products: cleaning_sql.CLEAN_PRODUCTS,
    cleaning.cleaning_audit: cleaning_sql.CLEANING_AUDIT,
    orders.delivery_correlations: orders_sql.DELIVERY_CORRELATIONS,
    sales.translated_products: sales_sql.TRANSLATED_PRODUCTS,
    sales.product_sales: sales_sql.PRODUCT_SALES,
    sales.orders_with_items: sales_sql.ORDERS_WITH_ITEMS,
    sales.order_detail: sales_sql.ORDER_DETAIL,
    sales.price_by_category: sales_sql.PRICE_BY_CATEGORY,
    sales.price_distribution: sales_sql.PRICE_DISTRIBUTION,
    sales.price_density: sales_sql.PRICE_DENSITY,
    satisfaction.orders_with_reviews: satisfaction_sql.ORDERS_WITH_REVIEWS,
    satisfaction.review_lag_by_score: satisfaction_sql.REVIEW_LAG_BY_SCORE,
    satisfaction.order_satisfaction: satisfaction_sql.ORDER_SATISFACTION,
    satisfaction.satisfaction_correlations: satisfaction_sql.SATISFACTION_CORRELATIONS,
    satisfaction.delivery_delay_by_score: satisfaction_sql.DELIVERY_DELAY_BY_SCORE,
    satisfaction.on_time_rule_metrics: satisfaction_sql.ON_TIME_RULE_METRICS,
    satisfaction.on_time_rule_class_report: satisfaction_sql.ON_TIME_RULE_CLASS_REPORT,
    satisfaction.earliness_roc_auc: satisfaction_sql.EARLINESS_ROC_AUC,
    features.feature_histograms: features_sql.FEATURE_HISTOGRAMS,
    features.satisfaction_labels: features_sql.SATISFACTION_LABELS,
    features.impute_medians: features_sql.MEDIAN_IMPUTED_FEATURES,
    features.standardize_features: features_sql.STANDARDIZED_FEATURES,
    features.impute_modes: features_sql.MODE_IMPUTED_CATEGORIES,
    features.one_hot_encode: features_sql.ONE_HOT_POSITIONS,
    features.feature_matrix: features_sql.FEATURE_MATRIX,
    stream_upsert_products: stream_sql.PRODUCT_CATALOGUE,
    stream_review_lag: stream_sql.REVIEW_LAGS,
}
ALL_QUERIES = SINGLE_TABLE_QUERIES | JOINING_QUERIES


@pytest.mark.parametrize("tables", ["small_dir", "messy_dir", "empty_dir"])
@pytest.mark.parametrize("query", ALL_QUERIES)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), ALL_QUERIES[query], data_dir)


@pytest.mark.parametrize("tables", ["messy_dir", "empty_dir"])
def test_profiles_from_materialized_counts_match_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counted_tables = CountedTables(
        business_columns(read_tables(spark, data_dir, SHOP_TABLES))
    )
    profile = numeric_profile.NumericProfile(counted_tables)
    reports = {
        profiling_sql.QUALITY_REPORT: quality.quality_report(counted_tables),
        profiling_sql.TOP_VALUES: frequencies.get_top_values(counted_tables),
        profiling_sql.DESCRIBE_NUMERIC: profile.describe(),
        profiling_sql.OUTLIER_REPORT: profile.outliers(),
        profiling_sql.AUTO_HISTOGRAMS: profile.histograms(),
        profiling_sql.DENSITY_CURVES: numeric_profile.compute_density_curves(
            counted_tables
        ),
    }
    for reference_sql, report_df in reports.items():
        assert_matches_sql(report_df, reference_sql, data_dir)
        assert not any(data_dir in path for path in report_df.inputFiles())


@pytest.mark.parametrize("query", JOINING_QUERIES)
def test_query_matches_reference_sql_with_shuffle_and_salted_joins(
    spark, messy_dir, monkeypatch, query
):
    monkeypatch.setattr(joins, "_MIN_HOT_ROWS", 0)
    monkeypatch.setattr(joins, "_SAMPLED_SHARE", 1.0)
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with settings(spark, large_table_conf):
        assert_matches_sql(query(spark, messy_dir), ALL_QUERIES[query], messy_dir)
