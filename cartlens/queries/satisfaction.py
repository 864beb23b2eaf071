"""Queries for review scores, their correlations, and on-time delivery as a baseline predictor of satisfaction."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.ml.metrics import binary_metrics, classification_report, roc_auc
from cartlens.plans import satisfaction
from cartlens.sources.catalog import read_table, read_tables

_ORDER_REVIEW_TABLES = ("shop_orders", "order_reviews")
_SERVICE_TABLES = (*_ORDER_REVIEW_TABLES, "order_items")


def review_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by score."""
    return satisfaction.review_score_counts(
        read_table(spark, data_dir, "order_reviews")
    )


def orders_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to their reviews, keeping all columns from both tables."""
    orders, reviews = read_tables(spark, data_dir, _ORDER_REVIEW_TABLES).values()
    return satisfaction.orders_with_reviews(orders, reviews)


def review_lag_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the days from purchase to review, per review score."""
    orders, reviews = read_tables(spark, data_dir, _ORDER_REVIEW_TABLES).values()
    return satisfaction.review_lag_by_score(orders, reviews)


def order_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review score to its order's delivery metrics and item totals."""
    orders, reviews, items = read_tables(spark, data_dir, _SERVICE_TABLES).values()
    return satisfaction.order_satisfaction(orders, reviews, items)


def satisfaction_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations of review score with delivery time, delivery delay, price, freight and item count."""
    return satisfaction.satisfaction_correlations(
        _load_service_measures(spark, data_dir)
    )


def delivery_delay_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of delivery delay in days, per review score."""
    return satisfaction.delivery_delay_by_score(_load_service_measures(spark, data_dir))


def on_time_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 of on-time delivery predicting satisfaction."""
    return binary_metrics(
        _load_on_time_baseline_predictions(spark, data_dir), "satisfied", "on_time"
    )


def on_time_rule_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class and averaged precision, recall and F1 for the on-time baseline."""
    return classification_report(
        _load_on_time_baseline_predictions(spark, data_dir), "satisfied", "on_time"
    )


def earliness_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of delivery earliness as a predictor of satisfaction."""
    return roc_auc(
        _load_on_time_baseline_predictions(spark, data_dir), "satisfied", "earliness"
    )


def _load_service_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, reviews, items = read_tables(spark, data_dir, _SERVICE_TABLES).values()
    return satisfaction.service_measures(orders, reviews, items)


def _load_on_time_baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, reviews = read_tables(spark, data_dir, _ORDER_REVIEW_TABLES).values()
    return satisfaction.on_time_baseline_predictions(orders, reviews)
