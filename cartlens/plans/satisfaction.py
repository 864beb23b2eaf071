"""Analysis of how review scores relate to delivery performance and order size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from cartlens.functions.times import elapsed_days, elapsed_seconds
from cartlens.operators.cleaning import drop_missing
from cartlens.operators.correlation import correlation_matrix
from cartlens.operators.distributions import compute_box_stats
from cartlens.operators.joins import skew_join
from cartlens.plans.delivery import (
    ORDER_ROW_COUNT,
    delivery_delay,
    delivery_time,
    aggregate_per_order,
)
from cartlens.plans.sales import order_item_totals
from cartlens.sources.schemas import (
    DELIVERY_DATE,
    ESTIMATED_DELIVERY_DATE,
    PURCHASE_TIMESTAMP,
    REVIEW_DATE,
)

SATISFIED_SCORE = 4
"""Minimum review score for a customer to count as satisfied."""

_SERVICE_MEASURES = (
    "review_score",
    "delivery_time",
    "delivery_delay",
    "price",
    "freight_value",
    "item_count",
)


def satisfied(threshold: float = SATISFIED_SCORE) -> Column:
    """Return 1 if ``review_score`` is at least ``threshold``, or 0 if it is lower."""
    return (col("review_score") >= threshold).cast("int").alias("satisfied")


def days_to_review() -> Column:
    """Return the days from purchase to review creation."""
    return elapsed_days(col(REVIEW_DATE), col(PURCHASE_TIMESTAMP)).alias(
        "days_to_review"
    )


def review_score_counts(reviews: DataFrame) -> DataFrame:
    """Count review rows per score."""
    scores = drop_missing(reviews.select("review_score"))
    return scores.groupBy("review_score").agg(count("*").alias("review_count"))


def orders_with_reviews(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Inner join orders to their reviews, dropping orders without reviews."""
    return skew_join(orders, reviews, "order_id")


def review_lag_by_score(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute box plot statistics of the days from purchase to review, per review score."""
    review_lags = _scored_reviews(
        reviews, aggregate_per_order(orders, PURCHASE_TIMESTAMP), REVIEW_DATE
    ).select("*", days_to_review())
    return compute_box_stats(
        review_lags,
        "review_score",
        "days_to_review",
        weight=col(ORDER_ROW_COUNT),
        few_values=True,
    )


def order_satisfaction(
    orders: DataFrame, reviews: DataFrame, items: DataFrame
) -> DataFrame:
    """Join each review score to its order's delivery metrics and item totals, dropping rows with any null."""
    deliveries = orders.select("order_id", delivery_time(), delivery_delay())
    order_metrics = skew_join(
        deliveries, order_item_totals(items), "order_id", unique="right"
    )
    scores = drop_missing(reviews.select("order_id", "review_score"))
    # ``dropna`` is not pushed down through the joins; a pushed-down filter would parse the timestamps twice.
    return (
        skew_join(order_metrics, scores, "order_id", left_keys=orders)
        .select("order_id", *_SERVICE_MEASURES)
        .dropna()
    )


def service_measures(
    orders: DataFrame, reviews: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the :func:`order_satisfaction` measures, with duplicate order rows collapsed into a ``copies`` weight."""
    order_metrics = aggregate_per_order(orders, delivery_time(), delivery_delay()).join(
        order_item_totals(items), "order_id"
    )
    return _scored_reviews(reviews, drop_missing(order_metrics)).select(
        *_SERVICE_MEASURES, ORDER_ROW_COUNT
    )


def satisfaction_correlations(measures: DataFrame) -> DataFrame:
    """Compute the correlation matrix of the :func:`service_measures` output."""
    return correlation_matrix(measures, _SERVICE_MEASURES, weight=ORDER_ROW_COUNT)


def delivery_delay_by_score(measures: DataFrame) -> DataFrame:
    """Compute box plot statistics of delivery delay per review score from the :func:`service_measures` output."""
    return compute_box_stats(
        measures, "review_score", "delivery_delay", weight=col(ORDER_ROW_COUNT)
    )


def on_time_baseline_predictions(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Predict satisfaction from on-time delivery, as a rule-based baseline.

    Returns one row per scored review of an order with a known delivery delay. ``satisfied`` is the label,
    ``on_time`` is the prediction, and ``earliness``, in seconds, is the prediction score.
    """
    earliness = elapsed_seconds(col(ESTIMATED_DELIVERY_DATE), col(DELIVERY_DATE)).alias(
        "earliness"
    )
    deliveries = aggregate_per_order(orders, delivery_delay(), earliness).filter(
        col("earliness").isNotNull()
    )
    on_time = (col("delivery_delay") <= 0).cast("int").alias("on_time")
    return _scored_reviews(reviews, deliveries).select(
        satisfied(), on_time, "earliness"
    )


def _scored_reviews(
    reviews: DataFrame, order_facts: DataFrame, *review_columns: str
) -> DataFrame:
    """Join reviews with a non-null score to ``order_facts``, which must have one row per order."""
    scored = drop_missing(reviews, ["review_score"]).select(
        "order_id", "review_score", *review_columns
    )
    return skew_join(scored, order_facts, "order_id", unique="right")
