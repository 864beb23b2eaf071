"""Delivery time metrics and comparisons of actual against estimated delivery times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, lit

from cartlens.functions.times import elapsed_days, weekend_flag
from cartlens.ml.metrics import regression_metrics
from cartlens.operators.correlation import correlation_matrix
from cartlens.operators.distributions import Distribution
from cartlens.operators.joins import skew_join
from cartlens.sources.schemas import (
    DELIVERY_DATE,
    ESTIMATED_DELIVERY_DATE,
    PURCHASE_TIMESTAMP,
)
from cartlens.sources.storage import materialize

ORDER_ROW_COUNT = "copies"


def delivery_time() -> Column:
    """Return the days from purchase to delivery."""
    return elapsed_days(col(DELIVERY_DATE), col(PURCHASE_TIMESTAMP)).alias(
        "delivery_time"
    )


def estimated_delivery_time() -> Column:
    """Return the days from purchase to the estimated delivery date."""
    return elapsed_days(col(ESTIMATED_DELIVERY_DATE), col(PURCHASE_TIMESTAMP)).alias(
        "estimated_delivery_time"
    )


def delivery_delay() -> Column:
    """Return the days from the estimated to the actual delivery date, negative for early deliveries."""
    return elapsed_days(col(DELIVERY_DATE), col(ESTIMATED_DELIVERY_DATE)).alias(
        "delivery_delay"
    )


def aggregate_per_order(orders: DataFrame, *columns: Column | str) -> DataFrame:
    """Aggregate to one row per ``order_id`` with the given columns and the order's row count as ``copies``.

    Rows with the same ID are assumed to be exact duplicates. Joining the result and weighting by ``copies`` gives
    the same statistics as the raw join without the fan-out.
    """
    projected = orders.select("order_id", *columns)
    return projected.groupBy("order_id").agg(
        *(F.min(name).alias(name) for name in projected.columns[1:]),
        count("*").alias(ORDER_ROW_COUNT)
    )


def delivery_metrics(orders: DataFrame) -> DataFrame:
    """Add the actual and estimated delivery times, their difference, the delay and a ``valid_delivery`` flag.

    A delivery is valid if both durations are non-null and it did not precede the purchase. Because days are rounded
    down, ``delivery_delay`` does not always equal ``-delivery_diff``.
    """
    actual = col("delivery_time")
    estimated = col("estimated_delivery_time")
    return orders.select("*", delivery_time(), estimated_delivery_time()).select(
        "*",
        (estimated - actual).alias("delivery_diff"),
        delivery_delay(),
        (actual.isNotNull() & estimated.isNotNull() & (actual >= 0)).alias(
            "valid_delivery"
        ),
    )


def valid_deliveries(orders: DataFrame) -> DataFrame:
    """Return :func:`delivery_metrics` filtered to valid deliveries."""
    return delivery_metrics(orders).filter("valid_delivery").drop("valid_delivery")


def delivery_time_distribution(orders: DataFrame, bins: int = 30) -> DataFrame:
    """Compute a histogram of valid delivery times in days, with the overall median on every row."""
    distribution = _valid_delivery_time_distribution(orders)
    return distribution.histogram(bins).withColumn(
        "median_days", distribution.quantile(0.5)
    )


def delivery_time_density(orders: DataFrame) -> DataFrame:
    """Compute the kernel density estimate to overlay on :func:`delivery_time_distribution`."""
    return _valid_delivery_time_distribution(orders).density()


def delivery_time_count_curve(orders: DataFrame, bins: int = 30) -> DataFrame:
    """Return :func:`delivery_time_density` scaled to the histogram's bin counts."""
    return _valid_delivery_time_distribution(orders).count_curve(bins)


def estimated_vs_actual(orders: DataFrame) -> DataFrame:
    """Count valid deliveries by estimated and actual delivery time, and add a shared range for both plot axes."""
    axis_columns = ("estimated_delivery_time", "delivery_time")
    counts = (
        delivery_metrics(orders)
        .groupBy(*axis_columns)
        .agg(count_if("valid_delivery").alias("order_count"))
    )
    nonzero_counts = materialize(counts.filter(col("order_count") > 0))
    axis_min, axis_max = nonzero_counts.agg(
        F.min(least(*axis_columns)), F.max(greatest(*axis_columns))
    ).first()
    return nonzero_counts.withColumns(
        {
            "axis_min": lit(axis_min).cast("bigint"),
            "axis_max": lit(axis_max).cast("bigint"),
        }
    )


def delivery_correlations(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the correlation matrix of delivery time, price, freight and weekend purchase over all order items."""
    order_facts = aggregate_per_order(
        orders,
        delivery_time(),
        weekend_flag(col(PURCHASE_TIMESTAMP)).alias("weekend_purchase"),
    )
    joined = skew_join(
        items.select("order_id", "price", "freight_value"),
        order_facts,
        "order_id",
        unique="right",
    )
    return correlation_matrix(
        joined,
        ["delivery_time", "price", "freight_value", "weekend_purchase"],
        weight=ORDER_ROW_COUNT,
    )


def delivery_estimate_metrics(orders: DataFrame) -> DataFrame:
    """Compute regression metrics for estimated against actual delivery time, counting each order once."""
    delivery_times = aggregate_per_order(
        orders, delivery_time(), estimated_delivery_time()
    )
    metrics = regression_metrics(
        delivery_times, "delivery_time", "estimated_delivery_time"
    )
    return metrics.withColumnRenamed("row_count", "order_count")


def _valid_delivery_time_distribution(orders: DataFrame) -> Distribution:
    return Distribution(
        delivery_metrics(orders),
        "delivery_time",
        weight=col("valid_delivery").cast("int"),
    )
