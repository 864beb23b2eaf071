"""Queries for order volume over time and delivery performance."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.plans import calendar, delivery
from cartlens.sources.catalog import read_table, read_tables
from cartlens.sources.schemas import PURCHASE_TIMESTAMP

_DURATION_COLUMNS = (
    "delivery_time",
    "estimated_delivery_time",
    "delivery_diff",
    "delivery_delay",
)


def order_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date parts, month label, weekday name and weekend flag for each purchase."""
    return calendar.order_calendar(
        _read_orders(spark, data_dir).select("order_id", PURCHASE_TIMESTAMP)
    ).drop(PURCHASE_TIMESTAMP)


def orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by month."""
    return calendar.orders_by_month(
        calendar.purchase_counts(_read_orders(spark, data_dir))
    )


def orders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by day of the week, starting on Monday."""
    return calendar.orders_by_weekday(
        calendar.purchase_counts(_read_orders(spark, data_dir))
    )


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by hour of the day."""
    return calendar.orders_by_hour(
        calendar.purchase_counts(_read_orders(spark, data_dir))
    )


def delivery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row's actual and estimated delivery times and delay in days, with a ``valid_delivery`` flag."""
    return delivery.delivery_metrics(_read_orders(spark, data_dir)).select(
        "order_id", *_DURATION_COLUMNS, "valid_delivery"
    )


def valid_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return durations in days for order rows with complete delivery dates and a non-negative delivery time."""
    return delivery.valid_deliveries(_read_orders(spark, data_dir)).select(
        "order_id", *_DURATION_COLUMNS
    )


def delivery_time_distribution(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Compute the histogram and median of valid delivery times, in days."""
    return delivery.delivery_time_distribution(_read_orders(spark, data_dir), bins)


def delivery_time_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Gaussian kernel density estimate of valid delivery times, in days."""
    return delivery.delivery_time_density(_read_orders(spark, data_dir))


def delivery_time_count_curve(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Compute the density curve of valid delivery times, scaled to deliveries per histogram bin."""
    return delivery.delivery_time_count_curve(_read_orders(spark, data_dir), bins)


def estimated_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid deliveries by estimated and actual delivery time, in days."""
    return delivery.estimated_vs_actual(_read_orders(spark, data_dir))


def delivery_estimate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate estimated against actual delivery times, using the same regression metrics as the models."""
    return delivery.delivery_estimate_metrics(_read_orders(spark, data_dir))


def delivery_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item-level correlations of delivery time with price, freight and the weekend purchase flag."""
    orders, items = read_tables(
        spark, data_dir, ["shop_orders", "order_items"]
    ).values()
    return delivery.delivery_correlations(orders, items)


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders")
