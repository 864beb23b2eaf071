"""Order counts by purchase time. Every order row is counted unless its purchase timestamp is null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit

from cartlens.functions.times import (
    WEEKDAY_NAMES,
    date_parts,
    weekday_name,
    weekend_flag,
    year_month,
)
from cartlens.operators.ranking import order_by_domain
from cartlens.sources.schemas import PURCHASE_TIMESTAMP


def order_calendar(
    orders_df: DataFrame, weekday_names: Sequence[str] = WEEKDAY_NAMES
) -> DataFrame:
    """Add date parts, a year-month label, weekday name and weekend flag derived from the purchase timestamp."""
    purchase_ts = col(PURCHASE_TIMESTAMP)
    return orders_df.withColumns(
        {
            **date_parts(purchase_ts, "purchase"),
            "year_month": year_month(purchase_ts),
            "weekday_name": weekday_name(purchase_ts, weekday_names),
            "weekend_purchase": weekend_flag(purchase_ts),
        }
    )


def purchase_counts(orders_df: DataFrame) -> DataFrame:
    """Count orders by purchase year, month, weekday and hour. The three reports below roll up this small aggregate."""
    keys = ("purchase_year", "purchase_month", "purchase_weekday", "purchase_hour")
    counts_df = (
        order_calendar(orders_df)
        .groupBy(*keys)
        .agg(count(keys[0]).alias("order_count"))
    )
    # Filter on the count to drop the null group; filtering on the timestamp would parse it a second time.
    return counts_df.filter(col("order_count") > 0)


def orders_by_month(counts_df: DataFrame) -> DataFrame:
    """Roll up :func:`purchase_counts` by calendar month, sorted chronologically. Months with no orders are omitted."""
    label = format_string("%04d-%02d", "purchase_year", "purchase_month").alias(
        "year_month"
    )
    return (
        _sum_order_counts(counts_df, "purchase_year", "purchase_month")
        .select(label, "*")
        .orderBy("year_month")
    )


def orders_by_weekday(
    counts_df: DataFrame, weekday_names: Sequence[str] = WEEKDAY_NAMES
) -> DataFrame:
    """Roll up :func:`purchase_counts` by weekday, Monday first. Weekdays with no orders have a null count."""
    weekday_df = counts_df.withColumn(
        "weekday_name", lit(list(weekday_names))[col("purchase_weekday")]
    )
    return order_by_domain(
        _sum_order_counts(weekday_df, "weekday_name"),
        "weekday_name",
        weekday_names,
        "purchase_weekday",
    )


def orders_by_hour(counts_df: DataFrame) -> DataFrame:
    """Roll up :func:`purchase_counts` by hour of day, sorted by hour. Hours with no orders are omitted."""
    return _sum_order_counts(counts_df, "purchase_hour").orderBy("purchase_hour")


def _sum_order_counts(counts_df: DataFrame, *keys: str) -> DataFrame:
    return counts_df.groupBy(*keys).agg(F.sum("order_count").alias("order_count"))
