"""Streaming jobs that incrementally update small summary tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnull, lit, stddev_samp

from cartlens.functions.times import year_month
from cartlens.operators.columns import get_columns_by_type
from cartlens.operators.ranking import order_by_domain
from cartlens.sources.batch_table import BatchTable, schema_ddl
from cartlens.sources.schemas import PURCHASE_TIMESTAMP
from cartlens.sources.storage import materialize, resolve_output_folder
from cartlens.streaming.runner import deduplicate_stream, read_stream, run_batches


def stream_orders_by_month(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update and return the distinct order count per purchase month.

    Duplicate orders are counted once, and late-arriving orders count toward their purchase month.
    """
    output_dir = resolve_output_folder(
        spark, output_dir, "orders-by-month", apart_from=input_dir
    )
    counts = BatchTable(
        spark, f"{output_dir}/orders_by_month", "year_month string, order_count bigint"
    )

    def update_counts(new_orders: DataFrame, batch_id: int) -> None:
        increments = new_orders.select("year_month", lit(1).alias("order_count"))
        by_month = (
            counts.latest(before=batch_id).unionByName(increments).groupBy("year_month")
        )
        counts.write(by_month.agg(F.sum("order_count").alias("order_count")), batch_id)

    orders = read_stream(spark, input_dir, "shop_orders", files_per_batch)
    purchases = orders.select(
        "order_id", year_month(col(PURCHASE_TIMESTAMP)).alias("year_month")
    ).na.drop()
    run_batches(deduplicate_stream(purchases), counts.path, update_counts)
    return counts.latest()


def stream_item_profile(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update and return null counts and summary statistics for the numeric columns of ``order_items``."""
    output_dir = resolve_output_folder(
        spark, output_dir, "item-profile", apart_from=input_dir
    )
    items = read_stream(spark, input_dir, "order_items", files_per_batch)
    columns = get_columns_by_type(items, "numeric")
    profile = (
        items.unpivot([], columns, "column_name", "value")
        .groupBy("column_name")
        .agg(
            count("value").alias("value_count"),
            count_if(isnull("value")).alias("null_count"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("std"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    table = BatchTable(spark, f"{output_dir}/item_profile", schema_ddl(profile))
    run_batches(
        profile,
        table.path,
        lambda df, batch_id: table.upsert(materialize(df), "column_name", batch_id),
    )
    stats = table.upserted("column_name")
    return (
        order_by_domain(stats, "column_name", columns)
        .drop("position")
        .na.fill(0, ["value_count", "null_count"])
    )
