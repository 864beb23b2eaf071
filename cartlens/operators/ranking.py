"""Top-k reports and row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id

from cartlens.functions.names import quoted
from cartlens.sources.local import local_table
from cartlens.sources.storage import materialize

Ordering = Sequence[Column | str]


def top_k(df: DataFrame, order_by: Ordering, k: int) -> DataFrame:
    """Return the top ``k`` rows with a one-based ``rank``. End ``order_by`` with a unique column to break ties."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("rank", row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a one-based ``rank``.

    Spark applies the limit within each task before the shuffle, so no single task receives all rows of a large group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def number_rows(
    df: DataFrame, key: str, order_by: Ordering, name: str, size: Column | None = None
) -> DataFrame:
    """Assign zero-based row numbers within each group without shuffling a whole group to one task.

    The rows are range-partitioned. Each partition is numbered independently, then offset by the group's total size
    in the preceding partitions.

    Args:
        size: how many consecutive numbers each row reserves; the row is assigned the first. Defaults to one.
    """
    size = lit(1) if size is None else size
    # Range boundaries are sampled, so materialize to ensure both uses see the same partitions.
    partitioned_df = materialize(
        df.repartitionByRange(key, *order_by).withColumn("_range", spark_partition_id())
    )
    cumulative_count = F.sum("count").over(Window.partitionBy(key).orderBy("_range"))
    counts_df = partitioned_df.groupBy(key, "_range").agg(F.sum(size).alias("count"))
    offsets_df = counts_df.withColumn("_offset", cumulative_count - col("count")).drop(
        "count"
    )
    local_window = (
        Window.partitionBy(key, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_index = F.sum(size).over(local_window) - size
    numbered_df = partitioned_df.join(offsets_df, [key, "_range"]).withColumn(
        name, col("_offset") + local_index
    )
    return numbered_df.drop("_range", "_offset")


def order_by_domain(
    df: DataFrame, column: str, domain: Sequence, index_column: str = "position"
) -> DataFrame:
    """Order rows by the position of ``column`` in ``domain``, adding that zero-based position as ``index_column``.

    A domain value with no match gets a row with nulls in the other columns. Rows outside the domain are dropped.
    """
    ddl = f"{quoted(index_column)} int, {quoted(column)} {df.schema[column].dataType.simpleString()}"
    domain_df = local_table(df.sparkSession, enumerate(domain), ddl)
    other_columns = [quoted(name) for name in df.columns if name != column]
    return (
        domain_df.join(df, column, "left")
        .select(quoted(index_column), quoted(column), *other_columns)
        .orderBy(quoted(index_column))
    )
