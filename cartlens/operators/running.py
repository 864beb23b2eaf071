"""Global running aggregates that avoid moving the whole table to a single partition.

The rows are range-partitioned by sort order. Each partition is aggregated independently and then combined with the
aggregate of all preceding partitions, so rows with a skewed key are distributed like any other range of rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    spark_partition_id,
    struct,
    zeroifnull,
)

from cartlens.sources.storage import materialize

_RANGE, _CARRIED = "_range", "_carried"


def with_preceding_sums(
    df: DataFrame, order_by: Sequence[Column | str], **exprs: Column
) -> DataFrame:
    """Add a column per named expression with its sum over all preceding rows, or 0 for the first row."""
    return _with_running_aggregate(
        df, order_by, exprs, F.sum, lambda x, y: zeroifnull(x) + zeroifnull(y)
    )


def with_preceding_max(
    df: DataFrame, order_by: Sequence[Column | str], **exprs: Column
) -> DataFrame:
    """Add a column per named expression with its maximum over all preceding rows, or null if none has a value."""
    return _with_running_aggregate(df, order_by, exprs, F.max, greatest)


def _with_running_aggregate(
    df: DataFrame,
    order_by: Sequence[Column | str],
    exprs: dict[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range boundaries are sampled, so materialize to ensure both plans see the same partitions.
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn(_RANGE, spark_partition_id())
    )
    preceding_partitions = Window.orderBy(_RANGE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(_RANGE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # One row per shuffle partition, regardless of table size.
    partials_df = partitioned_df.groupBy(_RANGE).agg(
        *(aggregate(expr).alias(name) for name, expr in exprs.items())
    )
    prefix_aggs = struct(
        *(aggregate(col(name)).over(preceding_partitions).alias(name) for name in exprs)
    )
    running_aggs = {
        name: combine(aggregate(expr).over(preceding_rows), col(_CARRIED)[name])
        for name, expr in exprs.items()
    }
    return (
        partitioned_df.join(
            broadcast(partials_df.select(_RANGE, prefix_aggs.alias(_CARRIED))), _RANGE
        )
        .withColumns(running_aggs)
        .drop(_RANGE, _CARRIED)
    )
