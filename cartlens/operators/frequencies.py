"""Exact frequency tables for string columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from cartlens.functions.numbers import percent
from cartlens.operators.quality import row_counts
from cartlens.operators.ranking import top_k_per_group
from cartlens.operators.stacking import ColumnStack


def value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each non-null value in every string column, along with its percentage of the table's total rows."""
    stack = ColumnStack.of(tables, "text")
    counts = _add_labels_and_percent(_count_values(stack), stack, tables)
    return counts.select("table_name", "column_name", "value", "frequency", "percent")


def get_top_values(tables: Mapping[str, DataFrame], k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent values of every string column, ranked from 1. Ties are broken by value."""
    stack = ColumnStack.of(tables, "text")
    counts = _add_labels_and_percent(_top_k_values(stack, k), stack, tables)
    return counts.select(
        "table_name", "column_name", "rank", "value", "frequency", "percent"
    )


def get_column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the mode of each string column, taking the smallest value on ties. All-null columns are omitted."""
    if not columns:
        return {}
    modes = _top_k_values(ColumnStack.of_columns(df, columns, "text"), 1)
    return {columns[mode.series]: mode.value for mode in modes.collect()}


def _count_values(stack: ColumnStack) -> DataFrame:
    return stack.counts().withColumnRenamed("weight", "frequency")


def _top_k_values(stack: ColumnStack, k: int) -> DataFrame:
    return top_k_per_group(
        _count_values(stack), ["series"], [desc("frequency"), "value"], k
    )


def _add_labels_and_percent(
    counts: DataFrame, stack: ColumnStack, tables: Mapping[str, DataFrame]
) -> DataFrame:
    return (
        counts.join(broadcast(stack.legend()), "series")
        .join(broadcast(row_counts(tables)), "table_name")
        .withColumn("percent", percent(col("frequency"), col("row_count")))
    )
