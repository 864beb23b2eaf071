"""Deduplication and null handling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, min_by

from cartlens.functions.names import quoted
from cartlens.operators.order_statistics import column_medians


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any ``subset`` column (default: all). Unlike ``dropna``, allows predicate pushdown."""
    columns = df.columns if subset is None else subset
    return (
        df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))
        if columns
        else df
    )


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows. Nulls compare as equal."""
    return df.distinct()


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Keep the row with the smallest ``order_by`` for each key, including null keys. ``order_by`` must never be null.

    Uses an aggregation rather than a window, so each task reduces a hot key to one row before the shuffle.
    """
    aggs = [
        min_by(quoted(name), order_by).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return (
        df.groupBy(*map(quoted, keys)).agg(*aggs).select(*map(quoted, df.columns))
        if aggs
        else df.distinct()
    )


def fill_values(df: DataFrame, fills: Mapping[str, float | str]) -> DataFrame:
    """Fill nulls with a per-column value. Unlike ``fillna``, a float fill value widens an integer column."""
    return df.withColumns(
        {name: coalesce(quoted(name), lit(value)) for name, value in fills.items()}
    )


def fill_constant(
    df: DataFrame, columns: Sequence[str], value: float | str
) -> DataFrame:
    """Fill nulls in the given columns with a constant. Columns not in ``df`` are ignored."""
    return fill_values(df, {name: value for name in columns if name in df.columns})


def fill_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute nulls with each column's exact median. Columns that are all null or not in ``df`` are ignored.

    Computing the medians takes several passes over ``df``, so materialize it first if it is expensive to compute.
    """
    return fill_values(
        df, column_medians(df, [name for name in columns if name in df.columns])
    )
