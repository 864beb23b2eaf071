"""Data-quality reports over any set of named tables: shapes, distinct and missing values, and repeated rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    map_from_arrays,
    when,
)
from pyspark.sql.types import DataType, TimestampNTZType

from cartlens.functions.names import named, quoted
from cartlens.functions.numbers import percent
from cartlens.operators.order_statistics import OrderStatistics
from cartlens.operators.stacking import (
    CountedTables,
    all_columns,
    cell_counts,
    session_of,
    union_all,
)
from cartlens.sources.local import local_table

_MISSING_MATRIX_DDL = "table_name string, band int, column_name string, band_rows bigint, null_rows bigint, null_share double"


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """The number of rows in each table."""
    if isinstance(tables, CountedTables):
        cells = dict(tables.counts.groupBy("series").sum("weight").collect())
        return {
            name: cells.get(series, 0)
            for series, (name, _) in enumerate(all_columns(tables))
        }
    names = union_all(
        table.select(lit(name).alias("table_name")) for name, table in tables.items()
    )
    return dict.fromkeys(tables, 0) | dict(
        names.groupBy("table_name").count().collect()
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name`` and ``row_count``: one row per table, and so safe to broadcast."""
    return local_table(
        session_of(tables),
        count_rows(tables).items(),
        "table_name string, row_count bigint",
    )


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every column with its type and its table's number of rows and columns."""
    shapes = _column_list(tables).join(broadcast(row_counts(tables)), "table_name")
    return shapes.select(
        "table_name", "column_name", "data_type", "row_count", "column_count"
    )


def missing_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The columns that have nulls, with their number and share. One scan, and no shuffle of the rows."""
    counts = union_all(
        table.agg(
            count("*").alias("row_count"), _null_counts(table.columns).alias("nulls")
        ).select(
            lit(name).alias("table_name"),
            explode("nulls").alias("column_name", "null_count"),
            "row_count",
        )
        for name, table in tables.items()
    )
    shares = counts.withColumn(
        "null_percent", percent(col("null_count"), col("row_count"))
    )
    return shares.filter(col("null_count") > 0).drop("row_count")


def quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every column with its type, its table's shape, and its exact numbers of distinct and of missing values.

    All columns share one scan per table and one shuffle, of their distinct values.
    """
    cells = cell_counts(tables)
    is_null = expr(" AND ".join(f"{slot} IS NULL" for slot in cells.columns[2:]))
    counts = cells.groupBy("series").agg(
        F.sum("weight").alias("row_count"),
        count_if(~is_null).alias("distinct_count"),
        F.sum(when(is_null, col("weight"))).alias("null_count"),
    )
    columns = _column_list(tables).join(broadcast(counts), "series", "left").na.fill(0)
    return columns.select(
        "table_name",
        "column_name",
        "data_type",
        "row_count",
        "column_count",
        "distinct_count",
        "null_count",
        percent(col("null_count"), col("row_count")).alias("null_percent"),
    )


def distinct_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The exact number of different non-null values in every column."""
    return quality_report(tables).select("table_name", "column_name", "distinct_count")


def duplicate_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table, how many rows repeat another in full: three equal rows count as two."""

    def count_repeats(name: str, table: DataFrame) -> DataFrame:
        copies = table.groupBy(*map(quoted, table.columns)).agg(
            count("*").alias("_copies")
        )
        rows = coalesce(F.sum("_copies"), lit(0))
        return copies.agg(
            lit(name).alias("table_name"),
            rows.alias("row_count"),
            (rows - count("*")).alias("duplicate_rows"),
        )

    repeats = union_all(count_repeats(name, table) for name, table in tables.items())
    return repeats.withColumn(
        "duplicate_percent", percent(col("duplicate_rows"), col("row_count"))
    )


def missing_matrix(
    tables: Mapping[str, DataFrame], order_column: str, bands: int = 100
) -> DataFrame:
    """Where along each table its nulls sit: their number and share per column in ``bands`` equal runs of rows.

    Of n rows in the order of ``order_column``, a unique number, row i lies in band ``floor(bands * i / n)``. Only the
    first value of each band is looked up, so the rows are never sorted. Tables without that column are left out.
    """
    ordered = {
        name: table for name, table in tables.items() if order_column in table.columns
    }
    if not ordered:
        return local_table(session_of(tables), [], _MISSING_MATRIX_DDL)
    places = OrderStatistics(
        union_all(
            table.select(lit(name).alias("series"), named(order_column).alias("value"))
            for name, table in ordered.items()
        )
    )
    band_starts = places.at_ranks(
        {name: _band_start_ranks(rows, bands) for name, rows in places.counts.items()}
    )

    def count_nulls(name: str, table: DataFrame) -> DataFrame:
        band = _band_of(order_column, band_starts.get(name, [])).alias("band")
        nulls = _null_counts(
            [column for column in table.columns if column != order_column]
        )
        per_band = table.groupBy(band).agg(
            count("*").alias("band_rows"), nulls.alias("nulls")
        )
        return per_band.withColumn("table_name", lit(name))

    return (
        union_all(count_nulls(name, table) for name, table in ordered.items())
        .select(
            "table_name",
            "band",
            "band_rows",
            explode("nulls").alias("column_name", "null_rows"),
        )
        .select("table_name", "band", "column_name", "band_rows", "null_rows")
        .withColumn("null_share", col("null_rows") / col("band_rows"))
    )


def _band_start_ranks(rows: int, bands: int) -> list[int]:
    """The rank of the first row in or after each band from 1 on, as far as there is one."""
    ranks = (-(-band * rows // bands) for band in range(1, bands))
    return [rank for rank in ranks if rank < rows]


def _band_of(column: str, starts: Sequence[float]) -> Column:
    """How many of the ascending ``starts`` the column's value has reached, as a binary search."""

    def search(low: int, high: int) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        return f"IF({quoted(column)} < {starts[middle]!r}, {search(low, middle)}, {search(middle + 1, high)})"

    return expr(search(0, len(starts))).cast("int")


def _null_counts(columns: Sequence[str]) -> Column:
    """Aggregate: a map from each column's name to its number of nulls."""
    return map_from_arrays(
        lit(list(columns)), array(*(count_if(isnull(quoted(name))) for name in columns))
    )


def _column_list(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of the tables, numbered by ``series`` as in :func:`cell_counts`."""
    columns = [
        (name, field.name, _type_name(field.dataType), len(table.columns))
        for name, table in tables.items()
        for field in table.schema
    ]
    return local_table(
        session_of(tables),
        [(series, *column) for series, column in enumerate(columns)],
        "series int, table_name string, column_name string, data_type string, column_count int",
    )


def _type_name(data_type: DataType) -> str:
    return (
        "timestamp"
        if isinstance(data_type, TimestampNTZType)
        else data_type.simpleString()
    )
