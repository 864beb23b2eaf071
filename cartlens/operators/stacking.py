"""Laying many columns end to end, so that one narrow aggregation covers them all in a single scan."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, get, lit

from cartlens.functions.names import quoted
from cartlens.operators.columns import Kind, columns_of
from cartlens.sources.local import local_table
from cartlens.sources.storage import materialize

_VALUE_TYPE_OF_KIND = {"numeric": "double", "text": "string"}


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """The rows of one or more DataFrames that have the same columns."""
    return reduce(DataFrame.unionByName, parts)


def session_of(tables: Mapping[str, DataFrame]) -> SparkSession:
    """The session that a non-empty set of tables belongs to."""
    if not tables:
        raise ValueError("at least one table is needed")
    return next(iter(tables.values())).sparkSession


def weight_of(values: DataFrame) -> Column:
    """How many times each row counts: its ``weight`` if there is such a column, else once."""
    return col("weight") if "weight" in values.columns else lit(1)


def all_columns(tables: Mapping[str, DataFrame]) -> list[tuple[str, str]]:
    """The table name and column name of every column."""
    return [
        (table_name, name)
        for table_name, table in tables.items()
        for name in table.columns
    ]


class CountedTables(dict[str, DataFrame]):
    """Named tables whose :func:`cell_counts` have been stored.

    Every profile of single columns follows from those counts. Given this in place of the plain tables, the profiling
    operators read the counts, so that any number of reports share one scan and one shuffle of the rows.
    """

    def __init__(self, tables: Mapping[str, DataFrame]) -> None:
        super().__init__(tables)
        # In this order, a reader of some columns can skip the Parquet pages of the others.
        self.counts = materialize(cell_counts(tables).sortWithinPartitions("series"))


def cell_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """How often each value, null included, occurs in each column.

    The rows have the column's ``series`` in :func:`all_columns`, the count as ``weight``, and then one slot per data
    type, of which only the value's own is set. Keeping the types spares formatting every number and time as text.
    """
    if isinstance(tables, CountedTables):
        return tables.counts
    types = sorted(
        {data_type for table in tables.values() for _, data_type in table.dtypes}
    )
    slots = [f"slot_{index}" for index in range(len(types))]
    parts, first_series = [], 0
    for table in tables.values():
        cells = ", ".join(
            f"{series}, "
            + ", ".join(
                quoted(name) if slot == own else f"CAST(NULL AS {slot})"
                for slot in types
            )
            for series, (name, own) in enumerate(table.dtypes, first_series)
        )
        parts.append(
            table.selectExpr(
                f"stack({len(table.columns)}, {cells}) AS (series, {', '.join(slots)})"
            )
        )
        first_series += len(table.columns)
    counts = union_all(parts).groupBy("series", *slots).agg(count("*").alias("weight"))
    return counts.select("series", "weight", *slots)


@dataclass(frozen=True)
class ColumnStack:
    """Columns of one or more tables as one long table, in which ``series`` numbers the columns.

    Attributes:
        labels: the ``(table name, column name)`` of each series.
        value_type: the type that all the columns are cast to.
    """

    tables: Mapping[str, DataFrame]
    labels: list[tuple[str, str]]
    value_type: str

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame], kind: Kind) -> Self:
        """Stack every column of the given kind."""
        labels = [
            (table_name, name)
            for table_name, table in tables.items()
            for name in columns_of(table, kind)
        ]
        return cls(tables, labels, _VALUE_TYPE_OF_KIND[kind])

    @classmethod
    def of_columns(cls, df: DataFrame, columns: Sequence[str], kind: Kind) -> Self:
        """Stack the given columns of one table."""
        return cls(
            {"": df}, [("", name) for name in columns], _VALUE_TYPE_OF_KIND[kind]
        )

    @property
    def is_counted(self) -> bool:
        """Whether the values come from stored counts."""
        return isinstance(self.tables, CountedTables)

    @cached_property
    def values(self) -> DataFrame:
        """One ``(series, value)`` row per non-null cell; from stored counts, one per value, with its ``weight``."""
        return self.values_of(range(len(self.labels)))

    def counts(self) -> DataFrame:
        """One ``(series, value, weight)`` row per distinct non-null value."""
        if self.is_counted:
            return self.values
        return self.values.groupBy("series", "value").agg(count("*").alias("weight"))

    def values_of(self, wanted: Collection[int]) -> DataFrame:
        """The :attr:`values` of some series. Only their columns, and only the tables that have any, are read."""
        if self.is_counted and wanted:
            return self._stored_counts(wanted)
        cells = defaultdict(list)
        for series in sorted(wanted):
            table_name, name = self.labels[series]
            cells[table_name].append(
                f"{series}, CAST({quoted(name)} AS {self.value_type})"
            )
        if not cells:
            weight = ", weight bigint" if self.is_counted else ""
            return local_table(
                session_of(self.tables),
                [],
                f"series int, value {self.value_type}{weight}",
            )
        return union_all(
            self.tables[table_name].selectExpr(
                f"stack({len(pairs)}, {', '.join(pairs)}) AS (series, value)"
            )
            for table_name, pairs in cells.items()
        ).filter("value IS NOT NULL")

    def legend(
        self, facts: Mapping[int, Sequence] | None = None, facts_ddl: str = ""
    ) -> DataFrame:
        """A table of ``series``, ``table_name`` and ``column_name``: one row per column, and so safe to broadcast.

        With ``facts``, it lists only the series that have some, followed by the columns of ``facts_ddl``.
        """
        ddl = "series int, table_name string, column_name string"
        if facts is None:
            rows = [(series, *label) for series, label in enumerate(self.labels)]
            return local_table(session_of(self.tables), rows, ddl)
        rows = [
            (series, *self.labels[series], *facts[series]) for series in sorted(facts)
        ]
        return local_table(session_of(self.tables), rows, f"{ddl}, {facts_ddl}")

    def _stored_counts(self, wanted: Collection[int]) -> DataFrame:
        counts = cell_counts(self.tables)
        numbers = {self.labels[series]: series for series in wanted}
        types = {
            dict(self.tables[table_name].dtypes)[name] for table_name, name in numbers
        }
        slots = [
            col(slot).cast(self.value_type)
            for slot, data_type in counts.dtypes[2:]
            if data_type in types
        ]
        renumbered = [numbers.get(label) for label in all_columns(self.tables)]
        return (
            counts.filter(
                col("series").isin(
                    [stored for stored, own in enumerate(renumbered) if own is not None]
                )
            )
            .select(
                get(lit(renumbered), "series").alias("series"),
                coalesce(*slots).alias("value"),
                "weight",
            )
            .filter("value IS NOT NULL")
        )
