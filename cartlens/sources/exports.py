"""Parse CSV exports from an archive table with one row per file: ``file_path`` and the full ``file_text``.

Each file is validated and parsed within its own row, so files are processed in parallel without a shuffle, may have
different headers, and cannot affect each other.
"""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    array_size,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    flatten,
    get,
    lit,
    posexplode_outer,
    replace,
    size,
    substring_index,
    transform,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, StructType, TimestampNTZType

from cartlens.functions import csv_text
from cartlens.functions.times import parse_time
from cartlens.operators.ranking import number_rows
from cartlens.sources.catalog import EXPORT_ALIASES, FILE_NAME_AFFIXES
from cartlens.sources.csv_files import write_csv
from cartlens.sources.schemas import SHOP_SCHEMAS
from cartlens.sources.storage import materialize

log = logging.getLogger(__name__)

_EXPORT_PATH = r"\A[^/]*/[^/]*\.csv\z"
_PARSED_DDL = "file_path string, failure string, header array<string>, records array<array<string>>, table_name string"


@dataclass(frozen=True)
class Exports:
    """Parsed export files.

    ``files`` has one row per file, with its ``table_name`` and either a ``header`` and ``records`` or a ``failure``.
    """

    files: DataFrame

    @classmethod
    def parse(cls, archive_df: DataFrame) -> "Exports":
        """Parse the archived files whose path matches ``folder/name.csv`` and ignore the rest."""
        lines = col("lines")
        rows = col("rows")
        failure = col("failure")
        failure_reason = (
            when(size(lines) == 0, "no header")
            .when(
                csv_text.ends_inside_quotes(try_element_at(lines, lit(-1))),
                "ends inside quotes",
            )
            .when(
                array_max(transform(rows, size)) > size(get(rows, 0)),
                "a record has too many fields",
            )
        )
        return cls(
            archive_df.filter(col("file_path").rlike(_EXPORT_PATH))
            .select(
                "file_path", csv_text.split_records(col("file_text")).alias("lines")
            )
            .withColumn("rows", transform(lines, csv_text.split_fields))
            .withColumn("failure", failure_reason)
            .select(
                "file_path",
                "failure",
                when(failure.isNull(), get(rows, 0)).alias("header"),
                when(failure.isNull(), F.slice(rows, 2, size(rows))).alias("records"),
                _table_name(col("file_path")).alias("table_name"),
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Exports":
        """Load the exports that :meth:`save` wrote to a directory."""
        return cls(spark.read.schema(_PARSED_DDL).parquet(f"{directory}/parsed"))

    def save(self, directory: str) -> "Exports":
        """Write the parsed files and a report of skipped files with reasons, then return the reloaded exports."""
        # Sort by table name instead of partitioning, because a name may be empty or too long for a directory.
        self.files.sortWithinPartitions("table_name").write.parquet(
            f"{directory}/parsed", mode="overwrite"
        )
        saved_exports = Exports.load(self.files.sparkSession, directory)
        write_csv(saved_exports.skipped_files(), f"{directory}/skipped_files.csv")
        log.info(
            "files that failed to load are listed in %s/skipped_files.csv", directory
        )
        return saved_exports

    def load_report(self) -> DataFrame:
        """Return each file's table name and load status, with row and column counts for loaded files."""
        return self.files.select(
            "file_path",
            "table_name",
            when(col("failure").isNull(), "loaded").otherwise("failed").alias("status"),
            array_size("records").cast("bigint").alias("row_count"),
            array_size("header").alias("column_count"),
        )

    def skipped_files(self) -> DataFrame:
        """Return the files that failed to parse, with their failure reasons."""
        return self.files.filter(col("failure").isNotNull()).select(
            "file_path", "table_name", "failure"
        )

    def table(self, name: str, schema: StructType) -> DataFrame:
        """Return one table's records cast to ``schema``, with their ``file_path`` and ``record_number``.

        Columns are matched by header name in each file. Missing columns are null and extra columns are dropped.
        """
        columns = (
            csv_text.parse_field(field_text(field.name), field.dataType).alias(
                field.name
            )
            for field in schema
        )
        record_number = (col("index") + 1).cast("bigint").alias("record_number")
        return (
            self.records()
            .filter(col("table_name") == name)
            .select("file_path", record_number, *columns)
        )

    def records(self) -> DataFrame:
        """Return one row per record, with ``file_path``, ``table_name``, ``header``, ``index`` and ``fields``."""
        return self._records().filter(col("index").isNotNull())

    def table_summaries(self) -> DataFrame:
        """Return the distinct ``columns`` and total ``record_count`` of each table with at least one loaded file."""
        by_header = self.files.filter(col("failure").isNull()).groupBy(
            "table_name", "header"
        )
        by_table = by_header.agg(F.sum(size("records")).alias("record_count")).groupBy(
            "table_name"
        )
        columns = array_distinct(flatten(collect_list("header")))
        return by_table.agg(
            columns.alias("columns"), F.sum("record_count").alias("record_count")
        )

    def missing_matrix(self, bands: int = 100) -> DataFrame:
        """Split each table into ``bands`` equal row ranges and return the null count and rate per band and column.

        Records are ordered by file path and position in the file. Columns missing from a file count as null, as do
        unparseable values in known timestamp columns.
        """
        loaded = Exports(materialize(self.files).filter(col("failure").isNull()))
        summaries = materialize(loaded.table_summaries())
        sizes = loaded.files.select(
            "table_name", "file_path", size("records").alias("size")
        )
        offsets = number_rows(
            sizes, "table_name", ["file_path"], "first", col("size")
        ).join(summaries, "table_name")
        band = (
            expr(f"{bands} * (first + index) DIV record_count")
            .cast("int")
            .alias("band")
        )
        patterns = materialize(
            loaded.records()
            .select("file_path", "index", _non_null_columns().alias("filled"))
            .join(offsets, "file_path")
            .groupBy("table_name", band, "filled")
            .agg(count("*").alias("rows"))
        )
        keys = ["table_name", "band", "column_name"]
        counts = (
            patterns.withColumn("column_name", explode("filled"))
            .groupBy(*keys)
            .agg(F.sum("rows").alias("rows"))
        )
        band_sizes = patterns.groupBy("table_name", "band").agg(
            F.sum("rows").alias("band_rows")
        )
        return (
            band_sizes.join(summaries, "table_name")
            .withColumn("column_name", explode("columns"))
            .join(counts, keys, "left")
            .select(
                *keys,
                "band_rows",
                (col("band_rows") - zeroifnull("rows")).alias("null_rows"),
            )
            .withColumn("null_share", col("null_rows") / col("band_rows"))
        )

    def inferred_schemas(self) -> DataFrame:
        """Infer the narrowest type for each table column and count its non-null and missing values."""
        value = col("value")
        cells = (
            self._records()
            .select(
                "table_name",
                "fields",
                posexplode_outer("header").alias("position", "column_name"),
            )
            .filter(col("position").isNotNull())
            .select(
                "table_name",
                "column_name",
                col("fields").isNotNull().alias("in_record"),
                csv_text.null_if_missing(get("fields", "position")).alias("value"),
            )
        )
        # Header-only files contribute columns to the schema, but must not widen the inferred types.
        type_name = csv_text.inferred_type(when(col("in_record"), value).otherwise("0"))
        return cells.groupBy("table_name", "column_name").agg(
            when(bool_or("in_record"), type_name)
            .otherwise("string")
            .alias("inferred_type"),
            count(value).alias("value_count"),
            count_if(col("in_record") & value.isNull()).alias("missing_count"),
        )

    def _records(self) -> DataFrame:
        """Explode to one row per record. A file with no records yields one row with null ``index`` and ``fields``.

        An inner explode would make the optimizer add a filter that parses every file again.
        """
        exploded = posexplode_outer("records").alias("index", "fields")
        return self.files.select("file_path", "table_name", "header", exploded)


def export_types(table_name: str) -> dict[str, DataType]:
    """Return the known column types of the shop table with this exported name."""
    return {
        field.name: field.dataType
        for field in SHOP_SCHEMAS.get(EXPORT_ALIASES.get(table_name, table_name), ())
    }


def field_text(column: str | Column) -> Column:
    """Return the raw value of the named field in a row of :meth:`Exports.records`, or null if it is missing."""
    return csv_text.null_if_missing(
        get("fields", (array_position("header", lit(column)) - 1).cast("int"))
    )


def _non_null_columns() -> Column:
    """Return the names of the columns that are non-null in a record."""
    time_columns = [
        f"{table}/{column}"
        for table in (*SHOP_SCHEMAS, *EXPORT_ALIASES)
        for column, data_type in export_types(table).items()
        if isinstance(data_type, TimestampNTZType)
    ]

    def is_non_null(column: Column) -> Column:
        is_time = concat_ws("/", "table_name", column).isin(time_columns)
        return when(is_time, parse_time(field_text(column)).isNotNull()).otherwise(
            field_text(column).isNotNull()
        )

    return F.filter(array_distinct("header"), is_non_null)


def _table_name(file_path: Column) -> Column:
    file_name = substring_index(file_path, "/", -1)
    return reduce(
        lambda name, affix: replace(name, lit(affix)), FILE_NAME_AFFIXES, file_name
    )
