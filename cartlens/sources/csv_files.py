"""Read and write CSV files with headers, preserving free-text fields exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cartlens.functions import csv_text
from cartlens.functions.names import quoted_col
from cartlens.functions.times import TIME_FORMAT
from cartlens.sources import storage
from cartlens.sources.csv_layout import CsvLayout, position_in_file
from cartlens.sources.local import local_table

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CORRUPT_RECORD = "_irregular_record"

# A row number packs the file's rank into the high bits and the position in the file (up to 8 TiB) into the low bits.
_POSITION_BITS = 43


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a directory of UTF-8 CSV files with headers. Nulls are written as empty fields."""
    df.write.options(
        **_DIALECT, emptyValue="", lineSep="\n", timestampNTZFormat=TIME_FORMAT
    ).csv(path, "overwrite")


def write_report(df: DataFrame, path: str) -> int:
    """Write ``df`` with :func:`write_csv` and return the row count observed during the write."""
    observation = Observation()
    write_csv(df.observe(observation, count("*").alias("rows")), path)
    return observation.get["rows"]


def truncate_csv_if_exists(spark: SparkSession, path: str) -> None:
    """Truncate a previous run's output, if any, to its header. Use when the current run has no rows to write."""
    if storage.exists(spark, f"{path}/_SUCCESS"):
        schema = spark.read.options(**_DIALECT, multiLine=True).csv(path).schema
        write_csv(local_table(spark, [], schema.toDDL()), path)


def with_inferred_types(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string columns to the narrowest type that fits their values, converting default null tokens to null."""
    fields = {name: csv_text.null_if_missing(quoted_col(name)) for name in columns}
    types = _infer_types(raw_df, fields) if fields else {}
    return raw_df.withColumns(
        {name: csv_text.parse_field(fields[name], types[name]) for name in columns}
    )


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType, *, multi_line: bool = True
) -> DataFrame:
    """Read the output of :func:`write_csv`. Values round-trip unchanged, except that empty strings become null.

    Fails if the path is missing, or if a header or value does not match ``schema``.
    """
    options = {
        "multiLine": multi_line,
        "timestampNTZFormat": TIME_FORMAT,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.options(**_DIALECT, **options).csv(path, schema)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    time_columns: Sequence[str] = (),
    null_tokens: Sequence[str] = csv_text.NULL_TOKENS,
    row_number: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV export from a single file or a directory of files with the same header.

    Short records are padded with nulls and unparseable values become null. A missing path, a missing header or an
    unclosed quote fails immediately; a record with too many fields fails when the DataFrame is evaluated.

    Args:
        schema: column types, matched by name. Columns missing from the file are ignored and extra ones stay strings.
            If omitted, each column is inferred as the narrowest type that fits all its values.
        time_columns: additional columns to parse as timestamps.
        null_tokens: strings to treat as null.
        row_number: name of a column to add, unless already present, that increases in source file order.
        multi_line: whether quoted fields may contain line breaks. If true, one extra scan checks for them. When any
            are found, large files are first split at record boundaries so that they can still be read in parallel.
    """
    header = spark.read.options(**_DIALECT, multiLine=multi_line).csv(path).columns
    read_path = path
    if not header:
        raise ValueError(f"{path} has no header")
    if multi_line:
        layout = CsvLayout.scan(spark, path)
        multi_line = layout.has_line_breaks
        if layout.needs_cutting:
            read_path = layout.cut_into_parts(
                ",".join('"' + name.replace('"', '""') + '"' for name in header)
            )
    raw_df = _read_as_text(spark, read_path, header, multi_line)
    names = [name for name in raw_df.columns if name != _CORRUPT_RECORD]
    fields = {
        name: csv_text.null_if_missing(quoted_col(name), null_tokens) for name in names
    }
    types = (
        _infer_types(raw_df, fields)
        if schema is None
        else {field.name: field.dataType for field in schema}
    )
    types |= dict.fromkeys(time_columns, TimestampNTZType())
    columns = [
        _cast_field(fields[name], types.get(name, StringType())).alias(name)
        for name in names
    ]
    if row_number is not None and row_number not in names:
        raw_df = _with_file_order(raw_df, row_number)
        columns.insert(0, quoted_col(row_number))
    return raw_df.filter(_is_readable(col(_CORRUPT_RECORD), len(names), path)).select(
        *columns
    )


def _read_as_text(
    spark: SparkSession, path: str, header: Sequence[str], multi_line: bool
) -> DataFrame:
    """Read all fields as strings, with a corrupt-record column for records that have the wrong field count."""
    options = {**_DIALECT, "multiLine": multi_line}
    schema = StructType(
        [StructField(name, StringType()) for name in (*header, _CORRUPT_RECORD)]
    )
    reader = spark.read.options(
        **options, enforceSchema=False, columnNameOfCorruptRecord=_CORRUPT_RECORD
    )
    return reader.csv(path, schema)


def _is_readable(corrupt_record: Column, column_count: int, path: str) -> Column:
    """Return a predicate that accepts well-formed or short records and raises on records with too many fields."""
    too_long = array_size(csv_text.split_fields(corrupt_record)) > column_count
    return when(
        too_long, raise_error(f"{path} has a record with more fields than its header")
    ).otherwise(True)


def _infer_types(raw_df: DataFrame, fields: dict[str, Column]) -> dict[str, DataType]:
    type_names = raw_df.agg(*map(csv_text.inferred_type, fields.values())).first()
    return {
        name: DataType.fromDDL(type_name or "string")
        for name, type_name in zip(fields, type_names)
    }


def _cast_field(field: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        # DataFrame libraries write integer columns that contain nulls as floats, e.g. 5.0.
        field = regexp_replace(field, r"\.0+\z", "")
    return csv_text.parse_field(field, data_type)


def _with_file_order(raw_df: DataFrame, output_col: str) -> DataFrame:
    """Add non-consecutive row numbers to a file scan, ordered by file name and position, without a shuffle."""
    file_names = sorted({path.rpartition("/")[2] for path in raw_df.inputFiles()})
    offsets = [
        (file_name, rank << _POSITION_BITS) for rank, file_name in enumerate(file_names)
    ]
    offsets_df = local_table(
        raw_df.sparkSession, offsets, "_file_name string, _file_offset bigint"
    )
    positions_df = raw_df.withColumns(
        {"_file_name": col("_metadata.file_name"), "_place": position_in_file()}
    )
    return positions_df.join(offsets_df, "_file_name").withColumn(
        output_col, col("_file_offset") + col("_place")
    )
