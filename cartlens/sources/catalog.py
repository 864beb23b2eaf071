"""Discover, read and write the tables in a directory.

A table is ``<name>.parquet`` or a CSV with a header, stored as a single file or a directory of part files.
Loaded tables are typed: timestamps are ``timestamp_ntz`` and NaN is converted to null.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import TimestampNTZType

from cartlens.concurrency import map_concurrently
from cartlens.operators.columns import coerce_timestamps, nans_to_nulls
from cartlens.sources import storage
from cartlens.sources.csv_files import read_csv, write_csv
from cartlens.sources.schemas import SHOP_SCHEMAS, SOURCE_ROW

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]

# Prefixes and suffixes that export tools add to table names, in the order they are stripped.
FILE_NAME_AFFIXES = (".csv", "shop_", "_dataset", "_compressed")

# Maps exported table names (without affixes) to the library's canonical names, where they differ.
EXPORT_ALIASES = {
    "orders": "shop_orders",
    "product_category_name_translation": "category_translation",
}

STORAGE_ERRORS = (PySparkException, Py4JJavaError, ValueError)
"""Exceptions that reading or writing a table can raise."""


@dataclass(frozen=True)
class CsvOptions:
    """File naming and parsing options for the CSV exports in a directory."""

    affixes: Sequence[str] = FILE_NAME_AFFIXES
    """Substrings to strip from a file name to get the table name."""
    multi_line: bool = True
    """Whether fields may contain line breaks. If false, the scan that detects them is skipped."""


def locate_tables(
    spark: SparkSession, directory: str, csv: CsvOptions = CsvOptions()
) -> dict[str, str]:
    """Map table names to paths in a directory (non-recursive). Parquet takes precedence over CSV."""
    paths = sorted(
        storage.glob(spark, f"{directory}/*.{{csv,parquet}}"), key=_is_parquet
    )
    return {_table_name(path, csv): path for path in paths}


def read_tables(
    spark: SparkSession,
    directory: str,
    names: Sequence[str],
    csv: CsvOptions = CsvOptions(),
) -> dict[str, DataFrame]:
    """Read the named tables from a directory and return them in the order of ``names``.

    Raises:
        FileNotFoundError: if any table is missing.
    """
    paths = locate_tables(spark, directory, csv)
    if missing := [name for name in names if name not in paths]:
        raise FileNotFoundError(f"{directory} has no table {', '.join(missing)}")
    return dict(
        zip(
            names,
            map_concurrently(spark, lambda name: _read(spark, paths[name], csv), names),
        )
    )


def read_table(
    spark: SparkSession, directory: str, name: str, csv: CsvOptions = CsvOptions()
) -> DataFrame:
    """Read a single table from a directory; see :func:`read_tables`."""
    return read_tables(spark, directory, [name], csv)[name]


def load_tables(
    spark: SparkSession, paths: Sequence[str], csv: CsvOptions = CsvOptions()
) -> dict[str, DataFrame]:
    """Load the tables at the given paths, deriving table names from file names.

    Each table is fully scanned once, because any page of any part file may be corrupt. Unreadable tables are logged
    and skipped.
    """

    def try_read(path: str) -> DataFrame | None:
        try:
            df = _read(spark, path, csv)
            if _is_parquet(path):
                spark.read.parquet(path).write.save(format="noop", mode="append")
            return df
        except STORAGE_ERRORS as error:
            log.warning("skipping %s: %s", path, _error_summary(error))
            return None

    tables = map_concurrently(spark, try_read, paths)
    return {
        _table_name(path, csv): df for path, df in zip(paths, tables) if df is not None
    }


def discover_tables(
    spark: SparkSession,
    directory: str,
    names: Sequence[str] | None = None,
    csv: CsvOptions = CsvOptions(),
) -> dict[str, DataFrame]:
    """Load the named tables from a directory (all by default), skipping any that are missing or unreadable.

    Raises:
        FileNotFoundError: if no table can be loaded.
    """
    paths = locate_tables(spark, directory, csv)
    requested = list(paths) if names is None else names
    if missing := [name for name in requested if name not in paths]:
        log.warning("%s has no table %s", directory, ", ".join(missing))
    tables = load_tables(
        spark, [paths[name] for name in requested if name in paths], csv
    )
    if not tables:
        raise FileNotFoundError(f"no table could be loaded from {directory}")
    return tables


def save_tables(spark: SparkSession, tables: Tables, directory: str) -> dict[str, bool]:
    """Write each table as ``<name>.csv`` and return a success flag per table.

    The output can be loaded with :func:`discover_tables`. A failed write is logged and does not stop the others.
    """

    def try_write(name: str) -> bool:
        try:
            write_csv(tables[name], f"{directory}/{name}.csv")
        except STORAGE_ERRORS as error:
            log.error("could not write %s: %s", name, _error_summary(error))
            return False
        return True

    return dict(zip(tables, map_concurrently(spark, try_write, tables)))


def type_table(raw_df: DataFrame, name: str) -> DataFrame:
    """Parse the known timestamp columns of table ``name`` and convert NaN to null. Supports streaming DataFrames."""
    time_columns = [
        field.name
        for field in SHOP_SCHEMAS.get(name, ())
        if isinstance(field.dataType, TimestampNTZType)
    ]
    return coerce_timestamps(nans_to_nulls(raw_df), time_columns)


def business_columns(tables: Tables) -> dict[str, DataFrame]:
    """Drop the ``source_row`` column from each table."""
    return {name: df.drop(SOURCE_ROW) for name, df in tables.items()}


def find_missing_inputs(
    tables: Tables, required_columns: Mapping[str, Iterable[str]]
) -> list[str]:
    """Return the names of required tables and columns that are missing."""
    missing = []
    for name, columns in required_columns.items():
        if name in tables:
            missing += [
                f"{name}.{column}"
                for column in columns
                if column not in tables[name].columns
            ]
        else:
            missing.append(name)
    return missing


def require_columns(
    tables: Tables, required_columns: Mapping[str, Iterable[str]]
) -> None:
    """Raise a ValueError listing any required tables and columns that are missing."""
    if missing := find_missing_inputs(tables, required_columns):
        raise ValueError(f"the input lacks {', '.join(missing)}")


def _read(spark: SparkSession, path: str, csv: CsvOptions) -> DataFrame:
    name = _table_name(path, csv)
    if _is_parquet(path):
        return type_table(spark.read.parquet(path), name)
    schema = SHOP_SCHEMAS.get(name)
    row_number = SOURCE_ROW if schema and SOURCE_ROW in schema.names else None
    # Materialize as Parquet to fail fast on malformed files, keep row numbers stable and make later scans columnar.
    parsed_df = storage.materialize(
        read_csv(spark, path, schema, row_number=row_number, multi_line=csv.multi_line)
    )
    return type_table(parsed_df, name)


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _table_name(path: str, csv: CsvOptions) -> str:
    name = path.rstrip("/").rpartition("/")[2]
    if _is_parquet(path):
        return name.removesuffix(".parquet")
    for affix in csv.affixes:
        name = name.replace(affix, "")
    return EXPORT_ALIASES.get(name, name)


def _error_summary(error: Exception) -> str:
    """Return the first line of the error message, without the JVM stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
