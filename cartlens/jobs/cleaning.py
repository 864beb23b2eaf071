"""Cleaning job: cast, deduplicate, translate and impute the raw tables, then write them to a directory."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if, isnull

from cartlens.concurrency import run_concurrently
from cartlens.functions.names import quoted
from cartlens.operators.quality import count_rows
from cartlens.plans.cleaning import clean_tables
from cartlens.sources.catalog import (
    STORAGE_ERRORS,
    CsvOptions,
    business_columns,
    discover_tables,
    save_tables,
)
from cartlens.sources.csv_files import truncate_csv_if_exists
from cartlens.sources.local import local_table
from cartlens.sources.schemas import SHOP_TABLES
from cartlens.sources.storage import (
    resolve_output_folder,
    read_text,
    releasing_intermediates,
    write_text,
)

_SUMMARY_DDL = "table_name string, rows_read bigint, row_count bigint, column_count int, null_cells bigint, status string"


@releasing_intermediates()
def run_cleaning(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    names: Sequence[str] | None = SHOP_TABLES,
    csv: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Clean the tables found in ``input_dir`` and write each as ``<table>.csv``, without its ``source_row``.

    A table that cannot be read or written is logged and does not fail the others. Output from a previous run is
    truncated if its source table is now missing or unreadable.

    Args:
        names: the tables to clean, or None for every table in the directory.

    Returns:
        One row per table: input row count, output row, column and null counts, and status ('written' or 'failed').
    """
    output_dir = resolve_output_folder(
        spark, output_dir, "cleaned", apart_from=input_dir
    )
    raw = discover_tables(spark, input_dir, names, csv)
    cleaned, rows_read = run_concurrently(
        spark, lambda: business_columns(clean_tables(raw)), lambda: count_rows(raw)
    )
    observations = {name: Observation() for name in cleaned}
    observed = {
        name: df.observe(observations[name], *_count_metrics(df))
        for name, df in cleaned.items()
    }
    write_succeeded = save_tables(spark, observed, output_dir)
    _truncate_stale_tables(spark, output_dir, set(cleaned), names)

    def build_summary_row(name: str) -> tuple:
        df = cleaned[name]
        status = "written" if write_succeeded[name] else "failed"
        metrics = (
            observations[name].get
            if write_succeeded[name]
            else _count_after_failed_write(df)
        )
        return (
            name,
            rows_read[name],
            metrics.get("rows"),
            len(df.columns),
            metrics.get("null_cells"),
            status,
        )

    return local_table(spark, map(build_summary_row, cleaned), _SUMMARY_DDL)


def _truncate_stale_tables(
    spark: SparkSession, output_dir: str, current: set[str], names: Sequence[str] | None
) -> None:
    """Truncate stale outputs and update the manifest. Only affects requested tables that this job previously wrote."""
    manifest_path = f"{output_dir}/_tables.json"
    previous = set(json.loads(read_text(spark, manifest_path) or "[]"))
    for name in previous.intersection(previous if names is None else names) - current:
        truncate_csv_if_exists(spark, f"{output_dir}/{name}.csv")
    write_text(spark, manifest_path, json.dumps(sorted(previous | current)))


def _count_metrics(df: DataFrame) -> list[Column]:
    null_cells = sum(count_if(isnull(quoted(name))) for name in df.columns)
    return [count("*").alias("rows"), null_cells.alias("null_cells")]


def _count_after_failed_write(df: DataFrame) -> dict[str, int]:
    """Recompute row and null counts after a failed write. Return an empty dict if the data is unreadable."""
    try:
        return df.agg(*_count_metrics(df)).first().asDict()
    except STORAGE_ERRORS:
        return {}
