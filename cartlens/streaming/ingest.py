"""Streaming ingestion of archived CSV exports into typed, deduplicated tables."""

import hashlib
import json
import logging
import re
from dataclasses import asdict, dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import DataType, StringType, StructField, StructType

from cartlens.concurrency import map_concurrently
from cartlens.functions import csv_text
from cartlens.functions.names import quoted
from cartlens.operators.cleaning import dedup_by_key, dedup_rows
from cartlens.operators.quality import quality_report
from cartlens.plans.cleaning import ENTITY_KEYS
from cartlens.sources import storage
from cartlens.sources.batch_table import BatchTable
from cartlens.sources.exports import Exports, export_types, field_text
from cartlens.sources.local import local_table
from cartlens.streaming.runner import read_stream, run_batches

log = logging.getLogger(__name__)

_RECORD_POSITION = StructField(
    "_place", StructType().add("file_path", "string").add("index", "integer")
)
_SAFE_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]{0,99}")
_COLUMNS_DDL = (
    "table_name string, column_name string, stored_name string, records_read bigint"
)
_SKIPPED_DDL = "file_path string, table_name string, failure string"
_COUNT_COLUMNS = ("row_count", "null_count", "distinct_count")


def stream_ingest_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    batches_per_arrival: int = 2,
) -> DataFrame:
    """Merge newly archived exports into one typed table per table name, and profile the stored tables.

    One stream parses the archive into a staging directory, and a second merges the staged files in micro-batches.
    Use ``ExportStore(spark, output_dir)`` afterwards to read the tables, or the skipped files with failure reasons.

    Args:
        batches_per_arrival: number of merge batches to split each batch of archive files into, regardless of size.

    Returns:
        One row per table and column with its data type, ``records_read``, and stored row, null and distinct counts.
    """
    output_dir = storage.resolve_output_folder(
        spark, output_dir, "ingested", apart_from=input_dir
    )
    parsed = Exports.parse(
        read_stream(spark, input_dir, "export_files", files_per_batch)
    ).files
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    staging_dir = f"{output_dir}/inbox"
    writer = parsed.repartition(
        num_partitions * batches_per_arrival, "file_path"
    ).writeStream.trigger(availableNow=True)
    writer.start(
        staging_dir, "parquet", checkpointLocation=f"{output_dir}/_inbox_checkpoint"
    ).awaitTermination()

    store = ExportStore(spark, output_dir)
    staged = (
        spark.readStream.schema(parsed.schema)
        .option("maxFilesPerTrigger", num_partitions)
        .parquet(staging_dir)
    )
    run_batches(staged, output_dir, store.add_batch)
    return store.profile()


@dataclass(frozen=True)
class _TableState:
    """Ingestion state of one table: the header columns seen so far and cumulative record and batch counts."""

    name: str
    columns: list[str] = field(default_factory=list)
    records: int = 0
    batches: int = 0

    def after(self, columns: list[str], record_count: int) -> Self:
        new_columns = sorted(set(columns) - set(self.columns))
        updates = {
            "columns": self.columns + new_columns,
            "records": self.records + record_count,
        }
        return replace(self, **updates, batches=self.batches + (record_count > 0))

    def types(self) -> dict[str, DataType]:
        """Return each column's data type, including the entity key even if no file has contained it yet."""
        known_types = export_types(self.name)
        key = ENTITY_KEYS.get(self.name)
        return {
            column: known_types.get(column, StringType())
            for column in self.columns + [key] * bool(key)
        }

    def schema(self) -> StructType:
        fields = [
            StructField(_safe_storage_name(column), data_type)
            for column, data_type in self.types().items()
        ]
        return StructType(fields + [_RECORD_POSITION] * (self.name in ENTITY_KEYS))

    def typed_columns(self) -> list[Column]:
        types = self.types().items()
        return [
            csv_text.parse_field_strict(field_text(name), dtype).alias(
                _safe_storage_name(name)
            )
            for name, dtype in types
        ]

    def without_repeats(self, df: DataFrame) -> DataFrame:
        key = ENTITY_KEYS.get(self.name)
        return dedup_by_key(df, [key], _RECORD_POSITION.name) if key else dedup_rows(df)


class ExportStore:
    """Storage for the tables ingested from exports.

    Customers, sellers and products keep the first record per ID, ordered by file path and position in the file. Other
    tables keep their distinct records. Deduplication runs within each batch, during compaction, and on read, so a
    batch never scans a table's full history. A batch is committed once its commit file exists.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark, self._folder = spark, base_dir
        self._skipped = BatchTable(spark, f"{base_dir}/skipped_files", _SKIPPED_DDL)

    def add_batch(self, parsed_files: DataFrame, batch_id: int) -> None:
        """Merge parsed files into their tables. Replaying a committed batch is a no-op."""
        if storage.exists(self._spark, self._commit_path(batch_id)):
            return
        exports, tables = Exports(parsed_files), self._committed(batch_id)
        updates = [
            (
                tables.get(name, _TableState(name)).after(columns, record_count),
                record_count,
            )
            for name, columns, record_count in exports.table_summaries().collect()
        ]

        def merge_table(table: _TableState) -> None:
            records = exports.records().filter(col("table_name") == table.name)
            typed = records.select(
                *table.typed_columns(),
                struct("file_path", "index").alias(_RECORD_POSITION.name),
            )
            self._stored(table).append(typed, table.batches - 1, table.without_repeats)

        map_concurrently(
            self._spark,
            merge_table,
            [table for table, record_count in updates if record_count],
        )
        self._skipped.append(exports.skipped_files(), batch_id)
        tables |= {table.name: table for table, _ in updates}
        storage.publish_text(
            self._spark,
            self._commit_path(batch_id),
            json.dumps(list(map(asdict, tables.values()))),
        )
        log.info(
            "merged batch %d; files that failed are listed in %s",
            batch_id,
            self._skipped.path,
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables by name. Column names that are not plain lowercase identifiers are sanitized."""
        return {name: self._rows(table) for name, table in self._latest().items()}

    def skipped_files(self) -> DataFrame:
        """Return the skipped files with their failure reasons."""
        return self._skipped.appended()

    def profile(self) -> DataFrame:
        """Return the data type, records read, and stored row, null and distinct counts per table and column."""
        tables = self._latest()
        rows = [
            (t.name, column, _safe_storage_name(column), t.records)
            for t in tables.values()
            for column in t.columns
        ]
        columns = local_table(self._spark, rows, _COLUMNS_DDL)
        counts = quality_report(
            {name: self._rows(table) for name, table in tables.items()} or {"": columns}
        )
        joined = columns.join(
            counts.withColumnRenamed("column_name", "stored_name"),
            ["table_name", "stored_name"],
        )
        return joined.select(
            "table_name", "column_name", "data_type", "records_read", *_COUNT_COLUMNS
        )

    def _rows(self, table: _TableState) -> DataFrame:
        deduplicated = table.without_repeats(
            self._stored(table).appended(before=table.batches)
        )
        return deduplicated.select(
            *(quoted(_safe_storage_name(column)) for column in table.columns)
        )

    def _stored(self, table: _TableState) -> BatchTable:
        return BatchTable(
            self._spark,
            f"{self._folder}/tables/{_safe_storage_name(table.name)}",
            table.schema().toDDL(),
        )

    def _latest(self) -> dict[str, _TableState]:
        started_batches = self._skipped.batch_count()
        all_committed = started_batches == 0 or storage.exists(
            self._spark, self._commit_path(started_batches - 1)
        )
        return self._committed(
            started_batches if all_committed else started_batches - 1
        )

    def _committed(self, before: int) -> dict[str, _TableState]:
        commit_json = (
            storage.read_text(self._spark, self._commit_path(before - 1))
            if before
            else "[]"
        )
        return {
            table["name"]: _TableState(**table) for table in json.loads(commit_json)
        }

    def _commit_path(self, batch_id: int) -> str:
        return f"{self._folder}/commits/{batch_id:010d}.json"


def _safe_storage_name(name: str) -> str:
    """Sanitize a source name so it stays unique on any file system and among Spark's case-insensitive columns."""
    if _SAFE_NAME_PATTERN.fullmatch(name) and name != "batch":
        return name
    return f"x_{re.sub('[^a-z0-9]', '_', name.lower())[:40]}_{hashlib.sha256(name.encode()).hexdigest()[:16]}"
