"""Shared streaming utilities: a file source reader, exact deduplication, and a replay-safe sink.

Each job processes the files that have arrived since its last run, then stops. Rerunning with the same output directory
resumes from the checkpoint, whether the last run completed or was interrupted. No job uses a watermark, because late
and duplicate rows must be handled correctly after any delay; state is therefore kept in RocksDB instead of on the heap.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cartlens.sources import storage
from cartlens.sources.catalog import type_table
from cartlens.sources.schemas import raw_schema

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<name>.parquet``, either a single file or a directory of incoming files, as a typed stream.

    Args:
        files_per_batch: maximum number of files per micro-batch; defaults to all new files.
    """
    if not storage.exists(spark, f"{input_dir}/{name}.parquet"):
        raise FileNotFoundError(f"{input_dir} has no table {name}.parquet")
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    # The file source rejects a single-file path, but accepts a glob pattern that matches it.
    raw = (
        spark.readStream.schema(raw_schema(name))
        .options(**options)
        .parquet(f"{input_dir}/{{{name}.parquet}}")
    )
    return type_table(raw, name)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the batch where it first appears.

    Rows are deduplicated locally within each task first, so that a heavily duplicated row does not overload the
    task that holds its state.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(
        deduplicate_batches, stream.schema.toNullable()
    ).dropDuplicates()


def run_batches(
    stream: DataFrame, output_dir: str, write_batch: Callable[[DataFrame, int], None]
) -> None:
    """Pass the new or updated rows of each available micro-batch to ``write_batch``, which must be idempotent.

    Args:
        output_dir: the sink directory. The checkpoint is stored inside it so that it stays with the output.
    """
    write_with_cleanup = storage.releasing_intermediates()(write_batch)
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_with_cleanup)
        .trigger(availableNow=True)
    )
    with _default_settings(stream.sparkSession, _STATE_SETTINGS):
        query = writer.start(checkpointLocation=f"{output_dir}/_checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset session config keys. A query copies the config when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
