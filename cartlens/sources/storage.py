"""File system utilities for Spark-accessible paths and intermediate storage in the cluster's shared directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from threading import Lock
from typing import Self
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_job_folders: ContextVar[list["_Intermediate"]] = ContextVar("job_folders")
_local_folder_lock = Lock()
_checkpoint_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and the fully qualified path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a metadata fingerprint that changes when the file or directory is overwritten or appended to."""
    file_system, hadoop_path = _resolve_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    mtime = file_system.getFileStatus(hadoop_path).getModificationTime()
    return f"{hadoop_path.toString()} files={summary.getFileCount()} bytes={summary.getLength()} modified={mtime}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically, so readers never see a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    file_system, hadoop_path = _resolve_path(spark, path)
    if file_system.exists(hadoop_path) or not file_system.rename(
        _resolve_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small UTF-8 file, or None if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, which is accessible to all executors."""
    return f"{_shared_folder(spark)}/cartlens/{purpose}-{uuid.uuid4().hex}"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can read and write"
        )
    with _local_folder_lock:
        return _local_temp_folder().name


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback shared directory for local mode, which is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="cartlens-", ignore_cleanup_errors=True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint to the shared directory, truncating lineage and preserving partitioning and order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_shared_folder(df.sparkSession))
    checkpointed_df = df.checkpoint()
    _checkpoint_folders[checkpointed_df] = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


def release_checkpoint(checkpointed_df: DataFrame) -> None:
    """Delete the files backing a :func:`checkpoint` result. The DataFrame cannot be read afterwards."""
    if checkpoint_dir := _checkpoint_folders.pop(checkpointed_df, None):
        file_system, hadoop_path = _resolve_path(
            checkpointed_df.sparkSession, checkpoint_dir
        )
        file_system.delete(hadoop_path, True)


def resolve_output_folder(
    spark: SparkSession, requested: str | None, purpose: str, apart_from: str
) -> str:
    """Return the requested output directory, defaulting to a new path in the shared directory.

    Raises:
        ValueError: if the requested directory is the job's input, as the next run would read the output as input.
    """
    if requested is None:
        return new_temp_path(spark, purpose)
    if _resolve_path(spark, requested)[1].equals(_resolve_path(spark, apart_from)[1]):
        raise ValueError(f"the output folder must differ from the input: {requested}")
    return requested.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared directory and read it back, for plans that scan it repeatedly.

    Unlike a cache, the Parquet copy survives executor loss and supports column pruning.
    """
    return df.sparkSession.read.schema(df.schema).parquet(
        write_intermediate(df, "parquet")
    )


def write_intermediate(df: DataFrame, file_format: str) -> str:
    """Write the DataFrame to a new path in the shared directory and return that path.

    The files are deleted when the enclosing :func:`releasing_intermediates` exits, or otherwise on application exit.
    """
    intermediate = _Intermediate(df, file_format)
    intermediate.join_job()
    return intermediate.path


@contextmanager
def releasing_intermediates() -> Iterator[None]:
    """Delete a block's intermediate results on exit. Can also decorate a job whose result does not depend on them."""
    intermediates = []
    token = _job_folders.set(intermediates)
    try:
        yield
    finally:
        _job_folders.reset(token)
        for intermediate in intermediates:
            intermediate.remove()


class Workspace:
    """Context manager for intermediate tables, which can be released individually and are otherwise deleted on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, _Intermediate] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame that is only needed within this workspace. See :func:`materialize`."""
        intermediate = _Intermediate(df, "parquet")
        table = df.sparkSession.read.schema(df.schema).parquet(intermediate.path)
        self._folders[table] = intermediate
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables early, ignoring any that this workspace does not own."""
        for table in tables:
            if table in self._folders:
                self._folders.pop(table).remove()

    def keep(self, table: DataFrame) -> DataFrame:
        """Retain a table after the workspace exits, for when a returned result depends on it."""
        self._folders.pop(table).join_job()
        return table


class _Intermediate:
    """An intermediate result stored in a unique directory until it is removed or the application exits."""

    def __init__(self, df: DataFrame, file_format: str) -> None:
        self.path = new_temp_path(df.sparkSession, "intermediate")
        df.write.save(self.path, file_format)
        self._file_system, self._location = _resolve_path(df.sparkSession, self.path)
        self._file_system.deleteOnExit(self._location)

    def join_job(self) -> None:
        _job_folders.get([]).append(self)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
