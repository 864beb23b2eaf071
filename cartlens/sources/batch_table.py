"""A Parquet table partitioned by batch ID, with idempotent writes so that a failed batch can be retried."""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cartlens.operators.cleaning import dedup_by_key
from cartlens.sources import storage
from cartlens.sources.local import local_table

# Number of batches between compactions. A compacted partition includes earlier batches, so readers can skip them.
_SNAPSHOT_INTERVAL = 32


def schema_ddl(df: DataFrame) -> str:
    """Return the DataFrame's schema as a DDL string, with all columns nullable."""
    return df.schema.toNullable().toDDL()


@dataclass(frozen=True)
class BatchTable:
    """A table with one ``batch=<id>`` partition per batch, numbered consecutively from 0.

    Readers see only committed batches. Use only one of :meth:`write`, :meth:`append` and :meth:`upsert` per table,
    and read it with :meth:`latest`, :meth:`appended` or :meth:`upserted` respectively. None of these methods lists or
    scans all partitions.
    """

    spark: SparkSession
    path: str
    ddl: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the given batch, overwriting the output of any previous attempt."""
        self._conformed(df).write.parquet(self._folder(batch_id), mode="overwrite")

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append ``df``. Every 32nd batch compacts the last 32 batches, every 1,024th the last 1,024, and so on.

        Args:
            merge: transformation applied to each batch partition before it is written, for example to deduplicate.
        """
        prior_df = self._read(
            _covering_batches(
                batch_id, first=batch_id + 1 - _compacted_batch_count(batch_id)
            )
        ).drop("batch")
        self.write(merge(prior_df.unionByName(self._conformed(df))), batch_id)

    def upsert(self, df: DataFrame, key: str, batch_id: int) -> None:
        """Upsert ``df`` by ``key``, using null-safe key matching.

        ``df`` must have unique keys and may be evaluated twice.
        """
        if batch_id > 0 and batch_id % _SNAPSHOT_INTERVAL == 0:
            df = _upsert(self.upserted(key, before=batch_id), self._conformed(df), key)
        self.write(df, batch_id)

    def batch_count(self) -> int:
        """Return the number of committed batches, found by exponential search."""

        def is_missing(batch_id: int) -> bool:
            return not storage.exists(self.spark, f"{self._folder(batch_id)}/_SUCCESS")

        upper_bound = 1
        while not is_missing(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single committed batch."""
        return self._read([batch_id]).drop("batch")

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest committed batch, or the one immediately preceding ``before``."""
        return self._read(range(self._count(before))[-1:]).drop("batch")

    def appended(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or those with an ID less than ``before``."""
        return self._read(_covering_batches(self._count(before))).drop("batch")

    def upserted(self, key: str, before: int | None = None) -> DataFrame:
        """Read the current state of a table written by :meth:`upsert`, or its state prior to batch ``before``.

        The latest snapshot holds most of the rows, so it is anti-joined with later keys rather than deduplicated again.
        """
        count = self._count(before)
        batches = range(
            max(count - 1, 0) // _SNAPSHOT_INTERVAL * _SNAPSHOT_INTERVAL, count
        )
        snapshot_df = self._read(batches[:1]).drop("batch")
        change_batches = batches[1:]
        if not change_batches:
            return snapshot_df
        changes_df = self._read(change_batches)
        latest_df = (
            dedup_by_key(changes_df, [key], -col("batch"))
            if len(change_batches) > 1
            else changes_df
        )
        return _upsert(snapshot_df, latest_df.drop("batch"), key)

    def _count(self, before: int | None) -> int:
        return self.batch_count() if before is None else before

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.ddl))

    def _read(self, batches: Sequence[int]) -> DataFrame:
        ddl = f"{self.ddl}, batch bigint"
        if not batches:
            return local_table(self.spark, [], ddl)
        return (
            self.spark.read.schema(ddl)
            .option("basePath", self.path)
            .parquet(*map(self._folder, batches))
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


def _compacted_batch_count(batch_id: int) -> int:
    """Return the number of appended batches stored in this batch's partition, up to and including itself."""
    count = 1
    while (batch_id + 1) % (count * _SNAPSHOT_INTERVAL) == 0:
        count *= _SNAPSHOT_INTERVAL
    return count


def _covering_batches(count: int, first: int = 0) -> list[int]:
    """Return the IDs of the partitions that cover each appended batch in ``[first, count)`` exactly once."""
    batch_ids = []
    while count > first:
        batch_ids.append(count - 1)
        count -= _compacted_batch_count(count - 1)
    return batch_ids


def _upsert(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    update_keys = updates_df.select(col(key).alias("_replaced"))
    return target_df.join(
        update_keys, col(key).eqNullSafe(col("_replaced")), "left_anti"
    ).unionByName(updates_df)
