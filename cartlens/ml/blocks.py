"""Training data stored as blocks of NumPy arrays, for iterative learners that make many passes over it.

Each pass is one Spark query: every task reduces its blocks to a summary whose size is independent of the row count,
such as a gradient or a histogram, and the summaries are combined by tree aggregation. They are merged in block order,
so results are bitwise reproducible regardless of task scheduling or retries.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import chain
from types import SimpleNamespace
from typing import Any, Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import BinaryType, IntegerType, StructType

from cartlens.sources.storage import checkpoint, release_checkpoint

Block = SimpleNamespace
"""Holds the block ``number``, per-row ``places`` (key hashes), ``features`` and ``labels``, and any added fields."""

Summary = TypeVar("Summary")
Part = TypeVar("Part")

_SERIALIZED_SCHEMA = (
    StructType().add("number", IntegerType()).add("packed", BinaryType())
)
# Maximum number of summaries merged by a single task or by the driver.
_FAN_IN = 16
# Task overhead is incurred on every pass, so the block count grows as sqrt(row count / this unit)
# until blocks reach their maximum size.
_ROWS_PER_BLOCK_UNIT = 4_000
_MAX_CELLS_PER_BLOCK = 3_000_000
# Up to this limit, each block has its own partition. Above it, blocks share partitions, and thus tasks and summaries.
_MAX_PARTITIONS = 8192


class PickledOnce:
    """Decorator that caches a function's pickled form across passes, as pickling code costs more than a small pass."""

    def __init__(self, func: Callable) -> None:
        self._function = func

    def __call__(self, *args: Any) -> Any:
        return self._function(*args)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)

    @cached_property
    def _pickled(self) -> bytes:
        return cloudpickle.dumps(self._function)


@dataclass(frozen=True)
class Blocks:
    """A DataFrame of blocks in ``count`` partitions, checkpointed and cached until the context manager exits.

    Attributes:
        view: optional transform applied to each block on read, so that multiple datasets can share one stored copy.
    """

    table: DataFrame
    count: int
    view: Callable[[Block], Block] | None = None

    @classmethod
    def of(cls, rows: DataFrame, row_count: int, num_features: int) -> Self:
        """Hash-partition rows of ``key``, ``features`` and ``label`` into blocks of roughly equal size.

        The hash of the unique key determines each row's block and its position in it. Each block is therefore a
        shuffled random sample that is independent of input order. Blocks are sized for ``num_features`` features.
        """
        rows_per_block = _MAX_CELLS_PER_BLOCK / (num_features + 1)
        target_blocks = max(
            math.sqrt(row_count / _ROWS_PER_BLOCK_UNIT), row_count / rows_per_block, 1
        )
        num_partitions = min(math.ceil(target_blocks), _MAX_PARTITIONS)

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for index, chunk in enumerate(chunk_by_size(batches, 2 * rows_per_block)):
                number = TaskContext.get().partitionId() + index * num_partitions
                features = np.concatenate(
                    [as_matrix(batch["features"], -1) for batch in chunk]
                )
                key_hashes, labels = (
                    np.concatenate([batch[name] for batch in chunk])
                    for name in ("place", "label")
                )
                yield _serialize_to_batch(
                    number,
                    Block(
                        number=number,
                        places=key_hashes,
                        features=features,
                        labels=labels,
                    ),
                )

        hashed = rows.select(xxhash64("key").alias("place"), "features", "label")
        partitioned = hashed.repartition(num_partitions, "place").sortWithinPartitions(
            "place"
        )
        return cls(
            checkpoint(
                partitioned.mapInArrow(build_blocks, _SERIALIZED_SCHEMA)
            ).persist(),
            num_partitions,
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    def release(self) -> None:
        """Unpersist the DataFrame and release its checkpoint."""
        release_checkpoint(self.table.unpersist())

    def to_rows(
        self,
        to_batches: Callable[[Block], Iterable[pa.RecordBatch]],
        schema: StructType | str,
    ) -> DataFrame:
        """Return a DataFrame of the rows produced by applying ``to_batches`` to each block."""
        view = self.view
        return self.table.mapInArrow(
            lambda rows: chain.from_iterable(map(to_batches, _iter_blocks(rows, view))),
            schema,
        )

    def map(
        self, transform: Callable[[Block], Block], coalesce_factor: int = 1
    ) -> Self:
        """Apply ``transform`` to each block, then checkpoint and cache the result.

        Args:
            coalesce_factor: input partitions per output partition. Useful when reading a transformed block takes less
                time than launching a task.
        """
        mapped = self.to_rows(
            lambda block: [_serialize_to_batch(block.number, transform(block))],
            _SERIALIZED_SCHEMA,
        )
        num_partitions = math.ceil(self.count / coalesce_factor)
        if num_partitions < self.count:
            mapped = mapped.repartitionById(
                num_partitions, col("number") % num_partitions
            ).sortWithinPartitions("number")
        return type(self)(checkpoint(mapped).persist(), num_partitions)

    def reduce(
        self,
        summarize: Callable[[Block], Summary],
        merge: Callable[[Sequence[Summary]], Summary],
    ) -> Summary:
        """Summarize each block and tree-aggregate the summaries in one pass. Requires at least one block."""
        view = self.view

        def summarize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            summaries = map(summarize, _iter_blocks(batches, view))
            if (first := next(summaries, None)) is not None:
                yield _serialize_to_batch(
                    TaskContext.get().partitionId(),
                    reduce(lambda *pair: merge(pair), summaries, first),
                )

        def merge_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
            return pa.table(
                _serialize_to_batch(key[0].as_py(), merge(_deserialize_rows(group)))
            )

        summaries, num_partitions = (
            self.table.mapInArrow(summarize_partition, _SERIALIZED_SCHEMA),
            self.count,
        )
        while num_partitions > _FAN_IN:
            num_partitions = math.ceil(num_partitions / _FAN_IN)
            groups = summaries.withColumn(
                "group", col("number") % num_partitions
            ).repartition(num_partitions, "group")
            summaries = groups.groupBy("group").applyInArrow(
                merge_group, _SERIALIZED_SCHEMA
            )
        return merge(_deserialize_rows(summaries.toArrow()))

    def sum(
        self, summarize: Callable[[Block], Sequence[np.ndarray]]
    ) -> list[np.ndarray]:
        """Sum each array returned by ``summarize`` across all blocks in one pass."""
        return self.reduce(summarize, add_up)


def add_up(summaries: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray]:
    """Sum corresponding arrays across summaries."""
    return [sum(arrays) for arrays in zip(*summaries)]


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def stratified_positions(block: Block) -> np.ndarray:
    """Return each row's rank by label, offset by the block number. Every k-th rank forms a stratified random sample."""
    return np.argsort(np.argsort(block.labels, kind="stable")) + block.number


def chunk_by_size(
    items: Iterable[Part], size: float, size_of: Callable[[Part], int] = len
) -> Iterator[list[Part]]:
    """Group consecutive items into chunks, ending each chunk as soon as its total size reaches ``size``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_of(item)
        if chunk_size >= size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


@PickledOnce
def _iter_blocks(
    batches: Iterable[pa.RecordBatch], view: Callable[[Block], Block] | None
) -> Iterator[Block]:
    blocks = chain.from_iterable(map(_deserialize_rows, batches))
    return (
        (block for block in map(view, blocks) if len(block.labels)) if view else blocks
    )


@PickledOnce
def _serialize_to_batch(number: int, value: object) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "number": pa.array([number], pa.int32()),
            "packed": pa.array([pickle.dumps(value, 5)]),
        }
    )


@PickledOnce
def _deserialize_rows(rows: pa.Table | pa.RecordBatch) -> list:
    sorted_rows = sorted(
        zip(rows["number"].to_pylist(), rows["packed"]), key=lambda row: row[0]
    )
    return [pickle.loads(serialized.as_buffer()) for _, serialized in sorted_rows]
