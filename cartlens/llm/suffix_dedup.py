"""Exact substring deduplication using a depth-limited, most-significant-digit (MSD) radix sort of all suffixes.

Suffixes are sorted only by their first ``window`` bytes, so the groups that remain after the last pass are exactly the
duplicate windows. :mod:`cartlens.llm.window_sort` defines the radix digits.

1. The leading-digit pass shuffles positions only, without text. It filters out most suffixes as unique.
2. The remaining candidates are joined to their bytes. Groups too large for one task are split by further shuffles on
   the hashes of longer n-grams and finally of the whole window. The bytes of identical runs are shuffled once per
   block, and each contiguous range of duplicates is reduced to a single location row.
3. Tasks finish sorting each group with passes over the raw bytes. Hashes therefore only determine where a window is
   sorted, never whether it is a duplicate.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    struct,
    substring,
    transform,
    xxhash64,
)

from cartlens.llm.arrays import (
    to_binary_array,
    split_batches_by_bytes,
    run_start_mask,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from cartlens.llm.documents import (
    slice_outside_spans,
    document_key,
    merge_spans,
    text_or_empty,
)
from cartlens.llm.window_sort import (
    MAX_WINDOW,
    Runs,
    find_equal_windows,
    split_by_leading_digit,
)
from cartlens.sources.storage import Workspace, materialize

_SCAN_BYTES = 32 << 20
_SORT_BYTES = 1 << 20
_RUN_BYTES = 4 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A location identifies ``count`` consecutive windows in one document, beginning at byte offset ``start``.
_LOCATION_COLUMNS = ("doc_id", "digest", "start", "count")
_LOCATION_SCHEMA = "doc_id long, digest long, start int, count int"
_RUN_SCHEMA = f"{_LOCATION_SCHEMA}, digit long, repeated boolean, bytes binary"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 200, max_group: int = 1 << 19
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including the first and any that overlap, both within and across documents.
    Returns one row per document: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and exclusive
    ``end``), and the ``kept`` bytes. ``kept`` is binary because a span may end inside a multi-byte character; use
    ``make_valid_utf8`` to convert it to text.

    Null text is treated as empty, and text shorter than the window is unchanged. Duplicate rows count as separate
    documents, so their text is removed from every copy. IDs may be null or non-unique. Other columns are ignored, and
    empty input produces empty output.

    Args:
        max_group: maximum number of windows with the same leading digit that a task sorts. Does not affect the result.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"window must be between 1 and {MAX_WINDOW} bytes")
    texts = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("bytes")
    )
    ngram_sizes = sorted({(window + 2) // 3, window - window // 12, window})
    with Workspace() as workspace, _eager_shuffle_cleanup(docs.sparkSession):
        passages = workspace.store(
            _find_candidate_passages(texts, window, ngram_sizes[0])
        )
        runs = _split_oversized_groups(
            passages, window, ngram_sizes, max_group, workspace
        )
        removed_spans = materialize(
            _windows_to_spans(_find_duplicate_windows(runs, window), window)
        )
    spans = coalesce("spans", array().cast(removed_spans.schema["spans"].dataType))
    kept_bytes = array_join(
        slice_outside_spans(col("bytes"), spans).cast("array<string>"), ""
    ).cast("binary")
    return texts.join(removed_spans, "key", "left").select(
        "key.doc_id",
        length("bytes").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        kept_bytes.alias("kept"),
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a step's shuffle files once its result is stored, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _partition_key() -> Column:
    """Return the leading digit, or a location hash for collapsed duplicates, which can go to any partition."""
    return coalesce("digit", xxhash64("doc_id", "digest", "start"))


def _windows_to_spans(locations: DataFrame, window: int) -> DataFrame:
    """Merge window locations into maximal byte spans per document key."""
    end = col("start") + col("count") + (window - 1)
    return merge_spans(
        locations.select(
            struct("doc_id", "digest").alias("key"), "start", end.alias("end")
        )
    )


def _find_candidate_passages(
    texts: DataFrame, window: int, ngram_size: int
) -> DataFrame:
    """Return the passages covering every window that may share its leading digit with another window."""

    def locate_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_bytes(batches, "bytes", _SCAN_BYTES):
            data, offsets = flatten_bytes(block["bytes"])
            runs = split_by_leading_digit(data, offsets, window, ngram_size)
            has_duplicate, seen_before = _flag_duplicates(pa.array(runs.digits))
            digit_columns = {
                "digit": pa.array(runs.digits, mask=seen_before),
                "shared": has_duplicate | runs.recurring,
            }
            yield pa.record_batch(
                _build_location_columns(
                    block, offsets, runs.texts, runs.starts, runs.counts
                )
                | digit_columns
            )

    full_texts = texts.select("key.*", lit(0).alias("start"), "bytes")
    locations = full_texts.mapInArrow(
        locate_runs, f"{_LOCATION_SCHEMA}, digit long, shared boolean"
    )
    is_shared = col("shared") | (count("*").over(Window.partitionBy("digit")) > 1)
    candidates = (
        locations.withColumn("digit", _partition_key())
        .withColumn("shared", is_shared)
        .filter("shared")
    )

    def to_passage(span: Column) -> Column:
        content = substring("bytes", span["start"] + 1, span["end"] - span["start"])
        return struct(
            span["start"].alias("start"),
            lit(False).alias("repeated"),
            content.alias("bytes"),
        )

    return texts.join(_windows_to_spans(candidates, window), "key").select(
        "key.*", inline(transform("spans", to_passage))
    )


def _split_oversized_groups(
    passages: DataFrame,
    window: int,
    ngram_sizes: list[int],
    max_group: int,
    workspace: Workspace,
) -> DataFrame:
    """Split passages into runs, rehashing oversized groups so none has more than ``max_group`` distinct windows."""
    runs = _split_into_runs(passages, window, ngram_sizes[0])
    bounded_runs = []
    for ngram_size in ngram_sizes[1:]:
        runs = workspace.store(runs)
        group_sizes = (
            runs.filter(col("digit").isNotNull())
            .groupBy("digit")
            .agg(F.sum("count").alias("windows"))
        )
        oversized_groups = workspace.store(
            group_sizes.filter(col("windows") > max_group).select("digit")
        )
        if oversized_groups.isEmpty():
            break
        bounded_runs.append(runs.join(oversized_groups, "digit", "left_anti"))
        runs = _split_into_runs(
            runs.join(oversized_groups, "digit", "left_semi"), window, ngram_size
        )
    return reduce(DataFrame.unionByName, bounded_runs, runs)


def _split_into_runs(passages: DataFrame, window: int, ngram_size: int) -> DataFrame:
    """Split passages into runs that include their bytes."""

    def split_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_bytes(batches, "bytes", _RUN_BYTES):
            data, offsets = flatten_bytes(block["bytes"])
            all_runs = split_by_leading_digit(data, offsets, window, ngram_size)
            split_points = np.flatnonzero(
                run_start_mask(
                    lengths_to_offsets(all_runs.counts + window - 1)[:-1] // _RUN_BYTES
                )
            )[1:]
            for runs in map(
                Runs, *(np.split(column, split_points) for column in all_runs)
            ):
                lengths = runs.counts + window - 1
                content = {
                    "digit": runs.digits,
                    "repeated": block["repeated"].take(runs.texts),
                    "bytes": to_binary_array(
                        data[concat_ranges(runs.starts, lengths)],
                        lengths_to_offsets(lengths),
                    ),
                }
                locations = _build_location_columns(
                    block, offsets, runs.texts, runs.starts, runs.counts
                )
                yield _merge_adjacent_duplicates(
                    _collapse_duplicate_runs(pa.record_batch(locations | content)),
                    runs.texts,
                )

    return passages.select("doc_id", "digest", "start", "repeated", "bytes").mapInArrow(
        split_partition, _RUN_SCHEMA
    )


def _find_duplicate_windows(runs: DataFrame, window: int) -> DataFrame:
    """Return the locations of all duplicate windows."""

    def sort_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for block in split_batches_by_bytes(batches, "bytes", _SORT_BYTES):
            rows = _collapse_duplicate_runs(pa.concat_batches([*pending, block]))
            yield rows.filter(rows["digit"].is_null()).select(_LOCATION_COLUMNS)
            rows = rows.filter(rows["digit"].is_valid())
            last_group_start = np.flatnonzero(
                run_start_mask(rows["digit"].to_numpy())
            ).max(initial=0)
            yield from _iter_duplicate_locations(
                rows.slice(0, last_group_start), window
            )
            pending = [rows.slice(last_group_start)]
        for rows in pending:
            yield from _iter_duplicate_locations(rows, window)

    return (
        runs.repartition(_partition_key())
        .sortWithinPartitions("digit")
        .mapInArrow(sort_partition, _LOCATION_SCHEMA)
    )


def _iter_duplicate_locations(
    runs: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate window locations for complete groups. Groups containing only known duplicates skip the sort."""
    yield runs.filter(runs["repeated"]).select(_LOCATION_COLUMNS)
    digits = runs["digit"].to_numpy()
    runs = runs.filter(
        np.isin(digits, digits[~runs["repeated"].to_numpy(zero_copy_only=False)])
    )
    data, offsets = flatten_bytes(runs["bytes"])
    counts = runs["count"].to_numpy()
    is_group_start = run_start_mask(np.repeat(runs["digit"].to_numpy(), counts))
    starts = np.sort(
        find_equal_windows(
            data, concat_ranges(offsets[:-1], counts), is_group_start, window
        )
    )
    boundaries = np.flatnonzero(run_start_mask(starts - np.arange(len(starts))))
    rows = np.searchsorted(offsets, starts[boundaries], side="right") - 1
    yield pa.record_batch(
        _build_location_columns(
            runs,
            offsets,
            rows,
            starts[boundaries],
            np.diff(boundaries, append=len(starts)),
        )
    )


def _build_location_columns(
    block: pa.RecordBatch,
    offsets: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
) -> dict:
    """Build the location columns, converting block-relative byte offsets to document-relative offsets."""
    return {
        "doc_id": block["doc_id"].take(rows),
        "digest": block["digest"].take(rows),
        "start": (block["start"].to_numpy()[rows] + starts - offsets[rows]).astype(
            np.int32
        ),
        "count": counts.astype(np.int32),
    }


def _collapse_duplicate_runs(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Flag identical runs as repeated. Only the first keeps its digit and bytes, for comparison with similar runs."""
    has_duplicate, seen_before = _flag_duplicates(runs["bytes"])
    first_indices = pa.array(np.arange(len(runs)), mask=seen_before)
    columns = {name: runs[name] for name in _LOCATION_COLUMNS} | {
        name: runs[name].take(first_indices) for name in ("digit", "bytes")
    }
    columns["repeated"] = has_duplicate | runs["repeated"].to_numpy(
        zero_copy_only=False
    )
    return pa.record_batch(columns, runs.schema)


def _merge_adjacent_duplicates(
    runs: pa.RecordBatch, text_indices: np.ndarray
) -> pa.RecordBatch:
    """Merge adjacent collapsed runs (null ``bytes``) of a text into one row, since only their location is needed."""
    has_bytes = runs["bytes"].is_valid().to_numpy(zero_copy_only=False)
    boundaries = np.flatnonzero(
        has_bytes | run_start_mask(has_bytes) | run_start_mask(text_indices)
    )
    counts = np.add.reduceat(runs["count"].to_numpy(), boundaries, dtype=np.int32)
    return runs.take(boundaries).set_column(
        runs.schema.get_field_index("count"), "count", pa.array(counts)
    )


def _flag_duplicates(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each value occurs more than once, and whether it occurs earlier in the array."""
    codes = values.dictionary_encode(null_encoding="encode").indices.to_numpy()
    return np.bincount(codes)[codes] > 1, ~run_start_mask(np.maximum.accumulate(codes))
