"""Shared helpers for the corpus operators: document keys, word splitting and span merging.

A documents DataFrame has an integer ``doc_id`` and a string ``text``. Operators work on their own narrow projections
and join the results back on :func:`document_key`, so other columns may have any name.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    length,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def split_words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside an array function."""
    return transform(array(value), lambda x: body(x))[0]


def document_key(*extra_cols: str) -> Column:
    """Build a join key from ``doc_id`` and a hash of the text and extra columns, to disambiguate equal or null ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty(), *extra_cols).alias("digest"),
    )


def to_keyed_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each document's ``key``, with its columns nested in a ``row`` struct to avoid name collisions in joins."""
    return docs.select(document_key(*extra_cols).alias("key"), struct("*").alias("row"))


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` intervals into a sorted ``spans`` array per ``key``."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    span_id = count_if("opens").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        spans.withColumn("opens", col("start") > prev_max_end)
        .withColumn("span", span_id)
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def slice_outside_spans(data: Column, spans: Column, unit_bytes: int = 1) -> Column:
    """Return the binary slices before, between and after sorted spans, whose offsets are in units of ``unit_bytes``."""

    def slice_gaps(binary: Column) -> Column:
        starts = concat(array(lit(0)), spans["end"])
        ends = concat(spans["start"], array((length(binary) / unit_bytes).cast("int")))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(
                binary, start * unit_bytes + 1, (end - start) * unit_bytes
            ),
        )

    return let(data, slice_gaps)
