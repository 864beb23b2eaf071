"""Resolve "304 Not Modified" revisit records in a web archive to their original content.

Each revisit is joined, as of its date, to the latest earlier full response for its canonical URL. If their validators
match, the revisit inherits that response's payload and headers, with the headers updated as an HTTP cache would
(RFC 9111, section 4.3.4).

The as-of join is a range-partitioned running maximum over URLs and dates only, so a URL with many captures is spread
across tasks. Payloads are parsed once and shuffled once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    create_map,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from cartlens.llm.documents import let
from cartlens.llm.warc import canonicalize_url, header
from cartlens.operators.running import with_preceding_max
from cartlens.sources.storage import materialize

# Headers of a 304 that describe the resource or its freshness, rather than the empty message or the connection.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)


def resolve_revisits(
    records: DataFrame, permitted_headers: Sequence[str] = PERMITTED_HEADERS
) -> DataFrame:
    """Resolve each not-modified revisit in the output of :func:`cartlens.llm.warc.parse_records`.

    These are revisit records with the ``server-not-modified`` profile, and all revisits and responses with status 304.
    Returns one row for each with ``record_id``, ``url``, ``canonical_url``, ``date``, ``outcome``, the ``origin_id``
    and ``origin_date`` of the latest strictly earlier response with status 200, and, if resolved, the merged
    ``headers`` and ``payload``.

    The outcome is ``resolved`` or ``validator_mismatch`` based on the first validator present in both records: the
    payload digest, the ETag, or Last-Modified. It is ``unverified`` if they have none in common, and ``no_origin`` if
    the earlier response, the URL or the date is missing. Timestamp ties between responses are broken by the greatest
    record id, then by content hash. Duplicate revisits each get a row, and duplicate responses add no rows. Other
    columns are ignored, and empty input returns an empty result.
    """
    captures = materialize(_extract_captures(records))
    version = when(
        col("is_origin"),
        struct("canonical_url", "date", "record_id", "content_hash", "number"),
    )
    # Revisits sort first on equal timestamps, so that they match only strictly earlier responses.
    sort_columns = ["canonical_url", "date", "is_origin", "number"]
    timeline = captures.dropna(subset=["canonical_url", "date"]).select(
        *sort_columns, version.alias("latest")
    )
    matches = (
        with_preceding_max(timeline, sort_columns, latest=col("latest"))
        .filter(
            ~col("is_origin") & (col("latest.canonical_url") == col("canonical_url"))
        )
        .select("number", col("latest.number").alias("origin_number"))
    )
    origin = struct("record_id", "date", "payload_digest", "headers", "payload").alias(
        "origin"
    )
    origins = captures.filter("is_origin").select(
        col("number").alias("origin_number"), origin
    )
    # Unmatched revisits use their own number as the join key, which still matches nothing but avoids null-key skew.
    revisits = captures.filter(~col("is_origin")).join(matches, "number", "left")
    joined = revisits.withColumn("origin_number", coalesce("origin_number", "number"))
    is_resolved = col("outcome") == "resolved"
    return (
        joined.join(origins, "origin_number", "left")
        .withColumn("outcome", _revisit_outcome())
        .select(
            "record_id",
            "url",
            "canonical_url",
            "date",
            "outcome",
            col("origin.record_id").alias("origin_id"),
            col("origin.date").alias("origin_date"),
            when(is_resolved, _merge_revisit_headers(permitted_headers)).alias(
                "headers"
            ),
            when(is_resolved, col("origin.payload")).alias("payload"),
        )
    )


def _extract_captures(records: DataFrame) -> DataFrame:
    """Select full responses and revisits, assigning each a unique ``number`` that is stable once materialized."""
    warc_type = col("warc_type")
    status = col("status")
    is_origin = ((warc_type == "response") & (status == 200)).eqNullSafe(True)
    matches_profile = (warc_type == "revisit") & col("profile").contains(
        "/revisit/server-not-modified"
    )
    return records.filter(
        is_origin
        | matches_profile
        | (warc_type.isin("revisit", "response") & (status == 304))
    ).select(
        "record_id",
        "url",
        "date",
        "payload_digest",
        "headers",
        "payload",
        is_origin.alias("is_origin"),
        canonicalize_url(col("url")).alias("canonical_url"),
        xxhash64("payload_digest", "headers", "payload").alias("content_hash"),
        monotonically_increasing_id().alias("number"),
    )


def _revisit_outcome() -> Column:
    etag, origin_etag = (
        header(col(column), "etag") for column in ("headers", "origin.headers")
    )
    modified, origin_modified = (
        header(col(column), "last-modified") for column in ("headers", "origin.headers")
    )
    # A weak ETag validates a strong ETag with the same value, but a strong ETag does not validate a weak one.
    etags_match = (etag == origin_etag) | (etag == concat(lit("W/"), origin_etag))
    digests_match = col("payload_digest") == col("origin.payload_digest")
    is_match = coalesce(digests_match, etags_match, modified == origin_modified)
    outcomes = create_map(
        lit(True), lit("resolved"), lit(False), lit("validator_mismatch")
    )
    return when(col("origin").isNull(), "no_origin").otherwise(
        coalesce(outcomes[is_match], lit("unverified"))
    )


def _merge_revisit_headers(permitted_headers: Sequence[str]) -> Column:
    """Upsert the revisit's permitted headers into the origin's headers, replacing all entries with the same name."""
    permitted_names = [name.lower() for name in permitted_headers]
    revisit_headers = F.filter(
        coalesce("headers", array()), lambda entry: entry["name"].isin(permitted_names)
    )
    origin_headers = coalesce("origin.headers", array())

    def apply_updates(updates: Column) -> Column:
        return concat(
            F.filter(
                origin_headers,
                lambda entry: ~array_contains(updates["name"], entry["name"]),
            ),
            updates,
        )

    return let(revisit_headers, apply_updates)
