"""Read web archives (WARC, ISO 28500), parse their records into columns, and canonicalize URLs."""

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    inline,
    instr,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    unhex,
    upper,
    when,
)

from cartlens.llm.documents import let

_HEADER_TERMINATOR = "\r\n\r\n"
_BATCH_BYTES = 8 << 20
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_URL = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
_DEFAULT_PORT = r"^(http:.*):80$|^(https:.*):443$"
# Query parameters used only for traffic attribution.
_TRACKING_PARAM = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path``, returning one row per ``record``.

    Each task loads one raw file, which Spark limits to 2 GB, and decompresses it record by record. A truncated file or
    a record without a Content-Length fails the job, because subsequent records cannot be located.
    """

    def extract_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for content in (
            value.as_buffer() for batch in batches for value in batch["content"]
        ):
            stream = io.BufferedReader(pa.BufferReader(content))
            for record in _split_records(
                gzip.open(stream) if stream.peek(2)[:2] == b"\x1f\x8b" else stream
            ):
                records.append(record)
                buffered_bytes += len(record)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch({"record": records})
                    records, buffered_bytes = [], 0
        yield pa.record_batch({"record": pa.array(records, pa.binary())})

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(extract_records, "record binary")
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each binary ``record`` into WARC and HTTP fields.

    Returns ``record_id``, ``warc_type``, ``url``, ``date``, ``profile`` and ``payload_digest`` from the WARC header,
    and ``status``, ``headers`` and the undecoded ``payload`` from the enclosed HTTP response. Headers are an ordered
    array of lowercased ``name`` and original ``value``. Missing or malformed fields are null. If the content block is
    not an HTTP response, the entire block becomes the payload.
    """
    http_status = regexp_extract(
        substring("block", 1, 16).cast("string"), r"^HTTP/[\d.]+ (\d{3})", 1
    )
    warc_df = records.select(
        _split_headers_and_body(col("record").cast("binary"), "fields", "block")
    )
    status_df = warc_df.select(
        "fields", "block", http_status.try_cast("int").alias("status")
    )
    http_df = status_df.select(
        "*",
        _split_headers_and_body(
            when(col("status").isNotNull(), col("block")), "headers", "body"
        ),
    )

    def get_warc_field(name: str) -> Column:
        return header(col("fields"), f"warc-{name}")

    return http_df.select(
        get_warc_field("record-id").alias("record_id"),
        lower(get_warc_field("type")).alias("warc_type"),
        btrim(get_warc_field("target-uri"), lit("<>")).alias("url"),
        get_warc_field("date").try_cast("timestamp").alias("date"),
        get_warc_field("profile").alias("profile"),
        get_warc_field("payload-digest").alias("payload_digest"),
        "status",
        "headers",
        coalesce("body", "block").alias("payload"),
    )


def header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching the lowercase ``name``, or null if there is none."""
    return get(F.filter(headers, lambda entry: entry["name"] == name), 0)["value"]


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if the input is not an absolute URL.

    Lowercases the scheme and host, and strips user info, default ports, the fragment and tracking parameters. Replaces
    an empty path with ``/``, normalizes percent-encoding, and sorts the query parameters.
    """

    def rebuild_url(text: Column) -> Column:
        scheme, host, path, query = (
            regexp_extract(text, _URL, group) for group in range(1, 5)
        )
        origin = regexp_replace(
            lower(concat(scheme, lit("://"), host)), _DEFAULT_PORT, "$1$2"
        )
        query_params = F.filter(
            split(query, "&"),
            lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM),
        )
        base_url = concat(origin, regexp_replace(path, "^$", "/"))
        full_url = concat_ws("?", base_url, array_join(sort_array(query_params), "&"))
        return when(text.rlike(_URL), regexp_replace(full_url, r"^([^?]*)\?$", "$1"))

    return let(_normalize_percent_encoding(trim(url)), rebuild_url)


def _normalize_percent_encoding(url: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase all other escapes."""

    def normalize_segment(segment: Column) -> Column:
        hex_code = upper(substring(segment, 2, 2))
        is_unreserved = hex_code.rlike("^(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)$")
        normalized = when(is_unreserved, unhex(hex_code).cast("string")).otherwise(
            concat(lit("%"), hex_code)
        )
        return when(
            segment.rlike(r"^%\p{XDigit}{2}"),
            concat(normalized, substr(segment, lit(4))),
        ).otherwise(segment)

    return array_join(transform(split(url, "(?=%)"), normalize_segment), "")


def _split_headers_and_body(
    message: Column, headers_name: str, body_name: str
) -> Column:
    """Split a message into two columns: the headers after the start line, and the body after the first blank line."""

    def parse_header(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        value = substr(line, instr(line, ":") + 1)
        return struct(
            lower(trim(name)).alias("name"), btrim(value, lit(" \t")).alias("value")
        )

    def parse_message(raw_headers: Column) -> Column:
        lines = split(
            regexp_replace(make_valid_utf8(raw_headers), r"\r\n[ \t]+", " "), "\r\n"
        )
        headers = transform(
            F.filter(lines, lambda line, index: (index > 0) & line.contains(":")),
            parse_header,
        )
        body = substr(message, octet_length(raw_headers) + len(_HEADER_TERMINATOR) + 1)
        return struct(headers.alias(headers_name), body.alias(body_name))

    return inline(
        transform(
            array(substring_index(message.cast("string"), _HEADER_TERMINATOR, 1)),
            parse_message,
        )
    )


def _split_records(stream: BinaryIO) -> Iterator[bytes]:
    raw_headers = b""
    for line in stream:
        if line.strip():
            raw_headers += line
        elif raw_headers:
            length_match = _CONTENT_LENGTH.search(raw_headers)
            if not length_match or len(
                block := stream.read(int(length_match[1]))
            ) < int(length_match[1]):
                break
            yield raw_headers + line + block
            raw_headers = b""
    if raw_headers:
        raise ValueError(f"incomplete WARC record: {raw_headers[:200]!r}")
