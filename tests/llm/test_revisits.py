"""Test WARC reading and revisit resolution. All records are synthetic."""

import gzip
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from cartlens.llm.revisits import resolve_revisits
from cartlens.llm.warc import canonicalize_url, parse_records, read_records
from cartlens.sources.local import local_table
from tests.checks import assert_same_rows, settings
from tests.llm.corpus import make_documents

SITE = "http://example.test/"


def record(record_id, url, minute, status, *headers, payload=b"", kind=None, fields=()):
    block = (
        "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + payload
        if status
        else b""
    )
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {kind or ('revisit' if status in (304, None) else 'response')}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: 2024-01-01T00:{minute:02}:00Z",
        *fields,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*warc_headers, "", ""]).encode() + block


def parse_and_resolve_revisits(spark, records):
    return resolve_revisits(
        parse_records(
            make_documents(spark, [(raw,) for raw in records], "record binary")
        )
    ).collect()


def test_canonicalizes_urls(spark):
    cases = {
        " HTTP://me@Example.TEST:80#top": "http://example.test/",
        "https://example.test:443/A%7eb%2fc%?b=2&utm_source=x&a=1&": "https://example.test/A~b%2Fc%?a=1&b=2",
        "https://example.test:80/p?gclid=1": "https://example.test:80/p",
        "http://example.test?q=why?": "http://example.test/?q=why?",
        "not a url": None,
        None: None,
    }
    urls = local_table(spark, [(url,) for url in cases], "url string")
    assert dict(urls.select("url", canonicalize_url(col("url"))).collect()) == cases


def test_records_round_trip_through_warc_files(spark, tmp_path):
    payload = b"\xff\x00\r\n\r\nWARC/1.1\r\n" + bytes(range(256)) * 2000
    records = [
        record("a", SITE, 1, 200, "X-Long: one", "\ttwo", payload=payload),
        record("b", SITE, 2, None),
    ]
    (tmp_path / "plain.warc").write_bytes(
        b"".join(raw + b"\r\n\r\n" for raw in records)
    )
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(gzip.compress(raw + b"\r\n\r\n") for raw in records)
    )
    records_df = read_records(spark, str(tmp_path))
    assert sorted(bytes(row.record) for row in records_df.collect()) == sorted(
        records * 2
    )
    first = parse_records(records_df).filter("record_id = 'a'").first()
    assert (first.status, dict(first.headers), bytes(first.payload)) == (
        200,
        {"x-long": "one two"},
        payload,
    )
    (tmp_path / "cut.warc").write_bytes(records[0][:-1])
    with pytest.raises(PythonException, match="incomplete"):
        read_records(spark, str(tmp_path)).collect()


def test_validators_determine_outcome_and_only_allowed_headers_are_merged(spark):
    origin_headers = (
        'ETag: "1"',
        "Last-Modified: Monday",
        "Content-Length: 4",
        "Vary: a",
    )
    origin = record(
        "origin",
        SITE,
        10,
        200,
        *origin_headers,
        payload=b"\xffold",
        fields=["WARC-Payload-Digest: sha1:A"],
    )
    profile = (
        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
    )
    revisit_headers = (
        'etag: "1"',
        "Content-Length: 0",
        "Set-Cookie: x",
        "Vary: b",
        "Vary: c",
    )
    revisits = [
        (
            "resolved",
            record("merged", "HTTP://EXAMPLE.test:80", 20, 304, *revisit_headers),
        ),
        ("resolved", record("weak", SITE, 20, 304, 'ETag: W/"1"', kind="response")),
        *[("resolved", record("dated", SITE, 20, 304, "Last-Modified: Monday"))] * 2,
        (
            "resolved",
            record(
                "digest",
                SITE,
                20,
                None,
                fields=[profile, "WARC-Payload-Digest: sha1:A"],
            ),
        ),
        (
            "validator_mismatch",
            record("other", SITE, 20, 304, 'ETag: "2"', "Last-Modified: Monday"),
        ),
        ("unverified", record("bare", SITE, 20, 304)),
        ("no_origin", record("same instant", SITE, 10, 304, 'ETag: "1"')),
        ("no_origin", record("elsewhere", SITE + "z", 20, 304, 'ETag: "1"')),
        ("no_origin", record("no url", "", 20, 304)),
        ("no_origin", record("no date", SITE, 99, 304)),
    ]
    non_revisits = [
        origin,
        origin,
        record("error", SITE, 15, 503),
        record("later", SITE, 30, 200),
        None,
        b"",
        b"junk",
    ]
    rows = parse_and_resolve_revisits(
        spark, [*non_revisits, *(raw for _, raw in revisits)]
    )
    expected = [
        (raw.split(b"\r\n")[2][16:].decode(), outcome) for outcome, raw in revisits
    ]
    assert_same_rows([(row.record_id, row.outcome) for row in rows], expected)
    assert all(
        row.payload == (b"\xffold" if row.outcome == "resolved" else None)
        for row in rows
    )
    headers = {
        row.record_id: [": ".join(entry) for entry in row.headers or ()] for row in rows
    }
    assert headers["merged"] == [
        "last-modified: Monday",
        "content-length: 4",
        'etag: "1"',
        "vary: b",
        "vary: c",
    ]
    assert len(headers["digest"]) == len(
        origin_headers
    ) and not parse_and_resolve_revisits(spark, [])


def test_origins_match_brute_force_when_skewed_url_spans_partitions(spark):
    rng = random.Random(3)
    visits = [
        (
            f"{index:03}",
            SITE + rng.choice("aaaaaabcd"),
            rng.randrange(60),
            rng.choice([200] + [304] * 25),
        )
        for index in range(600)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = parse_and_resolve_revisits(spark, [record(*visit) for visit in visits])

    def find_origin_id(revisit_url, revisit_minute):
        candidates = [
            (minute, record_id)
            for record_id, url, minute, status in visits
            if (url, status) == (revisit_url, 200) and minute < revisit_minute
        ]
        return max(candidates, default=(0, None))[1]

    expected = [
        (record_id, find_origin_id(url, minute))
        for record_id, url, minute, status in visits
        if status == 304
    ]
    assert_same_rows([(row.record_id, row.origin_id) for row in rows], expected)
