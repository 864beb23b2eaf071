"""Test substring deduplication against a brute-force count of every sliding window."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from cartlens.llm.arrays import lengths_to_offsets, concat_ranges
from cartlens.llm.queries import read_table, repeated_passages
from cartlens.llm.suffix_dedup import _split_into_runs, remove_duplicate_substrings
from cartlens.llm.window_sort import find_equal_windows, split_by_leading_digit
from tests.checks import assert_same_rows, settings
from tests.llm.corpus import make_documents, edge_case_rows, generate_text


def reference_substring_dedup(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[pos : pos + window]
        for text in texts
        for pos in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - window + 1):
            if counts[text[pos : pos + window]] > 1:
                duplicate_mask[pos : pos + window] = True
        spans = tuple(
            run.span() for run in re.finditer(b"\x01+", duplicate_mask.tobytes())
        )
        yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def assert_matches_reference_dedup(spark, rows, window, **options):
    actual = remove_duplicate_substrings(
        make_documents(spark, rows), window, **options
    ).collect()
    actual_tuples = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    ]
    assert_same_rows(actual_tuples, reference_substring_dedup(rows, window))


@pytest.mark.parametrize(("window", "gram"), [(1, 1), (13, 5), (200, 67), (200, 200)])
def test_runs_cover_each_window_once_and_equal_windows_share_leading_digit(
    window, gram
):
    texts = [
        (generate_text(seed % 3, 4000) + generate_text(seed, 9)).encode()[seed:]
        for seed in range(5)
    ] + [b"", b"ab" * 300, b"z"]
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    runs = split_by_leading_digit(np.frombuffer(data, np.uint8), offsets, window, gram)
    starts = concat_ranges(runs.starts, runs.counts).tolist()
    assert starts == [
        offset + pos
        for offset, text in zip(offsets, texts)
        for pos in range(len(text) - window + 1)
    ]
    pairs = set(
        zip(
            (data[pos : pos + window] for pos in starts),
            np.repeat(runs.digits, runs.counts).tolist(),
        )
    )
    assert len(pairs) == len(dict(pairs))


@pytest.mark.parametrize("window", [3, 8, 11, 17])
def test_radix_passes_find_equal_windows_even_if_all_hashes_collide(window):
    data = bytes(random.Random(window).choices(b"\x00\xff", k=700))
    starts = np.arange(len(data) - window + 1)
    counts = Counter(data[pos : pos + window] for pos in starts)
    actual = find_equal_windows(
        np.frombuffer(data, np.uint8), starts, starts == 0, window
    )
    assert sorted(actual) == [
        pos for pos in starts if counts[data[pos : pos + window]] > 1
    ]


def test_handles_threshold_lengths_periodic_text_and_edge_case_rows(spark):
    passage = generate_text("shared", 90).replace("é", "e")
    rows = [
        (1, f"A{passage[:200]}B"),
        (2, f"C{passage[:200]}D"),
        (3, f"E{passage[250:449]}F"),
        (4, passage[250:449]),
    ]
    rows += [
        (5, "q" * 200),
        (6, "w" * 201),
        (7, "tick tock " * 9000),
        (8, f"{generate_text(8, 50)}|{generate_text(8, 50)}"),
    ]
    rows += [
        (9, generate_text(9, 60)[:150]),
        (10, generate_text(9, 60)[150:]),
        (11, generate_text(9, 60)),
    ]
    rows += [(12, f"é{generate_text(12, 60)}é"), (13, f"ĩ{generate_text(12, 60)}è")]
    assert_matches_reference_dedup(spark, [*rows, *edge_case_rows()], 200)


def test_splitting_oversized_groups_does_not_change_result(spark):
    line = generate_text("line", 5)[:22]
    passage = generate_text("passage", 20)
    rows = [
        (
            index,
            f"{generate_text(index, 6)}{line}{generate_text(-index - 1, 6)}{passage}{index % 7}",
        )
        for index in range(150)
    ]
    rows += [
        (200 + index, "".join(random.Random(index).choices("ab", [9, 1], k=80)))
        for index in range(30)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert_matches_reference_dedup(spark, rows, 24, max_group=40)


def test_long_duplicate_passage_is_compacted_into_few_runs(spark):
    text = generate_text("copied", 2000).encode()
    passages = [(doc_id, 0, 0, False, text) for doc_id in range(20)]
    passages_df = spark.createDataFrame(
        passages, "doc_id long, digest long, start int, repeated boolean, bytes binary"
    )
    duplicate_runs = (
        _split_into_runs(passages_df.coalesce(1), 200, 67)
        .filter("doc_id > 0")
        .select("doc_id", "start", "count", "bytes")
        .collect()
    )
    assert sum(row["count"] for row in duplicate_runs) == 19 * (len(text) - 199)
    assert len(duplicate_runs) < 4 * 19 < len(text) / 67


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).isEmpty()


def test_sample_corpus_matches_reference(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_substring_dedup(rows, 200)
    ]
    assert_same_rows(repeated_passages(spark, small_dir).collect(), expected)
