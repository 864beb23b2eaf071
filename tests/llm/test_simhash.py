"""Test SimHash fingerprints against a bit-by-bit reference, and clusters against brute-force pairwise comparison."""

import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cartlens.llm.simhash import (
    RingFilter,
    SimHash,
    drop_near_duplicates,
    cluster_by_simhash,
)
from tests.checks import assert_same_rows
from tests.llm.corpus import (
    CLASHING_NAMES,
    make_documents,
    edge_case_rows,
    generate_text,
    reference_component_ids,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def rows_with_near_duplicates():
    near_duplicates = [
        (index, generate_text("base", 400) + " " + generate_text("tail", index))
        for index in range(60)
    ]
    return [
        *near_duplicates,
        (70, "TWO\nwords"),
        (71, "É a b"),
        (72, "é A B"),
        (73, generate_text("no id", 60)),
        *edge_case_rows(),
    ]


def expected_groups(rows):
    fingerprints = np.array([reference_simhash(text) for _, text in rows], np.uint64)
    return fingerprints, reference_component_ids(
        [doc_id for doc_id, _ in rows],
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2,
    )


@pytest.mark.parametrize(
    ("segments", "distance"), [(7, 2), (3, 2), (6, 2), (2, 0), (4, 1), (5, 3), (8, 3)]
)
def test_ring_filter_has_no_false_negatives(segments, distance):
    ring = RingFilter(segments, distance)
    bit_sets = (
        bits for size in range(distance + 1) for bits in combinations(range(64), size)
    )
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    )
    is_candidate = np.zeros(len(differences), bool)
    for chain, key in enumerate(ring.keys):
        in_bucket = np.flatnonzero(differences & key == 0)
        is_candidate[
            in_bucket[
                ring.within_budgets(
                    differences[in_bucket], np.full(len(in_bucket), chain)
                )
            ]
        ] = True
    assert is_candidate.all()


def test_ring_filter_prunes_most_random_bucket_collisions():
    ring = RingFilter(7, 2)
    differences = (
        np.random.default_rng(1).integers(2**64, size=10_000, dtype=np.uint64)
        & ~ring.keys[0]
    )
    assert len(ring.within_budgets(differences, np.zeros(10_000, int))) < 300


def test_clusters_match_brute_force(spark):
    rows = rows_with_near_duplicates()
    fingerprints, cluster_ids = expected_groups(rows)
    assert len(set(fingerprints[:60])) > len(set(cluster_ids[:60]))
    expected = [
        (doc_id, f"{value:016x}", cluster_id)
        for (doc_id, _), value, cluster_id in zip(
            rows, fingerprints.tolist(), cluster_ids
        )
    ]
    assert_same_rows(
        cluster_by_simhash(make_documents(spark, rows)).collect(), expected
    )


def test_dedup_keeps_one_full_row_per_cluster(spark):
    rows = rows_with_near_duplicates()
    expected = {
        (*row, *CLASHING_NAMES)
        for row, cluster_id in zip(rows, expected_groups(rows)[1])
        if row[0] == cluster_id
    }
    assert_same_rows(
        drop_near_duplicates(make_documents(spark, rows)).collect(), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_simhash(make_documents(spark, [])).isEmpty()


def test_segment_count_must_exceed_max_distance():
    with pytest.raises(ValueError):
        SimHash(max_distance=7)
