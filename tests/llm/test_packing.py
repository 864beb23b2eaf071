"""Test that sequence packing finds optimal cuts and that every document can be reconstructed from its pieces."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest

from cartlens.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from cartlens.llm.queries import packed_pieces, read_table
from tests.checks import assert_same_rows, settings
from tests.llm.corpus import make_documents, edge_case_rows, generate_text


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def sequence_lengths(pieces):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return lengths


@pytest.mark.parametrize("seed", range(20))
def test_optimal_cut_cost_matches_naive_dynamic_programming(seed):
    rng, capacity = random.Random(seed), 40
    positions = list(
        accumulate(rng.randint(1, rng.choice([5, capacity])) for _ in range(120))
    )
    penalties = {position: rng.choice([0, 3, 25]) for position in positions}
    min_cost = {0: 0}
    for end in positions:
        min_cost[end] = penalties[end] + min(
            min_cost[start] + capacity - (end - start)
            for start in min_cost
            if end - start <= capacity
        )
    cuts = find_optimal_cuts(positions, list(penalties.values()), capacity)
    assert cuts[0] == 0 and cuts[-1] == positions[-1] and max(np.diff(cuts)) <= capacity
    assert (
        sum(capacity - (end - start) + penalties[end] for start, end in pairwise(cuts))
        == min_cost[positions[-1]]
    )


def test_pieces_reconstruct_documents_in_order_regardless_of_partitioning(
    spark, library_ids
):
    rows = [
        *edge_case_rows(),
        *((index, generate_text(index, 5 * index)) for index in range(40)),
        (50, "x" * 3000),
    ]
    config = PackingConfig(capacity=64, shard_bytes=3000)
    pieces = (
        pack_documents(make_documents(spark, rows), config)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert max(sequence_lengths(pieces).values()) <= 64

    restored = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(
            restored[piece.doc_id, piece.occurrence, piece.doc_tokens]
        )
        restored[piece.doc_id, piece.occurrence, piece.doc_tokens] += unpack_token_ids(
            piece
        )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    keys = sorted(restored, key=lambda key: (key[0] is not None, *key))
    assert [(key[0], restored[key]) for key in keys] == [
        (doc_id, library_ids(text) + [0]) for doc_id, text in sorted_rows
    ]
    assert [key for key in restored if key[1] == 0] == [
        key for key in keys if key[1] == 0
    ] and list(restored) != keys
    assert all(key[2] == len(token_ids) for key, token_ids in restored.items())

    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
        },
    ):
        assert_same_rows(
            pack_documents(make_documents(spark, rows[::-1]), config).collect(), pieces
        )


def test_cuts_prefer_document_over_sentence_boundaries_and_sequences_are_padded(
    spark, library_ids
):
    sentence = "The cat sat down."
    rows = [
        (1, sentence),
        (2, f"{sentence} {sentence}"),
        (3, f"{sentence} {sentence} {sentence} It slept well all day long now"),
    ]
    pieces = pack_documents(make_documents(spark, rows), PackingConfig(capacity=12))
    actual = [
        (piece.doc_id, piece.start, piece.length)
        for piece in pieces.orderBy("sequence_id", "offset").collect()
    ]
    assert actual == [
        (1, 0, 6),
        (2, 0, 5),
        (2, 5, 6),
        (3, 0, 5),
        (3, 5, 10),
        (3, 15, 8),
    ]
    sequences = (
        assemble_sequences(pieces, capacity=12, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    assert [(row.n_tokens, len(unpack_token_ids(row))) for row in sequences] == [
        (11, 12),
        (11, 12),
        (10, 12),
        (8, 8),
    ]
    assert unpack_token_ids(sequences[0]) == [
        *library_ids(sentence),
        0,
        *library_ids(sentence),
        9,
    ]
    unsplit_pieces = pack_documents(
        make_documents(spark, rows[:2]), PackingConfig(capacity=12)
    )
    assert sorted(piece.length for piece in unsplit_pieces.collect()) == [6, 11]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(make_documents(spark, [])).isEmpty()


def test_sample_corpus_has_correct_checksums_and_low_padding(
    spark, small_dir, library_ids
):
    token_ids = {
        doc.doc_id: library_ids(doc.text) + [0]
        for doc in read_table(spark, small_dir, "documents").collect()
    }
    pieces = packed_pieces(spark, small_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
    lengths = sequence_lengths(pieces).values()
    assert max(lengths) <= 1024 and sum(lengths) == sum(
        map(len, token_ids.values())
    ) > 0.96 * 1024 * len(lengths)
