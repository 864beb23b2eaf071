"""Test vectorized BPE encoding and token counts against the tokenizers library."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlens.llm.bpe import ByteBpe
from cartlens.llm.queries import read_table, token_counts
from cartlens.llm.token_counts import count_tokens
from tests.checks import assert_same_rows
from tests.llm.corpus import make_documents, edge_case_rows, generate_text

FRAGMENTS = [
    *"'strevmld a1.\n\t\u00a0\u3000\x1c\x85é東🙂²",
    "  ",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe()


def assert_same_token_ids(bpe, library_ids, texts):
    encoded = bpe.encode(pa.array(texts, pa.string()))
    expected = [library_ids(text) for text in texts]
    assert encoded.counts().tolist() == [len(ids) for ids in expected]
    assert encoded.ids().tolist() == [token for ids in expected for token in ids]


@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(),
        max_size=8,
    )
)
def test_token_ids_match_reference_for_arbitrary_text(bpe, library_ids, texts):
    assert_same_token_ids(bpe, library_ids, texts)


def test_long_pre_tokens_and_overlapping_pairs(bpe, library_ids):
    runs = [char * length for char in "a=0 \n" for length in (2, 3, 7, 64, 10_001)]
    assert_same_token_ids(
        bpe,
        library_ids,
        [*runs, "ab" * 5000, generate_text(1, 3000).replace(" ", "").replace(".", "")],
    )


def test_token_ids_match_reference_across_unicode(bpe, library_ids):
    code_points = [
        code_point
        for code_point in range(0, 0x32400, 11)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_same_token_ids(
        bpe,
        library_ids,
        [f"a{chr(code_point)}'s {chr(code_point)}1" for code_point in code_points],
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_handles_edge_case_rows_and_empty_input(spark, library_ids):
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in edge_case_rows()
    ]
    assert_same_rows(
        count_tokens(make_documents(spark, edge_case_rows())).collect(), expected
    )
    assert count_tokens(make_documents(spark, [])).isEmpty()


def test_sample_corpus_matches_reference(spark, small_dir, library_ids):
    docs = read_table(spark, small_dir, "documents").collect()
    counts = [
        (doc.doc_id, len(doc.text.encode()), len(library_ids(doc.text))) for doc in docs
    ]
    assert_same_rows(
        token_counts(spark, small_dir).collect(),
        [(*row, row[2] > 1024) for row in counts],
    )
