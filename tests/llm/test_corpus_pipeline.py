"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import make_documents, generate_text

COLUMNS = "doc_id long, text string, lang string, source string"


def write_corpus(spark, corpus_dir, rows, labels):
    make_documents(spark, rows, COLUMNS).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    make_documents(spark, labels, "doc_id long, quality int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def test_pipeline_applies_all_stages(spark, tmp_path, library_ids):
    rows = [(index, generate_text(index, 40), "en", "web") for index in range(200)]
    # The token is a dummy credential for this test.
    injected_docs = {
        200: generate_text(200, 40) + ' token = "made-up-for-the-test"',
        201: generate_text(201, 40).replace(" ", "$$$ "),
        202: generate_text(0, 40).replace(" ", "  "),
        203: None,
        None: generate_text(204, 40),
    }
    rows += [
        (doc_id, text, "en", "books") for doc_id, text in injected_docs.items()
    ] * 2
    pieces = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, [(index, 1) for index in range(200)])
    )

    packed = defaultdict(list)
    for piece in pieces.orderBy("start").collect():
        packed[piece.doc_id, piece.occurrence] += np.frombuffer(
            piece.ids, "<u4"
        ).tolist()
    texts = {
        200: generate_text(200, 40) + ' token = "[REDACTED]"',
        None: injected_docs[None],
    }
    expected = {
        (doc_id, copy): library_ids(text) + [0]
        for doc_id, text in texts.items()
        for copy in range(3)
    }
    assert {
        key: ids for key, ids in packed.items() if key[0] in injected_docs
    } == expected
    assert len(packed) == pytest.approx(202, abs=1)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
