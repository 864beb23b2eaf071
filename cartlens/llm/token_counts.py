"""Exact per-document token counts, computed in a single scan without a shuffle."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, octet_length

from cartlens.llm.arrays import split_batches_by_bytes
from cartlens.llm.bpe import ByteBpe
from cartlens.llm.documents import text_or_empty

# Larger blocks contain more duplicate pre-tokens, but a block needs about 15x its size in memory.
_BLOCK_BYTES = 8 << 20


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` (from :class:`ByteBpe`).

    Null and empty texts have a count of 0, and nothing is truncated. Invalid UTF-8 bytes are tokenized as U+FFFD.
    Null IDs and duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    tokenizer = ByteBpe(tokenizer_path)

    def add_token_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_bytes(batches, "text", _BLOCK_BYTES):
            counts = tokenizer.encode(block["text"]).counts()
            yield block.drop_columns("text").append_column("n_tokens", pa.array(counts))

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    return texts.mapInArrow(
        add_token_counts, "doc_id long, n_bytes long, n_tokens long"
    )
