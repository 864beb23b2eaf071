"""Order-preserving packing of documents into training sequences, using dynamic programming over candidate cut points.

Documents are concatenated in id order. The cost of ending a sequence is its padding, plus a penalty if the cut splits
a document and a larger one if it splits a sentence. A monotonic queue finds the minimum-cost cuts in linear time.

Documents are range-partitioned into shards of roughly equal byte size, which are packed independently at the cost of
one partially filled sequence each. Shard boundaries depend only on the data, so the result is independent of input
partitioning. Texts are shuffled once and tokenized once.
"""

import math
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    rpad,
    sort_array,
    struct,
    when,
)

from cartlens.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from cartlens.llm.bpe import ByteBpe
from cartlens.llm.documents import text_or_empty
from cartlens.operators.running import with_preceding_sums
from cartlens.sources.storage import Workspace

# Caps the broadcast shard boundaries at 8 MB. Larger corpora get larger shards, which are packed block by block.
_MAX_SHARDS = 1 << 20
_SEQUENCES_PER_SHARD = 1 << 32
_ID_BYTES = 4
# Sentence-final punctuation of Latin and East Asian scripts.
_SENTENCE_ENDS = tuple(mark.encode() for mark in (".", "!", "?", '."', '!"', '?"'))
_UNAMBIGUOUS_SENTENCE_ENDS = tuple(mark.encode() for mark in ("\n", "。", "！", "？"))
_PIECE_SCHEMA = "doc_id long, occurrence long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing. Penalties are measured in padding tokens.

    Attributes:
        capacity: the maximum number of tokens per sequence.
        separator_id: the token id appended to every document.
        document_penalty: the cost of a cut between two sentences of the same document.
        sentence_penalty: the cost of a cut inside a sentence.
        long_sentence: a sentence may only be split if its token count exceeds this value or ``capacity``.
        shard_bytes: the approximate bytes of text packed together, and so held in a task's memory at once.
    """

    capacity: int = 1024
    separator_id: int = 0
    document_penalty: int = 8
    sentence_penalty: int = 48
    long_sentence: int = 96
    shard_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if min(self.capacity, self.long_sentence, self.shard_bytes) < 1:
            raise ValueError("capacity, long_sentence and shard_bytes must be positive")
        if min(self.separator_id, self.document_penalty, self.sentence_penalty) < 0:
            raise ValueError("separator_id and the penalties must not be negative")


def pack_documents(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack documents into sequences, returning one row per piece (the part of a document within one sequence).

    A piece has ``doc_id``; ``occurrence``, a zero-based index among input rows with that id; ``start`` and ``length``
    within the document's ``doc_tokens``; ``sequence_id`` and ``offset``; and its token ``ids`` as little-endian 32-bit
    integers. Sequence ids increase in document order, but are not consecutive across shards.

    Null or empty text produces only the separator, and long text spans multiple sequences. Null ids sort first. Rows
    with duplicate ids are all packed and numbered in text order. Within a shard, second occurrences follow all first
    occurrences, so duplicates rarely share a sequence. Other columns are ignored. Empty input produces empty output.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    packer = _Packer(ByteBpe(tokenizer_path), config)
    boundaries = docs.sparkSession.sparkContext.broadcast(
        _compute_shard_boundaries(texts, config.shard_bytes)
    )

    @arrow_udf("long")
    def assign_shard(ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                boundaries.value,
                ids.fill_null(np.iinfo(np.int64).min).to_numpy(),
                side="right",
            )
        )

    return (
        texts.select(
            assign_shard("doc_id").alias("shard"),
            "doc_id",
            make_valid_utf8("text").alias("text"),
        )
        .repartitionById(
            int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            col("shard").cast("int"),
        )
        .sortWithinPartitions("shard", "doc_id", "text")
        .mapInArrow(packer.pack, _PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = PackingConfig.capacity, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``n_tokens`` and the ``ids`` padded to ``capacity``.

    Sequences whose length is a power of two are not padded.
    """
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )
    padded = rpad(
        "ids", capacity * _ID_BYTES, lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return sequences.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded)
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], capacity: int
) -> list[int]:
    """Return cuts from 0 to the last position, at most ``capacity`` apart, that minimize padding plus penalties.

    ``positions`` must be increasing. The padding up to a given position is the total capacity of all sequences minus
    a fixed token count. Each cut therefore costs ``capacity`` plus its penalty more than the cheapest cut in the
    preceding ``capacity`` tokens, which the monotonic queue keeps at its front.
    """
    queue = deque([(0, 0)])
    prev_cut = {}
    for position, penalty in zip(positions, penalties):
        while queue[0][0] < position - capacity:
            queue.popleft()
        prev_cut[position], cost = queue[0]
        cost += capacity + penalty
        while queue[-1][1] >= cost:
            queue.pop()
        queue.append((position, cost))
    cuts = [positions[-1]]
    while cuts[-1]:
        cuts.append(prev_cut[cuts[-1]])
    return cuts[::-1]


def _compute_shard_boundaries(texts: DataFrame, shard_bytes: int) -> np.ndarray:
    """Return the sorted starting ``doc_id`` of every shard except the first. Each separator counts as one byte."""
    with Workspace() as workspace:
        sizes = workspace.store(
            texts.groupBy("doc_id").agg(F.sum(octet_length("text") + 1).alias("size"))
        )
        total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
        doc_offsets = with_preceding_sums(sizes, ["doc_id"], before=col("size"))
    shard = floor(
        col("before") / max(shard_bytes, math.ceil(total_bytes / _MAX_SHARDS))
    )
    boundaries = (
        doc_offsets.filter(shard > 0).groupBy(shard).agg(F.min("doc_id").alias("first"))
    )
    return np.sort(boundaries.select("first").toArrow()["first"].to_numpy())


class _Packer:
    """Packs the shards assigned to a single task."""

    def __init__(self, tokenizer: ByteBpe, config: PackingConfig) -> None:
        self._tokenizer, self._packing = tokenizer, config
        vocab = tokenizer.spellings + [b""] * (
            config.separator_id + 1 - len(tokenizer.spellings)
        )
        self._may_end = np.array([token.endswith(_SENTENCE_ENDS) for token in vocab])
        self._ends = np.array(
            [token.endswith(_UNAMBIGUOUS_SENTENCE_ENDS) for token in vocab]
        )
        self._starts_blank = np.array([token[:1].isspace() for token in vocab])

    def pack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = 0
        for block in self._blocks(batches):
            next_sequence_id = max(
                next_sequence_id, block["shard"][0].as_py() * _SEQUENCES_PER_SHARD
            )
            pieces = self._pieces(block.sort_by("occurrence"), next_sequence_id)
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces

    def _blocks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rebatch sorted rows into size-bounded, single-shard blocks, adding an ``occurrence`` index per id."""
        buffer = []
        block_bytes = 0
        prev_shard = None
        prev_id = None
        occurrence = 0
        for batch in batches:
            block_starts, occurrences = [], []
            columns = (batch["shard"], batch["doc_id"], pc.binary_length(batch["text"]))
            for row, (shard, doc_id, size) in enumerate(
                zip(*(column.to_pylist() for column in columns))
            ):
                if block_bytes and (
                    shard != prev_shard or block_bytes >= self._packing.shard_bytes
                ):
                    block_starts.append(row)
                    block_bytes = 0
                occurrence = (
                    occurrence + 1 if (shard, doc_id) == (prev_shard, prev_id) else 0
                )
                occurrences.append(occurrence)
                block_bytes = block_bytes + size + 1
                prev_shard = shard
                prev_id = doc_id
            batch = batch.append_column("occurrence", pa.array(occurrences, pa.int64()))
            *completed, remainder = (
                batch.slice(start, stop - start)
                for start, stop in pairwise([0, *block_starts, len(batch)])
            )
            for rows in completed:
                yield pa.concat_batches([*buffer, rows])
                buffer = []
            buffer.append(remainder)
        if block_bytes:
            yield pa.concat_batches(buffer)

    def _pieces(self, block: pa.RecordBatch, first_sequence_id: int) -> pa.RecordBatch:
        encoded = self._tokenizer.encode(block["text"])
        token_counts = encoded.counts()
        ids = np.insert(
            encoded.ids(), np.cumsum(token_counts), self._packing.separator_id
        )
        doc_offsets = lengths_to_offsets(token_counts + 1)
        cuts = np.array(
            find_optimal_cuts(
                *self._possible_cuts(ids, doc_offsets), self._packing.capacity
            )
        )
        piece_offsets = np.union1d(cuts, doc_offsets)
        starts = piece_offsets[:-1]
        rows, sequence_indices = (
            np.searchsorted(offsets, starts, side="right") - 1
            for offsets in (doc_offsets, cuts)
        )
        pieces = {
            "doc_id": block["doc_id"].take(rows),
            "occurrence": block["occurrence"].take(rows),
            "start": starts - doc_offsets[rows],
            "length": np.diff(piece_offsets),
            "doc_tokens": token_counts[rows] + 1,
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - cuts[sequence_indices],
            "ids": to_binary_array(
                ids.astype("<u4").view(np.uint8), piece_offsets * _ID_BYTES
            ),
        }
        return pa.record_batch(pieces)

    def _possible_cuts(
        self, ids: np.ndarray, doc_offsets: np.ndarray
    ) -> tuple[list[int], list[int]]:
        """Return the candidate cut positions, excluding position 0, and the penalty for each."""
        config = self._packing
        penalties = np.full(len(ids) + 1, -1, np.int32)
        punctuation_ends = np.flatnonzero(self._may_end[ids[:-1]]) + 1
        penalties[punctuation_ends[self._starts_blank[ids[punctuation_ends]]]] = (
            config.document_penalty
        )
        penalties[1:][self._ends[ids]] = config.document_penalty
        penalties[doc_offsets] = 0
        boundaries = np.flatnonzero(penalties >= 0)
        lengths = np.diff(boundaries)
        is_long = lengths > min(config.long_sentence, config.capacity)
        penalties[concat_ranges(boundaries[:-1][is_long] + 1, lengths[is_long] - 1)] = (
            config.sentence_penalty
        )
        positions = np.flatnonzero(penalties >= 0)[1:]
        return positions.tolist(), penalties[positions].tolist()
