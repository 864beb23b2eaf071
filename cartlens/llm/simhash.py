"""SimHash near-duplicate detection with pigeonring filtering (Charikar, 2002; Qin and Xiao, 2018).

A fingerprint is split into ``m`` segments that form a ring. If two fingerprints are within Hamming distance ``d``, some
segment starts a chain whose first ``k`` segments differ in at most ``k * d / m`` bits, for every ``k``. These budgets
allow only a few placements of the differing segments, so each placement defines a bucket key from the other segments.
Candidate pairs in a bucket must satisfy every budget of its chain before their full Hamming distance is computed.

Fingerprints are deduplicated first. Bucket size is then bounded by the number of bits outside the key, 19 by default,
regardless of the size of the corpus or of a near-duplicate cluster. Tasks emit spanning edges rather than all pairs.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    lower,
    lpad,
    row_number,
    sequence,
    size,
    struct,
    to_json,
    xxhash64,
)

from cartlens.llm.arrays import rebatch_by_key
from cartlens.llm.components import (
    EDGE_SCHEMA,
    build_star_edges,
    union_sets,
    with_components,
)
from cartlens.llm.documents import document_key, to_keyed_rows, text_or_empty
from cartlens.sources.storage import Workspace, materialize

_BITS = 64
_SHINGLES_PER_STEP = 1 << 16


@dataclass(frozen=True)
class SimHash:
    """Settings for computing and matching SimHash fingerprints.

    Attributes:
        shingle_words: words per shingle. A shorter text has one shingle, and a text with no words has fingerprint zero.
        max_distance: the maximum Hamming distance between matching fingerprints.
        segments: the number of ring segments. More give smaller buckets and more keys without changing the result.
        seed: the XXH64 seed.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segments: int = 7
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 <= self.max_distance < self.segments
            or not 2 <= self.segments <= _BITS
        ):
            raise ValueError(
                "shingles need a word, and the ring 2 to 64 segments, more than max_distance"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the bitwise strict majority of the shingle hashes, including duplicates, after lowercasing A-Z."""
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            ),
        )
        hashes = map(xxhash.xxh64_digest, shingles, repeat(self.seed))
        bit_counts = np.zeros(_BITS, np.int64)
        num_shingles = 0
        while digests := b"".join(islice(hashes, _SHINGLES_PER_STEP)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, _BITS)
            bit_counts += bits.sum(axis=0, dtype=np.uint32)
            num_shingles += len(bits)
        return int.from_bytes(
            np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
        )


class RingFilter:
    """Pigeonring filter for candidate fingerprint pairs. Each chain spans all segments but one.

    Attributes:
        budgets: the maximum number of differing bits in the first 1, 2, ... segments of a chain.
        prefixes: for each chain, the bit masks of its first 1, 2, ... segments.
        keys: for each chain, the bit mask of the segments that must match exactly.
    """

    def __init__(self, num_segments: int, max_distance: int) -> None:
        boundaries = [
            _BITS * index // num_segments for index in range(num_segments + 1)
        ]
        masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
        self.max_distance = max_distance
        self.budgets = [
            length * max_distance // num_segments for length in range(1, num_segments)
        ]
        placements = [
            differing
            for differing in combinations(range(num_segments - 1), self.budgets[-1])
            if all(
                prior_diffs < self.budgets[position]
                for prior_diffs, position in enumerate(differing)
            )
        ]
        prefixes, keys = [], []
        for start in range(num_segments):
            chain = (masks[start:] + masks[:start])[:-1]
            for differing in placements:
                prefixes.append(list(accumulate(chain)))
                keys.append(
                    sum(
                        mask
                        for position, mask in enumerate(chain)
                        if position not in differing
                    )
                )
        self.prefixes = np.array(prefixes, np.uint64)
        self.keys = np.array(keys, np.uint64)

    def within_budgets(self, differences: np.ndarray, chains: np.ndarray) -> np.ndarray:
        """Return the indices of the candidates whose differing bits satisfy every budget of their chain."""
        indices = np.arange(len(differences))
        for length, budget in enumerate(self.budgets):
            indices = indices[
                np.bitwise_count(
                    differences[indices] & self.prefixes[chains[indices], length]
                )
                <= budget
            ]
        return indices

    def link(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield spanning edges for the matching fingerprints in each bucket. Input must be sorted by bucket."""
        for rows in rebatch_by_key(batches, "bucket"):
            buckets, chains, nodes = (
                rows[name].to_numpy() for name in ("bucket", "chain", "node")
            )
            bucket_ends = np.searchsorted(buckets, buckets, side="right")
            labels = np.arange(len(rows))
            left = np.arange(len(rows))
            offset = 1
            while len(left := left[left + offset < bucket_ends[left]]):
                differences = (nodes[left] ^ nodes[left + offset]).view(np.uint64)
                candidates = self.within_budgets(differences, chains[left])
                matches = left[
                    candidates[
                        np.bitwise_count(differences[candidates]) <= self.max_distance
                    ]
                ]
                labels = union_sets(labels, matches, matches + offset)
                offset += 1
            yield build_star_edges(nodes, labels)


def cluster_by_simhash(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Cluster near-duplicate documents by SimHash fingerprint.

    Returns one row per document with ``doc_id``, ``fingerprint`` in hex, and ``component_id``, the smallest id in its
    connected component.

    Null and blank texts have fingerprint zero and are matched like any other. Duplicate rows each get a result. Rows
    with a null id are clustered as usual but never supply the cluster id, so a cluster of only such rows has a null
    ``component_id``. Other columns are ignored, and empty input returns an empty result.
    """
    fingerprint_hex = lower(lpad(F.hex("node"), _BITS // 4, "0"))
    return _assign_components(docs, settings).select(
        "key.doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one document per :func:`cluster_by_simhash` cluster, with all its columns.

    The smallest id is kept, with nulls sorted last. Ties are broken by text digest and then by the other columns.
    """
    min_key = F.min(struct(col("key.doc_id").isNull(), "key"))["key"]
    retained_keys = (
        _assign_components(docs, settings).groupBy("root").agg(min_key.alias("key"))
    )
    dedup_window = Window.partitionBy("key").orderBy(
        to_json(col("row").withField("text", col("row.text").isNull()))
    )
    ranked = (
        to_keyed_rows(docs)
        .join(retained_keys, "key", "left_semi")
        .withColumn("place", row_number().over(dedup_window))
    )
    return ranked.filter(col("place") == 1).select("row.*")


def build_fingerprint_edges(fingerprints: DataFrame, settings: SimHash) -> DataFrame:
    """Build edges with the same connectivity as all matching pairs, from distinct fingerprints in the ``node`` column."""
    ring = RingFilter(settings.segments, settings.max_distance)
    masks = array(
        *(lit(mask).cast("long") for mask in ring.keys.view(np.int64).tolist())
    )
    bucket = xxhash64("chain", col("node").bitwiseAND(masks[col("chain")]))
    return (
        fingerprints.select(
            "node", explode(sequence(lit(0), size(masks) - 1)).alias("chain")
        )
        .repartition(bucket)
        .withColumn("bucket", bucket)
        .sortWithinPartitions("bucket")
        .mapInArrow(ring.link, EDGE_SCHEMA)
    )


def _assign_components(docs: DataFrame, settings: SimHash) -> DataFrame:
    def compute_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_fingerprints = [
                settings.fingerprint(text.as_py()) for text in batch["text"]
            ]
            yield pa.record_batch(
                {"key": batch["key"], "node": pa.array(batch_fingerprints, pa.int64())}
            )

    texts = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    fingerprints = materialize(
        texts.mapInArrow(
            compute_fingerprints, texts.select("key").schema.add("node", "long")
        )
    )
    with Workspace() as workspace:
        nodes = workspace.store(
            fingerprints.groupBy("node").agg(F.min("key.doc_id").alias("first_id"))
        )
        return fingerprints.join(
            with_components(nodes, build_fingerprint_edges(nodes, settings)), "node"
        )
