"""Queries that run the corpus operators on a folder of Parquet tables, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from cartlens.llm.embedding_dedup import cluster_embeddings
from cartlens.llm.mixing import plan_mix
from cartlens.llm.packing import PackingConfig, pack_documents
from cartlens.llm.quality_rules import evaluate_quality
from cartlens.llm.secret_scan import PARTS, scan_secrets
from cartlens.llm.simhash import cluster_by_simhash
from cartlens.llm.suffix_dedup import remove_duplicate_substrings
from cartlens.llm.token_counts import count_tokens


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's links and cluster within its label, at a cosine similarity of at least 0.98."""
    return cluster_embeddings(read_table(spark, folder, "embeddings"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and filter result, using cutoffs calibrated per language on the labels."""
    results = evaluate_quality(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select("doc_id", *signal_columns, "base_failed", "kept", "reason")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of strong findings, plus all spans, including linked weak findings."""
    strong_kinds = [part.kind for part in PARTS if not part.is_weak]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    counts = count_tokens(read_table(spark, folder, "documents"))
    return counts.withColumn("over_limit", col("n_tokens") > PackingConfig.capacity)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 200-byte substrings, and a digest of the remainder."""
    return remove_duplicate_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the packed 1,024-token sequences, with a checksum of its token ids."""
    return piece_checksums(pack_documents(read_table(spark, folder, "documents"))).drop(
        "ids"
    )


def piece_checksums(chunks: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum to packed chunks so that readers can verify their token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    placement_columns = ("doc_tokens", "sequence_id", "offset", "occurrence")
    return chunks.select(
        "doc_id", "start", "length", checksum, *placement_columns, "ids"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words sampled from each document for a corpus-sized mix, with source weights cycling 5, 2, 1."""
    return plan_mix(read_table(spark, folder, "documents"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles, and its cluster at a Hamming distance of at most 2."""
    return cluster_by_simhash(read_table(spark, folder, "documents"))
