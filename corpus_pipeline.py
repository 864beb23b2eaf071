"""From raw documents to packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes the Spark session, the previous stage's output documents, and the corpus directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cartlens.llm.mixing import mix_documents
from cartlens.llm.packing import assemble_sequences, pack_documents
from cartlens.llm.quality_rules import filter_by_quality
from cartlens.llm.queries import piece_checksums, read_table
from cartlens.llm.secret_scan import redact_secrets
from cartlens.llm.simhash import drop_near_duplicates
from cartlens.sources.storage import Workspace, releasing_intermediates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using thresholds calibrated on the corpus labels."""
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a redaction marker."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the mixed documents into training sequence pieces with their token IDs."""
    return piece_checksums(pack_documents(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    with Workspace() as workspace:
        for _, stage in STAGES:
            with releasing_intermediates():
                previous_docs, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            workspace.release(previous_docs)
        return workspace.keep(docs)


def main() -> None:
    """Write the padded training sequences for a corpus directory."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    assemble_sequences(run(spark, args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()
