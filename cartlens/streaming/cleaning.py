"""Streaming jobs that incrementally update cleaned tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, min_by, struct

from cartlens.plans.cleaning import with_english_category
from cartlens.sources.batch_table import BatchTable, schema_ddl
from cartlens.sources.catalog import read_table
from cartlens.sources.schemas import (
    CATEGORY,
    ENGLISH_CATEGORY,
    PRODUCT_MEASURES,
    SOURCE_ROW,
)
from cartlens.sources.storage import materialize, resolve_output_folder
from cartlens.streaming.runner import deduplicate_stream, read_stream, run_batches

_CATALOGUE_DDL = ", ".join(
    [
        f"{SOURCE_ROW} bigint, product_id string, {CATEGORY} string, {ENGLISH_CATEGORY} string",
        *(f"{measure} double" for measure in PRODUCT_MEASURES),
        "rows_seen bigint",
    ]
)


def stream_clean_reviews(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append deduplicated reviews with parsed timestamps to the output table and return the table."""
    output_dir = resolve_output_folder(
        spark, output_dir, "clean-reviews", apart_from=input_dir
    )
    reviews = read_stream(spark, input_dir, "order_reviews", files_per_batch)
    table = BatchTable(spark, f"{output_dir}/clean_reviews", schema_ddl(reviews))
    run_batches(deduplicate_stream(reviews), table.path, table.append)
    return table.appended()


def stream_upsert_products(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert products with translated categories into the catalogue table and return the table.

    For each product, keep the row with the lowest ``source_row`` regardless of arrival order, and count its input rows
    in ``rows_seen``. Each batch writes only the updated products, except for an occasional full snapshot.
    """
    output_dir = resolve_output_folder(
        spark, output_dir, "catalogue", apart_from=input_dir
    )
    translations = read_table(spark, input_dir, "category_translation")
    catalogue = BatchTable(spark, f"{output_dir}/catalogue", _CATALOGUE_DDL)

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        catalogue.upsert(
            with_english_category(materialize(updates), translations),
            "product_id",
            batch_id,
        )

    products = read_stream(spark, input_dir, "products", files_per_batch)
    deduplicated_products = products.groupBy("product_id").agg(
        min_by(struct("*"), SOURCE_ROW).alias("first"), count("*").alias("rows_seen")
    )
    run_batches(
        deduplicated_products.select("first.*", "rows_seen"),
        catalogue.path,
        upsert_batch,
    )
    return catalogue.upserted("product_id")
