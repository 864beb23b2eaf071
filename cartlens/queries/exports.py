"""Queries that load CSV files from the ``export_files`` archive and export a table to CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartlens.sources.catalog import read_table
from cartlens.sources.csv_files import read_written_csv, write_csv
from cartlens.sources.exports import Exports
from cartlens.sources.schemas import SHOP_SCHEMAS
from cartlens.sources.storage import resolve_output_folder

REVIEW_EXPORT = "shop_order_reviews_dataset.csv"


def csv_load_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load every archived CSV file and report its table, status and size. Malformed files are skipped.

    Use ``Exports.load(spark, output_dir)`` afterwards to access the records by table name. ``skipped_files.csv`` in
    that directory lists the reason each file was skipped.
    """
    exports = Exports.parse(read_table(spark, data_dir, "export_files"))
    return exports.save(
        resolve_output_folder(spark, output_dir, "exports", apart_from=data_dir)
    ).load_report()


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each exported column's type from all of its values across the files that load successfully."""
    return Exports.parse(read_table(spark, data_dir, "export_files")).inferred_schemas()


def csv_missing_matrix(
    spark: SparkSession, data_dir: str, bands: int = 100
) -> DataFrame:
    """Compute a missing-value matrix for each exported table, with rows in file order."""
    return Exports.parse(read_table(spark, data_dir, "export_files")).missing_matrix(
        bands
    )


def csv_read_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all archived review files into one typed DataFrame. Malformed files are listed in ``skipped_files.csv``."""
    review_files = read_table(spark, data_dir, "export_files").filter(
        col("file_path").endswith(f"/{REVIEW_EXPORT}")
    )
    exports = Exports.parse(review_files).save(
        resolve_output_folder(spark, output_dir, "review-exports", apart_from=data_dir)
    )
    return exports.table("order_reviews", SHOP_SCHEMAS["order_reviews"])


def csv_write_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the typed reviews to ``order_reviews.csv`` and read them back."""
    reviews = read_table(spark, data_dir, "order_reviews")
    path = f"{resolve_output_folder(spark, output_dir, 'review-export', apart_from=data_dir)}/order_reviews.csv"
    write_csv(reviews, path)
    return read_written_csv(spark, path, reviews.schema)
