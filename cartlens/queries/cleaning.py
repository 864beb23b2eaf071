"""Queries for individual cleaned tables and the cleaning audit."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators.cleaning import drop_missing
from cartlens.operators.columns import project, select_by_type
from cartlens.plans import cleaning
from cartlens.sources.catalog import read_table, read_tables
from cartlens.sources.schemas import SHOP_TABLES

# Maps misspelled column names in the source exports to their correct spellings.
_CORRECTED_NAMES = {
    "product_name_lenght": "product_name_length",
    "product_description_lenght": "product_description_length",
}


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its five timestamp columns parsed. Unparseable timestamps become null."""
    return _read_deduplicated_table(spark, data_dir, "shop_orders")


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct review rows with both timestamp columns parsed."""
    return _read_deduplicated_table(spark, data_dir, "order_reviews")


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row per customer."""
    return _read_deduplicated_table(spark, data_dir, "customers")


def clean_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row per seller."""
    return _read_deduplicated_table(spark, data_dir, "sellers")


def clean_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct geolocation rows."""
    return _read_deduplicated_table(spark, data_dir, "geolocation")


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row per product, with its English category added and null measures imputed with medians."""
    products, translations = read_tables(
        spark, data_dir, ["products", "category_translation"]
    ).values()
    return cleaning.clean_products(products, translations)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts of removed duplicates, untranslated products and filled nulls, with the fill values used."""
    return cleaning.cleaning_audit(read_tables(spark, data_dir, SHOP_TABLES))


def complete_product_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric product columns, correct misspelled column names, and drop rows with missing values."""
    numeric_df = select_by_type(read_table(spark, data_dir, "products"), "numeric")
    return drop_missing(project(numeric_df, rename=_CORRECTED_NAMES))


def _read_deduplicated_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return cleaning.deduplicate_table(
        read_table(spark, data_dir, table_name), table_name
    )
