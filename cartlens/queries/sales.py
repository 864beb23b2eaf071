"""Queries for product sales, prices, and customer and seller locations."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.plans import sales
from cartlens.sources.catalog import read_table, read_tables

_SALES_TABLES = ("order_items", "products", "category_translation")


def translated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join raw products to their English category names: one row per match, or a null name if unmatched."""
    products, translations = read_tables(
        spark, data_dir, ["products", "category_translation"]
    ).values()
    return sales.translate_categories(products, translations)


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order items with product category names and weight."""
    items, products, translations = read_tables(spark, data_dir, _SALES_TABLES).values()
    return sales.product_sales(items, products, translations)


def orders_with_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to their items, keeping all columns from both tables."""
    orders, items = read_tables(
        spark, data_dir, ["shop_orders", "order_items"]
    ).values()
    return sales.orders_with_items(orders, items)


def order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders, items, products and reviews into one denormalised table."""
    table_names = ["shop_orders", "order_items", "products", "order_reviews"]
    orders, items, products, reviews = read_tables(
        spark, data_dir, table_names
    ).values()
    return sales.order_detail(orders, items, products, reviews)


def order_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total price, mean freight and item count per order."""
    return sales.order_item_totals(read_table(spark, data_dir, "order_items"))


def price_by_category(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Compute price statistics for the ``k`` best-selling product categories."""
    items, products, translations = read_tables(spark, data_dir, _SALES_TABLES).values()
    return sales.price_by_category(items, products, translations, k)


def price_distribution(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute the histogram and 99th percentile of order item prices."""
    items, products = read_tables(spark, data_dir, ["order_items", "products"]).values()
    return sales.price_distribution(items, products, bins)


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Gaussian kernel density estimate of order item prices."""
    items, products = read_tables(spark, data_dir, ["order_items", "products"]).values()
    return sales.price_density(items, products)


def price_count_curve(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute the density curve of order item prices, scaled to items per histogram bin."""
    items, products = read_tables(spark, data_dir, ["order_items", "products"]).values()
    return sales.price_count_curve(items, products, bins)


def customers_and_sellers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states separately by customer count and by seller count."""
    customers, sellers = read_tables(spark, data_dir, ["customers", "sellers"]).values()
    return sales.customers_and_sellers_by_state(customers, sellers)
