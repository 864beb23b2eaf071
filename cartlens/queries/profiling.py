"""Profiling queries for raw tables: data quality, statistics, frequencies and distributions. Excludes ``source_row``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import frequencies, numeric_profile, quality, sketches
from cartlens.operators.correlation import correlation_matrix, rank_correlations
from cartlens.operators.numeric_profile import NumericProfile
from cartlens.sources.catalog import business_columns, read_table, read_tables
from cartlens.sources.schemas import (
    PRODUCT_MEASURES,
    SHOP_SCHEMAS,
    SHOP_TABLES,
    SOURCE_ROW,
)

PERCENTILES = (25, 50, 75, 99)

_TABLES_WITH_NUMERIC_COLUMNS = tuple(
    name for name in SHOP_TABLES if name not in ("shop_orders", "category_translation")
)
_TABLES_WITH_ROW_ORDER = tuple(
    name for name, schema in SHOP_SCHEMAS.items() if SOURCE_ROW in schema.names
)


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each column with its data type and its table's row and column counts."""
    return quality.table_shapes(_read_tables_for_profiling(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type, table shape, and exact distinct and null counts for each column."""
    return quality.quality_report(_read_tables_for_profiling(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count for each column."""
    return quality.distinct_counts(_read_tables_for_profiling(spark, data_dir))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null count and percentage for each column with missing values."""
    return quality.missing_report(_read_tables_for_profiling(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and percentage of exact duplicate rows in each table."""
    return quality.duplicate_report(_read_tables_for_profiling(spark, data_dir))


def missing_matrix(spark: SparkSession, data_dir: str, bands: int = 100) -> DataFrame:
    """Report missing values per column for each band of consecutive rows in the source files."""
    return quality.missing_matrix(
        read_tables(spark, data_dir, _TABLES_WITH_ROW_ORDER), SOURCE_ROW, bands
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max, exact quartiles and coefficient of variation for each numeric column."""
    return NumericProfile(
        _read_tables_for_profiling(spark, data_dir, _TABLES_WITH_NUMERIC_COLUMNS)
    ).describe()


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report numeric columns that have outliers under the 1.5 * IQR rule, with their outlier counts."""
    return NumericProfile(
        _read_tables_for_profiling(spark, data_dir, _TABLES_WITH_NUMERIC_COLUMNS)
    ).outliers()


def auto_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram for each numeric column, choosing the number of bins from its data."""
    return NumericProfile(
        _read_tables_for_profiling(spark, data_dir, _TABLES_WITH_NUMERIC_COLUMNS)
    ).histograms()


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Gaussian kernel density estimate for each numeric column, evaluated at 200 points."""
    return numeric_profile.compute_density_curves(
        _read_tables_for_profiling(spark, data_dir, _TABLES_WITH_NUMERIC_COLUMNS)
    )


def money_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact percentiles of prices, freight and payments."""
    items, payments = read_tables(
        spark, data_dir, ["order_items", "order_payments"]
    ).values()
    amounts_by_table = {
        "order_items": items.select("price", "freight_value"),
        "order_payments": payments.select("payment_value"),
    }
    return numeric_profile.build_percentile_report(amounts_by_table, percentiles).drop(
        "table_name"
    )


def price_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items whose price is an outlier under the 1.5 * IQR rule, with the lower and upper bounds."""
    items = read_table(spark, data_dir, "order_items").select(
        "order_id", "order_item_id", "product_id", "price"
    )
    return numeric_profile.find_iqr_outliers(items, "price")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full frequency table for each string column."""
    return frequencies.value_counts(_read_tables_for_profiling(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent values in each string column."""
    return frequencies.get_top_values(_read_tables_for_profiling(spark, data_dir), k)


def product_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the product measures, using pairwise complete observations."""
    return correlation_matrix(read_table(spark, data_dir, "products"), PRODUCT_MEASURES)


def ranked_product_correlations(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the ``k`` highest and ``k`` lowest correlations between different product measures."""
    return rank_correlations(product_correlations(spark, data_dir), k)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count for each column in a single pass."""
    return sketches.approx_distinct_counts(_read_tables_for_profiling(spark, data_dir))


def approx_numeric_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles for each numeric column in a single pass."""
    return sketches.approx_percentiles(
        _read_tables_for_profiling(spark, data_dir, _TABLES_WITH_NUMERIC_COLUMNS),
        percentiles,
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, min_support: float = 0.01
) -> DataFrame:
    """Estimate the heavy hitters in each string column, such as frequent products and states, in a single pass."""
    return sketches.approx_frequent_values(
        _read_tables_for_profiling(spark, data_dir), min_support
    )


def _read_tables_for_profiling(
    spark: SparkSession, data_dir: str, table_names: Sequence[str] = SHOP_TABLES
) -> dict[str, DataFrame]:
    return business_columns(read_tables(spark, data_dir, table_names))
