"""Feature jobs: build the order feature table and save it for the model jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cartlens.concurrency import run_concurrently
from cartlens.operators.cleaning import fill_constant
from cartlens.operators.columns import nans_to_nulls
from cartlens.operators.quality import count_rows
from cartlens.plans.features import (
    FEATURE_INPUTS,
    cleaned_order_features,
    order_features,
)
from cartlens.sources import storage
from cartlens.sources.catalog import CsvOptions, read_tables, require_columns
from cartlens.sources.csv_files import (
    read_csv,
    read_written_csv,
    with_inferred_types,
    write_report,
)
from cartlens.sources.schemas import ORDER_FEATURES_SCHEMA

log = logging.getLogger(__name__)

FEATURE_TABLE = "order_features.csv"
CLEANED_FEATURE_TABLE = "cleaned_order_features.csv"


def build_order_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    csv: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Save the features of the raw tables as ``order_features.csv`` and return them.

    Join fan-out from duplicate rows and multiple reviews inflates an order's price and item count, and unreviewed
    orders get median-imputed review features. :func:`build_cleaned_order_features` avoids both.
    """
    output_dir = storage.resolve_output_folder(
        spark, output_dir, "features", apart_from=input_dir
    )
    tables = read_feature_inputs(spark, input_dir, csv)
    features_df, rows_read = run_concurrently(
        spark, lambda: order_features(tables), lambda: count_rows(tables)
    )
    for name, row_count in rows_read.items():
        log.info(
            "read %s: %d rows, %d columns", name, row_count, len(tables[name].columns)
        )
    _save_features(features_df, f"{output_dir}/{FEATURE_TABLE}")
    return features_df


@storage.releasing_intermediates()
def build_cleaned_order_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    csv: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Clean the tables, save their features as ``cleaned_order_features.csv`` and return the saved table."""
    output_dir = storage.resolve_output_folder(
        spark, output_dir, "features", apart_from=input_dir
    )
    path = f"{output_dir}/{CLEANED_FEATURE_TABLE}"
    _save_features(
        cleaned_order_features(read_feature_inputs(spark, input_dir, csv)), path
    )
    return _fill_null_ids(read_written_csv(spark, path, ORDER_FEATURES_SCHEMA))


def read_feature_inputs(
    spark: SparkSession, input_dir: str, csv: CsvOptions = CsvOptions()
) -> dict[str, DataFrame]:
    """Read orders, items, products and reviews. Raise an error if a table or required column is missing."""
    tables = read_tables(spark, input_dir, list(FEATURE_INPUTS), csv)
    require_columns(tables, FEATURE_INPUTS)
    return tables


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved feature table and materialize it for iterative model training. Infer the types of extra columns.

    Raises:
        FileNotFoundError: if ``path`` does not exist.
    """
    if not storage.exists(spark, path):
        raise FileNotFoundError(
            f"there is no feature table at {path}; run the feature job first"
        )
    df = storage.materialize(
        _fill_null_ids(
            nans_to_nulls(read_csv(spark, path, ORDER_FEATURES_SCHEMA, null_tokens=()))
        )
    )
    return with_inferred_types(
        df, [name for name in df.columns if name not in ORDER_FEATURES_SCHEMA.names]
    )


def _fill_null_ids(df: DataFrame) -> DataFrame:
    """Replace null order IDs with empty strings. Every order has an ID, so an empty CSV field is an empty string."""
    return fill_constant(df, ["order_id"], "")


def _save_features(features_df: DataFrame, path: str) -> None:
    row_count = write_report(features_df, path)
    log.info("wrote %s: %d rows, %d columns", path, row_count, len(features_df.columns))
