"""Jobs that train models on a saved feature table with extra columns that have no declared schema."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from cartlens.concurrency import run_concurrently
from cartlens.functions.csv_text import null_if_missing
from cartlens.functions.names import quoted_col
from cartlens.jobs.features import read_feature_inputs, read_feature_table
from cartlens.ml.linear import LinearRegressor, LogisticClassifier
from cartlens.ml.training import Learner, Problem, train_model
from cartlens.operators.columns import get_columns_by_type
from cartlens.operators.ranking import top_k
from cartlens.plans.features import (
    PURCHASE_FEATURES,
    order_categories,
    order_features,
    satisfaction_labels,
)
from cartlens.plans.models import delivered_orders, satisfaction_problem
from cartlens.sources.catalog import CsvOptions, read_tables
from cartlens.sources.csv_files import truncate_csv_if_exists, write_csv
from cartlens.sources.local import local_table
from cartlens.sources.schemas import ORDER_FEATURES_SCHEMA
from cartlens.sources.storage import (
    materialize,
    resolve_output_folder,
    releasing_intermediates,
)

log = logging.getLogger(__name__)

EXTENDED_FEATURE_TABLE = "extended_order_features.csv"
_STATE, _TOP_STATES = "customer_state", 10


def run_extended_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    csv: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Save the order features enriched with payments and customer state, and train models on the saved table.

    Returns:
        Every order with the three extra columns, its ``predicted_days`` and its ``probability`` of satisfaction.
    """
    output_dir = resolve_output_folder(
        spark, output_dir, "extended-features", apart_from=input_dir
    )
    tables = read_feature_inputs(spark, input_dir, csv)
    payments_df, customers_df = read_tables(
        spark, input_dir, ["order_payments", "customers"], csv
    ).values()
    payment_agg_df = payments_df.groupBy("order_id").agg(
        F.sum("payment_value").alias("payment_value"),
        F.max("payment_installments").alias("payment_installments"),
    )
    categories_df = order_categories(tables["shop_orders"], customers_df)
    states_df = categories_df.select(
        "order_id", null_if_missing(col(_STATE)).alias(_STATE)
    )
    extended_df = materialize(
        order_features(tables)
        .join(payment_agg_df, "order_id", "left")
        .join(states_df, "order_id", "left")
    )
    write_csv(extended_df, f"{output_dir}/{EXTENDED_FEATURE_TABLE}")
    predictions_df = model_feature_table(
        spark, f"{output_dir}/{EXTENDED_FEATURE_TABLE}", output_dir
    )
    return extended_df.select(*payment_agg_df.columns, _STATE).join(
        predictions_df, "order_id"
    )


@releasing_intermediates()
def model_feature_table(
    spark: SparkSession, feature_table: str, results_dir: str | None = None
) -> DataFrame:
    """Predict delivery days and satisfaction from a saved feature table, including any extra columns.

    An extra column containing only numbers and nulls is a single numeric feature; any other is treated as text. Writes
    ``feature_types.csv``, ``predictions.parquet`` and, if ``customer_state`` is present, ``top_customer_states.csv``.

    Returns:
        Every order's ``predicted_days`` and ``probability``, each null if its model had no training data.
    """
    results_dir = resolve_output_folder(
        spark, results_dir, "feature-models", apart_from=feature_table
    )
    features_df = read_feature_table(spark, feature_table)
    extra_columns = [
        name for name in features_df.columns if name not in ORDER_FEATURES_SCHEMA.names
    ]
    delivery_problem = Problem(
        "order_id",
        "delivery_time",
        (*PURCHASE_FEATURES, *extra_columns),
        is_classification=False,
    )
    delivered_df = delivered_orders(features_df)
    labelled_df = satisfaction_labels(features_df)
    predicted_days_df, probabilities_df, _ = run_concurrently(
        spark,
        lambda: _predict(
            LinearRegressor(), delivered_df, delivery_problem, features_df, "prediction"
        ),
        lambda: _predict(
            LogisticClassifier(),
            labelled_df,
            satisfaction_problem(labelled_df),
            features_df,
            "probability",
        ),
        lambda: _write_feature_reports(features_df, results_dir),
    )
    predictions_df = predicted_days_df.withColumnRenamed(
        "prediction", "predicted_days"
    ).join(probabilities_df, "order_id")
    predictions_df.write.parquet(f"{results_dir}/predictions.parquet", mode="overwrite")
    return spark.read.schema(predictions_df.schema).parquet(
        f"{results_dir}/predictions.parquet"
    )


def _predict(
    learner: Learner,
    train_df: DataFrame,
    problem: Problem,
    orders_df: DataFrame,
    output_col: str,
) -> DataFrame:
    if train_df.isEmpty():
        return orders_df.select("order_id", lit(None).cast("double").alias(output_col))
    return (
        train_model(learner, train_df, problem)
        .transform(orders_df)
        .select("order_id", output_col)
    )


def _write_feature_reports(features_df: DataFrame, results_dir: str) -> None:
    spark = features_df.sparkSession
    states_path = f"{results_dir}/top_customer_states.csv"
    feature_types = [
        (name, kind)
        for kind in ("numeric", "text")
        for name in get_columns_by_type(features_df.drop("order_id"), kind)
    ]
    log.info(
        "features: %s", ", ".join(f"{name} ({kind})" for name, kind in feature_types)
    )
    write_csv(
        local_table(spark, feature_types, "feature string, kind string"),
        f"{results_dir}/feature_types.csv",
    )
    if _STATE in features_df.columns:
        counts_df = (
            features_df.filter(quoted_col(_STATE).isNotNull())
            .groupBy(_STATE)
            .agg(count("*").alias("order_count"))
        )
        write_csv(
            top_k(counts_df, [desc("order_count"), _STATE], _TOP_STATES), states_path
        )
    else:
        truncate_csv_if_exists(spark, states_path)
