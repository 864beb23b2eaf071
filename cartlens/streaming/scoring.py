"""Predict delivery days for a stream of orders using a saved model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartlens.ml.linear import LinearRegressor
from cartlens.ml.persistence import is_saved, save_model
from cartlens.ml.training import train_model
from cartlens.plans.delivery import (
    delivery_time,
    estimated_delivery_time,
    aggregate_per_order,
)
from cartlens.plans.features import cleaned_basket_features
from cartlens.plans.models import DELIVERY_FORECAST, delivered_orders
from cartlens.sources import storage
from cartlens.sources.batch_table import BatchTable
from cartlens.sources.catalog import read_table, read_tables
from cartlens.streaming.runner import deduplicate_stream, read_stream, run_batches

_MAX_PUSHED_IDS = 1000


@storage.releasing_intermediates()
def stream_delivery_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Write one ``predicted_days`` forecast for each incoming order that has items, and return all forecasts.

    The first run fits and saves a least-squares model on the available delivered orders; later runs reuse it.
    The stream is not consumed until there is a delivered order to train on. Items and products are static inputs,
    cleaned and aggregated once per run.
    """
    output_dir = storage.resolve_output_folder(
        spark, output_dir, "delivery-scoring", apart_from=input_dir
    )
    forecasts = BatchTable(
        spark, f"{output_dir}/forecasts", "order_id string, predicted_days double"
    )
    items, products = read_tables(
        spark, input_dir, ["order_items", "products"]
    ).values()
    baskets = storage.materialize(
        cleaned_basket_features(items, products).orderBy("order_id")
    )
    model = _load_or_train_model(spark, input_dir, baskets, f"{output_dir}/model")
    if model is None:
        return forecasts.appended()

    def score_batch(new_orders: DataFrame, batch_id: int) -> None:
        new_orders = storage.materialize(new_orders)
        scored = model.transform(
            new_orders.join(_prune_baskets(baskets, new_orders), "order_id")
        )
        forecasts.append(
            scored.withColumnRenamed("prediction", "predicted_days"), batch_id
        )

    orders = read_stream(spark, input_dir, "shop_orders", files_per_batch)
    run_batches(
        deduplicate_stream(orders.select("order_id", estimated_delivery_time())),
        forecasts.path,
        score_batch,
    )
    return forecasts.appended()


def _prune_baskets(baskets: DataFrame, orders: DataFrame) -> DataFrame:
    """Push down an order ID filter for small batches. Baskets are sorted by ID, so the scan skips most of the data."""
    order_ids = [
        row.order_id for row in orders.select("order_id").take(_MAX_PUSHED_IDS + 1)
    ]
    return (
        baskets.filter(col("order_id").isin(order_ids))
        if len(order_ids) <= _MAX_PUSHED_IDS
        else baskets
    )


def _load_or_train_model(
    spark: SparkSession, input_dir: str, baskets: DataFrame, path: str
) -> PipelineModel | None:
    """Load the model at ``path``, training and saving it first if no complete saved model exists."""
    if not is_saved(spark, path):
        durations = aggregate_per_order(
            read_table(spark, input_dir, "shop_orders"),
            delivery_time(),
            estimated_delivery_time(),
        )
        training_df = storage.materialize(
            delivered_orders(durations).join(baskets, "order_id")
        )
        if training_df.isEmpty():
            return None
        save_model(train_model(LinearRegressor(), training_df, DELIVERY_FORECAST), path)
    return PipelineModel.load(path)
