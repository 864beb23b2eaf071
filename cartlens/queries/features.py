"""Model input queries: labels, train/test splits and preprocessed features.

The preprocessing queries are fitted on delivered orders and applied to all orders. Each saves its fitted pipeline to
``<output_dir>/preparation``, so it can be reloaded with ``PipelineModel.load`` and applied to new data.
"""

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, stack

from cartlens.jobs.features import read_feature_inputs
from cartlens.ml import splits
from cartlens.ml.persistence import save_model
from cartlens.ml.preparation import (
    CategoryEncoder,
    FeaturePreparation,
    MedianImputer,
    ModeImputer,
    PopulationScaler,
    explode_features,
)
from cartlens.ml.selection import SEARCH_FOLDS, VALIDATION_FOLDS
from cartlens.ml.splits import SEED, TEST_SHARE
from cartlens.plans import features
from cartlens.plans.delivery import delivery_time, aggregate_per_order
from cartlens.plans.features import FEATURE_INPUTS, PURCHASE_FEATURES
from cartlens.plans.models import delivered_orders
from cartlens.plans.satisfaction import SATISFIED_SCORE
from cartlens.sources.catalog import read_tables
from cartlens.sources.storage import materialize, resolve_output_folder

_TEXT_FEATURES = ("order_status", "customer_state")


def build_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the same order features as the feature job from the raw tables, without publishing them."""
    return features.order_features(read_feature_inputs(spark, data_dir))


def build_purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery time and the subset of :func:`build_order_features` available at purchase time."""
    return materialize(features.purchase_features(read_feature_inputs(spark, data_dir)))


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the two modelling targets, delivery time and review score."""
    return features.feature_histograms(build_order_features(spark, data_dir))


def satisfaction_labels(
    spark: SparkSession, data_dir: str, threshold: float = SATISFIED_SCORE
) -> DataFrame:
    """Return the order features with the review score replaced by the binary ``satisfied`` label."""
    return features.satisfaction_labels(
        build_order_features(spark, data_dir), threshold
    )


def holdout_split(
    spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Randomly split delivered orders that have items into 'train' and 'test' sets of exact sizes."""
    orders, items = read_tables(
        spark, data_dir, ["shop_orders", "order_items"]
    ).values()
    delivered = delivered_orders(aggregate_per_order(orders, delivery_time())).select(
        "order_id", "delivery_time"
    )
    delivered_with_items = materialize(
        delivered.join(items.select("order_id").distinct(), "order_id")
    )
    return splits.holdout_split(delivered_with_items, "order_id", test_share, seed)


def stratified_split(
    spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Randomly split labelled orders into 'train' and 'test' sets, stratified by ``satisfied``."""
    labels = satisfaction_labels(spark, data_dir).select("order_id", "satisfied")
    return splits.stratified_split(labels, "order_id", "satisfied", test_share, seed)


def assign_folds(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign each labelled order a stratified ``search_fold`` for tuning and an unstratified ``validation_fold``."""
    labels = satisfaction_labels(spark, data_dir).select("order_id", "satisfied")
    with_search_folds = splits.assign_folds(
        labels, "order_id", SEARCH_FOLDS, "satisfied", seed, name="search_fold"
    )
    return splits.assign_folds(
        with_search_folds,
        "order_id",
        VALIDATION_FOLDS,
        seed=seed,
        name="validation_fold",
    )


def impute_medians(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing purchase features for all orders, using the exact medians of delivered orders."""
    return _preprocess_numeric_features(
        MedianImputer(PURCHASE_FEATURES), spark, data_dir, output_dir
    )


def standardize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise purchase features for all orders, using the mean and standard deviation of delivered orders."""
    return _preprocess_numeric_features(
        PopulationScaler(PURCHASE_FEATURES), spark, data_dir, output_dir
    )


def impute_modes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing order status and customer state for all orders, using the modes of delivered orders."""
    orders = _order_categories(spark, data_dir)
    imputer_model = ModeImputer(_TEXT_FEATURES).fit(orders.filter("delivered"))
    _save_preprocessing_model([imputer_model], spark, data_dir, output_dir)
    return imputer_model.transform(orders).withColumnRenamed("delivered", "is_training")


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the one-hot vector size (``width``) and active index (``position``) per order and categorical feature.

    A null position represents an all-zero vector, used for null values and categories unseen in delivered orders.
    """
    orders = _order_categories(spark, data_dir)
    encoder_model = CategoryEncoder(_TEXT_FEATURES).fit(orders.filter("delivered"))
    _save_preprocessing_model([encoder_model], spark, data_dir, output_dir)
    widths = encoder_model.learned["widths"]
    stack_args = [
        arg
        for name in widths
        for arg in (lit(name), name, lit(widths[name]), f"{name}_position")
    ]
    unpivot_expr = stack(lit(len(widths)), *stack_args).alias(
        "column_name", "value", "width", "position"
    )
    return encoder_model.transform(orders).select("order_id", unpivot_expr)


def feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the long-format feature matrix: standardised purchase features, then one-hot encoded customer state."""
    tables = read_tables(spark, data_dir, [*FEATURE_INPUTS, "customers"])
    states = features.order_categories(
        tables["shop_orders"], tables["customers"]
    ).select("order_id", "customer_state")
    orders = materialize(features.purchase_features(tables).join(states, "order_id"))
    preprocessing_model = FeaturePreparation(
        [*PURCHASE_FEATURES, "customer_state"]
    ).fit(delivered_orders(orders))
    _save_preprocessing_model(preprocessing_model.stages, spark, data_dir, output_dir)
    return explode_features(preprocessing_model, orders, "order_id")


def _preprocess_numeric_features(
    estimator: Estimator, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    orders = build_purchase_features(spark, data_dir).select(
        "order_id",
        isnotnull("delivery_time").alias("is_training"),
        *(col(name).cast("double") for name in PURCHASE_FEATURES),
    )
    model = estimator.fit(orders.filter("is_training"))
    _save_preprocessing_model([model], spark, data_dir, output_dir)
    return model.transform(orders)


def _order_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, customers = read_tables(
        spark, data_dir, ["shop_orders", "customers"]
    ).values()
    return materialize(features.order_categories(orders, customers))


def _save_preprocessing_model(
    stages: list[Transformer],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> None:
    folder = resolve_output_folder(
        spark, output_dir, "preparation", apart_from=data_dir
    )
    save_model(PipelineModel(stages), f"{folder}/preparation")
