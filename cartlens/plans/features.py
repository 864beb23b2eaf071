"""One modelling row per order.

The features are defined over the full join of orders, items, products and reviews, in which every repeated row
multiplies the others. That join is never built. Each table is reduced to sums and counts per key, and the
multiplication is done on the counts, so the work stays linear however often one order or product repeats.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    try_divide,
    when,
)

from cartlens.concurrency import run_concurrently
from cartlens.operators.cleaning import dedup_rows, fill_median
from cartlens.operators.distributions import Distribution
from cartlens.operators.joins import balanced_join
from cartlens.operators.stacking import session_of, union_all
from cartlens.plans.cleaning import clean_products, remove_repeats
from cartlens.plans.delivery import (
    COPIES,
    delivery_time,
    estimated_delivery_time,
    per_order,
)
from cartlens.plans.satisfaction import SATISFIED_SCORE, days_to_review, satisfied
from cartlens.sources.catalog import Tables
from cartlens.sources.schemas import (
    DELIVERED,
    PRODUCT_SIZES,
    PROMISED,
    PURCHASED,
    REVIEWED,
    SOURCE_ROW,
)
from cartlens.sources.storage import materialize

FEATURE_INPUTS = {
    "shop_orders": ("order_id", PURCHASED, DELIVERED, PROMISED),
    "order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "price",
        "freight_value",
    ),
    "products": ("product_id", *PRODUCT_SIZES),
    "order_reviews": ("order_id", "review_score", REVIEWED),
}
"""The tables that the features come from, and the columns needed in each."""

PURCHASE_FEATURES = (
    "estimated_delivery_time",
    "price",
    "freight_value",
    *PRODUCT_SIZES,
    "items_count",
)
"""The features known at purchase. A forecast may use no others: ``delivery_diff`` reveals the delivery time."""

REVIEW_FEATURES = ("review_score", "review_delay")
REVIEW_TOTALS = ("review_rows", "score_sum", "score_count", "delay_sum", "delay_count")


def order_features(
    tables: Tables, *, fan_out: bool = True, fill_reviews: bool = True
) -> DataFrame:
    """The stored features of every order that has items, from raw or from cleaned tables.

    Args:
        fan_out: whether each further review of an order counts its ``price`` and ``items_count`` once more, as it
            does in the full join.
        fill_reviews: whether orders without a review score or delay get the median over all orders.
    """
    features = materialize(features_from_totals(order_totals(tables), fan_out=fan_out))
    return fill_median(features, REVIEW_FEATURES) if fill_reviews else features


def purchase_features(tables: Tables) -> DataFrame:
    """Of :func:`order_features`, only ``delivery_time`` and the ``PURCHASE_FEATURES``. Reviews are merely counted."""
    orders = per_order(
        tables["shop_orders"], delivery_time(), estimated_delivery_time()
    )
    reviews = (
        tables["order_reviews"].groupBy("order_id").agg(count("*").alias("review_rows"))
    )
    baskets = basket_features(tables["order_items"], tables["products"])
    totals = _multiplied(
        orders.join(reviews, "order_id", "left").join(baskets, "order_id"), fan_out=True
    )
    return totals.select("order_id", "delivery_time", *PURCHASE_FEATURES)


def cleaned_order_features(raw: Tables) -> DataFrame:
    """The unfilled features of raw tables after cleaning. Neither repeats nor further reviews inflate totals."""
    orders = _order_days(raw["shop_orders"]).withColumn(COPIES, lit(1))
    reviews = raw["order_reviews"]
    reviewed = with_review_totals(orders, dedup_rows(reviews), review_keys=reviews)
    totals = reviewed.join(
        cleaned_basket_features(raw["order_items"], raw["products"]), "order_id"
    )
    return features_from_totals(totals, fan_out=False)


def order_totals(tables: Tables) -> DataFrame:
    """For every order that has items: its purchase time, days, copies, review totals and basket features."""
    reviewed, baskets = run_concurrently(
        session_of(tables),
        lambda: with_review_totals(
            _order_days(tables["shop_orders"]), tables["order_reviews"]
        ),
        lambda: basket_features(tables["order_items"], tables["products"]),
    )
    return reviewed.join(baskets, "order_id")


def cleaned_basket_features(items: DataFrame, products: DataFrame) -> DataFrame:
    """The :func:`basket_features` of the distinct items and the cleaned products."""
    sizes = products.select(
        *(
            name
            for name in (SOURCE_ROW, *FEATURE_INPUTS["products"])
            if name in products.columns
        )
    )
    return basket_features(
        dedup_rows(items), clean_products(sizes, translations=None), item_keys=items
    )


def basket_features(
    items: DataFrame, products: DataFrame, item_keys: DataFrame | None = None
) -> DataFrame:
    """Per order: total price, item count, and mean freight and sizes. An item counts once per matching product row.

    Args:
        item_keys: a table that is cheaper to search for best-selling products than ``items``.
    """
    catalogue = products.groupBy("product_id").agg(
        count("*").alias("matches"),
        *(F.sum(size).alias(f"{size}_sum") for size in PRODUCT_SIZES),
        *(count(size).alias(f"{size}_count") for size in PRODUCT_SIZES),
    )
    items = items.select(*FEATURE_INPUTS["order_items"])
    sold = balanced_join(
        items, catalogue, "product_id", "left", unique="right", left_keys=item_keys
    )
    weight = coalesce("matches", lit(1))

    def weighted_count(column: str) -> Column:
        return F.sum(when(isnotnull(column), weight).otherwise(0))

    return sold.groupBy("order_id").agg(
        coalesce(F.sum(col("price") * weight), lit(0.0)).alias("price"),
        try_divide(
            F.sum(col("freight_value") * weight), weighted_count("freight_value")
        ).alias("freight_value"),
        *(
            try_divide(F.sum(f"{size}_sum"), F.sum(f"{size}_count")).alias(size)
            for size in PRODUCT_SIZES
        ),
        weighted_count("order_item_id").alias("items_count"),
    )


def with_review_totals(
    orders: DataFrame,
    reviews: DataFrame,
    how: Literal["left", "inner"] = "left",
    review_keys: DataFrame | None = None,
) -> DataFrame:
    """Add the ``REVIEW_TOTALS`` of ``reviews`` to a table that has one row per order and its purchase time.

    Unlike means, these sums and counts can be added up over batches of reviews. An inner join leaves out the orders
    without reviews. ``review_keys`` is a table that is cheaper to search for much-reviewed orders than ``reviews``.
    """
    reviews = reviews.select(
        *FEATURE_INPUTS["order_reviews"], lit(True).alias("is_review")
    )
    joined = balanced_join(
        orders, reviews, "order_id", how, unique="left", right_keys=review_keys
    )
    delays = joined.select("*", days_to_review())
    return delays.groupBy(*orders.columns).agg(
        count("is_review").alias("review_rows"),
        coalesce(F.sum("review_score"), lit(0)).alias("score_sum"),
        count("review_score").alias("score_count"),
        coalesce(F.sum("days_to_review"), lit(0)).alias("delay_sum"),
        count("days_to_review").alias("delay_count"),
    )


def features_from_totals(
    totals: DataFrame, *further_columns: Column | str, fan_out: bool = True
) -> DataFrame:
    """The unfilled features that the rows of :func:`order_totals` stand for."""
    return _multiplied(totals, fan_out).select(
        "order_id",
        "delivery_time",
        "estimated_delivery_time",
        (col("estimated_delivery_time") - col("delivery_time")).alias("delivery_diff"),
        try_divide("score_sum", "score_count").alias("review_score"),
        try_divide("delay_sum", "delay_count").alias("review_delay"),
        "price",
        "freight_value",
        *PRODUCT_SIZES,
        "items_count",
        *further_columns,
    )


def satisfaction_labels(
    features: DataFrame, threshold: float = SATISFIED_SCORE
) -> DataFrame:
    """Classifier input: the orders that have a score, with ``satisfied`` in its place."""
    return (
        features.filter(col("review_score").isNotNull())
        .select("*", satisfied(threshold))
        .drop("review_score")
    )


def feature_histograms(features: DataFrame, delivery_bins: int = 50) -> DataFrame:
    """Histograms of the two modelling targets. The review score gets as many bins as it has values."""
    return union_all(
        Distribution(features, name)
        .histogram(bins)
        .select(lit(name).alias("column_name"), "*")
        for name, bins in (("delivery_time", delivery_bins), ("review_score", None))
    )


def order_categories(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The text features of each order, ``order_status`` and ``customer_state``, and whether it was ``delivered``."""
    delivered = isnotnull(DELIVERED).alias("delivered")
    facts = dedup_rows(
        orders.select("order_id", "customer_id", "order_status", delivered)
    )
    states = remove_repeats(
        customers.select(SOURCE_ROW, "customer_id", "customer_state"), "customers"
    )
    located = balanced_join(
        facts, states, "customer_id", "left", unique="right", left_keys=orders
    )
    return located.select("order_id", "delivered", "order_status", "customer_state")


def _order_days(orders: DataFrame) -> DataFrame:
    return per_order(orders, PURCHASED, delivery_time(), estimated_delivery_time())


def _multiplied(totals: DataFrame, fan_out: bool) -> DataFrame:
    """Count an order's basket once per copy of its row and, with ``fan_out``, per review."""
    repeats = col(COPIES) * greatest("review_rows", lit(1)) if fan_out else col(COPIES)
    return totals.withColumns(
        {name: col(name) * repeats for name in ("price", "items_count")}
    )
