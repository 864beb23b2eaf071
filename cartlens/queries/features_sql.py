"""DuckDB SQL equivalents of the order feature and preprocessing queries."""

from cartlens.plans.features import PURCHASE_FEATURES
from cartlens.queries.common_sql import (
    WITH_TYPED_TABLES,
    days_between,
    histogram,
    union_all,
)

WITH_FEATURES = f"""{WITH_TYPED_TABLES},
unfilled AS (
    SELECT order_id, min(delivery_time) AS delivery_time, min(estimated_delivery_time) AS estimated_delivery_time,
        min(estimated_delivery_time - delivery_time) AS delivery_diff, avg(review_score) AS review_score,
        avg({days_between("review_creation_date", "order_purchase_timestamp")}) AS review_delay,
        coalesce(sum(price), 0) AS price, avg(freight_value) AS freight_value,
        avg(product_weight_g) AS product_weight_g, avg(product_length_cm) AS product_length_cm,
        avg(product_height_cm) AS product_height_cm, avg(product_width_cm) AS product_width_cm,
        count(order_item_id) AS items_count
    FROM order_days
    JOIN typed_order_items USING (order_id)
    LEFT JOIN typed_products USING (product_id)
    LEFT JOIN typed_order_reviews USING (order_id)
    GROUP BY order_id),
features AS (
    SELECT * REPLACE (
        coalesce(review_score, quantile_cont(review_score, 0.5) OVER ()) AS review_score,
        coalesce(review_delay, quantile_cont(review_delay, 0.5) OVER ()) AS review_delay)
    FROM unfilled),
categories AS (
    SELECT DISTINCT order_id, order_delivered_customer_date IS NOT NULL AS is_training, order_status, customer_state
    FROM typed_shop_orders LEFT JOIN first_customers USING (customer_id))"""

_TRAINING_WINDOW = "FILTER (delivery_time IS NOT NULL) OVER ()"


def _impute_median(name: str) -> str:
    return f"coalesce({name}, quantile_cont({name}::DOUBLE, 0.5) {_TRAINING_WINDOW})"


def _standardize(name: str) -> str:
    scale = f"if(min({name}) {_TRAINING_WINDOW} = max({name}) {_TRAINING_WINDOW}, 1, stddev_pop({name}) {_TRAINING_WINDOW})"
    return f"({name} - avg({name}) {_TRAINING_WINDOW}) / {scale}"


def _mode(name: str, training_rows: str) -> str:
    return f"""(
        SELECT {name} FROM {training_rows} AND {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


def _category_indices(name: str, training_rows: str) -> str:
    return f"""(
        SELECT {name}, row_number() OVER (ORDER BY {name}) - 1 AS position
        FROM {training_rows} AND {name} IS NOT NULL GROUP BY {name})"""


SATISFACTION_LABELS = f"""{WITH_FEATURES}
SELECT * EXCLUDE (review_score), (review_score >= 4)::INTEGER AS satisfied
FROM features WHERE review_score IS NOT NULL"""

FEATURE_HISTOGRAMS = f"""{WITH_FEATURES},
delivery_times AS (SELECT delivery_time AS x FROM features),
review_scores AS (SELECT review_score AS x FROM features)
SELECT 'delivery_time' AS column_name, * FROM ({histogram("delivery_times", "50")})
UNION ALL SELECT 'review_score', * FROM ({histogram("review_scores", "count(DISTINCT x)")})"""

MEDIAN_IMPUTED_FEATURES = f"""{WITH_FEATURES}
SELECT order_id, delivery_time IS NOT NULL AS is_training,
    {", ".join(f"{_impute_median(name)} AS {name}" for name in PURCHASE_FEATURES)}
FROM features"""

STANDARDIZED_FEATURES = f"""{WITH_FEATURES}
SELECT order_id, delivery_time IS NOT NULL AS is_training,
    {", ".join(f"{_standardize(name)} AS {name}" for name in PURCHASE_FEATURES)}
FROM features"""

_TRAINING_ORDERS = "categories WHERE is_training"

MODE_IMPUTED_CATEGORIES = f"""{WITH_FEATURES}
SELECT order_id, is_training, coalesce(order_status, {_mode("order_status", _TRAINING_ORDERS)}) AS order_status,
    coalesce(customer_state, {_mode("customer_state", _TRAINING_ORDERS)}) AS customer_state
FROM categories"""

ONE_HOT_POSITIONS = WITH_FEATURES + union_all(
    f"""
    SELECT order_id, '{name}' AS column_name, {name} AS value,
        (SELECT count(*) FROM {_category_indices(name, _TRAINING_ORDERS)})::INTEGER AS width, position::INTEGER AS position
    FROM categories LEFT JOIN {_category_indices(name, _TRAINING_ORDERS)} USING ({name})"""
    for name in ("order_status", "customer_state")
)

_NUMERIC_ENTRIES = union_all(
    f"""SELECT order_id, {position} AS position, '{name}' AS feature, coalesce({_standardize(name)}, {name}) AS value
    FROM filled"""
    for position, name in enumerate(PURCHASE_FEATURES)
)
_TRAINING_ORDERS_WITH_CATEGORIES = "located WHERE delivery_time IS NOT NULL"

FEATURE_MATRIX = f"""{WITH_FEATURES},
located AS (FROM features JOIN categories USING (order_id)),
filled AS (
    SELECT order_id, delivery_time,
        coalesce(customer_state, {_mode("customer_state", _TRAINING_ORDERS_WITH_CATEGORIES)}) AS customer_state,
        {", ".join(f"coalesce({_impute_median(name)}, 0) AS {name}" for name in PURCHASE_FEATURES)}
    FROM located)
{_NUMERIC_ENTRIES}
UNION ALL SELECT order_id, (position + {len(PURCHASE_FEATURES)})::INTEGER, 'customer_state=' || customer_state, 1
FROM filled JOIN {_category_indices("customer_state", _TRAINING_ORDERS_WITH_CATEGORIES)} USING (customer_state)"""
