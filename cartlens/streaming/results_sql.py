"""DuckDB reference queries over the raw tables for the streaming jobs' results once all input is processed."""

from cartlens.queries.common_sql import WITH_TYPED_TABLES, days_between, union_all

DISTINCT_ORDERS_BY_MONTH = f"""{WITH_TYPED_TABLES}
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month, count(DISTINCT order_id) AS order_count
FROM typed_shop_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL"""

ITEM_PROFILE = WITH_TYPED_TABLES + union_all(f"""
    SELECT '{name}' AS column_name, count({name}) AS value_count, count(*) - count({name}) AS null_count,
        avg({name}) AS mean, stddev_samp({name}) AS std,
        min({name})::DOUBLE AS min_value, max({name})::DOUBLE AS max_value
    FROM typed_order_items""" for name in ("order_item_id", "price", "freight_value"))

DISTINCT_REVIEWS = f"{WITH_TYPED_TABLES} SELECT DISTINCT * FROM typed_order_reviews"

PRODUCT_CATALOGUE = f"""{WITH_TYPED_TABLES}
SELECT *, (SELECT count(*) FROM products WHERE product_id IS NOT DISTINCT FROM first_products.product_id) AS rows_seen
FROM first_products"""

REVIEW_LAGS = f"""{WITH_TYPED_TABLES}
SELECT review_id, order_id, review_score,
    {days_between("review_creation_date", "order_purchase_timestamp")} AS days_to_review, delivery_delay
FROM typed_order_reviews JOIN (SELECT DISTINCT * FROM order_days) USING (order_id)"""
