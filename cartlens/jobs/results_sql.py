"""DuckDB SQL equivalents of the cleaning and feature job results, computed from the raw tables."""

from cartlens.queries.cleaning_sql import WITH_CLEAN_TABLES
from cartlens.queries.common_sql import business_columns, days_between, union_all
from cartlens.queries.features_sql import WITH_FEATURES
from cartlens.sources.schemas import ENGLISH_CATEGORY, SHOP_TABLES


def _build_table_summary_sql(table: str) -> str:
    columns = [
        column for table_name, column, _ in business_columns() if table_name == table
    ]
    if table == "products":
        columns.append(ENGLISH_CATEGORY)
    null_cells = " + ".join(f"count(*) - count({column})" for column in columns)
    return f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_read, count(*) AS row_count,
        {len(columns)} AS column_count, {null_cells} AS null_cells, 'written' AS status
    FROM clean_{table}"""


CLEANING_SUMMARY = WITH_CLEAN_TABLES + union_all(
    _build_table_summary_sql(table)
    for table in SHOP_TABLES
    if table != "category_translation"
)

ORDER_FEATURES = f"{WITH_FEATURES} FROM features"

REFRESHED_ORDER_FEATURES = f"""{WITH_FEATURES}
SELECT *, EXISTS (
    FROM typed_order_reviews AS late
    WHERE late.order_id = features.order_id AND (review_answer_timestamp < TIMESTAMP '2022-10-01') IS NOT TRUE
) AS revised
FROM features"""

CLEANED_ORDER_FEATURES = f"""{WITH_CLEAN_TABLES},
baskets AS (
    SELECT order_id, coalesce(sum(price), 0) AS price, avg(freight_value) AS freight_value,
        avg(product_weight_g) AS product_weight_g, avg(product_length_cm) AS product_length_cm,
        avg(product_height_cm) AS product_height_cm, avg(product_width_cm) AS product_width_cm,
        count(order_item_id) AS items_count
    FROM clean_order_items LEFT JOIN clean_products USING (product_id) GROUP BY order_id),
reviewed AS (
    SELECT order_id, delivery_time, estimated_delivery_time, estimated_delivery_time - delivery_time AS delivery_diff,
        avg(review_score) AS review_score,
        avg({days_between("review_creation_date", "order_purchase_timestamp")}) AS review_delay
    FROM (SELECT DISTINCT * FROM order_days) LEFT JOIN clean_order_reviews USING (order_id) GROUP BY ALL)
FROM reviewed JOIN baskets USING (order_id)"""
