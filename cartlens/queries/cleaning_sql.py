"""DuckDB reference SQL for the cleaning queries."""

from cartlens.queries.common_sql import WITH_TYPED_TABLES, union_all
from cartlens.sources.schemas import PRODUCT_MEASURES, SHOP_TABLES

_IMPUTED_MEASURES = ", ".join(
    f"coalesce({name}, (SELECT quantile_cont({name}, 0.5) FROM first_products)) AS {name}"
    for name in PRODUCT_MEASURES
)

WITH_CLEAN_TABLES = f"""{WITH_TYPED_TABLES},
clean_shop_orders AS (SELECT DISTINCT * FROM typed_shop_orders),
clean_order_items AS (SELECT DISTINCT * FROM typed_order_items),
clean_order_reviews AS (SELECT DISTINCT * FROM typed_order_reviews),
clean_order_payments AS (SELECT DISTINCT * FROM typed_order_payments),
clean_geolocation AS (SELECT DISTINCT * FROM typed_geolocation),
clean_category_translation AS (SELECT DISTINCT * EXCLUDE (source_row) FROM typed_category_translation),
clean_customers AS (FROM first_customers),
clean_sellers AS (FROM first_sellers),
clean_products AS (
    SELECT * REPLACE (coalesce(product_category_name, 'Unknown') AS product_category_name, {_IMPUTED_MEASURES})
    FROM first_products)"""

CLEAN_ORDERS = f"{WITH_CLEAN_TABLES} FROM clean_shop_orders"
CLEAN_REVIEWS = f"{WITH_CLEAN_TABLES} FROM clean_order_reviews"
CLEAN_CUSTOMERS = f"{WITH_CLEAN_TABLES} FROM clean_customers"
CLEAN_SELLERS = f"{WITH_CLEAN_TABLES} FROM clean_sellers"
CLEAN_GEOLOCATION = f"{WITH_CLEAN_TABLES} FROM clean_geolocation"
CLEAN_PRODUCTS = f"{WITH_CLEAN_TABLES} FROM clean_products"

_REMOVED_ROWS = union_all(
    f"""SELECT '{table}' AS table_name, 'duplicates_removed' AS action, '*' AS column_name,
        (SELECT count(*) FROM {table}) - count(*) AS affected_rows, NULL::DOUBLE AS fill_number, NULL AS fill_text
    FROM clean_{table}"""
    for table in SHOP_TABLES
)
_IMPUTED_ROWS = union_all(
    f"""SELECT 'products', 'nulls_filled', '{name}', count(*) - count({name}), quantile_cont({name}, 0.5), NULL
    FROM first_products"""
    for name in PRODUCT_MEASURES
)
CLEANING_AUDIT = f"""{WITH_CLEAN_TABLES}
FROM (
    {_REMOVED_ROWS}
    UNION ALL {_IMPUTED_ROWS}
    UNION ALL SELECT 'products', 'nulls_filled', 'product_category_name',
        count(*) - count(product_category_name), NULL, 'Unknown' FROM first_products
    UNION ALL SELECT 'products', 'untranslated', 'product_category_name_english',
        count(*) FILTER (product_category_name_english = 'Unknown'), NULL, 'Unknown' FROM first_products)
WHERE affected_rows > 0 OR action = 'untranslated'"""

COMPLETE_PRODUCT_MEASURES = f"""{WITH_TYPED_TABLES}
FROM (
    SELECT source_row, product_name_lenght AS product_name_length,
        product_description_lenght AS product_description_length, product_photos_qty,
        product_weight_g, product_length_cm, product_height_cm, product_width_cm
    FROM typed_products)
WHERE COLUMNS(*) IS NOT NULL"""
