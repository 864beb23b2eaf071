"""DuckDB SQL equivalents of the sales queries."""

from cartlens.queries.common_sql import WITH_TYPED_TABLES, density, histogram

TRANSLATED_PRODUCTS = f"""{WITH_TYPED_TABLES}
SELECT p.source_row, p.product_id, p.product_category_name, t.product_category_name_english,
    p.* EXCLUDE (source_row, product_id, product_category_name)
FROM typed_products AS p LEFT JOIN category_translation AS t ON p.product_category_name = t.product_category_name"""

PRODUCT_SALES = f"""{WITH_TYPED_TABLES}
SELECT order_id, order_item_id, product_id, price, freight_value, product_category_name,
    product_category_name_english, product_weight_g
FROM typed_order_items
JOIN typed_products USING (product_id)
LEFT JOIN category_translation USING (product_category_name)"""

ORDERS_WITH_ITEMS = f"{WITH_TYPED_TABLES} FROM typed_shop_orders JOIN typed_order_items USING (order_id)"

ORDER_DETAIL = f"""{WITH_TYPED_TABLES}
SELECT order_id, order_purchase_timestamp, order_item_id, product_id, price, freight_value, product_category_name,
    product_weight_g, product_length_cm, product_height_cm, product_width_cm, review_score, review_creation_date
FROM typed_shop_orders
JOIN typed_order_items USING (order_id)
LEFT JOIN typed_products USING (product_id)
LEFT JOIN typed_order_reviews USING (order_id)"""

ORDER_ITEM_TOTALS = f"""{WITH_TYPED_TABLES}
SELECT order_id, coalesce(sum(price), 0) AS price, avg(freight_value) AS freight_value,
    count(order_item_id) AS item_count
FROM typed_order_items GROUP BY order_id"""

PRICE_BY_CATEGORY = f"""
SELECT product_category_name_english,
    row_number() OVER (ORDER BY count(price) DESC, product_category_name_english)::INTEGER AS rank,
    count(price) AS price_count, avg(price) AS mean_price, quantile_cont(price, 0.5) AS median_price,
    min(price) AS min_price, max(price) AS max_price
FROM ({PRODUCT_SALES}) WHERE product_category_name_english IS NOT NULL
GROUP BY product_category_name_english QUALIFY rank <= 15"""

_WITH_SOLD_PRICES = f"""{WITH_TYPED_TABLES},
sold AS (SELECT price AS x FROM typed_order_items JOIN typed_products USING (product_id))"""

PRICE_DISTRIBUTION = f"""{_WITH_SOLD_PRICES}
SELECT *, (SELECT quantile_cont(x, 0.99) FROM sold) AS p99 FROM ({histogram("sold", "50")})"""

PRICE_DENSITY = f"{_WITH_SOLD_PRICES} FROM ({density('sold')})"

CUSTOMERS_AND_SELLERS_BY_STATE = """
SELECT party, state, count(*) AS row_count,
    row_number() OVER (PARTITION BY party ORDER BY count(*) DESC, state)::INTEGER AS rank
FROM (SELECT 'customer' AS party, customer_state AS state FROM customers
    UNION ALL SELECT 'seller', seller_state FROM sellers)
WHERE state IS NOT NULL GROUP BY party, state"""
