"""DuckDB SQL equivalents of the order queries."""

from cartlens.functions.times import WEEKDAY_NAMES
from cartlens.queries.common_sql import (
    WITH_TYPED_TABLES,
    correlations,
    density,
    histogram,
)

ORDER_CALENDAR = f"""{WITH_TYPED_TABLES}
SELECT order_id, year(bought)::INTEGER AS purchase_year, month(bought)::INTEGER AS purchase_month,
    day(bought)::INTEGER AS purchase_day, (isodow(bought) - 1)::INTEGER AS purchase_weekday,
    hour(bought)::INTEGER AS purchase_hour, strftime(bought, '%Y-%m') AS year_month,
    {list(WEEKDAY_NAMES)}[isodow(bought)] AS weekday_name, weekend_purchase
FROM (SELECT *, order_purchase_timestamp AS bought FROM order_days)"""

ORDERS_BY_MONTH = f"""
SELECT year_month, purchase_year, purchase_month, count(*) AS order_count
FROM ({ORDER_CALENDAR}) WHERE year_month IS NOT NULL GROUP BY ALL"""

ORDERS_BY_WEEKDAY = f"""
SELECT number::INTEGER AS purchase_weekday, {list(WEEKDAY_NAMES)}[number + 1] AS weekday_name,
    nullif(count(order_id), 0) AS order_count
FROM range(7) AS week(number) LEFT JOIN ({ORDER_CALENDAR}) AS orders ON orders.purchase_weekday = number
GROUP BY number"""

ORDERS_BY_HOUR = f"""
SELECT purchase_hour, count(*) AS order_count FROM ({ORDER_CALENDAR}) WHERE purchase_hour IS NOT NULL GROUP BY ALL"""

DELIVERY_METRICS = f"""{WITH_TYPED_TABLES}
SELECT order_id, delivery_time, estimated_delivery_time, estimated_delivery_time - delivery_time AS delivery_diff,
    delivery_delay, coalesce(delivery_time >= 0 AND estimated_delivery_time IS NOT NULL, false) AS valid_delivery
FROM order_days"""

VALID_DELIVERIES = (
    f"SELECT * EXCLUDE (valid_delivery) FROM ({DELIVERY_METRICS}) WHERE valid_delivery"
)

_WITH_VALID_DAYS = (
    f"WITH valid_days AS (SELECT delivery_time::DOUBLE AS x FROM ({VALID_DELIVERIES}))"
)

DELIVERY_TIME_DISTRIBUTION = f"""{_WITH_VALID_DAYS}
SELECT *, (SELECT quantile_cont(x, 0.5) FROM valid_days) AS median_days FROM ({histogram("valid_days", "30")})"""

DELIVERY_TIME_DENSITY = f"{_WITH_VALID_DAYS} FROM ({density('valid_days')})"

ESTIMATED_VS_ACTUAL = f"""
SELECT estimated_delivery_time, delivery_time, count(*) AS order_count,
    min(least(estimated_delivery_time, delivery_time)) OVER () AS axis_min,
    max(greatest(estimated_delivery_time, delivery_time)) OVER () AS axis_max
FROM ({VALID_DELIVERIES}) GROUP BY estimated_delivery_time, delivery_time"""

DELIVERY_ESTIMATE_METRICS = f"""{WITH_TYPED_TABLES},
cases AS (
    SELECT DISTINCT order_id, delivery_time AS actual, delivery_time - estimated_delivery_time AS miss
    FROM order_days WHERE miss IS NOT NULL)
SELECT count(*) AS order_count, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
    CASE WHEN min(actual) < max(actual) THEN 1 - avg(miss * miss) / var_pop(actual) END AS r2
FROM cases"""

DELIVERY_CORRELATIONS = f"""{WITH_TYPED_TABLES},
sold AS (FROM order_days JOIN typed_order_items USING (order_id))
{correlations("sold", ["delivery_time", "price", "freight_value", "weekend_purchase"])}"""
