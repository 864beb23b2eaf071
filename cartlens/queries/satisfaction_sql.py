"""DuckDB SQL equivalents of the satisfaction queries."""

from cartlens.queries.common_sql import WITH_TYPED_TABLES, correlations, days_between
from cartlens.queries.sales_sql import ORDER_ITEM_TOTALS


def _box_statistics(points: str) -> str:
    """Build SQL for box plot statistics of column ``x`` in the ``points`` query, grouped by ``review_score``."""
    return f"""
    WITH points AS (SELECT review_score, x::DOUBLE AS x FROM ({points}) WHERE review_score + x IS NOT NULL),
    boxes AS (
        SELECT review_score, count(*) AS value_count,
            quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
        FROM points GROUP BY review_score)
    SELECT review_score, value_count, q1, median, q3, least(q1, min(x) FILTER (inside)) AS whisker_low,
        greatest(q3, max(x) FILTER (inside)) AS whisker_high, count(*) FILTER (NOT inside) AS outlier_count
    FROM (
        SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM points JOIN boxes USING (review_score))
    GROUP BY review_score, value_count, q1, median, q3"""


REVIEW_SCORE_COUNTS = """
SELECT review_score, count(*) AS review_count FROM order_reviews WHERE review_score IS NOT NULL GROUP BY ALL"""

ORDERS_WITH_REVIEWS = f"{WITH_TYPED_TABLES} FROM typed_shop_orders JOIN typed_order_reviews USING (order_id)"

REVIEW_LAG_BY_SCORE = _box_statistics(
    f"SELECT review_score, {days_between('review_creation_date', 'order_purchase_timestamp')} AS x FROM ({ORDERS_WITH_REVIEWS})"
)

_SERVICE_MEASURES = (
    "review_score",
    "delivery_time",
    "delivery_delay",
    "price",
    "freight_value",
    "item_count",
)

ORDER_SATISFACTION = f"""{WITH_TYPED_TABLES}
FROM (
    SELECT order_id, {", ".join(_SERVICE_MEASURES)}
    FROM order_days JOIN typed_order_reviews USING (order_id) JOIN ({ORDER_ITEM_TOTALS}) USING (order_id))
WHERE COLUMNS(*) IS NOT NULL"""

SATISFACTION_CORRELATIONS = (
    f"WITH served AS ({ORDER_SATISFACTION}) {correlations('served', _SERVICE_MEASURES)}"
)

DELIVERY_DELAY_BY_SCORE = _box_statistics(
    f"SELECT review_score, delivery_delay AS x FROM ({ORDER_SATISFACTION})"
)

_WITH_BASELINE_PREDICTIONS = f"""{WITH_TYPED_TABLES},
cases AS (
    SELECT review_score >= 4 AS satisfied, delivery_delay <= 0 AS on_time,
        epoch(order_estimated_delivery_date) - epoch(order_delivered_customer_date) AS earliness
    FROM (SELECT DISTINCT * FROM order_days) JOIN typed_order_reviews USING (order_id)
    WHERE review_score IS NOT NULL AND delivery_delay IS NOT NULL)"""

ON_TIME_RULE_METRICS = f"""{_WITH_BASELINE_PREDICTIONS}
SELECT count(*) FILTER (satisfied AND on_time) AS tp, count(*) FILTER (NOT satisfied AND on_time) AS fp,
    count(*) FILTER (satisfied AND NOT on_time) AS fn, count(*) FILTER (NOT satisfied AND NOT on_time) AS tn,
    (tp + tn) / greatest(count(*), 1) AS accuracy, tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM cases"""

ON_TIME_RULE_CLASS_REPORT = f"""
WITH confusion AS ({ON_TIME_RULE_METRICS}),
classes AS (
    SELECT '1' AS entry, precision, recall, f1, tp + fn AS support FROM confusion
    UNION ALL SELECT '0', tn / greatest(tn + fn, 1), tn / greatest(tn + fp, 1), 2 * tn / greatest(2 * tn + fp + fn, 1),
        tn + fp FROM confusion),
entries AS (
    FROM classes
    UNION ALL SELECT 'accuracy', NULL, NULL, accuracy, tp + fp + fn + tn FROM confusion
    UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM classes
    UNION ALL SELECT 'weighted avg', sum(precision * support) / greatest(sum(support), 1),
        sum(recall * support) / greatest(sum(support), 1), sum(f1 * support) / greatest(sum(support), 1), sum(support)
    FROM classes)
SELECT entry, round_even(precision * 10000, 0) / 10000 AS precision, round_even(recall * 10000, 0) / 10000 AS recall,
    round_even(f1 * 10000, 0) / 10000 AS f1, support::BIGINT AS support
FROM entries"""

EARLINESS_ROC_AUC = f"""{_WITH_BASELINE_PREDICTIONS},
ranked AS (
    SELECT satisfied, rank() OVER (ORDER BY earliness) + (count(*) OVER (PARTITION BY earliness) - 1) / 2 AS mid_rank
    FROM cases)
SELECT count(*) FILTER (satisfied) AS positives, count(*) FILTER (NOT satisfied) AS negatives,
    (sum(mid_rank) FILTER (satisfied) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM ranked"""
