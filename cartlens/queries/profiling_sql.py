"""DuckDB SQL equivalents of the profiling queries."""

from cartlens.queries.common_sql import (
    WITH_TYPED_TABLES,
    business_columns,
    correlations,
    density,
    histogram,
    percent,
    union_all,
)
from cartlens.sources.schemas import (
    PRODUCT_MEASURES,
    SHOP_SCHEMAS,
    SHOP_TABLES,
    SOURCE_ROW,
)

_QUARTILES = "quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3"
_IQR_BOUNDS = "q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound"
_AUTO_BINS = """if(min(x) = max(x), 1, ceil(greatest(log2(greatest(count(x), 1)) + 1, least(2 * sqrt(count(x)),
    (max(x) - min(x)) * pow(count(x), 1 / 3) / (2 * nullif(quantile_cont(x, 0.75) - quantile_cont(x, 0.25), 0))
))))::BIGINT"""


def _per_numeric_column(query: str) -> str:
    """Build SQL that runs ``query`` on each numeric column, exposed as ``numbers(x)``, and unions the results."""
    return WITH_TYPED_TABLES + union_all(
        f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, *
        FROM (WITH numbers AS (SELECT {column}::DOUBLE AS x FROM typed_{table}) FROM ({query}))"""
        for table, column, _ in business_columns("bigint", "double")
    )


def _business_column_names(table: str) -> list[str]:
    return [name for name in SHOP_SCHEMAS[table].names if name != SOURCE_ROW]


QUALITY_REPORT = WITH_TYPED_TABLES + union_all(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type.removesuffix("_ntz")}' AS data_type,
        count(*) AS row_count, {len(_business_column_names(table))} AS column_count, count(DISTINCT {column}) AS distinct_count,
        count(*) - count({column}) AS null_count, {percent("null_count", "row_count")} AS null_percent
    FROM typed_{table}""" for table, column, data_type in business_columns())

TABLE_SHAPES = f"SELECT table_name, column_name, data_type, row_count, column_count FROM ({QUALITY_REPORT})"

DISTINCT_COUNTS = (
    f"SELECT table_name, column_name, distinct_count FROM ({QUALITY_REPORT})"
)

MISSING_REPORT = f"""
SELECT table_name, column_name, null_count, null_percent FROM ({QUALITY_REPORT}) WHERE null_count > 0"""

DUPLICATE_REPORT = WITH_TYPED_TABLES + union_all(f"""
    SELECT *, {percent("duplicate_rows", "row_count")} AS duplicate_percent FROM (
        SELECT '{table}' AS table_name, count(*) AS row_count,
            count(*) - count(DISTINCT row({", ".join(_business_column_names(table))})) AS duplicate_rows
        FROM typed_{table})""" for table in SHOP_TABLES)

MISSING_MATRIX = WITH_TYPED_TABLES + union_all(
    f"""
    SELECT '{table}' AS table_name, band::INTEGER AS band, '{column}' AS column_name, count(*) AS band_rows,
        count(*) - count({column}) AS null_rows, null_rows / band_rows AS null_share
    FROM (SELECT *, 100 * (row_number() OVER (ORDER BY source_row) - 1) // count(*) OVER () AS band FROM typed_{table})
    GROUP BY band"""
    for table, column, _ in business_columns()
    if SOURCE_ROW in SHOP_SCHEMAS[table].names
)

DESCRIBE_NUMERIC = _per_numeric_column(f"""
    SELECT count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
        max(x) AS max_value, {percent("stddev_samp(x)", "avg(x)")} AS cv_percent
    FROM numbers""")

OUTLIER_REPORT = _per_numeric_column(f"""
    SELECT count(*) FILTER (x < lower_bound - 1e-9 OR x > upper_bound + 1e-9) AS outlier_count,
        {percent("outlier_count", "count(*)")} AS outlier_percent,
        min(x) AS min_value, max(x) AS max_value, iqr, lower_bound, upper_bound
    FROM numbers, (SELECT {_QUARTILES}, q3 - q1 AS iqr, {_IQR_BOUNDS} FROM numbers)
    GROUP BY iqr, lower_bound, upper_bound HAVING outlier_count > 0""")

AUTO_HISTOGRAMS = _per_numeric_column(histogram("numbers", _AUTO_BINS))

DENSITY_CURVES = _per_numeric_column(density("numbers"))

MONEY_QUANTILES = WITH_TYPED_TABLES + union_all(
    f"""
    SELECT '{column}' AS column_name, {percentile} AS percentile, count({column}) AS value_count,
        quantile_cont({column}, {percentile / 100}) AS quantile
    FROM typed_{table}"""
    for table, columns in {
        "order_items": ["price", "freight_value"],
        "order_payments": ["payment_value"],
    }.items()
    for column in columns
    for percentile in (25, 50, 75, 99)
)

PRICE_OUTLIER_ROWS = f"""{WITH_TYPED_TABLES}
SELECT order_id, order_item_id, product_id, price, lower_bound, upper_bound
FROM typed_order_items, (SELECT {_QUARTILES}, {_IQR_BOUNDS} FROM (SELECT price AS x FROM typed_order_items))
WHERE price < lower_bound - 1e-9 OR price > upper_bound + 1e-9"""

VALUE_COUNTS = WITH_TYPED_TABLES + union_all(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, count(*) AS frequency,
        {percent("count(*)", f"(SELECT count(*) FROM {table})")} AS percent
    FROM typed_{table} WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table, column, _ in business_columns("string")
)

TOP_VALUES = f"""
SELECT table_name, column_name,
    row_number() OVER (PARTITION BY table_name, column_name ORDER BY frequency DESC, value)::INTEGER AS rank,
    value, frequency, percent
FROM ({VALUE_COUNTS}) QUALIFY rank <= 10"""

PRODUCT_CORRELATIONS = (
    f"{WITH_TYPED_TABLES} {correlations('typed_products', PRODUCT_MEASURES)}"
)

RANKED_PRODUCT_CORRELATIONS = f"""
WITH upper_half AS (FROM ({PRODUCT_CORRELATIONS}) WHERE column_a < column_b AND round(r, 9) < 1),
pairs AS (SELECT column_a, column_b, r FROM upper_half UNION ALL SELECT column_b, column_a, r FROM upper_half)
SELECT side, row_number() OVER (PARTITION BY side ORDER BY r * direction, column_a, column_b)::INTEGER AS rank,
    column_a, column_b, r
FROM pairs, (VALUES ('highest', -1), ('lowest', 1)) AS sides(side, direction) QUALIFY rank <= 10"""
