"""Pieces shared by the DuckDB statements of the queries' results.

The statements run over the raw tables, registered under their names. They take the most literal way, with full joins
and built-in quantiles, so that they are independent of the plans that they check.
"""

from collections.abc import Iterable, Sequence

from cartlens.sources.schemas import SHOP_SCHEMAS, SOURCE_ROW


def parse_timestamp(text: str) -> str:
    """The time that a text spells exactly, else null."""
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text} AND year({parsed}) > 0 THEN {parsed} END"


def days_between(end: str, start: str) -> str:
    """Elapsed 24-hour periods, rounded down."""
    return f"floor((epoch({end}) - epoch({start})) / 86400)::BIGINT"


def percent(part: str, whole: str) -> str:
    """A percentage, rounded half-even to two decimals."""
    return f"round_even(({part})::DOUBLE * 100 / nullif({whole}, 0) * 100, 0) / 100"


def union_all(selects: Iterable[str]) -> str:
    """The rows of all the statements."""
    return "\nUNION ALL ".join(selects)


def business_columns(*types: str) -> list[tuple[str, str, str]]:
    """Table, column and type of the columns with one of the given types, or of all columns, except ``source_row``."""
    return [
        (table, field.name, field.dataType.simpleString())
        for table, schema in SHOP_SCHEMAS.items()
        for field in schema
        if field.name != SOURCE_ROW
        and (not types or field.dataType.simpleString() in types)
    ]


def correlations(source: str, columns: Sequence[str]) -> str:
    """The correlation matrix of a table's columns."""
    return union_all(
        f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
            CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS r
        FROM {source} WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
        for a in columns
        for b in columns
    )


def histogram(values: str, bins: str) -> str:
    """The equal-width histogram of the column ``x`` of a table. ``bins`` may be an aggregate over it."""
    return f"""
    WITH ends AS (SELECT min(x)::DOUBLE AS least, max(x)::DOUBLE AS most, {bins} AS k FROM {values}),
    layout AS (
        SELECT least - if(least = most, 0.5, 0) AS lo, most + if(least = most, 0.5, 0) AS hi, k
        FROM ends WHERE least IS NOT NULL),
    placed AS (SELECT least(floor((x - lo) * k / (hi - lo)), k - 1) AS bin FROM {values}, layout WHERE x IS NOT NULL)
    SELECT bin::INTEGER AS bin, lo + bin * (hi - lo) / k AS lower_edge, lo + (bin + 1) * (hi - lo) / k AS upper_edge,
        (SELECT count(*) FROM placed WHERE placed.bin = every_bin.bin) AS frequency
    FROM (SELECT *, unnest(range(k)) AS bin FROM layout) AS every_bin"""


def density(values: str) -> str:
    """The Gaussian density of the column ``x`` of a table at 200 points, summed over every value at every point."""
    return f"""
    WITH shape AS (
        SELECT count(x) AS n, min(x)::DOUBLE AS lo, max(x)::DOUBLE AS hi, stddev_samp(x) * pow(count(x), -0.2) AS h
        FROM {values} HAVING min(x) < max(x)),
    grid AS (
        SELECT *, if(point = 199, hi, lo + point * (hi - lo) / 199) AS place
        FROM (SELECT *, unnest(range(200)) AS point FROM shape)),
    sums AS (
        SELECT point, place, h, sum(exp(-pow((place - x) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS height
        FROM grid, {values} GROUP BY point, place, h, n)
    SELECT point::INTEGER AS point, place AS x, h AS bandwidth, if(height < 1e-12, 0, height) AS density FROM sums"""


def _typed_table(table: str) -> str:
    def typed(name: str, data_type: str) -> str:
        # DuckDB would fold isnan() to false from Parquet statistics, which leave NaN out.
        conversions = {
            "timestamp_ntz": parse_timestamp(name),
            "double": f"if(isfinite({name}), {name}, NULL)",
        }
        return f"{conversions.get(data_type, name)} AS {name}"

    columns = ", ".join(
        typed(field.name, field.dataType.simpleString())
        for field in SHOP_SCHEMAS[table]
    )
    return f"typed_{table} AS (SELECT {columns} FROM {table})"


WITH_TYPED_TABLES = f"""
WITH {", ".join(map(_typed_table, SHOP_SCHEMAS))},
order_days AS (
    SELECT *,
        {days_between("order_delivered_customer_date", "order_purchase_timestamp")} AS delivery_time,
        {days_between("order_estimated_delivery_date", "order_purchase_timestamp")} AS estimated_delivery_time,
        {days_between("order_delivered_customer_date", "order_estimated_delivery_date")} AS delivery_delay,
        if(isodow(order_purchase_timestamp) >= 6, 1, 0) AS weekend_purchase
    FROM typed_shop_orders),
first_customers AS (FROM typed_customers QUALIFY source_row = min(source_row) OVER (PARTITION BY customer_id)),
first_sellers AS (FROM typed_sellers QUALIFY source_row = min(source_row) OVER (PARTITION BY seller_id)),
first_translations AS (
    FROM typed_category_translation QUALIFY source_row = min(source_row) OVER (PARTITION BY product_category_name)),
first_products AS (
    SELECT p.source_row, p.product_id, p.product_category_name,
        coalesce(t.product_category_name_english, 'Unknown') AS product_category_name_english,
        p.* EXCLUDE (source_row, product_id, product_category_name)
    FROM (FROM typed_products QUALIFY source_row = min(source_row) OVER (PARTITION BY product_id)) AS p
    LEFT JOIN first_translations AS t ON p.product_category_name = t.product_category_name)"""
