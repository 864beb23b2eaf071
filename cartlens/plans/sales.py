"""Sales analysis by product, price, seller and customer. Inputs are not deduplicated, so joins can fan out."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    try_divide,
    when,
)

from cartlens.operators.cleaning import drop_missing
from cartlens.operators.columns import project
from cartlens.operators.distributions import Distribution
from cartlens.operators.joins import skew_join
from cartlens.operators.order_statistics import OrderStatistics
from cartlens.operators.ranking import top_k
from cartlens.sources.local import local_table
from cartlens.sources.schemas import (
    CATEGORY,
    ENGLISH_CATEGORY,
    PRODUCT_SIZES,
    PURCHASE_TIMESTAMP,
    REVIEW_DATE,
)
from cartlens.sources.storage import materialize

_ITEM_COLUMNS = ("order_item_id", "product_id", "price", "freight_value")


def translate_categories(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Add each product's English category, or null if unmatched. Duplicate translations produce one row each."""
    translated = skew_join(
        products, translations.select(CATEGORY, ENGLISH_CATEGORY), CATEGORY, "left"
    )
    columns = products.columns
    insert_index = columns.index(CATEGORY) + 1
    output_columns = [
        *columns[:insert_index],
        ENGLISH_CATEGORY,
        *columns[insert_index:],
    ]
    return project(translated, keep=output_columns)


def orders_with_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Inner join orders to their items, dropping orders without items."""
    return skew_join(orders, items, "order_id")


def product_sales(
    items: DataFrame, products: DataFrame, translations: DataFrame
) -> DataFrame:
    """Enrich order items with product categories and weight, dropping items with no matching product."""
    translated_products = translate_categories(
        products.select("product_id", CATEGORY, "product_weight_g"), translations
    )
    sales = skew_join(
        items.select("order_id", *_ITEM_COLUMNS), translated_products, "product_id"
    )
    return sales.select(
        "order_id", *_ITEM_COLUMNS, CATEGORY, ENGLISH_CATEGORY, "product_weight_g"
    )


def order_detail(
    orders: DataFrame, items: DataFrame, products: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Denormalize to one row per order, item, product and review. Missing products or reviews produce nulls."""
    orders = orders.select("order_id", PURCHASE_TIMESTAMP)
    items = items.select("order_id", *_ITEM_COLUMNS)
    products = products.select("product_id", CATEGORY, *PRODUCT_SIZES)
    reviews = reviews.select("order_id", "review_score", REVIEW_DATE)
    # Join products first so that both joins on order_id can share one shuffle.
    with_products = skew_join(items, products, "product_id", "left")
    with_orders = skew_join(with_products, orders, "order_id", left_keys=items)
    order_ids = items.select("order_id").union(orders.select("order_id"))
    with_reviews = skew_join(
        with_orders, reviews, "order_id", "left", left_keys=order_ids
    )
    return with_reviews.select(
        "order_id",
        PURCHASE_TIMESTAMP,
        *_ITEM_COLUMNS,
        CATEGORY,
        *PRODUCT_SIZES,
        "review_score",
        REVIEW_DATE,
    )


def order_item_totals(items: DataFrame) -> DataFrame:
    """Compute the total price, mean freight and count of non-null ``order_item_id`` values per order."""
    return items.groupBy("order_id").agg(
        coalesce(F.sum("price"), lit(0.0)).alias("price"),
        avg("freight_value").alias("freight_value"),
        count("order_item_id").alias("item_count"),
    )


def price_by_category(
    items: DataFrame, products: DataFrame, translations: DataFrame, k: int = 15
) -> DataFrame:
    """Compute the price count, mean, exact median, min and max for the top ``k`` English categories by items sold."""
    value, weight = col("value"), col("weight")
    translated_products = translate_categories(
        products.select("product_id", CATEGORY), translations
    )
    match_counts = (
        drop_missing(translated_products)
        .groupBy("product_id", ENGLISH_CATEGORY)
        .agg(count("*").alias("matches"))
    )
    prices = materialize(
        skew_join(
            items.select("product_id", "price"),
            match_counts,
            "product_id",
            unique="right",
        )
        .groupBy(col(ENGLISH_CATEGORY).alias("series"), col("price").alias("value"))
        .agg(
            F.sum(when(col("price").isNotNull(), col("matches")).otherwise(0)).alias(
                "weight"
            )
        )
    )
    category_stats = prices.groupBy("series").agg(
        F.sum(weight).alias("price_count"),
        try_divide(F.sum(value * weight), F.sum(weight)).alias("mean"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    top_categories = top_k(category_stats, [desc("price_count"), "series"], k).collect()
    medians = OrderStatistics(
        prices.filter(col("series").isin([row.series for row in top_categories]))
    ).quantiles([0.5])
    return local_table(
        items.sparkSession,
        [
            (
                row.series,
                row.rank,
                row.price_count,
                row.mean,
                *medians.get(row.series, [None]),
                row.low,
                row.high,
            )
            for row in top_categories
        ],
        f"{ENGLISH_CATEGORY} string, rank int, price_count bigint, "
        "mean_price double, median_price double, min_price double, max_price double",
    )


def price_distribution(
    items: DataFrame, products: DataFrame, bins: int = 50
) -> DataFrame:
    """Compute a price histogram for items with a matching product, with ``p99`` as an upper axis limit for charts."""
    distribution = _sold_price_distribution(items, products)
    return distribution.histogram(bins).withColumn("p99", distribution.quantile(0.99))


def price_density(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the kernel density estimate to overlay on :func:`price_distribution`."""
    return _sold_price_distribution(items, products).density()


def price_count_curve(
    items: DataFrame, products: DataFrame, bins: int = 50
) -> DataFrame:
    """Return :func:`price_density` scaled to the histogram's bin counts."""
    return _sold_price_distribution(items, products).count_curve(bins)


def customers_and_sellers_by_state(
    customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Count customer and seller rows per state and rank the states within each ``party``, breaking ties by state."""
    accounts = customers.select(
        lit("customer").alias("party"), col("customer_state").alias("state")
    ).union(sellers.select(lit("seller"), "seller_state"))
    counts = (
        drop_missing(accounts)
        .groupBy("party", "state")
        .agg(count("*").alias("row_count"))
    )
    rank_window = Window.partitionBy("party").orderBy(desc("row_count"), "state")
    return counts.withColumn("rank", row_number().over(rank_window))


def _sold_price_distribution(items: DataFrame, products: DataFrame) -> Distribution:
    match_counts = products.groupBy("product_id").agg(count("*").alias("matches"))
    joined = skew_join(
        items.select("product_id", "price"), match_counts, "product_id", unique="right"
    )
    return Distribution(joined, "price", weight=col("matches"))
