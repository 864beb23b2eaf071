"""Join the review and order streams, regardless of arrival order or delay.

A stream-stream join without a watermark would keep every review in state indefinitely and send all reviews of an order
to one task. Here the state holds one row per order, and each batch looks up only the orders it references. Unmatched
reviews are buffered in a table until their order arrives, so a batch processes only its own rows and pending reviews.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cartlens.operators.joins import skew_join
from cartlens.plans.delivery import delivery_delay
from cartlens.plans.satisfaction import days_to_review
from cartlens.sources.batch_table import BatchTable
from cartlens.sources.schemas import PURCHASE_TIMESTAMP, REVIEW_DATE
from cartlens.sources.storage import materialize, resolve_output_folder
from cartlens.streaming.runner import read_stream, run_batches

_REVIEW_COLUMNS = ("review_id", "order_id", "review_score", REVIEW_DATE)
_REVIEW_DDL = "review_id string, order_id string, review_score bigint"
_ORDER_FACTS = (PURCHASE_TIMESTAMP, "delivery_delay", "is_order")


def stream_review_lag(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Write each review's ``days_to_review`` and its order's ``delivery_delay`` once both records have arrived.

    Duplicate reviews are preserved, and duplicate orders do not fan out the join. Returns all matches so far.
    """
    output_dir = resolve_output_folder(
        spark, output_dir, "review-lag", apart_from=input_dir
    )
    match_ddl = f"{_REVIEW_DDL}, days_to_review bigint, delivery_delay bigint"
    matches = BatchTable(spark, f"{output_dir}/review_lag", match_ddl)
    # Alternate between two directories so a replayed batch can still read the previous batch's pending reviews.
    pending = BatchTable(
        spark,
        f"{output_dir}/waiting_reviews",
        f"{_REVIEW_DDL}, {REVIEW_DATE} timestamp_ntz",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        known_orders = batch_df.filter("is_order").select("order_id", *_ORDER_FACTS)
        unmatched_reviews = batch_df.filter("is_review").select(*_REVIEW_COLUMNS)
        if batch_id > 0:
            unmatched_reviews = unmatched_reviews.unionByName(
                pending.batch((batch_id - 1) % 2)
            )
        joined = materialize(
            skew_join(
                unmatched_reviews, known_orders, "order_id", "left", unique="right"
            )
        )
        pending.write(joined.filter("is_order IS NULL"), batch_id % 2)
        matches.append(
            joined.filter("is_order").select("*", days_to_review()), batch_id
        )

    orders = read_stream(spark, input_dir, "shop_orders", files_per_batch)
    reviews = read_stream(spark, input_dir, "order_reviews", files_per_batch).filter(
        col("order_id").isNotNull()
    )
    # The aggregation emits an order's state in every batch that contains the order or one of its reviews.
    order_state = (
        orders.select(
            "order_id",
            PURCHASE_TIMESTAMP,
            delivery_delay(),
            lit(True).alias("is_order"),
        )
        .unionByName(reviews.select("order_id"), allowMissingColumns=True)
        .groupBy("order_id")
        .agg(*(F.max(name).alias(name) for name in _ORDER_FACTS))
    )
    new_reviews = reviews.select(*_REVIEW_COLUMNS, lit(True).alias("is_review"))
    run_batches(
        order_state.unionByName(new_reviews, allowMissingColumns=True),
        matches.path,
        process_batch,
    )
    return matches.appended()
