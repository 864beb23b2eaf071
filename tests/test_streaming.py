"""Tests that streaming jobs match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from cartlens.jobs.results_sql import CLEANED_ORDER_FEATURES
from cartlens.plans.features import PURCHASE_FEATURES
from cartlens.sources.batch_table import BatchTable
from cartlens.streaming import results_sql
from cartlens.streaming.cleaning import stream_clean_reviews, stream_upsert_products
from cartlens.streaming.monitoring import stream_item_profile, stream_orders_by_month
from cartlens.streaming.review_lag import stream_review_lag
from cartlens.streaming.scoring import stream_delivery_scoring
from tests import shop
from tests.checks import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    impute_and_standardize,
)
from tests.solvers import least_squares, with_intercept

NUM_PARTS = 4
STREAMED_TABLES = ("shop_orders", "order_items", "order_reviews", "products")


def write_stream_parts(input_dir, parts, table_names=STREAMED_TABLES):
    """Write one Parquet file per messy table and part, containing every fourth row starting at the part index."""
    tables = shop.messy_tables()
    for name in table_names:
        for part in parts:
            shop.write_table(
                input_dir / f"{name}.parquet" / f"part-{part}.parquet",
                name,
                tables[name][part::NUM_PARTS],
            )


def run_until_interrupted(job, monkeypatch, writes):
    """Run a job and inject a failure after `writes` writes, before the current batch is committed to the checkpoint."""
    original_write = BatchTable.write
    written_batches = []

    def write_then_fail(table, rows, batch):
        original_write(table, rows, batch)
        written_batches.append(batch)
        if len(written_batches) == writes:
            raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(BatchTable, "write", write_then_fail)
        job()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            stream_orders_by_month,
            results_sql.DISTINCT_ORDERS_BY_MONTH,
            id="orders by month",
        ),
        pytest.param(stream_item_profile, results_sql.ITEM_PROFILE, id="item profile"),
        pytest.param(stream_clean_reviews, results_sql.DISTINCT_REVIEWS, id="reviews"),
        pytest.param(
            stream_upsert_products, results_sql.PRODUCT_CATALOGUE, id="products"
        ),
        pytest.param(stream_review_lag, results_sql.REVIEW_LAGS, id="review lag"),
    ],
)
def test_exactly_once_output_with_restarts_and_late_files(
    spark, messy_dir, tmp_path, monkeypatch, job, statement
):
    input_dir = tmp_path / "in"
    shop.write_tables(
        input_dir, {"category_translation": shop.messy_tables()["category_translation"]}
    )

    def run_job():
        return job(spark, str(input_dir), str(tmp_path / "out"), files_per_batch=1)

    write_stream_parts(input_dir, [2])
    run_job()
    write_stream_parts(input_dir, [0, 3, 1])
    run_until_interrupted(run_job, monkeypatch, writes=1)
    run_until_interrupted(run_job, monkeypatch, writes=3)
    for _ in range(2):
        assert_matches_sql(run_job(), statement, messy_dir)


def test_unmatched_reviews_are_buffered_until_orders_arrive(spark, messy_dir, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    (input_dir / "shop_orders.parquet").mkdir(parents=True)
    write_stream_parts(input_dir, range(NUM_PARTS), ["order_reviews"])
    assert stream_review_lag(spark, str(input_dir), output_dir).isEmpty()
    write_stream_parts(input_dir, range(NUM_PARTS), ["shop_orders"])
    matched_df = stream_review_lag(spark, str(input_dir), output_dir, files_per_batch=2)
    assert_matches_sql(matched_df, results_sql.REVIEW_LAGS, messy_dir)


def test_each_order_is_scored_once_by_the_least_squares_model(
    spark, messy_dir, tmp_path, monkeypatch
):
    orders_pdf = run_sql(CLEANED_ORDER_FEATURES, messy_dir).df()
    is_delivered = orders_pdf.delivery_time.notna().to_numpy()
    features = impute_and_standardize(orders_pdf[list(PURCHASE_FEATURES)], is_delivered)
    expected = with_intercept(features) @ least_squares(
        features[is_delivered], orders_pdf.delivery_time[is_delivered]
    )

    def run_job():
        return stream_delivery_scoring(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), files_per_batch=1
        )

    write_stream_parts(tmp_path / "in", range(NUM_PARTS))
    run_until_interrupted(run_job, monkeypatch, writes=2)
    assert_same_rows(run_job().collect(), zip(orders_pdf.order_id, expected.tolist()))


def test_scoring_starts_after_first_delivered_order_and_reuses_model(spark, tmp_path):
    tables = shop.minimal_tables()
    input_dir = tmp_path / "in"
    three_day_order, thirteen_day_order, undelivered_order, *_ = tables.pop(
        "shop_orders"
    )
    shop.write_tables(input_dir, tables)
    predictions = []
    for part, order in enumerate(
        [undelivered_order, three_day_order, thirteen_day_order]
    ):
        shop.write_table(
            input_dir / "shop_orders.parquet" / f"part-{part}.parquet",
            "shop_orders",
            [order],
        )
        predictions.append(
            dict(
                stream_delivery_scoring(
                    spark, str(input_dir), str(tmp_path / "out")
                ).collect()
            )
        )
    assert predictions == [
        {},
        {"o3": 3.0, "o1": 3.0},
        {"o3": 3.0, "o1": 3.0, "o2": 3.0},
    ]


def test_job_preserves_session_config(spark, messy_dir):
    original_conf = spark.conf.getAll
    stream_item_profile(spark, messy_dir)
    assert spark.conf.getAll == original_conf


def test_batch_skips_history_and_evicts_matched_reviews_from_buffer(
    spark, messy_dir, tmp_path, monkeypatch
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    write_stream_parts(input_dir, [0, 1, 2])
    stream_review_lag(spark, str(input_dir), output_dir, files_per_batch=2)
    write_stream_parts(input_dir, [3])
    original_read, read_batches = BatchTable._read, []

    def spy_on_read(table, batches):
        read_batches.extend(
            f"{table.path.rpartition('/')[2]}/{batch_id}" for batch_id in batches
        )
        return original_read(table, batches)

    with monkeypatch.context() as patch:
        patch.setattr(BatchTable, "_read", spy_on_read)
        patch.setattr(BatchTable, "appended", lambda table: None)
        stream_review_lag(spark, str(input_dir), output_dir)
    assert read_batches == ["waiting_reviews/1"]
    unmatched_sql = "SELECT review_id FROM order_reviews ANTI JOIN shop_orders USING (order_id) WHERE order_id IS NOT NULL"
    assert_matches_sql(
        spark.read.parquet(f"{output_dir}/waiting_reviews/batch=0").select("review_id"),
        unmatched_sql,
        messy_dir,
    )
