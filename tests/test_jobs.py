"""Test the batch jobs end to end, covering outputs, skipped inputs and restart behaviour."""

import json
import logging
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from cartlens import cli
from cartlens.jobs import feature_store, forecast
from cartlens.jobs.cleaning import run_cleaning
from cartlens.jobs.exploration import run_exploration
from cartlens.jobs.extended_features import (
    EXTENDED_FEATURE_TABLE,
    model_feature_table,
    run_extended_features,
)
from cartlens.jobs.feature_store import FeatureStore, refresh_order_features
from cartlens.jobs.features import (
    FEATURE_TABLE,
    build_order_features,
    read_feature_inputs,
    read_feature_table,
)
from cartlens.jobs.forecast import run_delivery_forecast
from cartlens.jobs.results_sql import (
    CLEANED_ORDER_FEATURES,
    ORDER_FEATURES,
    REFRESHED_ORDER_FEATURES,
)
from cartlens.plans.features import PURCHASE_FEATURES
from cartlens.queries import (
    cleaning_sql,
    orders_sql,
    profiling_sql,
    sales_sql,
    satisfaction_sql,
)
from cartlens.sources.catalog import read_table
from cartlens.sources.csv_files import read_written_csv
from tests import shop
from tests.checks import (
    assert_matches_sql,
    assert_same_rows,
    column_types,
    r_squared,
    run_sql,
    impute_and_standardize,
)
from tests.solvers import logistic_minimiser, with_intercept


def read_csv_report(path):
    """Read a CSV report into pandas, treating only empty fields as missing."""
    parts = [
        pd.read_csv(part, keep_default_na=False, na_values=[""])
        for part in sorted(Path(path).glob("*.csv"))
    ]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def stop(*arguments, **options):
    raise InterruptedError("stopped for the test")


@pytest.fixture(scope="module")
def feature_table(spark, small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("features")
    build_order_features(spark, small_dir, str(output_dir))
    return str(output_dir / FEATURE_TABLE)


def test_exploration_writes_all_reports_and_overwrites_previous_output(
    spark, empty_dir, small_dir, tmp_path
):
    assert {
        row.status for row in run_exploration(spark, empty_dir, str(tmp_path)).collect()
    } == {"written"}
    summary = run_exploration(spark, small_dir, str(tmp_path)).collect()
    statements = (
        vars(profiling_sql)
        | vars(orders_sql)
        | vars(sales_sql)
        | vars(satisfaction_sql)
    )
    assert len(summary) == 23
    for report, status, row_count in summary:
        expected = run_sql(statements[report.upper()], small_dir)
        ddl = ", ".join(f"{name} {dtype}" for name, dtype in column_types(expected))
        actual = read_written_csv(
            spark, str(tmp_path / f"{report}.csv"), StructType.fromDDL(ddl)
        ).collect()
        assert (status, row_count) == ("written", len(actual))
        assert_same_rows(
            actual,
            [
                [None if value == "" else value for value in row]
                for row in expected.fetchall()
            ],
        )
    assert len(list(tmp_path.glob("stats_*"))) == 7
    assert set(read_csv_report(tmp_path / "stats_order_items.csv").column_name) == {
        "order_item_id",
        "price",
        "freight_value",
    }


def test_exploration_skips_reports_with_missing_or_corrupt_inputs(
    spark, messy_dir, tmp_path
):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    orders = pq.read_table(f"{messy_dir}/shop_orders.parquet").drop_columns(
        "order_estimated_delivery_date"
    )
    pq.write_table(orders, input_dir / "shop_orders.parquet")
    # Synthetic files: the first is deliberately corrupt.
    (input_dir / "products.parquet").write_text("not parquet")
    (input_dir / "shop_order_reviews_dataset.csv").write_text("review_score\n5\n")
    summary = (
        run_exploration(spark, str(input_dir), str(tmp_path / "out"))
        .toPandas()
        .set_index("report")
    )
    written = summary[summary.status == "written"]
    assert len(written) == 12 and {
        "orders_by_month",
        "review_score_counts",
        "missing_matrix",
    } < set(written.index)
    assert (
        written.row_count["duplicate_report"] == 2
        and summary.row_count.isna().sum() == 11
    )


def test_cleaning_is_idempotent_except_csv_turns_empty_strings_into_nulls(
    spark, small_dir, tmp_path
):
    first_dir = str(tmp_path / "once")
    second_dir = str(tmp_path / "twice")
    summary = run_cleaning(spark, small_dir, first_dir).toPandas()
    assert run_cleaning(spark, small_dir, first_dir).toPandas().equals(summary)
    empty_string_count = (
        (run_sql(cleaning_sql.CLEAN_REVIEWS, small_dir).df() == "").sum().sum()
    )
    summary.loc[
        summary.table_name == "order_reviews", "null_cells"
    ] += empty_string_count
    assert_same_rows(
        run_cleaning(spark, first_dir, second_dir).collect(),
        summary.assign(rows_read=summary.row_count).values,
    )
    assert_matches_sql(
        read_table(spark, second_dir, "shop_orders"),
        cleaning_sql.CLEAN_ORDERS,
        small_dir,
    )
    products_df = read_table(spark, second_dir, "products").drop("source_row")
    assert_matches_sql(
        products_df,
        f"SELECT * EXCLUDE (source_row) FROM ({cleaning_sql.CLEAN_PRODUCTS})",
        small_dir,
    )


def test_cleaning_accepts_exports_with_missing_and_unknown_columns(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    products_csv = "colour,product_id,product_weight_g\nz,p,NA\na,p,9\nb,q,1\nc,r,2\n"
    (input_dir / "shop_products_dataset.csv").write_text(products_csv)
    (input_dir / "coupons.csv").write_text("code\nx\nx\n")
    spark.sql("SELECT array(1) AS no_csv_form").write.parquet(
        str(input_dir / "sellers.parquet")
    )
    assert cli.main(["clean", str(input_dir), str(output_dir), "--all-tables"]) == 1
    assert_same_rows(
        read_csv_report(output_dir / "products.csv").values,
        [("z", "p", 1.5), ("b", "q", 1.0), ("c", "r", 2.0)],
    )
    assert read_csv_report(output_dir / "coupons.csv").code.tolist() == ["x"]
    summary_df = run_cleaning(spark, str(input_dir), str(output_dir)).select(
        "table_name", "row_count", "status"
    )
    assert_same_rows(
        summary_df.collect(), [("products", 3, "written"), ("sellers", 1, "failed")]
    )


def test_feature_table_round_trip_is_lossless(spark, messy_dir, tmp_path, caplog):
    with caplog.at_level(logging.INFO, logger="cartlens"):
        assert cli.main(["features", messy_dir, str(tmp_path)]) == 0
    assert_matches_sql(
        read_feature_table(spark, str(tmp_path / FEATURE_TABLE)),
        ORDER_FEATURES,
        messy_dir,
    )
    assert (
        "read products: 58 rows, 10 columns" in caplog.text
        and "13 columns" in caplog.text
    )


def test_feature_table_round_trip_preserves_null_like_ids(spark, tmp_path):
    null_like_ids, tables = {"o1": "", "o2": "NA"}, shop.minimal_tables()
    tables = {
        name: [[null_like_ids.get(cell, cell) for cell in row] for row in rows]
        for name, rows in tables.items()
    }
    features_df = build_order_features(
        spark, shop.write_tables(tmp_path / "in", tables), str(tmp_path)
    )
    assert_same_rows(
        read_feature_table(spark, str(tmp_path / FEATURE_TABLE)).collect(),
        features_df.collect(),
    )


@pytest.mark.parametrize("job", [build_order_features, run_delivery_forecast])
def test_job_raises_on_missing_table_or_column(spark, tmp_path, job):
    tables = shop.minimal_tables()
    del tables["products"]
    input_dir = shop.write_tables(tmp_path, tables)
    with pytest.raises(FileNotFoundError, match="products"):
        job(spark, input_dir)
    (tmp_path / "products.csv").write_text("product_id\np1\n")
    with pytest.raises(ValueError, match="products.product_weight_g"):
        job(spark, input_dir)


def test_merge_reviews_is_incremental_and_idempotent(spark, messy_dir, tmp_path):
    tables = read_feature_inputs(spark, messy_dir)
    store = FeatureStore(spark, str(tmp_path))
    initial_batch, *late_batches = (
        tables["order_reviews"].where(f"pmod(hash(review_id), 3) = {i}")
        for i in range(3)
    )
    store.load(tables | {"order_reviews": initial_batch})
    assert [
        store.merge_reviews(batch)
        for batch in (*late_batches, late_batches[0].repartition(3))
    ] == [True, True, False]
    assert_matches_sql(store.features().drop("revised"), ORDER_FEATURES, messy_dir)
    with pytest.raises(FileExistsError):
        store.load(tables)


def test_interrupted_merge_leaves_table_unchanged_and_completes_on_restart(
    spark, messy_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FeatureStore, "merge_reviews", stop)
        refresh_order_features(spark, messy_dir, str(tmp_path))
    initial_rows = FeatureStore(spark, str(tmp_path)).features().collect()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(feature_store, "column_medians", stop)
        refresh_order_features(spark, messy_dir, str(tmp_path))
    assert_same_rows(
        FeatureStore(spark, str(tmp_path)).features().collect(), initial_rows
    )
    for _ in range(2):
        assert_matches_sql(
            refresh_order_features(spark, messy_dir, str(tmp_path)),
            REFRESHED_ORDER_FEATURES,
            messy_dir,
        )


def test_forecast_covers_all_orders_and_outperforms_mean_baseline(
    spark, medium_dir, tmp_path
):
    result = run_delivery_forecast(spark, medium_dir, str(tmp_path))
    expected_sql = f"SELECT order_id, delivery_time FROM ({CLEANED_ORDER_FEATURES})"
    assert_matches_sql(
        result.select("order_id", "delivery_time"), expected_sql, medium_dir
    )
    orders = result.toPandas()
    test_set = orders[orders.role == "test"]
    assert (
        (orders.role == "open") == orders.delivery_time.isna()
    ).all() and orders.predicted_days.notna().all()
    assert len(test_set) == math.ceil(orders.delivery_time.count() / 5)
    reported_r2 = read_csv_report(tmp_path / "errors.csv").r2[0]
    assert (
        0.15
        < reported_r2
        == pytest.approx(r_squared(test_set.delivery_time, test_set.predicted_days))
    )


def corrupt_payments(data_dir, how):
    """Corrupt the payments table while leaving its schema readable."""
    path = data_dir / "order_payments.parquet"
    original_bytes = path.read_bytes()
    if how == "second part":
        path.unlink()
        path.mkdir()
        (path / "part-0.parquet").write_bytes(original_bytes)
        (path / "part-1.parquet").write_text("not parquet")
    else:
        path.write_bytes(original_bytes[:4] + b"\xff" * 40 + original_bytes[44:])


@pytest.mark.parametrize("how", ["second part", "pages"])
def test_cleaning_skips_corrupt_table_and_truncates_its_stale_output(
    spark, tmp_path, caplog, how
):
    tables = shop.messy_tables()
    output_dir = tmp_path / "out"
    input_dir = shop.write_tables(
        tmp_path / "in", {name: tables[name] for name in ("order_payments", "sellers")}
    )
    run_cleaning(spark, input_dir, str(output_dir))
    corrupt_payments(tmp_path / "in", how)
    assert [
        row.table_name
        for row in run_cleaning(spark, input_dir, str(output_dir)).collect()
    ] == ["sellers"]
    assert read_csv_report(output_dir / "order_payments.csv").shape == (0, 5) and len(
        read_csv_report(output_dir / "sellers.csv")
    )
    assert "skipping" in caplog.text and "order_payments.parquet" in caplog.text


def test_exploration_rerun_with_fewer_tables_clears_stale_rows_and_limits_scans(
    spark, tmp_path, monkeypatch
):
    tables = shop.messy_tables()
    output_dir = tmp_path / "out"
    first_dir = shop.write_tables(
        tmp_path / "first",
        {name: tables[name] for name in ("order_reviews", "order_payments")},
    )
    run_exploration(spark, first_dir, str(output_dir))
    second_dir = shop.write_tables(
        tmp_path / "second",
        {name: tables[name] for name in ("shop_orders", "order_payments")},
    )
    corrupt_payments(tmp_path / "second", "second part")
    scans = []
    original_init = DataFrameWriter.__init__

    def record_scans(writer, df):
        scans.extend(
            path for path in df.inputFiles() if path.endswith("shop_orders.parquet")
        )
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_scans)
    statuses = dict(
        run_exploration(spark, second_dir, str(output_dir))
        .select("report", "status")
        .collect()
    )
    assert (statuses["review_score_counts"], statuses["orders_by_hour"]) == (
        "skipped",
        "written",
    ) and len(scans) <= 4
    for report in (
        "review_score_counts",
        "stats_order_reviews",
        "stats_order_payments",
    ):
        assert read_csv_report(output_dir / f"{report}.csv").empty


def test_refresh_handles_added_and_deleted_reviews_and_cutoff_change(spark, tmp_path):
    tables = shop.minimal_tables()
    output_dir = str(tmp_path / "out")
    input_dir = shop.write_tables(tmp_path / "in", tables)
    late_reviews = [
        (f"late {order}", order, 2, None, None, "2022-11-01 00:00:00", None)
        for order in ("o1", "o2")
    ]
    for new_reviews in (late_reviews[:1], late_reviews, late_reviews[1:]):
        shop.write_table(
            Path(input_dir, "order_reviews.parquet"),
            "order_reviews",
            tables["order_reviews"] + new_reviews,
        )
        assert_matches_sql(
            refresh_order_features(spark, input_dir, output_dir),
            REFRESHED_ORDER_FEATURES,
            input_dir,
        )
    cutoff = feature_store.REVIEW_CUTOFF.replace(year=2000)
    rebuilt_df, fresh_df = (
        refresh_order_features(spark, input_dir, path, cutoff=cutoff)
        for path in (output_dir, None)
    )
    assert_same_rows(rebuilt_df.collect(), fresh_df.collect())
    assert len(list(Path(output_dir, "totals").iterdir())) == 2


def test_extended_feature_models_match_reference_solvers(spark, small_dir, tmp_path):
    result = run_extended_features(spark, small_dir, str(tmp_path))
    payments_sql = "SELECT order_id, sum(nullif(payment_value, 'NaN')) AS v, max(payment_installments) AS n FROM order_payments"
    features_sql = f"SELECT order_id, v AS payment_value, n AS payment_installments FROM ({ORDER_FEATURES})"
    assert_matches_sql(
        result[result.columns[:3]],
        f"{features_sql} LEFT JOIN ({payments_sql} GROUP BY 1) USING (order_id)",
        small_dir,
    )
    orders = read_csv_report(tmp_path / EXTENDED_FEATURE_TABLE).set_index("order_id")
    actual = result.toPandas().set_index("order_id").loc[orders.index]

    def build_feature_matrix(numeric_features, train_mask):
        train_states = orders.customer_state[train_mask]
        states = orders.customer_state.fillna(train_states.mode().min()).to_numpy()
        return np.c_[
            impute_and_standardize(numeric_features, train_mask),
            states[:, None] == np.unique(train_states.dropna()),
        ]

    is_delivered = orders.delivery_time.notna().to_numpy()
    features = build_feature_matrix(
        orders[[*PURCHASE_FEATURES, "payment_value", "payment_installments"]],
        is_delivered,
    )
    features = features - features[is_delivered].mean(axis=0)
    days = orders.delivery_time[is_delivered]
    weights = np.linalg.lstsq(features[is_delivered], days - days.mean(), rcond=1e-10)[
        0
    ]
    assert actual.predicted_days.tolist() == pytest.approx(
        features @ weights + days.mean()
    )
    features = build_feature_matrix(
        orders.drop(columns=["review_score", "customer_state"]),
        np.ones(len(orders), bool),
    )
    margins = with_intercept(features) @ logistic_minimiser(
        features, (orders.review_score >= 4).to_numpy(), c=1.0
    )
    assert actual.probability.tolist() == pytest.approx(
        1 / (1 + np.exp(-margins)), rel=1e-4
    )
    feature_types = dict(read_csv_report(tmp_path / "feature_types.csv").values)
    assert (feature_types["payment_value"], feature_types["customer_state"]) == (
        "numeric",
        "text",
    )
    top_states = read_csv_report(tmp_path / "top_customer_states.csv").sort_values(
        "rank"
    )
    assert (
        top_states.order_count.tolist()
        == orders.customer_state.value_counts()[:10].tolist()
    )


def test_unlabelled_feature_table_has_inferred_types_and_null_predictions(
    spark, tmp_path
):
    header = ",".join(
        [
            "order_id",
            "visits",
            "code",
            "delivery_time",
            "review_score",
            *PURCHASE_FEATURES,
        ]
    )
    (tmp_path / "table.csv").write_text(f"{header}\n007,1,1\n008,NA,x\n")
    types = dict(read_feature_table(spark, str(tmp_path / "table.csv")).dtypes)
    assert (types["order_id"], types["visits"], types["code"]) == (
        "string",
        "double",
        "string",
    )
    predictions = model_feature_table(spark, str(tmp_path / "table.csv")).collect()
    assert_same_rows(predictions, [("007", None, None), ("008", None, None)])
