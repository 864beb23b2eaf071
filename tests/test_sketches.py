"""Tests that sketch estimates stay within their error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from cartlens.operators import sketches
from cartlens.queries import profiling, profiling_sql
from tests.checks import run_sql

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["medium_dir", "messy_dir", "empty_dir"]
)


@parametrize_datasets
def test_approx_distinct_counts_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = run_sql(profiling_sql.QUALITY_REPORT, data_dir).df()
    merged = (
        profiling.approx_distinct_counts(spark, data_dir)
        .toPandas()
        .merge(exact, how="outer")
    )
    assert (merged.value_count == merged.row_count - merged.null_count).all()
    assert (
        (merged.distinct_estimate - merged.distinct_count).abs()
        <= 0.05 * merged.distinct_count
    ).all()


@parametrize_datasets
def test_approx_quantiles_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    quantile_rows = profiling.approx_numeric_quantiles(spark, data_dir).collect()
    assert len(quantile_rows) == 19 * 4
    for table, column, percentile, count, estimate in quantile_rows:
        values = (
            run_sql(f"SELECT {column} FROM {table}", data_dir)
            .df()[column]
            .dropna()
            .to_numpy(float)
        )
        assert count == len(values) and (estimate is None) == (count == 0)
        if count:
            assert np.sum(values < estimate) <= (percentile / 100 + 0.001) * count + 1
            assert np.sum(values <= estimate) >= (percentile / 100 - 0.001) * count - 1


@parametrize_datasets
def test_approx_frequent_values_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = run_sql(profiling_sql.VALUE_COUNTS, data_dir).df()
    exact["n"] = exact.groupby(["table_name", "column_name"]).frequency.transform("sum")
    merged = exact.merge(
        profiling.approx_frequent_values(spark, data_dir).toPandas(), how="outer"
    )
    reported = merged[merged.frequency_estimate.notna()]
    omitted = merged[merged.frequency_estimate.isna()]
    assert (omitted.frequency <= 0.01 * omitted.n).all() and (
        reported.frequency >= 0.005 * reported.n
    ).all()
    assert (
        (reported.frequency_estimate - reported.frequency).abs() <= 0.005 * reported.n
    ).all()


def test_estimates_are_within_error_bounds_at_high_cardinality(spark):
    id_col = col("id")
    text = (
        when(id_col % 99 == 0, "just over")
        .when(id_col % 201 == 1, "just under")
        .otherwise(id_col.cast("string"))
    )
    tables = {
        "t": spark.range(0, 600_000, numPartitions=24).select(
            id_col, text.alias("text")
        )
    }
    (frequent_row,) = sketches.approx_frequent_values(tables).collect()
    assert (
        frequent_row.value == "just over"
        and frequent_row.frequency_estimate == pytest.approx(600_000 / 99, abs=3000)
    )
    distinct_row = (
        sketches.approx_distinct_counts(tables).where("column_name = 'id'").first()
    )
    assert distinct_row.distinct_estimate == pytest.approx(600_000, rel=0.05)
    for row in sketches.approx_percentiles(tables, [25, 99]).collect():
        assert row.estimate == pytest.approx(6000 * row.percentile, abs=600)
