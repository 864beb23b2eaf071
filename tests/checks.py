"""Test helpers for comparing Spark results with DuckDB, pandas and NumPy."""

import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np

from cartlens.sources.schemas import SHOP_TABLES

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(sql, data_dir):
    """Run a DuckDB query against the shop tables in a directory."""
    connection = duckdb.connect()
    for name in SHOP_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection.execute(sql)


def column_types(result):
    """Return the column names and equivalent Spark types of a DuckDB result."""
    return [
        (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in result.description
    ]


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame matches the query's column names, types and rows."""
    expected = run_sql(sql, data_dir)
    assert df.dtypes == column_types(expected)
    assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual, expected = Counter(map(tuple, actual)), Counter(map(tuple, expected))
    assert (
        actual.total() == expected.total()
    ), f"{actual.total()} rows instead of {expected.total()}"
    unmatched = (
        sorted(rows.elements(), key=_sort_key)
        for rows in (actual - expected, expected - actual)
    )
    for found, wanted in zip(*unmatched):
        assert len(found) == len(wanted) and all(
            map(_same_value, found, wanted)
        ), f"{found} instead of {wanted}"


def pairwise_auc(labels, scores):
    """Compute ROC AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return np.mean((differences > 0) + (differences == 0) / 2)


def r_squared(actual, predicted):
    """Compute the fraction of variance explained by the predictions."""
    return 1 - np.mean((actual - predicted) ** 2) / np.var(actual)


def impute_and_standardize(pdf, train_mask):
    """Median-impute and standardize a pandas DataFrame using training set statistics, and return an array."""
    imputed = pdf.astype(float).fillna(pdf[train_mask].astype(float).median()).fillna(0)
    std = imputed[train_mask].std(ddof=0).where(imputed[train_mask].nunique() > 1, 1)
    return ((imputed - imputed[train_mask].mean()) / std).to_numpy()


def executed_plan(df):
    """Collect the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config values."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.7g}") if isinstance(value, float) else math.inf for value in row
    ]


def _same_value(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
