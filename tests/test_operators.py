"""Test the generic DataFrame operators on synthetic data, using pandas and NumPy as references."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from cartlens.operators import quality
from cartlens.operators.cleaning import (
    dedup_by_key,
    dedup_rows,
    drop_missing,
    fill_constant,
    fill_median,
)
from cartlens.operators.columns import (
    coerce_timestamps,
    nans_to_nulls,
    project,
    select_by_type,
)
from cartlens.operators.correlation import correlation_matrix, rank_correlations
from cartlens.operators.distributions import Distribution, compute_box_stats
from cartlens.operators.frequencies import get_top_values, value_counts
from cartlens.operators.numeric_profile import (
    NumericProfile,
    compute_density_curves,
    find_iqr_outliers,
)
from cartlens.operators.ranking import number_rows, order_by_domain, top_k
from cartlens.sources.local import local_table
from tests.checks import assert_same_rows, settings


def make_numeric_df(spark, values):
    return local_table(spark, [(value,) for value in values], "x double")


def test_columns_are_selected_by_type_and_renamed(spark):
    df = local_table(
        spark,
        [],
        "a int, b string, c timestamp_ntz, d boolean, e decimal(5,2), `f.g` double",
    )
    assert select_by_type(df, "numeric").columns == ["a", "e", "f.g"]
    assert select_by_type(df, "text").columns == ["b"]
    assert project(
        df, keep=["f.g", "a", "b"], drop=["b"], rename={"a": "z"}
    ).columns == ["f.g", "z"]


def test_type_coercion_ignores_missing_columns_and_is_idempotent(spark):
    df = local_table(
        spark,
        [("2021-01-01 10:00:00", float("nan")), ("soon", 1.0)],
        "at string, x double",
    )
    coerced_df = nans_to_nulls(
        coerce_timestamps(coerce_timestamps(df, ["at", "absent"]), ["at"])
    )
    assert list(map(tuple, coerced_df.collect())) == [
        (datetime(2021, 1, 1, 10), None),
        (None, 1.0),
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_dedup_by_key_keeps_entire_first_row(spark, partitions):
    rows = [
        ("a", 9, "late"),
        ("a", 2, None),
        (None, 5, "second"),
        (None, 1, "first"),
        ("A", 3, "other"),
    ]
    df = local_table(spark, rows, "key string, place int, note string").repartition(
        partitions
    )
    assert_same_rows(
        dedup_by_key(df, ["key"], "place").collect(), [rows[1], rows[3], rows[4]]
    )


def test_drop_and_fill_nulls(spark):
    df = local_table(
        spark,
        [(1, "a", None), (2, None, None), (None, "", None)] * 2,
        "n int, s string, e double",
    )
    assert dedup_rows(df).count() == 3
    assert (drop_missing(df).count(), drop_missing(df, ["n", "s"]).count()) == (0, 2)
    filled_df = fill_constant(
        fill_median(dedup_rows(df), ["n", "e", "absent"]), ["s", "absent"], "?"
    )
    assert_same_rows(
        filled_df.collect(), [(1.0, "a", None), (2.0, "?", None), (1.5, "", None)]
    )


def test_any_deviation_is_an_outlier_when_iqr_is_zero(spark):
    df = make_numeric_df(spark, [1, 1, 1, 1, 2, None])
    assert_same_rows(
        NumericProfile({"t": df}).outliers().collect(),
        [("t", "x", 1, 16.67, 1.0, 2.0, 0.0, 1.0, 1.0)],
    )
    assert_same_rows(find_iqr_outliers(df, "x").collect(), [(2.0, 1.0, 1.0)])


def test_value_on_iqr_bound_is_not_an_outlier(spark):
    assert find_iqr_outliers(
        make_numeric_df(spark, [-0.2, 0.1, 0.2, 0.3, 0.6]), "x"
    ).isEmpty()


@pytest.mark.parametrize(
    "values", [[1.0, 1.0], np.random.default_rng(3).lognormal(size=500).tolist()]
)
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(values, bins=2 * len(set(values)))
    actual = (
        Distribution(make_numeric_df(spark, [*values, None]), "x")
        .histogram(len(counts))
        .orderBy("bin")
        .toPandas()
    )
    assert actual.frequency.tolist() == counts.tolist()
    assert [*actual.lower_edge, actual.upper_edge.iloc[-1]] == pytest.approx(edges)


def test_automatic_bins_match_numpy(spark):
    rng = np.random.default_rng(4)
    columns = {
        "normal": rng.normal(size=700),
        "tail": rng.lognormal(0, 3, 700),
        "flat": rng.random(700),
    }
    df = local_table(
        spark, zip(*columns.values()), "normal double, tail double, flat double"
    )
    actual = NumericProfile({"t": df}).histograms().orderBy("bin").toPandas()
    for name, values in columns.items():
        assert (
            actual[actual.column_name == name].frequency.tolist()
            == np.histogram(values, "auto")[0].tolist()
        )


def test_weighted_density_matches_brute_force_kde(spark):
    rng = np.random.default_rng(5)
    values = np.append(1e6 + rng.normal(size=300), 1e6 + 90)
    weights = np.append(rng.integers(1, 40, 300), 1)
    df = local_table(spark, zip(values, weights), "x double, copies int")
    actual = (
        Distribution(df, "x", weight=col("copies"))
        .density()
        .orderBy("point")
        .toPandas()
    )
    sample = np.repeat(values, weights)
    bandwidth = sample.std(ddof=1) * len(sample) ** -0.2
    kernels = np.exp(-0.5 * ((actual.x.to_numpy()[:, None] - sample) / bandwidth) ** 2)
    expected = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
    assert actual.x.tolist() == pytest.approx(
        np.linspace(sample.min(), sample.max(), 200), rel=1e-15
    )
    assert actual.density.tolist() == pytest.approx(
        np.where(expected < 1e-12, 0, expected), rel=1e-7, abs=0
    )


def test_box_whiskers_are_clamped_to_quartiles(spark):
    rows = [("a", 0), ("a", 0), ("a", 0), ("a", 100), ("b", 7), ("c", None), (None, 1)]
    actual = compute_box_stats(
        local_table(spark, rows, "name string, days int"), "name", "days"
    ).collect()
    assert_same_rows(
        actual,
        [("a", 4, 0.0, 0.0, 25.0, 0.0, 25.0, 1), ("b", 1, 7.0, 7.0, 7.0, 7.0, 7.0, 0)],
    )


def test_box_stats_of_continuous_values_match_numpy_across_range_partitions(spark):
    rng = np.random.default_rng(8)
    pdf = pd.DataFrame(
        {"x": rng.standard_t(2, 3000) + 1e6, "copies": rng.integers(0, 4, 3000)}
    )
    pdf["name"] = rng.choice(["a", "hot", "z"], 3000, p=[0.1, 0.8, 0.1])
    expected = []
    for name, rows in pdf.groupby("name"):
        sample = np.repeat(rows.x, rows.copies)
        q1, median, q3 = np.quantile(sample, [0.25, 0.5, 0.75])
        inliers = sample[sample.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
        expected.append(
            (
                name,
                len(sample),
                q1,
                median,
                q3,
                inliers.min(),
                inliers.max(),
                len(sample) - len(inliers),
            )
        )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            compute_box_stats(
                spark.createDataFrame(pdf), "name", "x", col("copies")
            ).collect(),
            expected,
        )


def test_weighted_correlations_match_pandas_with_large_offset(spark):
    rng = np.random.default_rng(6)
    pdf = pd.DataFrame(
        {"a": rng.normal(size=200), "copies": rng.integers(1, 6, 200), "constant": 0.1}
    )
    pdf["b"] = (pdf.a * pdf.copies + 1e7).where(rng.random(200) < 0.8)
    df = nans_to_nulls(spark.createDataFrame(pdf)).repartition(5)
    expected = pdf.loc[pdf.index.repeat(pdf.copies), ["a", "b"]].corr()
    for a, b, _, r in correlation_matrix(df, weight="copies").collect():
        assert r == (
            None
            if "constant" in (a, b)
            else pytest.approx(expected.loc[a, b], rel=1e-8)
        )


def test_rank_correlations_excludes_perfectly_correlated_pairs(spark):
    df = local_table(
        spark, [(1, 2, 9), (2, 4, 1), (4, 8, 3)], "a int, twice int, c int"
    )
    ranked = (
        rank_correlations(correlation_matrix(df), k=10)
        .where("side = 'lowest'")
        .collect()
    )
    assert len(ranked) == 4 and all(
        "c" in (row.column_a, row.column_b) for row in ranked
    )


def test_profiles_handle_special_column_names_and_missing_column_types(spark):
    special_tables = {
        "odd": local_table(
            spark,
            [(1, "x", 2.0), (2, "x", None)],
            "count int, `a.b``c` string, value double",
        )
    }
    bool_tables = {"flags": local_table(spark, [(True,), (True,)], "flag boolean")}
    assert quality.distinct_counts(
        special_tables | bool_tables
    ).toPandas().distinct_count.tolist() == [2, 1, 1, 1]
    assert_same_rows(
        quality.duplicate_report(special_tables | bool_tables).collect(),
        [("odd", 2, 0, 0.0), ("flags", 2, 1, 50.0)],
    )
    assert_same_rows(
        get_top_values(special_tables | bool_tables).collect(),
        [("odd", "a.b`c", 1, "x", 2, 100.0)],
    )
    assert quality.missing_matrix(special_tables, "count", bands=1).count() == 2
    empty_reports = [
        value_counts(bool_tables),
        NumericProfile(bool_tables).describe(),
        compute_density_curves(bool_tables),
    ]
    assert all(
        report.isEmpty()
        for report in [*empty_reports, quality.missing_matrix(bool_tables, "count")]
    )


def test_top_k_breaks_ties_by_secondary_sort_columns(spark):
    df = local_table(
        spark, [("c", 2), ("a", 1), ("b", 2), ("d", 2)], "name string, n int"
    )
    assert_same_rows(
        top_k(df, [desc("n"), "name"], 2).collect(), [("b", 2, 1), ("c", 2, 2)]
    )


def test_order_by_domain_reindexes_rows(spark):
    df = local_table(spark, [("b", 2), ("z", 9), ("a", 1)], "name string, n int")
    actual = order_by_domain(df, "name", ["b", "c", "a"]).collect()
    assert list(map(tuple, actual)) == [(0, "b", 2), (1, "c", None), (2, "a", 1)]


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(3000).select((col("id") % 3).alias("group"), "id").repartition(7)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_rows = number_rows(df, "group", ["id"], "place").collect()
    assert len(numbered_rows) == 3000 and all(
        row.place == row.id // 3 for row in numbered_rows
    )


def test_count_curve_is_scaled_to_histogram_counts(spark):
    df = local_table(spark, [(0.0,), (0.0,), (6.0,), (None,)], "x double")
    curve = (
        Distribution(df, "x").count_curve(bins=3, points=3).orderBy("point").collect()
    )
    bandwidth, bin_width = np.sqrt(12) * 3**-0.2, 2
    kernel = {
        dist: np.exp(-((dist / bandwidth) ** 2) / 2) / (bandwidth * np.sqrt(2 * np.pi))
        for dist in (0, 3, 6)
    }
    kernel_sums = [2 * kernel[0] + kernel[6], 3 * kernel[3], kernel[0] + 2 * kernel[6]]
    assert [row.frequency for row in curve] == pytest.approx(
        [bin_width * kernel_sum for kernel_sum in kernel_sums]
    )
