"""Exact summary statistics, outliers and distributions for every numeric column in a set of named tables."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from cartlens.functions.names import quoted_col
from cartlens.functions.numbers import double_literal, percent
from cartlens.operators.distributions import (
    DENSITY_POINTS,
    WHISKER_IQR_MULTIPLIER,
    compute_histograms,
    compute_gaussian_kde,
    compute_weighted_moments,
)
from cartlens.operators.order_statistics import (
    QUARTILES,
    Moments,
    OrderStatistics,
    column_quantiles,
)
from cartlens.operators.quality import row_counts
from cartlens.operators.stacking import ColumnStack, row_weight
from cartlens.sources.local import local_table
from cartlens.sources.storage import materialize

# Values within this tolerance of a bound are not outliers, which allows for floating-point error in the bound.
_BOUND_TOLERANCE = 1e-9


class _FiveNumberSummary(NamedTuple):
    """A column's value count and five-number summary."""

    count: int = 0
    low: float | None = None
    q1: float | None = None
    median: float | None = None
    q3: float | None = None
    high: float | None = None


class NumericProfile:
    """Computes the quartiles of all numeric columns once and reuses them across reports."""

    def __init__(self, tables: Mapping[str, DataFrame]) -> None:
        self._tables = tables
        self._stack = ColumnStack.of(tables, "numeric")
        stats = OrderStatistics(self._stack, with_moments=not self._stack.is_counted)
        self._moments = (
            _collect_moments(self._stack.values)
            if self._stack.is_counted
            else stats.moments
        )
        summaries = stats.quantiles([0, *QUARTILES, 1])
        self._spreads = {
            series: _FiveNumberSummary(stats.counts[series], *summary)
            for series, summary in summaries.items()
        }

    def describe(self) -> DataFrame:
        """Return count, mean, sample standard deviation, range, quartiles and coefficient of variation per column."""

        def compute_stats(series: int) -> tuple:
            count, *quantiles = self._spreads.get(series, _FiveNumberSummary())
            mean = self._moments[series].mean if count > 0 else None
            std = (
                math.sqrt(self._moments[series].squares / (count - 1))
                if count > 1
                else None
            )
            return count, mean, std, *quantiles

        stats_df = self._stack.legend(
            {
                series: compute_stats(series)
                for series in range(len(self._stack.labels))
            },
            "value_count bigint, mean double, std double, "
            "min_value double, q1 double, median double, q3 double, max_value double",
        )
        return stats_df.drop("series").withColumn(
            "cv_percent", percent(col("std"), col("mean"))
        )

    def outliers(self, multiplier: float = WHISKER_IQR_MULTIPLIER) -> DataFrame:
        """Count values more than ``multiplier`` IQRs outside the quartiles, omitting columns with no outliers."""
        bounds_df = self._stack.legend(
            {
                series: (
                    stats.low,
                    stats.high,
                    stats.q3 - stats.q1,
                    *_iqr_bounds(stats.q1, stats.q3, multiplier),
                )
                for series, stats in self._spreads.items()
            },
            "min_value double, max_value double, iqr double, lower_bound double, upper_bound double",
        )
        counts_df = (
            self._stack.values.join(broadcast(bounds_df), "series")
            .filter(_is_outlier(col("value")))
            .groupBy(*bounds_df.columns)
            .agg(F.sum(row_weight(self._stack.values)).alias("outlier_count"))
        )
        return counts_df.join(broadcast(row_counts(self._tables)), "table_name").select(
            *("table_name", "column_name", "outlier_count"),
            percent(col("outlier_count"), col("row_count")).alias("outlier_percent"),
            *("min_value", "max_value", "iqr", "lower_bound", "upper_bound"),
        )

    def histograms(self) -> DataFrame:
        """Compute a histogram for each non-empty column, choosing the bin count from its data."""
        bin_specs_df = self._stack.legend(
            {
                series: (stats.low, stats.high, _bin_count(stats))
                for series, stats in self._spreads.items()
            },
            "low double, high double, bins int",
        )
        return compute_histograms(self._stack.values, bin_specs_df).drop("series")


def compute_density_curves(
    tables: Mapping[str, DataFrame], num_points: int = DENSITY_POINTS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate for each numeric column with at least two distinct values."""
    stack = ColumnStack.of(tables, "numeric")
    counts_df = stack.values if stack.is_counted else materialize(stack.counts())
    curves_df = compute_gaussian_kde(counts_df, num_points).join(
        broadcast(stack.legend()), "series"
    )
    return curves_df.select(
        "table_name", "column_name", "point", "x", "bandwidth", "density"
    )


def build_percentile_report(
    tables: Mapping[str, DataFrame], percentiles: Sequence[int]
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles for each numeric column. Columns with no values yield null."""
    stack = ColumnStack.of(tables, "numeric")
    stats = OrderStatistics(stack)
    quantiles = stats.quantiles([percentile / 100 for percentile in percentiles])
    rows = [
        (
            *label,
            percentile,
            stats.counts.get(series, 0),
            quantiles[series][index] if series in quantiles else None,
        )
        for series, label in enumerate(stack.labels)
        for index, percentile in enumerate(percentiles)
    ]
    ddl = "table_name string, column_name string, percentile int, value_count bigint, quantile double"
    return local_table(stack.values.sparkSession, rows, ddl)


def find_iqr_outliers(
    df: DataFrame, column: str, multiplier: float = WHISKER_IQR_MULTIPLIER
) -> DataFrame:
    """Return the rows where ``column`` is an outlier, with ``lower_bound`` and ``upper_bound`` added."""
    quartiles = column_quantiles(df, [column], [0.25, 0.75]).get(column)
    lower, upper = _iqr_bounds(*quartiles, multiplier) if quartiles else (None, None)
    with_bounds_df = df.withColumns(
        {"lower_bound": double_literal(lower), "upper_bound": double_literal(upper)}
    )
    return with_bounds_df.filter(_is_outlier(quoted_col(column)))


def _collect_moments(counts_df: DataFrame) -> dict[int, Moments]:
    return {
        series: Moments(*moments)
        for series, *moments in compute_weighted_moments(counts_df).collect()
    }


def _iqr_bounds(q1: float, q3: float, multiplier: float) -> tuple[float, float]:
    return q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)


def _is_outlier(value: Column) -> Column:
    return (value < col("lower_bound") - _BOUND_TOLERANCE) | (
        value > col("upper_bound") + _BOUND_TOLERANCE
    )


def _bin_count(stats: _FiveNumberSummary) -> int:
    """Return the Freedman-Diaconis bin count, capped at ``2 * sqrt(n)``, with Sturges' rule as the minimum."""
    value_range = stats.high - stats.low
    iqr = stats.q3 - stats.q1
    if value_range == 0:
        return 1
    freedman_diaconis = (
        value_range * stats.count ** (1 / 3) / (2 * iqr) if iqr > 0 else math.inf
    )
    sturges = math.log2(stats.count) + 1
    return math.ceil(max(sturges, min(2 * math.sqrt(stats.count), freedman_diaconis)))
