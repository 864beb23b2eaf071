"""Aggregations for histograms, kernel density estimates (KDE) and box plots."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    sqrt,
    var_pop,
    when,
)

from cartlens.functions.names import quoted_col, quoted
from cartlens.functions.numbers import double_literal
from cartlens.operators.order_statistics import QUARTILES, OrderStatistics
from cartlens.operators.running import with_preceding_sums
from cartlens.operators.stacking import row_weight
from cartlens.sources.storage import materialize

WHISKER_IQR_MULTIPLIER = 1.5
"""Values more than this many interquartile ranges below Q1 or above Q3 are outliers."""

DENSITY_POINTS = 200

_MIN_DENSITY = 1e-12
_DOUBLE_PRECISION = 2.0**-53
_SQRT_TWO_PI = math.sqrt(2 * math.pi)


class Distribution:
    """Value counts of one numeric column, materialized so that the source DataFrame is computed only once.

    Args:
        weight: the frequency weight of each row. Rows with weight 0 are excluded.
    """

    def __init__(
        self, df: DataFrame, column: str, weight: Column | None = None
    ) -> None:
        counts = materialize(_count_by_value(df, [], column, weight))
        self._values = counts.withColumn("series", lit(0))

    def quantile(self, probability: float) -> Column:
        """Return the exact, linearly interpolated quantile as a literal, which is null if there are no values."""
        (quantile,) = (
            OrderStatistics(self._values).quantiles([probability]).get(0, [None])
        )
        return double_literal(quantile)

    def histogram(self, bins: int | None = None) -> DataFrame:
        """Compute an equal-width histogram from min to max. ``bins`` defaults to the number of distinct values."""
        bin_specs = self._values.groupBy("series").agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            (count("*") if bins is None else lit(bins)).cast("int").alias("bins"),
        )
        return compute_histograms(self._values, bin_specs).drop("series")

    def density(self, points: int = DENSITY_POINTS) -> DataFrame:
        """Compute the Gaussian KDE curve; see :func:`compute_gaussian_kde`."""
        return compute_gaussian_kde(self._values, points).drop("series")

    def count_curve(self, bins: int, points: int = DENSITY_POINTS) -> DataFrame:
        """Scale the KDE curve to the expected ``frequency`` of a :meth:`histogram` bin centered on each point."""
        area = self._values.agg(
            F.sum("weight") * (F.max("value") - F.min("value")) / bins
        ).first()[0]
        return self.density(points).select(
            "point", "x", (col("density") * double_literal(area)).alias("frequency")
        )


def compute_histograms(values: DataFrame, bin_specs: DataFrame) -> DataFrame:
    """Compute a histogram per series: ``bin``, ``lower_edge``, ``upper_edge`` and ``frequency``, including empty bins.

    The last bin includes its upper edge. A zero-width range is padded by 0.5 on each side.

    Args:
        values: a DataFrame with ``series``, ``value`` and optionally ``weight``.
        bin_specs: one row per series with ``low``, ``high`` and ``bins``. Other columns are passed through.
    """
    low = col("low")
    high = col("high")
    bins = col("bins")
    bin_index = col("bin")
    padding = when(low == high, 0.5).otherwise(0.0)
    bin_specs = bin_specs.withColumns({"low": low - padding, "high": high + padding})
    bin_expr = least(floor((col("value") - low) * bins / (high - low)), bins - 1).cast(
        "int"
    )
    counts = (
        values.join(broadcast(bin_specs), "series")
        .groupBy("series", bin_expr.alias("bin"))
        .agg(F.sum(row_weight(values)).alias("frequency"))
    )

    def get_bin_edge(index: Column) -> Column:
        return when(index == bins, high).otherwise(low + index * (high - low) / bins)

    all_bins = bin_specs.withColumn("bin", explode(sequence(lit(0), bins - 1)))
    return all_bins.join(counts, ["series", "bin"], "left").select(
        *(name for name in bin_specs.columns if name not in ("low", "high", "bins")),
        "bin",
        get_bin_edge(bin_index).alias("lower_edge"),
        get_bin_edge(bin_index + 1).alias("upper_edge"),
        coalesce("frequency", lit(0)).alias("frequency"),
    )


def compute_gaussian_kde(counts: DataFrame, points: int = DENSITY_POINTS) -> DataFrame:
    """Compute a Gaussian KDE per series, on an evenly spaced grid from its minimum to its maximum.

    The bandwidth follows Scott's rule, ``std * n ** -0.2``. Series with fewer than two distinct values are omitted.
    Densities below 1e-12 are reported as 0. Every value is used, but only at grid points close enough for it to affect
    a density of that size in double precision. The bandwidth shrinks as n grows, and so does the work per value.

    Args:
        counts: a DataFrame with ``series``, ``value`` and ``weight``. It is scanned twice.
    """
    low = col("low")
    high = col("high")
    bandwidth = col("bandwidth")
    point = col("point")
    value, max_index = col("value"), points - 1
    kde_params = materialize(_compute_kde_params(counts))
    x = when(point == max_index, high).otherwise(low + point * (high - low) / max_index)

    steps_per_unit = max_index / (high - low)
    first_point = greatest(floor((value - col("reach") - low) * steps_per_unit), lit(0))
    last_point = least(
        ceil((value + col("reach") - low) * steps_per_unit), lit(max_index)
    )
    distance = (x - value) / bandwidth
    kernel_sums = (
        counts.join(broadcast(kde_params), "series")
        .withColumn(
            "point", explode(sequence(first_point.cast("int"), last_point.cast("int")))
        )
        .groupBy("series", "point")
        .agg(F.sum(col("weight") * exp(distance * distance * -0.5)).alias("kernel_sum"))
    )
    density = col("kernel_sum") / (col("rows") * bandwidth * _SQRT_TWO_PI)
    grid_points = kde_params.withColumn(
        "point", explode(sequence(lit(0), lit(max_index)))
    )
    return grid_points.join(kernel_sums, ["series", "point"], "left").select(
        "series",
        "point",
        x.alias("x"),
        "bandwidth",
        when(density >= _MIN_DENSITY, density).otherwise(0.0).alias("density"),
    )


def compute_weighted_moments(counts: DataFrame) -> DataFrame:
    """Compute weighted summary statistics per series.

    Returns the count (``rows``), sum (``total``), sum of squared deviations from the mean (``squares``), minimum
    (``low``) and maximum (``high``).
    """
    row_count, mean = col("rows"), col("mean")
    # Spark's variance does not support weights, so compute it per distinct weight and pool the results.
    per_weight = counts.groupBy("series", "weight").agg(
        F.sum("weight").alias("rows"),
        avg("value").alias("mean"),
        var_pop("value").alias("variance"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    series_window = Window.partitionBy("series")
    deviation = mean - F.sum(row_count * mean).over(series_window) / F.sum(
        row_count
    ).over(series_window)
    return (
        per_weight.withColumn(
            "squares", row_count * (col("variance") + deviation * deviation)
        )
        .groupBy("series")
        .agg(
            F.sum(row_count).alias("rows"),
            F.sum(row_count * mean).alias("total"),
            F.sum("squares").alias("squares"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )


def _compute_kde_params(counts: DataFrame) -> DataFrame:
    """Compute the moments, ``bandwidth`` and kernel cutoff radius (``reach``) of each non-constant series."""
    row_count = col("rows")
    bandwidth = col("bandwidth")
    kernel_tolerance = (
        _MIN_DENSITY * _DOUBLE_PRECISION * _SQRT_TWO_PI * least(bandwidth, lit(1.0))
    )
    return (
        compute_weighted_moments(counts)
        .filter(col("low") < col("high"))
        .withColumn(
            "bandwidth", sqrt(col("squares") / (row_count - 1)) * F.pow(row_count, -0.2)
        )
        .withColumn("reach", bandwidth * sqrt(-2 * log(kernel_tolerance)))
    )


def compute_box_stats(
    df: DataFrame,
    group_col: str,
    column: str,
    weight: Column | None = None,
    *,
    few_values: bool = False
) -> DataFrame:
    """Compute the exact quartiles, whiskers and outlier count of ``column`` for each non-null group.

    Rows are aggregated by group and value, then ranked with a range-partitioned running sum. This supports continuous
    values and any number and size of groups.

    Args:
        weight: the frequency weight of each row.
        few_values: whether the column has low cardinality, such as whole days. A group's distinct values then fit
            in one task regardless of its row count, and nothing needs to be materialized.
    """
    value = col("value")
    row_count = col("weight")
    q1 = col("q1")
    q3 = col("q3")
    counts = _count_by_value(
        df.filter(quoted_col(group_col).isNotNull()),
        [quoted(group_col)],
        column,
        weight,
    )
    add_quartiles = _quartiles_by_window if few_values else _quartiles_by_ranges
    is_inlier = value.between(
        q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1), q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1)
    )
    return (
        add_quartiles(counts.toDF("group", "value", "weight"))
        .groupBy(col("group").alias(group_col), "value_count", "q1", "median", "q3")
        .agg(
            least(q1, F.min(when(is_inlier, value))).alias("whisker_low"),
            greatest(q3, F.max(when(is_inlier, value))).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(row_count)).alias("outlier_count"),
        )
    )


def _quartiles_by_ranges(counts: DataFrame) -> DataFrame:
    counts = materialize(counts)
    weight = col("weight")
    ranked = with_preceding_sums(counts, ["group", "value"], rows_before=weight)
    extents = ranked.groupBy("group").agg(
        F.min("rows_before").alias("first_row"), F.sum(weight).alias("value_count")
    )
    quartiles = _quartile_columns(col("rows_before") - col("first_row") + weight, F.min)
    return counts.join(
        ranked.join(extents, "group").groupBy("group", "value_count").agg(*quartiles),
        "group",
    )


def _quartiles_by_window(counts: DataFrame) -> DataFrame:
    window = Window.partitionBy("group")
    total = F.sum("weight")
    ranked = counts.withColumns(
        {
            "rows_so_far": total.over(window.orderBy("value")),
            "value_count": total.over(window),
        }
    )
    return ranked.select(
        "*",
        *_quartile_columns(
            col("rows_so_far"), lambda values: F.min(values).over(window)
        ),
    )


def _quartile_columns(
    cumulative_count: Column, group_min: Callable[[Column], Column]
) -> list[Column]:
    """Build quartile expressions from the cumulative row count at each ``value`` and a per-group minimum function."""

    def interpolate_quantile(probability: float, name: str) -> Column:
        position = probability * (col("value_count") - 1)
        ranks = floor(position), ceil(position)
        lower, upper = (
            group_min(when(cumulative_count > rank, col("value"))) for rank in ranks
        )
        return (lower + (upper - lower) * (position % 1)).alias(name)

    return list(map(interpolate_quantile, QUARTILES, ("q1", "median", "q3")))


def _count_by_value(
    df: DataFrame, group_cols: list[str], column: str, weight: Column | None
) -> DataFrame:
    """Return the total ``weight`` per group and non-null ``value``."""
    value = quoted_col(column).cast("double")
    # Drop nulls after aggregating, because filtering first would evaluate a derived column twice.
    total = F.sum(when(value.isNotNull(), lit(1) if weight is None else weight))
    return (
        df.groupBy(*group_cols, value.alias("value"))
        .agg(total.alias("weight"))
        .filter(col("weight") > 0)
    )
