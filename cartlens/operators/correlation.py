"""Pearson correlation matrices in long format."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    covar_pop,
    explode,
    lit,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from cartlens.functions.names import quoted
from cartlens.operators.columns import get_columns_by_type
from cartlens.operators.ranking import top_k_per_group
from cartlens.sources.local import local_table

# A correlation that rounds to 1 at this precision is treated as perfect, to tolerate floating-point error.
_PERFECT_CORRELATION_DECIMALS = 9


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] | None = None, weight: str | None = None
) -> DataFrame:
    """Return ``column_a``, ``column_b``, ``pair_count`` and ``r`` for every ordered pair of columns, in one scan.

    Each pair uses the rows where both columns are non-null. ``r`` is null if either is constant over those rows.

    Args:
        columns: the columns to correlate. Defaults to all numeric columns.
        weight: the name of a frequency weight column.
    """
    if columns is None:
        columns = [
            name for name in get_columns_by_type(df, "numeric") if name != weight
        ]
    pairs = list(combinations_with_replacement(columns, 2))
    ordered_pairs = sorted(
        {
            (index, *names)
            for index, (a, b) in enumerate(pairs)
            for names in ((a, b), (b, a))
        }
    )
    pairs_df = local_table(
        df.sparkSession, ordered_pairs, "pair int, column_a string, column_b string"
    )
    correlations = _pool_moments(_compute_moments_per_weight(df, pairs, weight))
    r = col("r")
    return pairs_df.join(broadcast(correlations), "pair", "left").select(
        "column_a",
        "column_b",
        coalesce("pair_count", lit(0)).alias("pair_count"),
        when(r.isNotNull() & (col("column_a") == col("column_b")), 1.0)
        .otherwise(r)
        .alias("r"),
    )


def rank_correlations(matrix: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` highest and ``k`` lowest entries by signed ``r``, excluding perfect positive correlations."""
    r = col("r")
    candidates = matrix.filter(
        F.round(r, _PERFECT_CORRELATION_DECIMALS) < 1
    ).withColumn("side", explode(lit(["highest", "lowest"])))
    sort_key = when(col("side") == "highest", -r).otherwise(r)
    ranked = top_k_per_group(
        candidates, ["side"], [sort_key, "column_a", "column_b"], k
    )
    return ranked.select("side", "rank", "column_a", "column_b", "r")


def _compute_moments_per_weight(
    df: DataFrame, pairs: Sequence[tuple[str, str]], weight: str | None
) -> DataFrame:
    """Compute the means, variances and covariance of each column pair, per distinct weight.

    Grouping by weight is needed because Spark's numerically stable aggregates do not support weights.
    """
    stack_args = ", ".join(
        f"{index}, double({quoted(a)}), double({quoted(b)})"
        for index, (a, b) in enumerate(pairs)
    )
    stacked_df = df.selectExpr(
        f"{quoted(weight) if weight else 1} AS weight",
        f"stack({len(pairs)}, {stack_args}) AS (pair, x, y)",
    )
    return (
        stacked_df.filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("pair", "weight")
        .agg(
            F.sum("weight").alias("rows"),
            covar_pop("x", "y").alias("covariance"),
            *(
                agg_func(axis).alias(f"{name}_{axis}")
                for axis in ("x", "y")
                for name, agg_func in (
                    ("mean", avg),
                    ("variance", var_pop),
                    ("min", F.min),
                    ("max", F.max),
                )
            ),
        )
    )


def _pool_moments(moments: DataFrame) -> DataFrame:
    """Pool each pair's per-weight moments into ``pair_count`` and ``r``.

    The input is small: a total weight of n has fewer than ``sqrt(2 * n)`` distinct weights.
    """
    row_count = col("rows")
    dx = col("dx")
    dy = col("dy")
    pair_window = Window.partitionBy("pair")

    def center_mean(mean_col: str) -> Column:
        return col(mean_col) - F.sum(row_count * col(mean_col)).over(
            pair_window
        ) / F.sum(row_count).over(pair_window)

    def pool_moment(within: str, between: Column) -> Column:
        return F.sum(row_count * (col(within) + between))

    denominator = sqrt(pool_moment("variance_x", dx * dx)) * sqrt(
        pool_moment("variance_y", dy * dy)
    )
    r = try_divide(pool_moment("covariance", dx * dy), denominator)
    # Floating-point error can give a constant column a nonzero variance, so compare its min and max instead.
    both_vary = (F.min("min_x") < F.max("max_x")) & (F.min("min_y") < F.max("max_y"))
    return (
        moments.withColumns({"dx": center_mean("mean_x"), "dy": center_mean("mean_y")})
        .groupBy("pair")
        .agg(F.sum(row_count).alias("pair_count"), when(both_vary, r).alias("r"))
        .withColumn("r", when(F.abs("r") > 1, signum("r")).otherwise(col("r")))
    )
