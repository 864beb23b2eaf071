"""Single-pass, fixed-memory profiles for tables too large to profile exactly. Only sketches are shuffled."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    posexplode,
)

from cartlens.functions.names import quoted
from cartlens.operators.stacking import ColumnStack, all_columns


def approx_distinct_counts(
    tables: Mapping[str, DataFrame], log2_registers: int = 15
) -> DataFrame:
    """Return each column's exact non-null count and a HyperLogLog estimate of its distinct count.

    The standard error is about ``1.04 / sqrt(2 ** log2_registers)``, 0.6% by default.
    """
    # The sketch supports few data types and ignores empty strings, so convert values to 64-bit hashes first.
    hash_expr = "IF({0} IS NULL, NULL, xxhash64({0})) AS {0}".format
    hashed_tables = {
        name: df.selectExpr(*map(hash_expr, map(quoted, df.columns)))
        for name, df in tables.items()
    }
    stack = ColumnStack(hashed_tables, all_columns(tables), "bigint")
    estimates_df = stack.values.groupBy("series").agg(
        count("*").alias("value_count"),
        hll_sketch_estimate(hll_sketch_agg("value", log2_registers)).alias(
            "distinct_estimate"
        ),
    )
    return (
        stack.legend()
        .join(broadcast(estimates_df), "series", "left")
        .drop("series")
        .na.fill(0)
    )


def approx_percentiles(
    tables: Mapping[str, DataFrame],
    percentiles: Sequence[int],
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate percentiles per numeric column. Each is a value whose rank is off by at most ``rank_error * n``."""
    stack = ColumnStack.of(tables, "numeric")
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates_df = stack.values.groupBy("series").agg(
        count("*").alias("value_count"),
        percentile_approx("value", probabilities, math.ceil(1 / rank_error)).alias(
            "estimates"
        ),
    )
    percentiles_df = stack.legend().select(
        "*", posexplode(lit(list(percentiles))).alias("index", "percentile")
    )
    return percentiles_df.join(broadcast(estimates_df), "series", "left").select(
        "table_name",
        "column_name",
        "percentile",
        coalesce("value_count", lit(0)).alias("value_count"),
        get("estimates", "index").alias("estimate"),
    )


def approx_frequent_values(
    tables: Mapping[str, DataFrame], support: float = 0.01
) -> DataFrame:
    """Return the frequent values (heavy hitters) of each text column, with estimated counts.

    Every value with a relative frequency above ``support`` is reported, and none below ``support / 2``.
    """
    stack = ColumnStack.of(tables, "text")
    # With m counters, the relative frequency error is at most 3.5 / m, which here is below support / 8. A threshold
    # of 0.75 * support therefore separates the two cases, and fewer than 2 / support values can reach it.
    num_counters = math.ceil(32 / support)
    k = math.ceil(2 / support)
    candidates_df = stack.values.groupBy("series").agg(
        count("*").alias("value_count"),
        expr(f"approx_top_k(value, {k}, {num_counters})").alias("candidates"),
    )
    return (
        candidates_df.select(
            "series",
            "value_count",
            inline("candidates").alias("value", "frequency_estimate"),
        )
        .filter(col("frequency_estimate") >= 0.75 * support * col("value_count"))
        .join(broadcast(stack.legend()), "series")
        .select("table_name", "column_name", "value", "frequency_estimate")
    )
