"""A skew-aware equi-join for when individual keys account for a large fraction of the input or output rows.

Adaptive query execution splits skewed partitions only when both inputs come directly from a shuffle, never on the right
side of a left join, and only based on input size. Most joins in this project have an aggregation on one side, feed an
aggregation or fan out, so hot keys are salted explicitly.
"""

import math
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from cartlens.functions.names import quoted_col, quoted
from cartlens.sources.local import local_table

# A key is hot if its load exceeds half the average rows per task. That threshold is clamped to these bounds.
_MIN_HOT_ROWS = 10_000
_MAX_ROWS_PER_TASK = 5_000_000
# Salts per multiple of the hot key threshold. Using several balances the load when salts hash to the same partition.
_SALTS_PER_TASK_BUDGET = 4
# Caps the broadcast table of hot keys. Any key beyond the cap is a tiny fraction of the load and is joined unsalted.
_MAX_HOT_KEYS = 100_000
# Sampling fraction used when one side is unique. Hot keys are large enough for it to estimate their size within 10%.
_SAMPLED_SHARE = 0.01
# A broadcast side with at most this many rows per key keeps the other side's tasks roughly balanced.
_MAX_BROADCAST_ROWS_PER_KEY = 100

_GRID = "_grid"
_SALT = "_salt"
_MATCHED = "_matched"


class _SaltGrid(NamedTuple):
    """The number of buckets a hot key's rows are split into on each side. Each left-right bucket pair is one salt."""

    left: int
    right: int


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: Literal["inner", "left"] = "inner",
    *,
    unique: Literal["left", "right"] | None = None,
    left_keys: DataFrame | None = None,
    right_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the same rows as ``left.join(right, key, how)``, salting hot keys to spread them across tasks.

    Salting is skipped if the right side is small enough to broadcast and has low fan-out.
    Otherwise a pass over the join keys estimates each key's load from its input and output row counts.

    Args:
        unique: a side known to have one row per key, which is skipped during hot key detection.
        left_keys: a DataFrame with the same hot keys as ``left`` that is cheaper to scan, such as its source table.
        right_keys: the equivalent for ``right``. It must not contain keys that are missing from ``right``.
    """
    key_dfs = {
        "left": left if left_keys is None else left_keys,
        "right": right if right_keys is None else right_keys,
    }
    key_dfs["right"] = key_dfs["right"].filter(quoted_col(key).isNotNull())
    if _fits_broadcast(right) and (
        unique or not _has_high_key_fanout(key_dfs["right"], key)
    ):
        return left.join(right, key, how)
    grids = _find_hot_keys(
        {side: df for side, df in key_dfs.items() if side != unique}, key
    )
    if not grids:
        return left.join(right, key, how)

    ddl = f"_hot {left.schema[key].dataType.simpleString()}, {_GRID} struct<left: int, right: int>"
    hot_keys = broadcast(
        local_table(
            left.sparkSession, [(k, grid._asdict()) for k, grid in grids.items()], ddl
        )
    )
    non_null_right = right.filter(quoted_col(key).isNotNull()).withColumn(
        _MATCHED, lit(True)
    )
    # Force a sort-merge join, because a broadcast join would not redistribute the skewed rows.
    joined = (
        _add_salt(left, key, hot_keys, "left")
        .hint("merge")
        .join(
            _add_salt(non_null_right, key, hot_keys, "right").drop(_GRID),
            [key, _SALT],
            how,
        )
    )
    # A replicated left row matches under at least one salt, so drop its unmatched replicas.
    is_replicated = col(_GRID)["right"] > 1
    return joined.filter(col(_MATCHED).isNotNull() | ~is_replicated).drop(
        _GRID, _SALT, _MATCHED
    )


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's auto-broadcast join threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _has_high_key_fanout(df: DataFrame, key: str) -> bool:
    counts = df.groupBy(quoted_col(key).alias("key")).count()
    return not counts.filter(col("count") > _MAX_BROADCAST_ROWS_PER_KEY).isEmpty()


def _find_hot_keys(sides: dict[str, DataFrame], key: str) -> dict[object, _SaltGrid]:
    """Return a salt grid for each hot key, including null. An omitted side is assumed to have one row per key."""
    if len(sides) == 1:
        ((side, df),) = sides.items()
        if _fits_broadcast(df):
            return {}
        sampled = (
            df.select(quoted_col(key).alias("key"))
            .sample(_SAMPLED_SHARE, seed=0)
            .groupBy("key")
            .count()
        )
        counts = sampled.withColumns(
            {"left": lit(1.0), "right": lit(1.0), side: col("count") / _SAMPLED_SHARE}
        )
    else:
        left, right = (
            df.select(quoted_col(key).alias("key"), lit(side).alias("side"))
            for side, df in sides.items()
        )
        side_counts = (
            count_if(col("side") == side).cast("double").alias(side) for side in sides
        )
        counts = left.union(right).groupBy("key").agg(*side_counts)
    load = greatest(col("left") * col("right"), "left", "right").alias("load")
    observation = Observation()
    key_loads = counts.select("key", "left", "right", load).observe(
        observation, F.sum("load").alias("load")
    )
    candidates = (
        key_loads.filter(col("load") > _MIN_HOT_ROWS)
        .orderBy(desc("load"))
        .take(_MAX_HOT_KEYS)
    )
    if not candidates:
        return {}
    partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    threshold = min(observation.get["load"] / (2 * partitions), _MAX_ROWS_PER_TASK)
    return {
        row.key: _grid(
            row.left,
            row.right,
            math.ceil(
                _SALTS_PER_TASK_BUDGET * min(row.load / threshold, 2 * partitions)
            ),
        )
        for row in candidates
        if row.load > threshold
    }


def _grid(left_rows: float, right_rows: float, salts: int) -> _SaltGrid:
    """Return the grid of roughly ``salts`` cells that minimizes row replication."""
    left_buckets = (
        min(max(round(math.sqrt(salts * left_rows / right_rows)), 1), salts)
        if right_rows
        else salts
    )
    return _SaltGrid(left_buckets, math.ceil(salts / left_buckets))


def _add_salt(
    df: DataFrame, key: str, hot_keys: DataFrame, side: Literal["left", "right"]
) -> DataFrame:
    """Hash each row to a bucket and replicate it for every bucket of the other side. Non-hot keys get a single salt."""
    grid = coalesce(_GRID, struct(lit(1).alias("left"), lit(1).alias("right")))
    grid_df = (
        df.join(hot_keys, quoted_col(key).eqNullSafe(col("_hot")), "left")
        .withColumn(_GRID, grid)
        .drop("_hot")
    )
    # Buckets must be deterministic across task retries. Hashing the partition id spreads out duplicate rows.
    bucket_expr = pmod(
        xxhash64(*map(quoted, df.columns), spark_partition_id()), col(_GRID)[side]
    )
    bucket = col(_SALT)
    width = col(_GRID)["right"]
    size = col(_GRID)["left"] * col(_GRID)["right"]
    salts = (
        sequence(bucket * width, (bucket + 1) * width - 1)
        if side == "left"
        else sequence(bucket, size - 1, width)
    )
    return grid_df.withColumn(_SALT, bucket_expr).withColumn(_SALT, explode(salts))
