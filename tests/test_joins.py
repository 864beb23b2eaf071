"""Test that the skew join matches a regular join and distributes hot keys across partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from cartlens.operators import joins
from cartlens.operators.joins import skew_join
from cartlens.sources.local import local_table
from tests.checks import assert_same_rows, executed_plan, settings


@pytest.fixture
def without_broadcasts(spark):
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


def make_keyed_df(spark, value_column, key_counts):
    rows = [(key, i % 7) for key, count in key_counts.items() for i in range(count)]
    return local_table(spark, rows, f"key string, {value_column} int")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_regular_join_with_hot_keys_on_either_side(
    spark, without_broadcasts, monkeypatch, how
):
    monkeypatch.setattr(joins, "_MIN_HOT_ROWS", 0)
    left = make_keyed_df(
        spark,
        "a",
        {
            "left": 60,
            "both": 40,
            "right": 2,
            "lonely left": 40,
            None: 50,
            "x": 1,
            "y": 2,
        },
    )
    right = make_keyed_df(
        spark,
        "b",
        {
            "left": 2,
            "both": 30,
            "right": 20,
            "lonely right": 40,
            None: 50,
            "x": 3,
            "z": 1,
        },
    )
    salted_df = skew_join(left, right, "key", how)
    expected_df = left.join(right, "key", how)
    assert "_salt" in executed_plan(salted_df)
    assert salted_df.columns == expected_df.columns
    assert_same_rows(salted_df.collect(), expected_df.collect())


@pytest.mark.parametrize("hot_side", ["left", "right"])
@pytest.mark.parametrize("identical_rows", [False, True])
@pytest.mark.parametrize("declared", [False, True])
def test_hot_key_is_split_across_partitions(
    spark, without_broadcasts, hot_side, identical_rows, declared
):
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).otherwise(row_id).alias("key")
    skewed_df = spark.range(0, 150_000, numPartitions=64).select(
        key, (key if identical_rows else row_id).alias("a")
    )
    unique_df = spark.range(150_000).groupBy(row_id.alias("key")).count()
    left, right = (
        (skewed_df, unique_df) if hot_side == "left" else (unique_df, skewed_df)
    )
    unique_side = {"left": "right", "right": "left"}[hot_side] if declared else None
    partition_sizes = (
        skew_join(left, right, "key", "left", unique=unique_side)
        .groupBy(spark_partition_id())
        .count()
    )
    max_partition_rows, total_rows = partition_sizes.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert max_partition_rows < total_rows / 4


def test_small_right_side_is_broadcast_without_salting(spark):
    plan = executed_plan(
        skew_join(
            make_keyed_df(spark, "a", {"x": 50_000}),
            make_keyed_df(spark, "b", {"x": 1}),
            "key",
        )
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.parametrize("broadcast_limit", ["-1", "100m"])
def test_key_skewed_only_by_join_fan_out_is_split_across_partitions(
    spark, without_broadcasts, broadcast_limit
):
    key = when(col("id") < 4000, 0).otherwise(col("id")).alias("key")
    left, right = (
        spark.range(200_000).select(key, col("id").alias(name)) for name in "ab"
    )
    overrides = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    with settings(spark, overrides):
        by_partition = skew_join(left, right, "key").groupBy(spark_partition_id())
        stats = by_partition.agg(
            F.count("*").alias("rows"), F.sum(col("a") * col("b")).alias("products")
        ).toPandas()
    assert stats.rows.sum() == 4000**2 + 196_000 > 4 * stats.rows.max()
    assert stats.products.sum() == sum(range(4000)) ** 2 + sum(
        n * n for n in range(4000, 200_000)
    )
