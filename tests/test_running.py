"""Tests that range-partitioned running aggregates match a sequential computation."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, when

from cartlens.operators.running import with_preceding_max, with_preceding_sums
from cartlens.sources.local import local_table
from tests.checks import settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
AMOUNTS = [None, None, *(i * 37 % (i + 5) if i % 4 else None for i in range(200))]


@pytest.fixture
def amounts(spark):
    with settings(spark, NO_COALESCE_CONF):
        yield local_table(
            spark, list(enumerate(AMOUNTS))[::-1], "place int, amount bigint"
        )


def test_running_aggregates_accumulate_across_partitions(spark):
    values = [random.Random(seed).randint(0, 99) for seed in range(500)]
    df = local_table(
        spark, list(enumerate(values)), "place long, value long"
    ).repartition(4)
    with settings(spark, NO_COALESCE_CONF):
        sum_rows = (
            with_preceding_sums(df, ["place"], before=col("value"))
            .orderBy("place")
            .collect()
        )
        sparse_max_df = with_preceding_max(
            df, ["place"], last=when(col("place").isin(3, 450), col("place"))
        )
    assert [row.before for row in sum_rows] == [0, *accumulate(values)][:-1]
    assert [row.last for row in sparse_max_df.orderBy("place").collect()] == [
        None
    ] * 4 + [3] * 447 + [450] * 49


def test_preceding_sums_treat_nulls_as_zero(amounts):
    rows = (
        with_preceding_sums(amounts, ["place"], before=col("amount"))
        .orderBy("place")
        .collect()
    )
    assert [row.before for row in rows] == list(
        accumulate((amount or 0 for amount in AMOUNTS[:-1]), initial=0)
    )


def test_preceding_max_is_null_until_after_first_non_null_value(amounts):
    rows = (
        with_preceding_max(amounts, ["place"], before=col("amount"))
        .orderBy("place")
        .collect()
    )
    expected = [
        max(set(AMOUNTS[:i]) - {None}, default=None) for i in range(len(AMOUNTS))
    ]
    assert [row.before for row in rows] == expected


def test_empty_input_returns_empty_result(amounts):
    assert with_preceding_sums(
        amounts.limit(0), ["place"], before=col("amount")
    ).isEmpty()
