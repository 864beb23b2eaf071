"""Test source targets, epochs and weighted sampling in data mixing."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from cartlens.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.checks import assert_same_rows, settings
from tests.llm.corpus import (
    CLASHING_NAMES,
    assert_runs_no_python,
    make_documents,
    edge_case_rows,
    generate_text,
)

COLUMNS = "doc_id long, text string, source string"


def group_by_source(plan):
    groups = defaultdict(list)
    for row in plan:
        groups[row.source].append(row)
    return groups


def test_targets_are_capped_redistributed_and_met(spark):
    # In code point order the weights are B 5, a 2, é 1 and null 5. Null is capped only after B's excess is redistributed.
    sources = ["B"] * 2 + ["a"] * 20 + ["é"] * 163 + [None] * 30
    rows = [
        (index, generate_text(index, 10), source)
        for index, source in enumerate(sources)
    ]
    plan = plan_mix(make_documents(spark, rows, COLUMNS))
    assert_runs_no_python(plan)
    expected = {
        "B": (20, 60, {3}),
        "a": (200, 600, {3}),
        "é": (1630, 590, {0, 1}),
        None: (300, 900, {3}),
    }
    for source, source_rows in group_by_source(plan.collect()).items():
        size, target, copies = expected[source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (size, target)
        }
        assert {row.copies for row in source_rows} == copies and sum(
            row.taken for row in source_rows
        ) == target
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            plan_mix(make_documents(spark, rows[::-1], COLUMNS)).collect(),
            plan.collect(),
        )


def test_full_epochs_come_first_and_remainder_is_quality_weighted(spark):
    rows = [(index, "one", "web") for index in range(4000)] + [
        (4000, "left out", "other")
    ]
    config = MixConfig(
        {"web": 1},
        budget_share=1.1,
        quality=lambda _: lit([1.0, 4.0, 0.0, None])[col("doc_id") % 4],
    )
    plan = group_by_source(
        plan_mix(make_documents(spark, rows, COLUMNS), config).collect()
    )
    assert {row.copies for row in plan["web"]} == {1, 2} and plan["other"][
        0
    ].copies == 0
    extra_copies = [
        sum(row.copies - 1 for row in plan["web"] if row.doc_id % 4 == bucket)
        for bucket in range(4)
    ]
    assert sum(extra_copies) == 402 and extra_copies[2:] == [0, 0]
    # With exponential sampling keys, the unsampled fraction at weight 4 is the fourth power of that at weight 1.
    assert 1 - extra_copies[1] / 1000 == pytest.approx(
        (1 - extra_copies[0] / 1000) ** 4, abs=0.08
    )


def test_large_duplicate_group_spans_partitions_and_respects_budget(spark):
    rows = [
        (7, "said once more", source, f"site {index}")
        for source in ("a", "b")
        for index in range(400)
    ]
    docs = make_documents(spark, rows, f"{COLUMNS}, site string")
    config = MixConfig({"a": 13, "b": 3})
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        plan = plan_mix(docs, config).withColumn("task", spark_partition_id()).collect()
        mixed = mix_documents(docs, config).collect()
    copies = Counter((row.source, row.copies) for row in plan)
    assert copies == {("a", 2): 250, ("a", 1): 150, ("b", 1): 150, ("b", 0): 250}
    assert len({row.task for row in plan}) > 2
    assert Counter(row.source for row in mixed) == {"a": 650, "b": 150}
    assert Counter(
        source for source, _ in {(row.source, row.site) for row in mixed}
    ) == {"a": 400, "b": 150}
    assert_same_rows(mix_documents(docs.repartition(5), config).collect(), mixed)


def test_mix_repeats_edge_case_rows_as_planned(spark):
    rows = [(*row, "odd") for row in edge_case_rows()[:-1]] + [
        (*edge_case_rows()[-1], None),
        (1, None, "silent"),
    ]
    docs = make_documents(spark, rows, COLUMNS)
    plan = plan_mix(docs).collect()
    assert len(plan) == len(rows) and sum(
        source_rows[0].target for source_rows in group_by_source(plan).values()
    ) == pytest.approx(sum(row.size for row in plan))
    expected = [(*row, *CLASHING_NAMES) for row in rows[3:-2] * 3 + [rows[-2]]]
    assert_same_rows(mix_documents(docs).collect(), expected)
    assert plan_mix(docs.limit(0)).isEmpty()
