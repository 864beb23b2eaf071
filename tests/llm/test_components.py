"""Tests for the connected components algorithm used by several operators."""

import random
from itertools import pairwise

from cartlens.llm.components import with_components
from cartlens.sources.local import local_table
from tests.checks import settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_finds_long_path_and_star_components_across_partitions(spark):
    path = random.Random(1).sample(range(300), 300)
    edges = [
        *pairwise(path),
        *((400, leaf) for leaf in range(300, 400)),
        (7, 7),
        (400, 300),
    ]
    nodes = local_table(
        spark, [(node, 1000 - node) for node in range(402)], "node long, first_id long"
    )
    with settings(spark, NO_COALESCE_CONF):
        actual = with_components(
            nodes, local_table(spark, edges, "node long, root long")
        ).collect()
    expected = {node: (0, 701) for node in range(300)} | {
        node: (300, 600) for node in range(300, 401)
    }
    assert {row.node: (row.root, row.component_id) for row in actual} == expected | {
        401: (401, 599)
    }
