"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014).

An edge points from a ``node`` to a smaller ``root``. One step repartitions edges by node and contracts them within each
block; the other redirects every edge to its root's root (pointer jumping). The number of steps is logarithmic in the
length of the longest path, and no task has to hold a whole component in memory.
"""

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from cartlens.sources.storage import Workspace, materialize

EDGE_SCHEMA = "node long, root long"
# About a million edges at Spark's default Arrow batch size.
_BATCHES_PER_BLOCK = 100


def union_sets(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each index pair (union-find), where each label is the smallest index in its set."""
    while (is_disjoint := labels[left] != labels[right]).any():
        left = labels[left[is_disjoint]]
        right = labels[right[is_disjoint]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def build_star_edges(nodes: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root node to its set's root, the minimum needed to keep each set connected."""
    non_roots = np.flatnonzero(labels != np.arange(len(labels)))
    return pa.record_batch({"node": nodes[non_roots], "root": nodes[labels[non_roots]]})


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``root`` (the component's smallest node) and ``component_id`` (its smallest ``first_id``) to each node.

    Args:
        nodes: one row per ``node``, where ``first_id`` is the smallest id of the rows that the node represents.
        edges: undirected edges between ``node`` and ``root``; duplicates are allowed.
    """
    with Workspace() as workspace:
        star_edges = _contract_to_stars(edges, workspace)
        labelled = workspace.store(
            nodes.join(star_edges, "node", "left").withColumn(
                "root", coalesce("root", "node")
            )
        )
        # Materialize first: AQE only splits a skewed join key if both sides of the join come from a shuffle.
        component_ids = workspace.store(
            labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
        )
        return materialize(labelled.join(component_ids, "root"))


def _contract_to_stars(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Contract the graph until each non-root node has a single edge, pointing to its component's smallest node."""
    prev_intermediates = ()
    while True:
        edges = workspace.store(
            edges.select("node", "root")
            .repartition("node")
            .mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        workspace.release(*prev_intermediates)
        unconverged = workspace.store(_find_unconverged_nodes(edges))
        if unconverged.isEmpty():
            return edges
        prev_intermediates = (edges, unconverged)
        edges = edges.join(unconverged, "root", "left").select(
            "node", coalesce("lower", "root").alias("root")
        )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    while block := list(islice(batches, _BATCHES_PER_BLOCK)):
        edges = pa.concat_batches(block)
        nodes, endpoints = np.unique(
            np.stack([edges["node"], edges["root"]]), return_inverse=True
        )
        yield build_star_edges(
            nodes, union_sets(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with multiple roots and roots that have a root themselves, with their smallest root as ``lower``."""
    parent_edges = edges.select(col("node").alias("root"), col("root").alias("lower"))
    return (
        parent_edges.unionByName(edges.select("root"), allowMissingColumns=True)
        .groupBy("root")
        .agg(F.min("lower").alias("lower"), count("*").alias("edges"))
        .filter(col("lower").isNotNull() & (col("edges") > 1))
        .drop("edges")
    )
