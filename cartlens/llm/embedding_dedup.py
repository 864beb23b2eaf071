"""Exact near-duplicate detection for embeddings, using dual-tree traversal of nested bounding balls.

The top levels of the tree are stored as a DataFrame. Cells too large for one task are split level by level around
sampled members, and a join propagates the candidate cell pairs that cannot be pruned by their covering radii. Each
remaining pair becomes a task that continues the traversal on the two cells' cover trees. Tasks return a link count and
one spanning edge per vector, never all matching pairs. Exact duplicates are collapsed into one weighted vector.

Results are exact for any input, but cost depends on the data distribution. Pruning works well when vectors are
clustered or have low intrinsic dimensionality. For uniformly distributed high-dimensional vectors it has little
effect, and the cost per label becomes nearly quadratic in the number of distinct vectors.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from cartlens.llm.components import union_sets, with_components
from cartlens.llm.cover_tree import ROUNDING_MARGIN, CoverTree, chord_distance
from cartlens.llm.documents import let
from cartlens.sources.storage import Workspace, materialize

_MAX_CHILD_CELLS = 16


def cluster_embeddings(
    vectors: DataFrame, threshold: float = 0.98, cell_size: int = 4096
) -> DataFrame:
    """Cluster rows of ``vec_id``, ``embedding`` and ``label``, linking same-label rows that meet the cosine threshold.

    Returns one row per input row: ``vec_id``; ``n_links``, the number of other rows linked to it; ``component_id``,
    the smallest id in its connected component; and ``kept``, whether ``vec_id`` equals ``component_id``.

    A row has no links if its label is null, or its vector is null, empty, all zeros or has a null or non-finite
    element. Vectors of different dimensions are never linked. Duplicate rows link to each other. A row with a null id
    is linked as usual, but never supplies the component id and is not kept. Other columns are ignored. Empty input
    produces empty output.

    Args:
        threshold: the minimum cosine similarity for a link, computed in double precision.
        cell_size: the maximum number of distinct vectors per cell. A task holds two cells. Does not affect the result.
    """
    if not -1 <= threshold < 1 or cell_size < 1:
        raise ValueError(
            "threshold must be at least -1 and below 1, and cell_size positive"
        )
    rows = vectors.select(
        col("vec_id").cast("long").alias("vec_id"), "label", "embedding"
    )
    is_valid = coalesce(
        col("label").isNotNull() & _is_finite_nonzero(col("embedding")), lit(False)
    )
    with Workspace() as workspace:
        points = workspace.store(
            rows.filter(is_valid)
            .groupBy("label", "embedding")
            .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
            .withColumn("node", monotonically_increasing_id())
        )
        edges = workspace.store(
            _find_similarity_links(points, threshold, cell_size, workspace)
        )
        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        components = with_components(
            points.select("node", "first_id").join(link_counts, "node", "left"), edges
        )
        n_links = zeroifnull(col("links")) + col("copies") - 1
        clustered = materialize(
            rows.filter(is_valid)
            .join(points, ["label", "embedding"])
            .join(components, "node")
            .select("vec_id", n_links.alias("n_links"), "component_id")
        )
    invalid = rows.filter(~is_valid).select(
        "vec_id", lit(0).alias("n_links"), col("vec_id").alias("component_id")
    )
    is_representative = coalesce(col("vec_id") == col("component_id"), lit(False))
    return clustered.unionByName(invalid).withColumn("kept", is_representative)


def _is_finite_nonzero(vector: Column) -> Column:
    return forall(vector, lambda x: F.abs(x) < float("inf")) & exists(
        vector, lambda x: x != 0
    )


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _distance(left: Column, right: Column) -> Column:
    return sqrt(greatest(2 - 2 * _dot(left, right), lit(0.0)))


def _l2_normalize(vector: Column) -> Column:
    """Scale a vector to unit length, dividing by its largest absolute value first so the squares cannot overflow."""

    def divide(values: Column, divisor: Column) -> Column:
        return let(
            divisor,
            lambda denominator: transform(
                values, lambda x: x.cast("double") / denominator
            ),
        )

    scaled = divide(vector, greatest(array_max(vector), -array_min(vector)))
    return let(scaled, lambda values: divide(values, sqrt(_dot(values, values))))


def _find_similarity_links(
    points: DataFrame, threshold: float, cell_size: int, workspace: Workspace
) -> DataFrame:
    """Return one row per cell pair and linked ``node``, with its weighted ``links`` count and a connected ``root``."""
    points = points.withColumn("length", size("embedding"))
    roots = workspace.store(
        points.groupBy("label", "length").agg(F.min("node").alias("cell"))
    )
    # A cell's id is the id of its centre node. The maximum distance between unit vectors is 2.
    assignments = workspace.store(
        points.join(roots, ["label", "length"]).select(
            "node", "copies", "embedding", "cell", lit(2.0).alias("away")
        )
    )
    pairs = roots.select(col("cell").alias("left"), col("cell").alias("right"))
    while not (
        oversized := workspace.store(
            assignments.groupBy("cell").count().filter(col("count") > cell_size)
        )
    ).isEmpty():
        prev_level = (assignments, pairs, oversized)
        assignments = workspace.store(
            _assign_to_nearest_centre(
                assignments,
                workspace.store(_select_centres(assignments, oversized, cell_size)),
            )
        )
        pairs = workspace.store(
            _expand_candidate_pairs(
                pairs, workspace.store(_balls(assignments)), threshold
            )
        )
        workspace.release(*prev_level)

    def link_cell_pair(cells: pa.Table) -> pa.Table:
        return _link_cells(cells, threshold)

    pair_cells = pairs.withColumn(
        "cell", explode(array_distinct(array("left", "right")))
    )
    members = assignments.select("cell", "node", "copies", "embedding").join(
        pair_cells, "cell"
    )
    return members.groupBy("left", "right").applyInArrow(
        link_cell_pair, "node long, links long, root long"
    )


def _select_centres(
    assignments: DataFrame, oversized: DataFrame, cell_size: int
) -> DataFrame:
    """Select child ``centres`` for each oversized cell: its current centre plus members sampled by hash."""
    window = Window.partitionBy("cell").orderBy(
        col("node") != col("cell"), xxhash64("embedding", "count")
    )
    return (
        assignments.join(oversized, "cell")
        .withColumn("pick", row_number().over(window))
        .filter(col("pick") <= _MAX_CHILD_CELLS)
        .filter(col("pick") <= ceil(2 * col("count") / cell_size))
        .groupBy("cell")
        .agg(
            collect_list(
                struct("node", _l2_normalize(col("embedding")).alias("unit"))
            ).alias("centres")
        )
    )


def _assign_to_nearest_centre(assignments: DataFrame, centres: DataFrame) -> DataFrame:
    """Reassign members of oversized cells to their nearest new centre, breaking ties by hash to avoid skew."""

    def find_nearest_centre(unit_vector: Column) -> Column:
        def sort_key(centre: Column) -> Column:
            return struct(
                (centre["node"] != col("node")).alias("is_other"),
                _distance(unit_vector, centre["unit"]).alias("away"),
                xxhash64("node", centre["node"]).alias("lot"),
                centre["node"].alias("cell"),
            )

        return array_min(transform("centres", sort_key))

    reassigned = assignments.join(centres, "cell", "left").withColumn(
        "nearest",
        when(
            col("centres").isNotNull(),
            let(_l2_normalize(col("embedding")), find_nearest_centre),
        ),
    )
    assignment_cols = (
        coalesce(f"nearest.{name}", name).alias(name) for name in ("cell", "away")
    )
    return reassigned.select(
        "node", "copies", "embedding", col("cell").alias("parent"), *assignment_cols
    )


def _balls(assignments: DataFrame) -> DataFrame:
    """Return each cell with its ``parent``, the ``unit`` vector at its centre and its covering ``radius``."""
    centres = assignments.filter(col("node") == col("cell")).select(
        "cell", _l2_normalize(col("embedding")).alias("unit")
    )
    return (
        assignments.groupBy("parent", "cell")
        .agg(F.max("away").alias("radius"))
        .join(centres, "cell")
    )


def _expand_candidate_pairs(
    pairs: DataFrame, balls: DataFrame, threshold: float
) -> DataFrame:
    """Expand each cell pair into pairs of child cells, pruning those too far apart to contain a link."""
    for side in ("left", "right"):
        ball = struct("cell", "unit", "radius").alias(f"{side}_ball")
        pairs = pairs.join(balls.select(col("parent").alias(side), ball), side)
    left = col("left_ball")
    right = col("right_ball")
    min_distance = (
        _distance(left["unit"], right["unit"]) - left["radius"] - right["radius"]
    )
    return (
        pairs.filter((col("left") != col("right")) | (left["cell"] <= right["cell"]))
        .filter(min_distance <= float(chord_distance(threshold)) + ROUNDING_MARGIN)
        .select(left["cell"].alias("left"), right["cell"].alias("right"))
    )


def _link_cells(cells: pa.Table, threshold: float) -> pa.Table:
    """Find links between two cells, or within a single cell, by traversing their cover trees."""
    nodes, copies, cell_ids = (
        cells[name].to_numpy() for name in ("node", "copies", "cell")
    )
    vectors = (
        cells["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(cells), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cell_rows = [np.flatnonzero(cell_ids == cell_id) for cell_id in np.unique(cell_ids)]
    trees = [CoverTree(vectors[rows]) for rows in cell_rows]
    weights = [tree.totals(copies[rows]) for tree, rows in zip(trees, cell_rows)]
    subtree_link_counts = [np.zeros_like(weight) for weight in weights]

    labels = np.arange(len(cells))
    for left, right in trees[0].linked_nodes(trees[-1], threshold):
        np.add.at(subtree_link_counts[0], left, weights[-1][right])
        if len(cell_rows) == 2:
            np.add.at(subtree_link_counts[1], right, weights[0][left])
        labels = union_sets(
            labels,
            cell_rows[0][trees[0].centres(left)],
            cell_rows[-1][trees[-1].centres(right)],
        )

    # Within a single cell every vector also matches itself, so subtract the self-matches.
    link_counts = np.zeros_like(copies) if len(cell_rows) == 2 else -copies
    for rows, tree, counts in zip(cell_rows, trees, subtree_link_counts):
        members, tree_nodes = tree.members(np.flatnonzero(counts))
        np.add.at(link_counts, rows[members], counts[tree_nodes])
        labels = union_sets(labels, rows[members], rows[tree.centres(tree_nodes)])
    return pa.table(
        {"node": nodes, "links": link_counts, "root": nodes[labels]}
    ).filter(link_counts > 0)
