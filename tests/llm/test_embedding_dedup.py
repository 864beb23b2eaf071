"""Test cover trees and embedding clusters against brute-force pairwise comparison."""

import numpy as np
import pytest

from cartlens.llm.cover_tree import CoverTree, chord_distance
from cartlens.llm.embedding_dedup import cluster_embeddings
from tests.checks import assert_same_rows
from tests.llm.corpus import make_documents, reference_component_ids

COLUMNS = "vec_id long, embedding array<double>, label int"


def l2_normalize(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def generate_embeddings(seed, size, dimensions):
    """Generate unit vectors around fixed centres, with noise ranging from none to nearly uniform scatter."""
    rng = np.random.default_rng(seed)
    centres = l2_normalize(np.random.default_rng(0).normal(size=(4, dimensions)))[
        rng.integers(4, size=size)
    ]
    noise_scales = rng.choice([0, 0.02, 0.14, 0.2, 5], size)[:, None]
    return l2_normalize(
        centres + noise_scales * l2_normalize(rng.normal(size=(size, dimensions)))
    )


@pytest.mark.parametrize("dimensions", [2, 5, 64])
@pytest.mark.parametrize("threshold", [0.5, 0.98])
def test_traversal_covers_every_similar_pair_exactly_once(dimensions, threshold):
    left = generate_embeddings(1, 400, dimensions)
    right = generate_embeddings(2, 300, dimensions)
    left_tree = CoverTree(left)
    right_tree = CoverTree(right)
    pair_counts = np.zeros((400, 300), int)
    for nodes in left_tree.linked_nodes(right_tree, threshold):
        for left_node, right_node in np.stack(nodes, axis=1)[:, :, None]:
            pair_counts[
                np.ix_(
                    left_tree.members(left_node)[0], right_tree.members(right_node)[0]
                )
            ] += 1
    assert np.array_equal(pair_counts, left @ right.T >= threshold)


def test_pruning_separates_pairs_just_above_and_below_threshold():
    left, orthogonal = np.linalg.qr(np.random.default_rng(6).normal(size=(64, 64)))[
        0
    ].reshape(2, 32, 64)
    cosines = 0.98 + np.resize([1e-12, -1e-12], 32)[:, None]
    left_tree = CoverTree(left)
    right_tree = CoverTree(cosines * left + np.sqrt(1 - cosines**2) * orthogonal)
    pairs = [
        pair
        for a, b in left_tree.linked_nodes(right_tree, 0.98)
        for pair in zip(left_tree.centres(a), right_tree.centres(b))
    ]
    assert sorted(pairs) == [(index, index) for index in range(0, 32, 2)]


def test_nodes_cover_their_points_and_radii_halve():
    points = generate_embeddings(3, 500, 6)
    tree = CoverTree(points)
    members, nodes = tree.members(np.arange(len(tree.sizes)))
    distances = chord_distance(
        (points[members] * points[tree.centres(nodes)]).sum(axis=1)
    )
    assert (distances <= tree.radii[nodes] + 1e-7).all()
    for point in range(0, 500, 25):
        radii = tree.radii[nodes[members == point]]
        assert (np.diff(np.ceil(np.log2(radii[radii > 1e-6]))) <= -1).all()


def test_traversal_stops_at_roots_for_tight_and_distant_clusters():
    noise = np.random.default_rng(4).normal(scale=0.002, size=(300, 16))
    tree, distant_tree = (
        CoverTree(l2_normalize(np.eye(16)[axis] + noise)) for axis in (0, 1)
    )
    assert [(a.tolist(), b.tolist()) for a, b in tree.linked_nodes(tree, 0.98)] == [
        ([0], [0])
    ]
    assert [
        (a.tolist(), b.tolist()) for a, b in tree.linked_nodes(distant_tree, 0.98)
    ] == [([], [])]


@pytest.mark.parametrize("cell_size", [25, 4096])
def test_clusters_match_brute_force(spark, cell_size):
    points = generate_embeddings(5, 600, 4)
    ids = [None, 7, *range(2, 600)]
    labels = np.array([0] * 500 + [1] * 99 + [2])
    scaled = points * np.resize([1, 1, 3, 1e200, 1e-200], 600)[:, None]
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 0, 0],
        [float("nan")] * 4,
        [float("inf"), 1, 1, 1],
    ] * 2
    edge_cases = [
        (1000 + index, vector, 0)
        for index, vector in enumerate([*invalid_vectors, [1.0, 0.0]])
    ]
    edge_cases += [(2000, points[5].tolist(), None), (2001, points[5].tolist(), None)]
    rows = [*zip(ids, scaled.tolist(), labels.tolist()), *edge_cases]

    adjacency = (points @ points.T >= 0.98) & (labels[:, None] == labels)
    cluster_ids = reference_component_ids(ids, adjacency)
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    expected = [
        (vec_id, degree, cluster_id, vec_id is not None and vec_id == cluster_id)
        for vec_id, degree, cluster_id in zip(ids, degrees, cluster_ids)
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _, _ in edge_cases]
    assert_same_rows(
        cluster_embeddings(
            make_documents(spark, rows, COLUMNS), cell_size=cell_size
        ).collect(),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    result = cluster_embeddings(make_documents(spark, [], COLUMNS))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ] and result.isEmpty()
