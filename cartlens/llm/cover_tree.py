"""Cover tree over a single task's unit vectors, with dual-tree traversal for similarity search.

See Beygelzimer, Kakade and Langford (2006) and Curtin et al. (2013). Uses chord distance, ``sqrt(2 - 2 * cosine)``.
"""

import math
from collections.abc import Iterator

import numpy as np

from cartlens.llm.arrays import run_start_mask, lengths_to_offsets, concat_ranges

# Chord distances between nearly equal vectors are only accurate to about 1e-8, so bound checks use this tolerance.
ROUNDING_MARGIN = 1e-6
_NODES_PER_STEP = 128


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class CoverTree:
    """A tree of nested balls, where a node's children cover its points at the next smaller power-of-two radius.

    Sibling centres are further apart than that radius, and the first child inherits its parent's centre. Levels
    with a single child are skipped. Node 0 is the root, and every point has its own leaf.

    Attributes:
        order: point indices, arranged so that each node's points are contiguous, with its centre first.
        starts, sizes: the offset and length of each node's slice of ``order``.
        radii: each node's covering radius, the distance from its centre to its furthest point.
    """

    def __init__(self, points: np.ndarray) -> None:
        self.order = np.arange(len(points))
        starts = [0]
        sizes = [len(points)]
        radii = [float(chord_distance((points @ points[0]).min()))]
        child_counts = []
        while (node := len(child_counts)) < len(starts):
            if sizes[node] == 1:
                child_counts.append(0)
                continue
            members = self.order[starts[node] : starts[node] + sizes[node]]
            centres, cosines = _build_greedy_cover(points[members], radii[node])
            by_centre = np.lexsort((centres != np.arange(len(members)), centres))
            members[:] = members[by_centre]
            child_starts = np.flatnonzero(run_start_mask(centres[by_centre]))
            child_counts.append(len(child_starts))
            starts += (starts[node] + child_starts).tolist()
            sizes += np.diff(child_starts, append=len(members)).tolist()
            radii += chord_distance(
                np.minimum.reduceat(cosines[by_centre], child_starts)
            ).tolist()
        self.starts = np.array(starts)
        self.sizes = np.array(sizes)
        self.radii = np.array(radii)
        self._points = points
        self._balls = np.column_stack(
            [
                points[self.order[starts]],
                self.radii,
                np.ones(len(radii)),
                self.radii**2 / 2,
            ]
        )
        self._first_children = np.where(
            self.sizes == 1,
            np.arange(len(starts)),
            1 + lengths_to_offsets(child_counts)[:-1],
        )
        self._child_counts = np.maximum(child_counts, 1)

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        """Return the index of each node's centre point."""
        return self.order[self.starts[nodes]]

    def members(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated point indices of the given nodes, and the node each point belongs to."""
        return self.order[
            concat_ranges(self.starts[nodes], self.sizes[nodes])
        ], np.repeat(nodes, self.sizes[nodes])

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of point weights for each node."""
        prefix_sums = lengths_to_offsets(weights[self.order])
        return prefix_sums[self.starts + self.sizes] - prefix_sums[self.starts]

    def linked_nodes(
        self, other: "CoverTree", threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of node pairs, one node from each tree, whose point pairs all meet the cosine threshold.

        Each matching point pair belongs to exactly one node pair. Both trees are traversed together. A node pair is
        pruned if its lower distance bound rules out a match, and emitted whole if its upper bound guarantees one.
        """
        root = np.zeros(1, np.int64)
        return self._descend(root, other, root, np.ones((1, 1), bool), threshold)

    def _descend(
        self,
        nodes: np.ndarray,
        other: "CoverTree",
        other_nodes: np.ndarray,
        pending: np.ndarray,
        threshold: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        pending = pending & self._in_reach(nodes, other, other_nodes, threshold)
        rows = pending.any(axis=1)
        columns = pending.any(axis=0)
        nodes = nodes[rows]
        other_nodes = other_nodes[columns]
        pending = pending[rows][:, columns]

        cosines = (
            self._points[self.centres(nodes)]
            @ other._points[other.centres(other_nodes)].T
        )
        excess_distance = chord_distance(cosines) - chord_distance(threshold)
        slack = self.radii[nodes, None] + (other.radii[other_nodes] + ROUNDING_MARGIN)
        is_leaf_pair = (self.sizes[nodes, None] == 1) & (other.sizes[other_nodes] == 1)
        is_linked = pending & (
            (is_leaf_pair & (cosines >= threshold)) | (excess_distance <= -slack)
        )
        rows, columns = np.nonzero(is_linked)
        yield nodes[rows], other_nodes[columns]

        pending = pending & ~is_linked & ~is_leaf_pair
        children, parents = self._children(nodes, pending.any(axis=1))
        for start in range(0, len(children), _NODES_PER_STEP):
            batch = slice(start, start + _NODES_PER_STEP)
            batch_pending = pending[parents[batch]]
            other_children, other_parents = other._children(
                other_nodes, batch_pending.any(axis=0)
            )
            yield from self._descend(
                children[batch],
                other,
                other_children,
                batch_pending[:, other_parents],
                threshold,
            )

    def _in_reach(
        self,
        nodes: np.ndarray,
        other: "CoverTree",
        other_nodes: np.ndarray,
        threshold: float,
    ) -> np.ndarray:
        """Return a mask of node pairs whose centre distance is at most their summed radii plus the threshold distance.

        Squaring gives ``2 - 2 * cosine <= (search radius + other radius) ** 2``, which expands to one matrix product.
        """
        search_radii = self.radii[nodes] + chord_distance(threshold) + ROUNDING_MARGIN
        queries = np.column_stack(
            [
                self._points[self.centres(nodes)],
                search_radii,
                search_radii**2 / 2,
                np.ones(len(nodes)),
            ]
        )
        return queries @ other._balls[other_nodes].T >= 1

    def _children(
        self, nodes: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected nodes' children and each child's parent index in ``nodes``. A leaf is its own child."""
        counts = self._child_counts[nodes[mask]]
        return concat_ranges(self._first_children[nodes[mask]], counts), np.repeat(
            np.flatnonzero(mask), counts
        )


def _build_greedy_cover(
    points: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily cover a ball's points at the next level, returning each point's centre and cosine similarity to it."""
    centres = np.arange(len(points))
    cosines = np.ones(len(points))
    if radius < ROUNDING_MARGIN or len(points) == 2:
        return centres, cosines
    child_radius = 2.0 ** (math.ceil(math.log2(radius - ROUNDING_MARGIN / 2)) - 1)
    min_cosine = 1 - child_radius**2 / 2
    uncovered = np.arange(len(points))
    while len(uncovered):
        candidates = uncovered[:_NODES_PER_STEP]
        covers = np.triu(points[candidates] @ points[candidates].T >= min_cosine, 1)
        is_centre = np.ones(len(candidates), bool)
        for candidate in np.flatnonzero(covers.any(axis=1)):
            if is_centre[candidate]:
                is_centre &= ~covers[candidate]
        new_centres = candidates[is_centre]
        remaining = np.concatenate(
            [candidates[~is_centre], uncovered[_NODES_PER_STEP:]]
        )
        similarities = points[remaining] @ points[new_centres].T
        max_similarities = similarities.max(axis=1)
        is_covered = max_similarities >= min_cosine
        centres[remaining[is_covered]] = new_centres[
            similarities[is_covered].argmax(axis=1)
        ]
        cosines[remaining[is_covered]] = max_similarities[is_covered]
        uncovered = remaining[~is_covered]
    return centres, cosines
