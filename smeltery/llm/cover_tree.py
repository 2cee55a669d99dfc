"""Cover trees over unit vectors (Beygelzimer, Kakade and Langford, 2006), with dual-tree traversal.

For unit vectors, Euclidean distance decreases as cosine similarity increases. A similarity threshold
is therefore a distance threshold, and the triangle inequality can accept or prune whole subtree pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from smeltery.llm.arrays import concat_ranges, runs

LEAVES_PER_NODE = 8
# Accept or prune a node pair only if its bound clears the threshold by this margin, which far exceeds rounding error.
MARGIN = 1e-6


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each vector, applying max-abs scaling first to avoid overflow and underflow when squaring."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def distance(cosines: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


class CoverTree:
    """A tree of nested balls whose radius at least halves at each level, with single points as leaves.

    Node ``n`` covers the ``sizes[n]`` points in ``order`` starting at offset ``starts[n]``. The first
    point is its centre, and all points lie within ``radii[n]`` of it. Node 0 is the root, and a
    node's first child shares its centre.
    """

    def __init__(self, points: np.ndarray):
        self.points = points
        self.order = np.arange(len(points))
        nodes = [(0, len(points))]
        radii = []
        children = []
        for node, (start, size) in enumerate(nodes):
            if size == 1:
                radii.append(0.0)
                children.append((node, 1))
                continue
            members = self.order[start : start + size]
            radii.append(distance((points[members] @ points[members[0]]).min()))
            centres = _assign_centres(points[members], radii[-1])
            members[:] = members[np.argsort(centres, kind="stable")]
            child_starts, child_sizes = runs(np.sort(centres))
            children.append((len(nodes), len(child_starts)))
            nodes.extend(zip((start + child_starts).tolist(), child_sizes.tolist()))
        self.starts, self.sizes = np.array(nodes).T
        self.centres = self.order[self.starts]
        self.radii = np.array(radii)
        self._first_children, self._child_counts = np.array(children).T

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of ``nodes``. A leaf is treated as its own child."""
        return concat_ranges(self._first_children[nodes], self._child_counts[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the concatenated point indices of ``nodes``."""
        return self.order[concat_ranges(self.starts[nodes], self.sizes[nodes])]


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (left, right) node pairs in which every point pair has a cosine similarity of at least ``threshold``.

    Each matching point pair is covered by exactly one node pair. In a self-join, where both
    arguments are the same tree, every point also matches itself.
    """
    max_distance = distance(threshold)
    root = np.zeros(1, np.int64)
    # Each entry holds a node from either tree and its unresolved candidates from the other tree.
    stack = [(False, root, root)]
    while stack:
        swapped, node, candidates = stack.pop()
        query_tree, ref_tree = (right, left) if swapped else (left, right)
        ref_children = ref_tree.children(candidates)
        ref_centres = ref_tree.points[ref_tree.centres[ref_children]]
        for query_children in _iter_blocks(query_tree.children(node)):
            cosines = (
                query_tree.points[query_tree.centres[query_children]] @ ref_centres.T
            )
            radius_sums = (
                query_tree.radii[query_children, None] + ref_tree.radii[ref_children]
            )
            unpruned = np.nonzero(
                distance(cosines) - radius_sums <= max_distance + MARGIN
            )
            query_nodes = query_children[unpruned[0]]
            ref_nodes = ref_children[unpruned[1]]
            is_internal = query_tree.sizes[query_nodes] > 1
            is_leaf_pair = ~is_internal & (ref_tree.sizes[ref_nodes] == 1)
            meets_threshold = (cosines[unpruned] >= threshold) | (
                (query_tree is ref_tree) & (query_nodes == ref_nodes)
            )
            matched = np.where(
                is_leaf_pair,
                meets_threshold,
                distance(cosines[unpruned]) + radius_sums[unpruned]
                <= max_distance - MARGIN,
            )
            yield (
                (ref_nodes[matched], query_nodes[matched])
                if swapped
                else (query_nodes[matched], ref_nodes[matched])
            )
            unresolved = ~is_leaf_pair & ~matched
            stack += _group_by_node(
                swapped,
                query_nodes[unresolved & is_internal],
                ref_nodes[unresolved & is_internal],
            )
            stack += _group_by_node(
                not swapped,
                ref_nodes[unresolved & ~is_internal],
                query_nodes[unresolved & ~is_internal],
            )


def _assign_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to a centre within ``radius / 2``, keeping centres more than that distance apart."""
    if len(points) <= LEAVES_PER_NODE or radius < MARGIN:
        return np.arange(len(points))
    is_neighbour = np.concatenate(
        [block @ points.T >= 1 - radius**2 / 8 for block in _iter_blocks(points)]
    )
    centres = np.arange(len(points))
    uncovered = np.ones(len(points), bool)
    for point in range(len(points)):
        if uncovered[point]:
            uncovered[point] = False
            centres[uncovered & is_neighbour[point]] = point
            uncovered &= ~is_neighbour[point]
    return centres


def _iter_blocks(rows: np.ndarray, block_size: int = 128) -> Iterator[np.ndarray]:
    return (
        rows[start : start + block_size] for start in range(0, len(rows), block_size)
    )


def _group_by_node(
    swapped: bool, nodes: np.ndarray, candidates: np.ndarray
) -> list[tuple[bool, np.ndarray, np.ndarray]]:
    order = np.argsort(nodes)
    nodes, candidates = nodes[order], candidates[order]
    return [
        (swapped, nodes[start : start + 1], candidates[start : start + size])
        for start, size in zip(*runs(nodes))
    ]
