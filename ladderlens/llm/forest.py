"""Random projection trees for maximum inner product search (MIPS).

Trees are complete and binary: the root is node 1, and node ``n`` has children ``2n`` and ``2n + 1``. A vector goes
to the right child if its projection onto the node's normal exceeds the node's split threshold, stored in ``cuts``.

Indexed vectors are augmented with one extra component so that they all have the maximum norm. This reduces
maximum inner product search to nearest neighbor search (Bachrach et al., 2014).
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from io import BytesIO

import numpy as np


@dataclass(frozen=True)
class RegionTree:
    """The top levels shared by all trees. Each level has one normal, and the leaves are called *regions*."""

    normals: np.ndarray
    cuts: np.ndarray

    def descend(self, projections: np.ndarray, depth: int) -> np.ndarray:
        """Return the node each point reaches after ``depth`` levels, given its projection at each level."""
        nodes = np.ones(len(projections), np.int64)
        for level in range(depth):
            nodes = 2 * nodes + (projections[:, level] > self.cuts[nodes])
        return nodes

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Iterate over all zero-based region indices in best-first order for ``query``."""
        projections = (self.normals @ _normalize_query(query)).tolist()
        leaves = _iter_leaves_best_first(
            1,
            len(self.cuts),
            lambda _, node: projections[node.bit_length() - 1] - self.cuts.item(node),
        )
        return (region for _, region in leaves)


@dataclass(frozen=True)
class RandomProjectionForest:
    """The trees within one region. Each node is split at the median, along the line between two of its points.

    Attributes:
        pivots: The indices of those two points, by tree and node.
        cuts: The split thresholds, by tree and node.
        members: For each tree, the indices of all points, ordered by leaf.
    """

    pivots: np.ndarray
    cuts: np.ndarray
    members: np.ndarray

    @classmethod
    def grow(
        cls, points: np.ndarray, num_trees: int, leaf_size: int
    ) -> RandomProjectionForest:
        """Build a forest by bisecting points from `lift_to_unit_sphere` level by level, until no leaf exceeds ``leaf_size``."""
        rng = np.random.default_rng(0)
        depth = compute_tree_depth(len(points), leaf_size)
        indices = np.arange(len(points), dtype=np.min_scalar_type(len(points)))
        shape = (num_trees, 2**depth)
        forest = cls(
            np.zeros((*shape, 2), indices.dtype),
            np.zeros(shape, np.float32),
            np.tile(indices, (num_trees, 1)),
        )
        for pivots, thresholds, members in zip(
            forest.pivots, forest.cuts, forest.members, strict=True
        ):
            for level in range(depth):
                nodes = slice(2**level, 2 ** (level + 1))
                child_bounds = _even_split_bounds(len(points), 2 ** (level + 1))
                starts = child_bounds[:-1:2]
                midpoints = child_bounds[1::2]
                sizes = np.diff(child_bounds[::2])
                first_offsets = rng.integers(sizes)
                second_offsets = (first_offsets + rng.integers(1, sizes)) % sizes
                pivots[nodes] = members[
                    np.column_stack([starts + first_offsets, starts + second_offsets])
                ]
                projections = np.einsum(
                    "ij,ij->i",
                    points[members],
                    _compute_split_normals(points, pivots[nodes]).repeat(sizes, axis=0),
                )
                order = np.lexsort((projections, starts.repeat(sizes)))
                members[:] = members[order]
                thresholds[nodes] = (
                    projections[order[midpoints - 1]] + projections[order[midpoints]]
                ) / 2
        return forest

    @classmethod
    def from_bytes(cls, data: bytes) -> RandomProjectionForest:
        """Deserialize a forest written by `to_bytes`."""
        return cls(**np.load(BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the forest, using about two bytes per point per tree."""
        buffer = BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def searcher(
        self, points: np.ndarray
    ) -> Callable[[np.ndarray], Iterator[np.ndarray]]:
        """Return a search function that yields the point indices of every leaf in best-first order for a query."""
        normals = _compute_split_normals(points, self.pivots)
        num_leaves = self.cuts.shape[1]
        bounds = _even_split_bounds(len(points), num_leaves).tolist()

        def search(query: np.ndarray) -> Iterator[np.ndarray]:
            project = _normalize_query(query).astype(normals.dtype).dot

            def compute_margin(tree: int, node: int) -> float:
                return float(project(normals[tree, node])) - self.cuts.item(tree, node)

            for tree, leaf in _iter_leaves_best_first(
                len(self.cuts), num_leaves, compute_margin
            ):
                yield self.members[tree, bounds[leaf] : bounds[leaf + 1]]

        return search


def lift_to_unit_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Divide the vectors by ``max_norm`` and append a component that gives each one unit norm."""
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(axis=1)))]
    ).astype(np.float32)


def compute_tree_depth(num_points: int, leaf_size: int) -> int:
    """Return the minimum tree depth at which each leaf holds at most ``leaf_size`` points."""
    return (max(num_points - 1, 0) // leaf_size).bit_length()


def _iter_leaves_best_first(
    num_trees: int, leaves: int, compute_margin: Callable[[int, int], float]
) -> Iterator[tuple[int, int]]:
    """Yield every (tree, leaf) pair in best-first order, using one priority queue shared by all trees.

    A node's cost is the sum of the query's squared margins at the splits that must be crossed to reach it.
    """
    queue = [(0.0, tree, 1) for tree in range(num_trees)]
    while queue:
        cost, tree, node = heapq.heappop(queue)
        while node < leaves:
            margin = compute_margin(tree, node)
            node = 2 * node + (margin > 0)
            heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
        yield tree, node - leaves


def _even_split_bounds(num_points: int, num_parts: int) -> np.ndarray:
    return num_points * np.arange(num_parts + 1) // num_parts


def _compute_split_normals(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    directions = points[pivots[..., 0]] - points[pivots[..., 1]]
    return directions / np.maximum(
        np.linalg.norm(directions, axis=-1, keepdims=True), 1e-12
    )


def _normalize_query(query: np.ndarray) -> np.ndarray:
    return np.append(query / np.hypot.reduce(query), 0)
