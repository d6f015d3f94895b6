"""Ball trees over integer points, for exact nearest-neighbour search against a codebook.

Based on Moore, "The Anchors Hierarchy: Using the Triangle Inequality to Survive High Dimensional
Data", 2000. Trees are built middle-out: points are clustered around anchors, the anchors are
merged bottom-up into a single node, and each anchor is then split recursively in the same way.
"""

import io
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LEAF_POINTS = 64

# Inflate pruning bounds so that rounding in radii and distances never prunes a valid candidate.
_TOLERANCE_FACTOR = 1 + 1e-9
_MAX_EXACT_FLOAT_INT = 2**53


class Codebook:
    """Integer entries with precomputed candidate indices and pairwise distances for searching."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        # Deduplicate the candidates: among equal entries, only the first can be the nearest.
        self.rivals = np.sort(np.unique(entries, axis=0, return_index=True)[1])
        float_entries = entries.astype(float)
        self.gaps = np.sqrt(
            [_squared_norms(float_entries - entry) for entry in float_entries]
        )


class BallTree(NamedTuple):
    """Array-backed ball tree. Node ``b`` holds ``counts[b]`` of the ``points`` from ``starts[b]``.

    Each node caches the sum of its points. Its children are nodes ``b + 1`` and ``seconds[b]``;
    ``seconds[b]`` is 0 for a leaf. ``rows`` holds each point's index in the input.
    """

    points: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    seconds: np.ndarray
    sums: np.ndarray
    radii: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, leaf_points: int = LEAF_POINTS) -> "BallTree":
        """Build a tree from one or more points. Duplicates share a leaf, even an oversized one."""
        rows, starts, counts, right_children = _build_tree_arrays(
            points.astype(float), leaf_points
        )
        points = points[rows]
        prefix_sums = np.concatenate([np.zeros_like(points[:1]), points.cumsum(axis=0)])
        sums = prefix_sums[starts + counts] - prefix_sums[starts]
        float_points = points.astype(float)
        pivots = sums // counts[:, None]
        squared_radii = [
            _squared_norms(float_points[start : start + count] - pivot).max()
            for start, count, pivot in zip(
                starts.tolist(), counts.tolist(), pivots, strict=True
            )
        ]
        return cls(
            points, rows, starts, counts, right_children, sums, np.sqrt(squared_radii)
        )

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "BallTree":
        buffer = io.BytesIO(serialized)
        *int_arrays, radii = (np.load(buffer) for _ in cls._fields)
        return cls(*(array.astype(np.int64) for array in int_arrays), radii)

    def to_bytes(self) -> bytes:
        buffer, (*int_arrays, radii) = io.BytesIO(), self
        for array in int_arrays:
            np.save(buffer, array.astype(np.min_scalar_type(-1 - np.abs(array).max())))
        np.save(buffer, radii)
        return buffer.getvalue()

    def totals(self, codebook: Codebook) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and sum of the points assigned to each codebook entry.

        A node assigned entirely to one entry uses its cached statistics without reading its points.
        """
        assignments, counts, sums = [], [], []
        for node, nearest in self.search(codebook):
            has_single_entry = len(nearest) == 1
            assignments.append(nearest)
            counts.append(
                self.counts[node, None] if has_single_entry else np.ones_like(nearest)
            )
            sums.append(
                self.sums[node, None]
                if has_single_entry
                else self.points[self._span(node)]
            )
        totals = np.zeros((len(codebook.entries), 1 + self.points.shape[1]), np.int64)
        stats = np.column_stack([np.concatenate(counts), np.concatenate(sums)])
        np.add.at(totals, np.concatenate(assignments), stats)
        return totals[:, 0], totals[:, 1:]

    def nearest(self, codebook: Codebook) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry and squared distance to it, in input order."""
        assignments = np.empty(len(self.points), np.int64)
        for node, nearest in self.search(codebook):
            assignments[self._span(node)] = nearest
        residuals = self.points - codebook.entries[assignments]
        if self._exact_type(codebook) is object:
            residuals = residuals.astype(object)
        input_order = np.argsort(self.rows)
        return assignments[input_order], _squared_norms(residuals)[input_order]

    def search(self, codebook: Codebook) -> Iterator[tuple[int, np.ndarray]]:
        """Yield nodes covering all points, each with one shared nearest entry or one per point.

        A node inherits its parent's candidates. A candidate is pruned if its bisector with the
        entry nearest to the pivot does not intersect the node's ball, since it is then further
        than that entry from every point in the node.
        """
        exact_dtype = self._exact_type(codebook)
        points = self.points.astype(exact_dtype)
        entries = codebook.entries.astype(exact_dtype)
        pivots = (self.sums // self.counts[:, None]).astype(exact_dtype)
        norms = _squared_norms(entries)
        doubled_entries = 2 * entries
        diameters = (2 * _TOLERANCE_FACTOR * self.radii).tolist()
        right_children = self.seconds.tolist()

        stack = [(0, codebook.rivals)]
        while stack:
            node, candidates = stack.pop()
            # Squared distances minus the query's squared norm, which is equal for all candidates.
            distances = (
                norms[candidates]
                - doubled_entries.take(candidates, axis=0) @ pivots[node]
            )
            best = distances.argmin()
            margins = diameters[node] * codebook.gaps[candidates[best]].take(candidates)
            candidates = candidates[
                distances - distances[best] <= margins if diameters[node] else [best]
            ]
            if len(candidates) == 1:
                yield node, candidates
            elif right_children[node]:
                stack += [(right_children[node], candidates), (node + 1, candidates)]
            else:
                products = (
                    points[self._span(node)]
                    @ doubled_entries.take(candidates, axis=0).T
                )
                yield node, candidates[(norms[candidates] - products).argmin(axis=1)]

    def _span(self, node: int) -> slice:
        return slice(self.starts[node], self.starts[node] + self.counts[node])

    def _exact_type(self, codebook: Codebook) -> type:
        """Return ``float`` if it keeps all distances exact, else ``object`` for Python integers."""
        max_abs = int(max(np.abs(self.points).max(), np.abs(codebook.entries).max()))
        return (
            float
            if 4 * max_abs**2 * self.points.shape[1] < _MAX_EXACT_FLOAT_INT
            else object
        )


class _Cluster(NamedTuple):
    """A node under construction, with either two children (``halves``) or unsplit ``rows``."""

    size: int
    halves: tuple = ()
    rows: np.ndarray | None = None


def _build_tree_arrays(points: np.ndarray, leaf_points: int) -> tuple[np.ndarray, ...]:
    """Return the point order and each node's start, count and right child, in preorder."""
    leaves, nodes, offset = [], [], 0
    stack = [(_Cluster(len(points), rows=np.arange(len(points))), None)]
    while stack:
        cluster, right_child_of = stack.pop()
        if not cluster.halves and cluster.size > leaf_points:
            n_anchors = max(
                2, min(math.isqrt(cluster.size), math.ceil(cluster.size / leaf_points))
            )
            cluster = _merge_bottom_up(
                cluster.rows, *_select_anchors(points[cluster.rows], n_anchors)
            )
        if right_child_of is not None:
            nodes[right_child_of][-1] = len(nodes)
        if cluster.halves:
            stack += [(cluster.halves[1], len(nodes)), (cluster.halves[0], None)]
        nodes.append([offset, cluster.size, 0])
        if not cluster.halves:
            leaves.append(cluster.rows)
            offset += cluster.size
    return np.concatenate(leaves), *np.array(nodes).T


def _select_anchors(
    points: np.ndarray, n_anchors: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's anchor assignment, and the anchors' pivots and radii.

    The point furthest from its anchor becomes the next pivot. By the triangle inequality, a point
    can only be reassigned if its distance to its current pivot exceeds half the distance between
    the two pivots, so all other points are skipped.
    """
    pivots = [0]
    assignments = np.zeros(len(points), np.intp)
    distances = _squared_norms(points - points[0])
    while len(pivots) < n_anchors and distances[furthest := distances.argmax()] > 0:
        pivot_distances = _squared_norms(points[pivots] - points[furthest])
        candidates = np.flatnonzero(4 * distances > pivot_distances[assignments])
        new_distances = _squared_norms(
            points.take(candidates, axis=0) - points[furthest]
        )
        is_nearer = new_distances < distances[candidates]
        assignments[candidates[is_nearer]], distances[candidates[is_nearer]] = (
            len(pivots),
            new_distances[is_nearer],
        )
        pivots.append(furthest)
    squared_radii = np.zeros(len(pivots))
    np.maximum.at(squared_radii, assignments, distances)
    return assignments, points[pivots], np.sqrt(squared_radii)


def _merge_bottom_up(
    rows: np.ndarray, assignments: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> _Cluster:
    """Repeatedly merge the two clusters with the smallest enclosing ball until one remains."""
    rows_by_anchor = (rows[assignments == anchor] for anchor in range(len(centres)))
    clusters = {
        anchor: _Cluster(len(members), rows=members)
        for anchor, members in enumerate(rows_by_anchor)
    }

    def enclosing_radii(node: int) -> np.ndarray:
        diameters = (
            np.sqrt(_squared_norms(centres - centres[node])) + radii + radii[node]
        )
        merged_radii = np.maximum(diameters / 2, np.maximum(radii, radii[node]))
        merged_radii[node] = np.inf
        return merged_radii

    costs = np.array([enclosing_radii(node) for node in clusters])
    while len(clusters) > 1:
        left, right = divmod(int(costs.argmin()), len(costs))
        children = clusters[left], clusters.pop(right)
        clusters[left] = _Cluster(children[0].size + children[1].size, children)
        if distance := math.dist(centres[left], centres[right]):
            centres[left] += (
                (costs[left, right] - radii[left])
                / distance
                * (centres[right] - centres[left])
            )
        radii[left], radii[right] = costs[left, right], np.inf
        costs[right] = costs[:, right] = np.inf
        costs[left] = costs[:, left] = enclosing_radii(left)
    return clusters.popitem()[1]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
