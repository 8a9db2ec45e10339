"""Cover trees over blocks of integer vectors, and dual-tree maximum inner product search between two blocks.

If every query in a node is within ``r`` of its center ``q``, and every vector in a data node is within ``s`` of ``x``,
no inner product between them exceeds ``dot(q, x) + r|x| + s|q| + rs`` (Curtin and Ram, "Dual-tree fast exact max-kernel
search", 2014). A pair of nodes is pruned when this upper bound is below the lowest k-th best score in the query node.
"""

import io
from typing import NamedTuple

import numpy as np

from airledger.llm.batches import concat_ranges

LEAF_SIZE = 64
NO_SCORE = np.iinfo(np.int64).min + 1

# Scores that overflow int64 in either direction are clamped to this magnitude.
OVERFLOW = 2**63 - 2

# Relative margin added to upper bounds, far larger than any floating-point rounding error.
TOLERANCE = 1e-9

# The ratio between the covering radii of successive levels.
_BASE = 1.3

# Target number of scores a query leaf computes between pruning checks.
_BATCH_SCORES = 1 << 17


class CoverTree(NamedTuple):
    """An array-backed cover tree rooted at node 0.

    ``ids`` and ``vectors`` are in tree order, and the other arrays have one entry per node. A node covers ``size``
    vectors from offset ``start``, all within ``radius`` of its ``center``, which is one of those vectors. Its first
    child has the same center, and the centers of its children are more than ``radius / 1.3`` apart.
    """

    ids: np.ndarray
    vectors: np.ndarray
    center: np.ndarray
    radius: np.ndarray
    start: np.ndarray
    size: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    def to_bytes(self) -> bytes:
        buffer, tree = io.BytesIO(), self
        if (max_abs := np.abs(self.vectors, dtype=np.float64).max(initial=0)) < 2**31:
            min_dtype = np.min_scalar_type(-int(max_abs) - 1)
            tree = self._replace(
                vectors=self.vectors.astype(min_dtype),
                center=self.center.astype(min_dtype),
            )
        np.savez(buffer, *tree)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "CoverTree":
        tree = cls(*np.load(io.BytesIO(serialized)).values())
        return tree._replace(center=tree.center.astype(np.float64))


class Neighbours(NamedTuple):
    """The top-k scores and neighbour ids of each query, in tree order. Scores are padded with ``NO_SCORE``."""

    scores: np.ndarray
    ids: np.ndarray
    scores_computed: int


def select_centers(
    points: np.ndarray, first: int, radius: float, max_centers: int
) -> tuple[list[int], np.ndarray]:
    """Select up to ``max_centers`` centers by farthest-point sampling, until every point is within ``radius`` of one.

    Returns the indices of the centers and each point's cluster assignment (the position of its nearest center).
    """
    centers = [first]
    assignments = np.zeros(len(points), np.int64)
    min_distances = _distances(points, points[first])
    while len(centers) < max_centers and min_distances.max() > radius:
        centers.append(int(min_distances.argmax()))
        distances = _distances(points, points[centers[-1]])
        assignments[distances < min_distances] = len(centers) - 1
        min_distances = np.minimum(min_distances, distances)
    return centers, assignments


def build_tree(
    ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
) -> CoverTree:
    """Build a cover tree over a non-empty array of vectors.

    In high dimensions nearly every point would become a child of the root, so a node's fan-out is capped at
    ``ceil(size / leaf_size)``. Radii are computed from the actual distances, which keeps every bound valid.
    """
    points = vectors.astype(np.float64)
    order = np.arange(len(ids))
    queue, nodes = [(0, 0, len(ids))], []
    for center, start, size in queue:
        members = order[start : start + size]
        first_child = len(queue)
        radius = _distances(points[members], points[center]).max()
        if size > leaf_size and radius > 0:
            center_index = int(np.flatnonzero(members == center)[0])
            centers, assignments = select_centers(
                points[members], center_index, radius / _BASE, -(-size // leaf_size)
            )
            sizes = np.bincount(assignments)
            queue += zip(
                members[centers], start + np.cumsum(sizes) - sizes, sizes, strict=True
            )
            members[:] = members[np.argsort(assignments, kind="stable")]
        nodes.append(
            (points[center], radius, start, size, first_child, len(queue) - first_child)
        )
    return CoverTree(
        ids[order], vectors[order], *map(np.array, zip(*nodes, strict=True))
    )


def search_trees(
    queries: CoverTree,
    data: CoverTree,
    k: int,
    min_scores: np.ndarray | None = None,
    initial: Neighbours | None = None,
) -> Neighbours:
    """Find each query's top ``k`` neighbours by inner product, excluding its own id and breaking ties by smaller id.

    ``min_scores`` holds each query's k-th best score from other searches; lower scores are pruned. If given,
    ``initial`` seeds the search with the neighbours already found in other data blocks.
    """
    search = _Search(queries, data, k, min_scores)
    if initial:
        search.scores, search.ids, search.computed = (
            initial.scores.copy(),
            initial.ids.copy(),
            initial.scores_computed,
        )
        search.floors = np.maximum(search.floors, initial.scores[:, -1])
    stack = [(0, np.zeros(1, np.int64))]
    while stack:
        node, frontier = stack.pop()
        frontier, bounds = search.narrow(node, frontier)
        if queries.children[node]:
            stack += [
                (queries.first_child[node] + child, frontier)
                for child in range(queries.children[node])
            ]
        else:
            search.scan(node, frontier, bounds)
    return Neighbours(search.scores, search.ids, search.computed)


class _Search:
    def __init__(
        self, queries: CoverTree, data: CoverTree, k: int, min_scores: np.ndarray | None
    ):
        self.queries, self.data, self.k = queries, data, k
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.floors = (
            np.full(len(queries.ids), NO_SCORE)
            if min_scores is None
            else min_scores.copy()
        )
        self.computed = 0
        self._lengths = np.linalg.norm(data.center, axis=1)

    def _rows(self, node: int) -> slice:
        return slice(
            self.queries.start[node], self.queries.start[node] + self.queries.size[node]
        )

    def narrow(self, node: int, frontier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Prune and expand the frontier of candidate data nodes, and return it with each node's upper bound.

        Internal nodes are expanded while their radius exceeds the query node's, or down to the leaves for a query leaf.
        """
        data = self.data
        center = self.queries.center[node]
        radius = self.queries.radius[node]
        norm = np.linalg.norm(center)
        min_score = self.floors[self._rows(node)].min()
        max_radius = radius if self.queries.children[node] else 0
        while True:
            norm_bound = (norm + radius) * (
                self._lengths[frontier] + data.radius[frontier]
            )
            bounds = (
                data.center[frontier] @ center
                - norm * self._lengths[frontier]
                + norm_bound * (1 + TOLERANCE)
            )
            bounds = np.maximum(bounds, NO_SCORE)
            frontier = frontier[bounds >= min_score]
            bounds = bounds[bounds >= min_score]
            expand = (data.children[frontier] > 0) & (
                data.radius[frontier] > max_radius
            )
            if not expand.any():
                return frontier, bounds
            frontier = np.append(
                frontier[~expand],
                concat_ranges(
                    data.first_child[frontier[expand]], data.children[frontier[expand]]
                ),
            )

    def scan(self, node: int, leaves: np.ndarray, bounds: np.ndarray) -> None:
        """Score a query leaf against data leaves by descending upper bound, stopping once none can enter the top k."""
        rows = self._rows(node)
        order = np.argsort(-bounds)
        sizes = self.data.size[leaves[order]]
        indices = concat_ranges(self.data.start[leaves[order]], sizes)
        bounds = np.repeat(bounds[order], sizes)
        queries = self.queries.vectors[rows]
        offset, batch_size = 0, 4 * self.k
        while offset < len(indices) and bounds[offset] >= self.floors[rows].min():
            batch = indices[offset : offset + batch_size]
            self._admit(
                rows,
                _exact_inner_products(queries, self.data.vectors[batch]),
                self.data.ids[batch],
            )
            offset = offset + batch_size
            batch_size = max(
                min(2 * batch_size, _BATCH_SCORES // len(queries)), batch_size
            )

    def _admit(self, rows: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        self.computed += scores.size
        scores[self.queries.ids[rows, None] == ids] = NO_SCORE - 1
        query_indices, data_indices = np.nonzero(scores >= self.floors[rows, None])
        all_scores = np.append(self.scores[rows], scores[query_indices, data_indices])
        all_ids = np.append(self.ids[rows], ids[data_indices])
        query_indices = np.append(
            np.repeat(np.arange(len(scores)), self.k), query_indices
        )
        order = np.lexsort((all_ids, -all_scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], np.arange(len(scores)))[:, None]
            + np.arange(self.k)
        ]
        self.scores[rows], self.ids[rows] = all_scores[top_k], all_ids[top_k]
        self.floors[rows] = np.maximum(self.floors[rows], self.scores[rows, -1])


def _exact_inner_products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute all pairwise inner products in the fastest numeric type that represents every partial sum exactly."""
    left = queries.astype(np.float64)
    right = data.astype(np.float64)
    norm_bound = (
        np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max()
    )
    if norm_bound < 2**52:
        return (left @ right.T).astype(np.int64)
    if norm_bound < 2**62:
        return queries.astype(np.int64) @ data.astype(np.int64).T
    to_python_int = np.frompyfunc(int, 1, 1)
    return (
        (to_python_int(queries) @ to_python_int(data).T)
        .clip(-OVERFLOW, OVERFLOW)
        .astype(np.int64)
    )


def _distances(points: np.ndarray, center: np.ndarray) -> np.ndarray:
    deltas = points - center
    return np.sqrt(np.einsum("ij,ij->i", deltas, deltas))
