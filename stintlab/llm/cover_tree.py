"""Cover trees over blocks of vectors, and dual-tree maximum inner product search (MIPS).

Each node is a ball centred on one of its points. The inner product of a query within radius `a`
of `q` and a point within radius `b` of `r` is at most `q.r + a|r| + b|q| + ab` (Curtin and
Ram, "Dual-tree fast exact max-kernel search", 2014). A pair of nodes is pruned when this bound is
below the lowest k-th score in the query node.

Bounds are conservative and computed in double precision. Scores of integer vectors are exact.
"""

import math
from typing import NamedTuple

import numpy as np

from stintlab.llm.batches import lengths_to_offsets, concat_ranges

# Covering radii are powers of this base.
BASE = 1.3
LEAF_SIZE = 16
# Nodes per matrix multiplication: candidate centres when building, query leaves when searching.
NODE_BATCH_SIZE = 64
# Relative tolerance added to bounds, well above any floating-point rounding error.
BOUND_TOLERANCE = 1e-9


class CoverTree(NamedTuple):
    """An array-backed cover tree with node 0 as its root.

    Node `n` holds `size[n]` points starting at row `first[n]`, all within `radius[n]` of the first.
    Its `children[n]` children are numbered from `first_child[n]`; the first shares its centre.
    """

    points: np.ndarray
    ids: np.ndarray
    first: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    def below(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of the given nodes."""
        return concat_ranges(self.first_child[nodes], self.children[nodes])

    def rows(self, nodes: np.ndarray) -> np.ndarray:
        """Return the row indices of the points in the given nodes."""
        return concat_ranges(self.first[nodes], self.size[nodes])


def build_tree(points: np.ndarray, ids: np.ndarray) -> CoverTree:
    """Build a cover tree top-down. Requires at least one point."""
    order = np.arange(len(points))
    first = [0]
    size = [len(points)]
    radius = []
    first_child = []
    children = []
    while len(radius) < len(first):
        start = first[len(radius)]
        count = size[len(radius)]
        rows = order[start : start + count]
        centred = points[rows].astype(float) - points[rows[0]]
        radius.append(float(np.linalg.norm(centred, axis=1).max()))
        first_child.append(len(first))
        if count > LEAF_SIZE and radius[-1] > 0:
            level = math.ceil(math.log(radius[-1], BASE) - BOUND_TOLERANCE) - 1
            child_labels = _greedy_cover(centred, BASE**level)
            rows[:] = rows[np.argsort(child_labels, kind="stable")]
            child_sizes = np.bincount(child_labels)
            first.extend(start + lengths_to_offsets(child_sizes)[:-1])
            size.extend(child_sizes)
        children.append(len(first) - first_child[-1])
    node_arrays = map(np.array, (first, size, radius, first_child, children))
    return CoverTree(points[order], ids[order], *node_arrays)


def _greedy_cover(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point a ball index, greedily making the next uncovered point a new centre."""
    labels, n_balls = np.full(len(points), -1), 0
    sq_norms = np.einsum("ij,ij->i", points, points)
    while len(remaining := np.flatnonzero(labels < 0)):
        batch = remaining[:NODE_BATCH_SIZE]
        sq_distances = (
            sq_norms[batch, None]
            + sq_norms[remaining]
            - 2 * points[batch] @ points[remaining].T
        )
        uncovered = np.ones(len(remaining), bool)
        for i, within_radius in enumerate(sq_distances <= radius * radius):
            if uncovered[i]:
                within_radius[i] = True
                labels[remaining[within_radius & uncovered]] = n_balls
                uncovered &= ~within_radius
                n_balls += 1
    return labels


def inner_product_upper_bounds(
    centres: np.ndarray,
    radii: np.ndarray,
    other_centres: np.ndarray,
    other_radii: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the inner product of points for each pair of balls in two sets."""
    left = centres.astype(float)
    right = other_centres.astype(float)
    left_norm = np.linalg.norm(left, axis=1)
    right_norm = np.linalg.norm(right, axis=1)
    max_norm_products = np.outer(
        (left_norm + radii) * (1 + BOUND_TOLERANCE), right_norm + other_radii
    )
    return left @ right.T + max_norm_products - np.outer(left_norm, right_norm)


class DualTreeSearch:
    """Track the top `k` candidates for each query in a tree across any number of data trees.

    Candidates with the same id as the query are skipped, and ties go to the smaller id.
    Empty slots hold the sentinel score `nothing`. `pairs_scored` counts the point pairs that
    were not pruned.
    """

    def __init__(self, queries: CoverTree, k: int) -> None:
        self.queries = queries
        self.is_integral = queries.points.dtype == np.int64
        self.nothing = -np.iinfo(np.int64).max if self.is_integral else -np.inf
        self.scores = np.full((len(queries.ids), k), self.nothing)
        self.ids = np.zeros((len(queries.ids), k), np.int64)
        self.pairs_scored = 0

    def search(self, data: CoverTree) -> None:
        """Search a data tree and update the running top-k results."""
        root = np.zeros(1, np.int64)
        self._descend(root, data, root)

    def _descend(
        self, query_nodes: np.ndarray, data: CoverTree, data_nodes: np.ndarray
    ) -> None:
        """Traverse both trees, always expanding the larger node of each unpruned pair."""
        is_leaf = self.queries.children[query_nodes] == 0
        leaves = query_nodes[is_leaf]
        for start in range(0, len(leaves), NODE_BATCH_SIZE):
            self._finish(leaves[start : start + NODE_BATCH_SIZE], data, data_nodes)
        for query_node in query_nodes[~is_leaf, None]:
            retained, pending = [], data_nodes
            while len(pending):
                pending = pending[
                    self._bounds(query_node, data, pending)[0]
                    >= self._worst(query_node)
                ]
                is_larger = data.radius[pending] > self.queries.radius[query_node]
                should_expand = is_larger & (data.children[pending] > 0)
                retained.append(pending[~should_expand])
                pending = data.below(pending[should_expand])
            if len(candidates := np.concatenate(retained)):
                self._descend(self.queries.below(query_node), data, candidates)

    def _finish(
        self, query_leaves: np.ndarray, data: CoverTree, data_nodes: np.ndarray
    ) -> None:
        """Search data nodes for the query leaves in growing batches, highest upper bound first."""
        bounds = self._bounds(query_leaves, data, data_nodes)
        order = np.argsort(-bounds.max(axis=0))
        start = 0
        while start < len(order):
            batch = order[start : 4 * start + 4]
            start = 4 * start + 4
            unpruned = bounds[:, batch] >= self._worst(query_leaves)[:, None]
            active_leaves = query_leaves[unpruned.any(axis=1)]
            candidates = data_nodes[batch[unpruned.any(axis=0)]]
            is_leaf = data.children[candidates] == 0
            if is_leaf.any():
                self._score(
                    self.queries.rows(active_leaves),
                    data,
                    data.rows(candidates[is_leaf]),
                )
            if not is_leaf.all():
                self._finish(active_leaves, data, data.below(candidates))

    def _bounds(
        self, query_nodes: np.ndarray, data: CoverTree, data_nodes: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the score for each (query node, data node) pair."""
        query_centres = self.queries.points[self.queries.first[query_nodes]]
        data_centres = data.points[data.first[data_nodes]]
        return inner_product_upper_bounds(
            query_centres,
            self.queries.radius[query_nodes],
            data_centres,
            data.radius[data_nodes],
        )

    def kth(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return each query's k-th best score as a double, or -inf if it has fewer than k."""
        return np.where(
            self.scores[rows, -1] == self.nothing, -np.inf, self.scores[rows, -1]
        )

    def _worst(self, query_nodes: np.ndarray) -> np.ndarray:
        """Return each node's pruning threshold: the lowest k-th score among its queries."""
        kth_scores = self.kth(self.queries.rows(query_nodes))
        return np.minimum.reduceat(
            kth_scores, lengths_to_offsets(self.queries.size[query_nodes])[:-1]
        )

    def _score(
        self, query_rows: np.ndarray, data: CoverTree, data_rows: np.ndarray
    ) -> None:
        """Score queries against data points and merge the results into the running top k."""
        query_points = self.queries.points[query_rows]
        data_points = data.points[data_rows]
        approx_scores = query_points.astype(float) @ data_points.astype(float).T
        self.pairs_scored += approx_scores.size
        score_bound = (
            np.linalg.norm(query_points, axis=1).max()
            * np.linalg.norm(data_points, axis=1).max()
        )
        not_self = self.queries.ids[query_rows, None] != data.ids[data_rows]
        query_idx, data_idx = np.nonzero(
            (
                approx_scores
                >= self.kth(query_rows)[:, None] - BOUND_TOLERANCE * score_bound
            )
            & not_self
        )
        scores = approx_scores[query_idx, data_idx]
        if self.is_integral and score_bound >= 2**52:
            # Doubles may lose precision at this magnitude, so recompute with Python integers.
            scores = (query_points.astype(object) @ data_points.astype(object).T)[
                query_idx, data_idx
            ]
            if np.abs(scores).max(initial=0) >= -self.nothing:
                raise OverflowError("an inner product does not fit into 64 bits")
        k = self.scores.shape[1]
        all_query_idx = np.concatenate(
            [np.repeat(np.arange(len(query_rows)), k), query_idx]
        )
        all_scores = np.concatenate(
            [self.scores[query_rows].ravel(), scores.astype(query_points.dtype)]
        )
        all_ids = np.concatenate(
            [self.ids[query_rows].ravel(), data.ids[data_rows[data_idx]]]
        )
        order = np.lexsort((all_ids, -all_scores, all_query_idx))
        top_k = order[
            lengths_to_offsets(np.bincount(all_query_idx))[:-1, None] + np.arange(k)
        ]
        self.scores[query_rows], self.ids[query_rows] = (
            all_scores[top_k],
            all_ids[top_k],
        )
