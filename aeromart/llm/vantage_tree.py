"""Per-shard vantage-point tree (VP-tree) for batched maximum inner product search.

Vectors are augmented with one extra coordinate so that they lie on a sphere, where a larger inner
product means a smaller distance and the triangle inequality holds. The tree is stored implicitly as
a row permutation: each node is a range holding the vantage point, followed by the inner subtree and
then the outer subtree.
"""

from __future__ import annotations

import numpy as np

LEAF_SIZE = 64
# Exceeds the floating-point error of a distance or cosine on the unit sphere.
_DISTANCE_TOLERANCE = 1e-6
_PRODUCTS_PER_BATCH = 1 << 20


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a VP-tree and return its row permutation and the split radius at each vantage point."""
    points = _augment_to_unit_norm(vectors)
    order = np.arange(len(vectors))
    radii = np.zeros(len(vectors))
    stack = [(0, len(vectors))]
    while stack:
        start, end = stack.pop()
        if end - start > LEAF_SIZE:
            # Ranges are sorted by distance to the parent. Use the last row, as outliers split best.
            order[[start, end - 1]] = order[[end - 1, start]]
            descendants = order[start + 1 : end]
            split = _get_split_index(start, end)
            distances = _cosine_to_distance(points[descendants] @ points[order[start]])
            sort_order = np.argsort(distances, kind="stable")
            radii[start] = distances[sort_order[split - start - 1]]
            order[start + 1 : end] = descendants[sort_order]
            stack += [(start + 1, split), (split, end)]
    return order, radii


class KnnSearch:
    """Batched top-``k`` search across one or more VP-trees.

    Results are held in ``ids`` and ``scores`` and are valid where ``filled`` is true. A subtree is
    pruned when ``relaxation`` times its distance lower bound exceeds the k-th best distance found
    so far in any tree. Rows with the same id as the query are excluded.
    """

    def __init__(
        self, ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float
    ) -> None:
        self.query_ids = ids
        self._queries = queries
        self._relaxation = relaxation
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        self._directions = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        self._cosines = np.full((len(queries), k), -np.inf)
        self._log_sphere = 0.0
        self.ids, self.scores = (
            np.zeros((len(queries), k), np.int64),
            self._cosines.copy(),
        )
        self.compared = 0

    @property
    def filled(self) -> np.ndarray:
        return self._cosines > -np.inf

    def visit(self, ids: np.ndarray, vectors: np.ndarray, radii: np.ndarray) -> None:
        """Search another tree, first rescaling the current top-k cosines to its sphere radius."""
        self._ids, self._vectors, self._radii = ids, vectors, radii
        self._points = _augment_to_unit_norm(vectors)[:, :-1]
        self._homes = np.zeros(len(self._queries), np.int64)
        log_radius = np.log(np.abs(vectors).max()) - np.log(np.abs(self._points).max())
        with np.errstate(over="ignore", under="ignore"):
            rescaled = self._cosines[self.filled] * np.exp(
                self._log_sphere - log_radius
            )
        self._cosines[self.filled], self._log_sphere = (
            np.nan_to_num(rescaled),
            log_radius,
        )

        query_idx = np.arange(len(self._queries))
        self._go_home(0, len(ids), query_idx)
        self._explore(0, len(ids), query_idx)

    def _go_home(self, start: int, end: int, query_idx: np.ndarray) -> None:
        """Descend to each query's own leaf and scan it to get an initial pruning bound."""
        if end - start <= LEAF_SIZE:
            self._homes[query_idx] = start
            self._offer(start, end, query_idx)
        elif len(query_idx):
            inside = self._beyond_radius(start, query_idx) < 0
            self._go_home(start + 1, _get_split_index(start, end), query_idx[inside])
            self._go_home(_get_split_index(start, end), end, query_idx[~inside])

    def _explore(self, start: int, end: int, query_idx: np.ndarray) -> None:
        if end - start <= LEAF_SIZE:
            self._offer(start, end, query_idx[self._homes[query_idx] != start])
        elif len(query_idx):
            self._offer(start, start + 1, query_idx)
            margin = self._beyond_radius(start, query_idx)
            split = _get_split_index(start, end)
            for subtree, lower_bound in (
                ((start + 1, split), margin),
                ((split, end), -margin),
            ):
                kth_distance = _cosine_to_distance(self._cosines[query_idx, -1])
                self._explore(
                    *subtree,
                    query_idx[
                        (lower_bound - _DISTANCE_TOLERANCE) * self._relaxation
                        <= kth_distance
                    ],
                )

    def _beyond_radius(self, node: int, query_idx: np.ndarray) -> np.ndarray:
        return (
            _cosine_to_distance(self._directions[query_idx] @ self._points[node])
            - self._radii[node]
        )

    def _offer(self, start: int, end: int, query_idx: np.ndarray) -> None:
        """Merge candidate rows ``start:end`` into the top-k results of the given queries."""
        self.compared += len(query_idx) * (end - start)
        cosines = self._directions[query_idx] @ self._points[start:end].T
        eligible = cosines >= self._cosines[query_idx, -1:] - _DISTANCE_TOLERANCE
        eligible &= self.query_ids[query_idx, None] != self._ids[start:end]
        has_candidates = eligible.any(axis=1)
        if not has_candidates.any():
            return
        query_idx = query_idx[has_candidates]
        eligible = eligible[has_candidates]
        row, column = np.nonzero(eligible)
        scores = np.full(eligible.shape, -np.inf)
        scores[row, column] = self._inner_products(query_idx[row], start + column)
        scores = np.hstack([self.scores[query_idx], scores])
        cosines = np.hstack(
            [
                self._cosines[query_idx],
                np.where(eligible, cosines[has_candidates], -np.inf),
            ]
        )
        ids = np.hstack(
            [self.ids[query_idx], np.broadcast_to(self._ids[start:end], eligible.shape)]
        )
        top_k = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        for target, merged in (
            (self.ids, ids),
            (self.scores, scores),
            (self._cosines, cosines),
        ):
            target[query_idx] = np.take_along_axis(merged, top_k, axis=1)

    def _inner_products(self, query_idx: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
        """Compute inner products, summing left to right so equal vectors tie in any position."""
        batch_size = max(1, _PRODUCTS_PER_BATCH // self._vectors.shape[1])
        scores = np.empty(len(row_idx))
        for batch in (
            slice(i, i + batch_size) for i in range(0, len(row_idx), batch_size)
        ):
            products = self._queries[query_idx[batch]] * self._vectors[row_idx[batch]]
            scores[batch] = products.cumsum(axis=1)[:, -1]
        return scores


def _get_split_index(start: int, end: int) -> int:
    return (start + 1 + end) // 2


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _augment_to_unit_norm(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max()
    sq_norms = np.square(scaled).sum(axis=1)
    return np.column_stack([scaled, np.sqrt(sq_norms.max() - sq_norms)]) / np.sqrt(
        sq_norms.max()
    )
