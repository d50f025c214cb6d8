"""A per-shard BK-tree of distinct 64-bit values, built and searched level by level.

Node 0 is the root. Every other node is linked to its parent by an edge labeled with the Hamming
distance between the two, and its entire subtree is at that same distance from the parent.
"""

from __future__ import annotations

import numpy as np

_MAX_CHILDREN = 65


def distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def build(values: np.ndarray) -> np.ndarray:
    """Return each value's parent index, as if the values were inserted in order."""
    parents = np.zeros(len(values), np.int32)
    pending = np.arange(1, len(values))
    while len(pending):
        current_parents = parents[pending]
        edges = current_parents * _MAX_CHILDREN + distance(
            values[pending], values[current_parents]
        )
        _, first_indices, edge_indices = np.unique(
            edges, return_index=True, return_inverse=True
        )
        children = pending[first_indices][edge_indices]
        should_descend = children != pending
        pending = pending[should_descend]
        parents[pending] = children[should_descend]
    return parents


def search_within_radius(
    values: np.ndarray, parents: np.ndarray, queries: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all (query, tree value) pairs within a Hamming distance of ``radius``."""
    children = np.zeros((len(values), _MAX_CHILDREN + 2 * radius), np.int32)
    children[parents, distance(values, values[parents]) + radius] = np.arange(
        len(values)
    )
    child_windows = np.lib.stride_tricks.sliding_window_view(
        children, 2 * radius + 1, axis=1
    )
    nodes = np.zeros(len(queries), np.int32)
    matches = [(queries[:0], values[:0])]
    while len(queries):
        distances = distance(queries, values[nodes])
        matches.append(
            (queries[distances <= radius], values[nodes[distances <= radius]])
        )
        candidates = child_windows[nodes, distances]
        query_idx, edge_idx = np.nonzero(candidates)
        queries = queries[query_idx]
        nodes = candidates[query_idx, edge_idx]
    return tuple(map(np.concatenate, zip(*matches)))


def compute_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each value to its component's minimum, preserving connectivity."""
    values, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(values))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        edges = roots[edges]
    is_non_root = values != values[roots]
    return values[is_non_root], values[roots[is_non_root]]
