"""Brute-force connected components using pairwise comparison."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations


def classes(values: Sequence, has_edge: Callable) -> list[int]:
    """Label each value with the smallest index in its connected component."""
    labels = list(range(len(values)))
    for a, b in combinations(range(len(values)), 2):
        if labels[a] != labels[b] and has_edge(values[a], values[b]):
            new_label, old_label = sorted((labels[a], labels[b]))
            labels = [new_label if label == old_label else label for label in labels]
    return labels


def connected_component_ids(
    ids: Sequence[int | None], values: Sequence, has_edge: Callable
) -> list[int | None]:
    labels = classes(values, has_edge)
    min_id_by_label = {}
    for doc_id, label in sorted(
        pair for pair in zip(ids, labels) if pair[0] is not None
    ):
        min_id_by_label.setdefault(label, doc_id)
    return [min_id_by_label.get(label) for label in labels]
