"""Maintain each point's nearest-centroid assignment as the codebook is updated.

Based on Drake and Hamerly, "Accelerated k-means with adaptive distance bounds". Each point tracks
its b nearest centroids. By the triangle inequality, an updated centroid gets closer by at most its
drift, so most centroids are pruned without computing a distance. Bounds are used only for pruning:
the remaining candidates are compared on exact integer distances, with ties going to the lower index.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Exceeds the relative error of a square root and a few sums in double precision.
_EPSILON = 1e-12
# Stored bounds are quantized per point, so its largest bound is at most 2 ** _UNIT_BITS units.
_UNIT_BITS = 6


class Bounds(NamedTuple):
    """Distance bounds, one row per point.

    The first centroid in ``closest`` is the nearest, at a distance of at most ``upper``. ``lower``
    is ascending, and each value bounds the centroid at that position and all later ones. Its extra
    last column is the outer bound, which applies to every untracked centroid.
    """

    closest: np.ndarray
    lower: np.ndarray
    upper: np.ndarray

    def narrowed(self, width: int) -> Bounds:
        """Truncate to at most ``width`` centroids; the next one's bound becomes the outer bound."""
        return Bounds(self.closest[:, :width], self.lower[:, : width + 1], self.upper)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return row-wise squared Euclidean distances between two broadcastable integer arrays."""
    differences = points - centroids
    return np.einsum("...i,...i", differences, differences)


def compute_bounds(points: np.ndarray, codebook: np.ndarray, width: int) -> Bounds:
    """Compute distances to all centroids and return bounds for the ``width`` nearest."""
    order, sq_distances = _find_nearest_entries(points, codebook, width + 1)
    distances = np.full((len(points), width + 1), np.inf)
    distances[:, : order.shape[1]] = np.sqrt(sq_distances)
    return Bounds(
        order[:, :width], distances * (1 - _EPSILON), distances[:, 0] * (1 + _EPSILON)
    )


def update_bounds(
    points: np.ndarray, bounds: Bounds, prev_codebook: np.ndarray, codebook: np.ndarray
) -> tuple[Bounds, np.ndarray]:
    """Return the bounds after a codebook update, and each point's search depth.

    The depth is the number of tracked centroids that could be the nearest: 1 if the bounds confirm
    the assignment, and the width plus one if the outer bound failed and a full search was needed.
    """
    drift = np.sqrt(squared_distances(prev_codebook, codebook)) * (1 + _EPSILON)
    closest = bounds.closest.astype(np.intp)
    width = bounds.closest.shape[1]
    bound_drift = np.column_stack([drift[closest], np.full(len(points), drift.max())])
    lower = _suffix_min(bounds.lower - bound_drift)
    upper = bounds.upper + bound_drift[:, 0]

    loose_rows = np.flatnonzero(upper >= lower[:, 1])
    assigned_sq_distances = squared_distances(
        points[loose_rows], codebook[closest[loose_rows, 0]]
    )
    upper[loose_rows] = np.sqrt(assigned_sq_distances) * (1 + _EPSILON)
    depths = 1 + (lower[:, 1:] <= upper[:, None]).sum(axis=1)

    for depth in range(2, width + 1):
        rows = np.flatnonzero(depths == depth)
        candidates = closest[rows, :depth]
        sq_distances = squared_distances(points[rows, None], codebook[candidates])
        order = np.lexsort((candidates, sq_distances))
        distances = np.sqrt(np.take_along_axis(sq_distances, order, axis=1))
        closest[rows, :depth] = np.take_along_axis(candidates, order, axis=1)
        lower[rows, :depth], upper[rows] = distances * (1 - _EPSILON), distances[
            :, 0
        ] * (1 + _EPSILON)
    stale = np.flatnonzero(depths > width)
    closest[stale], lower[stale], upper[stale] = compute_bounds(
        points[stale], codebook, width
    )
    return Bounds(closest, _suffix_min(lower), upper), depths


def initial_width(num_centroids: int) -> int:
    """Return the initial number of centroids to track: a quarter of the codebook."""
    return max(1, num_centroids // 4)


def adapt_width(
    depth_counts: np.ndarray, num_centroids: int, quantile: float = 0.99
) -> int:
    """Return the smallest width covering ``quantile`` of the points that avoided a full search.

    ``depth_counts`` holds point counts from depth 1 to the current width. A quantile is used because
    among billions of points some always need every bound. The result is at least an eighth of the
    codebook.
    """
    cumulative = np.cumsum(depth_counts)
    return max(
        1 + int(np.searchsorted(cumulative, quantile * cumulative[-1])),
        num_centroids // 8,
    )


def record_dtype(width: int) -> np.dtype:
    """Return the storage dtype of one point's bounds, for a codebook of at most 256 centroids."""
    array_fields = [("closest", "u1", (width,)), ("rises", "u1", (width + 1,))]
    return np.dtype([*array_fields, ("upper", "u1"), ("exponent", "i1")])


def to_records(bounds: Bounds) -> np.ndarray:
    """Quantize bounds to units of ``2 ** exponent``, rounding outwards so they remain valid.

    Lower bounds are delta-encoded, since the small differences compress well.
    """
    lower = np.maximum(bounds.lower, 0)
    max_bounds = np.maximum(
        lower.max(axis=1, where=np.isfinite(lower), initial=0), bounds.upper
    )
    exponents = np.frexp(max_bounds)[1] - _UNIT_BITS
    units = np.ldexp(1.0, exponents)
    records = np.empty(len(units), record_dtype(bounds.closest.shape[1]))
    records["closest"], records["exponent"] = bounds.closest, exponents
    records["rises"] = np.diff(
        np.floor(lower / units[:, None]).clip(max=255), prepend=0
    )
    records["upper"] = np.ceil(bounds.upper / units)
    return records


def from_records(records: np.ndarray) -> Bounds:
    units = np.ldexp(1.0, records["exponent"])
    lower = records["rises"].cumsum(axis=1, dtype=np.uint8) * units[:, None]
    return Bounds(records["closest"], lower, records["upper"] * units)


def _find_nearest_entries(
    points: np.ndarray, codebook: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's ``k`` nearest centroids in order, and their squared distances.

    When a squared distance and an index fit in 32 bits, sorting them as one packed key is much faster.
    """
    num_centroids, dimensions = codebook.shape
    max_diff = int(np.abs(points).max(initial=0)) + int(np.abs(codebook).max())
    index_bits = (num_centroids - 1).bit_length()
    if dimensions * max_diff**2 >= 1 << (31 - index_bits):
        sq_distances = squared_distances(points[:, None], codebook)
        order = np.argsort(sq_distances, axis=1, kind="stable")[:, :k]
        return order, np.take_along_axis(sq_distances, order, axis=1)
    sq_distances = np.zeros((len(points), num_centroids), np.int32)
    for point_coords, centroid_coords in zip(
        points.T, codebook.T.astype(np.int32, order="C")
    ):
        sq_distances += np.square(
            point_coords.astype(np.int32)[:, None] - centroid_coords
        )
    keys = np.sort(
        sq_distances << index_bits | np.arange(num_centroids, dtype=np.int32)
    )[:, :k]
    return keys & ((1 << index_bits) - 1), keys >> index_bits


def _suffix_min(lower: np.ndarray) -> np.ndarray:
    return np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1]
