"""Exact integer inner products using lookup tables (the Method of Four Russians).

Candidates are stored as two's complement bit planes, eight dimensions per byte. For each group of
eight dimensions, a table holds all 256 subset sums of an anchor's components. Each byte of a plane
indexes into its group's table, and shifting and adding the plane sums gives the inner product.
"""

from __future__ import annotations

import numpy as np

GROUP = 8


def count_bit_planes(magnitude: int) -> int:
    """Return the number of bit planes, including the sign, for ``[-magnitude, magnitude]``."""
    return magnitude.bit_length() + 1


def pack(vectors: np.ndarray, num_planes: int) -> np.ndarray:
    """Pack integer vectors into bytes indexed by (row, plane, group), with the sign plane first."""
    bits = (
        ((vectors >> plane) & 1).astype(bool) for plane in reversed(range(num_planes))
    )
    return np.stack(
        [np.packbits(plane, axis=1, bitorder="little") for plane in bits], axis=1
    )


def unpack(packed: np.ndarray) -> np.ndarray:
    """Invert :func:`pack`, returning vectors zero-padded to a whole number of groups."""
    sign_plane, *value_planes = np.unpackbits(
        packed, axis=2, bitorder="little"
    ).swapaxes(0, 1)
    vectors = -sign_plane.astype(np.int64)
    for plane in value_planes:
        vectors = 2 * vectors + plane
    return vectors


def build_subset_sum_tables(anchors: np.ndarray) -> np.ndarray:
    """Build subset-sum tables for packed anchors, indexed by (group, subset, anchor).

    With this layout, one lookup reads contiguous memory for all anchors. The dtype is the narrowest
    that holds any subset sum of an anchor's components, which is 16 bits for unit vectors.
    """
    num_anchors, _, num_groups = anchors.shape
    vectors = unpack(anchors)
    dtype = np.min_scalar_type(-int(np.abs(vectors).sum(axis=1).max()) - 1)
    components = vectors.T.reshape(num_groups, GROUP, 1, num_anchors).astype(dtype)
    tables = np.zeros((num_groups, 1 << GROUP, num_anchors), dtype)
    for bit in range(GROUP):
        tables[:, 1 << bit : 2 << bit] = tables[:, : 1 << bit] + components[:, bit]
    return tables


def scores(tables: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return inner products indexed by (packed candidate, anchor), upcasting only the plane sums."""
    num_candidates, num_planes, num_groups = candidates.shape
    dtype = np.int32 if GROUP * num_groups * 4**num_planes < 2**31 else np.int64
    total = np.zeros((num_candidates, tables.shape[2]), dtype)
    plane_sum, lookup_buffer = np.empty((2, *total.shape), tables.dtype)
    for plane_idx, plane in enumerate(
        candidates.transpose(1, 2, 0).astype(np.intp, order="C")
    ):
        tables[0].take(plane[0], axis=0, out=plane_sum, mode="clip")
        for table, subsets in zip(tables[1:], plane[1:]):
            plane_sum += table.take(subsets, axis=0, out=lookup_buffer, mode="clip")
        total += total
        total += plane_sum if plane_idx else -plane_sum
    return total
