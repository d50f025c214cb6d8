"""Vectorized byte-pair encoding (BPE) that returns only the token count of each sequence.

Sequences are concatenated into one ragged array. Each iteration merges all occurrences of each
sequence's lowest-ranked pair and drops the sequences that have no merges left.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from aeromart.llm.batches import lengths_to_offsets

_NUM_BYTE_SYMBOLS = 256
_NO_MERGE = np.iinfo(np.int32).max


class MergeTable(NamedTuple):
    """BPE merge lookup table of sorted symbol ``pairs`` and their ``ranks``.

    ``joins`` flags the adjacent byte pairs that some merge joins. Symbols below 256 are bytes, and
    the merge of rank r produces symbol 256 + r.
    """

    pairs: np.ndarray
    ranks: np.ndarray
    joins: np.ndarray

    @classmethod
    def of(cls, merges: Sequence[tuple[bytes, bytes]]) -> MergeTable:
        """Build the table from token pairs in rank order.

        Each merged token must be produced by exactly one merge before it is used, as in training
        order. A merge then never creates a higher-priority pair, so all its occurrences can be
        merged at once.
        """
        symbols = {bytes([byte]): byte for byte in range(_NUM_BYTE_SYMBOLS)}
        pairs = []
        joins = np.zeros((_NUM_BYTE_SYMBOLS, _NUM_BYTE_SYMBOLS), bool)
        for left, right in merges:
            if left not in symbols or right not in symbols or left + right in symbols:
                raise ValueError(
                    f"the merge of {left!r} and {right!r} is out of training order"
                )
            pairs.append(symbols[left] << 32 | symbols[right])
            symbols[left + right] = len(symbols)
            joins[left[-1], right[0]] = True
        pairs = np.array([*pairs, np.iinfo(np.int64).max])
        ranks = np.argsort(pairs).astype(np.int32)
        return cls(pairs[ranks], ranks, joins)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        positions = np.searchsorted(self.pairs, pair_keys)
        return np.where(
            self.pairs[positions] == pair_keys, self.ranks[positions], _NO_MERGE
        )


def count_bpe_tokens(
    data: np.ndarray, offsets: np.ndarray, merges: MergeTable
) -> np.ndarray:
    """Count the tokens in each byte sequence delimited by ``offsets``.

    No token can span two bytes that no merge joins, so sequences are first split at those
    boundaries. This leaves counts unchanged and saves most of the iterations on very long words.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~merges.joins[data[:-1], data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    counts = _compute_merged_lengths(data.astype(np.int32), np.diff(boundaries), merges)
    return np.diff(lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)])


def _compute_merged_lengths(
    symbols: np.ndarray, lengths: np.ndarray, merges: MergeTable
) -> np.ndarray:
    """Return the length of each sequence after applying all merges.

    ``ranks[i]`` is the rank of the pair formed by symbol i and the next symbol in its sequence.
    """
    merged_lengths = lengths.copy()
    active_indices = np.arange(len(lengths))
    ranks = merges.rank(symbols, np.roll(symbols, -1))
    while len(active_indices):
        offsets = lengths_to_offsets(lengths)
        ranks[offsets[1:] - 1] = _NO_MERGE
        min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
        can_merge = min_ranks != _NO_MERGE
        keep_mask = can_merge.repeat(lengths)
        merge_starts = _select_non_overlapping(
            np.flatnonzero(keep_mask & (ranks == min_ranks.repeat(lengths)))
        )

        symbols[merge_starts] = _NUM_BYTE_SYMBOLS + ranks[merge_starts]
        keep_mask[merge_starts + 1] = False
        is_merged = np.zeros(len(symbols), bool)
        is_merged[merge_starts] = True
        merged_lengths[active_indices] = lengths = lengths - np.diff(
            np.searchsorted(merge_starts, offsets)
        )

        active_indices = active_indices[can_merge]
        lengths = lengths[can_merge]
        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]
        is_merged = is_merged[keep_mask]
        changed = np.flatnonzero(is_merged[:-1] | is_merged[1:])
        ranks[changed] = merges.rank(symbols[changed], symbols[changed + 1])
    return merged_lengths


def _select_non_overlapping(positions: np.ndarray) -> np.ndarray:
    """Keep the first, third, etc. of each run of consecutive positions (e.g. a repeated letter)."""
    is_run_start = np.diff(positions, prepend=-2) != 1
    run_starts = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_starts) % 2 == 0]
