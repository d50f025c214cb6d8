"""Plan which chunk lengths share a sequence, and how often, using only the length histogram.

The histogram has one count per length, so the cost is bounded by the window, not the corpus size.
The method follows Krell et al., "Efficient Sequence Packing without Cross-contamination".
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np

# The chunk lengths that share a sequence, and the number of such sequences.
PackingStrategy = tuple[tuple[int, ...], int]

MAX_DEPTH = 3
MAX_BINS = 512


def plan_packing(
    histogram: np.ndarray, max_depth: int = MAX_DEPTH, max_bins: int = MAX_BINS
) -> list[PackingStrategy]:
    """Build a packing plan that uses every chunk exactly once.

    ``histogram[n]`` is the number of chunks of length n, from 0 to the window.

    Lengths are rounded up into at most ``max_bins`` bins. Non-negative least squares finds the
    repeat count for each combination of up to ``max_depth`` bins that fills the window.
    Chunks remaining after the solution is rounded are packed greedily, with no depth limit.
    """
    remaining = histogram.astype(np.int64)
    window = len(histogram) - 1
    bin_width = -(-window // max_bins)
    capacity = window // bin_width
    bin_counts = np.concatenate(
        [
            [0],
            remaining[1 : capacity * bin_width + 1].reshape(-1, bin_width).sum(axis=1),
        ]
    )
    combinations = find_exact_fit_combinations(
        np.flatnonzero(bin_counts).tolist(), capacity, max_depth
    )
    repeats = np.rint(solve_repeats(combinations, bin_counts)).astype(np.int64)
    plan = []
    for idx in np.flatnonzero(repeats):
        bins = [int(size) for size in combinations[idx] if size]
        plan += _assign_exact_lengths(remaining, bins, bin_width, int(repeats[idx]))
    while remaining.any():
        plan.append(
            _allocate_chunks(remaining, _greedy_fill(remaining), int(remaining.sum()))
        )
    return plan


def plan_extra_splits(
    histogram: np.ndarray, plan: list[PackingStrategy], max_padding: float
) -> dict[int, list[int]]:
    """Return split offsets per chunk length that reduce the padding ratio to ``max_padding``.

    The result is empty if the plan already meets the target. No plan can meet it when, for example,
    most chunks are just over half a window. Chunks in underfilled sequences are then split into
    parts of half a window, then a quarter and so on, which pack exactly.
    """
    window = len(histogram) - 1
    split_size = len(histogram) - 1
    bounds = {int(length): [0, int(length)] for length in np.flatnonzero(histogram)}
    while split_size := split_size // 2:
        total_padding = sum(
            (window - sum(lengths)) * repeats for lengths, repeats in plan
        )
        if total_padding < window * (
            1 + max_padding * sum(repeats for _, repeats in plan)
        ):
            break
        lengths_to_split = {
            n
            for lengths, _ in plan
            if sum(lengths) < (1 - max_padding) * window
            for n in lengths
        }
        split_histogram = np.zeros_like(histogram)
        for length, offsets in bounds.items():
            if length - offsets[-2] in lengths_to_split:
                offsets[-1:] = [
                    *range(offsets[-2] + split_size, length, split_size),
                    length,
                ]
            np.add.at(split_histogram, np.diff(offsets), histogram[length])
        plan = plan_packing(split_histogram)
    return {
        length: offsets[1:-1] for length, offsets in bounds.items() if len(offsets) > 2
    }


def find_exact_fit_combinations(
    sizes: Sequence[int], capacity: int, max_depth: int
) -> np.ndarray:
    """Return every multiset of up to ``max_depth`` sizes that sums to ``capacity``, zero-padded."""
    size_set = set(sizes)

    def iter_combinations(
        target: int, max_size: int, slots: int
    ) -> Iterator[tuple[int, ...]]:
        if target <= max_size and target in size_set:
            yield (target, *[0] * (slots - 1))
        for size in sizes if slots > 1 else ():
            if size <= max_size and size < target <= size * slots:
                yield from (
                    (size, *rest)
                    for rest in iter_combinations(target - size, size, slots - 1)
                )

    return np.array(
        list(iter_combinations(capacity, capacity, max_depth)), np.int64
    ).reshape(-1, max_depth)


def solve_repeats(combinations: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Find repeats x >= 0 minimising ``|A x - counts|`` with the Lawson-Hanson active-set method.

    Column j of A counts the sizes in combination j. A is never materialized, and the inverse Gram
    matrix is updated incrementally as columns enter and leave the active set.
    """

    def matvec(columns: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        weights = np.repeat(repeats, combinations.shape[1])
        size_counts = np.bincount(combinations[columns].ravel(), weights, len(counts))
        size_counts[0] = 0
        return size_counts

    def rmatvec(columns: np.ndarray | slice, vector: np.ndarray) -> np.ndarray:
        return sum(vector[sizes] for sizes in combinations[columns].T)

    active, repeats, gram_inv = np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0))
    tolerance = 1e-6 * max(1.0, np.median(counts))
    for _ in range(10 * len(counts) if len(combinations) else 0):
        gradient = rmatvec(slice(None), counts - matvec(active, repeats))
        gradient[active] = 0
        entering_idx = gradient.argmax(keepdims=True)
        column = matvec(entering_idx, np.ones(1))
        gram_column = rmatvec(active, column)
        border = np.append(gram_inv @ gram_column, -1)
        schur_complement = column @ column - gram_column @ border[:-1]
        if gradient[entering_idx] <= tolerance or schur_complement < 1e-9:
            break
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            border, border / schur_complement
        )
        active, repeats = np.append(active, entering_idx), np.append(repeats, 0)
        while ((unconstrained := gram_inv @ rmatvec(active, counts)) < 0).any():
            negative = np.flatnonzero(unconstrained < 0)
            step_sizes = repeats[negative] / (
                repeats[negative] - unconstrained[negative]
            )
            leaving_idx = negative[step_sizes.argmin()]
            repeats = np.delete(
                repeats + step_sizes.min() * (unconstrained - repeats), leaving_idx
            ).clip(0)
            gram_inv -= np.outer(
                gram_inv[leaving_idx],
                gram_inv[leaving_idx] / gram_inv[leaving_idx, leaving_idx],
            )
            gram_inv = np.delete(np.delete(gram_inv, leaving_idx, 0), leaving_idx, 1)
            active = np.delete(active, leaving_idx)
        repeats = unconstrained
    return np.bincount(active, repeats, len(combinations))


def _assign_exact_lengths(
    remaining: np.ndarray, bins: list[int], bin_width: int, repeats: int
) -> Iterator[PackingStrategy]:
    """Convert repeats of a bin combination into exact-length strategies while chunks remain."""
    while repeats:
        available, lengths = remaining.copy(), []
        for size in bins:
            min_length = (size - 1) * bin_width + 1
            if not available[min_length : min_length + bin_width].any():
                return
            lengths.append(
                min_length
                + int(available[min_length : min_length + bin_width].argmax())
            )
            available[lengths[-1]] -= 1
        yield (strategy := _allocate_chunks(remaining, lengths, repeats))
        repeats -= strategy[1]


def _greedy_fill(remaining: np.ndarray) -> list[int]:
    """Repeatedly add the longest chunk that fits, unless two chunks fill the free space exactly."""
    available = remaining.copy()
    free_space = len(remaining) - 1
    lengths = []
    while len(candidates := np.flatnonzero(available[: free_space + 1])):
        pair_candidates = candidates[
            available[free_space - candidates] > (2 * candidates == free_space)
        ]
        use_pair = lengths and len(pair_candidates) and candidates[-1] < free_space
        lengths.append(int(pair_candidates[-1] if use_pair else candidates[-1]))
        available[lengths[-1]] -= 1
        free_space -= lengths[-1]
    return lengths


def _allocate_chunks(
    remaining: np.ndarray, lengths: list[int], max_repeats: int
) -> PackingStrategy:
    length_counts = Counter(lengths)
    repeats = min(
        max_repeats,
        *[int(remaining[length]) // n for length, n in length_counts.items()],
    )
    for length, n in length_counts.items():
        remaining[length] -= n * repeats
    return tuple(sorted(lengths, reverse=True)), repeats
