"""Build a suffix automaton from an exemplar text and greedily parse other texts against it."""

from __future__ import annotations

import numpy as np

# This byte never occurs in valid UTF-8, so no phrase can span it and it safely delimits texts.
SEPARATOR = b"\xff"
_BLOCK_SIZE = 512
_WARMUP_BYTES = 64
_MAX_PASSES = 3


def build_automaton(exemplar: bytes) -> np.ndarray:
    """Return ``(state, byte, next state)`` edges. Paths from state 0 match exactly the substrings."""
    edges: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0

    def add_state(length: int, suffix_link: int, outgoing: dict[int, int]) -> int:
        lengths.append(length)
        suffix_links.append(suffix_link)
        edges.append(outgoing)
        return len(edges) - 1

    for byte in exemplar:
        state, last = last, add_state(lengths[last] + 1, 0, {})
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = edges[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                lengths[state] + 1, suffix_links[target], dict(edges[target])
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state].get(byte) == target:
                edges[state][byte] = clone
                state = suffix_links[state]
    triples = (
        (state, *edge)
        for state, outgoing in enumerate(edges)
        for edge in outgoing.items()
    )
    return np.fromiter(triples, np.dtype((np.int32, 3)))


class Matcher:
    """Splits texts into the longest phrases found in the exemplar, with one table lookup per byte.

    A missing edge starts a new phrase, and a byte absent from the exemplar is its own phrase. Most
    states have a single edge, so the transition table is compressed by overlapping their rows. A
    cell is valid for the current state only if its label matches the input byte.
    """

    def __init__(self, edges: np.ndarray) -> None:
        states, symbols, targets = edges.T
        alphabet = np.unique(symbols)
        width = len(alphabet) + 1
        boundary_state = int(targets.max(initial=0)) + 1
        self._columns = np.zeros(256, np.int32)
        self._columns[alphabet] = np.arange(1, width)

        is_branching = np.bincount(states, minlength=boundary_state + 1) > 1
        group = np.zeros(len(is_branching), np.int32)
        group[states] = np.where(is_branching[states], width, self._columns[symbols])
        order = np.argsort(group, kind="stable")
        row_offsets = np.empty_like(group)
        row_sizes = np.where(is_branching[order], width, 1)
        row_offsets[order] = np.cumsum(row_sizes) - row_sizes + group[order] * width

        cells = row_offsets[states] + self._columns[symbols]
        size = row_offsets.max() + width
        self._labels = np.zeros(size, np.uint8)
        self._targets = np.zeros(size, np.int32)
        self._labels[cells], self._targets[cells] = symbols, row_offsets[targets]
        self._start = row_offsets[boundary_state]
        self._restarts = np.full(256, self._start)
        self._restarts[symbols[states == 0]] = row_offsets[targets[states == 0]]

    def phrase_starts(self, blocks: np.ndarray) -> np.ndarray:
        """Return a phrase-start mask, in byte order, for the output of :func:`split_into_blocks`.

        Blocks are parsed speculatively in parallel, each from an entry state estimated by a short
        warm-up. Parses synchronize quickly, so this usually equals the previous block's exit state.
        Blocks where it does not are reparsed, so the result matches a single sequential pass.
        """
        entry_states = np.full(blocks.shape[1], self._start)
        entry_states[1:] = self._sweep(blocks[-_WARMUP_BYTES:, :-1], entry_states[1:])[
            1
        ]
        starts, exit_states = self._sweep(blocks, entry_states)
        for _ in range(_MAX_PASSES):
            if len(
                mismatched := np.flatnonzero(entry_states[1:] != exit_states[:-1]) + 1
            ):
                entry_states[mismatched] = exit_states[mismatched - 1]
                starts[:, mismatched], exit_states[mismatched] = self._sweep(
                    blocks[:, mismatched], entry_states[mismatched]
                )
        # Repetitive text may never synchronize, so fall back to parsing byte by byte.
        for n in np.flatnonzero(entry_states[1:] != exit_states[:-1]) + 1:
            while n < len(entry_states) and entry_states[n] != exit_states[n - 1]:
                entry_states[n] = exit_states[n - 1]
                starts[:, n], exit_states[n] = self._walk(
                    blocks[:, n].tobytes(), int(entry_states[n])
                )
                n += 1
        return starts.T.ravel()

    def _sweep(
        self, blocks: np.ndarray, row_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = np.empty(blocks.shape, bool)
        for symbols, is_phrase_start in zip(blocks, starts):
            cells = row_offsets + self._columns.take(symbols)
            np.not_equal(self._labels.take(cells), symbols, out=is_phrase_start)
            row_offsets = np.where(
                is_phrase_start, self._restarts.take(symbols), self._targets.take(cells)
            )
        return starts, row_offsets

    def _walk(self, block: bytes, row_offset: int) -> tuple[list[bool], int]:
        tables = self._columns, self._labels, self._restarts, self._targets
        (columns, labels, restarts, targets), starts = map(memoryview, tables), []
        for symbol in block:
            cell = row_offset + columns[symbol]
            starts.append(labels[cell] != symbol)
            row_offset = restarts[symbol] if starts[-1] else targets[cell]
        return starts, row_offset


def split_into_blocks(data: bytes) -> np.ndarray:
    """Split bytes into fixed-size blocks, one per matrix column, padding with separators."""
    padded = data + SEPARATOR * (_BLOCK_SIZE - len(data) % _BLOCK_SIZE)
    return np.frombuffer(padded, np.uint8).reshape(-1, _BLOCK_SIZE).T.copy()
