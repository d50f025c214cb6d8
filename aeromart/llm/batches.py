"""Run vectorized kernels over a task's Arrow batches in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_SIZE = 1 << 20
SPACE = ord(" ")

Kernel = Callable[..., pa.Array]


def make_arrow_udf_column(
    kernel_factory: Callable[[], Kernel],
    return_type: str,
    *columns: Column,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Build a column that applies a kernel to Arrow arrays of ``columns``, one result per row.

    ``kernel_factory`` is called once per task. Batches are split by running :func:`iter_slices` on
    the first column.
    """

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for row_slice in iter_slices(batch.field(0), slice_size):
                yield kernel(*batch[row_slice].flatten())

    # The kernels are deterministic; this flag stops the optimizer from duplicating them in filters.
    kernel_udf = F.arrow_udf(apply_kernel, return_type).asNondeterministic()
    return kernel_udf(
        F.struct(*[column.alias(f"_{i}") for i, column in enumerate(columns)])
    )


def iter_slices(values: pa.Array, target_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Slice a text or list array into about ``target_size`` bytes or items, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    starts = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
    slice_starts = np.flatnonzero(np.diff(starts // target_size, prepend=-1)).tolist()
    return map(slice, slice_starts, [*slice_starts[1:], len(values)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, and their offsets."""
    _, offset_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`to_utf8_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_list_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flat values and offsets, inverting :func:`to_list_array`. Null lists count as empty."""
    lengths = pc.list_value_length(values).fill_null(0).to_numpy()
    return values.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


class TextNormalizer:
    """Lowercases texts and collapses each run of disallowed characters to a single space."""

    def __init__(self, is_allowed: Callable[[str], bool]) -> None:
        self._wanted = is_allowed
        self._table = np.zeros(0x110000, np.uint32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return normalized code points and text offsets, with a space at both ends of each text."""
        padded = [f" {text} " for text in texts.to_pylist()]
        starts = lengths_to_offsets([len(text) for text in padded])[:-1]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        normalized = self._table.take(code_points)
        if not normalized.all():
            for character in map(chr, np.unique(code_points[normalized == 0])):
                is_allowed = self._wanted(character)
                self._table[ord(character)] = (
                    ord(character.lower()[0]) if is_allowed else SPACE
                )
            normalized = self._table.take(code_points)
        keep_mask = normalized != SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[starts] = True
        return normalized[keep_mask], lengths_to_offsets(
            np.add.reduceat(keep_mask, starts, dtype=np.int64)
        )
