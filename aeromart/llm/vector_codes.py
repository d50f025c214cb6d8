"""Product quantization of embeddings to one byte per subvector, in exact integer arithmetic.

Each vector is quantized to the :mod:`integer_vectors` grid and split into contiguous, equal-length
subvectors, zero-padded at the end if needed. Each subspace has a codebook trained with k-means on
all rows. Between iterations, each subvector's :mod:`adaptive_bounds` are stored with the quantized
vector in the shared checkpoint directory. Vectors are never shuffled: each task emits one partial
sum per centroid, and only the codebooks are collected to the driver.

Every valid row is treated as a separate vector, even with a null or duplicate ``vec_id``. Other
columns pass through, and output columns overwrite input columns of the same name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.llm import adaptive_bounds
from aeromart.llm.adaptive_bounds import Bounds
from aeromart.llm.batches import make_arrow_udf_column, to_binary_array, to_utf8_buffers
from aeromart.llm.corpus import unwrap_rows, with_struct_fields
from aeromart.llm.integer_vectors import (
    SCALE,
    VectorStats,
    quantize,
    filter_valid_vectors,
)
from aeromart.llm.scratch import stored, working_tables
from aeromart.operators.skew import broadcast_or_salted_join
from aeromart.runtime import log

NUM_SUBVECTORS = 16
CODEBOOK_SIZE = 64
KMEANS_ITERATIONS = 2
_GRID_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class CompressedVectors:
    """Encoded rows with ``code`` and ``error`` columns, and the codebooks used to encode them.

    ``codebooks`` is indexed by (subspace, centroid, dimension). ``widths`` holds the number of
    centroids tracked per subvector in each assignment step.
    """

    codes: DataFrame
    codebooks: np.ndarray
    widths: tuple[int, ...]

    def digest(self) -> str:
        """Return the SHA-256 of all codebook values, serialized as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.codebooks.flat)).encode()
        ).hexdigest()


@dataclass(frozen=True)
class _AssignmentStep:
    """One k-means assignment pass. Each pass after the first reuses the previous pass's bounds."""

    codebooks: np.ndarray
    width: int
    earlier_codebooks: np.ndarray | None = None
    earlier_width: int = 0

    def then(self, codebooks: np.ndarray, width: int) -> _AssignmentStep:
        return _AssignmentStep(codebooks, width, self.codebooks, self.width)

    def parts_of(self, grid: pa.Array) -> np.ndarray:
        """Unpack quantized vectors into an integer array indexed by (subspace, row, dimension)."""
        (parts, _, sub_dim), data = self.codebooks.shape, to_utf8_buffers(grid)[0]
        components = data.view(f"<i{len(data) // (len(grid) * parts * sub_dim)}")
        return (
            components.reshape(-1, parts, sub_dim)
            .swapaxes(0, 1)
            .astype(np.int64, order="C")
        )

    def assign(
        self, subvectors: np.ndarray, state: pa.Array
    ) -> Iterator[tuple[Bounds, np.ndarray]]:
        """Yield the bounds and search depths for each subspace."""
        if self.earlier_codebooks is None:
            for points, codebook in zip(subvectors, self.codebooks):
                yield adaptive_bounds.compute_bounds(
                    points, codebook, self.width
                ), np.zeros(len(points))
            return
        dtype = adaptive_bounds.record_dtype(self.earlier_width)
        records = to_utf8_buffers(state)[0].view(dtype).reshape(len(state), -1).T
        for points, saved_bounds, *codebooks in zip(
            subvectors, records, self.earlier_codebooks, self.codebooks
        ):
            bounds = adaptive_bounds.from_records(saved_bounds).narrowed(self.width)
            yield adaptive_bounds.update_bounds(points, bounds, *codebooks)


def compress(
    vectors: DataFrame,
    parts: int = NUM_SUBVECTORS,
    entries: int = CODEBOOK_SIZE,
    rounds: int = KMEANS_ITERATIONS,
) -> CompressedVectors:
    """Train codebooks and replace ``embedding`` with ``code``, one index byte per subvector.

    Codebooks are seeded from the first ``entries`` rows ordered by id (nulls last), then by vector.
    Fewer rows give smaller codebooks, and empty input gives empty ones. Each iteration assigns
    every subvector to its nearest centroid, breaking ties by lowest index, and updates each
    centroid to the floor of its cluster mean. Centroids of empty clusters are unchanged. A final
    assignment produces the codes, and ``error`` sums its squared distances on the integer grid.
    """
    if parts < 1 or rounds < 0 or not 1 <= entries <= 256:
        raise ValueError(
            "it takes at least 1 part, 1 to 256 entries and 0 or more rounds"
        )
    df, stats = filter_valid_vectors(vectors)
    stats.require_exact(4)
    sub_dim = -(-stats.dimensions // parts)
    codebooks = _init_codebooks(df, parts, entries, sub_dim)
    df = _init_assignment_state(df, stats, parts * sub_dim)

    step = _AssignmentStep(codebooks, adaptive_bounds.initial_width(codebooks.shape[1]))
    widths = [step.width]
    with ExitStack() as checkpoint_stack:
        for _ in range(rounds if stats.rows else 0):
            with checkpoint_stack.pop_all():
                checkpoint = checkpoint_stack.enter_context(working_tables())
                df = checkpoint(_assign_codes(df, step).drop("error"), "vector-bounds")
            step = _update_codebooks(df, step)
            widths.append(step.width)
        codes = stored(_encode_rows(df, step), "vector-codes")
    return CompressedVectors(codes, step.codebooks, tuple(widths))


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Compute ``code`` and ``error`` for new vectors using codebooks from :func:`compress`.

    Codebooks are not updated, so existing codes stay valid; a rising ``error`` signals that they
    need retraining. Rows are filtered and encoded as in :func:`compress`. Raises ``ValueError`` if
    the vectors are incompatible with the codebooks.
    """
    (parts, entries, sub_dim), (df, stats) = codebooks.shape, filter_valid_vectors(
        vectors
    )
    if stats.rows and (not entries or -(-stats.dimensions // parts) != sub_dim):
        shape = f"{parts} parts with {entries} entries of length {sub_dim}"
        raise ValueError(
            f"vectors of length {stats.dimensions} do not fit codebooks of {shape}"
        )
    max_magnitude = max(stats.magnitude, int(np.abs(codebooks).max(initial=0)))
    replace(stats, dimensions=parts * sub_dim, magnitude=max_magnitude).require_exact(4)
    return _encode_rows(
        _init_assignment_state(df, stats, parts * sub_dim),
        _AssignmentStep(codebooks, 1),
    )


def decompress(codes: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Reconstruct ``embedding`` from the centroids indexed by ``code``, in the original units.

    The result includes any zero padding. A null code gives a null embedding.
    """
    parts = len(codebooks)

    def decode_batch(code: pa.Array) -> pa.Array:
        indexes = to_utf8_buffers(code)[0].reshape(-1, parts)
        values = codebooks[np.arange(parts), indexes].ravel() / SCALE
        offsets = (to_utf8_buffers(code)[1] * codebooks.shape[2]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, values, mask=code.is_null())

    embedding = make_arrow_udf_column(
        lambda: decode_batch, "array<double>", F.col("code")
    )
    return codes.withColumn("embedding", embedding)


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the total ``error`` per ``label``. Null labels form one group."""
    df = codes.select(
        F.struct("label").alias("key"), "error", F.struct("*").alias("row")
    )
    totals = stored(
        df.groupBy("key").agg(F.sum("error").alias("total")), "label-errors"
    )
    df = df.select("key", "row", F.col("row.vec_id").alias("vec_id"))
    return unwrap_rows(
        broadcast_or_salted_join(df, totals, ["key"], ["vec_id"]),
        label_error=F.col("total"),
    )


def _init_codebooks(
    df: DataFrame, parts: int, entries: int, sub_dim: int
) -> np.ndarray:
    vectors = df.select("vec_id", "embedding")
    seed_rows = (
        vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(entries)
        .toArrow()
    )
    if not seed_rows.num_rows:
        return np.zeros((parts, 0, sub_dim), np.int64)
    seeds = quantize(seed_rows["embedding"].combine_chunks(), parts * sub_dim)
    return seeds.reshape(-1, parts, sub_dim).swapaxes(0, 1).copy()


def _init_assignment_state(
    df: DataFrame, stats: VectorStats, padded_dim: int
) -> DataFrame:
    """Quantize vectors into ``grid``, add an empty ``state`` and nest other columns in ``row``."""
    passthrough = F.struct("*").dropFields("embedding").alias("row")
    return df.select(
        passthrough, _quantize_to_grid(stats, padded_dim), F.lit(b"").alias("state")
    )


def _encode_rows(df: DataFrame, step: _AssignmentStep) -> DataFrame:
    assigned = _assign_codes(df, step, keep_state=False)
    return unwrap_rows(assigned, code=F.col("code"), error=F.col("error"))


def _quantize_to_grid(stats: VectorStats, padded_dim: int) -> Column:
    """Quantize each vector and pack it as bytes, using the narrowest integer dtype that fits."""
    dtype = np.min_scalar_type(-stats.magnitude - 1).newbyteorder("<")

    def quantize_batch(embeddings: pa.Array) -> pa.Array:
        return _rows_to_binary(quantize(embeddings, padded_dim).astype(dtype))

    return make_arrow_udf_column(
        lambda: quantize_batch, "binary", F.col("embedding")
    ).alias("grid")


def _rows_to_binary(table: np.ndarray) -> pa.Array:
    return to_binary_array(
        table.view(np.uint8), np.arange(len(table) + 1) * table[0].nbytes
    )


def _assign_codes(
    df: DataFrame, step: _AssignmentStep, keep_state: bool = True
) -> DataFrame:
    """Set ``code`` and ``error``, plus ``depths`` and the bounds ``state`` if ``keep_state``."""

    def pack_rows(by_subspace: list[np.ndarray]) -> pa.Array:
        return _rows_to_binary(np.stack(by_subspace, axis=1))

    def assign_batch(grid: pa.Array, state: pa.Array) -> pa.Array:
        subvectors = step.parts_of(grid)
        bounds, depths = zip(*step.assign(subvectors, state))
        nearest = [sub_bounds.closest[:, 0].astype(np.uint8) for sub_bounds in bounds]
        centroids = np.stack(
            [codebook[index] for codebook, index in zip(step.codebooks, nearest)]
        )
        fields = {
            "code": pack_rows(nearest),
            "error": pa.array(
                adaptive_bounds.squared_distances(subvectors, centroids).sum(axis=0)
            ),
        }
        if keep_state:
            fields["depths"] = pack_rows(
                [sub_depths.astype(np.uint8) for sub_depths in depths]
            )
            fields["state"] = pack_rows(list(map(adaptive_bounds.to_records, bounds)))
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    schema = "code binary, error long" + ", depths binary, state binary" * keep_state
    columns = F.col("grid"), F.col("state")
    result = make_arrow_udf_column(
        lambda: assign_batch, schema, *columns, slice_size=_GRID_BATCH_BYTES
    )
    return with_struct_fields(df, result)


def _update_codebooks(assigned: DataFrame, step: _AssignmentStep) -> _AssignmentStep:
    """Return the next step, with recomputed centroids and a bound count adapted to actual usage."""
    parts, entries, sub_dim = step.codebooks.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Emit subvector sums and counts per centroid, followed by subvector counts per depth."""
        sums = np.zeros((parts, entries, sub_dim + 1), np.int64)
        depth_counts = np.zeros(step.width + 2, np.int64)
        for batch in filter(len, batches):
            codes = to_utf8_buffers(batch["code"])[0].reshape(-1, parts).T
            for sub_sums, points, nearest in zip(
                sums, step.parts_of(batch["grid"]), codes
            ):
                for position, values in enumerate([*points.T, 1]):
                    np.add.at(sub_sums[:, position], nearest, values)
            depth_counts += np.bincount(
                to_utf8_buffers(batch["depths"])[0], minlength=len(depth_counts)
            )
        totals = np.concatenate([sums.ravel(), depth_counts])
        yield pa.record_batch({"cell": np.arange(len(totals)), "total": totals})

    assignments = assigned.select("grid", "code", "depths")
    partial_sums = assignments.mapInArrow(aggregate_partition, "cell long, total long")
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    sums, depth_counts = np.split(
        totals["total"].to_numpy(), [parts * entries * (sub_dim + 1)]
    )
    sums, counts = np.split(sums.reshape(parts, entries, -1), [sub_dim], axis=2)
    codebooks = np.where(counts > 0, sums // np.maximum(counts, 1), step.codebooks)
    if step.earlier_codebooks is None:
        return step.then(codebooks, step.width)
    resolved_counts = depth_counts[1:-1]
    log.info(
        "%d bounds settled %d of %d parts",
        step.width,
        resolved_counts.sum(),
        depth_counts.sum(),
    )
    return step.then(codebooks, adaptive_bounds.adapt_width(resolved_counts, entries))
