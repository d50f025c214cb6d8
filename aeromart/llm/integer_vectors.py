"""Quantize embeddings to integers so that distances and inner products are exact.

A component x becomes floor(256 x). A row is excluded if its ``embedding`` is null or empty, contains
a null or non-finite component, or does not have the most common vector length in the table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.runtime import log

SCALE = 256


@dataclass(frozen=True)
class VectorStats:
    """The count and length of the valid vectors, and a bound on quantized component magnitude."""

    rows: int
    dimensions: int
    magnitude: int

    def require_exact(self, factor: int) -> None:
        """Raise ``ValueError`` if ``factor`` times an inner product could overflow int64."""
        if factor * self.dimensions * self.magnitude**2 >= 2**63:
            max_abs = self.magnitude / SCALE
            raise ValueError(
                f"components of up to {max_abs:g} overflow 64 bits; scale them down"
            )


def filter_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, VectorStats]:
    """Return the valid rows and their stats. Ties for the most common length go to the longer."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    finite_df = vectors.filter(is_finite & (F.size(vector) > 0))
    max_abs_expr = F.max(F.greatest(F.array_max(vector), -F.array_min(vector)))
    length_stats = (
        finite_df.groupBy(F.size(vector)).agg(F.count("*"), max_abs_expr).collect()
    )
    if not length_stats:
        return finite_df, VectorStats(0, 0, 0)
    dimensions, num_rows, max_abs = max(length_stats, key=lambda row: (row[1], row[0]))
    if num_dropped := sum(row[1] for row in length_stats) - num_rows:
        log.warning(
            "%d vectors take no part, as their length is not %d",
            num_dropped,
            dimensions,
        )
    magnitude = math.ceil(min(max_abs, 2.0**63) * SCALE)
    return finite_df.filter(F.size(vector) == dimensions), VectorStats(
        num_rows, dimensions, magnitude
    )


def quantize(embeddings: pa.Array, width: int) -> np.ndarray:
    """Quantize equal-length vectors to rows of integers, zero-padded to ``width``."""
    values = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    quantized = np.zeros((len(embeddings), width), np.int64)
    quantized[:, : values.shape[1]] = np.floor(values * SCALE)
    return quantized
