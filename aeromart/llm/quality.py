"""Quality classifier: a factorisation machine over hashed words, text statistics and metadata.

Each feature has a weight and a latent factor vector, and a pairwise interaction is the dot product
of two factor vectors. The sum over all pairs equals 0.5 * (square of the sum - sum of squares), so
scoring is linear in the number of features (Rendle, "Factorization Machines").
"""

from __future__ import annotations

import math
import operator
import string
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from aeromart.llm import training
from aeromart.llm.batches import make_arrow_udf_column, lengths_to_offsets
from aeromart.llm.corpus import to_valid_utf8

WORD_BUCKETS = 1 << 15
METADATA_BUCKETS = 1 << 10
NUM_STATISTICS = 12
# Each statistic uses a piecewise linear encoding with this many bins, to allow non-linear effects.
BINS_PER_STATISTIC = 8
LEARNING_RATE = 0.1
FACTOR_LEARNING_RATE = 0.01
FACTOR_DECAY = 1e-4

# Row layout of the parameter matrix: bias, statistics, metadata, words.
_METADATA_FEATURE_OFFSET = 1 + NUM_STATISTICS * BINS_PER_STATISTIC
_WORD_FEATURE_OFFSET = _METADATA_FEATURE_OFFSET + METADATA_BUCKETS
_PROSE_PUNCTUATION = ".,;:'\"()-?"
_SYMBOLS = "".join(
    mark for mark in string.punctuation if mark not in _PROSE_PUNCTUATION
)
_CHARACTER_CLASSES = np.array(
    [
        [chr(byte) in charset for byte in range(256)]
        for charset in (
            string.ascii_uppercase,
            string.digits,
            _PROSE_PUNCTUATION,
            _SYMBOLS,
        )
    ],
    float,
)


@dataclass(frozen=True)
class QualityModel:
    """Fitted parameters (one row per feature: weight, then factors) and metadata column names."""

    parameters: np.ndarray
    metadata: tuple[str, ...]


def train(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    metadata: Sequence[str] = (),
    num_factors: int = 8,
    max_training_rows: int = training.MAX_TRAINING_ROWS,
    passes: int = 4,
) -> QualityModel:
    """Train a model on the full text of at most ``max_training_rows`` labelled documents.

    ``metadata`` lists extra feature columns. Numeric values are bucketed on a log scale, and all
    others, including null, are categorical. See :func:`training.sample_labelled_inputs` for null,
    duplicate and conflicting labels. With no labels, every text scores about 0.5.
    """
    inputs = documents.select(
        "doc_id",
        to_valid_utf8().alias("text"),
        _metadata(documents, metadata).alias("buckets"),
    )
    sample = training.sample_labelled_inputs(inputs, labels, label, max_training_rows)
    initial_params = np.random.default_rng(0).normal(
        0, 0.01, (_WORD_FEATURE_OFFSET + WORD_BUCKETS, 1 + num_factors)
    )
    initial_params[:, 0] = 0

    def vectorize_batch(texts: pa.Array, buckets: pa.Array) -> pa.Array:
        indices, values = zip(*map(features, texts.to_pylist(), buckets.to_pylist()))
        offsets = lengths_to_offsets([len(vector) for vector in indices])
        return training.to_sparse_vectors(
            np.concatenate(indices), np.concatenate(values), offsets
        )

    vectors = make_arrow_udf_column(
        lambda: vectorize_batch,
        training.SPARSE_VECTOR_SCHEMA,
        sample.text,
        sample.buckets,
    )
    fitted_params = training.fit_sgd(
        sample, vectors, initial_params.astype(np.float32), step, passes, epochs=2
    )
    return QualityModel(fitted_params, tuple(metadata))


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the document is high quality, without a shuffle.

    Texts are not truncated. Null text is treated as empty, and duplicate rows get the same score.
    """

    def score_batch(texts: pa.Array, buckets: pa.Array) -> pa.Array:
        vectors = map(features, texts.to_pylist(), buckets.to_pylist())
        margins = [
            compute_margin(model.parameters.take(indices, 0), values)
            for indices, values in vectors
        ]
        return pa.array(training.logistic(np.array(margins)))

    inputs = to_valid_utf8(), _metadata(documents, model.metadata)
    return documents.withColumn(
        "score", make_arrow_udf_column(lambda: score_batch, "double", *inputs)
    )


def compute_margin(feature_params: np.ndarray, values: np.ndarray) -> float:
    """Return the weighted sum of the given features plus all their pairwise interactions."""
    sums = values @ feature_params
    sums_of_squares = np.square(values) @ np.square(feature_params)
    return float(sums[0] + 0.5 * (sums[1:] @ sums[1:] - sums_of_squares[1:].sum()))


def step(
    parameters: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
) -> None:
    """Update ``parameters`` in place with one gradient descent step on the logistic loss."""
    feature_params = parameters.take(indices, 0)
    weight_gradients = (
        training.logistic(compute_margin(feature_params, values)) - label
    ) * values
    factors = feature_params[:, 1:]
    other_factor_sums = values @ factors - values[:, None] * factors
    factors -= (
        FACTOR_LEARNING_RATE * weight_gradients[:, None] * other_factor_sums
        + FACTOR_DECAY * factors
    )
    feature_params[:, 0] -= LEARNING_RATE * weight_gradients
    parameters[indices] = feature_params


def features(
    text: str, metadata_buckets: Sequence[int] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Return a document's distinct feature indices and values. Word features have unit L2 norm."""
    data = text.encode()
    words = data.lower().split()
    counts = Counter(words)
    levels = BINS_PER_STATISTIC * _compute_text_statistics(data, words, counts)[
        :, None
    ] - np.arange(BINS_PER_STATISTIC)
    hashes = np.fromiter(map(zlib.crc32, counts), np.int64, len(counts)) % WORD_BUCKETS
    buckets, word_to_bucket = np.unique(hashes, return_inverse=True)
    term_freqs = np.bincount(
        word_to_bucket, np.fromiter(counts.values(), float, len(counts))
    )
    metadata = _METADATA_FEATURE_OFFSET + np.array(metadata_buckets, np.int64)
    indices = [
        np.arange(_METADATA_FEATURE_OFFSET),
        metadata,
        _WORD_FEATURE_OFFSET + buckets,
    ]
    values = [
        [1],
        levels.clip(0, 1).ravel(),
        np.ones(len(metadata)),
        np.sqrt(term_freqs / term_freqs.sum()),
    ]
    return np.concatenate(indices), np.concatenate(values, dtype=np.float32)


def _compute_text_statistics(
    data: bytes, words: list[bytes], counts: Counter
) -> np.ndarray:
    """Compute character, length, repetition and line statistics, scaled to roughly [0, 1]."""
    n_words = max(len(words), 1)
    lines = data.splitlines() or [b""]
    histogram = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    return np.array(
        [
            *np.sqrt(_CHARACTER_CLASSES @ histogram / max(len(data), 1)),
            math.log2(n_words) / 16,
            len(data) / n_words / 16,
            1 - len(counts) / n_words,
            max(counts.values(), default=0) / n_words,
            sum(map(operator.eq, words, words[1:])) / n_words,
            math.log2(1 + n_words / len(lines)) / 12,
            1 - len(set(lines)) / len(lines),
            sum(not line.endswith((b".", b"?", b'"')) for line in lines) / len(lines),
        ]
    )


def _metadata(documents: DataFrame, column_names: Sequence[str]) -> Column:
    def hash_to_bucket(name: str) -> Column:
        value = F.col(name)
        if isinstance(documents.schema[name].dataType, NumericType):
            value = F.signum(value) * F.rint(F.log2(1 + F.abs(value.cast("double"))))
        return F.pmod(
            F.hash(F.lit(name), value.cast("string")), F.lit(METADATA_BUCKETS)
        )

    return F.array_distinct(
        F.array(*map(hash_to_bucket, column_names)).cast("array<int>")
    )
