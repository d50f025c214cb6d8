"""Toxicity: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

The method follows Wang and Manning, "Baselines and Bigrams". Each n-gram counts once per text. Its
ratio is shrunk to zero unless a G-test shows a significant association with one class, since noise
from the many rare n-grams would otherwise outweigh the few informative ones. Only n-grams
associated with the toxic class are selected, so harmless text cannot cancel out toxic content.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.llm import training
from aeromart.llm.batches import (
    TextNormalizer,
    Kernel,
    make_arrow_udf_column,
    iter_slices,
)
from aeromart.llm.corpus import to_valid_utf8

NGRAM_LENGTHS = range(3, 7)
HASH_BITS = 22
SMOOTHING = 2.0
MIN_EVIDENCE = 8.0
MIN_LOG_RATIO = math.log(2)
LEARNING_RATE = 4.0
BIAS_LEARNING_RATE = 0.1
# An odd multiplier near 2**32 divided by the golden ratio, which spreads hashes into the top bits.
_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_SIZE = 1 << 18
_CLASSES = ["clean", "toxic"]


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-gram hashes, their log-count ratios, and their weights with the bias last."""

    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray


def train(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_training_rows: int = training.MAX_TRAINING_ROWS,
    passes: int = 8,
) -> ToxicityModel:
    """Fit the model on the full text of at most ``max_training_rows`` labelled documents.

    See :func:`training.sample_labelled_inputs` for null, duplicate and conflicting labels. With no
    labels every text scores 0.5. With a single class, all scores are biased towards that class.
    """

    def make_kernel() -> Kernel:
        featurizer = _NgramFeaturizer(ngrams, ratios)

        def kernel(texts: pa.Array) -> pa.Array:
            row_indices, indices, values = featurizer(texts)
            offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
            return training.to_sparse_vectors(indices, values, offsets)

        return kernel

    texts_df = documents.select("doc_id", to_valid_utf8().alias("text"))
    sample_df = training.sample_labelled_inputs(
        texts_df, labels, label, max_training_rows
    )
    with training.cached(sample_df):
        ngrams, ratios = _compute_log_count_ratios(sample_df)
        features = make_arrow_udf_column(
            make_kernel,
            training.SPARSE_VECTOR_SCHEMA,
            F.col("text"),
            slice_size=_SLICE_SIZE,
        )
        initial_weights = np.zeros(len(ngrams) + 1, np.float32)
        weights = training.fit_sgd(
            sample_df, features, initial_weights, _sgd_step, passes, epochs=3
        )
    return ToxicityModel(ngrams, ratios, weights)


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, without a shuffle.

    The score depends only on the text, which is never truncated. Null or empty text scores the
    same as any text with no selected n-grams, and duplicate rows get identical scores.
    """

    def make_kernel() -> Kernel:
        featurizer = _NgramFeaturizer(model.ngrams, model.ratios)

        def kernel(texts: pa.Array) -> pa.Array:
            row_indices, indices, values = featurizer(texts)
            margins = np.bincount(
                row_indices, model.weights[indices] * values, len(texts)
            )
            return pa.array(training.logistic(margins + float(model.weights[-1])))

        return kernel

    scores = make_arrow_udf_column(
        make_kernel, "double", to_valid_utf8(), slice_size=_SLICE_SIZE
    )
    return documents.withColumn("score", scores)


def _sgd_step(
    weights: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
) -> None:
    error = training.logistic(weights[indices] @ values + weights[-1]) - label
    weights[indices] -= LEARNING_RATE * error / (1 + values @ values) * values
    weights[-1] -= BIAS_LEARNING_RATE * error


class _NgramFeaturizer:
    """Maps each text to the ratios of its selected n-grams, scaled down when there are many."""

    def __init__(self, ngrams: np.ndarray, ratios: np.ndarray) -> None:
        self._folding = TextNormalizer(str.isalnum)
        self._ratios = ratios
        self._is_telling = np.zeros(1 << HASH_BITS, bool)
        self._is_telling[ngrams] = True
        self._numbers = np.zeros(1 << HASH_BITS, np.int32)
        self._numbers[ngrams] = np.arange(len(ngrams))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row_indices, ngrams = _extract_distinct_ngrams(
            *self._folding(texts), self._is_telling
        )
        indices = self._numbers[ngrams]
        values = self._ratios[indices]
        damping = (1.0 + np.bincount(row_indices, values**2, len(texts))) ** -0.25
        return row_indices, indices, values * damping[row_indices]


def _extract_distinct_ngrams(
    code_points: np.ndarray, offsets: np.ndarray, is_selected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, n-gram hash) pairs for the selected n-grams."""
    row_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    hashes, pairs = code_points * _MULTIPLIER, []
    for length in range(2, NGRAM_LENGTHS.stop):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[length - 1 :]
        ) * _MULTIPLIER
        if length in NGRAM_LENGTHS:
            ngrams = hashes >> (32 - HASH_BITS)
            starts = np.flatnonzero(is_selected.take(ngrams))
            starts = starts[row_indices[starts] == row_indices[starts + length - 1]]
            pairs.append(row_indices[starts] << HASH_BITS | ngrams[starts])
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> HASH_BITS, pairs & ((1 << HASH_BITS) - 1)


def _compute_log_count_ratios(sample_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return toxicity-associated n-grams and their ratios. The hash range bounds the result size."""
    sums = [F.sum(name).alias(name) for name in _CLASSES]
    partial_counts_df = sample_df.mapInArrow(
        _count_ngrams, "ngram long, clean int, toxic int"
    )
    with training.cached(partial_counts_df.groupBy("ngram").agg(*sums)) as counts_df:
        totals = counts_df.agg(*sums).first()
        if not all(totals):
            return np.zeros(0, np.int64), np.zeros(0)
        # Normalize by each class's share of all n-grams so that neutral n-grams have equal counts.
        scaled = {name: F.col(name) * (sum(totals) / totals[name]) for name in _CLASSES}
        ngram_count = F.col("clean") + F.col("toxic")
        g_statistic = 2 * sum(
            F.zeroifnull(F.col(c) * F.log(scaled[c] / ngram_count)) for c in _CLASSES
        )
        ratio = F.log((scaled["toxic"] + SMOOTHING) / (scaled["clean"] + SMOOTHING))
        significant_df = counts_df.filter(g_statistic > MIN_EVIDENCE)
        shrunk_df = significant_df.select(
            "ngram", (ratio * (1 - MIN_EVIDENCE / g_statistic)).alias("ratio")
        )
        table = (
            shrunk_df.filter(F.col("ratio") > MIN_LOG_RATIO).toArrow().sort_by("ngram")
        )
    return table["ngram"].to_numpy(), table["ratio"].to_numpy()


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    normalizer = TextNormalizer(str.isalnum)
    all_ngrams_mask = np.ones(1 << HASH_BITS, bool)
    counts = np.zeros((2, 1 << HASH_BITS), np.int32)
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _SLICE_SIZE):
            row_indices, ngrams = _extract_distinct_ngrams(
                *normalizer(batch["text"][row_slice]), all_ngrams_mask
            )
            flat_indices = (
                batch["label"][row_slice].to_numpy()[row_indices] << HASH_BITS | ngrams
            )
            np.add.at(counts.reshape(-1), flat_indices, np.int32(1))
    seen_ngrams = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch([seen_ngrams, *counts[:, seen_ngrams]], ["ngram", *_CLASSES])
