"""Classifier training on labelled documents: bounded sampling and parallel gradient descent."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.llm.batches import flatten_list_array, to_list_array

MAX_TRAINING_ROWS = 40_000
SHARDS = 8
SPARSE_VECTOR_SCHEMA = "indices array<int>, values array<float>"

# Updates the parameters in place from one example's feature indices, feature values and label.
GradientStep = Callable[[np.ndarray, np.ndarray, np.ndarray, int], None]


def fold(doc_id: Column, num_folds: int) -> Column:
    """Assign a held-out evaluation fold: the CRC-32 of the id string, modulo ``num_folds``."""
    return F.crc32(doc_id.cast("string")) % num_folds


def logistic(margins: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def to_sparse_vectors(
    indices: np.ndarray, values: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    fields = [
        to_list_array(indices.astype(np.int32), offsets),
        to_list_array(values.astype(np.float32), offsets),
    ]
    return pa.StructArray.from_arrays(fields, ["indices", "values"])


def sample_labelled_inputs(
    inputs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Return a sharded sample of at most ``max_rows`` distinct inputs with their ``label``.

    ``inputs`` contains ``doc_id`` and the model's input columns. Ids are sampled by hash, and the
    row limit makes them safe to broadcast. Null ids and labels other than 0 or 1 are ignored;
    conflicting labels resolve to 1. For an id with several inputs, the one with the smallest hash
    is used. Examples are also deduplicated, so no single id or text can dominate training.
    """
    valid_labels_df = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label).cast("double").isin(0, 1)
    )
    resolved_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max(F.col(label).cast("int")).alias("label")
    )
    sampled_labels_df = resolved_labels_df.orderBy(
        F.xxhash64("doc_id"), "doc_id"
    ).limit(max_rows)
    labelled_df = inputs.join(F.broadcast(sampled_labels_df), "doc_id")
    fields = labelled_df.drop("doc_id").columns
    example = F.struct(F.xxhash64(*fields).alias("order"), *fields)
    sample_df = (
        labelled_df.groupBy("doc_id")
        .agg(F.min(example).alias("example"))
        .select("example.*")
    )
    sample_df = sample_df.withColumn(
        "shard", F.pmod("order", F.lit(SHARDS)).cast("int")
    )
    # Duplicates share a shard, so deduplication needs no extra shuffle.
    return sample_df.repartitionById(SHARDS, F.col("shard")).distinct()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def fit_sgd(
    sample_df: DataFrame,
    features: Column,
    initial_params: np.ndarray,
    step: GradientStep,
    passes: int,
    epochs: int,
) -> np.ndarray:
    """Fit by iterative parameter mixing: run SGD on each shard, then average the parameters.

    Examples are sorted by ``order``, so the result does not depend on the input's partitioning or
    row order. Only the parameters are collected to the driver. With no examples, they remain at
    ``initial_params``.
    """

    def train_shard(
        params: np.ndarray, batches: list[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if not batches:
            return
        shard = pa.concat_batches(batches).sort_by("order")
        (indices, offsets), (values, _) = flatten_list_array(
            shard["indices"]
        ), flatten_list_array(shard["values"])
        examples = list(zip(offsets, offsets[1:], shard["label"].to_pylist()))
        params = params.copy()
        for start, end, label in examples * epochs:
            step(params, indices[start:end], values[start:end], label)
        yield pa.record_batch(
            {"order": shard["order"][:1], "fitted": [params.tobytes()]}
        )

    params = initial_params
    vectors_df = sample_df.select("order", "label", features.alias("features"))
    with cached(vectors_df.select("order", "label", "features.*")) as examples_df:
        for _ in range(passes):
            shard_params_df = examples_df.mapInArrow(
                lambda batches, current_params=params: train_shard(
                    current_params, list(batches)
                ),
                "order long, fitted binary",
            )
            shard_params = [
                np.frombuffer(row.fitted, initial_params.dtype)
                for row in sorted(shard_params_df.collect())
            ]
            params = np.mean(shard_params or [initial_params], axis=0).reshape(
                initial_params.shape
            )
    return params
