"""Substring deduplication: remove passages that already occur in an earlier document.

A passage can be a duplicate only if every shorter window in it is one too. Short windows are
compared first, and only passages with a duplicate window are compared again at about twice the
length. This repeats until the windows are full passages or no candidates remain. The default
levels are 13, 25 and 50 words.

Before the last level, each passage is represented by its minimizer (the window with the smallest
hash). Identical passages have the same minimizer, so no duplicates are missed, and overlapping
passages usually share one, so each level shuffles only a fraction of the corpus's windows. Full
passages and full texts are compared by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.llm.batches import (
    SPACE,
    make_arrow_udf_column,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    iter_slices,
    to_utf8_buffers,
)
from aeromart.llm.corpus import wrap_rows_with_key, unwrap_rows, to_valid_utf8
from aeromart.llm.scratch import Store, stored, working_tables
from aeromart.operators.skew import heaviest, join_with_hot_key_broadcast

PASSAGE_WORDS = 50
FIRST_LEVEL_WORDS = 13
# Runs of consecutive passages, stored as the starting word indices of the first and last passage.
_RUNS_SCHEMA = "array<struct<first:int,last:int>>"
_RESULT_FIELDS = {
    "n_words": "long",
    "n_removed": "long",
    "removed": "array<struct<start:long,end:long>>",
    "kept_text": "string",
}


def remove_duplicate_passages(
    documents: DataFrame,
    passage_words: int = PASSAGE_WORDS,
    first_level_words: int = FIRST_LEVEL_WORDS,
) -> DataFrame:
    """Remove all words in passages that also occur in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace, and duplicates are detected on the original input. Adds
    ``n_words``, ``n_removed``, ``removed`` (end-exclusive word index ranges), and ``kept_text``
    (the text without the removed words and their trailing whitespace).

    Null text has zero words and stays null. Texts shorter than a passage are unchanged, as are
    duplicates within one text or between rows with the same id. Rows with a null id are neither
    modified nor matched against. Texts are never truncated, and an empty corpus returns no rows.
    """
    if min(passage_words, first_level_words) < 1:
        raise ValueError("windows must have at least one word")
    min_length = min(first_level_words, passage_words)
    first_length, *remaining_lengths = [
        length for length in get_doubling_lengths(passage_words) if length >= min_length
    ]
    keyed_df = wrap_rows_with_key(documents)
    has_id = F.col("key.doc_id").isNotNull()
    has_runs = F.col("runs").isNotNull()
    full_text_runs = F.array(F.struct(F.lit(0), F.lit(2**31 - 1))).cast(_RUNS_SCHEMA)

    with working_tables() as store:
        with_id_df = keyed_df.filter(has_id)
        runs_df = _survivors(
            with_id_df.withColumn("runs", full_text_runs),
            first_length,
            passage_words,
            store,
        )
        originals_df = _deduplicate_texts(with_id_df).join(runs_df, "key", "left")
        marked_df = stored(
            keyed_df.join(originals_df, "key", "left"), "marked-documents"
        )
    candidates = marked_df.filter(has_runs)
    candidate_docs_df = candidates.select("key", "row")
    runs_df = candidates.select("key", "runs")
    for length in remaining_lengths:
        if runs_df.isEmpty():
            break
        runs_df = _survivors(candidates, length, passage_words, stored)
        candidates = candidate_docs_df.join(runs_df, "key")

    duplicate_text_runs = F.when(has_id & F.col("is_original").isNull(), full_text_runs)
    non_candidates_df = marked_df.filter(~has_runs).select(
        "key", "row", duplicate_text_runs.alias("runs")
    )
    result_df = candidate_docs_df.join(runs_df, "key", "left").unionByName(
        non_candidates_df
    )
    result_df = result_df.withColumn(
        "result", _remove_passages(F.col("runs"), passage_words)
    )
    result_cols = {name: F.col("result")[name] for name in _RESULT_FIELDS}
    result_cols["kept_text"] = F.when(
        F.col("row.text").isNotNull(), result_cols["kept_text"]
    )
    return unwrap_rows(result_df, **result_cols)


def get_doubling_lengths(length: int) -> list[int]:
    """Return window lengths from 1 to ``length``, each at most twice the previous one."""
    return [1] if length == 1 else [*get_doubling_lengths((length + 1) // 2), length]


def _deduplicate_texts(rows: DataFrame) -> DataFrame:
    """Return the key with the smallest ``doc_id`` per text. Later duplicates lose every passage."""
    second_hash = F.xxhash64(F.lit(1), to_valid_utf8("row.text"))
    originals_df = rows.groupBy("key.text_hash", second_hash).agg(
        F.min("key.doc_id").alias("doc_id")
    )
    key = F.struct("doc_id", "text_hash")
    return originals_df.select(key.alias("key"), F.lit(True).alias("is_original"))


def _survivors(
    candidates: DataFrame, length: int, passage_words: int, keep: Store
) -> DataFrame:
    """Run one level: return each document's passage runs whose window also occurs in another text.

    The last level excludes the earliest document with each passage, leaving the runs to remove.
    """
    hash_cols = ["name", "second_name"]
    with working_tables() as store:
        windows_df = store(
            _get_candidate_windows(candidates, length, passage_words), "windows"
        )
        counts_df = windows_df.groupBy(*hash_cols).agg(
            F.count("*").alias("uses"),
            F.min("key.doc_id").alias("holder"),
            (F.min("key.text_hash") < F.max("key.text_hash")).alias("is_shared"),
        )
        duplicates_df = store(counts_df.filter("is_shared"), "repeated-windows")
        matches_df = join_with_hot_key_broadcast(
            windows_df, duplicates_df, heaviest(duplicates_df, hash_cols, "uses")
        )
        if length == passage_words:
            matches_df = matches_df.filter(F.col("key.doc_id") > F.col("holder"))
        runs = F.collect_list(F.struct("first", "last")).alias("runs")
        return keep(matches_df.groupBy("key").agg(runs), "surviving-passages")


def _get_candidate_windows(
    candidates: DataFrame, length: int, passage_words: int
) -> DataFrame:
    """Return one row per run of candidate passages that share a minimizer of ``length`` words."""

    def process_slice(rows: pa.RecordBatch) -> pa.RecordBatch:
        doc_words = [
            text.split() for text in rows["text"].cast(pa.large_binary()).to_pylist()
        ]
        offsets = lengths_to_offsets([len(words) for words in doc_words])
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, chain(*doc_words)), np.uint64, offsets[-1]
        )
        starts = np.flatnonzero(
            _build_coverage_mask(rows["runs"], offsets, passage_words, 1)
        )
        row_indices = np.repeat(np.arange(len(doc_words)), np.diff(offsets))[starts]
        window_hashes = _reduce_sliding_windows(word_hashes, length, _combine_hashes)
        window_hashes = _reduce_sliding_windows(
            window_hashes, passage_words - length + 1, np.minimum
        )[starts]
        second_hashes = np.zeros_like(window_hashes)
        if length == passage_words:
            second_hashes = _reduce_sliding_windows(
                _combine_hashes(word_hashes, ~word_hashes), length, _combine_hashes
            )[starts]
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (np.diff(starts) > 1) | (np.diff(row_indices) > 0)
        is_boundary[1:-1] |= (np.diff(window_hashes) | np.diff(second_hashes)) > 0
        boundaries = np.flatnonzero(is_boundary)
        word_indices = (starts - offsets[row_indices]).astype(np.int32)
        first_indices = boundaries[:-1]
        last_indices = boundaries[1:] - 1
        return pa.record_batch(
            {
                "key": rows["key"].take(row_indices[first_indices]),
                "name": window_hashes[first_indices].view(np.int64),
                "second_name": second_hashes[first_indices].view(np.int64),
                "first": word_indices[first_indices],
                "last": word_indices[last_indices],
            }
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            process_slice(batch[row_slice])
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        )

    key_type = candidates.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, name long, second_name long, first int, last int"
    texts_df = candidates.select("key", to_valid_utf8("row.text").alias("text"), "runs")
    return texts_df.mapInArrow(process_partition, schema)


def _remove_passages(runs: Column, passage_words: int) -> Column:
    def kernel(texts: pa.Array, runs: pa.Array) -> pa.Array:
        data, byte_offsets = to_utf8_buffers(texts)
        in_word = (data != SPACE) & ((data < ord("\t")) | (data > ord("\r")))
        follows_delimiter = np.append(True, ~in_word)
        follows_delimiter[byte_offsets] = True
        word_starts = np.append(
            np.flatnonzero(in_word & follows_delimiter[:-1]), len(data)
        )
        offsets = np.searchsorted(word_starts, byte_offsets)
        is_removed = _build_coverage_mask(runs, offsets, passage_words, passage_words)

        is_boundary = np.diff(is_removed, prepend=False, append=False)
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & is_removed)
        ends = np.flatnonzero(is_boundary[1:] & is_removed) + 1
        range_offsets = np.searchsorted(starts, offsets)
        row_indices = np.repeat(np.arange(len(texts)), np.diff(range_offsets))
        ranges = [starts - offsets[row_indices], ends - offsets[row_indices]]
        byte_starts = word_starts[starts]
        byte_ends = np.minimum(word_starts[ends], byte_offsets[row_indices + 1])
        kept_segments = [
            data[a:b] for a, b in zip([0, *byte_ends], [*byte_starts, len(data)])
        ]
        kept_offsets = (
            byte_offsets - lengths_to_offsets(byte_ends - byte_starts)[range_offsets]
        )
        fields = [
            np.diff(offsets),
            np.diff(lengths_to_offsets(ends - starts)[range_offsets]),
            to_list_array(
                pa.StructArray.from_arrays(ranges, ["start", "end"]), range_offsets
            ),
            to_binary_array(np.concatenate(kept_segments), kept_offsets).view(
                pa.string()
            ),
        ]
        return pa.StructArray.from_arrays(fields, list(_RESULT_FIELDS))

    result_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_FIELDS.items()
    )
    return make_arrow_udf_column(
        lambda: kernel, result_schema, to_valid_utf8("row.text"), runs
    )


def _build_coverage_mask(
    runs: pa.Array, offsets: np.ndarray, passage_words: int, prefix_words: int
) -> np.ndarray:
    """Mark the first ``prefix_words`` words of each passage in ``runs`` that fits in its text."""
    row_indices = np.repeat(
        np.arange(len(runs)), pc.list_value_length(runs).fill_null(0).to_numpy()
    )
    first_starts, last_starts = (
        offsets[row_indices] + field.to_numpy() for field in runs.flatten().flatten()
    )
    last_starts = np.minimum(last_starts, offsets[row_indices + 1] - passage_words)
    in_bounds = first_starts <= last_starts
    size = offsets[-1] + 1
    coverage_deltas = np.bincount(first_starts[in_bounds], minlength=size)
    coverage_deltas -= np.bincount(
        last_starts[in_bounds] + prefix_words, minlength=size
    )
    return coverage_deltas.cumsum()[:-1] > 0


def _reduce_sliding_windows(
    values: np.ndarray, length: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by combining two covering half windows."""
    for step in np.diff(get_doubling_lengths(length)):
        values = combine(values[:-step], values[step:])
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hashes into an order-sensitive hash using the SplitMix64 multipliers."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    return mixed
