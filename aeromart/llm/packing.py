"""Pack documents into training sequences with little padding.

:func:`chunk_documents` produces chunks no longer than a sequence, :func:`pack_chunks` assigns each
a sequence and offset, and :func:`assemble` concatenates their token ids. :func:`pack_documents`
combines the first two steps. Token ids are serialized as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeromart.llm.batches import (
    make_arrow_udf_column,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
)
from aeromart.llm.corpus import unwrap_rows, to_valid_utf8
from aeromart.llm.packing_plan import PackingStrategy, plan_extra_splits, plan_packing
from aeromart.llm.scratch import stored
from aeromart.llm.tokenizing import make_encoder_factory

SEQUENCE_LENGTH = 2048
MAX_PADDING = 0.01
ID_BYTES = 4
_SLICE_SIZE = 1 << 21
_CHUNK_FIELDS = {
    "start": "long",
    "length": "long",
    "ids": "binary",
    "doc_tokens": "long",
}
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "pieces",
    "copies",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: Path | str,
    separator: int,
    window: int = SEQUENCE_LENGTH,
    max_padding: float = MAX_PADDING,
    carry: Callable[[DataFrame], DataFrame] = lambda chunks: chunks,
) -> DataFrame:
    """Chunk and pack documents, splitting further if the padding ratio exceeds ``max_padding``.

    Extra splits require a second pass over the texts, and occur when a few hard-to-pack lengths
    dominate. ``carry`` may replace any chunk column except ``length`` before materialization.
    """

    def build_chunks(
        extra_splits: Mapping[int, Sequence[int]],
    ) -> tuple[DataFrame, np.ndarray]:
        return _materialize_with_histogram(
            carry(
                chunk_documents(
                    documents, tokenizer_path, separator, window, extra_splits
                )
            ),
            window,
        )

    rows, histogram = build_chunks({})
    plan = plan_packing(histogram)
    if extra_splits := plan_extra_splits(histogram, plan, max_padding):
        rows, histogram = build_chunks(extra_splits)
        plan = plan_packing(histogram)
    return _placed(rows, plan)


def chunk_documents(
    documents: DataFrame,
    tokenizer_path: Path | str,
    separator: int,
    window: int = SEQUENCE_LENGTH,
    extra_splits: Mapping[int, Sequence[int]] | None = None,
) -> DataFrame:
    """Tokenize each text, append the ``separator`` id, and split every ``window`` tokens.

    The last chunk is also split at the offsets that ``extra_splits`` lists for its length.

    Returns ``doc_id``, ``start``, ``length``, ``ids`` and ``doc_tokens`` per chunk; other input
    columns are dropped. A null or empty text yields only the separator, and a long one yields full
    chunks plus a remainder. Rows with a duplicate or null id are processed like any other.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_factory = make_encoder_factory(documents.sparkSession, tokenizer_json)

    def kernel(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder_factory()(texts)
        terminated_ids = np.insert(ids.astype("<u4"), offsets[1:], separator)
        token_counts = np.diff(offsets) + 1
        starts_by_doc = [
            _get_chunk_starts(count, window, extra_splits or {})
            for count in token_counts.tolist()
        ]
        starts = np.fromiter(chain(*starts_by_doc), np.int64)
        chunk_counts = [len(doc_starts) for doc_starts in starts_by_doc]
        bounds = np.append(
            starts + lengths_to_offsets(token_counts)[:-1].repeat(chunk_counts),
            len(terminated_ids),
        )
        fields = [
            starts,
            np.diff(bounds),
            to_binary_array(terminated_ids, ID_BYTES * bounds),
            token_counts.repeat(chunk_counts),
        ]
        return to_list_array(
            pa.StructArray.from_arrays(fields, list(_CHUNK_FIELDS)),
            lengths_to_offsets(chunk_counts),
        )

    # Slicing after the explode would first copy all of a text's token ids into each of its chunks.
    return_type = f"array<struct<{', '.join(map(':'.join, _CHUNK_FIELDS.items()))}>>"
    chunks = make_arrow_udf_column(
        lambda: kernel, return_type, to_valid_utf8(), slice_size=_SLICE_SIZE
    )
    return documents.select("doc_id", chunks.alias("pieces")).select(
        "doc_id", F.inline("pieces")
    )


def pack_chunks(chunks: DataFrame, window: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Planning uses only the ``length`` histogram (see :func:`packing_plan.plan_packing`). The n-th
    chunk of a given length takes the n-th slot of that length; equal-length chunks are ordered by
    row hash, and duplicate rows each get a slot. Chunks of null or zero length are dropped.
    Raises ``ValueError`` if a length is negative or exceeds the window.
    """
    rows, histogram = _materialize_with_histogram(chunks, window)
    return _placed(rows, plan_packing(histogram))


def assemble(
    packed: DataFrame, window: int = SEQUENCE_LENGTH, padding: int = 0
) -> DataFrame:
    """Build one row per sequence: ``sequence_id``, ``n_tokens``, chunk ``offsets`` and ``ids``.

    The ids are padded to the window unless the token count is a power of two. A chunk with null ids
    makes its sequence's ids null, and empty input gives no rows.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), chunks
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded = F.rpad(
        ids, F.lit(window * ID_BYTES), F.lit(padding.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )


def _get_chunk_starts(
    num_tokens: int, window: int, extra_splits: Mapping[int, Sequence[int]]
) -> list[int]:
    *full_starts, last_start = range(0, num_tokens, window)
    return [
        *full_starts,
        last_start,
        *[
            last_start + offset
            for offset in extra_splits.get(num_tokens - last_start, ())
        ],
    ]


def _materialize_with_histogram(
    chunks: DataFrame, window: int
) -> tuple[DataFrame, np.ndarray]:
    """Materialize the chunks and return them with a histogram of their lengths."""
    length = F.col("length").cast("long")
    rows = chunks.filter(length != 0).select(
        length.alias("length"), F.struct("*").alias("row")
    )
    rows = stored(rows, "pieces")
    length_bin = F.when(F.col("length").between(1, window), F.col("length")).otherwise(
        0
    )
    histogram = np.zeros(window + 1, np.int64)
    for size, count in rows.groupBy(length_bin).count().collect():
        histogram[size] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces do not fit a window of {window}")
    return rows, histogram


def _placed(rows: DataFrame, plan: list[PackingStrategy]) -> DataFrame:
    slot_idx = F.col("rank") - F.col("first_rank")
    candidates = _rank_within_length(rows).join(
        F.broadcast(_build_slots(rows.sparkSession, plan)), "length"
    )
    return unwrap_rows(
        candidates.filter(slot_idx.between(0, F.col("pieces") - 1)),
        sequence_id=F.col("first_sequence")
        + F.call_function("div", slot_idx, F.col("copies")),
        offset=F.col("first_offset") + slot_idx % F.col("copies") * F.col("length"),
    )


def _rank_within_length(rows: DataFrame) -> DataFrame:
    """Rank chunks from 0 within each length, using salting because lengths may be skewed."""
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("order", F.xxhash64(F.col("row").cast("string")))
    rows = rows.withColumn("salt", F.pmod("order", F.lit(num_salts)))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    groups = rows.groupBy("length", "salt").count()
    groups = groups.select(
        "length", "salt", (running_total - F.col("count")).alias("earlier")
    )
    rank_in_group = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("order")
    )
    return rows.join(groups, ["length", "salt"]).withColumn(
        "rank", F.col("earlier") + rank_in_group - 1
    )


def _build_slots(spark: SparkSession, plan: list[PackingStrategy]) -> DataFrame:
    """Build one row per strategy and length with its rank range. The window bounds the row count."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for lengths, repeats in plan:
        offset = 0
        for length, copies in Counter(lengths).items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    copies * repeats,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += copies * repeats
            offset += copies * length
        sequence_id += repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))
