"""Mine hard negatives for contrastive training: high-scoring rows with a different label.

Inputs have ``vec_id``, ``embedding`` and an integer ``label``; other columns are ignored. Scores
are exact inner products of vectors quantized by :mod:`integer_vectors`, computed with
:mod:`four_russians` lookups.

All rows are packed into bit planes once and materialized. Anchors are then broadcast in blocks of
bounded size, first to find their positives and then their negatives. Each task emits only its
top-k rows for each anchor, regardless of how many rows share a label or a vector. A vector is
shuffled only if its id is duplicated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromart.llm import four_russians
from aeromart.llm.batches import make_arrow_udf_column, to_binary_array, to_utf8_buffers
from aeromart.llm.integer_vectors import quantize, filter_valid_vectors
from aeromart.llm.query_blocks import run_queries_in_blocks
from aeromart.llm.scratch import Store, working_tables
from aeromart.operators.skew import heaviest, join_with_hot_key_broadcast

BLOCK_ROWS = 16_384
_ANCHOR_BATCH_SIZE = 128
_CANDIDATE_BATCH_SIZE = 512
_INT64_INFO = np.iinfo(np.int64)
_HITS_SCHEMA = (
    "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
)


@dataclass(frozen=True)
class MiningConfig:
    """The number of positives per anchor and negatives per positive, and the negative score band.

    A negative must score between ``low_percent`` and ``high_percent`` of its positive's score. Below
    that it is too easy to be useful for training; above it, it is likely a mislabeled positive.
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives) < 1:
            raise ValueError("it takes at least 1 positive and 1 negative")
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError("the percentages must ascend within 0 to 100")


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return one row per (anchor, positive, negative) triplet.

    ``is_anchor`` is a predicate on ``vec_id`` and ``label``. The output columns are ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. Positives
    are the top-scoring other rows with the anchor's label. Each positive's negatives are the
    top-scoring rows with a different label within its score band. Ties go to the smaller id.

    A positive with an empty band, an anchor with a unique label, or an empty input produces no
    rows. Rows with a null id or label are dropped. Valid rows are deduplicated by id, keeping the
    smallest label and then the smallest vector.
    """
    keys = [F.col(name).cast("long").alias(name) for name in ("vec_id", "label")]
    keyed_df = vectors.select(*keys, "embedding").dropna(subset=["vec_id", "label"])
    valid_df, stats = filter_valid_vectors(keyed_df)
    stats.require_exact(100)
    num_groups = max(1, -(-stats.dimensions // four_russians.GROUP))
    shape = four_russians.count_bit_planes(stats.magnitude), num_groups

    with working_tables() as store:
        packed = store(
            _pack_bit_planes(_deduplicate_by_id(valid_df, keyed_df, store), *shape),
            "bit-planes",
        )
        find_top_k = partial(_top_k_per_band, packed, shape)
        anchors = packed.filter(is_anchor).withColumnRenamed("vec_id", "anchor_id")

        unbounded_band = _score_band(
            *(F.lit(x).cast("long") for x in (0, 0, _INT64_INFO.min, _INT64_INFO.max))
        )
        search = partial(find_top_k, k=config.positives, same_label=True)
        queries = anchors.withColumn("bands", F.array(unbounded_band))
        positives = run_queries_in_blocks(queries, search, block_rows, "positives")

        search = partial(find_top_k, k=config.negatives, same_label=False)
        queries = store(
            anchors.join(_bands(positives, config), "anchor_id"), "anchor-bands"
        )
        negatives = run_queries_in_blocks(queries, search, block_rows, "negatives")
    return negatives.select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def _deduplicate_by_id(
    df: DataFrame, unfiltered_df: DataFrame, store: Store
) -> DataFrame:
    """Keep the row with the smallest (label, embedding) for each id.

    Duplicate ids are detected in ``unfiltered_df``, which avoids reading the embeddings.
    """
    duplicate_ids = store(
        unfiltered_df.groupBy("vec_id").count().filter("count > 1"), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return df
    hot_keys = heaviest(duplicate_ids, ["vec_id"], "count")
    unique, duplicates = (
        join_with_hot_key_broadcast(df, duplicate_ids, hot_keys, how)
        for how in ("anti", "semi")
    )
    deduplicated = duplicates.groupBy("vec_id").agg(
        F.min(F.struct("label", "embedding")).alias("row")
    )
    return unique.unionByName(deduplicated.select("vec_id", "row.*"))


def _pack_bit_planes(df: DataFrame, num_planes: int, num_groups: int) -> DataFrame:
    def kernel(embeddings: pa.Array) -> pa.Array:
        packed = four_russians.pack(
            quantize(embeddings, num_groups * four_russians.GROUP), num_planes
        )
        return to_binary_array(
            packed, np.arange(len(packed) + 1) * num_planes * num_groups
        )

    bit_planes = make_arrow_udf_column(lambda: kernel, "binary", F.col("embedding"))
    return df.select("vec_id", "label", bit_planes.alias("planes"))


def _score_band(
    positive_id: Column, positive_score: Column, low: Column, high: Column
) -> Column:
    fields = dict(
        positive_id=positive_id, positive_score=positive_score, low=low, high=high
    )
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _bands(positives: DataFrame, config: MiningConfig) -> DataFrame:
    """Collect, per anchor, the inclusive integer score range for each positive's negatives."""

    def floor_percent_of_score(percent: int) -> Column:
        return F.expr(f"({percent} * score - pmod({percent} * score, 100)) DIV 100")

    low = -floor_percent_of_score(-config.low_percent)
    high = floor_percent_of_score(config.high_percent)
    band = _score_band(F.col("vec_id"), F.col("score"), low, high)
    return positives.groupBy("anchor_id").agg(F.collect_list(band).alias("bands"))


def _top_k_per_band(
    packed: DataFrame,
    shape: tuple[int, int],
    block: Broadcast,
    k: int,
    same_label: bool,
) -> DataFrame:
    """Return the top ``k`` rows and their ``rank`` for each score band of each anchor in a block."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_batches = block.value.sort_by("label").to_batches(_ANCHOR_BATCH_SIZE)
        anchor_batches = [
            _AnchorBatch(anchors, shape, k, same_label)
            for anchors in filter(len, sorted_batches)
        ]
        for batch in batches:
            candidates = _columns(batch, "vec_id", shape)
            for anchor_batch in anchor_batches:
                anchor_batch.judge(*candidates)
        for anchor_batch in anchor_batches:
            yield anchor_batch.hits()

    rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = packed.mapInArrow(scan_partition, _HITS_SCHEMA).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("rank") <= k)


def _columns(
    batch: pa.RecordBatch, id_col: str, shape: tuple[int, int]
) -> tuple[np.ndarray, ...]:
    planes = to_utf8_buffers(batch["planes"])[0].reshape(-1, *shape)
    return batch[id_col].to_numpy(), batch["label"].to_numpy(), planes


class _AnchorBatch:
    """Tracks the running top-k rows for a batch of anchors whose lookup tables fit in CPU cache."""

    def __init__(
        self, anchors: pa.RecordBatch, shape: tuple[int, int], k: int, same_label: bool
    ) -> None:
        self._ids, self._labels, self._planes = _columns(anchors, "anchor_id", shape)
        self._k, self._same_label = k, same_label
        self._bands = anchors["bands"].flatten()
        self._owners = np.arange(len(anchors)).repeat(
            anchors["bands"].value_lengths().to_numpy()
        )
        # A candidate must beat the band's k-th best row; this threshold starts at the lower bound.
        self._low = self._bands.field("low").to_numpy().copy()
        self._low_id = np.full(len(self._bands), _INT64_INFO.max)
        self._high = self._bands.field("high").to_numpy()
        self._found = [np.zeros((3, 0), np.int64)]

    def judge(self, ids: np.ndarray, labels: np.ndarray, planes: np.ndarray) -> None:
        """Score eligible candidates against the anchors and update the running top-k."""
        rows = np.flatnonzero(np.isin(labels, self._labels) | (not self._same_label))
        tables = (
            four_russians.build_subset_sum_tables(self._planes) if len(rows) else None
        )
        for start in range(0, len(rows), _CANDIDATE_BATCH_SIZE):
            batch_rows = rows[start : start + _CANDIDATE_BATCH_SIZE]
            self._offer(
                ids[batch_rows],
                labels[batch_rows],
                four_russians.scores(tables, planes[batch_rows]),
            )

    def hits(self) -> pa.RecordBatch:
        band, score, vec_id = self._prune()
        positive_cols = {
            name: self._bands.field(name).take(band)
            for name in ("positive_id", "positive_score")
        }
        anchor_cols = {"anchor_id": self._ids[self._owners[band]]}
        return pa.record_batch(
            anchor_cols | positive_cols | {"vec_id": vec_id, "score": score}
        )

    def _offer(self, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> None:
        band_scores = np.ascontiguousarray(scores.T)[self._owners]
        limits = np.iinfo(scores.dtype)
        low, high = (
            x.clip(limits.min, limits.max).astype(limits.dtype)
            for x in (self._low, self._high)
        )
        in_band = np.flatnonzero(
            (band_scores >= low[:, None]) & (band_scores <= high[:, None])
        )
        band, row = np.divmod(in_band, len(ids))
        score = band_scores[band, row]
        vec_id = ids[row]
        anchor_idx = self._owners[band]
        is_eligible = (labels[row] == self._labels[anchor_idx]) == self._same_label
        meets_threshold = (score > self._low[band]) | (vec_id <= self._low_id[band])
        keep_mask = is_eligible & meets_threshold & (vec_id != self._ids[anchor_idx])
        if keep_mask.any():
            self._found.append(np.stack([band, score, vec_id])[:, keep_mask])
            if sum(hits.shape[1] for hits in self._found[1:]) > self._k * len(
                self._bands
            ):
                self._prune()

    def _prune(self) -> np.ndarray:
        """Keep the top k rows per band, and raise the score threshold of bands that have k rows."""
        band, score, vec_id = hits = np.concatenate(self._found, axis=1)
        band, score, vec_id = hits = hits[:, np.lexsort((vec_id, -score, band))]
        rank = np.arange(len(band)) - np.searchsorted(band, band) + 1
        is_kth = rank == self._k
        self._low[band[is_kth]], self._low_id[band[is_kth]] = (
            score[is_kth],
            vec_id[is_kth],
        )
        self._found = [hits[:, rank <= self._k]]
        return self._found[0]
