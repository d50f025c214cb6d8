from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aeromart.llm import four_russians, hard_negatives, queries
from aeromart.llm.hard_negatives import MiningConfig
from aeromart.llm.query_blocks import run_queries_in_blocks
from aeromart.llm.sql import TRAINING_TRIPLETS_SQL
from tests.building import collect_sorted
from tests.llm.corpora import embeddings, read_sample_rows, query_duckdb


def _brute_force_negatives(rows, anchor_stride, config=MiningConfig()):
    quantized = [
        (n, [math.floor(256 * x) for x in vector], label) for n, vector, label in rows
    ]
    triplets = []
    for anchor, anchor_vector, label in (
        row for row in quantized if row[0] % anchor_stride == 0
    ):
        ranked = sorted(
            (-sum(map(int.__mul__, anchor_vector, v)), n, k)
            for n, v, k in quantized
            if n != anchor
        )
        for positive_score, positive in [(-s, n) for s, n, k in ranked if k == label][
            : config.positives
        ]:
            low, high = (
                config.low_percent * positive_score,
                config.high_percent * positive_score,
            )
            candidates = [
                (n, -s) for s, n, k in ranked if k != label and low <= -100 * s <= high
            ]
            for rank, (negative, score) in enumerate(
                candidates[: config.negatives], start=1
            ):
                triplets.append(
                    (anchor, positive, rank, negative, positive_score, score)
                )
    return sorted(triplets)


@settings(max_examples=100, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 70),
    st.sampled_from([0, 1, 128, 2047, 4095, 10**7]),
)
def test_lookup_tables_compute_exact_inner_products(seed, dimensions, magnitude):
    vectors = np.random.default_rng(seed).integers(
        -magnitude, magnitude + 1, (12, dimensions)
    )
    vectors[0], vectors[1] = magnitude, -magnitude
    packed = four_russians.pack(vectors, four_russians.count_bit_planes(magnitude))
    assert (four_russians.unpack(packed)[:, :dimensions] == vectors).all()
    actual = four_russians.scores(
        four_russians.build_subset_sum_tables(packed[:5]), packed
    )
    assert (actual == vectors @ vectors[:5].T).all()


@pytest.mark.parametrize(
    ("total", "size"), [(127, 1), (128, 2), (32_767, 2), (32_768, 4)]
)
def test_lookup_tables_use_smallest_dtype_without_overflow(total, size):
    vectors = np.array([[total - 9, 9], [9 - total, -9], [-1, -1], [1, 1]])
    packed = four_russians.pack(vectors, four_russians.count_bit_planes(total))
    tables = four_russians.build_subset_sum_tables(packed)
    assert tables.itemsize == size
    assert (four_russians.scores(tables, packed) == vectors @ vectors.T).all()


def test_multiple_blocks_match_brute_force_with_skewed_vectors_and_labels(spark):
    rng = np.random.default_rng(0)
    points = (rng.normal(size=(1_800, 5)) * 0.02).round(2)
    points[::3] = points[1]
    labels = np.where(rng.random(1_800) < 0.4, 0, rng.integers(0, 60, 1_800))
    rows = list(zip(rng.permutation(1_800).tolist(), points.tolist(), labels.tolist()))
    config = MiningConfig(positives=3, negatives=4, low_percent=55, high_percent=100)
    triplets_df = hard_negatives.mine_hard_negatives(
        embeddings(spark, rows), F.col("vec_id") % 6 == 0, config, 160
    )
    assert collect_sorted(triplets_df) == _brute_force_negatives(rows, 6, config)


def test_score_band_is_inclusive_and_empty_when_positive_scores_below_zero(spark):
    scores = {
        1: (100, 0),
        2: (0, 0),
        3: (-10, 0),
        4: (91, 1),
        5: (90, 1),
        6: (30, 2),
        7: (29, 2),
    }
    scores |= {8: (0, 1), 9: (-5, 1)}
    rows = [
        (0, [1 / 256], 0),
        *[(n, [score / 256], label) for n, (score, label) in scores.items()],
    ]
    assert collect_sorted(
        hard_negatives.mine_hard_negatives(
            embeddings(spark, rows), F.col("vec_id") == 0
        )
    ) == [
        (0, 1, 1, 5, 100, 90),
        (0, 1, 2, 6, 100, 30),
        (0, 2, 1, 8, 0, 0),
    ]


def test_drops_invalid_rows_and_deduplicates_by_id(spark):
    rows = [
        (1, [900.0, 1.0], 0),
        (2, [800.0, 0.5], 0),
        (3, [500.0, -1.0], 1),
        (4, [0.0, 0.0], 2),
    ]
    duplicates = [rows[0], (3, [500.0, 9.0], 1), (3, [1.0, 1.0], 5)]
    invalid_vectors = [None, [], [700.0], [None, 1.0], [math.nan, 1.0], [math.inf, 1.0]]
    invalid_rows = [(None, [600.0, 0.0], 1), (5, [600.0, 0.0], None)]
    invalid_rows += [
        (n, vector, 1) for n, vector in enumerate(invalid_vectors, start=10)
    ]
    triplets_df = hard_negatives.mine_hard_negatives(
        embeddings(spark, rows + duplicates + invalid_rows), F.lit(True)
    )
    assert collect_sorted(triplets_df) == _brute_force_negatives(rows, 1) != []


def test_skewed_id_deduplicates_to_smallest_valid_row(spark):
    points = np.random.default_rng(1).normal(size=(300, 3)).tolist()
    rows = [(n, point, n % 3) for n, point in enumerate(points[:200])]
    duplicates = [(6, point, 1) for point in points[200:]]
    invalid_rows = [(7, None, 0), (7, [math.nan] * 3, 0), (500, None, 0), (500, [], 0)]
    vectors_df = embeddings(spark, duplicates + invalid_rows + rows)
    assert collect_sorted(
        hard_negatives.mine_hard_negatives(vectors_df, F.col("vec_id") % 6 == 0)
    ) == _brute_force_negatives(rows, 6)


def test_empty_vectors_or_anchors_return_no_rows_and_invalid_input_raises(spark):
    assert hard_negatives.mine_hard_negatives(
        embeddings(spark, []), F.lit(True)
    ).isEmpty()
    assert hard_negatives.mine_hard_negatives(
        embeddings(spark, [(1, [1.0], 1)]), F.lit(False)
    ).isEmpty()
    with pytest.raises(ValueError, match="overflow"):
        hard_negatives.mine_hard_negatives(
            embeddings(spark, [(1, [1e12], 1)]), F.lit(True)
        )
    with pytest.raises(ValueError, match="percentages"):
        MiningConfig(low_percent=95)


def test_blocks_respect_size_limit_with_identical_rows(spark):
    def count_rows(block):
        return spark.range(1).select(F.lit(block.value.num_rows).alias("rows"))

    sizes = collect_sorted(
        run_queries_in_blocks(
            spark.range(100).select(F.lit(1)), count_rows, 30, "sizes"
        )
    )
    assert sum(num_rows for (num_rows,) in sizes) == 100 and max(sizes) <= (30,)


def test_training_triplets_query_matches_brute_force_and_sql(spark, sample):
    actual = collect_sorted(
        queries.training_triplets(queries.read_table(spark, str(sample), "embeddings"))
    )
    rows = read_sample_rows(sample, "embeddings", "vec_id", "embedding", "label")
    assert (
        actual
        == _brute_force_negatives(rows, 100)
        == query_duckdb(sample, "embeddings", TRAINING_TRIPLETS_SQL)
    )
