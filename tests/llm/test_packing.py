from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aeromart.llm import packing, packing_plan, queries
from aeromart.llm.tokenizing import get_tokenizer_path
from tests.building import make_df, collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, sort_rows, read_sample_rows

PIECE_COUNTS = st.sampled_from([0, 0, 1, 2, 50, 10**12])


def _expected_pieces(rows, window):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.PACKING_TOKENIZER)))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), window):
            chunk = ids[start : start + window]
            yield doc_id, start, len(chunk), chunk.tobytes(), len(ids)


def _check_sequence_lengths(packed_df, window):
    """Assert that sequences have contiguous ids and offsets and fit the window; return lengths."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    assert (
        list(lengths) == list(range(len(lengths))) and max(lengths.values()) <= window
    )
    return list(lengths.values())


def test_each_token_of_edge_case_rows_is_in_exactly_one_chunk(spark):
    path = get_tokenizer_path(queries.PACKING_TOKENIZER)
    chunks_df = packing.chunk_documents(
        make_corpus(spark, EDGE_CASE_ROWS), path, separator=1, window=256
    )
    packed_df = packing.pack_chunks(
        chunks_df.withColumn("rank", F.lit("own")), window=256
    )
    actual = collect_sorted(packed_df.filter("rank = 'own'"), *chunks_df.columns)
    assert actual == sort_rows(_expected_pieces(EDGE_CASE_ROWS, 256))
    assert _check_sequence_lengths(packed_df, 256)


def test_chunking_millions_of_tokens_avoids_quadratic_time(spark):
    path = get_tokenizer_path(queries.PACKING_TOKENIZER)
    chunks_df = packing.chunk_documents(
        make_corpus(spark, [(1, "a " * 3_200_000)]), path, separator=1, window=64
    )
    (*_, full_chunk, _), (*_, separator, _) = _expected_pieces([(1, "a " * 64)], 64)
    summary_df = chunks_df.groupBy("length", "ids").agg(
        F.count_distinct("start"), F.max("start")
    )
    assert collect_sorted(summary_df) == [
        (1, separator, 1, 3_200_000),
        (64, full_chunk, 50_000, 3_199_936),
    ]


def test_packs_all_chunks_with_skewed_lengths_and_duplicates(spark):
    chunks_df = make_df(spark, "length int", zip([5] * 300 + [3] * 100 + [None, 0]))
    assert (
        sum(_check_sequence_lengths(packing.pack_chunks(chunks_df, window=13), 13))
        == 1_800
    )
    assert packing.pack_chunks(chunks_df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="300 pieces do not fit"):
        packing.pack_chunks(chunks_df, window=4)


def test_splits_poorly_fitting_chunks_to_reduce_padding(spark):
    rows = [(n, "word " * (1_100 if n % 3 else 2_748)) for n in range(300)]
    path = get_tokenizer_path(queries.PACKING_TOKENIZER)
    packed_df = packing.pack_documents(make_corpus(spark, rows), path, separator=1)
    ids_by_doc = defaultdict(bytes)
    for doc_id, start, length, ids in collect_sorted(
        packed_df, "doc_id", "start", "length", "ids"
    ):
        assert (4 * start, 4 * length) == (len(ids_by_doc[doc_id]), len(ids))
        ids_by_doc[doc_id] += ids
    assert ids_by_doc == {
        chunk[0]: chunk[3] for chunk in _expected_pieces(rows, 10_000)
    }
    assert np.mean(_check_sequence_lengths(packed_df, 2048)) > 0.985 * 2048


def test_assemble_concatenates_chunks_and_pads_except_at_power_of_two_lengths(spark):
    def make_chunk(sequence_id, offset, *ids):
        return sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes()

    rows = [make_chunk(0, 2, 7), make_chunk(0, 0, 5, 6), make_chunk(1, 0, 8, 9)]
    packed_df = make_df(
        spark, "sequence_id long, offset long, length long, ids binary", rows
    )
    sequences = collect_sorted(packing.assemble(packed_df, window=5, padding=3))
    assert [(*row[:3], np.frombuffer(row[3], "<u4").tolist()) for row in sequences] == [
        (0, 3, [0, 2], [5, 6, 7, 3, 3]),
        (1, 2, [0], [8, 9]),
    ]
    assert packing.assemble(packed_df.limit(0)).isEmpty()
    null_ids_df = make_df(spark, packed_df.schema, [rows[0], (0, 0, 2, None)])
    assert collect_sorted(packing.assemble(null_ids_df), "n_tokens", "ids") == [
        (3, None)
    ]


def test_combinations_fill_the_window_exactly():
    actual = packing_plan.find_exact_fit_combinations([1, 2, 3, 4, 6], 6, 3).tolist()
    assert sorted(actual) == [
        [2, 2, 2],
        [3, 2, 1],
        [3, 3, 0],
        [4, 1, 1],
        [4, 2, 0],
        [6, 0, 0],
    ]


@pytest.mark.parametrize("seed", range(5))
def test_solve_repeats_finds_non_negative_least_squares_optimum(seed):
    counts = np.append(0, np.random.default_rng(seed).integers(0, 1_000, 40))
    combinations = packing_plan.find_exact_fit_combinations(range(1, 41), 40, 3)
    matrix = np.array(
        [np.bincount(sizes, minlength=41)[1:] for sizes in combinations]
    ).T
    repeats = packing_plan.solve_repeats(combinations, counts)
    gradient = matrix.T @ (counts[1:] - matrix @ repeats)
    assert (
        repeats.min() >= 0
        and gradient.max() < 1e-2
        and abs(gradient[repeats > 0]).max() < 1e-2
    )


@settings(max_examples=100, deadline=None)
@given(st.lists(PIECE_COUNTS, min_size=1, max_size=40), st.integers(1, 40))
def test_plan_uses_each_chunk_exactly_once(counts, bins):
    used_counts = np.zeros(len(counts) + 1, np.int64)
    for lengths, repeats in packing_plan.plan_packing(np.array([0, *counts]), 3, bins):
        assert sum(lengths) <= len(counts) and repeats > 0
        np.add.at(used_counts, list(lengths), repeats)
    assert used_counts.tolist() == [0, *counts]


def test_sequence_packing_query_packs_all_tokens_with_little_padding(spark, sample):
    packed_df = queries.sequence_packing(spark, str(sample))
    chunks = _expected_pieces(read_sample_rows(sample), 2048)
    expected = [(*chunk[:3], zlib.crc32(chunk[3]), chunk[4]) for chunk in chunks]
    assert collect_sorted(packed_df.drop("sequence_id", "offset")) == sort_rows(
        expected
    )
    assert np.mean(_check_sequence_lengths(packed_df, 2048)) > 0.99 * 2048
