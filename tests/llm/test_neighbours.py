from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from aeromart.llm import neighbours, queries, vantage_tree
from tests.building import make_df, collect_sorted
from tests.llm.corpora import CONFLICTING_COLUMNS, read_sample_rows


def _vectors(spark, rows):
    vectors_df = make_df(spark, "vec_id long, embedding array<double>", rows)
    return vectors_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own")))


def _brute_force_neighbours(rows, query_rows, k):
    results = []
    for query_id, query in query_rows:
        scores = [
            (-np.cumsum(np.multiply(query, v))[-1], n) for n, v in rows if n != query_id
        ]
        results += [
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def test_pruning_factor_one_is_exact_with_varying_norms_and_ties(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(900, 4)) * rng.uniform(0.1, 3, (900, 1))
    points[::3] = points[0] * 3
    rows = list(enumerate(points.tolist()))
    index_df = neighbours.build_index(_vectors(spark, rows), shard_rows=300)
    assert collect_sorted(index_df.agg(F.count("*"), F.sum("size"))) == [(3, 900)]
    for trees_df in (index_df, index_df.coalesce(1)):
        result_df = neighbours.search(
            trees_df, _vectors(spark, rows[::20]), 7, 1, block_rows=20
        )
        assert collect_sorted(result_df) == _brute_force_neighbours(rows, rows[::20], 7)


def test_running_top_k_prunes_later_trees_of_any_scale_and_stays_exact():
    rng = np.random.default_rng(2)
    shards = [rng.normal(size=(1_000, 3)) * scale for scale in (1, 0.9, 1e-3, 1.2, 1)]
    query_vectors = rng.normal(size=(40, 3))
    baseline_comparisons = 0
    shared_search = vantage_tree.KnnSearch(-np.ones(40), query_vectors, 5, 1)
    for shard_id, points in enumerate(shards):
        order, radii = vantage_tree.build_tree(points)
        for search in (
            shared_search,
            shard_search := vantage_tree.KnnSearch(-np.ones(40), query_vectors, 5, 1),
        ):
            search.visit(1_000 * shard_id + order, points[order], radii)
        baseline_comparisons += shard_search.compared
    assert (
        shared_search.ids == np.argsort(-query_vectors @ np.vstack(shards).T)[:, :5]
    ).all()
    assert shared_search.compared < 0.8 * baseline_comparisons


def test_default_pruning_factor_reaches_90_percent_recall_across_shards(
    spark, data_dir
):
    vectors_df = queries.read_table(spark, str(data_dir / "sf0.1"), "embeddings")
    index_df = neighbours.build_index(vectors_df, 250).coalesce(2)
    queries_df = vectors_df.filter("vec_id < 20")
    rows = read_sample_rows(data_dir / "sf0.1", "embeddings", "vec_id", "embedding")
    exact = _brute_force_neighbours(rows, [row for row in rows if row[0] < 20], 20)
    assert len(
        set(collect_sorted(neighbours.search(index_df, queries_df))) & set(exact)
    ) >= 0.9 * len(exact)


def test_larger_pruning_factor_compares_fewer_rows():
    points = np.random.default_rng(1).normal(size=(4_000, 5))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    order, radii = vantage_tree.build_tree(points)
    exact, approximate = (
        vantage_tree.KnnSearch(np.arange(50), points[:50], 5, f) for f in (1, 3)
    )
    for search in (exact, approximate):
        search.visit(order, points[order], radii)
    assert (exact.ids == np.argsort(-points[:50] @ points.T)[:, 1:6]).all()
    assert approximate.compared < exact.compared < 0.3 * 50 * 4_000


def test_drops_invalid_rows_and_deduplicates_by_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (2, [3.0, 0.0]),
        (3, [-1.0, 0.0]),
    ]
    vectors_df = _vectors(
        spark, [*rows, (4, [1.0]), (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    assert collect_sorted(
        neighbours.search(neighbours.build_index(vectors_df), vectors_df)
    ) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, -1.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, -2.0),
        (3, 1, 1, -1.0),
        (3, 2, 2, -2.0),
    ]


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = _vectors(spark, [])
    result_df = neighbours.search(
        neighbours.build_index(empty_df), _vectors(spark, [(1, [1.0])])
    )
    assert result_df.isEmpty() and neighbours.recall(result_df, result_df) == 1
    index_df = neighbours.build_index(_vectors(spark, [(1, [1.0])]))
    assert neighbours.search(index_df, empty_df).isEmpty()


def test_nearest_neighbours_query_reaches_90_percent_recall(spark, sample):
    rows = read_sample_rows(sample, "embeddings", "vec_id", "embedding")
    exact = _brute_force_neighbours(rows, [row for row in rows if row[0] % 20 == 0], 20)
    result_df = queries.nearest_neighbours(spark, str(sample))
    assert len(set(collect_sorted(result_df)) & set(exact)) >= 0.9 * len(exact)
    assert neighbours.recall(result_df, make_df(spark, result_df.schema, exact)) >= 0.9
