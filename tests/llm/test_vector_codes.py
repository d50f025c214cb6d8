from __future__ import annotations

import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aeromart.llm import adaptive_bounds, queries, vector_codes
from aeromart.llm.sql import COMPRESSED_VECTORS_SQL
from tests.building import make_df, collect_sorted
from tests.llm.corpora import embeddings, sort_rows, read_sample_rows, query_duckdb


def _reference_kmeans(rows, n_subspaces=16, n_centroids=64, n_iterations=2):
    """Run naive k-means per subspace; return each row's (ID, code, error) and the codebooks."""
    subspace_dim = -(-len(rows[0][1]) // n_subspaces)

    def split_vector(vector):
        quantized = [math.floor(256 * x) for x in vector] + [
            0
        ] * n_subspaces * subspace_dim
        return [
            quantized[subspace * subspace_dim :][:subspace_dim]
            for subspace in range(n_subspaces)
        ]

    def find_nearest_centroid(point, codebook):
        sq_distances = (
            sum((x - y) ** 2 for x, y in zip(point, centroid)) for centroid in codebook
        )
        return min(
            (sq_distance, index) for index, sq_distance in enumerate(sq_distances)
        )

    points = [split_vector(vector) for _, vector, *_ in rows]
    seeds = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))[
        :n_centroids
    ]
    codebooks = [
        [split_vector(row[1])[subspace] for row in seeds]
        for subspace in range(n_subspaces)
    ]
    for subspace, codebook in list(enumerate(codebooks)) * n_iterations:
        assignments = [
            find_nearest_centroid(row[subspace], codebook)[1] for row in points
        ]
        for index in set(assignments):
            members = [
                row[subspace]
                for row, cluster in zip(points, assignments)
                if cluster == index
            ]
            codebook[index] = [sum(column) // len(members) for column in zip(*members)]
    final_assignments = (
        zip(*map(find_nearest_centroid, row, codebooks)) for row in points
    )
    codes = [
        (row[0], bytes(code), sum(errors))
        for row, (errors, code) in zip(rows, final_assignments)
    ]
    return codes, codebooks


@settings(max_examples=60, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 24),
    st.sampled_from([2, 6, 100, 10**7]),
    st.data(),
)
def test_stored_bounds_stay_valid_and_find_nearest_centroid_despite_ties(
    seed, n_centroids, max_abs, data
):
    rng = np.random.default_rng(seed)
    width = data.draw(st.integers(1, n_centroids))
    points, codebook = (
        rng.integers(-max_abs, max_abs, (n, 3)) for n in (200, n_centroids)
    )
    bounds = adaptive_bounds.compute_bounds(points, codebook, width)
    for max_drift in (max_abs, max_abs // 10, 1, 0):
        old_codebook = codebook
        codebook = codebook + rng.integers(-max_drift, max_drift + 1, codebook.shape)
        width = data.draw(st.integers(1, width))
        restored_bounds = adaptive_bounds.from_records(
            adaptive_bounds.to_records(bounds)
        ).narrowed(width)
        bounds, _ = adaptive_bounds.update_bounds(
            points, restored_bounds, old_codebook, codebook
        )

        sq_distances = np.square(points[:, None] - codebook).sum(axis=2)
        lower_bounds = np.repeat(bounds.lower[:, -1:], n_centroids, axis=1)
        np.put_along_axis(lower_bounds, bounds.closest, bounds.lower[:, :-1], axis=1)
        assert (bounds.closest[:, 0] == sq_distances.argmin(axis=1)).all()
        assert (lower_bounds <= np.sqrt(sq_distances)).all()
        assert (bounds.upper >= np.sqrt(sq_distances.min(axis=1))).all()
        assert (bounds.lower[:, :-1] <= bounds.lower[:, 1:]).all()


def test_first_bound_resolves_most_points_after_small_centroid_drift():
    rng = np.random.default_rng(0)
    points, old_codebook = (rng.integers(-500, 500, (n, 4)) for n in (5_000, 64))
    new_codebook = old_codebook + rng.integers(-2, 3, old_codebook.shape)
    bounds = adaptive_bounds.compute_bounds(points, old_codebook, 16)
    _, depths = adaptive_bounds.update_bounds(
        points, bounds, old_codebook, new_codebook
    )
    assert (depths == 1).mean() > 0.8 and depths.max() < 8
    assert adaptive_bounds.adapt_width(np.bincount(depths, minlength=17)[1:], 64) == 8
    assert adaptive_bounds.adapt_width(np.ones(16), 64) == 16


@pytest.mark.parametrize("reach", [1_448, 1_449])
def test_search_is_exact_on_both_sides_of_32_bit_limit(reach):
    corners = np.random.default_rng(0).choice([-reach, reach], (64, 4))
    sq_distances = np.square(corners[:, None] - corners).sum(axis=2)
    closest = adaptive_bounds.compute_bounds(corners, corners, 64).closest
    assert (closest == sq_distances.argsort(axis=1, kind="stable")).all()


def test_stored_bounds_are_compact_and_still_resolve_most_points():
    rng = np.random.default_rng(0)
    points, old_codebook = (rng.integers(-500, 500, (n, 4)) for n in (5_000, 64))
    records = adaptive_bounds.to_records(
        adaptive_bounds.compute_bounds(points, old_codebook, 16)
    )
    assert len(pa.compress(records.tobytes(), "zstd")) < 26 * len(points)
    new_codebook = old_codebook + rng.integers(-2, 3, old_codebook.shape)
    _, depths = adaptive_bounds.update_bounds(
        points, adaptive_bounds.from_records(records), old_codebook, new_codebook
    )
    assert (depths == 1).mean() > 0.8 and depths.max() < 8


@pytest.mark.parametrize("largest", [127 / 256, 128 / 256, 128.0])
def test_components_at_integer_type_limits_are_stored_without_overflow(spark, largest):
    rows = list(
        enumerate(
            [[largest, -largest], [0.0, 0.25], [largest, 0.0], [-largest, largest]]
        )
    )
    result = vector_codes.compress(
        embeddings(spark, rows), parts=1, entries=2, rounds=1
    )
    assert (
        collect_sorted(result.codes, "vec_id", "code", "error")
        == _reference_kmeans(rows, 1, 2, 1)[0]
    )


def test_matches_reference_kmeans_as_bound_count_shrinks_over_iterations(spark):
    points = np.random.default_rng(1).normal(size=(600, 4)).round(1)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    result = vector_codes.compress(
        embeddings(spark, rows), parts=2, entries=32, rounds=6
    )
    codes, codebooks = _reference_kmeans(rows, 2, 32, 6)
    assert collect_sorted(result.codes, "vec_id", "code", "error") == codes
    assert result.codebooks.tolist() == codebooks
    assert result.widths[0] == 8 > result.widths[-1] >= 4


def test_compress_handles_edge_case_rows_and_drops_invalid_vectors(spark):
    valid_rows = [
        (7, [0.5, -0.001, 2.0], 1),
        (7, [0.5, -0.001, 2.0], 1),
        (7, [0.1, 0.0, -3.0], None),
    ]
    valid_rows += [
        (None, [-9.0, 1.0, 1.0], None),
        (-4, [0.0, 0.0, 0.0], 2),
        (9, [900.0, 0.2, 0.3], 1),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [None, 1.0, 1.0],
        [math.nan, 1.0, 1.0],
        [-math.inf, 1.0, 1.0],
    ]
    result = vector_codes.compress(
        embeddings(spark, [*valid_rows, *enumerate(invalid_vectors)]), 2, 2
    )
    codes, codebooks = _reference_kmeans(valid_rows, 2, 2)
    error_by_label = Counter()
    for (*_, label), (*_, error) in zip(valid_rows, codes):
        error_by_label[label] += error
    label_error_df = vector_codes.with_label_error(result.codes).filter(
        "state = 'own' AND key = 'own'"
    )
    assert (
        result.codebooks.tolist() == codebooks
        and "embedding" not in label_error_df.columns
    )
    assert collect_sorted(
        label_error_df, "vec_id", "code", "error", "label_error"
    ) == sort_rows(
        (*code, error_by_label[label]) for code, (*_, label) in zip(codes, valid_rows)
    )


def test_compress_returns_empty_without_vectors_and_rejects_out_of_range_input(spark):
    result = vector_codes.compress(embeddings(spark, [(1, None)]))
    assert (
        vector_codes.with_label_error(result.codes).isEmpty()
        and not result.codebooks.size
    )
    with pytest.raises(ValueError, match="overflow"):
        vector_codes.compress(embeddings(spark, [(1, [1e300])]))
    with pytest.raises(ValueError, match="256 entries"):
        vector_codes.compress(embeddings(spark, []), entries=257)


def test_encode_assigns_new_vectors_to_nearest_trained_centroids(spark):
    rng = np.random.default_rng(3)
    training_df = embeddings(
        spark, enumerate(rng.normal(size=(200, 4)).round(1).tolist())
    )
    result = vector_codes.compress(training_df, parts=2, entries=16)
    assert collect_sorted(
        vector_codes.encode(training_df, result.codebooks)
    ) == collect_sorted(result.codes)

    points = (rng.normal(size=(100, 4)) * rng.choice([0.1, 300], (100, 1))).round(1)
    unseen_df = embeddings(
        spark, [*enumerate(points.tolist()), (100, None), (101, [math.nan] * 4)]
    )
    sq_distances = np.square(
        np.floor(256 * points).reshape(-1, 2, 1, 2) - result.codebooks
    ).sum(axis=3)
    assert collect_sorted(
        vector_codes.encode(unseen_df, result.codebooks), "vec_id", "code", "error"
    ) == [
        (
            n,
            bytes(row_distances.argmin(axis=1).tolist()),
            row_distances.min(axis=1).sum(),
        )
        for n, row_distances in enumerate(sq_distances)
    ]

    assert (
        collect_sorted(
            vector_codes.encode(embeddings(spark, [(1, None)]), result.codebooks)
        )
        == []
    )
    for vector, error_message in (([1.0] * 5, "do not fit"), ([1e300] * 4, "overflow")):
        with pytest.raises(ValueError, match=error_message):
            vector_codes.encode(embeddings(spark, [(1, vector)]), result.codebooks)


def test_reconstruction_error_matches_reported_error(spark):
    points = np.random.default_rng(2).normal(size=(200, 8))
    result = vector_codes.compress(
        embeddings(spark, enumerate(points.tolist())), 4, 16, 1
    )
    decompressed = vector_codes.decompress(result.codes, result.codebooks)
    restored = collect_sorted(decompressed, "vec_id", "embedding", "error")
    for point, (_, vector, error) in zip(points, restored, strict=True):
        assert np.square(np.floor(256 * point) - 256 * np.array(vector)).sum() == error
    null_code_df = make_df(spark, "code binary", [(None,)])
    assert collect_sorted(
        vector_codes.decompress(null_code_df, result.codebooks), "embedding"
    ) == [(None,)]


def test_report_matches_brute_force_and_reference_sql(spark, sample):
    codes, codebooks = _reference_kmeans(
        read_sample_rows(sample, "embeddings", "vec_id", "embedding")
    )
    digest = sha256(",".join(map(str, np.ravel(codebooks))).encode()).hexdigest()
    actual = collect_sorted(queries.compressed_vectors(spark, str(sample)))
    assert [(*row[:3], row[4]) for row in actual] == [
        (n, c.hex(), e, digest) for n, c, e in codes
    ]
    assert actual == query_duckdb(sample, "embeddings", COMPRESSED_VECTORS_SQL)
