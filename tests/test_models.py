from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from aeromart.models import forecast, impute, profiles
from aeromart.sinks.table import Table
from aeromart.sources.extracts import read_extract
from tests.awkward_network import make_edge_case_tables
from tests.building import (
    hourly_timestamps,
    make_df,
    measurements,
    make_reading,
    collect_sorted,
)


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return read_extract(spark, str(data_dir / "sf0.01"), "measurements")


def _pivot_hourly(df, *keys: str) -> pd.DataFrame:
    air_pdf = df.where("source_type = 'air_quality'").toArrow().to_pandas()
    index = ["station_id", air_pdf.observed_at.dt.floor("h"), *keys, "indicator_code"]
    return (
        air_pdf.groupby(index)
        .value_numeric.max()
        .unstack()
        .dropna(subset="pm10")
        .reset_index()
    )


def test_forecast_beats_persistence_baseline_on_holdout(sample, tmp_path):
    forecast_df, report = forecast.forecast_pm10(sample, str(tmp_path / "model"))
    expected = []
    for station, hourly_pdf in _pivot_hourly(sample).groupby("station_id"):
        hourly_pdf = hourly_pdf.assign(previous=hourly_pdf.pm10.shift())
        examples = hourly_pdf[hourly_pdf.observed_at.diff() == pd.Timedelta(hours=1)]
        holdout = examples.iloc[len(examples) - len(examples) // 5 :]
        expected += zip(
            itertools.repeat(station),
            holdout.observed_at,
            holdout.pm10,
            holdout.previous,
        )

    actual = collect_sorted(forecast_df)
    assert [row[:4] for row in actual] == expected
    assert report.model_error == pytest.approx(
        np.mean([abs(row[4] - row[2]) for row in actual])
    )
    assert report.model_error < 0.9 * report.baseline_error
    rerun_df, _ = forecast.forecast_pm10(sample.repartition(3), str(tmp_path / "again"))
    assert collect_sorted(rerun_df) == actual


def test_forecast_does_not_leak_current_or_future_values(spark, tmp_path):
    def run_forecast(name: str, last_values: list[float]) -> list[float]:
        values = [20 + 9 * math.sin(hour / 4) for hour in range(237)] + last_values
        rows = [
            make_reading(ts, value)
            for ts, value in zip(hourly_timestamps("2026-01-01", 10), values)
        ]
        scored_df, _ = forecast.forecast_pm10(
            measurements(spark, rows), str(tmp_path / name)
        )
        return [
            predicted
            for _, predicted in collect_sorted(scored_df, "hour_start", "predicted")
        ]

    assert (
        run_forecast("calm", [20.0] * 3)[:-2] == run_forecast("smog", [300.0] * 3)[:-2]
    )


def test_pm2_5_imputation_beats_training_mean_baseline(sample, tmp_path):
    estimates_df, report = impute.impute_pm2_5(sample, str(tmp_path / "model"))
    hourly_pdf = _pivot_hourly(sample, "local_hour_occurrence")
    labelled = hourly_pdf.dropna(subset="pm2_5")
    is_holdout = labelled.observed_at.dt.day % 5 == 0
    baseline_mae = (
        (labelled.pm2_5[is_holdout] - labelled.pm2_5[~is_holdout].mean()).abs().mean()
    )

    role_counts = collect_sorted(estimates_df.groupBy("row_role").count())
    assert role_counts == [
        ("held_out", is_holdout.sum()),
        ("imputed", len(hourly_pdf) - len(labelled)),
    ]
    assert report.baseline_error == pytest.approx(baseline_mae)
    assert report.model_error < 0.4 * baseline_mae


def test_imputation_returns_null_without_training_data(spark, tmp_path):
    readings_df = measurements(spark, [make_reading("2026-03-11")])
    estimates_df, _ = impute.impute_pm2_5(readings_df, str(tmp_path / "model"))
    assert collect_sorted(estimates_df, "row_role", "predicted") == [("imputed", None)]


def test_models_predict_constant_value_for_stuck_sensors(spark, tmp_path):
    levels = {"pm10": 20.0, "pm2_5": 10.0}
    rows = [
        make_reading(t, v, code)
        for t in hourly_timestamps("2026-03-09", 2)
        for code, v in levels.items()
    ]
    for model, level in zip(
        (forecast.forecast_pm10, impute.impute_pm2_5), levels.values()
    ):
        scored_df, _ = model(measurements(spark, rows), str(tmp_path / model.__name__))
        assert set(collect_sorted(scored_df, "predicted")) == {(level,)}


def test_predictions_are_finite_and_non_negative_for_edge_cases(spark, tmp_path):
    readings_df = measurements(spark, make_edge_case_tables()["measurements"])
    for model in (forecast.forecast_pm10, impute.impute_pm2_5):
        scored_df, _ = model(readings_df, str(tmp_path / model.__name__))
        predictions = collect_sorted(scored_df, "predicted")
        assert predictions and all(0 <= value < math.inf for (value,) in predictions)


def test_clustering_cost_is_close_to_brute_force_optimum(spark, tmp_path):
    vectors = np.random.default_rng(0).lognormal(0, [[0.1]] * 4 + [[0.6]] * 3, (7, 24))
    schema = "station_id long, value_count long, profile array<double>"
    stations_df = make_df(
        spark, schema, [(n, 24, list(vector)) for n, vector in enumerate(vectors)]
    )
    centroid_table = Table(spark, str(tmp_path))
    assignments = collect_sorted(profiles.cluster_profiles(stations_df, centroid_table))

    def compute_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [vectors[labels == label].mean(axis=0) for label in labels]
        )
        return np.linalg.norm(vectors - centroids, axis=1)

    labels = np.array([cluster for _, _, cluster, _ in assignments])
    candidates = (
        np.array([0, *rest]) for rest in itertools.product(range(4), repeat=6)
    )
    min_cost = min(
        (compute_distances(candidate) ** 2).sum() for candidate in candidates
    )
    assert [distance for *_, distance in assignments] == pytest.approx(
        compute_distances(labels)
    )
    assert (compute_distances(labels) ** 2).sum() <= 1.3 * min_cost
    assert all(label == list(labels).index(label) for label in labels)
    assert collect_sorted(centroid_table.read(), "cluster_id") == [
        (label,) for label in sorted(set(labels))
    ]


def test_clustering_recovers_true_clusters_and_isolates_outlier(spark, tmp_path):
    rng = np.random.default_rng(0)
    centroids = rng.lognormal(0, 0.4, (3, 24))
    vectors = [centroids[n % 3] + rng.normal(0, 0.1, 24) for n in range(900)] + [
        24 * np.eye(24)[5]
    ]
    schema = "station_id long, value_count long, profile array<double>"
    stations_df = make_df(
        spark, schema, [(n, 24, list(vector)) for n, vector in enumerate(vectors)]
    )
    clustered_df = profiles.cluster_profiles(stations_df, Table(spark, str(tmp_path)))
    expected = [(n, n % 3) for n in range(900)] + [(900, 900)]
    assert collect_sorted(clustered_df, "station_id", "cluster_id") == expected


def test_station_profile_requires_all_24_hours(spark):
    hours = hourly_timestamps("2026-03-10")
    rows = [make_reading(ts, 1.0 + 2 * (ts.hour % 2)) for ts in hours]
    rows += [make_reading(ts, float(ts.hour), station=4) for ts in hours]
    profiles_df = profiles.build_station_profiles(measurements(spark, rows))
    assert collect_sorted(profiles_df) == [(8, 24, [0.5, 1.5] * 12)]


def test_clustering_of_random_profiles_is_independent_of_partitioning(spark, tmp_path):
    vectors = np.random.default_rng(0).lognormal(0, 0.3, (400, 24))
    schema = "station_id long, value_count long, profile array<double>"
    stations_df = make_df(
        spark, schema, [(n, 24, list(vector)) for n, vector in enumerate(vectors)]
    )
    single_df, multi_df = (
        profiles.cluster_profiles(
            stations_df.repartition(n), Table(spark, str(tmp_path))
        )
        for n in (1, 3)
    )
    assert collect_sorted(single_df, "station_id", "cluster_id") == collect_sorted(
        multi_df, "station_id", "cluster_id"
    )
