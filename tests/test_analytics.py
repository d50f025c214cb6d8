from __future__ import annotations

import random
import statistics
from datetime import timedelta, timezone
from zoneinfo import ZoneInfo

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from aeromart.analytics import anomalies, timeseries
from aeromart.queries.analytics import approx_value_percentiles
from aeromart.queries.status import approx_status_counts
from aeromart.schemas import SOURCE_TIME_ZONE
from tests.building import (
    at,
    hourly_timestamps,
    make_df,
    measurements,
    make_reading,
    collect_sorted,
)


@pytest.fixture(scope="module")
def sample_readings(data_dir):
    return pd.read_parquet(data_dir / "sf0.1" / "measurements.parquet")


def test_utc_timeline_matches_zoneinfo_over_two_years(spark):
    utc_times = [
        time.replace(tzinfo=timezone.utc)
        for time in hourly_timestamps("2024-01-01 00:30", 730)
    ]
    local_times = [
        utc_time.astimezone(ZoneInfo(SOURCE_TIME_ZONE)) for utc_time in utc_times
    ]
    rows = [
        make_reading(time.replace(tzinfo=None), float(index), occurrence=time.fold + 1)
        for index, time in enumerate(local_times)
    ]
    readings_df = measurements(spark, [*rows, make_reading("2025-03-30 03:59", -1.0)])
    timeline = collect_sorted(
        timeseries.build_utc_timeline(readings_df), "value_numeric", "observed_at_utc"
    )
    assert timeline == [(-1, None), *enumerate(utc_times)]


def test_finds_gaps_within_and_across_days_ignoring_dst_gap(spark):
    times = ["03-28 22:30", "03-30 01:00", "03-30 02:00", "03-30 04:00", "03-30 07:00"]
    readings_df = measurements(spark, [make_reading(f"2025-{time}") for time in times])
    assert collect_sorted(
        timeseries.find_series_gaps(readings_df), "last_before", "missing_periods"
    ) == [
        (at("2025-03-28 22:00"), 26),
        (at("2025-03-30 04:00"), 2),
    ]


def test_rolling_means_span_block_boundaries(spark):
    rng = random.Random(0)
    series = {
        time: rng.random()
        for time in rng.sample(hourly_timestamps("2025-01-01", 70), 900)
    }
    readings_df = measurements(
        spark, [make_reading(time, value) for time, value in series.items()]
    )
    actual = collect_sorted(
        timeseries.rolling_means(readings_df), "observed_at", "count_24h", "mean_24h"
    )
    assert [time for time, *_ in actual] == sorted(series)
    for time, count, mean in actual:
        window = [
            value for ts, value in series.items() if time - timedelta(1) < ts <= time
        ]
        assert (count, mean) == (len(window), pytest.approx(statistics.fmean(window)))


def test_dst_gap_breaks_episode_only_if_reported(spark):
    times = [f"2025-03-30 0{hour}:00" for hour in (1, 2, 4, 5)]
    exceedances = [
        make_reading(time, 60.0, station=station)
        for time in times
        for station in (1, 2, 3)
    ]
    dst_gap_rows = [
        make_reading("2025-03-30 03:00", v, station=s)
        for s, v in [(2, None), (3, 99.0)]
    ]
    episodes_df = timeseries.find_pollution_episodes(
        measurements(spark, exceedances + dst_gap_rows)
    )
    assert collect_sorted(episodes_df, "station_id", "hour_count", "peak_hour") == [
        (1, 4, at("2025-03-30 01:00")),
        (3, 5, at("2025-03-30 03:00")),
    ]


def test_distributed_medians_are_exact(spark):
    rng = random.Random(0)
    groups = {
        "one": [3.0],
        "even": [rng.gauss(0, 9) for _ in range(60_000)],
        "odd": [rng.expovariate(1) for _ in range(10_001)],
        "two values": [1.0, 2.0] * 20_000,
        "mostly stuck": [5.0] * 30_000 + [rng.uniform(0, 9) for _ in range(999)],
    }
    df = make_df(
        spark, "name string, x double", [(n, x) for n, xs in groups.items() for x in xs]
    )
    medians_df = anomalies.compute_exact_medians(
        df.repartition(7), ["name"], F.col("x")
    )
    assert dict(collect_sorted(medians_df)) == {
        name: statistics.median(xs) for name, xs in groups.items()
    }


def test_anomaly_detection_uses_exact_medians_for_short_and_long_series(spark):
    rng = random.Random(0)
    rows = [
        make_reading(time, rng.lognormvariate(0, 1.5), station=days)
        for days in (1, 2, 20, 500)
        for time in hourly_timestamps("2025-01-01", days)
    ]
    expected = []
    for station in (1, 2, 20, 500):
        values = [row["value_numeric"] for row in rows if row["station_id"] == station]
        median = statistics.median(values)
        mad = statistics.median(abs(value - median) for value in values)
        outliers = [value for value in values if abs(value - median) > 6 * 1.4826 * mad]
        expected += [(station, value, median, mad) for value in outliers]
    anomalies_df = anomalies.detect_anomalies(measurements(spark, rows))
    assert len(expected) > 20
    assert collect_sorted(
        anomalies_df, "station_id", "value_numeric", "series_median", "series_mad"
    ) == sorted(expected)


def test_dense_rolling_means_keep_precision_after_extreme_value(spark):
    start, count = at("2026-01-01"), 60_000
    rows = [
        make_reading(start + timedelta(seconds=2 * n), n or 1e300) for n in range(count)
    ]
    means_df = timeseries.rolling_means(measurements(spark, rows))
    actual = collect_sorted(means_df, "observed_at", "count_8h", "mean_8h", "count_24h")
    full_windows = [(14_400, n - 7199.5) for n in range(14_400, count)]
    assert [row[1:3] for row in actual[14_400:]] == full_windows
    assert [row[3] for row in actual] == [min(n + 1, 43_200) for n in range(count)]


def test_approx_counts_are_within_five_percent(spark, data_dir, sample_readings):
    times = sample_readings.observed_at.dt
    readings_pdf = sample_readings.assign(
        hour=times.floor("h"), period=times.to_period("M").astype(str)
    )
    groups = pd.concat([readings_pdf, readings_pdf.assign(period="all")]).groupby(
        ["source_type", "period"]
    )
    estimates = collect_sorted(approx_status_counts(spark, str(data_dir / "sf0.1")))
    assert len(estimates) == groups.ngroups
    for source_type, period, row_count, *counts in estimates:
        group = groups.get_group((source_type, period))
        assert row_count == len(group)
        for estimate, extra_keys in zip(counts, ([], ["indicator_code"], ["hour"])):
            exact = len(group.drop_duplicates(["station_id", *extra_keys]))
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_percentile_rank_error_is_within_half_percent(
    spark, data_dir, sample_readings
):
    finite_pdf = sample_readings[np.isfinite(sample_readings.value_numeric)]
    groups = finite_pdf.groupby(
        ["source_type", "indicator_code", finite_pdf.observed_at.dt.year]
    ).value_numeric
    estimates = collect_sorted(approx_value_percentiles(spark, str(data_dir / "sf0.1")))
    assert len(estimates) == groups.ngroups
    for source_type, code, year, count, min_value, *percentiles, max_value in estimates:
        values = groups.get_group((source_type, code, year))
        assert (count, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in zip((0.5, 0.9, 0.98), percentiles):
            assert (values == estimate).any()
            assert (values < estimate).sum() <= (quantile + 0.005) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.005) * count - 1
