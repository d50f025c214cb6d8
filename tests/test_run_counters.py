"""Test that run counters are exact without shuffling one row per key."""

from __future__ import annotations

from aeromart.operators import payloads, runs
from aeromart.runtime import materialize
from tests import building
from tests.building import (
    at,
    hourly_timestamps,
    element,
    make_df,
    payload,
    collect_sorted,
)
from tests.watching import track_shuffle_rows


def test_distinct_and_duplicate_keys_are_counted_per_day(spark):
    hours = hourly_timestamps("2026-03-01", 31)
    # One duplicate key, one repeated hour and two half-hour timestamps, across a DST transition.
    extra_timestamps = [
        "2026-03-29 03:00",
        "2026-03-29 03:00",
        "2026-03-29 03:30",
        "2026-03-29 04:30",
    ]
    responses = [
        payload(
            n,
            [element(ts) for ts in timestamps],
            "2026-03-01",
            "2026-03-31",
            batch_id="one",
        )
        for n, timestamps in enumerate([hours, map(at, extra_timestamps)])
    ]
    validated_df = payloads.judge(
        building.payloads(spark, responses), building.indicators(spark)
    )
    validated_df = materialize(payloads.number_occurrences(validated_df), "judged")
    schema = "source_type string, station_id long, blocked_dates array<date>"
    summaries_df = runs.run_summaries(
        payloads.payload_counts(validated_df),
        runs.failed_runs(payloads.errors(validated_df)),
        payloads.extract_readings(validated_df),
        make_df(spark, schema, [("air_quality", 8, [])]),
    )
    with track_shuffle_rows(spark) as shuffle_rows:
        assert collect_sorted(
            summaries_df, "records_upserted", "duplicate_records"
        ) == [(len(hours) + 3, 1)]
    assert sum(shuffle_rows) < len(hours) / 4
