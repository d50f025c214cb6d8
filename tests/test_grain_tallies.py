"""The measurements grain check shuffles keys only for days that may contain duplicates."""

from __future__ import annotations

from aeromart.operators import star_checks
from aeromart.operators.checks import GRAIN
from aeromart.runtime import create_empty_df, materialize
from aeromart.schemas import (
    HOURLY_FACT,
    HOURLY_FACT_ROWS,
    POLLEN_FACT,
    POLLEN_FACT_ROWS,
)
from tests.building import (
    make_df,
    generate_readings,
    measurements,
    make_reading,
    collect_sorted,
)
from tests.watching import track_shuffle_rows


def test_counts_duplicate_keys_exactly_without_full_shuffle(spark):
    extra_rows = [
        *[make_reading("2026-03-01 05:00")] * 2,
        *[make_reading("2026-03-02 05:30")] * 2,
        make_reading("2026-03-03 05:30"),
        make_reading("2026-03-04 05:00", occurrence=2),
        *[make_reading("2026-03-05 05:00", occurrence=None)] * 2,
    ]
    readings_df = materialize(
        generate_readings(spark).unionByName(measurements(spark, extra_rows)), "stored"
    )
    empty_dim_df = make_df(
        spark, "indicator_key string, date_key int, hour_key int", []
    )
    tables = dict.fromkeys(
        ["dim_indicator", "dim_date", "dim_time_hour"], empty_dim_df
    ) | {
        HOURLY_FACT: create_empty_df(spark, HOURLY_FACT_ROWS),
        POLLEN_FACT: create_empty_df(spark, POLLEN_FACT_ROWS),
    }
    counts_df = star_checks.compute_daily_check_counts(readings_df, tables).filter(
        "model = 'measurements'"
    )
    with track_shuffle_rows(spark) as shuffle_rows:
        actual = collect_sorted(counts_df, "check_kind", "observed_date", "count")
    assert [(day.day, count) for kind, day, count in actual if kind == GRAIN] == [
        (1, 1),
        (2, 1),
    ]
    assert (
        sum(count for kind, _, count in actual if kind == star_checks.ROW_COUNT_KIND)
        == 48_008
    )
    assert sum(shuffle_rows) < 48_000 / 4
