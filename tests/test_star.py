from __future__ import annotations

import math

import pytest

from aeromart.operators import checks, dimensions, facts, flat, slots, status, views
from aeromart.operators.checks import Check
from aeromart.operators.star_checks import ALL_CHECKS, KEY_CHECKS
from tests import building
from tests.building import day, make_df, measurements, make_reading, collect_sorted

FULL_DAY_HOURS = list(range(24))


def _hourly_readings(date: str, hours: list[int], code: str = "pm10") -> list[dict]:
    return [
        make_reading(
            f"{date} {hour:02d}:00",
            code=code,
            occurrence=hours[: index + 1].count(hour),
        )
        for index, hour in enumerate(hours)
    ]


def _hours_excluding(excluded_hour: int) -> list[int]:
    return [hour for hour in FULL_DAY_HOURS if hour != excluded_hour]


def test_daily_series_stats_account_for_dst_day_length(spark):
    cases = [
        ("2025-03-29", FULL_DAY_HOURS, (24, 24, True, False, False)),
        ("2025-03-30", _hours_excluding(3), (23, 23, True, False, True)),
        ("2025-03-30", FULL_DAY_HOURS, (24, 24, False, False, False)),
        ("2025-10-26", [*FULL_DAY_HOURS, 3], (25, 24, True, True, False)),
        ("2025-10-26", FULL_DAY_HOURS, (24, 24, False, False, False)),
        ("2025-10-27", [*_hours_excluding(5), 3], (24, 23, False, True, True)),
    ]
    rows = [
        row
        for n, case in enumerate(cases)
        for row in _hourly_readings(*case[:2], code=f"c{n}")
    ]
    actual = collect_sorted(
        facts.compute_daily_series_stats(measurements(spark, rows)),
        "indicator_key",
        "measurements_in_day",
        "distinct_clock_hours_in_day",
        "is_complete_day_series",
        "has_repeated_clock_hour",
        "has_missing_clock_hour",
    )
    assert [row[1:] for row in actual] == [expected for *_, expected in cases]


def test_repeated_hour_yields_two_star_slots_and_one_flat_row(spark):
    time = "2025-10-26 03:00"
    measurements_df = measurements(
        spark, [make_reading(time, 9.0), make_reading(time, None, occurrence=2)]
    )
    slots_df = slots.hourly_slots(measurements_df)
    assert collect_sorted(slots_df, "slot_sequence_in_day", "pm10") == [
        (0, 9.0),
        (1, None),
    ]
    assert collect_sorted(
        flat.air_quality_hourly(measurements_df), "day_short", "pm10"
    ) == [("Sun", 9.0)]


def test_incomplete_series_flags_only_its_own_slots(spark):
    rows = _hourly_readings("2026-03-10", FULL_DAY_HOURS) + _hourly_readings(
        "2026-03-10", [7], code="soot"
    )
    slots_df = slots.hourly_slots(measurements(spark, rows))
    flagged_df = slots_df.filter("any_indicator_has_clock_anomaly")
    assert collect_sorted(flagged_df, "hour_key", "indicators_present_in_slot") == [
        (7, 2)
    ]


def test_hourly_view_keeps_unregistered_station_with_null_attributes(spark):
    rows = [
        make_reading("2025-03-30 03:00", math.nan, "wd10", station=station)
        for station in (4, 8)
    ]
    stations_df = building.register(spark, {"air_quality:8": "Rivertown"})
    view_df = views.air_quality_hourly(
        slots.hourly_slots(measurements(spark, rows)), stations_df
    )
    assert collect_sorted(
        view_df, "station_key", "station_id", "city_name", "hour_label", "wind_sector"
    ) == [
        ("air_quality:4", None, None, "03:00", "N"),
        ("air_quality:8", 8, "Rivertown", "03:00", "N"),
    ]


def test_flat_views_filter_by_station_and_select_measures(spark):
    rows = [make_reading("2026-03-10", 90.0, code) for code in ("soot", "wd10")]
    rows += [
        make_reading("2026-03-10", station=4),
        make_reading("2026-03-10", kind="pollen", station=25),
    ]
    measurements_df = measurements(spark, rows)
    view_df = flat.air_quality_hourly(measurements_df, station_id=8, measures=["soot"])
    assert "wd10" not in view_df.columns
    assert collect_sorted(view_df, "station_id", "soot", "wind_sector") == [
        (8, 90.0, "E")
    ]
    pollen_df = flat.pollen_daily(measurements_df, station_id=25)
    assert collect_sorted(pollen_df, "observed_date") == [(day("2026-03-10"),)]
    assert flat.pollen_daily(measurements_df, station_id=8).isEmpty()
    with pytest.raises(ValueError, match="letters, digits"):
        flat.air_quality_hourly(measurements_df, measures=["pm10'"])


def test_canonical_name_is_longest_then_lexicographically_greatest(spark):
    names = ["Temp", "Temp", "Temp at A", "Temp at B", "Z"]
    rows = [
        make_reading(f"2026-03-10 0{n}:00", indicator_name=name)
        for n, name in enumerate(names)
    ]
    dimension_df = dimensions.dim_indicator(measurements(spark, rows))
    assert collect_sorted(
        dimension_df, "indicator_name", "source_name_variant_count"
    ) == [("Temp at B", 4)]


def test_completeness_ignores_dst_and_rounds_half_up(spark):
    pollen_rows = [
        make_reading(time, None, kind="pollen")
        for time in ("2026-03-01", "2026-03-03 12:00")
    ]
    measurements_df = measurements(
        spark, _hourly_readings("2025-03-30", _hours_excluding(3)) + pollen_rows
    )
    report_df = status.indicator_completeness(status.series_totals(measurements_df))
    actual = collect_sorted(
        report_df, "expected_rows", "missing_rows", "missing_pct", "null_value_pct"
    )
    assert [tuple(map(str, row)) for row in actual] == [
        ("4", "2", "50.00", "100.00"),
        ("24", "1", "4.17", "0.00"),
    ]


def test_run_checks_counts_violations_for_each_check_type(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (9, "x"), (9, None), (None, "a"), (None, "a")]
    models = {
        "fact": make_df(spark, "id int, kind string", rows),
        "dimension": make_df(spark, "id int", [(1,), (1,), (2,), (None,)]),
    }
    expected = {
        Check("fact", checks.NOT_NULL, ("id",)): 2,
        Check("fact", checks.ACCEPTED_VALUES, ("kind",), values=("a", "b")): 1,
        Check("fact", checks.RELATIONSHIPS, ("id",), parent="dimension"): 2,
        Check("fact", checks.GRAIN, ("id", "kind")): 1,
        Check("dimension", checks.UNIQUE, ("id",)): 1,
        Check("dimension", checks.RELATIONSHIPS, ("id",), parent="fact"): 0,
    }
    report = checks.run_checks(models, list(expected))
    assert report.failures == expected
    assert report.row_counts == {"fact": 7, "dimension": 4}
    assert not report.passed and len(report.failed) == 5


def test_check_definitions_have_no_duplicates():
    assert (len(set(KEY_CHECKS)), len(set(ALL_CHECKS)), len(ALL_CHECKS)) == (34, 81, 81)
