from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from aeromart.functions import calendar, clock
from aeromart.functions.wind import wind_sector_fields
from tests.building import at, day, evaluate_expression, make_df, collect_sorted


def test_dst_transitions_fall_on_last_sundays_of_march_and_october(spark):
    def get_last_sunday(year: int, month: int) -> date:
        return max(
            d for n in range(1, 32) if (d := date(year, month, n)).isoweekday() == 7
        )

    years, x = range(1990, 2101), F.col("x")
    transition_days = F.array(clock.spring_forward_day(x), clock.autumn_fallback_day(x))
    expected = [[get_last_sunday(year, 3), get_last_sunday(year, 10)] for year in years]
    assert evaluate_expression(spark, "int", years, transition_days) == expected


def test_wall_clock_arithmetic_does_not_adjust_for_dst_gap(spark):
    times = [at("2025-03-30 03:30:00.000001"), at("1969-12-31 23:59:59.5")]
    x = F.col("x")
    hour_starts = evaluate_expression(
        spark, "timestamp_ntz", times, clock.hour_start(clock.hour_index(x))
    )
    assert hour_starts == [at("2025-03-30 03:00"), at("1969-12-31 23:00")]
    micros = [(time - at("1970-01-01")) // timedelta(microseconds=1) for time in times]
    assert (
        evaluate_expression(spark, "timestamp_ntz", times, clock.wall_clock_micros(x))
        == micros
    )


def test_real_hours_exclude_dst_gaps_strictly_between_bounds(spark):
    cases = {
        ("2025-03-30 02:00", "2025-03-30 04:00"): 0,
        ("2025-03-30 03:00", "2025-03-30 05:00"): 1,
        ("2025-03-30 01:00", "2025-03-30 03:00"): 1,
        ("2023-12-31 23:00", "2026-01-01 00:00"): (366 + 365) * 24 - 2,
    }
    pairs = [[at(time) for time in pair] for pair in cases]
    hours_between = clock.real_hours_between(
        *[clock.hour_index(F.col("x")[n]) for n in (0, 1)]
    )
    assert evaluate_expression(
        spark, "array<timestamp_ntz>", pairs, hours_between
    ) == list(cases.values())


def test_utc_dates_ignore_session_time_zone(spark):
    day_end = datetime(2025, 6, 1, 23, 59, 59, 999_999, timezone.utc)
    assert evaluate_expression(
        spark, "timestamp", [day_end], clock.utc_date(F.col("x"))
    ) == [day_end.date()]
    assert evaluate_expression(
        spark, "date", [day_end.date()], clock.utc_day_end(F.col("x"))
    ) == [day_end]


def test_date_fields_follow_iso_calendar(spark):
    days = [day("2024-12-25") + timedelta(offset) for offset in range(380)]
    fields = F.struct(*calendar.date_fields(F.col("x")).values())
    for d, actual in zip(days, evaluate_expression(spark, "date", days, fields)):
        month_fields = [d.year, (d.month + 2) // 3, d.month, f"{d:%B}", f"{d:%b}"]
        assert list(actual.values()) == [
            *month_fields,
            d.day,
            *d.isocalendar()[1:],
            f"{d:%A}",
            f"{d:%a}",
        ]


def test_chart_labels_sort_in_calendar_order(spark):
    for label_fn, count, third_label in [
        (calendar.sortable_month, 12, "         Mar"),
        (calendar.numbered_month, 12, "03 - March"),
        (calendar.sortable_weekday, 7, "    Wed"),
        (calendar.numbered_weekday, 7, "3 - Wed"),
        (calendar.hour_label, 23, "03:00"),
    ]:
        labels = evaluate_expression(
            spark, "int", range(1, count + 1), label_fn(F.col("x"))
        )
        assert labels == sorted(labels) and labels[2] == third_label


def test_maps_months_to_seasons(spark):
    seasons = evaluate_expression(
        spark, "int", [12, 2, 3, 5, 6, 8, 9, 11], calendar.season(F.col("x"))
    )
    assert seasons == [
        name for name in ("Winter", "Spring", "Summer", "Autumn") for _ in (1, 2)
    ]


def test_wind_sectors_include_lower_bound_and_default_to_north(spark):
    expected = [(None, None), (-5.0, "N"), (22.49, "N"), (22.5, "NE"), (180.0, "S")]
    expected += [(337.49, "NW"), (337.5, "N"), (360.0, "N"), (400.0, "N")]
    directions_df = make_df(spark, "wd10 double", expected).withColumns(
        wind_sector_fields()
    )
    assert collect_sorted(directions_df, "wd10", "wind_sector") == expected
