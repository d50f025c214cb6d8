from __future__ import annotations

import pytest

from aeromart.operators.date_ranges import with_covered_through
from aeromart.sources import landing
from tests.building import day, element, make_df, collect_sorted


def test_coverage_spans_adjacent_intervals_and_blocked_dates_until_first_gap(spark):
    def march_date(day_of_month: int):
        return day(f"2026-03-{day_of_month:02}")

    intervals = [(1, 9), (2, 3), (10, 10), (10, 10), (12, 13), (15, 14), (15, 20)]
    cases = {
        "blocked": (5, [march_date(11)]),
        "gap": (5, None),
        "outside": (14, []),
        "last": (20, []),
    }
    ranges_df = make_df(
        spark,
        "source_key string, from_date date, blocked_dates array<date>",
        [
            (key, march_date(start), blocked_dates)
            for key, (start, blocked_dates) in cases.items()
        ],
    )
    covered_df = make_df(
        spark,
        "source_key string, first_day date, last_day date",
        [(key, *map(march_date, interval)) for key in cases for interval in intervals],
    )
    assert collect_sorted(
        with_covered_through(ranges_df, covered_df), "source_key", "covered_through"
    ) == [
        ("blocked", march_date(13)),
        ("gap", march_date(10)),
        ("last", march_date(20)),
        ("outside", None),
    ]
