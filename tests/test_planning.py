from __future__ import annotations

import pytest

from aeromart import schemas
from aeromart.operators import catalogs, date_ranges, watermarks
from tests import building
from tests.building import NOW, TODAY, day, make_df, collect_sorted


def _plan_windows(spark, start, end, **window_sizes):
    feed = building.feed(spark, [])
    sources_df = catalogs.build_source_registry(
        feed.settings, feed.stations, **window_sizes
    )
    ranges_df = date_ranges.with_date_range(sources_df, day(start), day(end))
    return date_ranges.build_request_windows(
        catalogs.with_blocked_dates(ranges_df, feed.settings)
    )


def test_date_range_is_split_by_source_window_size(spark):
    counts_df = (
        _plan_windows(spark, "2020-01-01", "2025-12-31").groupBy("station_id").count()
    )
    assert collect_sorted(counts_df) == [(4, 8), (8, 9), (25, 7)]


def test_windows_restart_after_blocked_date_and_padding_may_include_it(spark):
    windows_df = _plan_windows(
        spark, "2025-10-20", "2025-10-31", air_window_days=4
    ).filter("station_id = 8")
    assert collect_sorted(
        windows_df, "window_index", "window_start", "window_end", "range_text"
    ) == [
        (1, day("2025-10-20"), day("2025-10-23"), "19.10.2025,24.10.2025"),
        (2, day("2025-10-24"), day("2025-10-25"), "23.10.2025,26.10.2025"),
        (3, day("2025-10-27"), day("2025-10-30"), "26.10.2025,31.10.2025"),
        (4, day("2025-10-31"), day("2025-10-31"), "30.10.2025,01.11.2025"),
    ]


def test_fully_blocked_range_produces_no_windows(spark):
    assert collect_sorted(
        _plan_windows(spark, "2025-10-26", "2025-10-26"), "station_id"
    ) == [(4,), (25,)]


def test_sources_are_filtered_before_catalog_lookup(spark):
    feed = building.feed(spark, [], (19, "air_quality"))
    all_sources_df = catalogs.build_source_registry(feed.settings, feed.stations)
    selected_df = catalogs.build_source_registry(
        feed.settings, feed.stations, ["pollen_station_25"]
    )
    assert collect_sorted(all_sources_df.dropna(subset="error"), "station_id") == [
        (19,)
    ]
    assert collect_sorted(selected_df, "api_type", "max_window_days", "error") == [
        ("POLLEN", 365, None)
    ]
    with pytest.raises(ValueError, match="pollen_station_8"):
        catalogs.build_source_registry(
            feed.settings, feed.stations, ["pollen_station_8"]
        )
    with pytest.raises(ValueError, match="at least 1"):
        catalogs.build_source_registry(feed.settings, feed.stations, air_window_days=0)


@pytest.mark.parametrize(
    ("stored", "reason", "from_date", "to_date", "target"),
    [
        ({}, "bootstrap_start", "2020-01-01", "2020-01-31", "2020-01-31"),
        (
            {"incremental": "03-01"},
            "legacy_global_watermark",
            "03-02",
            "03-12",
            "03-11",
        ),
        ({"incremental": "03-12"}, "legacy_global_watermark", "03-13", "03-12", None),
        (
            {"legacy_incremental:s": "03-11"},
            "stored_watermark",
            "03-12",
            "03-12",
            "03-11",
        ),
        (
            {"incremental:s": "03-12"},
            "stored_watermark_clamped_today",
            "03-12",
            "03-12",
            "03-11",
        ),
        (
            {"incremental:s": "02-01", "legacy_incremental": "03-01"},
            "stored_watermark_promoted_from_legacy",
            *("03-02", "03-12", "03-11"),
        ),
        (
            {"incremental:s": "01-01", "legacy_incremental:s": "03-01"}
            | {"incremental": "01-01", "legacy_incremental": "03-05"},
            "stored_watermark",
            *("01-02", "02-01", "02-01"),
        ),
    ],
)
def test_watermarks_determine_next_incremental_range(
    spark, stored, reason, from_date, to_date, target
):
    def parse_date(text):
        return text and day(text if len(text) == 10 else f"2026-{text}")

    watermarks_df = make_df(
        spark,
        schemas.WATERMARKS,
        [(key, parse_date(d), NOW) for key, d in stored.items()],
    )
    plan_df = watermarks.plan_increment(
        make_df(spark, "source_key string", [("s",)]), watermarks_df, TODAY
    )
    assert collect_sorted(
        plan_df, "reason", "from_date", "to_date", "target_date", "has_work"
    ) == [
        (
            reason,
            parse_date(from_date),
            parse_date(to_date),
            parse_date(target),
            target is not None,
        )
    ]
