"""Tests on small datasets with hand-calculated expected results."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from aeromart import schemas
from aeromart.analytics import charts, cities, limits, timeseries
from aeromart.operators import (
    catalogs,
    checks,
    date_ranges,
    dimensions,
    facts,
    flat,
    status,
    views,
)
from aeromart.operators.slots import pivot_slot_measures
from aeromart.plans.flat import refresh_indicators
from aeromart.plans.side_data import enrich_city_figures
from aeromart.plans.wide import load_wide
from tests import building
from tests.building import (
    NOW,
    TODAY,
    at,
    hourly_timestamps,
    day,
    element,
    make_df,
    measurements,
    payload,
    make_reading,
    collect_sorted,
)

NAN = float("nan")
MONDAY = "2026-03-09"


def _pollen_reading(time, value, code="birch", **overrides):
    return make_reading(
        time, value, code, **{"station": 25, "kind": "pollen"} | overrides
    )


def _create_slots_df(spark, *hourly_measures: dict):
    """Create consecutive hourly slots for station 8, one per dict of measures."""
    times = hourly_timestamps(MONDAY)
    rows = [
        make_reading(t, x, code)
        for t, measures in zip(times, hourly_measures)
        for code, x in measures.items()
    ]
    return pivot_slot_measures(measurements(spark, rows))


def _create_audit_df(spark, *runs: tuple):
    """Create audit records for air quality station 8, spaced one hour apart.

    Each run is a ``(status, start_date, end_date)`` tuple.
    """
    rows = [
        {
            "ingestion_audit_id": n,
            "source_key": "air_quality_station_8",
            "status": run_status,
            "window_start": at(f"{start_date} 00:00Z"),
            "window_end": at(f"{end_date} 23:59:59Z"),
            "created_at": NOW + timedelta(hours=n),
        }
        for n, (run_status, start_date, end_date) in enumerate(runs)
    ]
    return make_df(spark, schemas.INGESTION_AUDIT, rows)


def test_station_catalog_keeps_latest_valid_record_per_station(spark):
    old_features = [
        {"id": 1, "properties": {"name": "Old"}},
        {"id": 2, "properties": {"name": " Quay "}},
    ]
    new_features = [
        {
            "id": "1",
            "properties": {
                "type": " urban",
                "code": "Q1",
                "indicators": [3, "", "21", 3],
            },
        },
        {"id": 2},
        {"id": "two", "properties": {}},
        "no feature",
    ]
    bodies = [
        json.dumps({"features": old_features}),
        json.dumps({"features": new_features}),
        "[",
        None,
    ]
    documents_df = make_df(spark, schemas.STATION_CATALOGS, enumerate(bodies))
    assert collect_sorted(
        catalogs.build_station_catalog(documents_df, site_code_field="code")
    ) == [
        (1, "station_1", "urban", "Q1", "3,21,3"),
        (2, "Quay", "", "", ""),
    ]
    assert collect_sorted(
        catalogs.find_malformed_station_documents(documents_df), "document_id"
    ) == [(2,), (3,)]


def test_indicator_catalog_prefers_formula_for_code_and_name_for_label(spark):
    air_indicators = [
        {"id": 1, "name": "Superseded"},
        {"id": 1, "name": "Sulphur &amp; co", "formula": "SO<sub>2</sub>"},
        {"id": 2, "formula": "SO₂"},
        {"id": 3, "name": "<b></b>"},
        {"name": "No id"},
    ]
    rows = [
        (1, "INDICATOR", json.dumps(air_indicators)),
        (2, "POLLEN", '[{"id": 1, "name": "Birch"}]'),
    ]
    assert collect_sorted(
        catalogs.build_indicator_catalog(
            make_df(spark, schemas.INDICATOR_CATALOGS, rows)
        )
    ) == [
        ("INDICATOR", 1, "so2", "Sulphur & co", 2),
        ("INDICATOR", 2, "so2", "SO₂", 2),
        ("INDICATOR", 3, "indicator_3", "indicator_3", 1),
        ("POLLEN", 1, "birch", "Birch", 1),
    ]


def test_pollen_fact_computes_independent_daily_maxima_per_indicator_name(spark):
    rows = [
        _pollen_reading(f"{MONDAY} 06:00", 9.0),
        _pollen_reading(f"{MONDAY} 18:00", None),
        _pollen_reading(f"{MONDAY} 12:00", 4.0, indicator_name="Silver birch"),
        _pollen_reading(MONDAY, None, station=26),
        make_reading(MONDAY),
    ]
    measurements_df = measurements(spark, rows)
    fact_df = facts.pollen_fact(measurements_df)
    metric_columns = [F.hour("observed_at"), "value_numeric", "measurements_in_day"]
    assert collect_sorted(
        fact_df, "station_key", "date_key", "indicator_name", *metric_columns
    ) == [
        ("pollen:25", 20260309, "BIRCH", 18, 9.0, 2),
        ("pollen:25", 20260309, "Silver birch", 12, 4.0, 1),
        ("pollen:26", 20260309, "BIRCH", 0, None, 1),
    ]
    stations_df = building.register(spark, {"pollen:25": "Rivertown"})
    view_df = views.pollen_daily(
        fact_df, stations_df, dimensions.dim_indicator(measurements_df)
    )
    assert collect_sorted(
        view_df, "station_id", "city_name", "indicator_name", "day_name"
    ) == [
        (None, None, "Silver birch", "Monday"),
        *[(25, "Rivertown", "Silver birch", "Monday")] * 2,
    ]


def test_refresh_indicators_inserts_updates_and_retains_rows(spark, warehouse):
    table = warehouse.flat_indicators
    existing_names = {"co": "CO", "no2": "Old", "gone": "Gone"}
    table.replace(
        make_df(
            spark,
            table.schema,
            [("air_quality", *item) for item in existing_names.items()],
        )
    )
    measurements_df = measurements(
        spark, [make_reading(MONDAY, 1.0, code) for code in ("co", "no2", "o3")]
    )
    actions_df = refresh_indicators(table, measurements_df).join(
        table.read(), table.key
    )
    assert collect_sorted(actions_df, "indicator_code", "indicator_name", "action") == [
        ("co", "CO", "unchanged"),
        ("gone", "Gone", "retained"),
        ("no2", "NO2", "updated"),
        ("o3", "O3", "inserted"),
    ]


@pytest.mark.parametrize(
    ("mode", "others"),
    [("replace", []), ("update", [(4, 1.0, 2.0, NOW - timedelta(1))])],
)
def test_load_wide_overwrites_all_measures_for_loaded_hours(
    spark, warehouse, mode, others
):
    existing_row = {
        "observed_at": at("2026-03-10"),
        "pm10": 1.0,
        "co": 2.0,
        "loaded_at": NOW - timedelta(1),
    }
    rows = [existing_row | {"station_id": station} for station in (4, 8)]
    warehouse.wide_hours.replace(make_df(spark, schemas.WIDE_HOURS, rows))
    responses_df = building.payloads(
        spark, [payload(1, [element("2026-03-10 00:00:00", "7,5")])]
    )
    load_wide(warehouse, responses_df, building.stations(spark), mode, now=NOW)
    actual = collect_sorted(
        warehouse.wide_hours.read(), "station_id", "pm10", "co", "loaded_at"
    )
    assert actual == [*others, (8, 7.5, None, NOW)]


def test_checks_list_violations_and_only_null_check_reports_nulls(spark):
    rows = [
        (1, "a", None),
        (1, "a", None),
        (2, None, 5),
        (3, "B", 5),
        (4, "B", 5),
        (5, "c", 6),
    ]
    df = make_df(spark, "id int, code string, n int", rows)
    parent_df = make_df(spark, "code string", [("a",), ("a",), (None,)])
    assert collect_sorted(checks.find_null_cells(df, "id", ["code", "n"])) == [
        (1, "n", 2),
        (2, "code", 1),
    ]
    assert collect_sorted(checks.find_duplicate_values(df, ["id", "n"])) == [
        ("id", "1", 2),
        ("n", "5", 3),
    ]
    assert collect_sorted(checks.find_duplicate_keys(df, ["code", "n"])) == [
        ("B", 5, 2)
    ]
    assert collect_sorted(checks.find_unaccepted_values(df, "code", ["a", "b"])) == [
        ("B", 2),
        ("c", 1),
    ]
    orphan_keys_df = checks.find_orphan_keys(df, {"code": parent_df})
    assert collect_sorted(orphan_keys_df) == [("code", "B", 2), ("code", "c", 1)]


def test_wind_sectors_wrap_at_north_and_only_wind_rose_includes_out_of_range_directions(
    spark,
):
    slots_df = _create_slots_df(
        spark,
        {"wd10": 337.5, "ws10": 2.0, "pm10": 10.0},
        {"wd10": 360.0, "ws10": None, "pm10": NAN},
        {"wd10": -5.0, "ws10": 4.0, "pm10": 99.0},
        {"wd10": 22.5, "ws10": 0.0, "pm10": 30.0},
        {"wd10": 22.4, "pm10": 20.0},
        {"ws10": 9.0},
    )
    wind_rose = collect_sorted(charts.build_wind_rose(slots_df))
    assert wind_rose == [("air_quality:8", "Spring", 3, 3.0, 0.0, *[None] * 6)]
    by_sector_df = charts.summarize_pollution_by_wind_sector(slots_df)
    sector_stats = collect_sorted(
        by_sector_df, "wind_sector", "slot_count", "slot_share", "pm10_mean", "so2_mean"
    )
    assert sector_stats == [("N", 3, 0.75, 15.0, None), ("NE", 1, 0.25, 30.0, None)]


def test_counts_slots_per_quality_filter_and_combined(spark):
    valid_measures = {
        "ws10": 1.0,
        "wd10": 360.0,
        "pm10": 1.0,
        "pm2_5": 1.0,
        "hum": 1.0,
        "rain": 0.0,
    }
    slots_df = _create_slots_df(
        spark,
        valid_measures,
        valid_measures | {"wd10": 361.0},
        {"pm10": 1.0, "rain": None},
    )
    counts = collect_sorted(charts.count_slots_by_quality_filter(slots_df))
    assert counts == [("air_quality:8", day("2026-03-01"), 3, 2, 1, 2, 2, 2, 1)]


def test_weekday_and_month_profiles_average_finite_values(spark):
    rows = [
        make_reading("2026-03-02 05:00", 10.0),
        make_reading("2026-03-09 05:30", 20.0),
        make_reading("2026-03-16 05:00", NAN),
        make_reading("2026-02-28 23:00", 350.0, "wd10"),
    ]
    measurements_df = measurements(spark, rows)
    weekly_df = charts.build_weekday_hour_profile(pivot_slot_measures(measurements_df))
    assert collect_sorted(
        weekly_df, "day_label", "day_short", "hour_label", "slot_count", "pm10_mean"
    ) == [
        ("1 - Mon", "      Mon", "05:00", 3, 15.0),
        ("6 - Sat", " Sat", "23:00", 1, None),
    ]
    monthly_df = charts.build_monthly_profile(measurements_df)
    assert collect_sorted(monthly_df, "month_label", *monthly_df.columns[-6:]) == [
        ("02 - February", "Winter", 1, 1, None, 350.0, 350.0),
        ("03 - March", "Spring", 3, 2, 15.0, 10.0, 20.0),
    ]


def test_pollen_season_spans_5_to_95_percent_of_annual_total(spark):
    counts = [0.0, 4.0, 1.0, 45.0, 45.0, None, 5.0]
    rows = [
        _pollen_reading(f"2025-04-0{n}", count)
        for n, count in enumerate(counts, start=1)
    ]
    rows.append(_pollen_reading("2025-04-02 12:00", 2.0))
    seasons_df = timeseries.compute_pollen_seasons(measurements(spark, rows))
    start, peak, end = (day(f"2025-04-0{n}") for n in (3, 4, 5))
    assert collect_sorted(seasons_df) == [
        (25, "birch", 2025, 5, 100.0, start, end, 45.0, peak)
    ]


def test_pollen_joins_city_weather_without_fanout(spark):
    city_by_station = {
        "air_quality:8": "A",
        "pollen:25": "A",
        "pollen:26": "A",
        "pollen:27": "B",
    }
    stations_df = building.register(spark, city_by_station | {"pollen:28": None})
    pollen_df = measurements(
        spark, [_pollen_reading(MONDAY, float(n), station=n) for n in (25, 26, 27, 28)]
    )
    slots_df = _create_slots_df(
        spark, {"temp": 3.0, "ws10": 1.0}, {"temp": 5.0, "ws10": 2.0}
    )
    assert collect_sorted(
        cities.join_pollen_with_weather(
            facts.pollen_fact(pollen_df), slots_df, stations_df
        )
    ) == [
        ("A", day(MONDAY), "birch", 26.0, 2, 2, 5.0, 1.5, None),
        ("B", day(MONDAY), "birch", 27.0, 1, 0, None, None, None),
    ]


def test_city_ranking_uses_complete_days_and_breaks_ties_by_name(spark):
    city_by_station = {1: "B", 2: "A", 3: "A", 4: "C", 5: "D"}
    pm10_by_station = {1: 20.0, 2: 10.0, 3: 30.0, 4: 5.0, 5: 99.0}
    rows = [
        make_reading(time, pm10_by_station[n], station=n)
        for n in pm10_by_station
        for time in hourly_timestamps(MONDAY)
    ]
    stations_df = building.register(
        spark, {f"air_quality:{n}": city for n, city in city_by_station.items()}
    )
    ranking_df = cities.rank_cities_by_daily_pm10(
        measurements(spark, rows[:-1]), stations_df, top=2
    )
    assert collect_sorted(ranking_df.drop("observed_date")) == [
        ("A", 1, 2, 20.0),
        ("B", 2, 1, 20.0),
    ]


def test_station_agreement_compares_against_leave_one_out_mean(spark):
    values_by_station = {1: [1.0, 3.0], 2: [2.0, 6.0], 3: [4.0, 4.0, 9.0]}
    times = hourly_timestamps(MONDAY)
    rows = [
        make_reading(t, x, station=n)
        for n in values_by_station
        for t, x in zip(times, values_by_station[n])
    ]
    stations_df = building.register(
        spark, {f"air_quality:{n}": "A" for n in values_by_station}
    )
    agreement_df = cities.compute_station_agreement(
        measurements(spark, rows), stations_df, min_readings=2
    )
    assert collect_sorted(agreement_df.drop("city_name", "indicator_code")) == [
        (1, 2, 1.0, -2.0, 2.0),
        (2, 2, 1.0, 1.0, 1.5),
        (3, 2, None, 1.0, 1.5),
    ]


def test_external_csv_is_enriched_with_city_measurements(spark, tmp_path):
    (tmp_path / "figures.csv").write_text('city,people\n"Port, North",120\n007,30\n')
    measurements_df = measurements(
        spark, [make_reading(MONDAY, 4.0), make_reading(MONDAY, 9.0, "co")]
    )
    stations_df = building.register(spark, {"air_quality:8": "Port, North"})
    enriched_df = enrich_city_figures(
        str(tmp_path / "figures.csv"), measurements_df, stations_df
    )
    assert collect_sorted(enriched_df) == [
        ("007", 30, 0, None),
        ("Port, North", 120, 2, 4.0),
    ]


def test_source_health_counts_failures_since_last_success(spark):
    audit_df = _create_audit_df(
        spark, *[(s, MONDAY, MONDAY) for s in ("failed", "success", "failed", "failed")]
    )
    watermark_rows = [("legacy_incremental:air_quality_station_8", day(MONDAY), NOW)]
    measurements_df = measurements(
        spark, [make_reading(MONDAY), make_reading("2026-03-11", None)]
    )
    sources_df = building.feed(spark, []).registry(
        ["air_quality_station_8", "pollen_station_25"]
    )
    watermarks_df = make_df(spark, schemas.WATERMARKS, watermark_rows)
    health_df = status.compute_source_health(
        sources_df, watermarks_df, audit_df, measurements_df, TODAY
    )
    succeeded_at = NOW + timedelta(hours=1)
    assert collect_sorted(health_df) == [
        (
            "air_quality_station_8",
            day(MONDAY),
            2,
            4,
            3,
            "failed",
            succeeded_at,
            2,
            at(MONDAY),
        ),
        ("pollen_station_25", None, None, 0, 0, None, None, 0, None),
    ]


def test_unloaded_ranges_exclude_only_successful_runs_and_blocked_dates(spark):
    audit_df = _create_audit_df(
        spark,
        ("success", "2025-10-01", "2025-10-22"),
        ("success", "2025-10-05", "2025-10-06"),
        ("failed", "2025-10-23", "2025-10-31"),
    )
    sources_df = building.feed(spark, []).registry(["air_quality_station_8"])
    requested_ranges_df = date_ranges.with_date_range(
        sources_df, day("2025-10-03"), day("2025-10-28")
    )
    assert collect_sorted(
        date_ranges.find_unloaded_ranges(requested_ranges_df, audit_df).drop(
            "source_key"
        )
    ) == [
        (day("2025-10-23"), day("2025-10-25"), 3),
        (day("2025-10-27"), day("2025-10-28"), 2),
    ]


def test_catalog_drift_classifies_indicators_as_listed_stored_or_both(spark):
    schema = (
        "source_type string, station_id long, api_type string, indicator_ids string"
    )
    sources_df = make_df(
        spark, schema, [("air_quality", 8, "INDICATOR", "21,77,21,4,999")]
    )
    rows = [
        make_reading(MONDAY),
        make_reading(MONDAY, None, "hum"),
        make_reading(MONDAY, station=9),
    ]
    drift_df = status.detect_catalog_drift(
        sources_df, building.indicators(spark), measurements(spark, rows)
    )
    assert collect_sorted(
        drift_df, "indicator_code", "listed_ids", "stored_rows", "state"
    ) == [
        ("co", 1, 0, "listed_only"),
        ("hum", 0, 1, "stored_only"),
        ("pm10", 2, 1, "both"),
    ]


def test_reload_revisions_and_legacy_reconciliation_compare_row_by_row(spark):
    times = hourly_timestamps(MONDAY)
    old = [make_reading(t, x) for t, x in zip(times, [None, 1.0, 1.0, None, 1.0, 7.0])]
    new = [make_reading(t, x) for t, x in zip(times, [2.0, None, 3.5, None])]
    new += [
        make_reading(times[4], 1.0, source_row_hash="1,0"),
        make_reading(times[4], 0.5, occurrence=2),
    ]
    old = measurements(spark, old)
    new = measurements(spark, new)
    assert collect_sorted(
        status.count_reload_revisions(new, old).drop(*schemas.SERIES_KEY)
    ) == [(1, 1, 1, 1, 1, 1)]
    reconciliation_df = flat.reconcile_legacy_table(old, new)
    assert collect_sorted(reconciliation_df.drop(*schemas.SERIES_KEY)) == [
        (1, 0, 2, 3, 2.5, 1)
    ]


def test_limit_report_uses_hourly_daily_and_max_eight_hour_means(spark):
    times = hourly_timestamps("2025-12-31", 2)
    rows = [
        make_reading(times[0], 190.0, "no2"),
        make_reading(times[0], 210.0, "no2", occurrence=2),
    ]
    rows += [make_reading(times[1], 202.0, "no2"), make_reading(times[2], NAN, "no2")]
    rows += [make_reading(time, 60.0) for time in times[6:41]]
    rows += [
        make_reading(time, 100.0 + 240 * (time == times[23]), "o3")
        for time in times[18:42]
    ]
    assert collect_sorted(
        limits.build_annual_limit_report(measurements(spark, rows)).drop("station_id")
    ) == [
        ("no2", 2025, 2, 201.0, 2, 202.0, 1),
        ("o3", 2025, 6, 140.0, 0, None, 0),
        ("o3", 2026, 18, 100.0, 1, 940 / 7, 1),
        ("pm10", 2025, 18, 60.0, 1, 60.0, 1),
        ("pm10", 2026, 17, 60.0, 0, None, 0),
    ]
