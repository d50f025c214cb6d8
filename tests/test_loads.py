from __future__ import annotations

import io
import json
import re
from dataclasses import asdict, replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from aeromart import schemas
from aeromart.plans.bootstrap import bootstrap
from aeromart.plans.deliveries import upsert_deliveries
from aeromart.plans.fetch import Fetcher, fetch_and_load
from aeromart.plans.flat import publish_flat_views, refresh_hours
from aeromart.plans.load import load_range
from aeromart.plans.status import get_warehouse_status
from aeromart.plans.wide import load_wide
from aeromart.sinks.warehouse import Warehouse
from aeromart.sources import landing
from aeromart.sources.service import RetryPolicy, HttpService
from tests import building, made_up_service
from tests.building import (
    AIR_IDS,
    NOW,
    POLLEN_IDS,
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
from tests.comparing import assert_same_rows
from tests.watching import jobs_run

FIRST, LAST = "2026-03-10", "2026-03-12"


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Load three complete days for one air and one pollen station, plus a run with 12 errors."""
    timestamps = hourly_timestamps("2026-03-09", 5)
    air = [element(ts, indicator=n) for ts in timestamps for n in AIR_IDS]
    pollen = [
        element(ts, indicator=n, station=25)
        for ts in timestamps[::24]
        for n in POLLEN_IDS
    ]
    invalid = [
        element(timestamps[30], f"bad {n} " + "x" * 40, station=4) for n in range(12)
    ]
    feed = building.feed(
        spark,
        [
            payload(1, air, FIRST, LAST),
            payload(2, pollen, FIRST, LAST, station=25, kind="pollen"),
            payload(
                3, [element(timestamps[30], station=4)], station=4, batch_id="spoiled"
            ),
            payload(4, invalid, station=4, batch_id="spoiled"),
        ],
    )
    warehouse = Warehouse.at(spark, str(tmp_path_factory.mktemp("loaded")))
    load = load_range(
        warehouse, feed, day(FIRST), day(LAST), now=NOW, refresh_dimensions=True
    )
    return warehouse, load


def test_flat_views_have_expected_row_counts(spark, loaded):
    publish_flat_views(loaded[0], air_station_id=8, pollen_station_id=25)
    views = ("flat_measurements_long", "flat_air_quality_hourly", "flat_pollen_daily")
    assert [spark.table(view).count() for view in views] == [672, 72, 24]
    assert spark.table("flat_pollen_daily").first().dataset_scope == "station_25_only"


def test_failed_run_reports_error_count_and_first_eight_errors(loaded):
    warehouse, load = loaded
    [(message,)] = collect_sorted(
        load.run_summaries.filter("status = 'failed'"), "message"
    )
    assert (
        message.startswith("12 error(s)")
        and "bad 7" in message
        and "bad 8" not in message
    )
    audit_df = warehouse.audit.read().filter("status = 'failed'")
    assert set(collect_sorted(audit_df, "rows_read", "message")) == {(0, message[:500])}


def test_summary_accounts_for_all_rows_read(loaded):
    columns = [
        "source_key",
        "failed_runs",
        "rows_read",
        "trimmed_from_padding",
        "rows_upserted",
    ]
    assert collect_sorted(loaded[1].summary(), *columns) == [
        ("air_quality_station_4", 1, 0, 0, 0),
        ("air_quality_station_8", 0, 1080, 432, 648),
        ("pollen_station_25", 0, 40, 16, 24),
    ]


def test_totals_match_summary_without_extra_spark_jobs(spark, loaded):
    warehouse, load = loaded
    with jobs_run(spark) as jobs:
        totals = asdict(load.totals())
    assert jobs == [] and totals.pop("findings") == load.findings().count() == 12
    assert [tuple(totals.values())] == collect_sorted(
        load.summary().agg(*map(F.sum, totals))
    )
    assert sorted(load.staged.partitions) == sorted(
        warehouse.measurements.snapshot().folders
    )


def test_reload_leaves_readings_unchanged_and_appends_audit_rows(loaded):
    warehouse, load = loaded
    readings_df = warehouse.measurements.read()
    audit_df = warehouse.audit.read()
    load.store(NOW)
    assert_same_rows(warehouse.measurements.read(), readings_df)
    assert audit_df.exceptAll(warehouse.audit.read()).isEmpty()
    assert (
        len(set(collect_sorted(warehouse.audit.read(), "ingestion_audit_id")))
        == audit_df.count() + 3
    )
    actions_df = refresh_hours(warehouse.flat_hours, readings_df)
    assert set(collect_sorted(actions_df, "action")) == {("unchanged",)}


def test_status_report_is_single_json_document(loaded):
    out = io.StringIO()
    get_warehouse_status(loaded[0], indicator_limit=2, audit_limit=1).print_json(out)
    report = json.loads(out.getvalue())
    assert report["warning"] is None and report["watermarks"] == []
    assert report["totals"][0]["row_count"] == 672 and len(report["recent_runs"]) == 1
    assert [source["station_id"] for source in report["sources"]] == [8, 25]
    assert [row["indicator_code"] for row in report["indicator_completeness"]] == [
        "co",
        "no2",
    ]


def test_status_warns_on_empty_warehouse(warehouse):
    assert "no table" in get_warehouse_status(warehouse).warning
    with pytest.raises(ValueError, match="at least 1"):
        get_warehouse_status(warehouse, audit_limit=0)


def test_dry_run_reports_warnings_without_writing(spark, warehouse):
    timestamps = [
        *hourly_timestamps("2025-10-25", 2),
        at("2025-10-27 05:00"),
        at("2025-11-05"),
    ]
    response = payload(
        1, [element(ts) for ts in timestamps], "2025-10-25", "2025-10-27"
    )
    feed = building.feed(spark, [response])
    load = load_range(warehouse, feed, day("2025-01-01"), TODAY, dry_run=True)

    assert collect_sorted(load.profile()) == [
        ("air_quality_station_8", "pm10", 25, 25, 50, 1, 0)
    ]
    [(message,)] = collect_sorted(load.run_summaries, "message")
    blocked_msg, range_msg, gap_msg = message.split(" | ")
    assert (
        "2025-10-26" in blocked_msg
        and range_msg.startswith("1 row")
        and "missing_end" in gap_msg
    )
    assert not Path(warehouse.measurements.path).parents[1].exists()


def test_invalid_arguments_raise_before_creating_tables(spark, warehouse):
    feed = building.feed(spark, [])
    with pytest.raises(ValueError, match="before it starts"):
        load_range(warehouse, feed, day(LAST), day(FIRST))
    with pytest.raises(ValueError, match="no source"):
        load_range(
            warehouse,
            feed,
            day(FIRST),
            day(LAST),
            source_keys=["air_quality_station_1"],
        )
    with pytest.raises(ValueError, match="load mode"):
        load_wide(warehouse, feed.payloads, feed.stations, "append")
    assert not warehouse.existing_tables()


def test_invalid_deliveries_are_quarantined_once(spark, warehouse):
    ts = "2026-03-10 01:00"
    earlier = NOW - timedelta(hours=1)
    rows = [
        make_reading(ts, 1.0, row_id=3, received_at=earlier),
        make_reading(ts, 2.0, row_id=1, received_at=NOW),
        make_reading(ts, None, row_id=2, received_at=NOW, local_hour_occurrence=None),
        *[make_reading(ts, 4.0, row_id=4, received_at=NOW, indicator_name=None)] * 2,
    ]
    for _ in range(2):
        assert (
            upsert_deliveries(
                warehouse, make_df(spark, schemas.INCOMING_ROWS, rows), now=NOW
            )
            == 1
        )
    assert collect_sorted(
        warehouse.measurements.read(), "value_numeric", "extracted_at"
    ) == [(None, NOW)]
    assert collect_sorted(warehouse.rejected_rows.read(), "message") == [
        ("row 4 lacks indicator_name",)
    ]


def test_bootstrap_migrates_legacy_schemas_idempotently(spark, warehouse):
    first = at("2026-03-10 01:00")
    second = at("2026-03-10 02:00")
    legacy_audit_df = make_df(spark, "ingestion_audit_id long, rows_read int", [(1, 5)])
    legacy_hour = {"observed_at": first, "month_name": "March  ", "iso_week_number": 99}
    for df, table in [
        (measurements(spark, [make_reading(first, None)]), warehouse.measurements),
        (
            make_df(
                spark,
                schemas.LEGACY_MEASUREMENTS,
                [make_reading(first, 1.0), make_reading(second, 2.0)],
            ),
            warehouse.measurements,
        ),
        (legacy_audit_df, warehouse.audit),
        (make_df(spark, schemas.LEGACY_HOURS, [legacy_hour]), warehouse.flat_hours),
    ]:
        df.write.parquet(table.path, mode="append")
    bootstrap(warehouse)
    bootstrap(warehouse)

    stored_df = warehouse.measurements.read()
    assert collect_sorted(stored_df, "local_hour_occurrence", "value_numeric") == [
        (1, None),
        (1, 2.0),
    ]
    assert collect_sorted(warehouse.audit.read(), "rows_read", "source_key") == [
        (5, None)
    ]
    hours = collect_sorted(
        warehouse.flat_hours.read(), "month_name", "day_short", "iso_week_number"
    )
    assert hours == [("March", "     Tue", 99)]
    assert warehouse.watermarks.exists() and warehouse.watermarks.read().isEmpty()
    assert {
        table.snapshot().version for table in warehouse.existing_tables().values()
    } == {1}


def test_all_findings_are_written_to_reported_path(spark, warehouse):
    elements = [element(ts) for ts in [*hourly_timestamps(FIRST)[:5], at("2026-01-01")]]
    responses = [payload(1, ["no data"] * 30, station=4), payload(2, elements)]
    feed = building.feed(spark, responses, (77, "pollen"))
    load = load_range(warehouse, feed, day("2025-10-01"), TODAY)
    counts_df = warehouse.load_findings.read().groupBy("source_key", "kind").count()
    assert collect_sorted(counts_df) == [
        ("air_quality_station_4", "not_an_object", 30),
        ("air_quality_station_8", "blocked_date", 1),
        ("air_quality_station_8", "missing_end", 1),
        ("air_quality_station_8", "outside_fetch_range", 1),
        ("pollen_station_77", "station_not_found", 1),
    ]
    assert set(collect_sorted(load.summary(), "findings_path")) == {
        (warehouse.load_findings.path,)
    }


def test_write_failure_is_audited_and_reraised(spark, warehouse, monkeypatch):
    def make_failing_write(error):
        def write(*_, **__):
            raise error

        return write

    feed = building.feed(spark, [payload(1, [element(f"{FIRST} 01:00:00")])])
    load = load_range(warehouse, feed, day(FIRST), TODAY, dry_run=True)
    monkeypatch.setattr(
        warehouse.measurements, "upsert", make_failing_write(OSError("disk full " * 99))
    )
    with pytest.raises(OSError, match="disk full"):
        load.store(NOW)
    [(status, rows_read, message)] = collect_sorted(
        warehouse.audit.read(), "status", "rows_read", "message"
    )
    assert (status, rows_read, len(message)) == (
        "failed",
        0,
        500,
    ) and "disk full" in message

    monkeypatch.setattr(
        warehouse.audit, "append", make_failing_write(RuntimeError("no audit either"))
    )
    with pytest.raises(OSError, match="disk full"):
        load.store(NOW)


def test_short_range_reads_only_overlapping_runs_in_full(spark, warehouse, tmp_path):
    responses = [
        payload(1, [element(f"{FIRST} 01:00:00")], batch_id="long"),
        payload(2, None, "2026-02-01", batch_id="long"),
        payload(3, [element(f"{FIRST} 01:00:00", station=4)], station=4),
        payload(4, None, "2025-01-01", station=4),
    ]
    landing.land_payloads(building.payloads(spark, responses), str(tmp_path))
    # Add a corrupt file so that any scan of this month's partition would fail.
    (tmp_path / "payloads" / "window_end_month=2025-01-01" / "damaged.json").write_text(
        "{"
    )
    feed = replace(building.feed(spark, []), landed_in=str(tmp_path))
    load = load_range(warehouse, feed, day(FIRST), day(FIRST), dry_run=True)
    run_statuses = collect_sorted(load.run_summaries, "batch_id", "status")
    assert run_statuses == [("batch-3", "success"), ("long", "failed")]


def test_lagging_source_does_not_scan_intervening_partitions(spark, tmp_path):
    start_dates = [f"2025-{month:02}-05" for month in range(3, 13)]
    responses = [
        payload(n, [], start, station=4)
        for n, start in enumerate([*start_dates, FIRST])
    ]
    landing.land_payloads(building.payloads(spark, responses), str(tmp_path))
    # A run's remaining payloads may arrive late and land in a different month partition.
    for n, start in ((20, FIRST), (21, "2026-01-31")):
        late_df = building.payloads(spark, [payload(n, [], start, batch_id="late")])
        landing.land_payloads(late_df, str(tmp_path))

    station_ranges = [(4, "2025-03-01", "2025-03-31"), (8, FIRST, LAST)]
    ranges_df = make_df(
        spark,
        "source_type string, station_id long, from_date date, to_date date",
        [
            ("air_quality", station, day(start), day(end))
            for station, start, end in station_ranges
        ],
    )
    due_df = replace(building.feed(spark, []), landed_in=str(tmp_path)).due_payloads(
        ranges_df
    )
    assert collect_sorted(due_df, "payload_id") == [(0,), (20,), (21,)]
    for df in (due_df, landing.read_headers(spark, str(tmp_path), ranges_df)):
        scanned_months = set(re.findall(r"month=(\d+-\d+)", " ".join(df.inputFiles())))
        assert scanned_months == {"2025-03", "2026-01", "2026-03"}


def test_fetch_and_load_end_to_end(spark, warehouse, tmp_path):
    service = HttpService(made_up_service.BASE_URL, open_url=made_up_service.open_url)
    fetcher = Fetcher(
        service, str(tmp_path / "landing"), RetryPolicy(attempts=1), connections=2
    )
    settings_df = make_df(
        spark, schemas.SOURCE_SETTINGS, [(4, "air_quality"), (25, "pollen")]
    )
    batch, _ = fetch_and_load(
        warehouse, fetcher, settings_df, day("2026-03-01"), day(LAST), now=NOW
    )

    columns = "source_key", "status", "split_events", "rows_read", "records_upserted"
    assert collect_sorted(warehouse.audit.read(), *columns) == [
        ("air_quality_station_4", "failed", 0, 0, 0),
        ("pollen_station_25", "success", 1, 14 * 8, 12 * 8),
    ]
    assert collect_sorted(batch.source_totals(), "windows_requested") == [(1,), (3,)]
    assert warehouse.measurements.read().count() == 12 * 8
