"""Correction cost scales with the affected sources, in measurements and downstream tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aeromart import schemas
from aeromart.operators import status
from aeromart.plans import marts
from aeromart.plans.status import build_status_report, get_warehouse_status
from aeromart.plans.wide import UPDATE, load_wide
from aeromart.queries.workspace import reopen_warehouse
from aeromart.schemas import HOURLY_FACT
from aeromart.sinks.warehouse import Warehouse, choose_partition_layout
from tests import building
from tests.building import (
    at,
    element,
    make_df,
    measurements,
    payload,
    make_reading,
    collect_sorted,
)
from tests.comparing import assert_same_rows
from tests.watching import list_data_files, unreadable

FIRST = "2026-03-01 05:00"
SECOND = "2026-03-02 05:00"
STATIONS = range(1, 21)


@pytest.fixture
def network(spark, tmp_path):
    """Create a four-bucket warehouse with one reading per day for 20 stations over two days."""
    warehouse = Warehouse.at(spark, str(tmp_path), buckets=4)
    rows = [
        make_reading(time, None, station=n)
        for n in STATIONS
        for time in (FIRST, SECOND)
    ]
    warehouse.measurements.replace(measurements(spark, rows))
    return warehouse


def _folder(warehouse, row: dict) -> str:
    [partition] = warehouse.measurements.partitions_of(
        measurements(warehouse.spark, [row])
    )
    return "period_start={}/source_bucket={}/".format(*partition.split("/"))


def test_status_reads_only_changed_partitions_and_matches_full_scan(spark, network):
    def assert_matches_full_scan(readable_dirs: set[str], **options) -> None:
        files = list_data_files(network.measurements)
        with unreadable(
            {file for file in files if not any(d in str(file) for d in readable_dirs)}
        ):
            report = get_warehouse_status(
                reopen_warehouse(network), indicator_limit=None, **options
            )
        totals_df = status.series_totals(network.measurements.read())
        full_scan_report = build_status_report(
            totals_df, network.watermarks.read(), network.audit.read()
        )
        for name in ("totals", "sources", "indicator_completeness"):
            assert_same_rows(report.sections[name], full_scan_report.sections[name])

    initial_totals_df = get_warehouse_status(network).sections["totals"]
    changes = [
        make_reading(SECOND, 3.0),
        make_reading("2026-02-01"),
        make_reading(SECOND, None, "new"),
    ]
    network.measurements.upsert(measurements(spark, changes))
    changed_dirs = {_folder(network, row) for row in changes}
    snapshot = network.series_totals.snapshot()

    assert_matches_full_scan(changed_dirs, read_only=True)
    assert network.series_totals.snapshot() == snapshot
    assert_matches_full_scan(changed_dirs)
    assert_matches_full_scan(set())
    assert collect_sorted(initial_totals_df, "row_count", "null_value_rows") == [
        (40, 40)
    ]


def test_wide_update_rewrites_only_affected_bucket(spark, warehouse):
    rows = [{"station_id": n, "observed_at": at("2026-03-10 01:00")} for n in STATIONS]
    warehouse.wide_hours.replace(make_df(spark, schemas.WIDE_HOURS, rows))
    files_before = list_data_files(warehouse.wide_hours)
    payloads_df = building.payloads(
        spark, [payload(1, [element("2026-03-10 01:00:00", 7)])]
    )
    load_wide(warehouse, payloads_df, building.stations(spark), UPDATE)
    assert (
        len(files_before) > 8
        and len(list_data_files(warehouse.wide_hours) - files_before) == 1
    )
    assert collect_sorted(warehouse.wide_hours.read(), "pm10") == [(None,)] * 19 + [
        (7.0,)
    ]


def test_large_single_station_partition_is_written_by_multiple_tasks(spark, warehouse):
    codes_df = spark.range(40_000, numPartitions=8).select(
        F.md5(F.hex("id")).alias("indicator_code")
    )
    literals = {
        name: F.lit(value)
        for name, value in make_reading(FIRST).items()
        if "code" not in name
    }
    readings_df = codes_df.withColumns(
        literals | {"observed_at": F.lit(FIRST).cast("timestamp_ntz")}
    )
    spark.conf.set(
        conf_key := "spark.sql.adaptive.advisoryPartitionSizeInBytes", "300k"
    )
    try:
        warehouse.measurements.upsert(readings_df)
    finally:
        spark.conf.unset(conf_key)
    marts.refresh_marts(warehouse)
    for table in (warehouse.measurements, warehouse.star[HOURLY_FACT]):
        assert len(table.snapshot().folders) == 1 and len(list_data_files(table)) > 2


def test_partition_layout_is_fixed_at_warehouse_creation(spark, network, tmp_path):
    assert reopen_warehouse(network).star[HOURLY_FACT].partitioning.buckets == 4
    with pytest.raises(ValueError, match=r"day and 4 bucket\(s\)"):
        Warehouse.at(spark, str(tmp_path), buckets=8).measurements.read()
    with pytest.raises(ValueError, match="at least 1 bucket"):
        Warehouse.at(spark, str(tmp_path), buckets=0)
    layouts = [
        tuple(choose_partition_layout(size).values())
        for size in (10**7, 10**10, 10**11, 10**14)
    ]
    assert layouts == [("month", 1), ("month", 9), ("month", 16), ("day", 64)]
