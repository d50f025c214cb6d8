"""A load reads every landing partition that contains its runs and prunes the rest."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from aeromart import schemas
from aeromart.plans.load import load_range
from aeromart.sources import landing
from aeromart.sources.feed import Feed
from tests import building
from tests.building import day, element, make_df, payload, collect_sorted
from tests.watching import unreadable


def _land(spark, landing_dir, responses, **options) -> set[Path]:
    """Write responses to the landing directory and return the new JSON files."""
    files_before = set(landing_dir.rglob("*.json"))
    landing.land_payloads(
        building.payloads(spark, responses), str(landing_dir), **options
    )
    return set(landing_dir.rglob("*.json")) - files_before


def _feed(spark, landing_dir):
    return replace(building.feed(spark, []), landed_in=str(landing_dir))


def _make_range_df(spark, station_id, from_date, to_date):
    schema = "source_type string, station_id long, from_date date, to_date date"
    return make_df(
        spark, schema, [("air_quality", station_id, day(from_date), day(to_date))]
    )


def _read_due_payloads(spark, landing_dir, station_id, from_date, to_date):
    return _feed(spark, landing_dir).due_payloads(
        _make_range_df(spark, station_id, from_date, to_date)
    )


def test_current_day_load_skips_earlier_files_in_same_month(spark, warehouse, tmp_path):
    earlier_files = _land(
        spark, tmp_path, [payload(1, [], "2026-03-01"), payload(2, [], "2026-03-09")]
    )
    assert len(earlier_files) == 1
    for hour in (3, 4):
        _land(spark, tmp_path, [payload(hour, [element(f"2026-03-10 0{hour}:00:00")])])
    with unreadable(earlier_files):
        load_range(
            warehouse, _feed(spark, tmp_path), day("2026-03-10"), day("2026-03-10")
        )
    assert warehouse.measurements.read().count() == 2


def test_dynamic_partition_pruning_reads_one_bucket_for_single_source(
    spark, tmp_path, capsys
):
    responses = [payload(n, [], station=n, batch_id="all") for n in range(64)]
    files = _land(spark, tmp_path, responses, per_shelf=8)
    other_files = {file for file in files if '"station_id":8,' not in file.read_text()}
    assert (len(files), len(other_files)) == (8, 7)
    due_df = _read_due_payloads(spark, tmp_path, 8, "2026-03-01", "2026-03-31")
    due_df.explain()
    assert "dynamicpruningexpression(shelf" in capsys.readouterr().out
    with unreadable(other_files):
        assert collect_sorted(due_df, "payload_id", "body") == [(8, "[]")]


def test_landing_feed_lists_only_requested_months(spark, tmp_path, monkeypatch):
    _land(spark, tmp_path, [payload(1, [], "2025-01-01"), payload(2, [])])
    for name, schema in landing.CATALOG_SCHEMAS.items():
        landing.land_catalog(make_df(spark, schema, []), str(tmp_path), name)
    listed_paths = []
    original_load = DataFrameReader.load

    def spy_load(reader, paths, *args, **options):
        listed_paths.extend(paths)
        return original_load(reader, paths, *args, **options)

    monkeypatch.setattr(DataFrameReader, "load", spy_load)
    feed = Feed.from_landing(make_df(spark, schemas.SOURCE_SETTINGS, []), str(tmp_path))
    assert (
        feed.due_payloads(_make_range_df(spark, 8, "2026-03-10", "2026-03-10")).count()
        == 1
    )
    assert listed_paths and all("month=2026-03" in path for path in listed_paths)
    assert collect_sorted(feed.all_payloads(), "payload_id") == [(1,), (2,)]


def test_hourly_landing_and_load_skip_earlier_month_indexes(spark, tmp_path):
    _land(spark, tmp_path, [payload(1, [], "2025-01-01", "2025-03-31")])
    with unreadable(set(tmp_path.rglob("*.parquet"))):
        _land(spark, tmp_path, [payload(2, [])], new_batches=True)
        assert collect_sorted(
            _read_due_payloads(spark, tmp_path, 8, "2026-03-10", "2026-03-10"),
            "payload_id",
        ) == [(2,)]
    assert collect_sorted(
        _read_due_payloads(spark, tmp_path, 8, "2025-02-10", "2025-02-10"), "payload_id"
    ) == [(1,)]


def test_run_spanning_multiple_partitions_is_read_in_full(spark, tmp_path):
    for n, start_date in enumerate(["2026-02-27", "2026-03-02", "2026-03-10"]):
        _land(
            spark,
            tmp_path,
            [
                payload(n, [], start_date, batch_id="long"),
                payload(n + 5, [], start_date),
            ],
        )
    due_df = _read_due_payloads(spark, tmp_path, 8, "2026-03-10", "2026-03-10")
    assert collect_sorted(due_df, "payload_id") == [(0,), (1,), (2,), (7,)]
    due_df = _read_due_payloads(spark, tmp_path, 8, "2026-02-27", "2026-02-27")
    assert collect_sorted(due_df, "payload_id") == [(0,), (1,), (2,), (5,)]
    assert _read_due_payloads(spark, tmp_path, 8, "2024-01-01", "2024-01-31").isEmpty()


def test_batch_and_streaming_reads_find_files_without_index_or_subpartition(
    spark, tmp_path
):
    month_dir = tmp_path / "payloads" / "window_end_month=2026-03-01"
    for n, path in enumerate([month_dir, month_dir / "shelf=2026-03-11_0"]):
        building.payloads(spark, [payload(n, [], fetched_at=None)]).write.json(
            str(path), "append"
        )
    assert (
        _read_due_payloads(spark, tmp_path, 8, "2026-03-10", "2026-03-10").count() == 2
    )

    _land(spark, tmp_path, [payload(2, [])])
    due_df = _read_due_payloads(spark, tmp_path, 8, "2026-03-10", "2026-03-10")
    writer = landing.stream_payloads(spark, str(tmp_path)).writeStream.trigger(
        availableNow=True
    )
    writer = writer.option("checkpointLocation", str(tmp_path / "progress"))
    writer.start(format="memory", queryName="shelved_or_not").awaitTermination()
    for df in (
        due_df,
        landing.read_payloads(spark, str(tmp_path)),
        spark.table("shelved_or_not"),
    ):
        assert collect_sorted(df, "payload_id") == [(0,), (1,), (2,)]


def test_landing_interrupted_after_index_write_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise OSError("stopped")

    _land(spark, tmp_path, [])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(DataFrameWriter, "json", fail_write)
        _land(spark, tmp_path, [payload(1, [])])
    assert _read_due_payloads(spark, tmp_path, 8, "2026-03-10", "2026-03-10").isEmpty()

    _land(spark, tmp_path, [payload(1, []), payload(2, [], "2026-03-12")])
    assert collect_sorted(
        _read_due_payloads(spark, tmp_path, 8, "2026-03-10", "2026-03-10"), "payload_id"
    ) == [(1,)]
