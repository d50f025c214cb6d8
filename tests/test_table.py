from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from aeromart import schemas
from aeromart.files import Folder
from aeromart.plans.maintenance import (
    count_data_files,
    maintain,
    find_fragmented_partitions,
    unused_folders,
)
from aeromart.runtime import materialized, create_scratch_folder
from aeromart.sinks.findings import report_findings
from aeromart.sinks.table import Step, Table
from aeromart.sinks.warehouse import Warehouse
from tests.building import at, day, make_df, measurements, make_reading, collect_sorted

FEBRUARY = "2026-02-28 23:00"
MARCH = "2026-03-01 00:00"


@pytest.fixture
def table(spark, warehouse):
    rows = [
        make_reading(FEBRUARY, 1.0),
        make_reading(MARCH, 2.0),
        make_reading(MARCH, 3.0, occurrence=2),
    ]
    warehouse.measurements.replace(measurements(spark, rows))
    return warehouse.measurements


def _sorted_values(df):
    sorted_rows = collect_sorted(
        df, "observed_at", "local_hour_occurrence", "value_numeric"
    )
    return [value for *_, value in sorted_rows]


def test_upsert_rewrites_only_affected_partitions_without_deleting(spark, table):
    previous_snapshot = table.snapshot()
    previous_df = table.read()
    table.upsert(
        measurements(
            spark, [make_reading(MARCH, None), make_reading("2026-04-01", 4.0)]
        )
    )

    assert _sorted_values(table.read()) == [1.0, None, 3.0, 4.0]
    assert _sorted_values(previous_df) == [1.0, 2.0, 3.0]
    february, march = sorted(previous_snapshot.folders)
    assert table.snapshot().written_after(previous_snapshot.version) == [
        march,
        f"2026-04-01{march[10:]}",
    ]
    assert table.snapshot().folders[february] == previous_snapshot.folders[february]
    superseded_path = f"{table.path}/data/{previous_snapshot.folders[march][0]}"
    assert collect_sorted(unused_folders(table), "path") == [(superseded_path,)]


def test_upsert_rejects_rows_outside_specified_partitions(spark, table):
    february, _ = sorted(table.snapshot().folders)
    with pytest.raises(ValueError, match="was not named"):
        table.upsert(
            measurements(spark, [make_reading(MARCH, 9.0)]), partitions=[february]
        )
    assert _sorted_values(table.read()) == [1.0, 2.0, 3.0]


def test_upsert_of_empty_batch_is_noop(spark, table):
    previous_snapshot = table.snapshot()
    table.upsert(measurements(spark, []))
    assert table.snapshot() == previous_snapshot


def test_task_failure_during_write_preserves_existing_rows(spark, table):
    failing_expr = F.when(
        F.col("value_numeric") == 3, F.raise_error("stopped")
    ).otherwise(0.0)
    for write in (table.upsert, table.replace, table.append):
        with pytest.raises(PySparkException, match="stopped"):
            write(table.read().withColumn("value_numeric", failing_expr))
    assert _sorted_values(table.read()) == [1.0, 2.0, 3.0]


def test_interruption_before_commit_preserves_rows_and_retry_succeeds(
    spark, table, monkeypatch
):
    def interrupt_publish(*_):
        raise InterruptedError

    batch_df = measurements(spark, [make_reading(MARCH, 9.0)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish", interrupt_publish)
        table.upsert(batch_df)
    assert _sorted_values(table.read()) == [1.0, 2.0, 3.0]
    table.upsert(batch_df)
    assert _sorted_values(table.read()) == [1.0, 9.0, 3.0]


def test_concurrent_write_with_stale_snapshot_fails_without_overwriting(
    spark, table, monkeypatch
):
    stale_snapshot = table.snapshot()
    table.upsert(measurements(spark, [make_reading(MARCH, 8.0)]))
    with monkeypatch.context() as patch, pytest.raises(FileExistsError):
        patch.setattr(table, "snapshot", lambda: stale_snapshot)
        table.upsert(measurements(spark, [make_reading(MARCH, 9.0, occurrence=2)]))
    assert _sorted_values(table.read()) == [1.0, 8.0, 3.0]


def test_versioned_upsert_keeps_latest_row(spark, tmp_path):
    table = Table(spark, str(tmp_path), key=["id"])
    schema = "id int, version int, text string"
    table.upsert(
        make_df(spark, schema, [(1, 5, "new"), (2, 5, "old")]), version=["version"]
    )
    table.upsert(
        make_df(spark, schema, [(1, 4, "old"), (2, 6, None)]), version=["version"]
    )
    assert collect_sorted(table.read()) == [(1, 5, "new"), (2, 6, None)]


def test_append_keeps_existing_files_and_compaction_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for version in range(1, 6):
        previous_folders = table.snapshot().used_folders()
        table.append(spark.range(version, version + 1, numPartitions=1))
        assert previous_folders < table.snapshot().used_folders()

    [first_report], [second_report] = (
        maintain({"log": table}, timedelta(0)) for _ in range(2)
    )
    assert (
        first_report.files_before,
        first_report.files_after,
        first_report.superseded_files,
    ) == (5, 1, 0)
    assert (second_report.merged_partitions, table.snapshot().version) == (0, 6)
    assert collect_sorted(table.read()) == [(row_id,) for row_id in range(1, 6)]


def test_file_stats_avoid_per_folder_listing_calls(spark, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path / "a log"))
    for row_count in (0, 1, 2):
        table.append(spark.range(row_count, numPartitions=1))
    accessed_paths = []
    original_child = table.folder._child
    monkeypatch.setattr(
        table.folder,
        "_child",
        lambda name: accessed_paths.append(name) or original_child(name),
    )

    assert count_data_files(table) == (3, 0)
    assert (
        find_fragmented_partitions(table) == ["all"] and unused_folders(table).isEmpty()
    )
    assert not [name for name in accessed_paths if name.startswith("data/")]
    table.rewrite(["all"])
    assert count_data_files(table) == (4, 3)


def test_storage_stays_bounded_over_many_upserts(spark, table):
    for hour in range(1, 7):
        table.upsert(measurements(spark, [make_reading(f"2026-03-01 0{hour}:00")]))
        assert (
            table.free(timedelta(1))
            == collect_sorted(unused_folders(table, timedelta(1)))
            == []
        )
        assert len(table.free(timedelta(0))) == 1
        assert count_data_files(table) == (2, 0)
    assert table.read().count() == 9 and len(table.folder.names_in("data")) == 2


def test_unused_folders_from_previous_run_are_listed_but_not_deleted(
    spark, table, tmp_path
):
    reopened_table = Warehouse.at(spark, str(tmp_path / "warehouse")).measurements
    reopened_table.upsert(measurements(spark, [make_reading(MARCH, 9.0)]))
    assert reopened_table.free(timedelta(0)) == []
    assert [
        Path(folder).is_dir()
        for folder, _ in collect_sorted(unused_folders(reopened_table))
    ] == [True]


def test_maintenance_logs_superseded_files_retained_from_previous_runs(
    spark, tmp_path, caplog
):
    for row_id in range(3):
        Table(spark, str(tmp_path)).append(
            spark.range(row_id, row_id + 1, numPartitions=1)
        )
    reopened_table = Table(spark, str(tmp_path))
    [report] = maintain({"log": reopened_table}, timedelta(0))
    assert (report.files_before, report.files_after, report.superseded_files) == (
        3,
        4,
        3,
    )
    assert "log keeps 3 superseded file(s)" in caplog.text
    assert unused_folders(reopened_table).count() == 3 and collect_sorted(
        reopened_table.read()
    ) == [(0,), (1,), (2,)]


def test_append_is_idempotent_per_step_despite_intervening_writes(spark, tmp_path):
    def append_row(row_id: int, step: Step | None) -> None:
        Table(spark, str(tmp_path)).append(
            spark.range(row_id, row_id + 1, numPartitions=1), step
        )

    append_row(1, Step("stream", "batch 0"))
    append_row(2, None)
    append_row(3, Step("other stream", "batch 0"))
    Table(spark, str(tmp_path)).rewrite(["all"])
    append_row(-1, Step("stream", "batch 0"))
    append_row(4, Step("stream", "batch 1"))
    assert collect_sorted(Table(spark, str(tmp_path)).read()) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_read_dates_prunes_daily_partitions(spark, tmp_path):
    table = Warehouse.at(spark, str(tmp_path)).measurements
    table.replace(
        measurements(spark, [make_reading(f"2026-03-0{n} 12:00") for n in (1, 2, 3)])
    )
    second_day_df = table.read_dates(day("2026-03-02"), day("2026-03-02"))
    assert collect_sorted(second_day_df, "observed_at") == [(at("2026-03-02 12:00"),)]
    assert len(second_day_df.inputFiles()) == 1
    with pytest.raises(ValueError, match="partitioned by day"):
        Warehouse.at(spark, str(tmp_path), period="month").measurements.read()


def test_missing_table_reads_as_empty_only_if_schema_is_known(warehouse):
    assert warehouse.audit.read().schema == schemas.INGESTION_AUDIT
    assert warehouse.audit.read().isEmpty() and not warehouse.audit.exists()
    with pytest.raises(FileNotFoundError):
        warehouse.star["dim_date"].read()


def test_materialized_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    checkpoint_root = Path(spark.conf.get("spark.checkpoint.dir"))
    sibling_dir = Path(create_scratch_folder(spark, "neighbour").path)
    with materialized(spark.range(3), "numbers") as numbers_df:
        assert numbers_df.count() == 3 and list(checkpoint_root.glob("numbers-*"))
    assert not list(checkpoint_root.glob("numbers-*"))
    assert sibling_dir.parent == checkpoint_root and sibling_dir.is_dir()


def test_report_findings_writes_all_findings_to_logged_path(spark, caplog):
    findings_df = spark.range(500, numPartitions=4).selectExpr(
        "concat('finding ', id) AS message"
    )
    report = report_findings(findings_df, "many")
    assert report.count == 500 and collect_sorted(
        spark.read.parquet(report.path)
    ) == collect_sorted(findings_df)
    assert f"many (500), all listed in {report.path}" in caplog.text
    assert report_findings(findings_df.limit(0), "none").path is None
    assert not list(Path(report.path).parent.glob("*-none-*"))
