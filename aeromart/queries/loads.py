"""Queries that run each load job end to end on a copy of the stored tables."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from dataclasses import asdict, replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from aeromart.functions.clock import observed_date, utc_date
from aeromart.functions.keys import source_key
from aeromart.functions.text import finite_or_null
from aeromart.operators.checks import union_with_label, union_all
from aeromart.operators.watermarks import BOOTSTRAP_DATE
from aeromart.plans import load, wide
from aeromart.plans.backfill import run_backfill
from aeromart.plans.backfill_progress import (
    BackfillCheckpoint,
    BackfillRequest,
    BackfillState,
)
from aeromart.plans.bootstrap import bootstrap
from aeromart.plans.deliveries import upsert_deliveries
from aeromart.plans.flat import publish_flat_views
from aeromart.plans.incremental import MEASUREMENTS_STORED, IncrementalJob
from aeromart.plans.maintenance import maintain
from aeromart.plans.quarantine import quarantine_readings
from aeromart.queries.catalogs import station_catalog
from aeromart.queries.workspace import (
    NOW,
    TODAY,
    read_new_audit_rows,
    read_station_seeds,
    reopen_warehouse,
    create_warehouse_and_feed,
    warehouse_copy,
)
from aeromart.runtime import run_concurrently, create_literal_df, materialize
from aeromart.schemas import HOURLY_FACT, POLLEN_FACT, SOURCE_COLUMNS
from aeromart.sinks.table import Table
from aeromart.sinks.warehouse import Warehouse
from aeromart.sources.extracts import read_extract

_RAW_TABLES = ("measurements", "ingestion_audit", "watermarks")
# The recovery drill interrupts a backfill after its third wave of chunks.
_DRILL_WAVE_CHUNKS = 23
_DRILL_STOP_AFTER_CHUNKS = 3 * _DRILL_WAVE_CHUNKS
_load_all_runs = partial(
    load.load_range, from_date=BOOTSTRAP_DATE, to_date=TODAY, now=NOW, all_runs=True
)


def load_range(spark: SparkSession, folder: str) -> DataFrame:
    """Load all landed history and return the measurement table."""
    return _load_history(
        spark, folder, "measurements", "ingestion_audit"
    ).measurements.read()


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Load all landed history and return the rows appended to the audit table."""
    warehouse = _load_history(spark, folder, "ingestion_audit")
    return read_new_audit_rows(warehouse, folder).drop("ingestion_audit_id")


def load_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Load all landed history and return the recorded errors and warnings."""
    return _load_history(spark, folder).load_findings.read().drop("created_at")


def flat_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run a load that also refreshes the flat dimensions, and return the flat hourly view."""
    warehouse, feed = create_warehouse_and_feed(
        spark, folder, "measurements", "ingestion_audit"
    )
    _write_legacy_files(spark, folder, "legacy_hours", warehouse.flat_hours)
    _load_all_runs(warehouse, feed, refresh_dimensions=True)
    return publish_flat_views(warehouse)["flat_air_quality_hourly"]


def dry_run_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the rows that loading all landed history would merge, per source and indicator."""
    return _dry_run(spark, folder).profile()


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-source counts for a dry-run load of all landed history."""
    return _dry_run(spark, folder).summary().drop("runs_with_warnings", "findings_path")


def incremental_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's date range, loaded row count, status and watermark after one hourly run."""
    return _create_incremental_job(spark, folder).run()


def incremental_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat the hourly run until every source is up to date or stops making progress."""
    return _create_incremental_job(spark, folder).catch_up()


def incremental_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Run a recovery drill: interrupt the hourly run after its load and restart it an hour later."""

    def interrupt_after_load(step: str) -> None:
        if step == MEASUREMENTS_STORED:
            raise InterruptedError(step)

    job = _create_incremental_job(spark, folder)
    restart_time = NOW + timedelta(hours=1)
    with suppress(InterruptedError):
        replace(job, on_step=interrupt_after_load).run()
    run_result = replace(job, now=restart_time).run()

    attempt_counts = (
        job.warehouse.measurements.read()
        .filter(F.col("extracted_at").isin(NOW, restart_time))
        .groupBy(source_key())
        .agg(
            F.count_if(F.col("extracted_at") == restart_time).alias("reloaded_rows"),
            F.count_if(F.col("extracted_at") == NOW).alias("leftover_rows"),
        )
    )
    facts = [
        job.warehouse.star[name].read().select(*SOURCE_COLUMNS)
        for name in (HOURLY_FACT, POLLEN_FACT)
    ]
    fact_counts = (
        union_all(facts).groupBy(source_key()).agg(F.count("*").alias("fact_rows"))
    )
    count_cols = ["reloaded_rows", "leftover_rows", "fact_rows"]
    return (
        run_result.join(attempt_counts, "source_key", "left")
        .join(fact_counts, "source_key", "left")
        .fillna(0, count_cols)
        .select(
            "source_key",
            "from_date",
            "status",
            "stored_rows",
            *count_cols,
            "watermark_date",
        )
    )


def gated_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return a strict hourly run's quality gate key checks, before and after quarantining invalid rows.

    Each check result includes the number of readings stored and watermarks changed so far.
    """
    job = replace(_create_incremental_job(spark, folder), strict=True)
    warehouse = job.warehouse
    initial_watermarks = read_extract(spark, folder, "watermarks")
    loaded_sources = job.load(job.plan(), whole_sources=True).filter(
        "has_work AND NOT load_failed"
    )

    def release_and_count_changes() -> Column:
        job.release(loaded_sources)
        stored_watermarks = warehouse.watermarks.read()
        changed_df = stored_watermarks.join(
            initial_watermarks, ["watermark_key", "watermark_date"], "left_anti"
        )
        return changed_df.agg(F.count("*")).scalar()

    first_change_count = release_and_count_changes()
    quarantine_readings(warehouse, NOW)
    change_count = F.when(F.col("gate_number") == 1, first_change_count).otherwise(
        release_and_count_changes()
    )
    check_cols = ["model", "check_kind", "subject", "failures", "passed"]
    return (
        warehouse.gate_verdicts.read()
        .filter("is_key_check")
        .select(
            "gate_number",
            *check_cols,
            "stored_rows",
            change_count.alias("watermarks_changed"),
        )
    )


def backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all history and return each source's chunk and row counts, status and watermark."""
    warehouse, feed = create_warehouse_and_feed(spark, folder, *_RAW_TABLES)
    inputs = warehouse, feed, read_station_seeds(spark, folder)
    return run_backfill(
        *inputs, BOOTSTRAP_DATE, TODAY, today=TODAY, now=NOW, all_runs=True
    )


def backfill_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Run a recovery drill: interrupt the backfill after 69 chunks and resume it an hour later.

    For each listed source and chunk, report which attempt completed it and how many stored rows
    came from each attempt.
    """

    def interrupt_at_chunk_limit(state: BackfillState) -> None:
        if state.finished_chunks == _DRILL_STOP_AFTER_CHUNKS:
            raise InterruptedError(state)

    warehouse, feed = create_warehouse_and_feed(spark, folder, *_RAW_TABLES)
    inputs = feed, read_station_seeds(spark, folder), BOOTSTRAP_DATE, TODAY
    options = {"today": TODAY, "wave_chunks": _DRILL_WAVE_CHUNKS, "all_runs": True}
    request = BackfillRequest(BOOTSTRAP_DATE, TODAY)
    resume_time = NOW + timedelta(hours=1)
    with suppress(InterruptedError):
        run_backfill(
            warehouse, *inputs, now=NOW, on_wave=interrupt_at_chunk_limit, **options
        )
    run_result = run_backfill(
        reopen_warehouse(warehouse), *inputs, now=resume_time, **options
    )

    def group_by_chunk(df: DataFrame, date_col: Column) -> GroupedData:
        chunk_start = request.bounds_of(request.chunk_of(date_col))[
            "chunk_start"
        ].alias("chunk_start")
        return df.filter(date_col.between(BOOTSTRAP_DATE, TODAY)).groupBy(
            source_key(), chunk_start
        )

    attempt_counts = group_by_chunk(warehouse.measurements.read(), observed_date()).agg(
        F.count_if(F.col("extracted_at") == NOW).alias("first_attempt_rows"),
        F.count_if(F.col("extracted_at") == resume_time).alias("second_attempt_rows"),
    )
    audit_by_chunk = group_by_chunk(
        read_new_audit_rows(warehouse, folder), utc_date(F.col("window_start"))
    )
    join_keys = ["source_key", "chunk_start"]
    count_cols = [*attempt_counts.columns[2:], "audit_rows"]
    return (
        BackfillCheckpoint(warehouse, request)
        .chunks()
        .join(feed.registry().filter("error IS NULL"), "source_key", "left_semi")
        .join(attempt_counts, join_keys, "left")
        .join(audit_by_chunk.agg(F.count("*").alias("audit_rows")), join_keys, "left")
        .join(run_result.select("source_key", "watermark_date"), "source_key")
        .fillna(0, count_cols)
    )


def wide_load_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the wide hourly table using the simple loader and return the table."""
    return _run_wide_load(spark, folder, wide.REPLACE)


def wide_load_update(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert into the wide hourly table using the simple loader and return the table."""
    return _run_wide_load(spark, folder, wide.UPDATE)


def upsert_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the incoming rows and return the measurement table."""
    warehouse = warehouse_copy(spark, folder, "measurements")
    upsert_deliveries(warehouse, read_extract(spark, folder, "incoming_rows"), now=NOW)
    return warehouse.measurements.read()


def maintain_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run maintenance on two tables after many small writes and return their daily totals.

    Deliveries are upserted in daily batches and the audit log is appended in quarterly batches.
    """
    warehouse = warehouse_copy(spark, folder, "measurements")
    bootstrap(warehouse)

    def write_batches(
        extract_name: str, batch_col: Column, write: Callable[[DataFrame], object]
    ) -> None:
        df = read_extract(spark, folder, extract_name)
        for (batch_date,) in sorted(df.select(batch_col).distinct().collect()):
            write(df.filter(batch_col == batch_date))

    received_date = utc_date(F.col("received_at"))
    created_date = utc_date(F.col("created_at"))
    run_concurrently(
        spark,
        partial(
            write_batches,
            "incoming_rows",
            received_date,
            partial(upsert_deliveries, warehouse, now=NOW),
        ),
        partial(
            write_batches,
            "ingestion_audit",
            F.trunc(created_date, "quarter"),
            warehouse.audit.append,
        ),
    )
    tables = {
        "measurements": warehouse.measurements,
        "ingestion_audit": warehouse.audit,
    }
    maintenance_df = create_literal_df(
        spark, [asdict(result) for result in maintain(tables, timedelta(0))]
    )

    def aggregate_by_day(
        table: Table, date_col: Column, value_col: Column
    ) -> DataFrame:
        total = F.zeroifnull(F.sum(F.abs(value_col))).alias("value_total")
        daily_groups = table.read().groupBy(date_col.alias("period_date"))
        return daily_groups.agg(F.count("*").alias("row_count"), total)

    value_col = F.col("value_numeric")
    daily_totals = {
        "measurements": aggregate_by_day(
            warehouse.measurements, observed_date(), finite_or_null(value_col)
        ),
        "ingestion_audit": aggregate_by_day(
            warehouse.audit, created_date, F.col("rows_read").cast("double")
        ),
    }
    return union_with_label("table_name", daily_totals).join(
        maintenance_df.drop("merged_partitions"), "table_name"
    )


def upgrade_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate a folder with both legacy and current file layouts and return the measurement table."""
    warehouse = warehouse_copy(spark, folder)
    write_legacy = partial(_write_legacy_files, spark, folder)
    write_legacy("legacy_measurements", warehouse.measurements)
    run_concurrently(
        spark,
        partial(write_legacy, "measurements", warehouse.measurements),
        partial(write_legacy, "legacy_hours", warehouse.flat_hours),
    )
    bootstrap(warehouse)
    return warehouse.measurements.read()


def _write_legacy_files(
    spark: SparkSession, folder: str, name: str, table: Table
) -> None:
    """Append an extract to a table's folder as plain Parquet, as the legacy loaders stored it."""
    read_extract(spark, folder, name).write.parquet(table.path, mode="append")


def _load_history(spark: SparkSession, folder: str, *table_names: str) -> Warehouse:
    warehouse, feed = create_warehouse_and_feed(spark, folder, *table_names)
    _load_all_runs(warehouse, feed)
    return warehouse


def _dry_run(spark: SparkSession, folder: str) -> load.StagedLoad:
    warehouse, feed = create_warehouse_and_feed(spark, folder)
    return _load_all_runs(warehouse, feed, dry_run=True)


def _create_incremental_job(spark: SparkSession, folder: str) -> IncrementalJob:
    warehouse, feed = create_warehouse_and_feed(spark, folder, *_RAW_TABLES)
    return IncrementalJob(
        warehouse, feed, read_station_seeds(spark, folder), TODAY, NOW
    )


def _run_wide_load(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    warehouse, stations = run_concurrently(
        spark,
        partial(warehouse_copy, spark, folder, "wide_hours"),
        lambda: materialize(station_catalog(spark, folder), "stations"),
    )
    wide.load_wide(
        warehouse, read_extract(spark, folder, "payloads"), stations, mode, now=NOW
    )
    return warehouse.wide_hours.read()
