"""Fixed reference time and scratch warehouse helpers for the built-in queries."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aeromart.files import Folder
from aeromart.runtime import run_concurrently, create_scratch_folder
from aeromart.sinks.warehouse import Warehouse, choose_partition_layout
from aeromart.sources.extracts import read_extract
from aeromart.sources.feed import Feed
from aeromart.sources.seeds import Seeds

# Queries run as of a fixed timestamp so that their results are reproducible.
NOW = datetime(2026, 3, 12, 12, 15, tzinfo=timezone.utc)
TODAY = NOW.date()


def scratch_layout(spark: SparkSession, folder: str) -> dict[str, str | int]:
    """Choose the partition period and bucket count from the size of the measurements extract."""
    return choose_partition_layout(
        Folder(spark, folder).size_of("measurements.parquet")
    )


def warehouse_copy(
    spark: SparkSession, folder: str, *names: str, **layout: str | int
) -> Warehouse:
    """Create a scratch warehouse populated with copies of the named extracts."""
    root = create_scratch_folder(spark, "warehouse").path
    warehouse = Warehouse.at(spark, root, **scratch_layout(spark, folder) | layout)
    tables = {
        "measurements": warehouse.measurements,
        "ingestion_audit": warehouse.audit,
        "watermarks": warehouse.watermarks,
        "wide_hours": warehouse.wide_hours,
    }
    import_actions = [
        partial(tables[name].import_files, read_extract(spark, folder, name))
        for name in names
    ]
    run_concurrently(spark, *import_actions)
    return warehouse


def create_warehouse_and_feed(
    spark: SparkSession, folder: str, *names: str
) -> tuple[Warehouse, Feed]:
    """Create a :func:`warehouse_copy` and a feed of payloads and catalogs to load into it."""
    warehouse, feed = run_concurrently(
        spark,
        partial(warehouse_copy, spark, folder, *names),
        partial(Feed.from_extracts, spark, folder),
    )
    return warehouse, feed


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse from persisted state only, as a separate process would."""
    return Warehouse(warehouse.spark, warehouse.raw_path, warehouse.mart_path)


def read_new_audit_rows(warehouse: Warehouse, folder: str) -> DataFrame:
    """Return the audit rows of a warehouse copy that are not in the original extract.

    The hint forces a sort-merge join. Based on file size alone, Spark would broadcast millions
    of existing IDs through the driver.
    """
    existing_audit_df = read_extract(warehouse.spark, folder, "ingestion_audit").hint(
        "merge"
    )
    return warehouse.audit.read().join(
        existing_audit_df, "ingestion_audit_id", "left_anti"
    )


def read_station_seeds(spark: SparkSession, folder: str) -> Seeds:
    return Seeds.with_compass(read_extract(spark, folder, "station_register"))
