"""Create a warehouse and migrate legacy tables stored as plain Parquet files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aeromart import schemas
from aeromart.functions.calendar import datetime_fields
from aeromart.operators.merging import upserted
from aeromart.runtime import run_concurrently
from aeromart.sinks.table import Table
from aeromart.sinks.warehouse import Warehouse

_LEGACY_FILE_GLOB = "*.parquet"
_MERGED_HOURS_SCHEMA = StructType(
    [*schemas.DATETIME_HOURS, schemas.LEGACY_HOURS["weekday_short"]]
)


def bootstrap(warehouse: Warehouse) -> None:
    """Ensure the raw tables exist with the current schema. Idempotent and safe to run at any time.

    If a table does not exist yet, any plain Parquet files in its folder are imported as its initial
    data, regardless of each file's schema version. The original files are not modified.
    """
    run_concurrently(
        warehouse.spark,
        lambda: _create_or_upgrade(
            warehouse.measurements, upgrade=upgrade_measurements
        ),
        lambda: _create_or_upgrade(
            warehouse.flat_hours, _MERGED_HOURS_SCHEMA, upgrade_hours
        ),
        lambda: _create_or_upgrade(warehouse.audit),
        lambda: _create_or_upgrade(warehouse.watermarks),
        lambda: _create_or_upgrade(warehouse.wide_hours),
    )


def _create_or_upgrade(
    table: Table,
    legacy_schema: StructType | None = None,
    upgrade: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Create the table if it does not exist, migrating any legacy files.

    Columns missing from a legacy file, such as the audit table's ``source_key``, are read as null.
    """
    if table.exists():
        return
    if table.folder.has_match(_LEGACY_FILE_GLOB):
        reader = table.spark.read.schema(legacy_schema or table.schema)
        table.replace(upgrade(reader.parquet(f"{table.path}/{_LEGACY_FILE_GLOB}")))
    else:
        table.create()


def upgrade_measurements(mixed: DataFrame) -> DataFrame:
    """Default a null ``local_hour_occurrence`` to 1, keeping the newer row on a key conflict."""
    legacy = mixed.filter("local_hour_occurrence IS NULL").fillna(
        1, ["local_hour_occurrence"]
    )
    return upserted(
        legacy, mixed.filter("local_hour_occurrence IS NOT NULL"), schemas.NATURAL_KEY
    )


def upgrade_hours(hours: DataFrame) -> DataFrame:
    """Recompute the month and day labels, replacing ``weekday_short`` with ``day_short``."""
    fields = datetime_fields(F.col("observed_at"))
    labels = {
        name: fields[name]
        for name in ("month_name", "month_short", "day_name", "day_short")
    }
    return hours.withColumns(labels).drop("weekday_short")
