"""Apply corrections to an existing warehouse and report the rows changed and written."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.operators.checks import union_with_label
from aeromart.operators.differences import find_differing_groups
from aeromart.operators.facts import SERIES_DAY_KEY, dated
from aeromart.operators.sieve import split_by_keys
from aeromart.plans.deliveries import upsert_deliveries
from aeromart.plans.marts import refresh_marts
from aeromart.schemas import HOURLY_FACT, POLLEN_FACT, SOURCE_COLUMNS
from aeromart.sinks.table import Snapshot, Table
from aeromart.sinks.warehouse import Warehouse


def get_correction_targets(warehouse: Warehouse) -> dict[str, Table]:
    facts = {name: warehouse.star[name] for name in (HOURLY_FACT, POLLEN_FACT)}
    return {"measurements": warehouse.measurements} | facts


def apply_correction(
    warehouse: Warehouse, corrections: DataFrame, *, now: datetime | None = None
) -> DataFrame:
    """Upsert corrections, refresh the marts, and return one row of metrics per ``table_name``.

    ``changed_rows`` counts rows that were not in the table before. ``written_rows`` and
    ``written_sources`` describe the new files, which cover the affected buckets in the affected
    periods. If write amplification is high, repartition the warehouse into more buckets.
    """
    tables = get_correction_targets(warehouse)
    before = {name: table.snapshot() for name, table in tables.items()}
    upsert_deliveries(warehouse, corrections, now=now)
    refresh_marts(warehouse)
    return union_with_label(
        "table_name", {n: _measure_write_cost(tables[n], before[n]) for n in tables}
    )


def _measure_write_cost(table: Table, before: Snapshot) -> DataFrame:
    """Compute write metrics since ``before``, reading only the new and replaced files.

    The row-level comparison is limited to the (series, day) groups that differ.
    """
    after = table.snapshot()
    rewritten = [
        p for p, folders in after.folders.items() if folders != before.folders.get(p)
    ]
    written = table.read(rewritten, at=after)
    replaced = table.read(rewritten, at=before)
    versions = dated(written), dated(replaced)
    changed_keys = find_differing_groups(*versions, SERIES_DAY_KEY)
    new_rows, old_rows = (split_by_keys(df, changed_keys)[0] for df in versions)
    changed_count = (
        new_rows.exceptAll(old_rows).agg(F.count("*")).scalar().alias("changed_rows")
    )
    return written.agg(
        F.count("*").alias("written_rows"),
        F.count_distinct(*SOURCE_COLUMNS).alias("written_sources"),
    ).select(changed_count, "*")
