"""Build the status report: totals, coverage per source, completeness, watermarks and recent runs."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import TextIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.operators import status
from aeromart.plans import derived
from aeromart.runtime import run_concurrently, materialize
from aeromart.schemas import SERIES_KEY, SERIES_TOTALS, SOURCE_COLUMNS
from aeromart.sinks.partitioning import PERIOD
from aeromart.sinks.table import Partitions
from aeromart.sinks.warehouse import Warehouse

INDICATOR_LIMIT = 500

_JSON_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC"}


@dataclass(frozen=True)
class StatusReport:
    """Ordered report sections keyed by name, or a warning if there is no data to report."""

    sections: dict[str, DataFrame] = field(default_factory=dict)
    warning: str | None = None

    def save(self, folder: str) -> None:
        """Write each section from the executors as JSON Lines under ``folder``."""
        write_tasks = [
            partial(section_df.write.options(**_JSON_OPTIONS).json, f"{folder}/{name}")
            for name, section_df in self.sections.items()
        ]
        if write_tasks:
            run_concurrently(self.sections["totals"].sparkSession, *write_tasks)

    def print_json(self, out: TextIO) -> None:
        """Stream the report as a single JSON document, one partition at a time."""
        out.write(f'{{"warning": {json.dumps(self.warning)}')
        for name, section_df in self.sections.items():
            out.write(f',\n"{name}": [')
            for index, line in enumerate(to_json_lines(section_df)):
                out.write(f"{',' if index else ''}\n  {line}")
            out.write("]")
        out.write("}\n")


def to_json_lines(df: DataFrame) -> Iterator[str]:
    """Yield each row as a JSON string for console output."""
    for row in df.select(F.to_json(F.struct("*"), _JSON_OPTIONS)).toLocalIterator():
        yield row[0]


def build_status_report(
    series_totals: DataFrame,
    watermarks: DataFrame,
    audit: DataFrame,
    *,
    indicator_limit: int | None = INDICATOR_LIMIT,
    audit_limit: int = status.RECENT_RUN_LIMIT,
) -> StatusReport:
    """Build the report from per-series totals. Pass ``indicator_limit=None`` to list all series."""
    _validate_limits(indicator_limit, audit_limit)
    series_totals = materialize(series_totals, "series")
    completeness = status.indicator_completeness(series_totals).orderBy(*SERIES_KEY)
    if indicator_limit:
        completeness = status.limit_series(completeness, indicator_limit)
    return StatusReport(
        {
            "totals": status.compute_overall_totals(series_totals),
            "sources": status.source_totals(series_totals).orderBy(*SOURCE_COLUMNS),
            "indicator_completeness": completeness,
            "watermarks": watermarks.orderBy("watermark_key"),
            "recent_runs": status.recent_runs(audit, audit_limit),
        }
    )


def get_warehouse_status(
    warehouse: Warehouse,
    *,
    indicator_limit: int | None = INDICATOR_LIMIT,
    audit_limit: int = status.RECENT_RUN_LIMIT,
    read_only: bool = False,
) -> StatusReport:
    """Build a warehouse's report from its stored totals. The result always matches a full scan.

    Only measurement partitions that changed since the last report are scanned, if any. Their new
    totals are persisted for the next report unless ``read_only`` is set. Missing audit and
    watermark tables produce empty sections.
    """
    _validate_limits(indicator_limit, audit_limit)
    if not warehouse.measurements.exists():
        return StatusReport(
            warning=f"there is no table {warehouse.measurements.path} yet"
        )
    if not read_only:
        refresh_totals(warehouse)
    period_totals = derived.preview_refresh(
        warehouse, warehouse.series_totals, partial(total_rows, warehouse)
    )
    return build_status_report(
        status.merge_series_totals(period_totals),
        warehouse.watermarks.read(),
        warehouse.audit.read(),
        indicator_limit=indicator_limit,
        audit_limit=audit_limit,
    )


def refresh_totals(warehouse: Warehouse) -> None:
    """Refresh the ``series_totals`` table, which has one row per series and period.

    Changed partitions are fully recomputed, so a correction can decrease or increase a count.
    """
    derived.refresh(warehouse, warehouse.series_totals, partial(total_rows, warehouse))


def total_rows(warehouse: Warehouse, partitions: Partitions) -> DataFrame:
    """Compute the ``series_totals`` rows for the given measurement partitions."""
    readings = warehouse.measurements.read(partitions)
    period = warehouse.measurements.partitioning.columns(readings)[PERIOD]
    return status.series_totals(readings, period).select(*SERIES_TOTALS.names)


def _validate_limits(*limits: int | None) -> None:
    for limit in limits:
        if limit is not None:
            status.validate_limit(limit)
