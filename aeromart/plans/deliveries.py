"""Upsert long-format rows delivered by external systems."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.operators.deliveries import get_latest_rows, rejected_rows
from aeromart.plans.bootstrap import bootstrap
from aeromart.runtime import run_concurrently, utc_now
from aeromart.sinks.findings import log_findings, build_findings_metrics
from aeromart.sinks.staging import upsert_staged
from aeromart.sinks.warehouse import Warehouse


def upsert_deliveries(
    warehouse: Warehouse, delivered: DataFrame, *, now: datetime | None = None
) -> int:
    """Upsert the latest version of each delivered reading, even if the stored row is newer.

    Write invalid rows to the ``rejected_rows`` table and return their count.
    """
    batch = get_latest_rows(delivered).withColumn(
        "extracted_at", F.lit(now or utc_now())
    )
    bootstrap(warehouse)
    _, reject_metrics = run_concurrently(
        warehouse.spark,
        lambda: upsert_staged(warehouse.measurements, batch),
        lambda: upsert_staged(
            warehouse.rejected_rows,
            rejected_rows(delivered),
            **build_findings_metrics(),
        ),
    )
    return log_findings(
        reject_metrics, "rows were set aside", warehouse.rejected_rows.path
    ).count
