"""Reports of skipped or rejected records. Executors write them and the driver logs the path."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.files import OwnedFolder
from aeromart.runtime import log, get_checkpoint_root, utc_now
from aeromart.sinks.staging import ObservedMetrics

FINDINGS_DIR = "spark.aeromart.findings.dir"


@dataclass(frozen=True)
class FindingsReport:
    """The number of findings and their Parquet path, which is None if there are no findings."""

    count: int
    path: str | None


def report_findings(findings_df: DataFrame, title: str) -> FindingsReport:
    """Write findings (rows with a ``message``) and log a warning with their count and path.

    Reports persist after the application exits. They go to the session's ``FINDINGS_DIR``, which
    defaults to ``findings`` in the shared checkpoint directory, and never into a warehouse.
    """
    spark = findings_df.sparkSession
    findings_root = (
        spark.conf.get(FINDINGS_DIR, None) or f"{get_checkpoint_root(spark)}/findings"
    )
    folder = OwnedFolder(
        spark, findings_root, f"{utc_now():%Y%m%dT%H%M%S}-{title.replace(' ', '-')}"
    )
    observation = ObservedMetrics(findings_df, **build_findings_metrics())
    observation.rows.write.parquet(folder.path, mode="append")
    report = log_findings(observation.totals(), title, folder.path)
    if not report.count:
        folder.delete()
    return report


def build_findings_metrics(message: Column | str = "message") -> dict[str, Column]:
    """Build the aggregates that :func:`log_findings` needs, ignoring rows with a null message."""
    return {"findings": F.count(message), "example": F.min(message)}


def log_findings(metrics: Mapping[str, Any], title: str, path: str) -> FindingsReport:
    """Warn about any findings at ``path``, given the values of :func:`build_findings_metrics`."""
    count = metrics["findings"]
    example = metrics["example"]
    if count:
        log.warning(
            "%s (%d), all listed in %s; one is: %s", title, count, path, example
        )
    return FindingsReport(count, path if count else None)
