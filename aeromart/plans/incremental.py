"""Hourly incremental job: load new dates, refresh and check the marts, and advance watermarks.

Watermarks are written last and all earlier steps are idempotent, so an interrupted run is
recovered by rerunning the job.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.operators.checks import union_all
from aeromart.operators.watermarks import (
    BOOTSTRAP_DATE,
    MAX_DAYS_PER_RUN,
    plan_increment,
    with_watermark,
)
from aeromart.plans.bootstrap import bootstrap
from aeromart.plans.fetch import Fetcher
from aeromart.plans.load import StagedLoad
from aeromart.plans.maintenance import tidy_run
from aeromart.plans.marts import get_current_inventory, refresh_marts
from aeromart.plans.progress import ADVANCED, NO_WORK, record_progress, with_stored_rows
from aeromart.runtime import (
    log,
    materialize,
    materialize_in,
    create_scratch_folder,
    utc_now,
)
from aeromart.schemas import SOURCE_COLUMNS
from aeromart.sinks.table import GRACE_PERIOD
from aeromart.sinks.warehouse import Warehouse
from aeromart.sources.feed import Feed
from aeromart.sources.seeds import Seeds

MEASUREMENTS_STORED = "measurements stored"
MARTS_REFRESHED = "marts refreshed"

_REPORT_COLUMNS = "source_key from_date to_date rows_upserted stored_rows status watermark_date".split()


@dataclass(frozen=True)
class IncrementalJob:
    """Incrementally load the feed's responses, or fetch them on each run if ``fetcher`` is set.

    With ``strict``, no watermark advances if any load or warehouse check fails. ``on_step`` is
    called after each completed step.
    """

    warehouse: Warehouse
    feed: Feed
    seeds: Seeds
    today: date
    now: datetime = field(default_factory=utc_now)
    bootstrap_date: date = BOOTSTRAP_DATE
    max_days: int = MAX_DAYS_PER_RUN
    strict: bool = False
    fetcher: Fetcher | None = None
    on_step: Callable[[str], None] = log.info

    def __post_init__(self) -> None:
        if self.max_days < 1:
            raise ValueError("a run must be allowed at least 1 day")

    def run(self, only: DataFrame | None = None) -> DataFrame:
        """Run one bounded increment for all sources or those in ``only``. Return one row each."""
        plan = self.plan(only)
        if plan.filter("has_work").isEmpty():
            return self._idle_report(plan)
        return self.release(self.load(plan))

    def catch_up(self, grace: timedelta = GRACE_PERIOD) -> DataFrame:
        """Run until every source is up to date or blocked. Return one row per source and run.

        Each run leaves the warehouse consistent, so the job can resume after any of them. Each
        run's scratch data is deleted, except for its report.
        """
        reports, pending = [], None
        while pending is None or not pending.isEmpty():
            # Materialize the report: it reads watermark files that a later round may delete.
            report_folder = create_scratch_folder(self.warehouse.spark, "round")
            with tidy_run(self.warehouse, grace):
                report = materialize_in(self.run(only=pending), report_folder)
            reports.append(report.withColumn("round_number", F.lit(len(reports) + 1)))
            pending = report.filter(
                (F.col("status") == ADVANCED) & (F.col("to_date") < self.today)
            )
        return union_all(reports).select(
            _REPORT_COLUMNS[0], "round_number", *_REPORT_COLUMNS[1:]
        )

    def plan(self, only: DataFrame | None = None) -> DataFrame:
        """Create missing tables and compute each source's next date range."""
        bootstrap(self.warehouse)
        sources = self.feed.registry()
        if only is not None:
            sources = sources.join(only.select("source_key"), "source_key", "left_semi")
        plan = plan_increment(
            sources,
            self.warehouse.watermarks.read(),
            self.today,
            bootstrap_date=self.bootstrap_date,
            max_days=self.max_days,
        )
        return materialize(plan.drop("watermark_date"), "plan")

    def load(self, plan: DataFrame, *, whole_sources: bool = False) -> DataFrame:
        """Load the planned ranges and add ``rows_upserted`` and ``load_failed`` to the plan.

        With ``whole_sources``, a source is skipped entirely if any of its runs fails.
        """
        ranges = plan.filter("has_work")
        is_unlisted = F.isnotnull("error")
        responses = self._responses(ranges.filter(~is_unlisted))
        if responses is None:
            sources = plan.withColumns(
                {"rows_upserted": F.expr("0L"), "load_failed": is_unlisted}
            )
        else:
            inputs = self.warehouse, responses, self.feed.indicators, ranges
            with StagedLoad(*inputs, whole_sources=whole_sources) as load:
                load.store(self.now)
                loaded = load.batch.groupBy(*SOURCE_COLUMNS).agg(
                    F.count("*").alias("rows_upserted")
                )
                failed = load.failed_runs.groupBy(*SOURCE_COLUMNS).agg(
                    F.count("*").alias("failed_runs")
                )
                sources = materialize(
                    plan.join(loaded, SOURCE_COLUMNS, "left")
                    .join(failed, SOURCE_COLUMNS, "left")
                    .fillna(0, ["rows_upserted"])
                    .withColumn(
                        "load_failed", is_unlisted | F.isnotnull("failed_runs")
                    ),
                    "loaded-sources",
                )
        self.on_step(MEASUREMENTS_STORED)
        return sources

    def release(self, sources: DataFrame) -> DataFrame:
        """Refresh and check the marts, then advance the watermarks of eligible loaded sources.

        Can be retried without reloading once the issue blocking the watermarks is fixed.
        """
        refresh_marts(self.warehouse, self.seeds)
        self.on_step(MARTS_REFRESHED)
        return record_progress(
            self.warehouse, sources, self.now, forward_only=False, strict=self.strict
        ).select(*_REPORT_COLUMNS)

    def _responses(self, ranges: DataFrame) -> DataFrame | None:
        if self.fetcher:
            return self.fetcher.fetch_ranges(ranges).payloads()
        headers = self.feed.due_headers(ranges)
        return None if headers.isEmpty() else self.feed.with_bodies(headers)

    def _idle_report(self, plan: DataFrame) -> DataFrame:
        idle = plan.withColumns(
            {"rows_upserted": F.expr("0L"), "status": F.lit(NO_WORK)}
        )
        with_counts = with_stored_rows(idle, get_current_inventory(self.warehouse))
        return with_watermark(with_counts, self.warehouse.watermarks.read()).select(
            *_REPORT_COLUMNS
        )
