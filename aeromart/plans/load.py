"""Load a date range of landed responses into the long measurement table, with an audit trail."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.files import TemporaryFolder
from aeromart.functions.clock import utc_day_end, utc_day_start
from aeromart.functions.text import message
from aeromart.operators import findings, payloads, runs
from aeromart.operators.date_ranges import with_date_range
from aeromart.operators.sieve import filter_by_keys
from aeromart.operators.skew import broadcast_or_salted_join
from aeromart.plans.bootstrap import bootstrap
from aeromart.plans.flat import refresh_flat_dimensions
from aeromart.runtime import (
    run_concurrently,
    log,
    materialize,
    materialize_in,
    create_scratch_folder,
    utc_now,
)
from aeromart.schemas import RUN_KEY, SOURCE_COLUMNS
from aeromart.sinks.findings import (
    FindingsReport,
    log_findings,
    report_findings,
    build_findings_metrics,
)
from aeromart.sinks.staging import ObservedMetrics, StagedBatch, stage, stage_for_table
from aeromart.sinks.table import Step
from aeromart.sinks.warehouse import Warehouse
from aeromart.sources.feed import Feed

AUDIT_MESSAGE_LENGTH = 500


@dataclass(frozen=True)
class LoadMetrics:
    """Aggregate metrics for a load, collected during the writes without extra Spark jobs."""

    run_count: int
    failed_runs: int
    windows_requested: int
    split_events: int
    rows_read: int
    trimmed_out_of_window: int
    trimmed_from_padding: int
    duplicate_records: int
    rows_upserted: int
    findings: int


class StagedLoad:
    """Payloads validated and staged for loading. Creating an instance modifies no tables.

    Each response body is parsed exactly once, on construction, and all results derive from that
    scratch copy. When used as a context manager, the load deletes its scratch data on exit.

    ``ranges`` selects the sources to load, each with its own ``from_date`` and ``to_date``. A
    source with an ``error`` is reported but not loaded; ``validate_unlisted`` also validates it.
    ``whole_sources`` excludes every source that has a failed run, not just that run.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        responses: DataFrame,
        indicators: DataFrame,
        ranges: DataFrame,
        *,
        validate_unlisted: bool = False,
        whole_sources: bool = False,
    ) -> None:
        self._warehouse = warehouse
        self._copies = ExitStack()
        self._sources = ranges
        self._ranges = ranges.filter("error IS NULL")
        validated = runs.validate_for_loading(
            responses, indicators, ranges if validate_unlisted else self._ranges
        )
        self._judged = self._copy(payloads.number_occurrences(validated), "elements")
        self.failed_runs = self._copy(
            runs.failed_runs(payloads.errors(self._judged)), "failures"
        )
        if whole_sources:
            self._ranges = self._ranges.join(
                self.failed_runs, SOURCE_COLUMNS, "left_anti"
            )
        self._leaves_out_sources = whole_sources or validate_unlisted
        self._elements = self._of_chosen_sources(self._judged)
        self._readings = _filter_loadable_elements(self._elements)
        self._findings = FindingsReport(0, None)

    def __enter__(self) -> StagedLoad:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._copies.close()

    def stitched(self) -> DataFrame:
        """Return the loadable readings from successful runs, deduplicated by natural key."""
        valid = filter_by_keys(
            _filter_loadable_elements(self._judged),
            self.failed_runs.select(*RUN_KEY),
            "left_anti",
        )
        return runs.deduplicate_elements(self._of_chosen_sources(valid))

    @property
    def batch(self) -> DataFrame:
        """The deduplicated readings from :meth:`stitched`, materialized once."""
        return self.staged.rows

    @cached_property
    def staged(self) -> StagedBatch:
        """The staged batch and the measurement partitions it affects."""
        return stage_for_table(
            self._warehouse.measurements, self.stitched(), self._folder("batch")
        )

    @property
    def run_summaries(self) -> DataFrame:
        """One row per run with its counters, status, error count and first errors or warnings."""
        return self._runs.rows

    def audited_runs(self) -> DataFrame:
        """Return the run summaries that :meth:`store` writes to the audit log."""
        return self.run_summaries

    def errors(self) -> DataFrame:
        return payloads.errors(self._elements)

    def findings(self) -> DataFrame:
        """Return one row per error or warning, with no row limit."""
        run_findings = findings.get_run_findings(
            self.errors(), self._counts, self.failed_runs
        )
        return findings.get_source_findings(self._sources).unionByName(run_findings)

    def summary(self) -> DataFrame:
        """Return one row per source with its counters and the path to the stored findings."""
        summaries = runs.summarize_sources(self.run_summaries, self.batch)
        return summaries.withColumn(
            "findings_path", F.lit(self._findings.path).cast("string")
        )

    def totals(self) -> LoadMetrics:
        """Return the :meth:`summary` totals and, once findings are stored, their count."""
        run_totals = self._runs.totals
        return LoadMetrics(
            **{name: run_totals[name] for name in ("run_count", *runs.SOURCE_COUNTERS)},
            failed_runs=run_totals["findings"],
            rows_upserted=self.staged.totals["rows"],
            findings=self._findings.count,
        )

    def profile(self) -> DataFrame:
        """Summarize the rows to be loaded by source and indicator."""
        return runs.summarize_indicators(self.run_summaries, self.batch)

    def report(self) -> None:
        """Write the findings outside the warehouse, as required for a dry run."""
        self._findings = report_findings(self.findings(), "findings of the load")
        self._announce_failures(self._findings.path)

    def store(self, now: datetime, step: Step | None = None) -> None:
        """Upsert the batch and write the findings, then append one audit row per run.

        If the upsert fails, every run is audited as failed and the error is re-raised. Retrying
        an interrupted ``step`` does not duplicate its findings or audit rows.
        """

        def upsert() -> None:
            try:
                batch = self.batch.withColumn("extracted_at", F.lit(now))
                warehouse.measurements.upsert(batch, partitions=self.staged.partitions)
            except Exception as error:
                upsert_errors.append(error)

        def append_findings(observed: ObservedMetrics) -> None:
            findings_table.append(
                observed.rows.withColumn("created_at", F.lit(now)), step
            )
            self._findings = log_findings(
                observed.totals(), "findings of the load", findings_table.path
            )

        def report_validation() -> None:
            log_failures = partial(self._announce_failures, warehouse.audit.path)
            run_concurrently(
                spark,
                partial(
                    append_findings,
                    ObservedMetrics(self.findings(), **build_findings_metrics()),
                ),
                log_failures,
            )

        warehouse, upsert_errors = self._warehouse, []
        spark = warehouse.spark
        findings_table = warehouse.load_findings
        try:
            run_concurrently(spark, upsert, report_validation)
            if upsert_errors:
                append_audit(
                    warehouse, _mark_failed(self.run_summaries, *upsert_errors), now
                )
            else:
                append_audit(warehouse, self.audited_runs(), now, step)
                log.info("loaded: %s", self.totals())
        finally:
            if upsert_errors:
                raise upsert_errors[0]

    @cached_property
    def _counts(self) -> DataFrame:
        return self._copy(payloads.payload_counts(self._elements), "payload-counts")

    @cached_property
    def _runs(self) -> StagedBatch:
        summaries = runs.run_summaries(
            self._counts, self.failed_runs, self._readings, self._ranges
        )
        error_message = message(
            "%s in batch %s: %s", "source_key", "batch_id", "message"
        )
        failure_metrics = build_findings_metrics(
            F.when(F.col("status") == runs.FAILED, error_message)
        )
        sums = {
            name: F.coalesce(F.sum(name), F.lit(0)) for name in runs.SOURCE_COUNTERS
        }
        return stage(
            summaries,
            self._folder("runs"),
            run_count=F.count("*"),
            **failure_metrics,
            **sums,
        )

    def _of_chosen_sources(self, elements: DataFrame) -> DataFrame:
        if not self._leaves_out_sources:
            return elements
        selected_sources = self._ranges.select(*SOURCE_COLUMNS)
        return broadcast_or_salted_join(
            elements, selected_sources, SOURCE_COLUMNS, ["payload_id"], "left_semi"
        )

    def _announce_failures(self, path: str) -> None:
        log_findings(self._runs.totals, "runs failed validation", path)

    def _folder(self, label: str) -> TemporaryFolder:
        return self._copies.enter_context(
            create_scratch_folder(self._warehouse.spark, label)
        )

    def _copy(self, df: DataFrame, label: str) -> DataFrame:
        return materialize_in(df, self._folder(label))


def _filter_loadable_elements(elements: DataFrame) -> DataFrame:
    return payloads.filter_in_window(elements.filter("in_scope"))


def _mark_failed(run_summaries: DataFrame, error: Exception) -> DataFrame:
    counters = dict.fromkeys(
        ["rows_read", "records_upserted", "duplicate_records"], F.lit(0)
    )
    error_message = f"the write failed: {type(error).__name__}: {error}"[
        :AUDIT_MESSAGE_LENGTH
    ]
    return run_summaries.withColumns(
        counters | {"status": F.lit(runs.FAILED), "message": F.lit(error_message)}
    )


def append_audit(
    warehouse: Warehouse,
    run_summaries: DataFrame,
    now: datetime,
    step: Step | None = None,
) -> None:
    """Append runs to the audit log, once per ``step``. IDs are increasing but may have gaps."""
    latest = warehouse.audit.read_last_written()
    last_id = latest.agg(F.coalesce(F.max("ingestion_audit_id"), F.lit(0))).scalar()
    audit_rows = run_summaries.withColumns(
        {
            "ingestion_audit_id": last_id + 1 + F.monotonically_increasing_id(),
            "window_start": utc_day_start(F.col("window_start")),
            "window_end": utc_day_end(F.col("window_end")),
            "message": F.substring("message", 1, AUDIT_MESSAGE_LENGTH),
            "created_at": F.lit(now),
        }
    )
    warehouse.audit.append(audit_rows, step)


def load_range(
    warehouse: Warehouse,
    feed: Feed,
    from_date: date,
    to_date: date,
    *,
    source_keys: Collection[str] | None = None,
    now: datetime | None = None,
    dry_run: bool = False,
    refresh_dimensions: bool = False,
    all_runs: bool = False,
) -> StagedLoad:
    """Idempotently load the feed's readings from ``from_date`` to ``to_date``.

    Runs with a window in the range are validated before anything is written, and a failed run
    does not block the others. ``all_runs`` validates and audits the feed's other runs as well.
    ``dry_run`` skips table writes, and ``refresh_dimensions`` also refreshes the flat dimensions.
    """
    ranges = materialize(
        with_date_range(feed.registry(source_keys), from_date, to_date), "registry"
    )
    responses = feed.all_payloads() if all_runs else feed.due_payloads(ranges)
    load = StagedLoad(warehouse, responses, feed.indicators, ranges)
    if dry_run:
        run_concurrently(warehouse.spark, load.report, lambda: load.batch)
        return load
    bootstrap(warehouse)
    load.store(now or utc_now())
    if refresh_dimensions:
        refresh_flat_dimensions(warehouse)
    return load
