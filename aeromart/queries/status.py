"""Status reports on warehouse contents and load history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeromart.operators import catalogs, status
from aeromart.operators.checks import union_with_label
from aeromart.operators.skew import broadcast_or_salted_join
from aeromart.plans import status as reports
from aeromart.plans.deliveries import upsert_deliveries
from aeromart.queries.catalogs import source_registry
from aeromart.queries.workspace import NOW, TODAY, reopen_warehouse, warehouse_copy
from aeromart.runtime import create_scratch_folder
from aeromart.schemas import SERIES_KEY, SOURCE_COLUMNS
from aeromart.sources.extracts import read_extract


def warehouse_status(spark: SparkSession, folder: str) -> DataFrame:
    """Save the full status report as JSON and return its overall and per-source totals."""
    table_names = ("measurements", "watermarks", "ingestion_audit")
    measurements_df, watermarks_df, audit_df = (
        read_extract(spark, folder, name) for name in table_names
    )
    report = reports.build_status_report(
        status.series_totals(measurements_df), watermarks_df, audit_df
    )
    report.save(create_scratch_folder(spark, "status").path)
    return status.build_coverage_by_scope(
        report.sections["totals"], report.sections["sources"]
    )


def refresh_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-series status from stored totals, before and after upserting a delivery."""
    warehouse = warehouse_copy(spark, folder, "measurements")

    def build_series_report() -> DataFrame:
        sections = reports.get_warehouse_status(
            reopen_warehouse(warehouse), indicator_limit=None
        ).sections
        count_exprs = "row_count AS source_rows", "indicator_count AS source_indicators"
        sources_df = sections["sources"].selectExpr(*SOURCE_COLUMNS, *count_exprs)
        totals_df = sections["totals"]
        series_df = broadcast_or_salted_join(
            sections["indicator_completeness"], sources_df, SOURCE_COLUMNS, SERIES_KEY
        )
        return series_df.select(
            *SERIES_KEY,
            *"row_count missing_rows null_value_rows first_observed_at last_observed_at".split(),
            "source_rows",
            "source_indicators",
            totals_df.select("station_count").scalar().alias("total_stations"),
            totals_df.select("indicator_count").scalar().alias("total_indicators"),
        )

    before_df = build_series_report()
    upsert_deliveries(warehouse, read_extract(spark, folder, "incoming_rows"), now=NOW)
    return union_with_label("report_number", {1: before_df, 2: build_series_report()})


def indicator_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing and null readings between the first and last observation of each series."""
    series_totals_df = status.series_totals(read_extract(spark, folder, "measurements"))
    return status.indicator_completeness(series_totals_df)


def completeness_top(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report's completeness section: the first ``INDICATOR_LIMIT`` series by key."""
    return status.limit_series(
        indicator_completeness(spark, folder), reports.INDICATOR_LIMIT
    )


def recent_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most recent load runs."""
    return status.recent_runs(read_extract(spark, folder, "ingestion_audit"))


def source_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report watermark lag, run history and data freshness for each configured source."""
    return status.compute_source_health(
        catalogs.get_configured_sources(read_extract(spark, folder, "source_settings")),
        read_extract(spark, folder, "watermarks"),
        read_extract(spark, folder, "ingestion_audit"),
        read_extract(spark, folder, "measurements"),
        TODAY,
    )


def catalog_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each source's catalog indicators with its stored indicators."""
    return status.detect_catalog_drift(
        source_registry(spark, folder).filter("error IS NULL"),
        catalogs.build_indicator_catalog(
            read_extract(spark, folder, "indicator_catalogs")
        ),
        read_extract(spark, folder, "measurements"),
    )


def approx_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of stations, series and station hours, by month and overall."""
    return status.estimate_distinct_counts(read_extract(spark, folder, "measurements"))
