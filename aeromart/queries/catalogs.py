"""Queries for catalogs, sources and the date ranges that still need to be fetched."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from aeromart.operators import catalogs, date_ranges, watermarks
from aeromart.operators.watermarks import BOOTSTRAP_DATE
from aeromart.plans.fetch import plan_requests
from aeromart.queries.workspace import TODAY
from aeromart.sinks.findings import report_findings
from aeromart.sources.extracts import read_extract


def station_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per station listed by the service, with its ordered indicator ids."""
    documents = read_extract(spark, folder, "station_catalogs")
    report_findings(
        catalogs.find_malformed_station_documents(documents), "documents were skipped"
    )
    return catalogs.build_station_catalog(documents)


def indicator_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build the lookup table from the service's indicator ids to stable codes and display names."""
    documents = read_extract(spark, folder, "indicator_catalogs")
    report_findings(
        catalogs.find_malformed_indicator_documents(documents), "documents were skipped"
    )
    return catalogs.build_indicator_catalog(documents)


def clean_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Clean HTML tags and entities from each incoming indicator name."""
    return catalogs.cleaned_labels(
        read_extract(spark, folder, "incoming_rows"), "indicator_name"
    )


def standardize_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Derive a stable ASCII code from each cleaned indicator name."""
    return catalogs.standardized_codes(clean_labels(spark, folder))


def source_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Return each configured source with its request settings or the error that excludes it."""
    stations = catalogs.build_station_catalog(
        read_extract(spark, folder, "station_catalogs")
    )
    return catalogs.build_source_registry(
        read_extract(spark, folder, "source_settings"), stations
    )


def history_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Plan padded requests for the full history of each listed source, excluding blocked dates."""
    settings = read_extract(spark, folder, "source_settings")
    sources = catalogs.with_blocked_dates(source_registry(spark, folder), settings)
    return plan_requests(date_ranges.with_date_range(sources, BOOTSTRAP_DATE, TODAY))


def request_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return :func:`history_requests` with only the parameters sent to the service."""
    return history_requests(spark, folder).drop("source_type")


def incremental_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's next date range and target watermark."""
    sources = catalogs.get_configured_sources(
        read_extract(spark, folder, "source_settings")
    )
    stored_watermarks = read_extract(spark, folder, "watermarks")
    return watermarks.plan_increment(
        sources.select("source_key"), stored_watermarks, TODAY
    )


def safe_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Split each source's history into date ranges that exclude its blocked dates."""
    return date_ranges.exclude_blocked_dates(_history_ranges(spark, folder, TODAY))


def unloaded_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Find date ranges before today that no successful run has covered, as input for a backfill."""
    past_ranges = _history_ranges(spark, folder, TODAY - timedelta(1))
    return date_ranges.find_unloaded_ranges(
        past_ranges, read_extract(spark, folder, "ingestion_audit")
    )


def _history_ranges(spark: SparkSession, folder: str, to_date: date) -> DataFrame:
    settings = read_extract(spark, folder, "source_settings")
    sources = catalogs.with_blocked_dates(
        catalogs.get_configured_sources(settings), settings
    )
    return date_ranges.with_date_range(sources, BOOTSTRAP_DATE, to_date)
