"""Queries for each stage of transforming raw API payloads into readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions.json_text import json_list_length
from aeromart.operators import catalogs, payloads, runs, status, wide
from aeromart.operators.date_ranges import with_date_range
from aeromart.plans.load import StagedLoad
from aeromart.queries.workspace import warehouse_copy
from aeromart.runtime import materialize, create_scratch_folder
from aeromart.schemas import PAYLOAD_HEADER_COLUMNS, READING_COLUMNS, SOURCE_COLUMNS
from aeromart.sinks.findings import report_findings
from aeromart.sources import landing
from aeromart.sources.extracts import read_extract


def land_payload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land all payloads as JSON files, read them back and return metadata for each body."""
    landing_path = create_scratch_folder(spark, "landing").path
    landing.land_payloads(read_extract(spark, folder, "payloads"), landing_path)
    return landing.read_payloads(spark, landing_path).select(
        *PAYLOAD_HEADER_COLUMNS,
        F.octet_length("body").cast("long").alias("body_bytes"),
        F.sha1("body").alias("body_sha1"),
        json_list_length("body").alias("element_count"),
    )


def payload_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each payload into one row per JSON array element, with fields as strings."""
    payloads_df = read_extract(spark, folder, "payloads")
    report_findings(
        payloads.find_unparseable_bodies(payloads_df), "bodies are not JSON lists"
    )
    text_columns = [f"{name}_text" for name in payloads.ELEMENT_FIELDS]
    elements_df = payloads.explode_payloads(payloads_df).filter("position > 0")
    return elements_df.select("payload_id", "position", "is_object", *text_columns)


def clean_values(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each element's value as a number, distinguishing missing from invalid values."""
    objects_df = payloads.explode_payloads(
        read_extract(spark, folder, "payloads")
    ).filter("is_object")
    return payloads.parse_fields(objects_df).select(
        "payload_id", "position", "raw_value", "value_numeric", "is_invalid"
    )


def validate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return every validation error that prevents a payload from loading."""
    errors_df = payloads.errors(_judged(spark, folder))
    return errors_df.select("payload_id", "position", "error", "message")


def trim_to_window(spark: SparkSession, folder: str) -> DataFrame:
    """Count the retained, padding and out-of-window readings in each valid payload."""
    valid_counts_df = payloads.payload_counts(_judged(spark, folder)).filter(
        "error_count = 0"
    )
    return valid_counts_df.select(
        "payload_id",
        "rows_read",
        "trimmed_out_of_window",
        "trimmed_from_padding",
        "rows_kept",
    )


def normalize_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the retained elements of valid payloads into typed, numbered, hashed readings."""
    readings_df = payloads.normalize(_judged(spark, folder))
    return readings_df.select("payload_id", "position", *READING_COLUMNS)


def stitch_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Merge successful runs into one series per sensor, keeping each reading's latest fetch."""
    payloads_df = read_extract(spark, folder, "payloads")
    settings_df = read_extract(spark, folder, "source_settings")
    sources_df = catalogs.with_blocked_dates(
        payloads_df.select(*SOURCE_COLUMNS).distinct(), settings_df
    )
    ranges_df = with_date_range(materialize(sources_df, "sources")).withColumn(
        "error", F.lit(None)
    )
    load = StagedLoad(
        warehouse_copy(spark, folder),
        payloads_df,
        _read_indicator_catalog(spark, folder),
        ranges_df,
    )
    return load.stitched().drop("fetched_at")


def window_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the readings returned for each window cover its start and end."""
    return runs.compute_window_coverage(payloads.payload_counts(_judged(spark, folder)))


def reload_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the changes that loading the payloads would make to the stored table, per series."""
    existing_df = read_extract(spark, folder, "measurements")
    return status.count_reload_revisions(stitch_windows(spark, folder), existing_df)


def detect_staggered(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each usable air-quality payload has timestamps staggered by indicator."""
    flags_df = materialize(
        wide.detect_staggered_payloads(_read_known_indicator_elements(spark, folder)),
        "verdicts",
    )
    report_findings(flags_df.filter("NOT is_usable"), "responses are not usable")
    return flags_df.filter("is_usable").select(
        "payload_id", "known_rows", "distinct_times", "expected_hours", "is_staggered"
    )


def repair_staggered(spark: SparkSession, folder: str) -> DataFrame:
    """Return readings from usable air-quality payloads with staggered timestamps corrected."""
    return _read_repaired_elements(spark, folder).drop("fetched_at")


def pivot_last_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each payload to wide rows, without deduplicating across payloads."""
    return wide.pivot_latest_values(_read_repaired_elements(spark, folder)).drop(
        "fetched_at"
    )


def _read_indicator_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return catalogs.build_indicator_catalog(
        read_extract(spark, folder, "indicator_catalogs")
    )


def _judged(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.judge(
        read_extract(spark, folder, "payloads"), _read_indicator_catalog(spark, folder)
    )


def _read_known_indicator_elements(spark: SparkSession, folder: str) -> DataFrame:
    return wide.validate_known_indicators(read_extract(spark, folder, "payloads"))


def _read_repaired_elements(spark: SparkSession, folder: str) -> DataFrame:
    stations_df = catalogs.build_station_catalog(
        read_extract(spark, folder, "station_catalogs")
    )
    flagged_df = wide.with_payload_flags(_read_known_indicator_elements(spark, folder))
    return wide.repair_staggered(flagged_df, stations_df)
