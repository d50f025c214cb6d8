"""Operators for runs. A run is the payloads one batch fetched for one source, loaded atomically."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromart.functions import keys
from aeromart.functions.clock import at_hour, hour_bit, midnight, observed_date
from aeromart.functions.text import message
from aeromart.operators.merging import get_latest_per_key
from aeromart.operators.payloads import judge
from aeromart.operators.skew import broadcast_or_salted_join
from aeromart.schemas import NATURAL_KEY, READING_COLUMNS, RUN_KEY, SOURCE_COLUMNS

SUCCESS, FAILED = "success", "failed"
FETCH_ORDER = ["fetched_at", "payload_id"]
MAX_REPORTED_ERRORS = 8

_DEDUPLICATED_COLUMNS = [*READING_COLUMNS, *FETCH_ORDER, "replaced_rows"]
_WINDOW_COLUMNS = ["window_start", "window_end"]
_ELEMENT_COUNTS = ["rows_read", "trimmed_out_of_window", "trimmed_from_padding"]
SOURCE_COUNTERS = [
    "windows_requested",
    "split_events",
    *_ELEMENT_COUNTS,
    "duplicate_records",
]


def overlaps_range() -> Column:
    """Return whether a payload's window overlaps the range ``from_date`` to ``to_date``."""
    return F.expr("window_start <= to_date AND window_end >= from_date")


def filter_payloads_in_range(headers: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return all payloads of runs with a window in their source's range, without reading bodies."""
    windows = headers.select("payload_id", *RUN_KEY, *_WINDOW_COLUMNS)
    salt_columns = ["payload_id"]
    with_ranges = broadcast_or_salted_join(
        windows,
        ranges.select(*SOURCE_COLUMNS, "from_date", "to_date"),
        SOURCE_COLUMNS,
        salt_columns,
    )
    runs_in_range = with_ranges.filter(overlaps_range()).select(*RUN_KEY)
    return windows.join(runs_in_range.distinct(), RUN_KEY, "left_semi")


def split_into_payload_runs(payloads: DataFrame) -> DataFrame:
    """Make each payload a separate run by prefixing its ``batch_id`` with its ``payload_id``."""
    return payloads.withColumn("batch_id", F.concat_ws(" ", "payload_id", "batch_id"))


def restore_batch_ids(payload_runs: DataFrame) -> DataFrame:
    """Restore ``payload_id`` and ``batch_id`` downstream of :func:`split_into_payload_runs`."""
    parts = F.split("batch_id", " ", 2)
    return payload_runs.withColumns(
        {"payload_id": parts[0].cast("long"), "batch_id": F.get(parts, 1)}
    )


def validate_for_loading(
    payloads: DataFrame, indicators: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Validate the payload elements of the sources in ``ranges`` and add an ``in_scope`` flag.

    An element is in scope if its date is in range and not blocked. Ranges are joined at payload
    level to avoid shuffling readings by source, since one source may hold a third of them.
    """
    scope_columns = ["from_date", "to_date", "blocked_dates"]
    with_ranges = broadcast_or_salted_join(
        payloads,
        ranges.select(*SOURCE_COLUMNS, *scope_columns),
        SOURCE_COLUMNS,
        ["payload_id"],
    )
    day = observed_date()
    is_blocked = F.array_contains("blocked_dates", day).eqNullSafe(True)
    in_scope = day.between(F.col("from_date"), F.col("to_date")) & ~is_blocked
    return (
        judge(with_ranges, indicators)
        .withColumn("in_scope", in_scope)
        .drop(*scope_columns)
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the most recently fetched reading per natural key, even if its value is null."""
    return _keep_latest_fetch(readings, READING_COLUMNS).select(*_DEDUPLICATED_COLUMNS)


def deduplicate_elements(valid_elements: DataFrame) -> DataFrame:
    """Deduplicate valid elements in the same way as :func:`deduplicate_readings`.

    The row hash is larger than the raw value, so it is computed after the shuffle.
    """
    columns = [
        "raw_value" if name == "source_row_hash" else name for name in READING_COLUMNS
    ]
    return (
        _keep_latest_fetch(valid_elements, columns)
        .select("*", keys.row_fingerprint())
        .select(*_DEDUPLICATED_COLUMNS)
    )


def _keep_latest_fetch(readings: DataFrame, columns: list[str]) -> DataFrame:
    replaced_count = (F.count("*") - 1).alias("replaced_rows")
    versions = readings.select(*columns, *FETCH_ORDER)
    return get_latest_per_key(versions, NATURAL_KEY, FETCH_ORDER, replaced_count)


def compute_window_coverage(payload_counts: DataFrame) -> DataFrame:
    """Report whether the readings cover the start and end of each window in successful runs."""
    run_errors = F.sum("error_count").over(Window.partitionBy(*RUN_KEY))
    return (
        _aggregate_window_counts(payload_counts)
        .withColumn("run_errors", run_errors)
        .filter("run_errors = 0")
        .select(
            *RUN_KEY,
            *_WINDOW_COLUMNS,
            "first_observed_at",
            "last_observed_at",
            "verdict",
        )
    )


def _aggregate_window_counts(payload_counts: DataFrame) -> DataFrame:
    """Aggregate counts and classify coverage per window, combining split and repeated requests."""
    first_observed = F.col("first_observed_at")
    last_observed = F.col("last_observed_at")
    start = F.col("window_start")
    end = F.col("window_end")
    is_daily = keys.is_pollen()
    starts_late = F.when(is_daily, first_observed.cast("date") > start).otherwise(
        first_observed > midnight(start)
    )
    ends_early = F.when(is_daily, last_observed.cast("date") < end).otherwise(
        last_observed < at_hour(end, 23)
    )
    coverage_status = (
        F.when(first_observed.isNull(), "empty")
        .when(starts_late & ends_early, "missing_both")
        .when(starts_late, "missing_start")
        .when(ends_early, "missing_end")
        .otherwise("covered")
    )
    return (
        payload_counts.groupBy(*RUN_KEY, *_WINDOW_COLUMNS)
        .agg(
            *[F.sum(name).alias(name) for name in ["error_count", *_ELEMENT_COUNTS]],
            (F.count_distinct("fetch_start", "fetch_end") - 1).alias("split_events"),
            F.min(first_observed).alias("first_observed_at"),
            F.max(last_observed).alias("last_observed_at"),
        )
        .withColumn("verdict", coverage_status)
    )


def failed_runs(errors: DataFrame) -> DataFrame:
    """Return one row per failed run, with its first error messages in ``first_errors``.

    Spark limits each task to ``MAX_REPORTED_ERRORS`` rows per run before the shuffle.
    """
    run_window = Window.partitionBy(*RUN_KEY).orderBy("payload_id", "position")
    sorted_messages = F.sort_array(F.collect_list(F.struct("place", "message")))[
        "message"
    ]
    return (
        errors.withColumn("place", F.row_number().over(run_window))
        .filter(F.col("place") <= MAX_REPORTED_ERRORS)
        .groupBy(*RUN_KEY)
        .agg(F.array_join(sorted_messages, "; ").alias("first_errors"))
    )


def run_summaries(
    payload_counts: DataFrame,
    failures: DataFrame,
    readings: DataFrame,
    ranges: DataFrame,
) -> DataFrame:
    """Summarize each run's date range, counters and status, with errors or warnings in ``message``.

    ``readings`` holds the runs' readings before deduplication. Failed runs report row counts of
    zero, and runs whose source has no range are excluded.
    """
    coverage_warning = F.when(
        F.col("verdict") != "covered",
        message("%s..%s is %s", *_WINDOW_COLUMNS, "verdict"),
    )
    runs = (
        _aggregate_window_counts(payload_counts)
        .groupBy(*RUN_KEY)
        .agg(
            F.min("window_start").alias("window_start"),
            F.max("window_end").alias("window_end"),
            F.count("*").alias("window_count"),
            *[F.sum(name).alias(name) for name in ["error_count", "split_events"]],
            *[F.sum(name).alias(name) for name in _ELEMENT_COUNTS],
            F.count(coverage_warning).alias("uncovered_windows"),
            F.array_join(F.sort_array(F.collect_list(coverage_warning)), ", ").alias(
                "uncovered"
            ),
        )
    )
    succeeded = F.col("error_count") == 0
    row_count_columns = [*_ELEMENT_COUNTS, "records_upserted", "duplicate_records"]
    error_message = message("%s error(s): %s", "error_count", "first_errors")
    return (
        runs.join(_count_run_keys(readings), RUN_KEY, "left")
        .join(failures, RUN_KEY, "left")
        .join(ranges.select(*SOURCE_COLUMNS, "blocked_dates"), SOURCE_COLUMNS)
        .select(
            "batch_id",
            keys.source_key(),
            *SOURCE_COLUMNS,
            *_WINDOW_COLUMNS,
            F.expr("window_count + 2 * split_events AS windows_requested"),
            *[
                F.expr(f"if(error_count = 0, coalesce({name}, 0), 0) AS {name}")
                for name in row_count_columns
            ],
            "split_events",
            "error_count",
            F.when(succeeded, SUCCESS).otherwise(FAILED).alias("status"),
            F.when(succeeded, _warning_message())
            .otherwise(error_message)
            .alias("message"),
        )
    )


def _count_run_keys(readings: DataFrame) -> DataFrame:
    """Count distinct and duplicate keys per run, shuffling each day's hours as one bitmask."""
    observed_at = F.col("observed_at")
    day_bucket = F.timestamp_add("HOUR", -F.hour(observed_at), observed_at)
    daily_counts = readings.groupBy(
        *RUN_KEY, "indicator_code", "local_hour_occurrence", day_bucket
    ).agg(
        F.count("*").alias("offers"),
        F.bit_count(F.bit_or(hour_bit(observed_at))).alias("hours"),
    )
    return daily_counts.groupBy(*RUN_KEY).agg(
        F.expr("sum(hours) AS records_upserted"),
        F.expr("sum(offers - hours) AS duplicate_records"),
    )


def _warning_message() -> Column:
    skipped_dates = F.expr(
        "filter(blocked_dates, day -> day >= window_start AND day <= window_end)"
    )
    warning_text = F.concat_ws(
        " | ",
        F.when(
            F.array_size(skipped_dates) > 0,
            message("skipped blocked dates %s", skipped_dates),
        ),
        F.when(
            F.col("trimmed_out_of_window") > 0,
            message("%s row(s) lay outside the fetched range", "trimmed_out_of_window"),
        ),
        F.when(
            F.col("uncovered_windows") > 0,
            message("%s window(s) not covered: %s", "uncovered_windows", "uncovered"),
        ),
    )
    return F.when(warning_text != "", warning_text)


def summarize_sources(runs: DataFrame, batch: DataFrame) -> DataFrame:
    """Aggregate run counters and upserted row counts per source."""
    failed = F.col("status") == FAILED
    warning = F.when(~failed, F.col("message"))
    upsert_counts = batch.groupBy(*SOURCE_COLUMNS).agg(
        F.count("*").alias("rows_upserted")
    )
    return (
        runs.groupBy("source_key", *SOURCE_COLUMNS)
        .agg(
            F.count("*").alias("run_count"),
            F.count_if(failed).alias("failed_runs"),
            *[F.sum(name).alias(name) for name in SOURCE_COUNTERS],
            F.count(warning).alias("runs_with_warnings"),
        )
        .join(upsert_counts, SOURCE_COLUMNS, "left")
        .fillna(0, ["rows_upserted"])
        .drop(*SOURCE_COLUMNS)
    )


def summarize_indicators(runs: DataFrame, batch: DataFrame) -> DataFrame:
    """Count a batch's rows per source and indicator, with each source's read and trimmed totals."""
    series_counts = batch.groupBy(keys.source_key(), "indicator_code").agg(
        F.count("*").alias("row_count")
    )
    source_totals = series_counts.groupBy("source_key").agg(
        F.sum("row_count").alias("measurements_normalized")
    )
    element_counts = runs.groupBy("source_key").agg(
        *[F.sum(name).alias(name) for name in _ELEMENT_COUNTS]
    )
    return series_counts.join(
        source_totals.join(element_counts, "source_key"), "source_key"
    )
