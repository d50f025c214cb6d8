"""Status reports on warehouse contents and load history.

Each report first aggregates the readings map-side to one row per series or source.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromart.functions import keys
from aeromart.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    hour_index,
    wall_clock_micros,
)
from aeromart.operators.runs import SUCCESS
from aeromart.operators.skew import broadcast_or_salted_join
from aeromart.operators.watermarks import with_effective_watermark
from aeromart.schemas import NATURAL_KEY, SERIES_KEY, SOURCE_COLUMNS

RECENT_RUN_LIMIT = 10
# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14

_RUN_ORDER = ["created_at", "ingestion_audit_id"]


def series_totals(measurements: DataFrame, *extra_group_columns: Column) -> DataFrame:
    """Compute row counts and the time range per series, for coverage and completeness reports.

    Partial totals grouped by ``extra_group_columns`` can be combined with
    :func:`merge_series_totals`.
    """
    return measurements.groupBy(*SERIES_KEY, *extra_group_columns).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("value_numeric")).alias("null_value_rows"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
    )


def merge_series_totals(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy(*SERIES_KEY).agg(*_total_aggregates([]))


def compute_overall_totals(series: DataFrame) -> DataFrame:
    """Aggregate series totals into a single row, even if the input is empty."""
    distinct_columns = {
        "source_type_count": "source_type",
        "station_count": "station_id",
        "indicator_count": "indicator_code",
    }
    counts = [
        F.count_distinct(column).alias(name)
        for name, column in distinct_columns.items()
    ]
    return series.agg(*_total_aggregates(counts))


def source_totals(series: DataFrame) -> DataFrame:
    return series.groupBy(*SOURCE_COLUMNS).agg(
        *_total_aggregates([F.count("*").alias("indicator_count")])
    )


def _total_aggregates(extra_counts: list[Column]) -> list[Column]:
    return [
        F.expr("coalesce(sum(row_count), 0) AS row_count"),
        *extra_counts,
        F.expr("coalesce(sum(null_value_rows), 0) AS null_value_rows"),
        F.min("first_observed_at").alias("first_observed_at"),
        F.max("last_observed_at").alias("last_observed_at"),
    ]


def build_coverage_by_scope(overall: DataFrame, sources: DataFrame) -> DataFrame:
    """Union the overall and per-source totals, with ``scope`` set to ``all`` or the source key."""
    overall_coverage = overall.select(F.lit("all").alias("scope"), "*")
    source_coverage = sources.withColumns(
        {
            "scope": keys.source_key(),
            "source_type_count": F.lit(1),
            "station_count": F.lit(1),
        }
    )
    return overall_coverage.unionByName(
        source_coverage.select(*overall_coverage.columns)
    )


def indicator_completeness(series: DataFrame) -> DataFrame:
    """Count missing and null readings over each series' own time range, in wall-clock time.

    Daylight saving time is ignored: the skipped spring hour counts as missing, and repeated hours
    can mask gaps.
    """
    span = wall_clock_micros(F.col("last_observed_at")) - wall_clock_micros(
        F.col("first_observed_at")
    )
    step = F.when(keys.is_pollen(), MICROS_PER_DAY).otherwise(MICROS_PER_HOUR)
    return (
        series.withColumns({"span": span, "step": step})
        .withColumn("expected_rows", F.expr(_rounded_quotient("span", "step")) + 1)
        .withColumn("missing_rows", F.expr("greatest(expected_rows - row_count, 0)"))
        .select(
            *SERIES_KEY,
            "row_count",
            keys.expected_grain(),
            "expected_rows",
            "missing_rows",
            _percentage("missing_rows", "expected_rows").alias("missing_pct"),
            "null_value_rows",
            _percentage("null_value_rows", "row_count").alias("null_value_pct"),
            "first_observed_at",
            "last_observed_at",
        )
    )


def _rounded_quotient(dividend: str, divisor: str) -> str:
    """Build SQL for a quotient rounded half up, using integers to avoid floating-point error."""
    return f"(2 * {dividend} + {divisor}) DIV (2 * {divisor})"


def _percentage(numerator: str, denominator: str) -> Column:
    basis_points = _rounded_quotient(f"10000 * {numerator}", denominator)
    return F.expr(f"CAST(({basis_points}) * 0.01 AS decimal(5, 2))")


def limit_series(completeness: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows, ordered by source type, station and indicator code."""
    validate_limit(limit)
    return completeness.orderBy(*SERIES_KEY).limit(limit)


def recent_runs(audit: DataFrame, limit: int = RECENT_RUN_LIMIT) -> DataFrame:
    """Return the latest audit rows, ranked from 1. Each task emits only its top ``limit`` rows."""
    validate_limit(limit)
    newest_first = [F.desc(name) for name in _RUN_ORDER]
    detail_columns = [
        name for name in audit.columns if name not in (*_RUN_ORDER, "message")
    ]
    recency = F.row_number().over(Window.orderBy(*newest_first)).alias("recency")
    latest_runs = audit.orderBy(*newest_first).limit(limit)
    return latest_runs.select(
        recency, "ingestion_audit_id", "created_at", *detail_columns
    )


def validate_limit(limit: int) -> None:
    if limit < 1:
        raise ValueError(f"a limit must be at least 1, not {limit}")


def compute_source_health(
    sources: DataFrame,
    watermarks: DataFrame,
    audit: DataFrame,
    measurements: DataFrame,
    today: date,
) -> DataFrame:
    """Report watermark lag, run statistics and data freshness for each configured source."""
    run_order = F.struct(*_RUN_ORDER)
    succeeded = F.col("status") == SUCCESS
    run_stats = audit.groupBy("source_key").agg(
        F.count("*").alias("run_count"),
        F.count_if(~succeeded).alias("failed_runs"),
        F.max_by("status", run_order).alias("last_status"),
        F.max(F.when(succeeded, run_order)).alias("last_success"),
    )
    last_success = F.col("last_success")
    last_success_by_source = run_stats.select("source_key", "last_success")
    consecutive_failures = (
        broadcast_or_salted_join(
            audit.filter(~succeeded),
            last_success_by_source,
            ["source_key"],
            ["ingestion_audit_id"],
        )
        .filter(last_success.isNull() | (run_order > last_success))
        .groupBy("source_key")
        .agg(F.count("*").alias("failures_since_success"))
    )
    freshness = (
        measurements.filter("value_numeric IS NOT NULL")
        .groupBy(*SOURCE_COLUMNS)
        .agg(F.max("observed_at").alias("last_observed_at"))
    )
    return (
        with_effective_watermark(sources, watermarks)
        .join(run_stats, "source_key", "left")
        .join(consecutive_failures, "source_key", "left")
        .join(freshness, SOURCE_COLUMNS, "left")
        .fillna(0, ["run_count", "failed_runs", "failures_since_success"])
        .select(
            "source_key",
            "watermark_date",
            F.datediff(F.lit(today - timedelta(1)), "watermark_date").alias("lag_days"),
            "run_count",
            "failed_runs",
            "last_status",
            last_success["created_at"].alias("last_success_at"),
            "failures_since_success",
            "last_observed_at",
        )
    )


def detect_catalog_drift(
    sources: DataFrame, indicators: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Compare the indicators listed in the catalog with those stored for each source."""
    indicator_ids = F.explode(
        F.array_distinct(F.array_remove(F.split("indicator_ids", ","), ""))
    )
    catalog_series = (
        sources.select(*SOURCE_COLUMNS, "api_type", indicator_ids.alias("id_text"))
        .withColumn("indicator_id", F.col("id_text").cast("long"))
        .join(indicators, ["api_type", "indicator_id"])
        .groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("listed_ids"))
    )
    stored_series = (
        measurements.groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("stored_rows"),
            F.max("observed_at").alias("last_observed_at"),
        )
        .join(sources.select(*SOURCE_COLUMNS), SOURCE_COLUMNS)
    )
    state = (
        F.when(F.col("stored_rows") == 0, "listed_only")
        .when(F.col("listed_ids") == 0, "stored_only")
        .otherwise("both")
    )
    return (
        catalog_series.join(stored_series, SERIES_KEY, "full")
        .fillna(0, ["listed_ids", "stored_rows"])
        .select(
            keys.source_key(),
            "indicator_code",
            "listed_ids",
            "stored_rows",
            "last_observed_at",
            state.alias("state"),
        )
    )


def count_reload_revisions(fetched: DataFrame, measurements: DataFrame) -> DataFrame:
    """Compare fetched and stored readings by natural key and count revision types per series."""
    stored = measurements.selectExpr(
        *NATURAL_KEY, "value_numeric AS stored_value", "source_row_hash AS stored_hash"
    )
    rules = {
        "new_rows": "stored_hash IS NULL",
        "filled_rows": "stored_value IS NULL AND value_numeric IS NOT NULL",
        "withdrawn_rows": "stored_value IS NOT NULL AND value_numeric IS NULL",
        "corrected_rows": "stored_value != value_numeric",
        "unchanged_rows": "stored_hash = source_row_hash",
        "respelled_rows": "true",
    }
    revision_type = F.coalesce(
        *[F.when(F.expr(rule), name) for name, rule in rules.items()]
    )
    return (
        fetched.join(stored, NATURAL_KEY, "left")
        .withColumn("revision", revision_type)
        .groupBy(*SERIES_KEY)
        .agg(*[F.count_if(F.col("revision") == name).alias(name) for name in rules])
    )


def estimate_distinct_counts(measurements: DataFrame) -> DataFrame:
    """Estimate distinct stations, series and station-hours per source type, by month and overall.

    Monthly HyperLogLog sketches are merged for the overall rows, so the table is scanned once.
    """
    sketch_inputs = {
        "station_count": F.col("station_id"),
        "series_count": F.xxhash64("station_id", "indicator_code"),
        "station_hour_count": F.xxhash64(
            "station_id", hour_index(F.col("observed_at"))
        ),
    }
    month = F.expr("trunc(CAST(observed_at AS date), 'month') AS month")
    periods = F.expr(
        "explode(array(substring_index(CAST(month AS string), '-', 2), 'all'))"
    )
    return (
        measurements.groupBy("source_type", month)
        .agg(
            F.count("*").alias("row_count"),
            *[
                F.hll_sketch_agg(column, SKETCH_BITS).alias(name)
                for name, column in sketch_inputs.items()
            ],
        )
        .withColumn("period", periods)
        .groupBy("source_type", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ],
        )
    )
