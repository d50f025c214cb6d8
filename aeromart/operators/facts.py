"""Staged readings and the two fact tables: hourly air quality and daily pollen.

Every computation is scoped to one series and day. Each group has about 24 rows regardless of a
station's data volume, and a fact table can be rebuilt for some dates without reading the others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromart.functions import clock, keys
from aeromart.functions.row_hashes import pack_hashes, unpack_hashes
from aeromart.operators.sieve import split_by_keys
from aeromart.runtime import estimate_input_bytes, estimate_task_count
from aeromart.schemas import (
    DAY_PROFILE_COLUMNS,
    HOURLY_FACT_ROWS,
    POLLEN_FACT_ROWS,
    SERIES_KEY,
    SOURCE_TIME_ZONE,
)

SERIES_DAY_KEY = [*SERIES_KEY, "observed_date"]
FACT_BYTES_PER_TASK = 16 << 20

STAGED_COLUMNS = """
    source_type station_key indicator_key station_id observed_at observed_at_local observed_date
    date_key observed_clock_hour local_hour_occurrence source_timezone_name indicator_code
    indicator_name value_numeric source_row_hash extracted_at
""".split()


def with_star_keys(rows: DataFrame) -> DataFrame:
    """Add ``station_key``, ``indicator_key`` and the ``date_key`` of ``observed_date``."""
    return rows.select(
        "*",
        keys.station_key(),
        keys.indicator_key(),
        keys.date_key(F.col("observed_date")),
    )


def dated(readings: DataFrame) -> DataFrame:
    """Add ``observed_date``, unless it is already present as a partition column."""
    if "observed_date" in readings.columns:
        return readings
    return readings.withColumn("observed_date", clock.observed_date())


def get_air_readings(measurements: DataFrame) -> DataFrame:
    return dated(measurements.filter(keys.is_air_quality()))


def stage(measurements: DataFrame) -> DataFrame:
    """Return every reading with its station, indicator, date and clock-hour keys."""
    return _with_staging_columns(dated(measurements)).select(*STAGED_COLUMNS)


def _with_staging_columns(readings: DataFrame) -> DataFrame:
    return with_star_keys(readings).withColumns(
        {
            "observed_at_local": F.col("observed_at"),
            "observed_clock_hour": F.hour("observed_at"),
            "source_timezone_name": F.lit(SOURCE_TIME_ZONE),
        }
    )


def dst_transition_flags(day: Column) -> dict[str, Column]:
    """Return flags indicating whether ``day`` is a daylight saving time (DST) transition."""
    is_spring_forward = day == clock.spring_forward_day(F.year(day))
    is_autumn_fallback = day == clock.autumn_fallback_day(F.year(day))
    return {
        "is_spring_forward_day": is_spring_forward,
        "is_autumn_fallback_day": is_autumn_fallback,
        "is_expected_dst_transition_day": is_spring_forward | is_autumn_fallback,
    }


def with_day_completeness(days: DataFrame) -> DataFrame:
    """Add completeness flags from ``measurements_in_day`` and ``distinct_clock_hours_in_day``.

    A complete day has 23 rows in 23 hours on the spring DST transition, 25 in 24 on the autumn
    one and 24 in 24 otherwise. Which hour is skipped or repeated is not checked.
    """
    return (
        days.withColumns(dst_transition_flags(F.col("observed_date")))
        .selectExpr(
            "*",
            "24 - int(is_spring_forward_day) + int(is_autumn_fallback_day)"
            " AS expected_measurements_in_day",
            "24 - int(is_spring_forward_day) AS expected_distinct_clock_hours_in_day",
            "measurements_in_day > distinct_clock_hours_in_day AS has_repeated_clock_hour",
            "distinct_clock_hours_in_day < 24 AS has_missing_clock_hour",
        )
        .selectExpr(
            "*",
            "measurements_in_day = expected_measurements_in_day"
            " AND distinct_clock_hours_in_day = expected_distinct_clock_hours_in_day"
            " AS is_complete_day_series",
            "has_repeated_clock_hour OR has_missing_clock_hour"
            " AS has_repeated_or_skipped_clock_hour",
        )
        .selectExpr("*", "NOT is_complete_day_series AS has_unexpected_clock_pattern")
    )


def day_count_aggregates() -> list[Column]:
    """Return the per-series daily aggregates that :func:`with_day_completeness` requires."""
    hour_bitmask = F.bit_or(clock.hour_bit(F.col("observed_at")))
    return [
        F.count("*").alias("measurements_in_day"),
        F.bit_count(hour_bitmask).cast("long").alias("distinct_clock_hours_in_day"),
    ]


def compute_daily_series_stats(measurements: DataFrame) -> DataFrame:
    """Compute daily counts and completeness flags for each air-quality series."""
    daily_counts = (
        get_air_readings(measurements)
        .groupBy(*SERIES_DAY_KEY)
        .agg(*day_count_aggregates())
    )
    return with_day_completeness(daily_counts).select(
        keys.station_key(), keys.indicator_key(), "observed_date", *DAY_PROFILE_COLUMNS
    )


def air_quality_profile(measurements: DataFrame) -> DataFrame:
    """Return each air-quality reading with its daily slot and its day's completeness flags."""
    return _build_hourly_rows(get_air_readings(measurements))


def _build_hourly_rows(
    readings: DataFrame, window_key: Sequence[str] = SERIES_DAY_KEY
) -> DataFrame:
    window_spec = Window.partitionBy(*window_key).orderBy(
        "observed_at", "local_hour_occurrence"
    )
    full_day_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    hour_bitmask = F.bit_or(clock.hour_bit(F.col("observed_at"))).over(full_day_window)
    readings_with_counts = readings.withColumns(
        {
            "slot_sequence_in_day": (F.row_number().over(window_spec) - 1).cast("long"),
            "measurements_in_day": F.count("*").over(full_day_window),
            "distinct_clock_hours_in_day": F.bit_count(hour_bitmask).cast("long"),
        }
    )
    return _with_hourly_fact_columns(readings_with_counts)


def _build_regular_hourly_rows(readings: DataFrame) -> DataFrame:
    """Fast path of :func:`_build_hourly_rows` for days with one reading in each of 24 hours.

    The slot equals the clock hour, so no window function is needed.
    """
    counts = dict.fromkeys(
        ["measurements_in_day", "distinct_clock_hours_in_day"], F.expr("24L")
    )
    slot = {"slot_sequence_in_day": F.hour("observed_at").cast("long")}
    return _with_hourly_fact_columns(readings.withColumns(slot | counts))


def _find_irregular_days(readings: DataFrame) -> DataFrame:
    """Return the series-day keys that do not have exactly one reading in each of 24 hours."""
    daily_counts = readings.groupBy(*SERIES_DAY_KEY).agg(*day_count_aggregates())
    is_regular = F.expr(
        "measurements_in_day = 24 AND distinct_clock_hours_in_day <=> 24"
    )
    return daily_counts.filter(~is_regular).select(*SERIES_DAY_KEY)


def _with_hourly_fact_columns(readings_with_counts: DataFrame) -> DataFrame:
    return (
        with_day_completeness(_with_staging_columns(readings_with_counts))
        .withColumn("hour_key", F.col("observed_clock_hour"))
        .withColumnRenamed("local_hour_occurrence", "hour_occurrence_in_day")
        .select(*HOURLY_FACT_ROWS.names, "indicator_name")
    )


def hourly_fact(measurements: DataFrame) -> DataFrame:
    """Build the hourly fact table, keeping both rows of a repeated clock hour."""
    return air_quality_profile(measurements).drop("indicator_name")


def build_clustered_hourly_fact(
    measurements: DataFrame, partition_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Build the hourly fact for writing, with one shuffle for both windowing and file layout.

    Range partitions are evenly sized regardless of skew across dates and stations. Their number
    scales with the size of a large input; a small input is coalesced into a few files.
    """
    num_tasks = estimate_task_count(measurements, FACT_BYTES_PER_TASK)
    return _build_range_partitioned_rows(
        get_air_readings(measurements), partition_columns or {}, num_tasks
    )


def build_copartitioned_hourly_fact(
    measurements: DataFrame, partition_columns: Mapping[str, Column]
) -> DataFrame:
    """Like :func:`build_clustered_hourly_fact`, for stored input co-partitioned with the fact.

    Regular 24-hour days need no window function, so they are processed in the scan task and only
    irregular days are shuffled. A small input is shuffled in full. A large one is scanned several
    times.
    """
    if (estimate_input_bytes(measurements) or 0) <= FACT_BYTES_PER_TASK:
        return build_clustered_hourly_fact(measurements, partition_columns)
    readings = get_air_readings(measurements)
    num_tasks = estimate_task_count(measurements, FACT_BYTES_PER_TASK)
    irregular, regular = split_by_keys(readings, _find_irregular_days(readings))
    regular_rows = _build_regular_hourly_rows(regular).drop("indicator_name")
    return _build_range_partitioned_rows(
        irregular, partition_columns, num_tasks
    ).unionByName(regular_rows)


def _build_range_partitioned_rows(
    readings: DataFrame, partition_columns: Mapping[str, Column], num_tasks: int
) -> DataFrame:
    packed = pack_hashes(readings).withColumns(partition_columns)
    range_key = [*partition_columns, "observed_date", *SERIES_KEY]
    if num_tasks > readings.sparkSession.sparkContext.defaultParallelism:
        repartitioned = packed.repartitionByRange(num_tasks, *range_key)
    else:
        repartitioned = packed.repartitionByRange(*range_key)
    return _build_hourly_rows(unpack_hashes(repartitioned), range_key).drop(
        "indicator_name"
    )


def pollen_fact(measurements: DataFrame) -> DataFrame:
    """Build the daily pollen fact table.

    Two indicator names for one series and day produce two rows, which a data quality check reports.
    """
    daily_readings = (
        dated(measurements.filter(keys.is_pollen()))
        .groupBy(*SERIES_DAY_KEY, "indicator_name")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("observed_at", "value_numeric", "extracted_at")
            ],
            F.count("*").alias("measurements_in_day"),
        )
    )
    return with_star_keys(daily_readings).select(*POLLEN_FACT_ROWS.names)
