"""Pivot air-quality readings into slots: one row per station, clock hour and occurrence.

Individual readings are never shuffled. Each task pre-aggregates its readings into slots and into
one bitmask per series and day, so stations with many indicators do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromart.functions import keys
from aeromart.functions.clock import hour_bit
from aeromart.operators.facts import (
    SERIES_DAY_KEY,
    get_air_readings,
    dst_transition_flags,
    with_day_completeness,
)
from aeromart.schemas import MEASURES, SOURCE_COLUMNS

_STATION_DAY_KEY = [*SOURCE_COLUMNS, "observed_date"]
_SLOT_KEY = [*_STATION_DAY_KEY, "hour_key", "hour_occurrence_in_day"]


def measure_columns(measures: Sequence[str] = MEASURES) -> list[Column]:
    """Build one ``max`` aggregate per indicator code, for a single-pass pivot."""
    if not all(code.isidentifier() for code in measures):
        raise ValueError(
            f"indicator codes hold only letters, digits and underscores: {measures}"
        )
    return [F.expr(measure_sql(code)) for code in measures]


def measure_sql(code: str) -> str:
    return f"max(value_numeric) FILTER (WHERE indicator_code = '{code}') AS `{code}`"


def pivot_slot_measures(
    measurements: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Pivot readings into slots with measures only, for charts that do not need clock flags."""
    slots = (
        _assign_slots(measurements).groupBy(*_SLOT_KEY).agg(*measure_columns(measures))
    )
    return slots.select(keys.station_key(), "*").drop("source_type")


def hourly_slots(
    measurements: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Pivot readings into slots with measures, a sequence number within the day and clock flags."""
    readings = _assign_slots(measurements)
    day = F.col("observed_date")
    station_day_window = Window.partitionBy(*_STATION_DAY_KEY).orderBy(
        "slot_first_observed_at", "hour_key", "hour_occurrence_in_day"
    )
    return (
        readings.unionByName(
            _get_irregular_slot_flags(readings), allowMissingColumns=True
        )
        .groupBy(*_SLOT_KEY)
        .agg(
            F.min("observed_at").alias("slot_first_observed_at"),
            F.max("observed_at").alias("slot_last_observed_at"),
            F.count("observed_at").alias("indicators_present_in_slot"),
            F.expr("any(has_repeated_or_skipped_clock_hour) IS TRUE AS has_anomaly"),
            F.expr("any(has_unexpected_clock_pattern) IS TRUE AS is_unexpected"),
            *measure_columns(measures),
        )
        .withColumn(
            "slot_sequence_in_day",
            (F.row_number().over(station_day_window) - 1).cast("long"),
        )
        .withColumns(dst_transition_flags(day))
        .select(
            keys.station_key(),
            "station_id",
            day,
            keys.date_key(day),
            "hour_key",
            "hour_occurrence_in_day",
            "slot_sequence_in_day",
            "slot_first_observed_at",
            "slot_last_observed_at",
            "indicators_present_in_slot",
            F.expr(
                "NOT is_unexpected AS all_loaded_indicators_have_complete_day_series"
            ),
            F.expr("has_anomaly AS any_indicator_has_clock_anomaly"),
            F.expr("is_unexpected AS any_indicator_has_unexpected_clock_pattern"),
            "is_expected_dst_transition_day",
            *measures,
        )
    )


def _assign_slots(measurements: DataFrame) -> DataFrame:
    return get_air_readings(measurements).selectExpr(
        *SERIES_DAY_KEY,
        "hour(observed_at) AS hour_key",
        "local_hour_occurrence AS hour_occurrence_in_day",
        "observed_at",
        "value_numeric",
    )


def _get_irregular_slot_flags(readings: DataFrame) -> DataFrame:
    """Return the clock flags of series-days without 24 regular hours, one row per occupied slot."""
    series_day_window = Window.partitionBy(*SERIES_DAY_KEY)
    hour_masks = (
        readings.groupBy(*SERIES_DAY_KEY, "hour_occurrence_in_day")
        .agg(
            F.count("*").alias("rows"),
            F.bit_or(hour_bit(F.col("observed_at"))).alias("hours"),
        )
        .withColumns(
            {
                "measurements_in_day": F.sum("rows").over(series_day_window),
                "distinct_clock_hours_in_day": F.bit_count(
                    F.bit_or("hours").over(series_day_window)
                ),
            }
        )
    )
    flag_columns = [
        "has_repeated_or_skipped_clock_hour",
        "has_unexpected_clock_pattern",
    ]
    return (
        with_day_completeness(hour_masks)
        .filter(" OR ".join(flag_columns))
        .withColumn("hour_key", F.expr("explode(sequence(0, 23))"))
        .filter("getbit(hours, hour_key) = 1")
        .select(*_SLOT_KEY, *flag_columns)
    )
