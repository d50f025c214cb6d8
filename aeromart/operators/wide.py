"""Simplified load that pivots air-quality responses into one wide row per station and hour.

It supports nine fixed indicators and does not use the indicator catalog. Unlike the main load, it
repairs staggered responses, in which each indicator's timestamps are shifted forward by a number of
hours equal to its position in the station's indicator list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromart.functions.clock import hours
from aeromart.functions.keys import is_air_quality
from aeromart.operators.merging import get_latest_per_key
from aeromart.operators.payloads import (
    element_error_conditions,
    error_message,
    first_error,
    parse_fields,
    explode_payloads,
)
from aeromart.operators.runs import FETCH_ORDER
from aeromart.operators.skew import broadcast_or_salted_join
from aeromart.schemas import CORE_MEASURES

# Maps the service's indicator ids to the wide table's nine measure columns.
KNOWN_INDICATORS = {
    21: "pm10",
    23: "pm2_5",
    4: "co",
    3: "no2",
    1: "so2",
    6: "o3",
    37: "wd10",
    41: "ws10",
    66: "temp",
}


def validate_known_indicators(payloads: DataFrame) -> DataFrame:
    """Explode air-quality payloads, adding the indicator code if known and an ``error`` if invalid.

    Timestamps and values of unknown indicators are not validated, as those rows are dropped later.
    """
    codes = _map_by_indicator_id(F.lit(list(KNOWN_INDICATORS.values())))
    is_known = F.isnotnull("indicator_code")
    error_conditions = element_error_conditions()
    for name in ("bad_timestamp", "bad_number"):
        error_conditions[name] = is_known & error_conditions[name]
    return (
        parse_fields(explode_payloads(payloads.filter(is_air_quality())))
        .withColumn("indicator_code", F.try_element_at(codes, "indicator_id"))
        .withColumn("error", first_error(error_conditions))
        .select(
            "payload_id",
            "position",
            "station_id",
            "fetched_at",
            "error",
            error_message().alias("message"),
            F.expr("24L * (datediff(fetch_end, fetch_start) + 1) AS expected_hours"),
            "indicator_id",
            "indicator_code",
            F.when(is_known, F.col("observed_at")).alias("reported_at"),
            "value_numeric",
        )
    )


def detect_staggered_payloads(elements: DataFrame) -> DataFrame:
    """Return one row per payload with ``is_usable``, ``is_staggered`` and its first error."""
    return (
        elements.groupBy("payload_id", "expected_hours")
        .agg(
            F.count("indicator_code").alias("known_rows"),
            F.count_distinct("reported_at").alias("distinct_times"),
            (F.count("error") == 0).alias("is_usable"),
            F.expr(
                "min_by(message, position) FILTER (WHERE error IS NOT NULL) AS message"
            ),
        )
        .withColumn("is_staggered", _is_staggered())
    )


def _is_staggered() -> Column:
    """Check for more distinct timestamps than requested hours, which indicates shifted series."""
    return F.expr("distinct_times > greatest(expected_hours, 0)")


def with_payload_flags(elements: DataFrame) -> DataFrame:
    """Add the payload-level ``is_usable`` and ``is_staggered`` flags to each element.

    Computes the same flags as :func:`detect_staggered_payloads` using window functions, which
    avoids a second pass and a shuffle.
    """
    payload_window = Window.partitionBy("payload_id")
    time_rank = F.dense_rank().over(
        payload_window.orderBy(F.asc_nulls_last("reported_at"))
    )
    return (
        elements.withColumn(
            "time_rank", F.when(F.isnull("reported_at"), 0).otherwise(time_rank)
        )
        .withColumns(
            {
                "distinct_times": F.max("time_rank").over(payload_window),
                "is_usable": F.count("error").over(payload_window) == 0,
            }
        )
        .withColumn("is_staggered", _is_staggered())
        .drop("time_rank", "distinct_times", "expected_hours")
    )


def refusals(validated: DataFrame) -> DataFrame:
    """Return one row per rejected payload, with its first error as ``message``."""
    errors = validated.filter("error IS NOT NULL")
    return errors.groupBy("payload_id").agg(
        F.min_by("message", "position").alias("message")
    )


def repair_staggered(validated: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the readings from usable payloads, correcting the timestamps of staggered ones."""
    shift = F.expr("if(is_staggered, coalesce(list_places[indicator_id], 0), 0)")
    readings = validated.filter("is_usable AND indicator_code IS NOT NULL")
    return broadcast_or_salted_join(
        readings,
        _get_indicator_positions(stations),
        ["station_id"],
        ["payload_id"],
        "left",
    ).select(
        "payload_id",
        "position",
        "station_id",
        "fetched_at",
        "indicator_code",
        "reported_at",
        shift.alias("shift_hours"),
        (F.col("reported_at") - hours(shift)).alias("observed_at"),
        "value_numeric",
    )


def _get_indicator_positions(stations: DataFrame) -> DataFrame:
    """Map known indicators to their first 1-based position in each station's list, 0 if absent."""
    indicator_ids = F.split("indicator_ids", ",")
    positions = [
        F.array_position(indicator_ids, str(known_id)).cast("int")
        for known_id in KNOWN_INDICATORS
    ]
    return stations.select(
        "station_id", _map_by_indicator_id(F.array(*positions)).alias("list_places")
    )


def _map_by_indicator_id(values: Column) -> Column:
    return F.map_from_arrays(F.lit(list(KNOWN_INDICATORS)).cast("array<long>"), values)


def pivot_latest_values(readings: DataFrame) -> DataFrame:
    """Pivot to one row per payload and timestamp, keeping each code's last value even if null."""
    last_values = [
        F.expr(
            f"max_by(value_numeric, if(indicator_code = '{code}', position, NULL)) AS {code}"
        )
        for code in CORE_MEASURES
    ]
    return readings.groupBy(*FETCH_ORDER, "station_id", "observed_at").agg(*last_values)


def build_wide_rows(readings: DataFrame) -> DataFrame:
    """Build one wide row per station and timestamp, using values from the latest payload only."""
    key = ["station_id", "observed_at"]
    return get_latest_per_key(pivot_latest_values(readings), key, FETCH_ORDER).drop(
        *FETCH_ORDER
    )
