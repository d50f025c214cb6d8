"""Reporting views over the star schema.

Calendar, hour and wind labels depend only on the row, so they are computed rather than joined.
The station and indicator dimensions grow with the network, so they have no broadcast hint: Spark
broadcasts them while they are small enough, and otherwise the joins are salted by timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.functions import calendar
from aeromart.functions.wind import COMPASS_SECTORS, Sector, wind_sector_fields
from aeromart.operators.skew import broadcast_or_salted_join
from aeromart.schemas import AIR_QUALITY, CORE_MEASURES, EXTRA_MEASURES

_STATION_COLUMNS = ["station_key", "station_id", "station_name", "city_name"]
_INDICATOR_COLUMNS = ["indicator_key", "indicator_code", "indicator_name"]


def with_station(
    df: DataFrame, stations: DataFrame, time: str = "observed_at"
) -> DataFrame:
    """Join the id, name and city from the station dimension; all are null if there is no match."""
    labels = stations.select(*_STATION_COLUMNS)
    return broadcast_or_salted_join(
        df.drop("station_id"), labels, ["station_key"], [time], "left"
    )


def with_canonical_name(df: DataFrame, indicators: DataFrame) -> DataFrame:
    join_keys = ["source_type", "indicator_code"]
    names = indicators.select(*join_keys, "indicator_name")
    return broadcast_or_salted_join(
        df.drop("indicator_name"), names, join_keys, ["observed_at"], "left"
    )


def air_quality_hourly(
    slots: DataFrame, stations: DataFrame, sectors: Sequence[Sector] = COMPASS_SECTORS
) -> DataFrame:
    """Return pollutant levels, weather and wind sector for each station and hour slot."""
    date_fields = calendar.date_fields(F.col("observed_date"))
    wind_fields = wind_sector_fields(sectors)
    return (
        with_station(slots, stations, "slot_first_observed_at")
        .withColumns(date_fields | wind_fields)
        .select(
            *_STATION_COLUMNS,
            "observed_date",
            "date_key",
            *date_fields,
            "hour_key",
            "hour_occurrence_in_day",
            "slot_sequence_in_day",
            F.col("hour_key").alias("hour_number"),
            calendar.hour_label(F.col("hour_key")).alias("hour_label"),
            F.col("slot_first_observed_at").alias("observed_at"),
            "slot_last_observed_at",
            "indicators_present_in_slot",
            "all_loaded_indicators_have_complete_day_series",
            "any_indicator_has_clock_anomaly",
            "any_indicator_has_unexpected_clock_pattern",
            "is_expected_dst_transition_day",
            *CORE_MEASURES,
            *wind_fields,
            *EXTRA_MEASURES,
        )
    )


def pollen_daily(
    fact: DataFrame, stations: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Return daily pollen counts with station, calendar and canonical indicator labels."""
    date_fields = calendar.date_fields(F.col("observed_date"))
    return (
        with_canonical_name(with_station(fact, stations), indicators)
        .withColumns(date_fields)
        .select(
            *_STATION_COLUMNS,
            "observed_date",
            "date_key",
            *date_fields,
            *_INDICATOR_COLUMNS,
            "observed_at",
            "value_numeric",
            "measurements_in_day",
        )
    )


def measurements_long(
    staged: DataFrame,
    hourly_fact: DataFrame,
    stations: DataFrame,
    indicators: DataFrame,
) -> DataFrame:
    """Return all readings with their labels, plus the hour slot and day flags for air quality.

    The hourly fact already contains every air-quality reading, so the other readings are unioned
    with it to avoid joining the two largest tables.
    """
    other_readings = staged.filter(F.col("source_type") != AIR_QUALITY)
    readings = hourly_fact.unionByName(other_readings, allowMissingColumns=True)
    return with_canonical_name(with_station(readings, stations), indicators).select(
        "source_type",
        *_STATION_COLUMNS,
        *_INDICATOR_COLUMNS,
        "observed_at",
        "observed_date",
        "date_key",
        "hour_key",
        "hour_occurrence_in_day",
        "slot_sequence_in_day",
        "observed_clock_hour",
        "source_timezone_name",
        "is_expected_dst_transition_day",
        "is_complete_day_series",
        "has_repeated_or_skipped_clock_hour",
        "has_unexpected_clock_pattern",
        "value_numeric",
        "source_row_hash",
        "extracted_at",
    )
