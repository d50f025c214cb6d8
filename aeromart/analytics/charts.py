"""Aggregates for the dashboard charts. All use partial aggregation before any shuffle."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromart.functions import calendar
from aeromart.functions.text import finite_or_null
from aeromart.functions.wind import COMPASS_SECTORS, wind_sector_fields
from aeromart.schemas import SERIES_KEY, WIND_DIRECTION

# SQL predicates that select the wide-format rows usable in charts.
QUALITY_FILTERS = {
    "with_wind_speed": "ws10 IS NOT NULL",
    "with_valid_direction": "wd10 BETWEEN 0 AND 360",
    "with_both_pm": "pm10 IS NOT NULL AND pm2_5 IS NOT NULL",
    "with_humidity": "hum IS NOT NULL",
    "with_rain": "rain IS NOT NULL",
}
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}
PERCENTILE_ACCURACY = 2000


def finite_mean_exprs(measures: Iterable[str]) -> list[Column]:
    return [
        F.avg(finite_or_null(F.col(measure))).alias(f"{measure}_mean")
        for measure in measures
    ]


def _with_wind_sector(slots: DataFrame) -> DataFrame:
    return slots.withColumn("wind_sector", wind_sector_fields()["wind_sector"])


def build_wind_rose(slots: DataFrame) -> DataFrame:
    """Compute mean wind speed per station, season and sector. Empty sectors are null, not 0."""
    sector = F.col("wind_sector")
    speed = F.col("ws10")
    sector_codes = [point.sector_code for point in COMPASS_SECTORS]
    season = calendar.season(F.month("observed_date")).alias("season")
    return (
        _with_wind_sector(slots)
        .groupBy("station_key", season)
        .agg(
            F.count_if(sector.isNotNull() & speed.isNotNull()).alias("wind_slots"),
            *[
                F.avg(F.when(sector == c, speed)).alias(f"ws10_avg_{c.lower()}")
                for c in sector_codes
            ],
        )
    )


def summarize_pollution_by_wind_sector(slots: DataFrame) -> DataFrame:
    """Compute the frequency and mean pollutant levels of each wind sector per station."""
    measures = ("pm10", "pm2_5", "no2", "so2")
    slot_share = F.col("slot_count") / F.sum("slot_count").over(
        Window.partitionBy("station_key")
    )
    return (
        _with_wind_sector(slots.filter(QUALITY_FILTERS["with_valid_direction"]))
        .groupBy("station_key", "wind_sector")
        .agg(F.count("*").alias("slot_count"), *finite_mean_exprs(measures))
        .select(
            "station_key",
            "wind_sector",
            "slot_count",
            slot_share.alias("slot_share"),
            *[f"{measure}_mean" for measure in measures],
        )
    )


def count_slots_by_quality_filter(slots: DataFrame) -> DataFrame:
    """Count slots per station and month passing :data:`QUALITY_FILTERS`, singly and combined."""
    filters = QUALITY_FILTERS | {"passing_all": " AND ".join(QUALITY_FILTERS.values())}
    return slots.groupBy(
        "station_key", F.trunc("observed_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("slot_count"),
        *[
            F.count_if(F.expr(condition)).alias(name)
            for name, condition in filters.items()
        ],
    )


def build_weekday_hour_profile(slots: DataFrame) -> DataFrame:
    """Compute mean pollutant levels by station, weekday and hour, with sortable heat map labels."""
    measures = ("pm10", "pm2_5", "no2", "o3")
    weekday = F.col("day_of_week_number")
    hour = F.col("hour_number")
    return (
        slots.groupBy(
            "station_key",
            calendar.iso_weekday(F.col("observed_date")).alias("day_of_week_number"),
            F.col("hour_key").alias("hour_number"),
        )
        .agg(F.count("*").alias("slot_count"), *finite_mean_exprs(measures))
        .select(
            "station_key",
            weekday,
            hour,
            calendar.numbered_weekday(weekday).alias("day_label"),
            calendar.sortable_weekday(weekday).alias("day_short"),
            calendar.hour_label(hour).alias("hour_label"),
            "slot_count",
            *[f"{measure}_mean" for measure in measures],
        )
    )


def build_monthly_profile(measurements: DataFrame) -> DataFrame:
    """Compute monthly statistics per series. Wind direction is circular, so its mean is null."""
    value = finite_or_null(F.col("value_numeric"))
    month = F.col("month_number")
    is_non_circular = F.col("indicator_code") != WIND_DIRECTION
    return (
        measurements.groupBy(
            *SERIES_KEY,
            F.year("observed_at").alias("year_number"),
            F.month("observed_at").alias("month_number"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count(value).alias("value_count"),
            F.avg(value).alias("mean_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
        .select(
            *SERIES_KEY,
            "year_number",
            month,
            calendar.numbered_month(month).alias("month_label"),
            calendar.sortable_month(month).alias("month_short"),
            calendar.season(month).alias("season"),
            "row_count",
            "value_count",
            F.when(is_non_circular, F.col("mean_value")).alias("mean_value"),
            "min_value",
            "max_value",
        )
    )


def compute_annual_percentiles(measurements: DataFrame) -> DataFrame:
    """Estimate network-wide percentiles per indicator and year using mergeable sketches."""
    value = F.col("value_numeric")
    estimates = F.percentile_approx(
        value, list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        measurements.filter(finite_or_null(value).isNotNull())
        .groupBy(
            "source_type", "indicator_code", F.year("observed_at").alias("year_number")
        )
        .agg(
            F.count("*").alias("value_count"),
            F.min(value).alias("min_value"),
            *[estimates[index].alias(name) for index, name in enumerate(PERCENTILES)],
            F.max(value).alias("max_value"),
        )
    )
