"""Queries for the flat warehouse's views, dimensions and legacy table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeromart.operators import flat
from aeromart.plans.flat import refresh_hours, refresh_indicators
from aeromart.queries.workspace import warehouse_copy
from aeromart.sources.extracts import read_extract


def flat_air_quality_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Return all measures per station and timestamp, collapsing a repeated local hour into one row."""
    return flat.air_quality_hourly(read_extract(spark, folder, "measurements"))


def flat_pollen_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return unaggregated pollen readings with their date."""
    return flat.pollen_daily(read_extract(spark, folder, "measurements"))


def flat_measurements_long(spark: SparkSession, folder: str) -> DataFrame:
    """Return all readings without the hash and occurrence columns."""
    return flat.measurements_long(read_extract(spark, folder, "measurements"))


def refresh_dim_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Populate the indicator dimension from the legacy table, then refresh it from the current one."""
    table = warehouse_copy(spark, folder).flat_indicators
    refresh_indicators(table, read_extract(spark, folder, "legacy_measurements"))
    actions = refresh_indicators(table, read_extract(spark, folder, "measurements"))
    return table.read().join(actions, table.key)


def refresh_dim_datetime_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the legacy datetime dimension from the current readings and return it."""
    table = warehouse_copy(spark, folder).flat_hours
    legacy_hours = read_extract(spark, folder, "legacy_hours")
    table.replace(legacy_hours.withColumnRenamed("weekday_short", "day_short"))
    actions = refresh_hours(table, read_extract(spark, folder, "measurements"))
    return table.read().join(actions, table.key)


def compare_generations(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the legacy measurement table with the current one, per series."""
    return flat.reconcile_legacy_table(
        read_extract(spark, folder, "legacy_measurements"),
        read_extract(spark, folder, "measurements"),
    )
