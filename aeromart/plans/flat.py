"""Refresh the flat warehouse's dimensions and publish its views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.operators import dimensions, flat
from aeromart.plans.derived import find_stale_partitions
from aeromart.plans.marts import refresh_inventory
from aeromart.runtime import run_concurrently, materialize
from aeromart.schemas import CORE_MEASURES
from aeromart.sinks.table import Table
from aeromart.sinks.warehouse import Warehouse


def refresh_indicators(table: Table, measurements: DataFrame) -> DataFrame:
    """Upsert indicators, keeping codes missing from the source. Return the action per key."""
    return _refresh(table, dimensions.dim_indicator(measurements), changed="updated")


def refresh_hours(
    table: Table, measurements: DataFrame, source_version: int = 0
) -> DataFrame:
    """Upsert the measurement timestamps, repairing stale fields. Return the action per key."""
    return _refresh(
        table, flat.build_datetime_hours(measurements), "repaired", source_version
    )


def _refresh(
    table: Table, updates: DataFrame, changed: str, source_version: int = 0
) -> DataFrame:
    refreshed = flat.upsert_dimension(table.read(), updates, table.key, changed)
    refreshed = materialize(refreshed, "dimension")
    table.replace(refreshed, source_version=source_version)
    return refreshed.select(*table.key, "action")


def refresh_flat_dimensions(warehouse: Warehouse) -> None:
    """Refresh the indicator and datetime dimensions and overwrite the wind sectors.

    Only measurement partitions that changed since the last refresh are read.
    """

    def refresh_indicator_dimension() -> None:
        refresh_inventory(warehouse)
        refresh_indicators(warehouse.flat_indicators, warehouse.inventory.read())

    spark = warehouse.spark
    version = warehouse.measurements.snapshot().version
    changed = warehouse.measurements.read(
        find_stale_partitions(warehouse, warehouse.flat_hours)
    )
    run_concurrently(
        spark,
        refresh_indicator_dimension,
        lambda: refresh_hours(warehouse.flat_hours, changed, version),
        lambda: warehouse.flat_wind_sectors.replace(
            dimensions.dim_wind_direction(spark)
        ),
    )


def publish_flat_views(
    warehouse: Warehouse,
    *,
    air_station_id: int | None = None,
    pollen_station_id: int | None = None,
    measures: Sequence[str] = CORE_MEASURES,
) -> dict[str, DataFrame]:
    """Register the three flat temp views, optionally filtering the air and pollen views by station.

    A view filtered to one station has a leading ``dataset_scope`` column identifying it.
    """
    measurements = warehouse.measurements.read(date_as="observed_date")
    hourly = flat.air_quality_hourly(
        measurements,
        station_id=air_station_id,
        measures=measures,
        hours=warehouse.flat_hours.read(),
        sectors=dimensions.wind_sectors(warehouse.flat_wind_sectors.read()),
    )
    pollen = flat.pollen_daily(measurements, station_id=pollen_station_id)
    views = {
        "flat_air_quality_hourly": _with_dataset_scope(hourly, air_station_id),
        "flat_pollen_daily": _with_dataset_scope(pollen, pollen_station_id),
        "flat_measurements_long": flat.measurements_long(
            measurements.drop("observed_date")
        ),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def _with_dataset_scope(view: DataFrame, station_id: int | None) -> DataFrame:
    if station_id is None:
        return view
    return view.select(F.lit(f"station_{station_id}_only").alias("dataset_scope"), "*")
