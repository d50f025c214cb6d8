"""The flat warehouse: views directly over the long table, and two slowly changing dimensions.

Unlike the star schema, its hourly view collapses a repeated clock hour into one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.functions import calendar, keys
from aeromart.functions.wind import COMPASS_SECTORS, Sector, wind_sector_fields
from aeromart.operators.facts import dated
from aeromart.operators.slots import measure_columns
from aeromart.schemas import (
    CORE_MEASURES,
    DATETIME_HOURS,
    MEASURES,
    SERIES_KEY,
    WIND_DIRECTION,
)

INSERTED = "inserted"
UNCHANGED = "unchanged"
RETAINED = "retained"

_CALENDAR_COLUMNS = """
    date_value year_number month_number month_name day_number day_name day_of_week_number
    hour_number
""".split()


def build_datetime_hours(measurements: DataFrame) -> DataFrame:
    """Return the calendar fields of each distinct timestamp, without truncating it to the hour."""
    timestamps = measurements.select("observed_at").distinct()
    fields = calendar.datetime_fields(F.col("observed_at"))
    return timestamps.withColumns(fields).select(*DATETIME_HOURS.names)


def upsert_dimension(
    stored: DataFrame, updates: DataFrame, key: Sequence[str], update_action: str
) -> DataFrame:
    """Upsert ``updates`` into a stored dimension. Rows are never deleted.

    ``action`` is ``inserted``, ``unchanged``, ``retained`` for a key missing from ``updates``, or
    the value of ``update_action`` for a changed row.
    """
    fields = F.struct(*[name for name in stored.columns if name not in key])
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), INSERTED)
        .when(new.isNull(), RETAINED)
        .when(old == new, UNCHANGED)
        .otherwise(update_action)
    )
    return (
        stored.select(*key, fields.alias("old"))
        .join(updates.select(*key, fields.alias("new")), list(key), "full")
        .select(*key, F.coalesce(new, old).alias("fields"), action.alias("action"))
        .select(*key, "fields.*", "action")
    )


def air_quality_hourly(
    measurements: DataFrame,
    *,
    station_id: int | None = None,
    measures: Sequence[str] = MEASURES,
    hours: DataFrame | None = None,
    sectors: Sequence[Sector] = COMPASS_SECTORS,
) -> DataFrame:
    """Pivot to one row per station and exact timestamp, with each measure's maximum value.

    Calendar labels come from the stored datetime dimension ``hours``, or are computed if omitted.
    """
    pivoted = (
        _filter_by_station(measurements, station_id)
        .filter(keys.is_air_quality())
        .groupBy("station_id", "observed_at")
        .agg(*measure_columns(list(dict.fromkeys([*measures, WIND_DIRECTION]))))
    )
    if hours is None:
        enriched = pivoted.withColumns(calendar.datetime_fields(F.col("observed_at")))
    else:
        enriched = pivoted.join(hours, "observed_at", "left")
    wind_fields = wind_sector_fields(sectors)
    return enriched.withColumns(wind_fields).select(
        "station_id",
        "observed_at",
        *_CALENDAR_COLUMNS,
        *[measure for measure in measures if measure in CORE_MEASURES],
        *wind_fields,
        *[measure for measure in measures if measure not in CORE_MEASURES],
        "month_short",
        "day_short",
    )


def pollen_daily(
    measurements: DataFrame, *, station_id: int | None = None
) -> DataFrame:
    """Return unaggregated pollen readings with their observation date."""
    pollen = _filter_by_station(measurements, station_id).filter(keys.is_pollen())
    reading_columns = ["indicator_code", "indicator_name", "value_numeric"]
    return dated(pollen).select(
        "station_id", "observed_at", "observed_date", *reading_columns
    )


def measurements_long(measurements: DataFrame) -> DataFrame:
    """Drop the hash and occurrence columns. Repeated readings are not deduplicated."""
    return measurements.drop("source_row_hash", "local_hour_occurrence")


def _filter_by_station(measurements: DataFrame, station_id: int | None) -> DataFrame:
    if station_id is None:
        return measurements
    return measurements.filter(F.col("station_id") == station_id)


def reconcile_legacy_table(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Reconcile the legacy long table with the current one, per series.

    The legacy table has one row per timestamp, so repeated readings are aggregated to their
    maximum value, as in the views.
    """
    time_key = [*SERIES_KEY, "observed_at"]
    combined = legacy.selectExpr(
        *time_key, "value_numeric", "true AS is_old"
    ).unionByName(current.selectExpr(*time_key, "value_numeric", "false AS is_old"))
    return (
        combined.groupBy(*time_key)
        .agg(
            F.expr("count_if(is_old) AS old_rows"),
            F.expr("count_if(NOT is_old) AS new_rows"),
            F.expr("max(if(is_old, value_numeric, NULL)) AS old"),
            F.expr("max(if(is_old, NULL, value_numeric)) AS new"),
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.expr("count_if(new_rows = 0) AS legacy_only"),
            F.expr("count_if(old_rows = 0) AS current_only"),
            F.expr("count_if(old_rows * new_rows > 0 AND old <=> new) AS equal_values"),
            F.expr(
                "count_if(old_rows * new_rows > 0 AND NOT old <=> new) AS different_values"
            ),
            F.expr("max(abs(old - new)) AS max_abs_difference"),
            F.expr("sum(greatest(new_rows - 1, 0)) AS collapsed_rows"),
        )
    )
