"""Quarantine readings that fail data quality checks so that a strict job can proceed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeromart.functions import keys
from aeromart.operators import facts
from aeromart.operators.merging import join_on_whole_key
from aeromart.operators.sieve import split_by_keys
from aeromart.operators.skew import broadcast_or_salted_join
from aeromart.operators.star_checks import ROW_COUNT_KIND
from aeromart.runtime import log, materialized, utc_now
from aeromart.schemas import NATURAL_KEY, SOURCE_TYPES
from aeromart.sinks.warehouse import Warehouse


def quarantine_readings(warehouse: Warehouse, now: datetime | None = None) -> int:
    """Move invalid readings to ``quarantine`` with all columns and a reason. Return the count.

    Call this after checking the marts: only partitions with a recorded failure or an unlisted
    station are read. Rows are written before they are deleted, so an interruption loses no data.
    """
    measurements = warehouse.measurements
    stations = warehouse.star["dim_station"].read()
    check_counts = _join_station_catalog(warehouse.check_tallies.read(), stations)
    failures = check_counts.filter(
        (F.col("check_kind") != ROW_COUNT_KIND) | F.isnull("is_listed")
    )
    candidates = measurements.read(warehouse.check_tallies.partitions_of(failures))
    with _find_invalid_readings(candidates, stations) as invalid_readings:
        if partitions := measurements.partitions_of(invalid_readings):
            quarantined = invalid_readings.withColumn(
                "quarantined_at", F.lit(now or utc_now())
            )
            warehouse.quarantine.upsert(quarantined, partitions=partitions)
            measurements.remove(invalid_readings, partitions)
        quarantined_count = invalid_readings.count()
    log.info(
        "%d readings were moved to %s", quarantined_count, warehouse.quarantine.path
    )
    return quarantined_count


def with_quarantine_reason(measurements: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the first matching quarantine ``reason`` to each reading, or null if it is valid.

    Keys collide in the hourly fact if readings share a clock hour and occurrence, and in the daily
    fact if a series has multiple names on one day. All readings with such a key are flagged.
    """
    slot = F.when(
        keys.is_air_quality(), F.struct(F.hour("observed_at"), "local_hour_occurrence")
    )
    key_window = Window.partitionBy(*facts.SERIES_DAY_KEY, slot)
    is_duplicate_key = F.when(
        keys.is_air_quality(), F.count("*").over(key_window) > 1
    ).otherwise(
        F.min("indicator_name").over(key_window)
        != F.max("indicator_name").over(key_window)
    )
    reason = (
        F.when(~F.col("source_type").isin(*SOURCE_TYPES), "stray_source_type")
        .when(F.isnull("is_listed"), "unlisted_station")
        .when(is_duplicate_key, "repeated_fact_key")
    )
    readings = _join_station_catalog(
        facts.dated(measurements).select("*", keys.station_key()), stations
    )
    return readings.select(*measurements.columns, reason.alias("reason"))


@contextmanager
def _find_invalid_readings(
    readings: DataFrame, stations: DataFrame
) -> Iterator[DataFrame]:
    """Validate without reading values or hashes, then fetch full rows only for invalid readings."""
    flagged = with_quarantine_reason(readings, stations).filter("reason IS NOT NULL")
    with materialized(
        flagged.select(*NATURAL_KEY, "reason").distinct(), "reasons"
    ) as reasons:
        candidates, _ = split_by_keys(readings, reasons.drop("reason"))
        with materialized(
            join_on_whole_key(candidates, reasons, NATURAL_KEY), "offenders"
        ) as invalid_readings:
            yield invalid_readings


def _join_station_catalog(df: DataFrame, stations: DataFrame) -> DataFrame:
    catalog = stations.selectExpr("station_key", "true AS is_listed").distinct()
    return broadcast_or_salted_join(
        df, catalog, ["station_key"], ["observed_date"], "left"
    )
