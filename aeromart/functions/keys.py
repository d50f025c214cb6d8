"""Surrogate keys and source properties, derived from the standard column names.

A key is null if any of its components is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeromart.schemas import AIR_QUALITY, POLLEN

# The monitoring service's names for its two indicator types.
AIR_API_TYPE = "INDICATOR"
POLLEN_API_TYPE = "POLLEN"


def source_key() -> Column:
    """Build the source key for jobs, watermarks and the audit log, e.g. ``pollen_station_25``."""
    return F.expr("concat(source_type, '_station_', station_id)").alias("source_key")


def station_key() -> Column:
    """Build the key that identifies a source in the star schema, e.g. ``pollen:25``."""
    return F.expr("concat(source_type, ':', station_id)").alias("station_key")


def indicator_key() -> Column:
    """Names an indicator in the star schema: ``air_quality:pm10``."""
    return F.expr("concat(source_type, ':', indicator_code)").alias("indicator_key")


def date_key(day: Column) -> Column:
    """Return the date as a yyyymmdd integer."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).alias(
        "date_key"
    )


def date_key_sql(day: str) -> str:
    return f"year({day}) * 10000 + month({day}) * 100 + day({day}) AS date_key"


def is_air_quality() -> Column:
    return F.col("source_type") == AIR_QUALITY


def is_pollen() -> Column:
    return F.col("source_type") == POLLEN


def api_type() -> Column:
    return (
        F.when(is_pollen(), POLLEN_API_TYPE).otherwise(AIR_API_TYPE).alias("api_type")
    )


def expected_grain() -> Column:
    """Return the source's reporting grain: daily for pollen, otherwise hourly."""
    return F.when(is_pollen(), "daily").otherwise("hourly").alias("expected_grain")


def row_fingerprint() -> Column:
    """Return the SHA-1 hash of a reading's key and its unparsed value (``raw_value``)."""
    iso_time = F.expr("replace(CAST(observed_at AS string), ' ', 'T')")
    key_columns = [
        "source_type",
        "station_id",
        iso_time,
        "indicator_code",
        "local_hour_occurrence",
    ]
    return F.sha1(F.concat_ws("|", *key_columns, "raw_value")).alias("source_row_hash")
