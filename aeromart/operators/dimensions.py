"""The dimensions of the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart import schemas
from aeromart.functions import calendar, keys
from aeromart.functions.clock import midnight, observed_date
from aeromart.functions.text import parse_flag
from aeromart.functions.wind import COMPASS_SECTORS, Sector
from aeromart.runtime import create_literal_df

MAX_WIND_SECTORS = 360


def dim_station(stations: DataFrame) -> DataFrame:
    """Return the manually maintained station list with ``is_default`` parsed as a boolean."""
    return stations.withColumn("is_default", parse_flag(F.col("is_default")))


def daily_inventory(measurements: DataFrame, bucket: Column | None = None) -> DataFrame:
    """Compute the daily ``row_count`` in two grouping sets: by source, and by indicator and name.

    This much smaller summary replaces the measurements wherever the full history is needed: in
    :func:`dim_date`, :func:`dim_indicator` and per-source row counts. If a source ``bucket`` is
    given, it is added to both grouping sets so that each bucket can be recomputed independently.
    """
    base_key = ["observed_at", "source_type"]
    if bucket is not None:
        measurements = measurements.withColumn("bucket", bucket)
        base_key = [*base_key, "bucket"]
    by_source = ["station_id"]
    by_name = ["indicator_code", "indicator_name"]
    return (
        measurements.withColumn("observed_at", midnight(observed_date()))
        .groupingSets(
            [base_key + by_source, base_key + by_name], *base_key, *by_source, *by_name
        )
        .agg(F.count("*").alias("row_count"))
    )


def dim_date(measurements: DataFrame) -> DataFrame:
    """Build the date dimension from the dates that have measurements. Gaps are not filled."""
    day = F.col("date_value")
    return (
        measurements.select(observed_date().alias("date_value"))
        .distinct()
        .select(keys.date_key(day), day)
        .withColumns(calendar.date_fields(day))
    )


def dim_indicator(measurements: DataFrame) -> DataFrame:
    """Return one row per indicator with its longest name. Ties go to the name that sorts last."""
    canonical_name = F.expr(
        "max_by(indicator_name, struct(length(indicator_name), indicator_name))"
    )
    return (
        measurements.select("source_type", "indicator_code", "indicator_name")
        .dropna()
        .distinct()
        .groupBy("source_type", "indicator_code")
        .agg(
            canonical_name.alias("indicator_name"),
            F.count("*").alias("source_name_variant_count"),
        )
        .select(
            keys.indicator_key(),
            "source_type",
            "indicator_code",
            "indicator_name",
            keys.expected_grain(),
            "source_name_variant_count",
        )
    )


def dim_time_hour(spark: SparkSession) -> DataFrame:
    hour = F.col("id").cast("int")
    return spark.range(0, 24, numPartitions=1).select(
        hour.alias("hour_key"),
        hour.alias("hour_number"),
        calendar.hour_label(hour).alias("hour_label"),
    )


def dim_wind_direction(spark: SparkSession) -> DataFrame:
    """Build the wind direction dimension from the eight compass sectors."""
    sectors = create_literal_df(spark, [sector._asdict() for sector in COMPASS_SECTORS])
    return sectors.to(schemas.WIND_SECTORS)


def wind_sectors(dimension: DataFrame) -> list[Sector]:
    """Collect a stored wind dimension, from which the views build their sector conditions."""
    rows = dimension.select(*Sector._fields).limit(MAX_WIND_SECTORS + 1).collect()
    if not 0 < len(rows) <= MAX_WIND_SECTORS:
        raise ValueError(
            f"the wind dimension must have 1 to {MAX_WIND_SECTORS} sectors"
        )
    return [Sector(*row) for row in rows]
