"""City-level metrics. Stations are mapped to cities using the station register."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeromart.analytics.charts import finite_mean_exprs
from aeromart.analytics.timeseries import filter_non_circular_air_readings
from aeromart.functions import keys
from aeromart.functions.text import finite_or_null
from aeromart.operators import facts
from aeromart.operators.skew import broadcast_or_salted_join
from aeromart.schemas import SOURCE_COLUMNS

RANKED_CITIES = 10
MIN_SHARED_READINGS = 24


def with_city(df: DataFrame, register: DataFrame) -> DataFrame:
    """Add ``city_name`` by joining on ``station_key``, dropping stations without a city."""
    city_lookup = register.select("station_key", "city_name").dropna()
    salt_columns = sorted(
        {"station_key", "observed_date", "observed_at"}.intersection(df.columns)
    )
    return broadcast_or_salted_join(df, city_lookup, ["station_key"], salt_columns)


def rank_cities_by_daily_pm10(
    measurements: DataFrame, register: DataFrame, top: int = RANKED_CITIES
) -> DataFrame:
    """Return the ``top`` cities by mean PM10 for each day, using only complete station-days."""
    station_days = (
        facts.get_air_readings(measurements)
        .filter("indicator_code = 'pm10'")
        .groupBy(*SOURCE_COLUMNS, "observed_date")
        .agg(
            *facts.day_count_aggregates(),
            F.avg(finite_or_null(F.col("value_numeric"))).alias("day_mean"),
        )
    )
    complete_days = facts.with_day_completeness(station_days).filter(
        "is_complete_day_series AND day_mean IS NOT NULL"
    )
    # Round to nine decimal places so that floating-point summation order cannot break ties.
    rank_window = Window.partitionBy("observed_date").orderBy(
        F.round("pm10_mean", 9).desc(), "city_name"
    )
    return (
        with_city(
            complete_days.select(keys.station_key(), "observed_date", "day_mean"),
            register,
        )
        .groupBy("observed_date", "city_name")
        .agg(F.count("*").alias("station_count"), F.avg("day_mean").alias("pm10_mean"))
        .withColumn("city_rank", F.row_number().over(rank_window))
        .filter(F.col("city_rank") <= top)
        .select("observed_date", "city_name", "city_rank", "station_count", "pm10_mean")
    )


def join_pollen_with_weather(
    pollen_fact: DataFrame, slots: DataFrame, register: DataFrame
) -> DataFrame:
    """Left-join daily pollen counts to the same city's weather and PM10 metrics.

    Both sides are first aggregated by city and day to avoid join fan-out from multiple stations.
    """
    join_keys = ["city_name", "observed_date"]
    pollen = (
        with_city(pollen_fact, register)
        .groupBy(*join_keys, "indicator_code")
        .agg(
            F.max("value_numeric").alias("pollen_max"),
            F.count_distinct("station_id").alias("pollen_stations"),
        )
    )
    weather = (
        with_city(slots, register)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("air_slots"),
            F.max(finite_or_null(F.col("temp"))).alias("temp_max"),
            *finite_mean_exprs(["ws10", "pm10"]),
        )
    )
    return pollen.join(weather, join_keys, "left").fillna(0, ["air_slots"])


def compute_city_totals(measurements: DataFrame, register: DataFrame) -> DataFrame:
    """Compute the reading count and mean PM10 for each city."""
    is_pm10 = keys.is_air_quality() & (F.col("indicator_code") == "pm10")
    pm10 = F.when(is_pm10, finite_or_null(F.col("value_numeric")))
    station_totals = measurements.groupBy(*SOURCE_COLUMNS).agg(
        F.count("*").alias("rows"),
        F.sum(pm10).alias("pm10_sum"),
        F.count(pm10).alias("pm10_rows"),
    )
    return (
        with_city(station_totals.select(keys.station_key(), "*"), register)
        .groupBy("city_name")
        .agg(
            F.sum("rows").alias("reading_rows"),
            F.try_divide(F.sum("pm10_sum"), F.sum("pm10_rows")).alias("pm10_mean"),
        )
    )


def compute_station_agreement(
    measurements: DataFrame,
    register: DataFrame,
    min_readings: int = MIN_SHARED_READINGS,
) -> DataFrame:
    """Compare each sensor with the mean of its city's other sensors at the same timestamps.

    The leave-one-out mean is derived from the city's sum and count, so cost scales with the
    number of readings rather than station pairs. Correlation is null if either side is constant.
    """
    join_keys = ["city_name", "indicator_code", "observed_at", "local_hour_occurrence"]
    value = F.col("value_numeric")
    peer_mean = F.col("others")
    valid_readings = filter_non_circular_air_readings(measurements).filter(
        finite_or_null(value).isNotNull()
    )
    city_readings = with_city(valid_readings.select(keys.station_key(), "*"), register)
    city_totals = (
        city_readings.groupBy(*join_keys)
        .agg(F.sum(value).alias("total"), F.count("*").alias("sensors"))
        .filter("sensors > 1")
    )
    stddev_product = F.stddev_pop(value) * F.stddev_pop(peer_mean)
    both_vary = (F.max(value) > F.min(value)) & (
        F.max(peer_mean) - F.min(peer_mean) > 1e-9
    )
    return (
        city_readings.join(city_totals, join_keys)
        .withColumn("others", F.expr("(total - value_numeric) / (sensors - 1)"))
        .groupBy("city_name", "station_id", "indicator_code")
        .agg(
            F.count("*").alias("shared_readings"),
            F.when(
                both_vary, F.try_divide(F.covar_pop(value, peer_mean), stddev_product)
            ).alias("correlation"),
            F.avg(value - peer_mean).alias("mean_difference"),
            F.avg(F.abs(value - peer_mean)).alias("mean_abs_difference"),
        )
        .filter(F.col("shared_readings") >= min_readings)
    )
