"""Annual report on air-quality limit values: annual means and exceedance counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeromart.analytics.timeseries import AIR_SERIES
from aeromart.functions import clock, keys
from aeromart.functions.text import finite_or_null

# Limits in µg/m³ for the hourly NO2 mean, daily PM10 mean and daily maximum 8-hour ozone mean.
LIMITS = {"no2": 200.0, "pm10": 50.0, "o3": 120.0}
MIN_VALUES_PER_DAY = 18
OZONE_HOURS, MIN_OZONE_HOURS = 8, 6
_TOLERANCE = 1e-9


def build_annual_limit_report(
    measurements: DataFrame, limits: Mapping[str, float] = LIMITS
) -> DataFrame:
    """Compute the mean hourly level, peak and exceedance count per station, pollutant and year.

    Nitrogen dioxide is evaluated hourly. PM10 uses the daily mean and ozone the daily maximum
    8-hour mean, both only on days with at least :data:`MIN_VALUES_PER_DAY` values. Readings are
    aggregated by hour before the shuffle, so each series sorts at most one row per hour.
    """
    code = F.col("indicator_code")
    level = F.col("level")
    metric = F.col("figure")
    value = finite_or_null(F.col("value_numeric"))
    hourly_levels = (
        measurements.filter(
            keys.is_air_quality() & code.isin(*LIMITS) & value.isNotNull()
        )
        .groupBy(*AIR_SERIES, clock.hour_index(F.col("observed_at")).alias("hour"))
        .agg(F.avg(value).alias("level"))
    )
    ozone_window = (
        Window.partitionBy(*AIR_SERIES).orderBy("hour").rangeBetween(1 - OZONE_HOURS, 0)
    )
    ozone_mean = F.when(
        F.count(level).over(ozone_window) >= MIN_OZONE_HOURS,
        F.avg(level).over(ozone_window),
    )
    limit = (
        F.map_from_arrays(F.lit(list(limits)), F.lit(list(limits.values())))[code]
        + _TOLERANCE
    )
    daily_stats = (
        hourly_levels.withColumn(
            "figure", F.when(code == "o3", ozone_mean).otherwise(level)
        )
        .groupBy(*AIR_SERIES, clock.hour_start(F.col("hour")).cast("date").alias("day"))
        .agg(
            F.count(level).alias("hours"),
            F.sum(level).alias("total"),
            F.count(metric).alias("figures"),
            F.max(metric).alias("greatest"),
            F.count_if(metric > limit).alias("hours_over"),
        )
    )
    has_hourly_limit = code == "no2"
    daily_metric = F.when(code == "pm10", F.col("total") / F.col("hours")).otherwise(
        F.col("greatest")
    )
    valid_metric = F.when(
        has_hourly_limit | (F.col("figures") >= MIN_VALUES_PER_DAY), daily_metric
    )
    exceedances = F.when(has_hourly_limit, F.sum("hours_over")).otherwise(
        F.count_if(valid_metric > limit)
    )
    return daily_stats.groupBy(*AIR_SERIES, F.year("day").alias("year_number")).agg(
        F.sum("hours").alias("hour_count"),
        (F.sum("total") / F.sum("hours")).alias("annual_mean"),
        F.when(has_hourly_limit, F.sum("hours"))
        .otherwise(F.count(valid_metric))
        .alias("judged_periods"),
        F.max(valid_metric).alias("peak_value"),
        exceedances.alias("exceedances"),
    )
