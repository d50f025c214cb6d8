"""Queries for chart data, time-series analysis and ML models over the stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeromart.analytics import anomalies, charts, cities, limits, timeseries
from aeromart.models import forecast, impute, profiles
from aeromart.operators.facts import pollen_fact
from aeromart.operators.slots import pivot_slot_measures
from aeromart.runtime import create_scratch_folder
from aeromart.sinks.table import Table
from aeromart.sources.extracts import read_extract


def wind_rose(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean wind speed in each of eight sectors, per station and season."""
    return charts.build_wind_rose(_read_hourly_measures(spark, folder))


def pollution_by_wind_sector(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize pollution levels by station and wind direction sector."""
    return charts.summarize_pollution_by_wind_sector(
        _read_hourly_measures(spark, folder)
    )


def annual_limit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each station's annual means and limit exceedance counts for three pollutants."""
    return limits.build_annual_limit_report(read_extract(spark, folder, "measurements"))


def quality_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Count the hours per station and month that pass each chart-level filter."""
    return charts.count_slots_by_quality_filter(_read_hourly_measures(spark, folder))


def weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean pollutant levels by station, weekday and hour."""
    return charts.build_weekday_hour_profile(_read_hourly_measures(spark, folder))


def monthly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly statistics for each series, with sortable labels."""
    return charts.build_monthly_profile(_read_measurements(spark, folder))


def approx_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate network-wide percentiles per indicator and year."""
    return charts.compute_annual_percentiles(_read_measurements(spark, folder))


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of missing hours or days within each series."""
    return timeseries.find_series_gaps(_read_measurements(spark, folder))


def utc_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return air-quality readings with UTC timestamps."""
    return timeseries.build_utc_timeline(_read_measurements(spark, folder))


def rolling_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trailing 8-hour and 24-hour means for each air-quality series."""
    return timeseries.rolling_means(_read_measurements(spark, folder))


def pollution_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find contiguous periods of high PM10 at each station."""
    return timeseries.find_pollution_episodes(_read_measurements(spark, folder))


def pollen_season(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the start, peak and end of each year's pollen season, per station and plant."""
    return timeseries.compute_pollen_seasons(_read_measurements(spark, folder))


def reading_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect readings that are outliers within their series."""
    return anomalies.detect_anomalies(_read_measurements(spark, folder))


def city_daily_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten cities with the highest PM10 on each day."""
    return cities.rank_cities_by_daily_pm10(
        _read_measurements(spark, folder), _register(spark, folder)
    )


def pollen_with_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Join daily pollen counts with weather and particulate levels for the same city."""
    pollen = pollen_fact(_read_measurements(spark, folder))
    return cities.join_pollen_with_weather(
        pollen, _read_hourly_measures(spark, folder), _register(spark, folder)
    )


def station_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure agreement between each sensor and the other sensors in its city."""
    return cities.compute_station_agreement(
        _read_measurements(spark, folder), _register(spark, folder)
    )


def forecast_pm10(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast PM10 one hour ahead for each station's latest hours, training on the earlier ones."""
    forecasts, _ = forecast.forecast_pm10(
        _read_measurements(spark, folder), _create_model_path(spark)
    )
    return forecasts


def impute_pm2_5(spark: SparkSession, folder: str) -> DataFrame:
    """Impute PM2.5 for slots where it is missing and for held-out slots where it is known."""
    estimates, _ = impute.impute_pm2_5(
        _read_measurements(spark, folder), _create_model_path(spark)
    )
    return estimates


def cluster_station_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stations by the shape of their daily PM10 profile."""
    station_profiles = profiles.build_station_profiles(
        _read_measurements(spark, folder)
    )
    return profiles.cluster_profiles(
        station_profiles, Table(spark, _create_model_path(spark))
    )


def _read_measurements(spark: SparkSession, folder: str) -> DataFrame:
    return read_extract(spark, folder, "measurements")


def _register(spark: SparkSession, folder: str) -> DataFrame:
    return read_extract(spark, folder, "station_register")


def _read_hourly_measures(spark: SparkSession, folder: str) -> DataFrame:
    return pivot_slot_measures(_read_measurements(spark, folder))


def _create_model_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'models').path}/model"
