"""Queries for the star schema's dimensions, facts and views, and its build and refresh jobs."""

from __future__ import annotations

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart import schemas
from aeromart.operators import dimensions, facts, slots, views
from aeromart.operators.checks import CheckReport
from aeromart.operators.deliveries import filter_loadable_rows
from aeromart.operators.star_checks import KEY_CHECKS
from aeromart.plans import marts
from aeromart.plans.deliveries import upsert_deliveries
from aeromart.queries.workspace import NOW, read_station_seeds, warehouse_copy
from aeromart.runtime import (
    run_concurrently,
    create_literal_df,
    materialize,
    create_scratch_folder,
)
from aeromart.schemas import HOURLY_FACT, POLLEN_FACT
from aeromart.sinks.warehouse import Warehouse
from aeromart.sources.csv_files import read_csv, write_csv
from aeromart.sources.extracts import read_extract
from aeromart.sources.seeds import STATIONS_FILE, Seeds


def stage_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Add station, indicator, date and clock-hour keys to every reading."""
    return facts.stage(_read_measurements(spark, folder))


def dim_station(spark: SparkSession, folder: str) -> DataFrame:
    """Load the station dimension from a CSV export of the station register and read it back."""
    path = f"{create_scratch_folder(spark, 'seeds').path}/{STATIONS_FILE}"
    write_csv(_register(spark, folder), path)
    stations_df = dimensions.dim_station(
        read_csv(spark, path, schemas.STATION_REGISTER)
    )
    return _write_and_read_back(spark, folder, "dim_station", stations_df)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension, with calendar attributes for each date that has measurements."""
    return dimensions.dim_date(_read_measurements(spark, folder))


def dim_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Build the indicator dimension, with one canonical name per indicator."""
    return dimensions.dim_indicator(_read_measurements(spark, folder))


def daily_series_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily completeness for each air-quality series, accounting for daylight saving."""
    return facts.compute_daily_series_stats(_read_measurements(spark, folder))


def clock_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return air-quality readings with original indicator names, slots and daily clock flags."""
    return facts.air_quality_profile(_read_measurements(spark, folder))


def fct_air_quality_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Write the hourly air-quality fact table and read it back."""
    fact_df = facts.build_clustered_hourly_fact(_read_measurements(spark, folder))
    return _write_and_read_back(spark, folder, HOURLY_FACT, fact_df)


def fct_pollen_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily pollen fact table and read it back."""
    return _write_and_read_back(
        spark, folder, POLLEN_FACT, facts.pollen_fact(_read_measurements(spark, folder))
    )


def hourly_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Return one wide row per station and hour slot; a repeated clock hour produces two rows."""
    return slots.hourly_slots(_read_measurements(spark, folder))


def air_quality_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Return pollutant levels, weather and wind sector for each station and hour."""
    return views.air_quality_hourly(
        hourly_slots(spark, folder), _register(spark, folder)
    )


def pollen_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily pollen counts with station, calendar and canonical indicator labels."""
    fact_df = facts.pollen_fact(_read_measurements(spark, folder))
    return views.pollen_daily(
        fact_df, _register(spark, folder), dim_indicator(spark, folder)
    )


def measurements_long(spark: SparkSession, folder: str) -> DataFrame:
    """Return every reading with its labels and, for air quality, its hour slot and day flags."""
    measurements_df = _read_measurements(spark, folder)
    return views.measurements_long(
        facts.stage(measurements_df),
        facts.hourly_fact(measurements_df),
        _register(spark, folder),
        materialize(dimensions.dim_indicator(measurements_df), "dim-indicator"),
    )


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full build and return each model's row count and number of failed key checks."""
    warehouse, report = _build_warehouse(spark, folder)
    failure_counts = Counter(
        check.model for check in report.failed if check in KEY_CHECKS
    )
    model_summaries = [
        {
            "model": model,
            "kind": "table" if model in warehouse.star else "view",
            "row_count": row_count,
            "failed_checks": failure_counts[model],
        }
        for model, row_count in report.row_counts.items()
        if model != "measurements"
    ]
    return create_literal_df(spark, model_summaries)


def mart_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full build and return the stored result of each key check."""
    warehouse, _ = _build_warehouse(spark, folder)
    return warehouse.check_results.read().filter("is_key_check").drop("is_key_check")


def refresh_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incoming rows, refresh the marts and return the stored hourly fact table."""
    warehouse = warehouse_copy(spark, folder, "measurements")
    incoming_df = read_extract(spark, folder, "incoming_rows")
    marts.refresh_marts(warehouse)
    upsert_deliveries(warehouse, incoming_df, now=NOW)
    marts.refresh_marts(warehouse)

    affected_days_df = (
        facts.get_air_readings(filter_loadable_rows(incoming_df))
        .groupBy(*facts.SERIES_DAY_KEY)
        .count()
    )
    return (
        warehouse.star[HOURLY_FACT]
        .read()
        .join(affected_days_df, facts.SERIES_DAY_KEY, "left")
        .select(
            "station_key",
            "indicator_key",
            "observed_at",
            "date_key",
            "hour_key",
            "hour_occurrence_in_day",
            "slot_sequence_in_day",
            "value_numeric",
            "extracted_at",
            "measurements_in_day",
            "distinct_clock_hours_in_day",
            "is_complete_day_series",
            "has_repeated_or_skipped_clock_hour",
            F.isnotnull("count").alias("is_touched"),
        )
    )


def _read_measurements(spark: SparkSession, folder: str) -> DataFrame:
    return read_extract(spark, folder, "measurements")


def _register(spark: SparkSession, folder: str) -> DataFrame:
    return read_extract(spark, folder, "station_register")


def _write_and_read_back(
    spark: SparkSession, folder: str, table_name: str, df: DataFrame
) -> DataFrame:
    table = warehouse_copy(spark, folder).star[table_name]
    table.replace(df)
    return table.read()


def _build_warehouse(spark: SparkSession, folder: str) -> tuple[Warehouse, CheckReport]:
    seed_folder = create_scratch_folder(spark, "seeds").path
    warehouse, _ = run_concurrently(
        spark,
        partial(warehouse_copy, spark, folder, "measurements"),
        partial(read_station_seeds(spark, folder).write, seed_folder),
    )
    return warehouse, marts.build_marts(warehouse, Seeds.read(spark, seed_folder))
