"""Data quality checks on stored and incoming rows. An empty result means the check passed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions import keys
from aeromart.functions.clock import at_hour, midnight
from aeromart.operators import checks, dimensions, facts
from aeromart.schemas import (
    HOURLY_FACT,
    NATURAL_KEY,
    POLLEN_FACT,
    SERIES_KEY,
    SOURCE_TYPES,
)
from aeromart.sources.extracts import read_extract

_UNIQUE_COLUMNS = {
    "station_register": ["station_key", "site_code"],
    "incoming_rows": ["row_id", "source_row_hash"],
    "measurements": ["source_row_hash"],
}


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find nulls in the required columns of incoming rows."""
    incoming_df = read_extract(spark, folder, "incoming_rows")
    return checks.find_null_cells(
        incoming_df, "row_id", [*NATURAL_KEY, "source_row_hash"]
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate values in columns that should uniquely identify a station or a reading."""
    duplicates = {
        name: checks.find_duplicate_values(read_extract(spark, folder, name), columns)
        for name, columns in _UNIQUE_COLUMNS.items()
    }
    return checks.union_with_label("table_name", duplicates)


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find source types other than air quality and pollen."""
    tables = {
        name: read_extract(spark, folder, name)
        for name in ("measurements", "incoming_rows")
    }
    invalid_values = {
        name: checks.find_unaccepted_values(df, "source_type", SOURCE_TYPES)
        for name, df in tables.items()
    }
    return checks.union_with_label("table_name", invalid_values)


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Find station, indicator and date keys in facts and incoming rows with no dimension match."""
    measurements = read_extract(spark, folder, "measurements")
    incoming_df = read_extract(spark, folder, "incoming_rows")
    dimensions_by_key = {
        "station_key": read_extract(spark, folder, "station_register"),
        "indicator_key": dimensions.dim_indicator(measurements),
        "date_key": dimensions.dim_date(measurements),
    }
    models = {
        HOURLY_FACT: facts.hourly_fact(measurements),
        POLLEN_FACT: facts.pollen_fact(measurements),
        "incoming_rows": facts.with_star_keys(facts.dated(incoming_df)),
    }
    orphan_keys = {
        name: checks.find_orphan_keys(df, dimensions_by_key)
        for name, df in models.items()
    }
    return checks.union_with_label("model", orphan_keys)


def check_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate composite keys in the raw rows and both fact tables."""
    measurements = read_extract(spark, folder, "measurements")
    incoming_df = read_extract(spark, folder, "incoming_rows")
    reading_period = (F.col("observed_at"), F.col("local_hour_occurrence"))
    day = F.col("observed_date")
    hourly_period = (at_hour(day, F.col("hour_key")), F.col("hour_occurrence_in_day"))
    duplicates = {
        "measurements": _find_duplicate_periods(measurements, *reading_period),
        "incoming_rows": _find_duplicate_periods(incoming_df, *reading_period),
        HOURLY_FACT: _find_duplicate_periods(
            facts.hourly_fact(measurements), *hourly_period
        ),
        POLLEN_FACT: _find_duplicate_periods(
            facts.pollen_fact(measurements), midnight(day), F.lit(0)
        ),
    }
    return checks.union_with_label("model", duplicates)


def _find_duplicate_periods(
    df: DataFrame, period_start: Column, occurrence: Column
) -> DataFrame:
    period_cols = {"period_start": period_start, "occurrence": occurrence}
    duplicates = checks.find_duplicate_keys(
        df.withColumns(period_cols), [*SERIES_KEY, *period_cols]
    )
    return duplicates.select(
        keys.station_key(), keys.indicator_key(), *period_cols, "row_count"
    )
