"""Apply a delivery to a trial warehouse and diff it against the live warehouse in SQL."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions.clock import hour_bit
from aeromart.functions.keys import station_key
from aeromart.operators.checks import CheckReport, union_all
from aeromart.operators.differences import find_differing_groups
from aeromart.operators.facts import SERIES_DAY_KEY
from aeromart.operators.sieve import split_by_keys
from aeromart.plans.deliveries import upsert_deliveries
from aeromart.plans.marts import build_marts
from aeromart.plans.namespaces import Namespaces
from aeromart.schemas import NATURAL_KEY, POLLEN_FACT
from aeromart.sinks.warehouse import Warehouse
from aeromart.sources.seeds import Seeds

# The models to compare, mapped to the key columns that identify a row within a station.
JOIN_KEYS = {
    "measurements": NATURAL_KEY,
    "air_quality_hourly": ["date_key", "hour_key", "hour_occurrence_in_day"],
    POLLEN_FACT: ["indicator_key", "date_key", "indicator_name"],
}
_LOAD_TIME_COLUMN = "extracted_at"

_MONTH_START_SQL = "trunc(observed_date, 'month') AS month_start"
_DIFF_SQL = """
    SELECT '{model}' AS model, station_key, month_start,
           count(live.content) AS live_rows,
           count(trial.content) AS trial_rows,
           count_if(live.content IS NULL) AS added_rows,
           count_if(trial.content IS NULL) AS removed_rows,
           count_if(live.content != trial.content) AS changed_rows
    FROM {{live}} AS live FULL JOIN {{trial}} AS trial USING (station_key, month_start, {key})
    GROUP BY station_key, month_start
"""


def build_trial(
    live: Warehouse,
    trial: Warehouse,
    names: Namespaces,
    delivered: DataFrame,
    seeds: Seeds,
    *,
    now: datetime | None = None,
) -> CheckReport:
    """Load the live readings and a delivery into a new warehouse, then build, check and publish it.

    The live warehouse is not modified.
    """
    if trial.existing_tables():
        raise ValueError(
            f"a trial needs a warehouse of its own, but {trial.raw_path} is in use"
        )
    trial.measurements.copy_from(live.measurements)
    upsert_deliveries(trial, delivered, now=now)
    return build_marts(trial, seeds, names)


def compare(
    spark: SparkSession,
    live: Namespaces,
    trial: Namespaces,
    date_range: tuple[date, date] | None = None,
) -> DataFrame:
    """Count rows and differences between two published warehouses per model, station and month.

    A row counts as changed if any column other than its load time differs. Comparison is null-safe
    and NaN equals NaN. An inclusive ``date_range`` limits the scan to those days. Rows are joined
    on their full key, so a large station is spread across all tasks. Readings are joined only for
    the days of a series that may differ; the rest are only counted.
    """
    date_filter = (
        "observed_date BETWEEN DATE '{}' AND DATE '{}'".format(*date_range)
        if date_range
        else "true"
    )

    def read_model(model: str, names: Namespaces) -> DataFrame:
        namespace = names.raw if model == "measurements" else names.mart
        return spark.sql(f"SELECT * FROM `{namespace}`.{model} WHERE {date_filter}")

    def compare_model(model: str) -> DataFrame:
        dfs = read_model(model, live), read_model(model, trial)
        return (
            _compare_readings(*dfs) if model == "measurements" else _counts(model, *dfs)
        )

    return union_all(map(compare_model, JOIN_KEYS))


def _counts(model: str, live: DataFrame, trial: DataFrame) -> DataFrame:
    join_keys = JOIN_KEYS[model]

    def select_keys_and_content(df: DataFrame) -> DataFrame:
        content = F.struct(
            *df.drop(*join_keys, "station_key", _LOAD_TIME_COLUMN).columns
        ).alias("content")
        return df.select("station_key", F.expr(_MONTH_START_SQL), *join_keys, content)

    query = _DIFF_SQL.format(model=model, key=", ".join(join_keys))
    return live.sparkSession.sql(
        query, live=select_keys_and_content(live), trial=select_keys_and_content(trial)
    )


def _compare_readings(live: DataFrame, trial: DataFrame) -> DataFrame:
    """Diff readings, skipping the join for identical days with non-null keys and unique hours."""
    dfs = live.drop(_LOAD_TIME_COLUMN), trial.drop(_LOAD_TIME_COLUMN)
    has_key = F.expr(" AND ".join(f"{column} IS NOT NULL" for column in NATURAL_KEY))
    distinct_hours = F.bit_count(
        F.bit_or(F.when(has_key, hour_bit(F.col("observed_at"))).otherwise(0))
    )
    candidate_days = find_differing_groups(
        *dfs, SERIES_DAY_KEY, also=F.count("*") != 2 * distinct_hours
    )
    (live, unchanged), (trial, _) = (
        split_by_keys(df.select("*", station_key()), candidate_days) for df in dfs
    )

    diff_counts = _counts("measurements", live, trial)
    group_cols = diff_counts.columns[:3]
    count_cols = diff_counts.columns[3:]
    unchanged_groups = unchanged.groupBy(
        F.lit("measurements").alias("model"), "station_key", F.expr(_MONTH_START_SQL)
    )
    unchanged_counts = unchanged_groups.agg(
        F.count("*").alias("live_rows"), F.count("*").alias("trial_rows")
    )
    all_counts = diff_counts.unionByName(unchanged_counts, allowMissingColumns=True)
    return all_counts.groupBy(*group_cols).agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in count_cols]
    )
