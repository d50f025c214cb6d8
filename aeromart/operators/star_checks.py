"""Data quality checks for the star schema.

Every check on the readings, facts and views is evaluated within one station and day. Failures are
counted at that grain, so incremental runs only need to recompute the days that changed.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromart.functions.clock import hour_bit
from aeromart.operators import facts, slots
from aeromart.operators.checks import (
    ACCEPTED_VALUES,
    GRAIN,
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    Check,
    build_violation_conditions,
    union_all,
)
from aeromart.operators.sieve import with_bloom_match
from aeromart.schemas import HOURLY_FACT, NATURAL_KEY, POLLEN_FACT, SOURCE_TYPES

_DAY_KEYS = ("station_key", "indicator_key", "date_key")
_SLOT_KEYS = ("station_key", "date_key", "hour_key", "hour_occurrence_in_day")

GRAINS = {
    "measurements": tuple(NATURAL_KEY),
    HOURLY_FACT: (*_DAY_KEYS, "hour_key", "hour_occurrence_in_day"),
    POLLEN_FACT: _DAY_KEYS,
}
_DIMENSION_BY_KEY = {
    "station_key": "dim_station",
    "indicator_key": "dim_indicator",
    "date_key": "dim_date",
    "hour_key": "dim_time_hour",
}
_UNIQUE_COLUMNS = {
    "dim_date": ("date_key", "date_value"),
    "dim_time_hour": ("hour_key",),
    "dim_station": ("station_key",),
    "dim_indicator": ("indicator_key",),
    "dim_wind_direction": ("sector_id", "sector_code"),
}
_EXTRA_REQUIRED_COLUMNS = {
    "measurements": (*NATURAL_KEY, "source_row_hash"),
    "stage_measurements": (
        *_DAY_KEYS,
        "observed_at",
        "observed_at_local",
        "observed_date",
        "local_hour_occurrence",
        "indicator_code",
        "source_row_hash",
    ),
    "air_quality_profile": (*GRAINS[HOURLY_FACT], "slot_sequence_in_day"),
    "hourly_slots": _SLOT_KEYS,
    "pollen_rollup": _DAY_KEYS,
    "dim_time_hour": ("hour_label",),
    "dim_indicator": ("indicator_code", "indicator_name"),
    HOURLY_FACT: ("hour_occurrence_in_day", "observed_at", "source_row_hash"),
    POLLEN_FACT: ("observed_at",),
    "air_quality_hourly": (*_SLOT_KEYS, "observed_at"),
    "pollen_daily": _DAY_KEYS,
    "measurements_long": ("source_type", "station_key", "indicator_key", "observed_at"),
}


def _build_column_checks(
    kind: str, columns_by_model: Mapping[str, tuple[str, ...]]
) -> list[Check]:
    return [
        Check(model, kind, (name,))
        for model, names in columns_by_model.items()
        for name in names
    ]


_RELATIONSHIP_CHECKS = [
    Check(fact, RELATIONSHIPS, (key,), parent=_DIMENSION_BY_KEY[key])
    for fact in (HOURLY_FACT, POLLEN_FACT)
    for key in GRAINS[fact]
    if key in _DIMENSION_BY_KEY
]
_VALUE_CHECKS = [
    *_RELATIONSHIP_CHECKS,
    Check("stage_measurements", ACCEPTED_VALUES, ("source_type",), values=SOURCE_TYPES),
    *_build_column_checks(UNIQUE, _UNIQUE_COLUMNS),
]

# Checks that joins between facts and dimensions depend on.
KEY_CHECKS = [
    *_VALUE_CHECKS,
    *[Check(check.model, NOT_NULL, check.columns) for check in _VALUE_CHECKS],
    Check("dim_station", NOT_NULL, ("station_id",)),
    *[Check(model, GRAIN, key) for model, key in GRAINS.items()],
]
ALL_CHECKS = KEY_CHECKS + _build_column_checks(NOT_NULL, _EXTRA_REQUIRED_COLUMNS)

ROW_COUNT_KIND = "rows"
# Models whose rows map one-to-one and that have the same checked columns share a single scan.
SCAN_SOURCE_BY_MODEL = {
    "measurements": "measurements",
    "stage_measurements": "measurements",
    "measurements_long": "measurements",
    "measurements_long_alias": "measurements",
    HOURLY_FACT: HOURLY_FACT,
    "air_quality_profile": HOURLY_FACT,
    POLLEN_FACT: POLLEN_FACT,
    "pollen_rollup": POLLEN_FACT,
    "pollen_daily": POLLEN_FACT,
    "hourly_slots": "hourly_slots",
    "air_quality_hourly": "hourly_slots",
}
DIMENSION_CHECKS = [
    check for check in ALL_CHECKS if check.model not in SCAN_SOURCE_BY_MODEL
]
CHECK_COUNT_KEY = ["model", "check_kind", "subject"]

_STATION_DAY_KEY = ["station_key", "observed_date"]
# Duplicate keys can only occur on days with a repeated clock hour.
_POSSIBLE_DUPLICATE_FLAGS = {
    "measurements": ["may_match"],
    HOURLY_FACT: ["has_repeated_clock_hour"],
}


def compute_daily_check_counts(
    measurements: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each scan's rows (``ROW_COUNT_KIND``) and each check's failures per station and day.

    ``tables`` holds the dimensions and the facts built from ``measurements``. The station
    relationship check is deferred to :func:`compute_station_check_counts`, since a change to the
    station list would invalidate earlier results.
    """
    hourly_slots = slots.hourly_slots(measurements)
    models = {
        **tables,
        "measurements": with_bloom_match(
            facts.stage(measurements), _find_duplicate_hour_days(measurements)
        ),
        "hourly_slots": hourly_slots.withColumnRenamed(
            "slot_first_observed_at", "observed_at"
        ),
    }
    return union_all(
        _count_check_failures(models, name)
        for name in dict.fromkeys(SCAN_SOURCE_BY_MODEL.values())
    )


def compute_station_check_counts(
    daily_counts: DataFrame, stations: DataFrame
) -> DataFrame:
    """Sum the output of :func:`compute_daily_check_counts` per station.

    Fact rows whose station is missing from ``stations`` are added as relationship failures.
    """
    totals = daily_counts.groupBy("station_key", *CHECK_COUNT_KEY).agg(
        F.sum("count").alias("count")
    )
    fact_row_counts = totals.filter(
        _is_fact() & (F.col("check_kind") == ROW_COUNT_KIND)
    )
    orphan_counts = fact_row_counts.dropna(subset="station_key").join(
        stations, "station_key", "left_anti"
    )
    failure_labels = {
        "check_kind": F.lit(RELATIONSHIPS),
        "subject": F.lit("station_key"),
    }
    return totals.unionByName(orphan_counts.withColumns(failure_labels))


def find_failing_stations(station_counts: DataFrame) -> DataFrame:
    """Return the stations whose facts fail a relationship or grain check.

    ``station_counts`` is the output of :func:`compute_station_check_counts`.
    """
    failures = station_counts.filter(
        _is_fact() & F.col("check_kind").isin(RELATIONSHIPS, GRAIN)
    )
    return failures.select("station_key").distinct()


def with_key_check_flag(tables: Mapping[str, DataFrame], fact_name: str) -> DataFrame:
    """Add ``fails_checks``, flagging fact rows with a missing dimension row or a duplicate key."""
    relationship_checks = [
        check for check in _RELATIONSHIP_CHECKS if check.model == fact_name
    ]
    df, orphan_conditions = build_violation_conditions(
        tables, fact_name, relationship_checks
    )
    is_duplicate = F.count("*").over(Window.partitionBy(*GRAINS[fact_name])) > 1
    fails_checks = reduce(or_, orphan_conditions, is_duplicate).alias("fails_checks")
    return df.select(*tables[fact_name].columns, fails_checks)


def _is_fact() -> Column:
    return F.col("model").isin(HOURLY_FACT, POLLEN_FACT)


def _find_duplicate_hour_days(measurements: DataFrame) -> DataFrame:
    """Find the (series, day, occurrence) groups with more readings than distinct clock hours."""
    group_columns = [*facts.SERIES_DAY_KEY, "local_hour_occurrence"]
    distinct_hours = F.bit_count(F.bit_or(hour_bit(F.col("observed_at"))))
    days = (
        facts.dated(measurements)
        .groupBy(*group_columns)
        .agg((F.count("*") > distinct_hours).alias("is_crowded"))
    )
    return days.filter("is_crowded").select(*group_columns)


def _count_check_failures(
    models: Mapping[str, DataFrame], model_name: str
) -> DataFrame:
    checks = {
        (check.kind, check.subject): check
        for check in ALL_CHECKS
        if SCAN_SOURCE_BY_MODEL.get(check.model) == model_name
        and not (check.compares_rows or check.parent == "dim_station")
    }
    df, conditions = build_violation_conditions(
        models, model_name, list(checks.values())
    )
    labels, counts = [(ROW_COUNT_KIND, ""), *checks], [
        F.count("*"),
        *map(F.count_if, conditions),
    ]
    if model_name in GRAINS:
        predicates = [
            f"{column} IS NOT NULL" for column in GRAINS[model_name]
        ] + _POSSIBLE_DUPLICATE_FLAGS.get(model_name, [])
        may_be_duplicate = F.expr(" AND ".join(predicates))
        key_columns = [
            F.when(may_be_duplicate, F.col(column)) for column in GRAINS[model_name]
        ]
        df = df.groupBy(
            *_STATION_DAY_KEY, may_be_duplicate.alias("has_key"), *key_columns
        ).agg(*[count.alias(f"count_{i}") for i, count in enumerate(counts)])
        labels.append((GRAIN, "key"))
        counts = [F.sum(f"count_{i}") for i in range(len(counts))]
        counts.append(F.expr("count_if(has_key AND count_0 > 1)"))
    kinds, subjects = (F.lit(list(values))[F.col("number")] for values in zip(*labels))
    return (
        df.groupBy(*_STATION_DAY_KEY)
        .agg(F.array(*counts).alias("counts"))
        .select(*_STATION_DAY_KEY, F.posexplode("counts").alias("number", "count"))
        .filter("count > 0")
        .withColumns(dict(zip(CHECK_COUNT_KEY, (F.lit(model_name), kinds, subjects))))
        .drop("number")
    )
