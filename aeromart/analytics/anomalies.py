"""Per-series outlier detection for identifying possible sensor faults."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromart.analytics.timeseries import AIR_SERIES, filter_non_circular_air_readings
from aeromart.functions.text import finite_or_null
from aeromart.operators.skew import broadcast_or_salted_join
from aeromart.runtime import materialize

# Scales a median absolute deviation (MAD) to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826
SCORE_LIMIT = 6.0
MIN_VALUES = 24
_PERCENTILE_ACCURACY = 10_000


def detect_anomalies(
    measurements: DataFrame, score_limit: float = SCORE_LIMIT
) -> DataFrame:
    """Return readings whose absolute robust z-score exceeds ``score_limit``.

    Scores are based on the exact median and MAD of each series.
    """
    value = F.col("value_numeric")
    deviation = value - F.col("series_median")
    readings = (
        filter_non_circular_air_readings(measurements)
        .filter(finite_or_null(value).isNotNull())
        .select(*AIR_SERIES, "observed_at", "local_hour_occurrence", value)
    )
    readings_with_median = _with_median(readings, value, "series_median")
    return (
        _with_median(readings_with_median, F.abs(deviation), "series_mad")
        .withColumn(
            "score", F.try_divide(deviation, MAD_TO_SIGMA * F.col("series_mad"))
        )
        .filter(F.abs("score") > score_limit)
    )


def _with_median(df: DataFrame, value: Column, output_col: str) -> DataFrame:
    medians = compute_exact_medians(
        df, AIR_SERIES, value, MIN_VALUES
    ).withColumnRenamed("median", output_col)
    return broadcast_or_salted_join(
        df, materialize(medians, "medians"), AIR_SERIES, ["observed_at"]
    )


def compute_exact_medians(
    df: DataFrame, key: Sequence[str], value: Column, min_rows: int = 1
) -> DataFrame:
    """Compute the exact ``median`` of each group with at least ``min_rows`` rows.

    To avoid shuffling a whole group to one task, a quantile sketch with a guaranteed rank error
    first bounds the median. Values outside the bounds are clamped and counted, so only the
    distinct values within them (a few per ten thousand) need sorting.
    """
    key = list(key)
    values = df.withColumn("value", value)
    margin = 4 / _PERCENTILE_ACCURACY
    median_bounds = F.percentile_approx(
        "value", [0.5 - margin, 0.5 + margin], _PERCENTILE_ACCURACY
    )
    # Skip the bounds for small groups, where the margin would cover only a few rows at most.
    group_bounds = values.groupBy(*key).agg(
        F.when(F.count("*") > _PERCENTILE_ACCURACY, median_bounds).alias("bracket")
    )
    clamped = F.expr("least(greatest(value, bracket[0]), bracket[1]) AS value")
    cumulative_window = Window.partitionBy(*key).orderBy("value")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        broadcast_or_salted_join(
            values, materialize(group_bounds, "brackets"), key, values.columns
        )
        .groupBy(*key, clamped)
        .count()
        .withColumns(
            {
                "rank": F.sum("count").over(cumulative_window),
                "size": F.sum("count").over(group_window),
            }
        )
        .filter(F.col("size") >= min_rows)
        .groupBy(*key)
        .agg(
            F.expr("min(value) FILTER (WHERE 2 * rank >= size) AS lower"),
            F.expr("min(value) FILTER (WHERE 2 * rank > size) AS upper"),
        )
        .select(*key, F.expr("lower / 2 + upper / 2 AS median"))
    )
