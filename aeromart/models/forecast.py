"""One-hour-ahead PM10 forecasts per station.

A single linear model is shared by all stations. It predicts the hour-over-hour change in log level,
using features derived only from the station's own history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeromart.analytics.timeseries import compute_hourly_max_levels
from aeromart.functions.clock import hour_start
from aeromart.models import regression
from aeromart.models.regression import ErrorReport, clamp
from aeromart.runtime import materialize

HOLDOUT_DIVISOR = 5
# Log-scale changes above this threshold (more than a doubling) are treated as sensor spikes.
SPIKE_THRESHOLD = 0.8


def build_forecast_examples(measurements: DataFrame) -> DataFrame:
    """Build one example per station and hour where the previous hour also has a level.

    The latest 20% of each station's examples are held out. Readings are aggregated by hour before
    any window function runs, so window partition sizes are bounded by the time range.
    """
    station_window = Window.partitionBy("station_id").orderBy("hour")
    seasonal_window = (
        Window.partitionBy("station_id", F.pmod("hour", F.lit(24)))
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    unbounded_window = station_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    log_level = regression.to_log(F.col("level"))
    log_previous = regression.to_log(F.col("previous"))
    deltas = (
        compute_hourly_max_levels(measurements, "pm10")
        .dropna()
        .withColumns(
            {
                "previous": F.max("level").over(station_window.rangeBetween(-1, -1)),
                "two_back": F.max(log_level).over(station_window.rangeBetween(-2, -2)),
                "day_mean": F.avg(log_level).over(station_window.rangeBetween(-24, -1)),
            }
        )
        .filter("previous IS NOT NULL")
        .withColumns(
            {
                "last": log_previous,
                "label": log_level - log_previous,
                "to_two_back": F.coalesce(F.col("two_back") - log_previous, F.lit(0.0)),
                "to_day_mean": F.col("day_mean") - log_previous,
            }
        )
    )
    median_delta = F.expr("sort_array(array(0D, to_two_back, to_day_mean))[1]")
    spike_correction = F.when(
        F.abs(median_delta) > SPIKE_THRESHOLD, median_delta
    ).otherwise(0.0)
    clamped_delta = clamp(F.col("label"), -SPIKE_THRESHOLD, SPIKE_THRESHOLD)
    seasonal_delta = F.sum(clamped_delta).over(seasonal_window) / (
        F.count("*").over(seasonal_window) + 2
    )
    reversion_terms = [
        clamp(F.col(name), -SPIKE_THRESHOLD, SPIKE_THRESHOLD)
        for name in ("to_two_back", "to_day_mean")
    ]
    row_count = F.count("*").over(unbounded_window)
    is_holdout = F.row_number().over(station_window) > row_count - F.floor(
        row_count / HOLDOUT_DIVISOR
    )
    return deltas.select(
        "station_id",
        hour_start(F.col("hour")).alias("hour_start"),
        F.col("level").alias("actual"),
        "previous",
        "last",
        "label",
        regression.build_feature_array(
            [*reversion_terms, seasonal_delta, spike_correction]
        ).alias("inputs"),
        (F.abs(F.col("label") - spike_correction) > SPIKE_THRESHOLD).alias("is_spike"),
        is_holdout.alias("held_out"),
    )


def forecast_pm10(
    measurements: DataFrame, model_path: str
) -> tuple[DataFrame, ErrorReport]:
    """Train on the earlier hours, save the model and forecast the holdout set.

    The baseline is a persistence forecast (the previous hour's level). It is also the fallback when
    there is no training data.
    """
    examples = materialize(build_forecast_examples(measurements), "examples")
    holdout = examples.filter("held_out")
    if regression.fit_and_save(
        examples.filter("NOT held_out AND NOT is_spike"), model_path
    ):
        holdout = regression.score(holdout, model_path)
        predicted = regression.from_log(F.col("last") + F.col("prediction"))
    else:
        predicted = F.col("previous")
    forecasts = holdout.select(
        "station_id", "hour_start", "actual", "previous", predicted.alias("predicted")
    )
    report = regression.report_errors(
        forecasts, "actual", F.col("previous"), "PM10 forecast"
    )
    return forecasts, report
