"""Imputation of missing hourly PM2.5 values from PM10 and other measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.functions.text import finite_or_null
from aeromart.models import regression
from aeromart.models.regression import ErrorReport, to_log
from aeromart.operators.slots import pivot_slot_measures
from aeromart.runtime import run_concurrently, materialize

HOLDOUT_DAYS = (5, 10, 15, 20, 25, 30)
COVARIATES = ("no2", "co", "so2", "o3", "hum", "ws10")
# PM2.5 is a subset of PM10. A log ratio outside these bounds indicates a spike in either sensor.
LOG_RATIO_BOUNDS = (-2.0, 0.5)

_SLOT_KEY = ["station_key", "observed_date", "hour_key", "hour_occurrence_in_day"]


def build_imputation_examples(measurements: DataFrame) -> DataFrame:
    """Build one example per slot with PM10, tagged ``training``, ``held_out`` or ``imputed``."""
    measures = ("pm10", "pm2_5", *COVARIATES)
    log_pm10 = to_log(F.col("pm10"))
    log_pm2_5 = to_log(F.col("pm2_5"))
    features = [log_pm10]
    for name in COVARIATES:
        features += [to_log(F.col(name)), F.isnotnull(name)]
    role = (
        F.when(F.isnull("pm2_5"), "imputed")
        .when(F.dayofmonth("observed_date").isin(*HOLDOUT_DAYS), "held_out")
        .otherwise("training")
    )
    return (
        pivot_slot_measures(measurements, measures)
        .withColumns({name: finite_or_null(F.col(name)) for name in measures})
        .filter("pm10 IS NOT NULL")
        .select(
            *_SLOT_KEY,
            role.alias("row_role"),
            "pm10",
            "pm2_5",
            log_pm2_5.alias("label"),
            regression.build_feature_array(features).alias("inputs"),
            (log_pm2_5 - log_pm10).between(*LOG_RATIO_BOUNDS).alias("is_plausible"),
        )
    )


def impute_pm2_5(
    measurements: DataFrame, model_path: str
) -> tuple[DataFrame, ErrorReport]:
    """Fit on the training slots, save the model and predict PM2.5 for all other slots.

    Predictions are capped at the largest plausible training value. The baseline is the training
    mean.
    """
    examples = materialize(build_imputation_examples(measurements), "examples")
    train_df = examples.filter("row_role = 'training'")
    scoring_df = examples.filter("row_role != 'training'")
    plausible_value = F.when(F.col("is_plausible"), F.col("pm2_5"))
    is_fitted, [(mean, upper_bound)] = run_concurrently(
        examples.sparkSession,
        lambda: (
            regression.fit_and_save(train_df.filter("is_plausible"), model_path)
            or regression.fit_and_save(train_df, model_path)
        ),
        train_df.agg(F.avg("pm2_5"), F.max(F.abs(plausible_value))).collect,
    )
    predicted = F.lit(None).cast("double")
    if is_fitted:
        scoring_df = regression.score(scoring_df, model_path)
        predicted = F.least(
            regression.from_log(F.col("prediction")), F.lit(upper_bound)
        )
    estimates = scoring_df.select(
        *_SLOT_KEY, "row_role", "pm10", "pm2_5", predicted.alias("predicted")
    )
    return estimates, regression.report_errors(
        estimates, "pm2_5", F.lit(mean), "PM2.5 estimate"
    )
