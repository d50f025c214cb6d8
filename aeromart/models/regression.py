"""Shared regression helpers: log transforms, training, model persistence and evaluation.

Concentrations are roughly log-normal and sensors spike, so both models work on a log scale, where
least squares estimates the median and therefore targets a low absolute error.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.runtime import log

RIDGE_PENALTY = 1e-4
# Floating-point sums across partitions vary slightly between runs, so predictions are rounded.
PREDICTION_DECIMALS = 4


class ErrorReport(NamedTuple):
    """Mean absolute errors (MAE) on the holdout set; ``None`` if it is empty."""

    rows: int
    model_error: float | None
    baseline_error: float | None


def to_log(level: Column) -> Column:
    """Apply ``log1p``, clamping negative readings to zero and preserving nulls."""
    return F.log1p(F.when(level < 0, 0.0).otherwise(level))


def from_log(log_level: Column) -> Column:
    return F.round(F.expm1(clamp(log_level, 0, 700)), PREDICTION_DECIMALS)


def clamp(value: Column, low: float, high: float) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def build_feature_array(features: Sequence[Column]) -> Column:
    """Assemble the features into an array of doubles, filling nulls with 0."""
    return F.array(
        *[F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
    )


def fit_and_save(train_df: DataFrame, model_path: str) -> bool:
    """Fit ``label`` on ``inputs`` in one pass and save the model. Return False on empty input."""
    if train_df.isEmpty():
        return False
    estimator = LinearRegression(solver="normal", regParam=RIDGE_PENALTY)
    estimator.fit(_with_features(train_df)).save(model_path)
    return True


def score(df: DataFrame, model_path: str) -> DataFrame:
    """Load the saved model and add its ``prediction`` column."""
    return LinearRegressionModel.load(model_path).transform(_with_features(df))


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("inputs"))


def report_errors(
    scored_df: DataFrame, actual_col: str, baseline: Column, model_name: str
) -> ErrorReport:
    """Log and return the MAE of ``predicted`` and ``baseline`` where ``actual_col`` is not null."""
    actual = F.col(actual_col)
    errors = [
        F.avg(F.abs(estimate - actual)) for estimate in (F.col("predicted"), baseline)
    ]
    report = ErrorReport(*scored_df.agg(F.count(actual), *errors).collect()[0])
    log.info(
        "%s: on %d held-out rows the error is %s, the baseline's %s",
        model_name,
        *report,
    )
    return report
