"""Test that shuffle partition counts scale with input size, keeping task size constant."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from aeromart.analytics import timeseries
from aeromart.operators import checks
from aeromart.schemas import NATURAL_KEY
from tests.building import generate_readings


def _get_shuffle_partition_count(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    [partition_count] = re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)
    return int(partition_count)


def _get_planned_partition_counts(spark, operator) -> list[int]:
    """Return planned shuffle partition counts for two input sizes without running the queries.

    The key columns must vary, or Spark would optimize the constant ones out of the shuffle key.
    """
    key_exprs = dict.fromkeys(["source_type", "indicator_code"], F.hex("station_id"))
    key_exprs["local_hour_occurrence"] = F.hash("station_id")
    input_dfs = [
        generate_readings(spark, n << 30).withColumns(key_exprs) for n in (1, 4)
    ]
    return [_get_shuffle_partition_count(operator(df)) for df in input_dfs]


def test_rolling_means_partition_count_scales_with_input_size(spark):
    base_count, scaled_count = _get_planned_partition_counts(
        spark, timeseries.rolling_means
    )
    assert scaled_count == 4 * base_count


def test_find_duplicate_keys_partition_count_scales_with_input_size(spark):
    base_count, scaled_count = _get_planned_partition_counts(
        spark, lambda df: checks.find_duplicate_keys(df, NATURAL_KEY)
    )
    assert scaled_count == 4 * base_count
