"""Test that streaming merges do not broadcast stored keys or large-batch keys via the driver."""

from __future__ import annotations

from aeromart.operators.merging import drop_stale_rows, upserted
from aeromart.runtime import materialize
from aeromart.schemas import NATURAL_KEY
from tests.building import generate_readings


def _get_executed_plan(df) -> str:
    df.toArrow()
    return df._jdf.queryExecution().executedPlan().toString()


def test_drop_stale_rows_does_not_broadcast_small_target(spark):
    target_df = materialize(
        generate_readings(spark).select(*NATURAL_KEY, "extracted_at"), "stored"
    )
    current_df = drop_stale_rows(
        generate_readings(spark, 10), target_df, NATURAL_KEY, ["extracted_at"]
    )
    assert (
        "Broadcast" not in _get_executed_plan(current_df) and current_df.count() == 10
    )


def test_upsert_does_not_broadcast_large_batch_keys(spark):
    batch_df = materialize(generate_readings(spark, 96_000), "batch")
    merged_df = upserted(generate_readings(spark, 96_010), batch_df, NATURAL_KEY)
    assert (
        "Broadcast" not in _get_executed_plan(merged_df) and merged_df.count() == 96_010
    )
