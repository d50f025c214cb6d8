"""A batch that saturates the key filter still avoids shuffling unaffected days."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aeromart.operators import sieve
from aeromart.operators.merging import upserted
from aeromart.schemas import NATURAL_KEY
from aeromart.sinks.warehouse import Warehouse
from tests.building import generate_readings, measurements, make_reading
from tests.comparing import assert_same_rows
from tests.watching import track_shuffle_rows

ROWS, RELOADED = 72_000, 7_200


def test_large_reload_does_not_shuffle_unaffected_days(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 96)
    table = Warehouse.at(spark, str(tmp_path), "month", 1).measurements
    table.replace(generate_readings(spark, ROWS))
    batch_df = generate_readings(spark, RELOADED).withColumn(
        "value_numeric", F.lit(2.0)
    )
    expected_df = upserted(table.read(), batch_df, table.key)
    with track_shuffle_rows(spark) as shuffle_rows:
        table.upsert(batch_df)
    assert sum(shuffle_rows) < ROWS / 2
    assert_same_rows(table.read(), expected_df)


@pytest.mark.parametrize("time", ["observed_at", "extracted_at", None])
def test_split_by_keys_selects_only_matching_hours_and_is_null_safe(spark, time):
    matching_rows = [
        make_reading("2026-03-01 05:00"),
        make_reading("2026-03-01 23:59", station=None),
        make_reading("2026-03-02 00:00", observed_at=None),
    ]
    other_rows = [make_reading("2026-03-01 06:00"), make_reading("2026-03-03 05:00")]
    keys_df = measurements(spark, matching_rows).select(*NATURAL_KEY)
    matched_df, unmatched_df = sieve.split_by_keys(
        measurements(spark, matching_rows + other_rows), keys_df, time
    )
    assert_same_rows(matched_df, measurements(spark, matching_rows))
    assert_same_rows(unmatched_df, measurements(spark, other_rows))
