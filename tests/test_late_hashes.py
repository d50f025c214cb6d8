"""A load computes row hashes only after deduplicating the readings."""

from __future__ import annotations

from aeromart.operators import payloads, runs
from aeromart.operators.date_ranges import with_date_range
from aeromart.plans.load import StagedLoad
from tests import building
from tests.building import hourly_timestamps, element, payload
from tests.comparing import assert_same_rows
from tests.watching import track_shuffle_bytes


def test_deduplication_shuffle_is_smaller_than_hex_encoded_hashes(spark, warehouse):
    hours = hourly_timestamps("2026-01-01", 59)
    responses = [
        payload(n, [element(hour, value) for hour in hours], "2026-01-01", "2026-02-28")
        for n, value in enumerate(["1,5", " 2.50 "])
    ]
    feed = building.feed(spark, responses)
    with StagedLoad(
        warehouse, feed.payloads, feed.indicators, with_date_range(feed.registry())
    ) as load:
        with track_shuffle_bytes(spark) as shuffle_bytes:
            assert load.stitched().toArrow().num_rows == len(hours)
        readings_df = payloads.normalize(payloads.judge(feed.payloads, feed.indicators))
        assert_same_rows(load.stitched(), runs.deduplicate_readings(readings_df))
    assert sum(shuffle_bytes) < 40 * len(hours)
