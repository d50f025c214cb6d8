"""Test that loads and refreshes shuffle only the rows that cannot be processed map-side."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import functions as F

from aeromart.operators import facts, payloads, runs, sieve
from aeromart.operators.date_ranges import with_date_range
from aeromart.plans.load import StagedLoad
from aeromart.plans.marts import refresh_marts
from aeromart.schemas import HOURLY_FACT
from aeromart.sinks.warehouse import Warehouse
from tests import building
from tests.building import (
    hourly_timestamps,
    element,
    generate_readings,
    measurements,
    payload,
    make_reading,
)
from tests.comparing import assert_same_rows
from tests.watching import track_shuffle_bytes, track_shuffle_rows

ROWS = 48_000


@pytest.fixture
def nothing_fits_a_broadcast(spark) -> Iterator[None]:
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_refresh_does_not_shuffle_regular_24_hour_days(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(facts, "FACT_BYTES_PER_TASK", 256 << 10)
    warehouse = Warehouse.at(spark, str(tmp_path), "month", 2)
    hours = hourly_timestamps("2026-03-02")
    irregular_rows = [
        *[make_reading(str(hour), station=1001) for hour in hours[1:]],
        *[
            make_reading(str(hour), station=1002)
            for hour in [*hours[1:], "2026-03-02 05:30"]
        ],
        *[make_reading(str(hour), station=1003) for hour in hours],
        make_reading("2026-03-02 03:00", station=1003, local_hour_occurrence=2),
        *[make_reading(str(hour), station=None) for hour in hours[2:]],
        *[make_reading(str(hour), station=1004, indicator_code=None) for hour in hours],
        *[
            make_reading(str(hour), station=1005)
            for hour in hourly_timestamps("2026-03-29")
        ],
    ]
    warehouse.measurements.replace(
        generate_readings(spark, ROWS).union(measurements(spark, irregular_rows))
    )
    fact = warehouse.star[HOURLY_FACT]
    original_replace = warehouse.star[HOURLY_FACT].replace
    shuffle_rows = []

    def spy_replace(*args, **kwargs):
        with track_shuffle_rows(spark) as counts:
            original_replace(*args, **kwargs)
        shuffle_rows.extend(counts)

    monkeypatch.setattr(fact, "replace", spy_replace)
    refresh_marts(warehouse)
    assert_same_rows(fact.read(), facts.hourly_fact(warehouse.measurements.read()))
    assert 0 < sum(shuffle_rows) < ROWS / 10


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_due_payloads_are_selected_without_shuffling_bodies(spark):
    count = 400
    feed = building.feed(spark, [payload(0, "[]")])
    # Synthetic bodies of 1,280 hex digits, which compress poorly.
    body = F.expr(
        "array_join(transform(sequence(1, 32), n -> sha1(concat(id, ':', n))), '')"
    )
    replicated_df = spark.range(count).crossJoin(F.broadcast(feed.payloads))
    responses_df = replicated_df.withColumns(
        {"payload_id": F.col("id"), "body": body}
    ).drop("id")
    feed = type(feed)(responses_df, feed.settings, feed.stations, feed.indicators)
    is_due = F.col("payload_id") % 4 > 0
    with track_shuffle_bytes(spark) as shuffle_bytes:
        actual = feed.with_bodies(responses_df.filter(is_due).drop("body")).toArrow()
    assert_same_rows(actual, responses_df.filter(is_due))
    assert sum(shuffle_bytes) < count * 1280 / 10


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_failed_runs_are_excluded_without_shuffling_their_readings(spark, warehouse):
    hours = hourly_timestamps("2026-01-01", 59)
    date_range = ("2026-01-01", "2026-02-28")
    elements = [element(hour) for hour in hours]
    responses = [
        payload(1, elements, *date_range, batch_id="sound"),
        payload(
            2, [element(hour, "9") for hour in hours], *date_range, batch_id="failed"
        ),
        payload(3, [element("no time")], *date_range, batch_id="failed"),
    ]
    feed = building.feed(spark, responses)
    with StagedLoad(
        warehouse, feed.payloads, feed.indicators, with_date_range(feed.registry())
    ) as load:
        with track_shuffle_rows(spark) as shuffle_rows:
            actual = load.stitched().toArrow()
    valid_df = payloads.judge(
        feed.payloads.filter("batch_id = 'sound'"), feed.indicators
    )
    assert_same_rows(actual, runs.deduplicate_readings(payloads.normalize(valid_df)))
    assert sum(shuffle_rows) < 1.1 * len(hours)


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize("words", [16, 1_000_000])
def test_filter_by_keys_matches_join_with_nulls_duplicates_and_saturated_bloom_filter(
    spark, monkeypatch, how, words
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    key_exprs = "nullif(id % 7, 0) AS part", "nullif(id % 500, 0) AS number"
    df = spark.range(8_000).selectExpr("id", *key_exprs)
    keys_df = spark.range(0, 4_000, 5).selectExpr(*key_exprs)
    assert_same_rows(
        sieve.filter_by_keys(df, keys_df, how), df.join(keys_df, keys_df.columns, how)
    )
