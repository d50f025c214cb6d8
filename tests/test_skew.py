"""Test that operators handle skewed keys without relying on tuned session settings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aeromart.operators import payloads, views
from aeromart.operators.skew import (
    heaviest,
    join_with_hot_key_broadcast,
    broadcast_or_salted_join,
)
from tests import building
from tests.building import make_df, payload, collect_sorted


@pytest.fixture(scope="module")
def plain(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_joins_match_standard_join(plain, how):
    df = make_df(plain, "key int, n int", zip([1] * 9 + [2, 3, None], range(12)))
    lookup_df = make_df(plain, "key int, uses int", [(1, 9), (2, 1), (4, 0), (None, 5)])
    expected = collect_sorted(df.join(lookup_df, "key", how))
    assert (
        collect_sorted(broadcast_or_salted_join(df, lookup_df, ["key"], ["n"], how))
        == expected
    )
    assert (
        collect_sorted(
            join_with_hot_key_broadcast(
                df, lookup_df, heaviest(lookup_df, ["key"], "uses", 2), how
            )
        )
        == expected
    )


def test_station_join_spreads_hot_key_across_partitions(plain):
    readings_df = plain.range(8_000).selectExpr(
        "'air_quality:8' AS station_key", "id AS observed_at"
    )
    joined_df = views.with_station(
        readings_df, building.register(plain, {"air_quality:8": "A"})
    )
    tasks_df = joined_df.select("city_name", F.spark_partition_id().alias("task"))
    partition_sizes = [
        count
        for count, in collect_sorted(
            tasks_df.groupBy(*tasks_df.columns).count(), "count"
        )
    ]
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) < 4_000


def test_parsing_partition_count_scales_with_input_size(plain, tmp_path, monkeypatch):
    building.payloads(plain, [payload(1, [])]).coalesce(1).write.parquet(
        str(tmp_path / "landed")
    )
    [size_bytes] = [file.stat().st_size for file in tmp_path.glob("landed/*.parquet")]
    monkeypatch.setattr(payloads, "INPUT_BYTES_PER_TASK", 10)
    elements_df = payloads.explode_payloads(
        plain.read.parquet(str(tmp_path / "landed"))
    )
    assert elements_df.rdd.getNumPartitions() == size_bytes // 10
