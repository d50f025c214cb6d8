"""Test that data broadcast during a load is small in driver memory, not just on disk."""

from __future__ import annotations

import re

from aeromart.operators import sieve
from aeromart.operators.skew import broadcast_or_salted_join
from aeromart.runtime import materialize
from tests.building import payload, payloads


def test_dense_bloom_filter_is_packed_into_few_broadcast_rows(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 800)
    candidates_df, unmatched_df = sieve.split_by_keys(
        spark.range(8_000), spark.range(4_000)
    )
    assert set(range(4_000)) <= set(
        candidate_ids := candidates_df.toArrow()["id"].to_pylist()
    )
    assert len(candidate_ids) < 4_200 and unmatched_df.count() == 8_000 - len(
        candidate_ids
    )
    candidates_df.explain("formatted")
    [row_count] = re.findall(
        r"BroadcastQueryStage.*rowCount=(\d+)\)", capsys.readouterr().out
    )
    assert int(row_count) <= 800 / 10


def test_payload_bodies_are_not_broadcast_even_when_smaller_on_disk(spark):
    bodies_df = materialize(
        payloads(spark, [payload(1, "[" + " " * 100_000 + "]")]), "bodies"
    )
    stations_df = spark.range(20_000).selectExpr(
        "id AS station_id", "sha1(string(id)) AS name"
    )
    joined_df = broadcast_or_salted_join(
        bodies_df, materialize(stations_df, "stations"), ["station_id"], ["payload_id"]
    )
    assert joined_df.toArrow().num_rows == 1
    assert "BuildLeft" not in joined_df._jdf.queryExecution().executedPlan().toString()
