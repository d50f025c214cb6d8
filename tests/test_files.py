from __future__ import annotations

import itertools
from datetime import timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from aeromart import schemas
from aeromart.sources import landing
from aeromart.sources.csv_files import read_csv, register_csv, write_csv
from tests import building
from tests.building import NOW, day, make_df, payload, collect_sorted
from tests.comparing import assert_same_rows


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    tokens = ["", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "õ", "null"]
    texts = sorted(
        {"".join(combination) for combination in itertools.product(tokens, repeat=3)}
    )
    rows = [(text, 2**62 + n, text) for n, text in enumerate([None, *texts])]
    original_df = make_df(spark, "first string, id long, last string", rows)
    write_csv(original_df, str(tmp_path / "list.csv"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "list.csv"), original_df.schema), original_df
    )


def test_register_csv_infers_schema(spark, tmp_path):
    (tmp_path / "figures.csv").write_bytes(b"city,value,share\r\n007,3,0.5\r\n")
    register_csv(spark, str(tmp_path / "figures.csv"), "figures", text_columns=["city"])
    assert collect_sorted(spark.sql("SELECT * FROM figures")) == [("007", 3, 0.5)]
    assert spark.table("figures").dtypes[1] == ("value", "bigint")


def test_read_csv_rejects_reordered_columns(spark, tmp_path):
    header = ",".join(reversed(schemas.WIND_SECTORS.names))
    (tmp_path / "sectors.csv").write_text(f"{header}\n1,N,North,337.5,22.5,true\n")
    with pytest.raises((Py4JJavaError, PySparkException), match="header"):
        read_csv(spark, str(tmp_path / "sectors.csv"), schemas.WIND_SECTORS).collect()


def test_landing_round_trip_preserves_bodies_and_timestamps(spark, tmp_path):
    # Synthetic bodies designed to break a line-delimited format.
    bodies = [
        None,
        "",
        "\N{BYTE ORDER MARK}[]",
        ' [\r\n"õ\\u0041"\n] ',
        "\0\N{LINE SEPARATOR}",
    ]
    fetched_at = NOW + timedelta(microseconds=1)
    rows = [
        payload(n, body, kind="", fetched_at=fetched_at)
        for n, body in enumerate(bodies)
    ]
    original_df = building.payloads(spark, rows)
    landing.land_payloads(original_df, str(tmp_path))
    assert_same_rows(landing.read_payloads(spark, str(tmp_path)), original_df)


def test_reads_body_exceeding_default_json_string_limit(spark, tmp_path):
    payload_df = building.payloads(spark, [payload(1, "x")]).repartition(1)
    landing.land_payloads(
        payload_df.withColumn("body", F.repeat("body", 21_000_000)), str(tmp_path)
    )
    assert collect_sorted(
        landing.read_payloads(spark, str(tmp_path)), F.length("body")
    ) == [(21_000_000,)]


def test_read_payloads_filters_by_source_and_date_range(spark, tmp_path):
    rows = [
        payload(1, [], "2026-01-01", "2026-02-09"),
        payload(2, [], "2026-01-20", "2026-02-10"),
        payload(3, [], "2026-02-20", "2026-04-01"),
        payload(4, [], "2026-02-21"),
        payload(5, [], "2026-02-15", station=4),
    ]
    landing.land_payloads(building.payloads(spark, rows), str(tmp_path))
    filtered_df = landing.read_payloads(
        spark,
        str(tmp_path),
        source_keys=["air_quality_station_8"],
        from_date=day("2026-02-10"),
        to_date=day("2026-02-20"),
    )
    assert collect_sorted(filtered_df, "payload_id") == [(2,), (3,)]
