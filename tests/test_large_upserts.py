"""An upsert into large files shuffles the affected rows and copies the rest without a shuffle."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from aeromart.operators import sieve
from aeromart.operators.merging import upserted
from aeromart.plans import maintenance
from aeromart.sinks.warehouse import Warehouse
from tests.building import (
    NOW,
    generate_readings,
    measurements,
    make_reading,
    collect_sorted,
)
from tests.comparing import assert_same_rows
from tests.watching import list_data_files, track_shuffle_rows

ROWS = 72_000


@pytest.fixture
def table(spark, tmp_path):
    table = Warehouse.at(spark, str(tmp_path), "month", 1).measurements
    table.replace(generate_readings(spark, ROWS))
    return table


@pytest.mark.parametrize("version", [(), ("extracted_at",)])
def test_small_upsert_does_not_shuffle_unaffected_rows(spark, table, version):
    changes = [
        make_reading("2026-03-01 05:00", None),
        make_reading("2026-03-02 05:00", 7.0, extracted_at=NOW.replace(year=2020)),
        make_reading("2026-03-20 05:00"),
        make_reading("2026-04-01 05:00", station=None),
    ]
    expected_df = upserted(
        table.read(), batch_df := measurements(spark, changes), table.key, version
    )
    with track_shuffle_rows(spark) as shuffle_rows:
        table.upsert(batch_df, version=version)
    assert sum(shuffle_rows) < ROWS / 100
    assert_same_rows(table.read(), expected_df)


def test_repeated_upserts_compact_small_files(spark, table):
    initial_file_count = len(table.read().inputFiles())
    for hour in range(3):
        table.upsert(measurements(spark, [make_reading(f"2026-03-01 0{hour}:00", 2.0)]))
    assert len(table.read().inputFiles()) <= initial_file_count + 1
    assert collect_sorted(table.read().groupBy("value_numeric").count()) == [
        (1.0, ROWS - 3),
        (2.0, 3),
    ]


def test_maintenance_shuffles_only_small_files(spark, table, monkeypatch):
    [large_file] = list_data_files(table)
    monkeypatch.setattr(maintenance, "SMALL_FILE_BYTES", large_file.stat().st_size)
    for hour in range(3):
        table.append(measurements(spark, [make_reading(f"2026-03-20 0{hour}:00")]))
    with track_shuffle_rows(spark) as shuffle_rows:
        [result] = maintenance.maintain({"measurements": table}, timedelta(0))
    assert (result.files_before, result.files_after) == (4, 2) and sum(
        shuffle_rows
    ) < ROWS / 100
    assert table.read().count() == ROWS + 3


def test_saturated_key_filter_does_not_drop_or_duplicate_rows(
    spark, table, monkeypatch
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 50)
    table.upsert(
        generate_readings(spark, 2_000).withColumn("value_numeric", F.lit(2.0))
    )
    value_counts = collect_sorted(table.read().groupBy("value_numeric").count())
    assert value_counts == [(1.0, ROWS - 2_000), (2.0, 2_000)]


def test_stored_row_is_smaller_than_its_hex_encoded_hash(table):
    assert sum(file.stat().st_size for file in list_data_files(table)) < 30 * ROWS


def test_hash_column_round_trips_arbitrary_strings(spark, warehouse):
    # Synthetic hashes, most of them deliberately malformed.
    hashes = [
        None,
        "",
        "0a" * 20,
        "0A" * 20,
        "abc",
        "0a\n",
        "\x01ab",
        "h\N{DEGREE SIGN}sh",
    ]
    rows = [
        make_reading("2026-03-01", occurrence=n, source_row_hash=h)
        for n, h in enumerate(hashes)
    ]
    warehouse.measurements.replace(measurements(spark, rows))
    actual = collect_sorted(
        warehouse.measurements.read(), "local_hour_occurrence", "source_row_hash"
    )
    assert actual == list(enumerate(hashes))
