"""Importing plain Parquet files shuffles only the rows that would produce small files."""

from __future__ import annotations

import pytest

from aeromart.queries.workspace import warehouse_copy
from aeromart.sources.extracts import read_extract
from tests.building import generate_readings, measurements, make_reading
from tests.comparing import assert_same_rows
from tests.watching import track_shuffle_rows

ROWS = 72_000


def test_import_copies_large_partitions_and_compacts_small_ones(spark, tmp_path):
    small_partition_df = measurements(
        spark, [make_reading(f"2026-04-01 0{hour}:00") for hour in range(4)]
    )
    path = str(tmp_path / "measurements.parquet")
    generate_readings(spark, ROWS).unionByName(small_partition_df).repartition(
        2
    ).write.parquet(path)
    table = warehouse_copy(spark, str(tmp_path), period="month", buckets=1).measurements
    source_df = read_extract(spark, str(tmp_path), "measurements")
    with track_shuffle_rows(spark) as shuffle_rows:
        table.import_files(source_df)
    assert sum(shuffle_rows) < ROWS / 100
    assert len(table.read(["2026-04-01"]).inputFiles()) == 1
    assert_same_rows(table.read(), source_df)


@pytest.mark.parametrize("period, buckets", [("day", 1), ("month", 2)])
def test_imports_each_row_exactly_once_in_any_layout(spark, tmp_path, period, buckets):
    generate_readings(spark, ROWS).write.parquet(str(tmp_path / "measurements.parquet"))
    warehouse = warehouse_copy(
        spark, str(tmp_path), "measurements", period=period, buckets=buckets
    )
    assert_same_rows(warehouse.measurements.read(), generate_readings(spark, ROWS))
