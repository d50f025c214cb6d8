"""Test that writes avoid unnecessary per-row encoding and sorting overhead."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from aeromart.sinks.table import Table
from tests.building import generate_readings
from tests.watching import list_data_files


def test_dictionary_encoding_is_disabled_only_for_hashes(spark, warehouse):
    # Use a constant dummy hash so Parquet never falls back from dictionary to plain encoding.
    readings_df = generate_readings(spark, 24).withColumn(
        "source_row_hash", F.lit("0a" * 20)
    )
    warehouse.measurements.replace(readings_df)
    [file] = list_data_files(warehouse.measurements)
    columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    has_dictionary = {
        column["path_in_schema"]: column["has_dictionary_page"] for column in columns
    }
    assert has_dictionary["indicator_code"] and not has_dictionary["source_row_hash"]


def test_clustered_table_is_sorted_by_key_only_on_compaction(spark, tmp_path):
    def read_ids() -> list[int]:
        return table.read().toArrow()["id"].to_pylist()

    table = Table(
        spark, str(tmp_path), key=["id"], dated_by="day", period="month", clustered=True
    )
    table.replace(
        spark.range(3, 0, -1, 1).selectExpr("id", "DATE '2026-03-01' + int(id) AS day")
    )
    assert read_ids() == [3, 2, 1]
    table.rewrite(["2026-03-01"])
    assert read_ids() == [1, 2, 3]
