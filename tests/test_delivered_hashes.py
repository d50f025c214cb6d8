"""Deduplicating incoming rows to their latest version shuffles row hashes as binary."""

from __future__ import annotations

from aeromart.operators.deliveries import get_latest_rows
from aeromart.schemas import READING_COLUMNS
from tests.building import generate_readings, collect_sorted
from tests.watching import track_shuffle_bytes


def test_shuffled_hash_is_smaller_than_hex_encoding(spark):
    def measure_shuffle_bytes(hash_sql: str) -> int:
        other_columns = [name for name in READING_COLUMNS if name != "source_row_hash"]
        metadata_exprs = (
            "1L AS row_id",
            "extracted_at AS received_at",
            f"{hash_sql} AS source_row_hash",
        )
        incoming_df = generate_readings(spark).selectExpr(
            *other_columns, *metadata_exprs
        )
        with track_shuffle_bytes(spark) as shuffle_bytes:
            latest_rows = collect_sorted(get_latest_rows(incoming_df), *READING_COLUMNS)
        assert latest_rows == collect_sorted(incoming_df, *READING_COLUMNS)
        return sum(shuffle_bytes)

    assert (
        measure_shuffle_bytes("source_row_hash") - measure_shuffle_bytes("'made up'")
        < 30 * 48_000
    )
