"""Test that new audit rows are identified without passing IDs through the driver."""

from __future__ import annotations

from aeromart.queries.workspace import read_new_audit_rows
from aeromart.schemas import INGESTION_AUDIT
from tests.building import NOW, make_df


def test_existing_ids_are_not_broadcast_even_when_files_are_small(
    spark, warehouse, tmp_path
):
    rows = [
        {"ingestion_audit_id": audit_id, "created_at": NOW} for audit_id in range(3)
    ]
    existing_df = make_df(spark, INGESTION_AUDIT, rows[:2])
    existing_df.write.parquet(str(tmp_path / "ingestion_audit.parquet"))
    warehouse.audit.append(make_df(spark, INGESTION_AUDIT, rows))
    new_df = read_new_audit_rows(warehouse, str(tmp_path))
    assert new_df.toArrow()["ingestion_audit_id"].to_pylist() == [2]
    assert "Broadcast" not in new_df._jdf.queryExecution().executedPlan().toString()
