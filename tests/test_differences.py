"""Diffing two table versions compares individual rows only within groups that differ."""

from __future__ import annotations

from aeromart import schemas
from aeromart.operators.differences import find_differing_groups
from aeromart.plans import marts
from aeromart.plans.corrections import apply_correction
from aeromart.sinks.warehouse import Warehouse
from tests.building import (
    NOW,
    make_df,
    generate_readings,
    measurements,
    make_reading,
    collect_sorted,
)
from tests.watching import track_shuffle_rows

ROWS = 24_000


def test_group_diff_detects_changed_duplicates_and_null_positions(spark):
    schema = "id int, a int, b int"
    left = [
        (1, 1, None),
        (2, 5, 5),
        (2, 5, 5),
        (3, 1, 1),
        (3, 2, None),
        (4, 1, 1),
        (None, 1, 1),
    ]
    right = [(1, None, 1), (2, 6, 6), (2, 6, 6), (3, 2, None), (3, 1, 1), (None, 1, 2)]
    groups_df = find_differing_groups(
        make_df(spark, schema, left), make_df(spark, schema, right), ["id"]
    )
    assert collect_sorted(groups_df) == [(None,), (1,), (2,), (4,)]


def test_correction_report_does_not_shuffle_unchanged_rows(spark, tmp_path):
    warehouse = Warehouse.at(spark, str(tmp_path), "month", 1)
    warehouse.measurements.replace(generate_readings(spark, ROWS))
    marts.refresh_marts(warehouse)
    correction = make_reading("2026-03-02 05:00", 9.0, row_id=1, received_at=NOW)
    report_df = apply_correction(
        warehouse, make_df(spark, schemas.INCOMING_ROWS, [correction])
    )
    with track_shuffle_rows(spark) as shuffle_rows:
        assert collect_sorted(report_df, "changed_rows", "written_rows") == [
            (0, 0),
            (1, ROWS),
            (1, ROWS),
        ]
    assert sum(shuffle_rows) < ROWS / 2
