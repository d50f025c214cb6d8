"""Test in-place warehouse repartitioning, which lets jobs resume from their existing state."""

from __future__ import annotations

import pytest
from aeromart.plans.repartition import repartition
from aeromart.plans.status import get_warehouse_status
from aeromart.sinks.warehouse import Warehouse
from tests import building
from tests.building import element, measurements, make_reading
from tests.comparing import assert_same_rows
from tests.watching import track_shuffle_rows

FIRST = "2026-03-01 05:00"
SECOND = "2026-03-02 05:00"
APRIL = "2026-04-01 05:00"
STORED_READINGS = [
    *[
        make_reading(ts, None, station=n)
        for n in range(1, 13)
        for ts in (FIRST, SECOND)
    ],
    make_reading(APRIL, code="birch", kind="pollen", station=25),
]


@pytest.mark.parametrize(("buckets", "is_shuffled"), [(4, False), (3, True)])
def test_large_files_split_without_shuffle_when_bucket_count_is_a_multiple(
    spark, tmp_path, buckets, is_shuffled
):
    readings_df = building.generate_readings(spark, 96_000)
    Warehouse.at(spark, str(tmp_path), "month", 2).measurements.replace(
        readings_df.coalesce(1)
    )
    target_warehouse = Warehouse.at(spark, str(tmp_path), buckets=buckets)
    with track_shuffle_rows(spark) as shuffle_rows:
        [result] = repartition(target_warehouse)
    assert (result.partitions_after, sum(shuffle_rows)) == (
        buckets,
        96_000 * is_shuffled,
    )
    table = target_warehouse.measurements
    partitions = ["2026-03-01/0"]
    assert table.partitions_of(table.read(partitions)) == partitions
    assert_same_rows(table.read(), readings_df)
