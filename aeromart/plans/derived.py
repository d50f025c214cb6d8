"""Incremental, partition-level refresh of tables derived from the measurements table.

A derived table records the measurements version it was built from and uses the same partitioning.
Stale partitions can therefore be determined from stored state alone, regardless of which job made
the change and even if that job was interrupted immediately afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from aeromart.sinks.table import Partitions, Table
from aeromart.sinks.warehouse import Warehouse

# Builds a derived table's rows for the given measurements partitions; None means all partitions.
PartitionBuilder = Callable[[Partitions], DataFrame]


def find_stale_partitions(warehouse: Warehouse, table: Table) -> Partitions:
    """Return the partitions whose measurements changed since ``table`` was built; None for all."""
    built_version = table.snapshot().source_version
    source_snapshot = warehouse.measurements.snapshot()
    return source_snapshot.written_after(built_version) if built_version else None


def refresh(
    warehouse: Warehouse,
    table: Table,
    build: PartitionBuilder,
    *,
    rebuild: bool = False,
) -> None:
    """Rebuild and overwrite stale partitions. A stale unpartitioned table is rebuilt in full."""
    version = warehouse.measurements.snapshot().version
    stale = None if rebuild else find_stale_partitions(warehouse, table)
    if stale != []:
        partitions = stale if table.partitioning.levels else None
        table.replace(build(partitions), partitions=partitions, source_version=version)


def preview_refresh(
    warehouse: Warehouse, table: Table, build: PartitionBuilder
) -> DataFrame:
    """Return the rows the table would contain after :func:`refresh`, without writing them."""
    stale = find_stale_partitions(warehouse, table)
    if stale is None:
        return build(None)
    return table.read(table.snapshot().folders.keys() - stale).unionByName(build(stale))
