"""Repartition a warehouse in place with a different period or more buckets.

The cost of a correction depends on partition size, which grows with the station network. This job
redistributes the stored rows with one write per table and at most one shuffle: large files need
no shuffle if the new partitions only subdivide the old ones. The data is unchanged, and watermarks,
audit rows, and streaming and backfill progress all remain valid.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from aeromart.plans.marts import inventory_rows
from aeromart.plans.status import total_rows
from aeromart.runtime import log
from aeromart.sinks.table import Table, read_snapshot
from aeromart.sinks.warehouse import Warehouse


@dataclass(frozen=True)
class RepartitionResult:
    """A table's partition counts before and after repartitioning."""

    path: str
    partitions_before: int
    partitions_after: int


def _log_repartition(move: RepartitionResult) -> None:
    log.info("%s now has %d partition(s)", move.path, move.partitions_after)


def repartition(
    warehouse: Warehouse,
    extra_tables: Iterable[Table] = (),
    *,
    on_move: Callable[[RepartitionResult], None] = _log_repartition,
) -> list[RepartitionResult]:
    """Repartition a warehouse to the ``period`` and ``buckets`` it was opened with.

    ``extra_tables`` are other tables that share its period, such as live tables. Stop all writers
    first. Old files are kept for active readers, and maintenance lists them as unused.

    The measurements are repartitioned first and determine the layout a warehouse is opened with.
    After an interruption, other jobs therefore reject tables still in the old layout, and
    rerunning this job processes only those tables.
    """
    if not warehouse.measurements.exists():
        raise ValueError(f"there is no table {warehouse.measurements.path}")
    results = []
    for table in (
        warehouse.measurements,
        *warehouse.existing_tables().values(),
        *extra_tables,
    ):
        current = read_snapshot(table.folder)
        target = table.partitioning
        if current.period and (current.period, current.buckets) != (
            target.period,
            target.buckets,
        ):
            _repartition_table(warehouse, table, current.source_version)
            results.append(
                RepartitionResult(
                    table.path, len(current.folders), len(table.snapshot().folders)
                )
            )
            on_move(results[-1])
    return results


def _repartition_table(warehouse: Warehouse, table: Table, source_version: int) -> None:
    """Repartition a table, recomputing it if it is one of the two per-partition summaries.

    An up-to-date derived table stays up to date. A stale table's pending changes are tracked only
    against the old partitions, so its next refresh is a full rebuild.
    """
    summary_builders = {
        warehouse.inventory: inventory_rows,
        warehouse.series_totals: total_rows,
    }
    source = read_snapshot(warehouse.measurements.folder)
    if table in summary_builders:
        table.repartition(
            summary_builders[table](warehouse, None), source_version=source.version
        )
    else:
        table.repartition(
            source_version=0 if source.written_after(source_version) else source_version
        )
