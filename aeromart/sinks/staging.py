"""Staged writes that collect metrics as they run, avoiding an extra job to read the rows back."""

from __future__ import annotations

import time
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from aeromart.files import TemporaryFolder
from aeromart.runtime import materialize_in, create_scratch_folder
from aeromart.sinks.table import Partitions, Table

_METRICS_TIMEOUT_SECONDS = 5


class ObservedMetrics:
    """Named aggregates collected by a Spark ``Observation`` while ``rows`` is written."""

    def __init__(self, rows: DataFrame, /, **metrics: Column) -> None:
        self._plain = rows
        self._observation = Observation()
        self._metrics = [metric.alias(name) for name, metric in metrics.items()]
        self.rows = rows.observe(self._observation, *self._metrics)

    def totals(self, written_df: DataFrame | None = None) -> dict[str, Any]:
        """Return the metric values. Call this after the write has finished.

        Spark reports no metrics for a stage pruned as empty, and a busy driver can drop the event.
        In those cases, fall back to an aggregation job, using ``written_df`` if provided.
        """
        java_observation = self._observation._jo
        deadline = time.monotonic() + _METRICS_TIMEOUT_SECONDS
        while (
            not (is_complete := java_observation.future().isCompleted())
            and time.monotonic() < deadline
        ):
            time.sleep(0.005)
        if is_complete and java_observation.getRow().size():
            return self._observation.get
        return (
            (self._plain if written_df is None else written_df)
            .agg(*self._metrics)
            .first()
            .asDict()
        )


@dataclass(frozen=True)
class StagedBatch:
    """A batch materialized in temporary storage, with the metrics collected during the write."""

    rows: DataFrame
    totals: dict[str, Any]

    @property
    def partitions(self) -> Partitions:
        """The affected target partitions, or None if a row has no date, so the table rejects it."""
        return None if self.totals["undated"] else self.totals["partitions"]


def stage(
    rows: DataFrame, folder: TemporaryFolder, /, **metrics: Column
) -> StagedBatch:
    """Materialize ``rows`` in ``folder``. Only committed tasks contribute to the metrics."""
    observed = ObservedMetrics(rows, **metrics)
    staged_df = materialize_in(observed.rows, folder)
    return StagedBatch(staged_df, observed.totals(staged_df))


def stage_for_table(
    table: Table, batch: DataFrame, folder: TemporaryFolder, **metrics: Column
) -> StagedBatch:
    """Run :func:`stage`, also collecting the row count (``rows``) and the affected partitions."""
    partition_name = table.partitioning.name(batch)
    partition_metrics = {
        "partitions": F.collect_set(partition_name),
        "undated": F.count_if(partition_name.isNull()),
    }
    return stage(batch, folder, rows=F.count("*"), **partition_metrics, **metrics)


def upsert_staged(table: Table, batch: DataFrame, **metrics: Column) -> dict[str, Any]:
    """Stage and upsert a batch, returning its row count (``rows``) and the ``metrics`` values."""
    with create_scratch_folder(table.spark, "batch") as folder:
        staged = stage_for_table(table, batch, folder, **metrics)
        table.upsert(staged.rows, partitions=staged.partitions)
    return staged.totals
