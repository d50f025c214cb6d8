"""Table maintenance: compact small files, and track and clean up superseded files."""

from __future__ import annotations

import time
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.runtime import log, scratch_scope
from aeromart.sinks.partitioning import BUCKET, PERIOD, partition_of
from aeromart.sinks.table import (
    GRACE_PERIOD,
    MERGED_SUFFIX,
    Snapshot,
    Table,
    read_snapshot,
)
from aeromart.sinks.warehouse import Warehouse

SMALL_FILE_BYTES = 16 << 20


@dataclass(frozen=True)
class MaintenanceResult:
    """Maintenance metrics for one table. ``superseded_files`` counts those still in storage."""

    table_name: str
    merged_partitions: int
    files_before: int
    files_after: int
    superseded_files: int


def maintain(
    tables: Mapping[str, Table], grace: timedelta = GRACE_PERIOD
) -> list[MaintenanceResult]:
    """Compact each table's small files and delete superseded files, leaving the data unchanged.

    Compaction is a regular write, so an interruption loses no data and a rerun rewrites nothing.
    Only files written by these table instances are deleted, once they have been superseded for
    ``grace``. Files from earlier runs trigger a warning and remain until you delete the
    :func:`unused_folders`; until then, compaction increases the number of files in storage.
    """
    results = []
    for name, table in tables.items():
        files_before, _ = count_data_files(table)
        if fragmented := find_fragmented_partitions(table):
            table.rewrite(fragmented, full_bytes=SMALL_FILE_BYTES)
        table.free(grace)
        results.append(
            result := MaintenanceResult(
                name, len(fragmented), files_before, *count_data_files(table)
            )
        )
        if remaining := result.superseded_files:
            log.warning(
                "%s keeps %d superseded file(s); unused-folders lists them",
                name,
                remaining,
            )
    return results


@contextmanager
def tidy_run(warehouse: Warehouse, grace: timedelta = GRACE_PERIOD) -> Iterator[None]:
    """Clean up after each run of a long-running process to keep storage usage bounded.

    Every run rewrites today's partitions. On exit, delete the run's scratch data, including its
    report, and files this ``warehouse`` instance wrote and superseded at least ``grace`` ago.
    """
    with scratch_scope(warehouse.spark):
        yield
    warehouse.free(grace)


def find_fragmented_partitions(table: Table) -> list[str]:
    """Return partitions with multiple small files, excluding those already compacted."""
    file_count = F.count("*")
    total_bytes = F.sum("file_size")
    is_compacted = F.bool_and(F.col("folder").contains(MERGED_SUFFIX))
    is_fragmented = (
        (file_count > 1) & (total_bytes < file_count * SMALL_FILE_BYTES) & ~is_compacted
    )
    partitions = (
        _files(table, table.snapshot()).dropna(subset="partition").groupBy("partition")
    )
    flagged = partitions.agg(is_fragmented.alias("is_scattered"))
    return sorted(row.partition for row in flagged.filter("is_scattered").collect())


def count_data_files(table: Table) -> tuple[int, int]:
    """Return the number of data files in storage and how many are no longer referenced."""
    files = _files(table, table.snapshot())
    return tuple(files.agg(F.count("*"), F.count_if(F.isnull("partition"))).first())


def unused_folders(table: Table, grace: timedelta = timedelta(0)) -> DataFrame:
    """Return ``path`` and ``bytes`` for folders superseded or orphaned at least ``grace`` ago."""

    def get_publish_time(version: int) -> float:
        return read_snapshot(table.folder, version).published_at

    cutoff = time.time() - grace.total_seconds()
    versions = range(table.snapshot().version + 1)
    first_recent_version = bisect_right(versions, cutoff, lo=1, key=get_publish_time)
    return (
        _files(table, read_snapshot(table.folder, first_recent_version - 1))
        .filter(
            F.isnull("partition") & (F.col("folder") < f"{first_recent_version:010d}")
        )
        .groupBy(F.concat(F.lit(f"{table.path}/data/"), "folder").alias("path"))
        .agg(F.sum("file_size").alias("bytes"))
    )


def _files(table: Table, snapshot: Snapshot) -> DataFrame:
    """List each data file's ``folder``, ``file_size`` and, if in the snapshot, ``partition``.

    Reading only ``binaryFile`` metadata avoids opening the files. Files with no rows and files
    from an earlier partition layout are included.
    """
    spark = table.spark
    used_folders = sorted(snapshot.used_folders())
    columns = {"folder": used_folders, "partition": map(partition_of, used_folders)}
    referenced = spark.createDataFrame(
        pa.table({n: pa.array(c, "string") for n, c in columns.items()})
    )
    if not table.folder.has("data"):
        return referenced.withColumn("file_size", F.lit(0))
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
    metadata = reader.load(f"{table.path}/data", "binaryFile").select("_metadata.*")
    partition_pattern = f"(?:/{PERIOD}=[^/]+)?(?:/{BUCKET}=[^/]+)?"
    folder = F.regexp_extract(
        "file_path", f"/data/([^/]+{partition_pattern})/[^/]+$", 1
    ).alias("folder")
    return (
        metadata.select(folder, "file_size")
        .filter("folder != ''")
        .join(referenced, "folder", "left")
    )
