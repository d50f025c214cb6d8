"""Parquet tables with atomic, snapshot-based commits.

Overwriting Parquet in place deletes the old files before the new ones are committed. Instead, each
write goes to a new folder and then publishes a small JSON snapshot listing the table's current
folders, so an interrupted write cannot corrupt the table. Readers get snapshot isolation, and a
DataFrame read earlier can still be recomputed after executor loss. Concurrent writers are not
supported.
"""

from __future__ import annotations

import json
import time
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from aeromart.files import Folder, OwnedFolder
from aeromart.functions.row_hashes import (
    has_hash_column,
    pack_hashes,
    parquet_options,
    unpack_hashes,
)
from aeromart.operators.merging import is_small, join_on_whole_key, upserted
from aeromart.operators.sieve import split_by_keys
from aeromart.operators.skew import heaviest
from aeromart.runtime import SPLIT_BYTES, create_empty_df
from aeromart.sinks.partitioning import (
    BUCKET,
    PERIOD,
    Partitioning,
    partition_of,
    period_of,
)

# Retention period for superseded folders, so that in-flight readers can finish.
GRACE_PERIOD = timedelta(hours=1)
MERGED_SUFFIX = "-merged"
# Upserts compact files below this size and copy unchanged rows of larger files without a shuffle.
COPIED_FILE_BYTES = 256 << 10
MAX_COPIED_PIECES = 100_000

Partitions = Collection[str] | None


class Step(NamedTuple):
    """Idempotency key for a job that replays its last step (e.g. a micro-batch) on restart."""

    job: str
    name: str


@dataclass(frozen=True)
class Snapshot:
    """Table state after a commit. Version 0 means that the table does not exist."""

    version: int = 0
    schema: dict | None = None
    period: str | None = None
    buckets: int = 1
    folders: dict[str, list[str]] = field(default_factory=dict)
    written_in: dict[str, int] = field(default_factory=dict)
    source_version: int = 0
    last_steps: dict[str, str] = field(default_factory=dict)
    published_at: float = 0

    def used_folders(self) -> set[str]:
        return {folder for folders in self.folders.values() for folder in folders}

    def written_after(self, version: int) -> list[str]:
        return sorted(
            partition
            for partition, last_version in self.written_in.items()
            if last_version > version
        )


class Table:
    """A keyed table with optional :class:`Partitioning` by date and bucket.

    On write, rows are shuffled by partition and sorted by key. Set ``clustered`` to skip this for
    input that already has its own ordering.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        schema: StructType | None = None,
        key: Sequence[str] = (),
        dated_by: str | None = None,
        period: str = "day",
        bucket_by: str | None = None,
        buckets: int = 1,
        clustered: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.partitioning = Partitioning(
            dated_by, period if dated_by else None, bucket_by, buckets
        )
        self.clustered = clustered
        self._own_writes: dict[str, OwnedFolder] = {}
        self._superseded_at: dict[str, float] = {}

    @cached_property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def snapshot(self) -> Snapshot:
        snapshot = read_snapshot(self.folder)
        if snapshot.version and not snapshot.period:
            # A table created without date partitioning stays unpartitioned.
            self.partitioning = Partitioning()
        expected_layout = self.partitioning.period, self.partitioning.buckets
        if snapshot.version and (snapshot.period, snapshot.buckets) != expected_layout:
            actual_layout = f"{snapshot.period} and {snapshot.buckets} bucket(s)"
            message = f"{self.path} is partitioned by {actual_layout}, not by {expected_layout}"
            raise ValueError(f"{message}; only repartition changes that")
        return snapshot

    def exists(self) -> bool:
        return self.folder.has(_snapshot_name(1))

    def read(
        self,
        partitions: Partitions = None,
        date_as: str | None = None,
        at: Snapshot | None = None,
    ) -> DataFrame:
        """Read all or selected partitions from snapshot ``at`` (default: the latest).

        A missing table reads as empty. ``date_as`` adds a column with each row's date. With daily
        partitioning, filters on it, or on a date-typed ``dated_by``, benefit from partition pruning.
        """
        return self._read(at or self.snapshot(), partitions, date_as)

    def read_dates(
        self, start_date: date, end_date: date, *, date_as: str | None = None
    ) -> DataFrame:
        """Read an inclusive date range without listing files in other partitions."""
        snapshot = self.snapshot()
        period_start = (
            start_date.replace(day=1) if snapshot.period == "month" else start_date
        )
        partitions = [
            p
            for p in snapshot.folders
            if str(period_start) <= period_of(p) <= str(end_date)
        ]
        rows = self._read(snapshot, partitions, date_as)
        return rows.filter(self.partitioning.date(rows).between(start_date, end_date))

    def read_last_written(self) -> DataFrame:
        """Read the most recently modified partitions."""
        snapshot = self.snapshot()
        last_version = max(snapshot.written_in.values(), default=0)
        return self._read(snapshot, snapshot.written_after(last_version - 1))

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition names of ``rows``, at most one per period and bucket."""
        names = [
            name
            for (name,) in rows.select(self.partitioning.name(rows))
            .distinct()
            .collect()
        ]
        if None in names:
            raise ValueError(
                f"rows for {self.path} must have a {self.partitioning.dated_by}"
            )
        return names

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self._publish(Snapshot(), self.schema)

    def replace(
        self, rows: DataFrame, *, partitions: Partitions = None, source_version: int = 0
    ) -> None:
        """Overwrite the whole table, or only ``partitions``, with ``rows``.

        For a derived table, ``source_version`` records the upstream version it was built from.
        """
        snapshot = self.snapshot()
        replaced_partitions = snapshot.folders if partitions is None else partitions
        self._write(snapshot, rows, replaced_partitions, source_version=source_version)

    def append(self, rows: DataFrame, step: Step | None = None) -> None:
        """Append rows without rewriting existing data. Skipped if ``step`` is already committed."""
        snapshot = self.snapshot()
        if step not in snapshot.last_steps.items():
            self._write(
                snapshot,
                rows,
                (),
                last_steps=snapshot.last_steps | dict(filter(None, [step])),
            )

    def upsert(
        self,
        batch: DataFrame,
        *,
        version: Sequence[str] = (),
        partitions: Partitions = None,
    ) -> None:
        """Upsert a batch with one row per key, rewriting only the affected partitions.

        The batch is scanned more than once, so materialize it if it is expensive to compute.
        Passing its ``partitions``, if known, saves one scan.
        """
        snapshot = self.snapshot()
        rows = self._conformed(batch)
        partitions = self.partitions_of(batch) if partitions is None else partitions
        if snapshot.folders.keys() & partitions:
            merge = partial(upserted, batch=rows, key=self.key, version=version)
            self._revise(snapshot, partitions, rows.select(*self.key), merge)
        elif partitions:
            self._write(snapshot, rows, partitions)

    def remove(self, rows: DataFrame, partitions: Collection[str]) -> None:
        """Delete records in ``partitions`` whose keys match ``rows``, using null-safe equality."""
        keys = rows.select(*self.key)
        anti_join = partial(
            join_on_whole_key, table=keys, key=self.key, how="left_anti"
        )
        self._revise(self.snapshot(), partitions, keys, anti_join)

    def copy_from(self, source: Table) -> None:
        """Overwrite the whole table with the contents of ``source``."""
        snapshot = self.snapshot()
        source_snapshot = source.snapshot()
        shuffle_df, passthrough_df = self._by_route(
            source.read(at=source_snapshot), source_snapshot
        )
        self._write(
            snapshot,
            shuffle_df,
            snapshot.folders,
            placed=passthrough_df,
            source_version=0,
        )

    def import_files(self, scan_df: DataFrame) -> None:
        """Overwrite the whole table with a direct scan of Parquet files in any layout or order.

        A source file's rows for a partition are shuffled only if they would produce a small file.
        """
        snapshot = self.snapshot()
        shuffle_df = scan_df
        passthrough_df = None
        if self.partitioning.levels and not is_small(scan_df):
            shuffle_df, passthrough_df = _split_by_piece_size(
                scan_df, *self.partitioning.columns(scan_df).values()
            )
        self._write(
            snapshot,
            shuffle_df,
            snapshot.folders,
            placed=passthrough_df,
            source_version=0,
        )

    def rewrite(
        self, partitions: Collection[str], *, full_bytes: int | None = None
    ) -> None:
        """Compact the files in ``partitions`` without marking the partitions as modified.

        Files of at least ``full_bytes`` are copied without a shuffle.
        """
        snapshot = self.snapshot()
        shuffle_df = self._read(snapshot, partitions)
        passthrough_df = None
        if full_bytes and snapshot.folders.keys() & partitions:
            shuffle_df, passthrough_df = _split_by_file_size(shuffle_df, full_bytes)
        self._write(
            snapshot, shuffle_df, partitions, is_merge=True, placed=passthrough_df
        )

    def repartition(
        self, rows: DataFrame | None = None, *, source_version: int = 0
    ) -> None:
        """Rewrite the table with this instance's partitioning, from ``rows`` if provided."""
        snapshot = read_snapshot(self.folder)
        passthrough_df = None
        if rows is None:
            rows, passthrough_df = self._by_route(self._read(snapshot, None), snapshot)
        metadata = {"source_version": source_version}
        self._write(
            snapshot,
            rows,
            snapshot.folders,
            is_merge=True,
            placed=passthrough_df,
            **metadata,
        )

    def free(self, grace_period: timedelta = GRACE_PERIOD) -> list[str]:
        """Delete folders that this instance wrote and superseded at least ``grace_period`` ago.

        Returns their names. This bounds storage for streams and other long-running jobs. Folders
        left by earlier runs are never deleted here; maintenance lists them.
        """
        cutoff = time.time() - grace_period.total_seconds()
        expired = [
            folder
            for folder, superseded_at in self._superseded_at.items()
            if superseded_at <= cutoff
        ]
        for folder in expired:
            write_name, _, partition = folder.partition("/")
            self._own_writes[write_name].delete(partition)
            del self._superseded_at[folder]
        for write_name in {folder.partition("/")[0] for folder in expired}:
            if not self._folders_of(write_name):
                self._own_writes.pop(write_name).delete()
        return expired

    def _folders_of(self, write_name: str) -> list[str]:
        partition_glob = "".join(f"/{name}=*" for name in self.partitioning.levels)
        return [
            name.removeprefix("data/")
            for name in self.folder.matches(f"data/{write_name}{partition_glob}")
        ]

    def _read(
        self, at: Snapshot, partitions: Partitions, date_as: str | None = None
    ) -> DataFrame:
        if not (self.schema or at.schema):
            raise FileNotFoundError(f"table {self.path} has not been built")
        schema = self.schema or StructType.fromJson(at.schema)
        selected_partitions = (
            at.folders if partitions is None else sorted(at.folders.keys() & partitions)
        )
        paths = [
            f"{self.path}/data/{folder}"
            for name in selected_partitions
            for folder in at.folders[name]
        ]
        if paths and at.period == "day":
            return self._read_days(paths, schema, date_as)
        reader = self.spark.read.schema(schema)
        rows = reader.parquet(*paths) if paths else create_empty_df(self.spark, schema)
        return (
            rows.withColumn(date_as, self.partitioning.date(rows)) if date_as else rows
        )

    def _read_days(
        self, paths: list[str], schema: StructType, date_as: str | None
    ) -> DataFrame:
        # Partitions span several write folders, which Spark's partition discovery rejects by default.
        reader = self.spark.read.options(
            basePath=f"{self.path}/data", ignoreInvalidPartitionPaths=True
        )
        rows = reader.schema(StructType([*schema]).add(PERIOD, DateType())).parquet(
            *paths
        )
        date_cols = [date_as] if date_as else []
        if schema[self.partitioning.dated_by].dataType == DateType():
            date_cols.append(self.partitioning.dated_by)
        return rows.withColumns(dict.fromkeys(date_cols, F.col(PERIOD))).drop(
            PERIOD, BUCKET
        )

    def _by_route(
        self, existing_df: DataFrame, at: Snapshot
    ) -> tuple[DataFrame, DataFrame | None]:
        """Split a snapshot's rows into those to shuffle into this layout and those to copy as is."""
        if at.folders and (
            num_splits := self.partitioning.pieces_of(at.period, at.buckets)
        ):
            return _split_by_file_size(existing_df, num_splits * COPIED_FILE_BYTES)
        return existing_df, None

    def _revise(
        self,
        base_snapshot: Snapshot,
        partitions: Collection[str],
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite partitions with a ``transform`` that affects only rows matching ``keys``.

        Most other rows bypass the transform, and those in large files also skip the shuffle.
        """
        existing_df = self._read(base_snapshot, partitions)
        if is_small(existing_df):
            self._write(base_snapshot, transform(existing_df), partitions)
        else:
            split = partial(split_by_keys, keys=keys, time=self.partitioning.dated_by)
            candidate_df, _ = split(existing_df)
            shuffle_df, passthrough_df = (
                split(df)[1]
                for df in _split_by_file_size(existing_df, COPIED_FILE_BYTES)
            )
            self._write(
                base_snapshot,
                transform(candidate_df).unionByName(shuffle_df),
                partitions,
                placed=passthrough_df,
            )

    def _write(
        self,
        base_snapshot: Snapshot,
        rows: DataFrame,
        replaced_partitions: Collection[str],
        is_merge: bool = False,
        placed: DataFrame | None = None,
        **metadata: object,
    ) -> None:
        version, rows, replaced_partitions = (
            base_snapshot.version + 1,
            self._conformed(rows),
            set(replaced_partitions),
        )
        write_folder = OwnedFolder(
            self.spark, f"{self.path}/data", f"{version:010d}{MERGED_SUFFIX * is_merge}"
        )
        self._write_files(rows, placed, write_folder.path, is_merge)

        new_folders = {
            partition_of(folder): folder
            for folder in self._folders_of(write_folder.name)
        }
        folders = {
            p: list(paths)
            for p, paths in base_snapshot.folders.items()
            if p not in replaced_partitions
        }
        if replaced_partitions and (
            unexpected_partitions := new_folders.keys() & folders
        ):
            raise ValueError(
                f"rows for {self.path} lie in {min(unexpected_partitions)}, which was not named"
            )
        for partition, folder in new_folders.items():
            folders.setdefault(partition, []).append(folder)
        if not is_merge:
            metadata["written_in"] = base_snapshot.written_in | dict.fromkeys(
                [*replaced_partitions, *new_folders], version
            )
        new_snapshot = self._publish(
            base_snapshot, rows.schema, folders=folders, **metadata
        )

        if new_folders:
            self._own_writes[write_folder.name] = write_folder
        else:
            write_folder.delete()
        for folder in base_snapshot.used_folders() - new_snapshot.used_folders():
            if folder.partition("/")[0] in self._own_writes:
                self._superseded_at[folder] = new_snapshot.published_at

    def _write_files(
        self, rows: DataFrame, placed: DataFrame | None, path: str, is_merge: bool
    ) -> None:
        """Write ``rows`` as Parquet, along with any ``placed`` rows, which skip the shuffle."""
        partition_cols = self.partitioning.levels
        partition_exprs = self.partitioning.columns(rows)
        rows = rows.withColumns(partition_exprs)
        if is_merge or (partition_cols and not self.clustered):
            rows = _rebalance(rows, partition_cols)
        if placed is not None:
            rows = rows.unionByName(
                self._conformed(placed).withColumns(partition_exprs)
            )
        sort_cols = (
            partition_cols
            if self.clustered and not is_merge
            else [*partition_cols, *self.key]
        )
        sorted_df = rows.sortWithinPartitions(*sort_cols) if partition_cols else rows
        sorted_df.write.options(**parquet_options(rows)).parquet(
            path, "append", partition_cols or None
        )

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return (
            rows.selectExpr(*self.schema.names).to(self.schema) if self.schema else rows
        )

    def _publish(
        self, base_snapshot: Snapshot, schema: StructType, **changes: object
    ) -> Snapshot:
        layout = {
            "period": self.partitioning.period,
            "buckets": self.partitioning.buckets,
        }
        commit_info = {
            "version": base_snapshot.version + 1,
            "published_at": time.time(),
        }
        new_snapshot = replace(
            base_snapshot, schema=schema.jsonValue(), **layout, **commit_info, **changes
        )
        self.folder.publish(
            _snapshot_name(new_snapshot.version), json.dumps(vars(new_snapshot))
        )
        return new_snapshot


def read_snapshot(table: Folder, version: int | None = None) -> Snapshot:
    """Read the snapshot for ``version`` (default: the latest) from a table folder."""
    version = _find_latest_version(table) if version is None else version
    return Snapshot(
        **json.loads(table.read_text(_snapshot_name(version))) if version else {}
    )


def _rebalance(rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Split large partitions across tasks and coalesce small ones into fewer files."""
    if has_hash_column(rows):
        return unpack_hashes(pack_hashes(rows).hint("rebalance", *partition_cols))
    return rows.hint("rebalance", *partition_cols)


def _split_by_file_size(
    scan_df: DataFrame, threshold_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those from files smaller than ``threshold_bytes`` and the rest."""
    is_large = scan_df.metadataColumn("_metadata")["file_size"] >= threshold_bytes
    return scan_df.filter(~is_large), scan_df.filter(is_large)


def _split_by_piece_size(
    scan_df: DataFrame, *partition_exprs: Column
) -> tuple[DataFrame, DataFrame]:
    """Split rows into small and large pieces, where a piece is a (source file, partition) group."""
    metadata = scan_df.metadataColumn("_metadata")
    file_cols = {
        "file": F.xxhash64(metadata["file_path"]),
        "file_size": metadata["file_size"],
    }
    rows = scan_df.withColumns(
        file_cols | {"piece": F.xxhash64(metadata["file_path"], *partition_exprs)}
    )
    row_fraction = F.col("count") / F.sum("count").over(Window.partitionBy("file"))
    counts_df = rows.groupBy(*file_cols, "piece").count()
    sizes_df = counts_df.withColumn(
        "bytes", row_fraction * F.least("file_size", F.lit(SPLIT_BYTES))
    )
    large_pieces_df = sizes_df.filter(F.col("bytes") >= COPIED_FILE_BYTES)
    top_pieces_df = F.broadcast(
        heaviest(large_pieces_df, ["piece"], "bytes", MAX_COPIED_PIECES)
    )
    split_dfs = (
        rows.join(top_pieces_df, "piece", how) for how in ("left_anti", "left_semi")
    )
    return tuple(df.select(*scan_df.columns) for df in split_dfs)


def _snapshot_name(version: int) -> str:
    return f"snapshots/{version:010d}.json"


def _find_latest_version(table: Folder) -> int:
    """Find the latest version by exponential search. Versions are contiguous and start at 1."""

    def is_missing(version: int) -> bool:
        return not table.has(_snapshot_name(version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )
