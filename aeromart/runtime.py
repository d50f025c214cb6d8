"""Spark runtime utilities: session setup, shared scratch space and input size estimates."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timezone
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aeromart.files import TemporaryFolder
from aeromart.functions.row_hashes import parquet_options

log = logging.getLogger("aeromart")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One station may hold a third of all rows, so optimize skewed joins even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Aggregated readings compress so well that one megabyte holds enough rows for several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A load compiles several hundred expressions, which every catch-up pass reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SPLIT_BYTES = 32 << 20
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_SCRATCH_SCOPE_KEY = "spark.aeromart.scratch.scope"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("aeromart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Use one listing task per core (at least 16), not per folder, unless already configured."""
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, max(spark.sparkContext.defaultParallelism, 16)
        )


def limit_file_splits(spark: SparkSession) -> None:
    """Cap the input split size so that tasks can sort in memory, unless already configured."""
    if spark.conf.get(_MAX_PARTITION_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_PARTITION_BYTES_KEY, SPLIT_BYTES)


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="aeromart-"))
        root = sc.getCheckpointDir()
    return root


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    scope_root = spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE_KEY)
    return TemporaryFolder(spark, scope_root or get_checkpoint_root(spark), label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete scratch folders created in the block by this thread or its child threads."""
    with create_scratch_folder(spark, "scope") as folder, _override_scratch_root(
        spark, folder.path
    ):
        yield


def persistent_scratch_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """Exempt folders created in the block from :func:`scratch_scope` cleanup, for later runs."""
    return _override_scratch_root(spark, None)


@contextmanager
def _override_scratch_root(spark: SparkSession, path: str | None) -> Iterator[None]:
    sc = spark.sparkContext
    previous_root = sc.getLocalProperty(_SCRATCH_SCOPE_KEY)
    sc.setLocalProperty(_SCRATCH_SCOPE_KEY, path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_SCOPE_KEY, previous_root)


def materialize(rows: DataFrame, label: str, **write_options: object) -> DataFrame:
    """Materialize ``rows`` in shared scratch space for the lifetime of the application.

    Unlike a cache, the copy survives executor loss. It also gives the optimizer an actual
    size instead of an estimate, so it is broadcast only if it really is small.
    """
    return materialize_in(
        rows, create_scratch_folder(rows.sparkSession, label), **write_options
    )


@contextmanager
def materialized(
    rows: DataFrame, label: str, **write_options: object
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the copy when the ``with`` block exits."""
    with create_scratch_folder(rows.sparkSession, label) as folder:
        yield materialize_in(rows, folder, **write_options)


def materialize_in(
    rows: DataFrame, folder: TemporaryFolder, **write_options: object
) -> DataFrame:
    """Like :func:`materialize`, but write to a folder whose lifetime the caller manages."""
    path = f"{folder.path}/rows"
    rows.write.options(**parquet_options(rows) | write_options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Create a small DataFrame of literal rows that can be read without starting Python workers."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows))).coalesce(1)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the size estimate the optimizer uses to decide whether to broadcast ``rows``."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_input_bytes(rows: DataFrame) -> int | None:
    """Return the total size of the plan's leaf relations, or None if any size is unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return total_bytes if total_bytes < 2**63 - 1 else None


def estimate_task_count(rows: DataFrame, bytes_per_task: int) -> int:
    """Derive a task count from :func:`estimate_input_bytes`, with at least one task per core.

    Use this for highly compressible data, where adaptive execution would assign too many rows
    to each task.
    """
    spark = rows.sparkSession
    input_bytes = estimate_input_bytes(rows)
    if input_bytes is None:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, input_bytes // bytes_per_task)


def compute_content_hash(*dfs: DataFrame) -> str:
    """Compute a short content hash of the DataFrames that is independent of row order."""
    hash_dfs = [
        df.select(F.xxhash64(F.lit(i), "*").alias("hash")) for i, df in enumerate(dfs)
    ]
    hash_sum = F.sum(F.col("hash").cast("decimal(28)"))
    return "{}:{}".format(
        *reduce(DataFrame.union, hash_dfs).agg(F.count("*"), hash_sum).first()
    )
