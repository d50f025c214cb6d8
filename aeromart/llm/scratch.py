"""Intermediate tables for multi-step operators, materialized in the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from aeromart.runtime import materialize, materialized, create_scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame, str], DataFrame]


def stored(rows: DataFrame, label: str, **write_options: object) -> DataFrame:
    """Materialize a table that backs a returned result. It is kept until the application ends."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows, label, compression="zstd", **write_options)


def materialize_sequentially(
    spark: SparkSession, dfs: Iterable[DataFrame], label: str
) -> DataFrame:
    """Materialize the union of one or more DataFrames, like :func:`stored`.

    They are written in turn, so only one DataFrame's shuffle files exist at a time.
    """
    path = create_scratch_folder(spark, label).path
    for df in dfs:
        append(df, path)
    return spark.read.parquet(path)


def append(rows: DataFrame, path: str) -> None:
    """Append rows to a Parquet folder and clean up their shuffle files."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.parquet(path, mode="append", compression="zstd")


@contextmanager
def working_tables() -> Iterator[Store]:
    """Yield a function like :func:`stored` whose tables are deleted when the context exits."""
    with ExitStack() as stack:

        def store(rows: DataFrame, label: str) -> DataFrame:
            with _shuffle_cleanup_enabled(rows.sparkSession):
                return stack.enter_context(
                    materialized(rows, label, compression="zstd")
                )

        yield store


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    A materialized table no longer needs its shuffle files, so free them before the next step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
