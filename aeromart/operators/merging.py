"""Deduplication and upserts for versioned rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.runtime import estimate_input_bytes

SMALL_INPUT_BYTES = 1 << 20


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], version: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's row with the highest ``version``, plus ``aggregates`` over all its rows.

    This uses an aggregation rather than a window, so the duplicates of a hot key are reduced to
    one per task before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in key]
    latest = F.max_by(F.struct(*value_columns), F.struct(*version)).alias("newest")
    return (
        rows.groupBy(*key)
        .agg(latest, *aggregates)
        .select("*", "newest.*")
        .drop("newest")
    )


def drop_stale_rows(
    rows: DataFrame, stored: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is new or whose ``version`` is at least the stored version.

    Sorted keys take about a byte each in Parquet and hundreds in a hash table. Based on file size,
    Spark would broadcast millions of them through the driver, so a sort-merge join is forced.
    """
    stored_version = F.col("stored_version")
    versions = stored.select(*key, F.struct(*version).alias("stored_version"))
    return (
        rows.join(versions.hint("merge"), list(key), "left")
        .filter(stored_version.isNull() | (stored_version <= F.struct(*version)))
        .select(*rows.columns)
    )


def upserted(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], version: Sequence[str] = ()
) -> DataFrame:
    """Upsert a batch with one row per key into the stored rows. Keys are never deleted.

    A batch row overwrites the entire stored row, even with nulls. With ``version`` columns it does
    so only if it is not older, which makes the result independent of batch order.
    """
    key = list(key)
    batch_keys = (
        batch.select(*key) if is_small(batch) else batch.select(*key).hint("merge")
    )
    if version:
        matched_rows = stored.join(batch_keys, key, "left_semi")
        batch = get_latest_per_key(matched_rows.unionByName(batch), key, version)
    return (
        stored.join(batch_keys, key, "left_anti")
        .unionByName(batch)
        .select(*stored.columns)
    )


def join_on_whole_key(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe sort-merge join on a composite key."""
    composite_key = F.struct(*key).alias("whole_key")
    keyed_table = table.select("*", composite_key).drop(*key).hint("merge")
    return (
        rows.select("*", composite_key)
        .join(keyed_table, "whole_key", how)
        .drop("whole_key")
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the total input size, before column pruning, is known to be small."""
    input_bytes = estimate_input_bytes(rows)
    return input_bytes is not None and input_bytes <= SMALL_INPUT_BYTES
