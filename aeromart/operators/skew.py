"""Joins that handle data skew regardless of the session's configuration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.runtime import estimate_size_bytes

MAX_HOT_KEYS = 10_000
MAX_SALTS = 128


def can_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the auto-broadcast threshold."""
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(table) <= sql_conf.autoBroadcastJoinThreshold()


def broadcast_or_salted_join(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a large DataFrame to a much smaller table when the hot keys are unknown.

    If ``table`` is small enough, it is broadcast and ``df`` is not shuffled, however small ``df``
    appears on disk. Otherwise, ``df`` is salted with a hash of ``salt_columns`` to distribute each
    key across tasks, and ``table`` is replicated once per salt. Supports inner, left, semi and
    anti joins.
    """
    if can_broadcast(table):
        return df.join(F.broadcast(table), list(join_keys), how)
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    num_salts = min(sql_conf.numShufflePartitions(), MAX_SALTS)
    salted = df.withColumn("join_salt", F.pmod(F.hash(*salt_columns), F.lit(num_salts)))
    replicated = table.withColumn(
        "join_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted.join(replicated, [*join_keys, "join_salt"], how).drop("join_salt")


def heaviest(
    counts: DataFrame,
    keys: Sequence[str],
    weight: str | Column,
    most: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Return the top ``most`` keys by weight. Any other key has under ``1 / most`` of the total."""
    return counts.orderBy(F.desc(weight), *keys).limit(most).select(*keys)


def join_with_hot_key_broadcast(
    df: DataFrame, table: DataFrame, hot_keys: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a table with one row per key, on the columns of ``hot_keys``.

    ``hot_keys`` comes from :func:`heaviest`, which bounds the broadcast size. Rows with a hot key
    use a broadcast join, and only the rest are shuffled. The result equals a regular inner, left,
    semi or anti join. Both inputs are scanned twice, so they should be materialized tables.
    """
    join_keys = hot_keys.columns
    hot_keys = F.broadcast(hot_keys)
    hot_lookup = F.broadcast(table.join(hot_keys, join_keys, "left_semi"))
    hot_joined = df.join(hot_keys, join_keys, "left_semi").join(
        hot_lookup, join_keys, how
    )
    return hot_joined.unionByName(
        df.join(hot_keys, join_keys, "left_anti").join(table, join_keys, how)
    )
