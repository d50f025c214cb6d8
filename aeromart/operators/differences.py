"""Detect changed groups between two versions of a table to narrow a row-level comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def find_differing_groups(
    left: DataFrame,
    right: DataFrame,
    group_by: Sequence[str],
    also: Column | None = None,
) -> DataFrame:
    """Return the groups whose rows differ or where the aggregate ``also`` is true over both sides.

    Each task pre-aggregates its rows into a count and two sums of 64-bit hashes per group, so no
    input row is shuffled. Groups are considered equal if all three checksums match.
    """
    # Hashing skips nulls, so null flags are needed to identify which column is null.
    hash_inputs = [*left.columns, *map(F.isnull, left.columns)]
    terms = [
        F.lit(1),
        *[F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(20)") for seed in (0, 1)],
    ]
    names = [f"part_{index}" for index in range(len(terms))]

    def with_checksums(df: DataFrame, is_left: bool) -> DataFrame:
        return df.select(
            "*", *[(t if is_left else -t).alias(n) for t, n in zip(terms, names)]
        )

    differs = F.lit(False) if also is None else also
    for name in names:
        differs |= F.sum(name) != 0
    combined = with_checksums(left, True).unionByName(with_checksums(right, False))
    return (
        combined.groupBy(*group_by)
        .agg(differs.alias("differs"))
        .filter("differs")
        .select(*group_by)
    )
