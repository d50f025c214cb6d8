"""Hive-style partition columns that define a table's directory layout.

Loads follow two patterns: recent days for all sources, or a backfill for a few. Each partition
covers one period and one hash bucket of sources, so both rewrite only a small part of a table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from aeromart.functions.clock import utc_date

PERIOD_LENGTHS = ("month", "day")
PERIOD, BUCKET = "period_start", "source_bucket"
# Name of the single partition in a table that is not partitioned by date.
UNPARTITIONED = "all"


@dataclass(frozen=True)
class Partitioning:
    """Partition spec: the ``period`` of column ``dated_by``, then ``bucket_by`` modulo ``buckets``.

    ``bucket_by`` is an integer SQL expression. A partition is named by its values, such as
    ``2026-03-01/7``, or by its period alone if there is one bucket. ``TimestampType`` values are
    converted to dates in UTC.
    """

    dated_by: str | None = None
    period: str | None = None
    bucket_by: str | None = None
    buckets: int = 1

    def __post_init__(self) -> None:
        if self.dated_by and self.period not in PERIOD_LENGTHS:
            raise ValueError(
                f"period must be one of {PERIOD_LENGTHS}, not {self.period!r}"
            )
        if self.buckets < 1:
            raise ValueError(f"there must be at least 1 bucket, not {self.buckets}")

    @property
    def levels(self) -> list[str]:
        if not self.dated_by:
            return []
        return [PERIOD, BUCKET] if self.buckets > 1 else [PERIOD]

    def pieces_of(self, period: str | None, buckets: int) -> int | None:
        """Return how many partitions of this layout one partition of the given layout splits into.

        Return None if this layout is not a subdivision of the given one.
        """
        is_month_to_day = (period, self.period) == ("month", "day")
        if self.buckets % buckets or not (is_month_to_day or period == self.period):
            return None
        return (31 if is_month_to_day else 1) * self.buckets // buckets

    def date(self, df: DataFrame) -> Column:
        is_instant = df.schema[self.dated_by].dataType == TimestampType()
        return (
            utc_date(F.col(self.dated_by))
            if is_instant
            else F.col(self.dated_by).cast("date")
        )

    def bucket(self) -> Column:
        return F.pmod(F.expr(self.bucket_by), F.lit(self.buckets)).cast("int")

    def columns(self, df: DataFrame) -> dict[str, Column]:
        def period_start() -> Column:
            return (
                F.trunc(self.date(df), "month")
                if self.period == "month"
                else self.date(df)
            )

        return {
            name: period_start() if name == PERIOD else self.bucket()
            for name in self.levels
        }

    def name(self, df: DataFrame) -> Column:
        """Return each row's partition name, or null if its date is null."""
        if not (partition_columns := self.columns(df)):
            return F.lit(UNPARTITIONED)
        return F.when(
            partition_columns[PERIOD].isNotNull(),
            F.concat_ws("/", *partition_columns.values()),
        )


def partition_of(folder: str) -> str:
    """Parse the partition name from a path of ``column=value`` segments."""
    return (
        "/".join(
            segment.partition("=")[2] for segment in folder.split("/") if "=" in segment
        )
        or UNPARTITIONED
    )


def period_of(partition: str) -> str:
    return partition.partition("/")[0]
