"""Warehouse table definitions: locations, keys and partitioning."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import SparkSession

from aeromart import schemas
from aeromart.files import Folder
from aeromart.runtime import limit_file_splits, limit_listing_parallelism
from aeromart.schemas import HOURLY_FACT, NATURAL_KEY, POLLEN_FACT, SERIES_KEY
from aeromart.sinks.table import GRACE_PERIOD, Table, read_snapshot

STAR_DIMENSIONS = (
    "dim_station",
    "dim_indicator",
    "dim_date",
    "dim_time_hour",
    "dim_wind_direction",
)
DEFAULT_BUCKETS = 16
MAX_BUCKETS = 64
# Target size of each partition, and the months of history assumed when sizing partitions.
_TARGET_PARTITION_BYTES = 16 << 20
_HISTORY_MONTHS = 60
# Both expressions hash the station key, so a source maps to the same bucket in every table.
_SOURCE_HASH_SQL = "xxhash64(concat(source_type, ':', station_id))"
_STATION_KEY_HASH_SQL = "xxhash64(station_key)"


class Warehouse:
    """The raw tables under ``raw_path`` and the marts built from them under ``mart_path``.

    Measurements and their derived tables share one layout: partitioned by ``period`` and hashed by
    source into ``buckets``. A load rewrites only the affected partitions. An existing warehouse
    keeps its layout. A new one defaults to daily partitions and ``DEFAULT_BUCKETS``; see
    :func:`choose_partition_layout`. Log tables are append-only and partitioned by month.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_path: str,
        mart_path: str,
        *,
        period: str | None = None,
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.raw_path = raw_path
        self.mart_path = mart_path
        self.raw_tables: dict[str, Table] = {}
        self.mart_tables: dict[str, Table] = {}
        limit_listing_parallelism(spark)
        limit_file_splits(spark)
        snapshot = read_snapshot(Folder(spark, f"{raw_path}/measurements"))
        period = period or snapshot.period or "day"
        if buckets is None:
            buckets = snapshot.buckets if snapshot.version else DEFAULT_BUCKETS

        def register_table(
            tables: dict[str, Table], folder: str, name: str, **options
        ) -> Table:
            tables[name] = Table(
                spark, f"{folder}/{name}", **{"period": period} | options
            )
            return tables[name]

        def bucket_options(
            dated_by: str = "observed_at", bucket_by: str = _SOURCE_HASH_SQL
        ) -> dict:
            return {"dated_by": dated_by, "bucket_by": bucket_by, "buckets": buckets}

        add_raw = partial(register_table, self.raw_tables, raw_path)
        add_mart = partial(register_table, self.mart_tables, mart_path)
        add_readings = partial(add_raw, key=NATURAL_KEY, **bucket_options())
        self.measurements = add_readings("measurements", schema=schemas.MEASUREMENTS)
        log_options = {"dated_by": "created_at", "period": "month"}
        self.audit = add_raw(
            "ingestion_audit", schema=schemas.INGESTION_AUDIT, **log_options
        )
        self.load_findings = add_raw(
            "load_findings", schema=schemas.LOAD_FINDINGS, **log_options
        )
        self.quarantine = add_readings(
            "quarantine",
            schema=schemas.QUARANTINE,
            key=[*NATURAL_KEY, "source_row_hash"],
        )
        self.watermarks = add_raw(
            "watermarks", schema=schemas.WATERMARKS, key=["watermark_key"]
        )
        self.wide_hours = add_raw(
            "wide_hours",
            schema=schemas.WIDE_HOURS,
            key=["station_id", "observed_at"],
            **bucket_options(bucket_by="xxhash64(station_id)"),
        )
        self.rejected_rows = add_raw(
            "rejected_rows", key=["row_id"], dated_by="received_at"
        )
        self.rejected_payloads = add_raw(
            "rejected_payloads", key=["payload_id", "position"], dated_by="window_start"
        )
        add_payload_table = partial(add_raw, key=["payload_id"], dated_by="fetched_at")
        self.refused_payloads = add_payload_table(
            "refused_payloads", schema=schemas.REJECTED_PAYLOADS
        )
        self.payload_outcomes = add_payload_table(
            "payload_outcomes", schema=schemas.PAYLOAD_OUTCOMES
        )
        self.streamed_fetches = add_readings(
            "streamed_fetches", schema=schemas.STREAMED_FETCHES
        )
        self.streamed_ranges = add_raw(
            "streamed_ranges", schema=schemas.STREAMED_RANGES
        )

        add_fact = partial(
            add_mart,
            key=[*SERIES_KEY, "observed_at"],
            **bucket_options("observed_date"),
        )
        self.star = {name: add_mart(name) for name in STAR_DIMENSIONS} | {
            HOURLY_FACT: add_fact(
                HOURLY_FACT, schema=schemas.HOURLY_FACT_ROWS, clustered=True
            ),
            POLLEN_FACT: add_fact(POLLEN_FACT, schema=schemas.POLLEN_FACT_ROWS),
        }
        self.inventory = add_mart(
            "daily_inventory", **bucket_options(bucket_by="bucket")
        )
        self.series_totals = add_mart(
            "series_totals",
            schema=schemas.SERIES_TOTALS,
            **bucket_options("first_observed_at"),
        )
        self.check_tallies = add_mart(
            "check_tallies", **bucket_options("observed_date", _STATION_KEY_HASH_SQL)
        )
        self.check_results = add_mart("check_results")
        self.gate_verdicts = add_mart("gate_verdicts", **log_options)

        self.flat_indicators = add_mart(
            "flat_dim_indicator",
            schema=schemas.INDICATOR_NAMES,
            key=["source_type", "indicator_code"],
        )
        self.flat_hours = add_mart(
            "flat_dim_datetime_hour", schema=schemas.DATETIME_HOURS, key=["observed_at"]
        )
        self.flat_wind_sectors = add_mart(
            "flat_dim_wind_direction", schema=schemas.WIND_SECTORS
        )

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        period: str | None = None,
        buckets: int | None = None,
    ) -> Warehouse:
        """Open the warehouse stored in the ``raw`` and ``mart`` folders under ``root``."""
        return cls(spark, f"{root}/raw", f"{root}/mart", period=period, buckets=buckets)

    def existing_tables(self) -> dict[str, Table]:
        tables = self.raw_tables | self.mart_tables
        return {name: table for name, table in tables.items() if table.exists()}

    def free(self, grace_period: timedelta = GRACE_PERIOD) -> None:
        """Delete files that this instance wrote and superseded at least ``grace_period`` ago."""
        for table in (self.raw_tables | self.mart_tables).values():
            table.free(grace_period)


def choose_partition_layout(stored_bytes: int) -> dict[str, str | int]:
    """Choose ``period`` and ``buckets`` from the approximate Parquet size of the measurements.

    Granularity increases only while partitions still reach the target size: first by adding
    buckets up to ``DEFAULT_BUCKETS``, then by switching to daily partitions, then by adding more
    buckets.
    """
    buckets_per_month = stored_bytes // (_HISTORY_MONTHS * _TARGET_PARTITION_BYTES)
    if (buckets_per_day := buckets_per_month // 30) >= DEFAULT_BUCKETS:
        return {"period": "day", "buckets": min(buckets_per_day, MAX_BUCKETS)}
    return {
        "period": "month",
        "buckets": max(1, min(buckets_per_month, DEFAULT_BUCKETS)),
    }
