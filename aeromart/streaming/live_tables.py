"""Dashboard tables maintained by streaming queries.

Late rows are never dropped, so none of these streams has an event-time watermark. The two running
aggregates keep one row of Spark state per series or per day. The two summaries that accept
corrections would need state for every reading ever seen, so they store their readings in a
partitioned table instead and recompute only the groups affected by each micro-batch.

After each micro-batch, a stream vacuums the files it superseded more than ``grace`` ago.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from aeromart import schemas
from aeromart.functions import clock
from aeromart.functions.keys import is_air_quality
from aeromart.operators import facts
from aeromart.operators.deliveries import DELIVERY_ORDER, get_latest_rows
from aeromart.operators.merging import get_latest_per_key
from aeromart.operators.runs import SUCCESS
from aeromart.operators.slots import measure_columns
from aeromart.runtime import run_concurrently, create_empty_df, materialized
from aeromart.schemas import NATURAL_KEY, SERIES_KEY
from aeromart.sinks.table import GRACE_PERIOD, Table
from aeromart.streaming import runner

Transform = Callable[[DataFrame], DataFrame]

_RUN_DAY_KEY = ("source_type", "run_date")
_SLOT_KEY = ("station_id", "hour_start", "hour_occurrence_in_day")
_SERIES_DAY_KEY = ("station_id", "indicator_code", "observed_date")


@dataclass(frozen=True)
class RunningAggregate:
    """A streaming aggregation whose changed rows are upserted after each micro-batch."""

    input_schema: StructType
    key: tuple[str, ...]
    aggregate: Transform
    grace: timedelta
    dated_by: str | None = None

    def table(self, spark: SparkSession, folder: str) -> Table:
        schema = self.aggregate(
            create_empty_df(spark, self.input_schema)
        ).schema.toNullable()
        layout = {"schema": schema, "key": self.key, "dated_by": self.dated_by}
        return Table(spark, f"{folder}/current", period="month", **layout)

    def all_tables(self, spark: SparkSession, folder: str) -> list[Table]:
        return [self.table(spark, folder)]

    def start(
        self, df: DataFrame, folder: str, *, interval: str | None = None
    ) -> StreamingQuery:
        table = self.table(df.sparkSession, folder)

        def upsert_batch(updates: DataFrame, _step: object) -> None:
            with materialized(updates, "changed") as batch:
                table.upsert(batch)
            table.free(self.grace)

        return runner.start(
            self.aggregate(df), upsert_batch, f"{folder}/progress", interval=interval
        )


@dataclass(frozen=True)
class CorrectableSummary:
    """A summary of incoming air-quality readings, computed from the latest version of each."""

    key: tuple[str, ...]
    dated_by: str
    with_key: Transform
    summarize: Transform
    period: str
    grace: timedelta
    input_schema: StructType = schemas.INCOMING_ROWS

    def table(self, spark: SparkSession, folder: str) -> Table:
        empty_df = self.with_key(create_empty_df(spark, self.input_schema))
        schema = self.summarize(empty_df).schema.toNullable()
        layout = {"schema": schema, "key": self.key, "dated_by": self.dated_by}
        return Table(spark, f"{folder}/current", period=self.period, **layout)

    def all_tables(self, spark: SparkSession, folder: str) -> list[Table]:
        """Return the summary table and the table of current readings it is computed from."""
        layout = {
            "schema": self.input_schema,
            "key": NATURAL_KEY,
            "dated_by": "observed_at",
        }
        readings = Table(spark, f"{folder}/readings", period=self.period, **layout)
        return [self.table(spark, folder), readings]

    def start(
        self, df: DataFrame, folder: str, *, interval: str | None = None
    ) -> StreamingQuery:
        spark = df.sparkSession
        summary, readings = self.all_tables(spark, folder)

        def upsert_batch(incoming: DataFrame, _step: object) -> None:
            with materialized(get_latest_rows(incoming), "delivered") as batch:
                partitions = readings.partitions_of(batch)
                updates = self.with_key(batch)
                existing = self.with_key(readings.read(partitions))
                affected = existing.join(
                    updates, list(self.key), "left_semi"
                ).unionByName(updates)
                aggregates = self.summarize(
                    get_latest_per_key(affected, NATURAL_KEY, DELIVERY_ORDER)
                )
                run_concurrently(
                    spark,
                    lambda: readings.upsert(
                        batch, version=DELIVERY_ORDER, partitions=partitions
                    ),
                    lambda: summary.upsert(aggregates, partitions=partitions),
                )
            for table in (summary, readings):
                table.free(self.grace)

        air_quality_df = df.filter(is_air_quality())
        return runner.start(
            air_quality_df, upsert_batch, f"{folder}/progress", interval=interval
        )


def latest_readings(measurements: DataFrame) -> DataFrame:
    """Return the row count, last report time and latest non-null reading for each series."""
    reading = F.struct("observed_at", "local_hour_occurrence", "value_numeric")
    return (
        measurements.groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("rows_seen"),
            F.max("observed_at").alias("last_reported_at"),
            F.max(F.when(F.isnotnull("value_numeric"), reading)).alias("latest"),
        )
        .select(*SERIES_KEY, "rows_seen", "last_reported_at", "latest.*")
    )


def run_health(audit: DataFrame) -> DataFrame:
    """Count runs and failures per source type and UTC day, and sum successful runs' counters."""
    succeeded = F.col("status") == SUCCESS
    counters = ("rows_read", "records_upserted", "split_events")
    return audit.groupBy(
        "source_type", clock.utc_date(F.col("created_at")).alias("run_date")
    ).agg(
        F.count("*").alias("run_count"),
        F.count_if(~succeeded).alias("failed_runs"),
        *[
            F.sum(F.when(succeeded, F.col(name)).otherwise(0)).alias(name)
            for name in counters
        ],
    )


def _with_slot(readings: DataFrame) -> DataFrame:
    return readings.withColumns(
        {
            "hour_start": clock.hour_start(clock.hour_index(F.col("observed_at"))),
            "hour_occurrence_in_day": F.col("local_hour_occurrence"),
        }
    )


def _pivot_slots(readings: DataFrame) -> DataFrame:
    indicator_count = F.count("*").alias("indicators_present_in_slot")
    return readings.groupBy(*_SLOT_KEY).agg(indicator_count, *measure_columns())


def _compute_daily_completeness(readings: DataFrame) -> DataFrame:
    last_received = F.max("received_at").alias("last_received_at")
    daily_df = readings.groupBy(*_SERIES_DAY_KEY).agg(
        *facts.day_count_aggregates(), last_received
    )
    return facts.with_day_completeness(daily_df).select(
        *_SERIES_DAY_KEY,
        "measurements_in_day",
        "distinct_clock_hours_in_day",
        "expected_measurements_in_day",
        "expected_distinct_clock_hours_in_day",
        "is_complete_day_series",
        "has_repeated_clock_hour",
        "has_missing_clock_hour",
        "last_received_at",
    )


def build_live_tables(
    period: str = "day", grace: timedelta = GRACE_PERIOD
) -> dict[str, RunningAggregate | CorrectableSummary]:
    """Return the live tables by name. The two large summaries are partitioned by ``period``."""
    readings = schemas.MEASUREMENTS
    audit = schemas.INGESTION_AUDIT
    return {
        "latest_readings": RunningAggregate(
            readings, tuple(SERIES_KEY), latest_readings, grace
        ),
        "run_health": RunningAggregate(
            audit, _RUN_DAY_KEY, run_health, grace, dated_by="run_date"
        ),
        "hourly_slots": CorrectableSummary(
            _SLOT_KEY, "hour_start", _with_slot, _pivot_slots, period, grace
        ),
        "day_completeness": CorrectableSummary(
            _SERIES_DAY_KEY,
            "observed_date",
            facts.dated,
            _compute_daily_completeness,
            period,
            grace,
        ),
    }
