"""Queries that show how late-arriving and corrected readings affect an existing warehouse."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions.text import finite_or_null
from aeromart.operators.checks import union_with_label
from aeromart.operators.deliveries import get_latest_rows
from aeromart.plans import trials
from aeromart.plans.corrections import apply_correction, get_correction_targets
from aeromart.plans.deliveries import upsert_deliveries
from aeromart.plans.marts import build_marts, refresh_marts
from aeromart.plans.namespaces import Namespaces
from aeromart.plans.repartition import repartition
from aeromart.queries.workspace import NOW, read_station_seeds, warehouse_copy
from aeromart.runtime import run_concurrently
from aeromart.schemas import SOURCE_COLUMNS
from aeromart.sinks.warehouse import DEFAULT_BUCKETS, Warehouse
from aeromart.sources.extracts import read_extract


def source_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Report changes and write cost of three deliveries: the two most corrected sources, then the rest."""
    warehouse = warehouse_copy(spark, folder, "measurements", buckets=DEFAULT_BUCKETS)
    delivered = read_extract(spark, folder, "incoming_rows")
    _, batch_col = run_concurrently(
        spark,
        partial(refresh_marts, warehouse),
        partial(_delivery_batch_number, delivered),
    )

    def summarize_table(df: DataFrame) -> DataFrame:
        return df.agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct(*SOURCE_COLUMNS).alias("stored_sources"),
            _value_total(),
        )

    def apply_batch(batch_number: int) -> DataFrame:
        write_metrics = apply_correction(
            warehouse, delivered.filter(batch_col == batch_number), now=NOW
        )
        summaries = {
            name: summarize_table(t.read())
            for name, t in get_correction_targets(warehouse).items()
        }
        return union_with_label("table_name", summaries).join(
            write_metrics, "table_name"
        )

    return union_with_label(
        "delivery",
        {batch_number: apply_batch(batch_number) for batch_number in (1, 2, 3)},
    )


def repartition_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Repartition into more buckets, upsert a delivery and return monthly totals per source."""
    original_warehouse = warehouse_copy(spark, folder, "measurements")
    refresh_marts(original_warehouse)
    num_buckets = 4 * original_warehouse.measurements.partitioning.buckets
    warehouse = Warehouse(
        spark,
        original_warehouse.raw_path,
        original_warehouse.mart_path,
        buckets=num_buckets,
    )
    repartition(warehouse)
    upsert_deliveries(warehouse, read_extract(spark, folder, "incoming_rows"), now=NOW)
    refresh_marts(warehouse)

    def aggregate_by_month(df: DataFrame) -> DataFrame:
        return df.groupBy(
            *SOURCE_COLUMNS, F.trunc("observed_at", "month").alias("month_start")
        ).agg(
            F.count("*").alias("stored_rows"),
            _value_total(),
            F.max("extracted_at").alias("last_extracted_at"),
        )

    tables = get_correction_targets(warehouse)
    return union_with_label(
        "table_name", {name: aggregate_by_month(t.read()) for name, t in tables.items()}
    )


def compare_warehouses(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the incoming rows into a trial warehouse and diff it against the live one."""
    live = warehouse_copy(spark, folder, "measurements", period="day")
    trial = warehouse_copy(spark, folder, period="day")
    delivered = read_extract(spark, folder, "incoming_rows")
    seeds = read_station_seeds(spark, folder)
    namespaces = [
        Namespaces.named(f"{role}_{uuid.uuid4().hex[:12]}")
        for role in ("live", "trial")
    ]
    run_concurrently(
        spark,
        partial(build_marts, live, seeds, namespaces[0]),
        partial(
            trials.build_trial, live, trial, namespaces[1], delivered, seeds, now=NOW
        ),
    )
    return trials.compare(spark, *namespaces)


def _value_total() -> Column:
    return F.zeroifnull(F.sum(F.abs(finite_or_null(F.col("value_numeric"))))).alias(
        "value_total"
    )


def _delivery_batch_number(delivered: DataFrame) -> Column:
    """Assign batches 1 and 2 to the sources with the most deduplicated rows, and 3 to the rest."""
    source_counts = get_latest_rows(delivered).groupBy(*SOURCE_COLUMNS).count()
    top_sources = source_counts.orderBy(
        F.desc("count"), "station_id", "source_type"
    ).take(2)
    batch_exprs = [
        F.when(
            (F.col("source_type") == source_type) & (F.col("station_id") == station_id),
            batch_number,
        )
        for batch_number, (source_type, station_id, _) in enumerate(
            top_sources, start=1
        )
    ]
    return F.coalesce(*batch_exprs, F.lit(3))
