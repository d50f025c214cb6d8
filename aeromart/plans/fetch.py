"""Fetch job: request catalogs and readings from the service and land the raw responses."""

from __future__ import annotations

import time
import uuid
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions.json_text import json_list_length
from aeromart.functions.keys import AIR_API_TYPE, POLLEN_API_TYPE
from aeromart.functions.text import message
from aeromart.operators import catalogs, date_ranges
from aeromart.plans.load import StagedLoad, load_range
from aeromart.runtime import create_empty_df, create_literal_df, materialize
from aeromart.schemas import PAYLOADS
from aeromart.sinks.findings import report_findings
from aeromart.sinks.warehouse import Warehouse
from aeromart.sources import landing
from aeromart.sources.feed import Feed, FeedOptions
from aeromart.sources.fetch import FAILED, SPLIT, fetch_documents, fetch_windows
from aeromart.sources.service import (
    INDICATORS,
    STATIONS,
    RetryPolicy,
    Service,
    ServiceError,
)


@dataclass(frozen=True)
class FetchedBatch:
    """The responses to a batch of requests, with one row per requested range."""

    answers: DataFrame
    batch_id: str | None = None

    def payloads(self) -> DataFrame:
        """Return the responses as written to the landing folder.

        A permanently failed range becomes a payload with no body. This fails the source's run
        during the load, so the watermark cannot advance past the gap.
        """
        return self.answers.filter(F.col("outcome") != SPLIT).select(*PAYLOADS.names)

    def request_log(self) -> DataFrame:
        """Return the responses with each body replaced by its row count."""
        return self.answers.withColumn("rows_returned", json_list_length("body")).drop(
            "body"
        )

    def source_totals(self) -> DataFrame:
        """Count requested ranges (excluding retries), splits and returned rows per source."""
        return (
            self.request_log()
            .groupBy("source_key")
            .agg(
                F.count("*").alias("windows_requested"),
                F.count_if(F.col("outcome") == SPLIT).alias("split_events"),
                F.zeroifnull(F.sum("rows_returned")).alias("rows_read"),
            )
        )


@dataclass(frozen=True)
class Fetcher:
    """Fetches from ``service`` into the landing ``folder``, ``connections`` requests at a time."""

    service: Service
    folder: str
    policy: RetryPolicy = RetryPolicy()
    connections: int | None = None
    options: FeedOptions = FeedOptions()

    def open_feed(self, settings: DataFrame, requests: DataFrame | None = None) -> Feed:
        """Fetch and land the catalogs, and return a feed built from them with no payloads."""
        spark = settings.sparkSession
        requests = build_catalog_requests(spark) if requests is None else requests
        responses = materialize(
            fetch_documents(requests, self.service, self.policy), "catalogs"
        )
        error_message = message(
            "%s document %s: %s", "endpoint", "document_id", "error"
        )
        failures = responses.filter("error IS NOT NULL").select(
            error_message.alias("message")
        )
        if report_findings(failures, "catalog requests failed").count:
            raise ServiceError(
                "the service's catalogs could not be fetched", retriable=True
            )

        stations = responses.filter(F.col("endpoint") == STATIONS)
        indicators = responses.filter(F.col("endpoint") == INDICATORS)
        landing.land_catalog(stations, self.folder, "station_catalogs")
        landing.land_catalog(indicators, self.folder, "indicator_catalogs")
        empty_payloads = create_empty_df(spark, PAYLOADS)
        return Feed.from_documents(
            empty_payloads, settings, stations, indicators, self.options
        )

    def fetch_ranges(self, ranges: DataFrame) -> FetchedBatch:
        """Fetch and land ``from_date`` to ``to_date`` for each row of a feed's registry."""
        return self.fetch_windows(plan_requests(ranges))

    def fetch_windows(self, windows: DataFrame) -> FetchedBatch:
        """Fetch request windows and land them under one new batch id.

        Payload ids start from the current time in nanoseconds, so later batches get higher ids.
        """
        num_tasks = (
            self.connections or windows.sparkSession.sparkContext.defaultParallelism
        )
        # The lower 33 bits of this id are the row number within the partition.
        id_offset = (
            F.monotonically_increasing_id() % 2**33 * num_tasks + F.spark_partition_id()
        )
        batch_id = str(uuid.uuid4())
        responses = fetch_windows(
            windows, self.service, self.policy, connections=num_tasks
        ).withColumns(
            {"batch_id": F.lit(batch_id), "payload_id": time.time_ns() + id_offset}
        )
        responses = materialize(responses, "answers", **landing.SMALL_ROW_GROUP_OPTIONS)
        error_message = message(
            "%s %s..%s: %s", "source_key", "fetch_start", "fetch_end", "error"
        )
        failures = responses.filter(F.col("outcome") == FAILED).select(
            error_message.alias("message")
        )
        report_findings(failures, "requests failed")

        batch = FetchedBatch(responses, batch_id)
        landing.land_payloads(batch.payloads(), self.folder, new_batches=True)
        return batch


def fetch_and_load(
    warehouse: Warehouse,
    fetcher: Fetcher,
    settings: DataFrame,
    from_date: date,
    to_date: date,
    *,
    source_keys: Collection[str] | None = None,
    now: datetime | None = None,
) -> tuple[FetchedBatch, StagedLoad]:
    """Ingest from the service into the warehouse: fetch, land, validate, upsert and audit.

    Request settings come from the fetcher: window sizes from ``options``, and the attempt limit and
    minimum split size from ``policy``. Each source's responses form one run, which is loaded from
    the landed files. If any of its ranges failed, none of the run is loaded.
    """
    feed = fetcher.open_feed(settings)
    ranges = date_ranges.with_date_range(feed.registry(source_keys), from_date, to_date)
    batch = fetcher.fetch_ranges(ranges)
    spark = warehouse.spark
    landed = landing.read_payloads(
        spark, fetcher.folder, from_date=from_date, ending_by=to_date
    )
    feed = replace(feed, payloads=landed.filter(F.col("batch_id") == batch.batch_id))
    options = {"source_keys": source_keys, "now": now, "all_runs": True}
    return batch, load_range(warehouse, feed, from_date, to_date, **options)


def build_catalog_requests(spark: SparkSession) -> DataFrame:
    """Build requests for the station catalog and both indicator catalogs, with increasing ids."""
    endpoints = [
        (STATIONS, None),
        (INDICATORS, AIR_API_TYPE),
        (INDICATORS, POLLEN_API_TYPE),
    ]
    return create_literal_df(
        spark,
        [
            {"endpoint": endpoint, "api_type": api_type, "document_id": document_id}
            for document_id, (endpoint, api_type) in enumerate(
                endpoints, start=time.time_ns()
            )
        ],
    )


def plan_requests(ranges: DataFrame) -> DataFrame:
    """Build the request windows for ``ranges``, warning about skipped sources and dates."""
    ranges = materialize(ranges, "ranges")
    valid_ranges = ranges.filter("error IS NULL")
    date_warnings = date_ranges.get_blocked_date_warnings(valid_ranges).select(
        "message"
    )
    report_findings(
        catalogs.find_unlisted_sources(ranges).unionByName(date_warnings),
        "not requested",
    )
    return date_ranges.build_request_windows(valid_ranges)
