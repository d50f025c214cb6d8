"""Inputs for a load: landed response payloads, source settings and parsed catalogs."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.operators import catalogs, runs
from aeromart.operators.sieve import filter_by_keys
from aeromart.runtime import (
    run_concurrently,
    compute_content_hash,
    create_empty_df,
    materialize,
)
from aeromart.schemas import PAYLOADS
from aeromart.sinks.findings import report_findings
from aeromart.sources import landing
from aeromart.sources.extracts import read_extract


@dataclass(frozen=True)
class FeedOptions:
    """Maximum request window lengths for the service, and the name of its site code field."""

    air_window_days: int = catalogs.AIR_WINDOW_DAYS
    pollen_window_days: int = catalogs.POLLEN_WINDOW_DAYS
    site_code_field: str = "site_code"


@dataclass(frozen=True)
class Feed:
    """Inputs for a load. Responses come from the ``landed_in`` folder if set, else ``payloads``."""

    payloads: DataFrame | None
    settings: DataFrame
    stations: DataFrame
    indicators: DataFrame
    options: FeedOptions = FeedOptions()
    landed_in: str | None = None

    def registry(self, source_keys: Collection[str] | None = None) -> DataFrame:
        """Return all or selected sources with their request settings and blocked dates."""
        sources_df = catalogs.build_source_registry(
            self.settings,
            self.stations,
            source_keys,
            air_window_days=self.options.air_window_days,
            pollen_window_days=self.options.pollen_window_days,
        )
        return catalogs.with_blocked_dates(sources_df, self.settings)

    def all_payloads(self) -> DataFrame:
        """Return all payloads. Unlike the other methods, this lists every landed file."""
        spark = self.settings.sparkSession
        folder = self.landed_in
        return landing.read_payloads(spark, folder) if folder else self.payloads

    def due_payloads(self, ranges_df: DataFrame) -> DataFrame:
        """Return all payloads of runs that have a window in their source's date range."""
        return self.with_bodies(self.due_headers(ranges_df))

    def due_headers(self, ranges_df: DataFrame) -> DataFrame:
        """Return the IDs and windows of :meth:`due_payloads` without reading response bodies."""
        spark = ranges_df.sparkSession
        folder = self.landed_in
        headers_df = (
            landing.read_headers(spark, folder, ranges_df) if folder else self.payloads
        )
        return materialize(
            runs.filter_payloads_in_range(headers_df, ranges_df), "due-payloads"
        )

    def with_bodies(self, headers_df: DataFrame) -> DataFrame:
        """Return the full payloads for ``headers_df``, reading only the matching landing shards.

        The distinct window-end months have low cardinality, so they are collected first.
        """
        months = [
            month
            for (month,) in headers_df.select(landing.partition_month())
            .distinct()
            .collect()
        ]
        if self.landed_in:
            payloads_df = landing.read_shards(self.landed_in, headers_df, months)
        else:
            month_filters = [
                F.col("window_end").between(m, F.last_day(F.lit(m)))
                for m in sorted(months)
            ]
            payloads_df = self.payloads.filter(reduce(or_, month_filters, F.lit(False)))
        return filter_by_keys(payloads_df, headers_df.select("payload_id"), "left_semi")

    @classmethod
    def from_documents(
        cls,
        payloads_df: DataFrame | None,
        settings_df: DataFrame,
        station_docs_df: DataFrame,
        indicator_docs_df: DataFrame,
        options: FeedOptions = FeedOptions(),
    ) -> Feed:
        """Parse and materialize both catalogs for reuse, and warn about malformed documents."""
        site_code_field = options.site_code_field
        station_catalog_df = catalogs.build_station_catalog(
            station_docs_df, site_code_field=site_code_field
        )
        stations_df, indicators_df, _ = run_concurrently(
            settings_df.sparkSession,
            lambda: materialize(station_catalog_df, "stations"),
            lambda: materialize(
                catalogs.build_indicator_catalog(indicator_docs_df), "indicators"
            ),
            lambda: report_findings(
                catalogs.find_malformed_station_documents(station_docs_df).unionByName(
                    catalogs.find_malformed_indicator_documents(indicator_docs_df)
                ),
                "catalog documents were skipped",
            ),
        )
        return cls(payloads_df, settings_df, stations_df, indicators_df, options)

    @classmethod
    def from_extracts(cls, spark: SparkSession, folder: str) -> Feed:
        table_names = (
            "payloads",
            "source_settings",
            "station_catalogs",
            "indicator_catalogs",
        )
        return cls.from_documents(
            *[read_extract(spark, folder, name) for name in table_names]
        )

    @classmethod
    def from_landing(
        cls, settings_df: DataFrame, folder: str, options: FeedOptions = FeedOptions()
    ) -> Feed:
        """Build a feed from the payloads and catalogs in a landing folder."""
        spark = settings_df.sparkSession
        catalog_dfs = [
            landing.read_catalog(spark, folder, name)
            for name in landing.CATALOG_SCHEMAS
        ]
        return replace(
            cls.from_documents(None, settings_df, *catalog_dfs, options),
            landed_in=folder,
        )


class CachedFeedProvider:
    """Provides the current settings and catalogs, reparsing only when their content hash changes.

    ``read_inputs`` returns fresh scans of the settings, station documents and indicator documents.
    """

    def __init__(
        self,
        read_inputs: Callable[[], tuple[DataFrame, DataFrame, DataFrame]],
        options: FeedOptions = FeedOptions(),
    ) -> None:
        self._read, self._options = read_inputs, options
        self._digest, self._feed = None, None

    def __call__(self) -> Feed:
        input_dfs = self._read()
        if (digest := compute_content_hash(*input_dfs)) != self._digest:
            empty_df = create_empty_df(input_dfs[0].sparkSession, PAYLOADS)
            self._digest, self._feed = digest, Feed.from_documents(
                empty_df, *input_dfs, self._options
            )
        return self._feed
