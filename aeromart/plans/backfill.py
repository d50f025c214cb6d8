"""The backfill: load history in waves, build the marts once, and move watermarks forward only.

A wave is a bounded number of consecutive chunks. They share no dates, so it loads them side by side
in one upsert and then stores its progress. A stop costs at most the wave that was under way, and
scratch space holds the responses of one wave at a time.

A run may span waves and still loads whole or not at all. The first wave that it reaches validates
all of it and hands its verdict on. Later waves parse only their own responses of it, or none if it
failed, and the last one audits it, once all its rows are stored.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.functions.clock import observed_date
from aeromart.functions.keys import source_key
from aeromart.operators import runs
from aeromart.operators.date_ranges import with_date_range
from aeromart.plans.backfill_progress import (
    CHUNK_DAYS,
    BackfillCheckpoint,
    BackfillRequest,
    BackfillState,
)
from aeromart.plans.bootstrap import bootstrap
from aeromart.plans.fetch import Fetcher
from aeromart.plans.load import StagedLoad
from aeromart.plans.maintenance import tidy_run
from aeromart.plans.marts import refresh_marts
from aeromart.plans.progress import record_progress
from aeromart.runtime import log, materialize, utc_now
from aeromart.schemas import RUN_KEY, RUN_VERDICTS, SOURCE_COLUMNS
from aeromart.sinks.table import Step
from aeromart.sinks.warehouse import Warehouse
from aeromart.sources.feed import Feed
from aeromart.sources.seeds import Seeds

CHUNKS_PER_WAVE = 12
LOADED, FAILED = "loaded", "failed"

_REPORT_COLUMNS = """
    source_key loaded_chunks failed_chunks rows_upserted stored_rows status watermark_date
""".split()


def _log_progress(state: BackfillState) -> None:
    log.info(
        "backfill %s has finished %d chunk(s)", state.backfill_id, state.finished_chunks
    )


def run_backfill(
    warehouse: Warehouse,
    feed: Feed,
    seeds: Seeds,
    start: date,
    end: date,
    *,
    today: date,
    now: datetime | None = None,
    chunk_days: int = CHUNK_DAYS,
    wave_chunks: int = CHUNKS_PER_WAVE,
    source_keys: Collection[str] | None = None,
    advance_watermarks: bool = True,
    strict: bool = False,
    all_runs: bool = False,
    restart: bool = False,
    fetcher: Fetcher | None = None,
    on_wave: Callable[[BackfillState], None] = _log_progress,
) -> DataFrame:
    """Load ``start`` to ``end`` and report, per source, how many chunks of it loaded or failed.

    If a backfill of the same range, chunks and sources was stopped, this takes it up after its last
    finished wave, unless ``restart`` is on. Any other backfill, and any that came to its end, makes
    this one skip nothing. ``on_wave`` hears of each finished wave.

    It loads the feed's responses, or with a ``fetcher`` those that each wave fetches for itself.
    ``strict`` holds all watermarks if any load or any check of the warehouse fails. ``all_runs``
    also validates and audits the feed's runs that have no window in the range.
    """
    if wave_chunks < 1:
        raise ValueError("a wave must hold at least 1 chunk")
    request = BackfillRequest(start, end, chunk_days, frozenset(source_keys or ()))
    now = now or utc_now()
    ranges = materialize(
        with_date_range(feed.registry(source_keys), start, end), "registry"
    )
    bootstrap(warehouse)
    progress = BackfillCheckpoint(warehouse, request)
    progress.begin(wave_chunks, restart)

    responses = _ResponseSource(feed, fetcher, request, ranges, all_runs)
    while (done := progress.state.finished_chunks) < request.chunk_count:
        chunks = range(
            done, min(done + progress.state.wave_chunks, request.chunk_count)
        )
        if responses.has_work(chunks):
            handed_on = progress.open_runs()
            with tidy_run(warehouse), _WaveLoad(
                warehouse, responses, chunks, handed_on
            ) as wave:
                wave.store(
                    now, Step(f"backfill {progress.state.backfill_id}", wave.name)
                )
                finished = wave.chunks().withColumn(
                    "attempt", F.lit(progress.state.attempt)
                )
                progress.finish(chunks, chunks=finished, open_runs=wave.open_runs())
        else:
            progress.finish(chunks)
        on_wave(progress.state)

    refresh_marts(warehouse, seeds)
    sources = _with_chunk_counts(ranges, progress.chunks()).withColumns(
        {
            "has_work": F.lit(True),
            "load_failed": F.expr("error IS NOT NULL OR failed_chunks > 0"),
            "target_date": F.lit(min(end, today - timedelta(1))),
        }
    )
    outcome = record_progress(
        warehouse,
        sources,
        now,
        forward_only=True,
        strict=strict,
        advance=advance_watermarks,
    )
    progress.complete()
    return outcome.select(*_REPORT_COLUMNS)


@dataclass(frozen=True)
class _ResponseSource:
    """Where the waves of one attempt get their responses from."""

    feed: Feed
    fetcher: Fetcher | None
    request: BackfillRequest
    ranges: DataFrame
    all_runs: bool

    def has_work(self, chunks: range) -> bool:
        """The last wave always has some: it reports the unlisted sources and the blocked dates."""
        is_last = chunks.stop == self.request.chunk_count
        return is_last or bool(self.fetcher) or not self._busy_chunks.isdisjoint(chunks)

    def of(
        self, chunks: range
    ) -> tuple[DataFrame, Callable[[DataFrame], DataFrame], str]:
        """The headers of the runs that reach some chunks, a way to their bodies, and a name."""
        if not self.fetcher:
            reaches = (F.col("run_first") < chunks.stop) & (
                F.col("run_last") >= chunks.start
            )
            return (
                self._landed.filter(reaches),
                self.feed.with_bodies,
                f"chunk {chunks.start}",
            )
        sources = self.ranges.drop("from_date", "to_date")
        batch = self.fetcher.fetch_ranges(
            with_date_range(sources, *self.request.days_of(chunks))
        )
        headers = self._placed(batch.payloads().drop("body"))
        return headers, lambda _: batch.payloads(), f"batch {batch.batch_id}"

    @cached_property
    def _landed(self) -> DataFrame:
        any_date = with_date_range(self.ranges.select(*SOURCE_COLUMNS))
        headers = self.feed.due_headers(any_date if self.all_runs else self.ranges)
        return materialize(self._placed(headers), "backfill-headers")

    @cached_property
    def _busy_chunks(self) -> set[int]:
        spanned = self._landed.select(
            F.explode(F.sequence("first_chunk", "last_chunk"))
        )
        return {chunk for (chunk,) in spanned.distinct().collect()}

    def _placed(self, headers: DataFrame) -> DataFrame:
        """Add the first and the last chunk of each payload, and of its run."""
        first, last = map(self.request.chunk_of, ("window_start", "window_end"))
        placed = headers.withColumns(
            {"first_chunk": first, "last_chunk": F.greatest(first, last)}
        )
        span = F.min("first_chunk").alias("run_first"), F.max("last_chunk").alias(
            "run_last"
        )
        return placed.join(placed.groupBy(*RUN_KEY).agg(*span), RUN_KEY)


class _WaveLoad(StagedLoad):
    """The load of some consecutive chunks, given the verdicts that earlier waves ``handed_on``."""

    def __init__(
        self,
        warehouse: Warehouse,
        responses: _ResponseSource,
        chunks: range,
        handed_on: DataFrame,
    ) -> None:
        self._request = responses.request
        self._chunks = chunks
        self._days = first, last = self._request.days_of(chunks)
        self._is_own = (F.col("window_start") <= last) & (F.col("window_end") >= first)
        self._headers, with_bodies, self.name = responses.of(chunks)

        known = self._headers.join(
            handed_on.select(*RUN_KEY, "status"), RUN_KEY, "left"
        )
        due = known.filter(
            F.isnull("status") | ((F.col("status") == runs.SUCCESS) & self._is_own)
        )
        # With a measured size, the ids go to the bodies and spare those a shuffle.
        due = materialize(due, "due-payloads")
        inputs = with_bodies(due), responses.feed.indicators, responses.ranges
        super().__init__(warehouse, *inputs, validate_unlisted=True)
        # A run that passed can fail after all, if the catalogs have changed since.
        self._standing = handed_on.join(self.failed_runs, RUN_KEY, "left_anti")

    def stitched(self) -> DataFrame:
        return super().stitched().filter(observed_date().between(*self._days))

    def findings(self) -> DataFrame:
        told = self._standing.select("source_key", "batch_id")
        news = super().findings().join(told, told.columns, "left_anti")
        is_last = self._chunks.stop == self._request.chunk_count
        return news if is_last else news.filter("batch_id IS NOT NULL")

    def audited_runs(self) -> DataFrame:
        ending = self._verdicts.join(self._going_on(), RUN_KEY, "left_anti")
        return ending.join(self._ranges, SOURCE_COLUMNS, "left_semi")

    def open_runs(self) -> DataFrame:
        return self._verdicts.join(self._going_on(), RUN_KEY, "left_semi")

    def chunks(self) -> DataFrame:
        """One row per source and chunk that holds a day of its windows."""
        request, chunk = self._request, F.col("chunk")
        has_failed = F.bool_or(F.col("status") == runs.FAILED)
        loaded = self.batch.groupBy(
            *SOURCE_COLUMNS, request.chunk_of(observed_date()).alias("chunk")
        )
        return (
            self._headers.filter(self._is_own)
            .join(self._verdicts.select(*RUN_KEY, "status"), RUN_KEY)
            .withColumn("chunk", F.explode(F.sequence("first_chunk", "last_chunk")))
            .filter(chunk.between(self._chunks[0], self._chunks[-1]))
            .groupBy(*SOURCE_COLUMNS, "chunk")
            .agg(F.when(has_failed, FAILED).otherwise(LOADED).alias("status"))
            .join(loaded.count(), [*SOURCE_COLUMNS, "chunk"], "left")
            .withColumns(
                {"rows_upserted": F.zeroifnull("count"), **request.bounds_of(chunk)}
            )
            .withColumn("source_key", source_key())
        )

    @cached_property
    def _verdicts(self) -> DataFrame:
        """Every run that has reached this wave. Those of unlisted sources have a status alone."""
        judged = (
            self._headers.select(*RUN_KEY, source_key())
            .distinct()
            .join(self._standing, RUN_KEY, "left_anti")
            .join(self.run_summaries.drop("source_key"), RUN_KEY, "left")
            .join(self.failed_runs, RUN_KEY, "left")
            .withColumn(
                "status",
                F.nvl2("first_errors", F.lit(runs.FAILED), F.lit(runs.SUCCESS)),
            )
            .select(*RUN_VERDICTS.names)
        )
        return self._copy(judged.unionByName(self._standing), "verdicts")

    def _going_on(self) -> DataFrame:
        return self._headers.filter(F.col("run_last") >= self._chunks.stop)


def _with_chunk_counts(ranges: DataFrame, chunks: DataFrame) -> DataFrame:
    counts = chunks.groupBy("source_key").agg(
        F.count_if(F.col("rows_upserted") > 0).alias("loaded_chunks"),
        F.count_if(F.col("status") == FAILED).alias("failed_chunks"),
        F.sum("rows_upserted").alias("rows_upserted"),
    )
    return ranges.join(counts, "source_key", "left").fillna(0, counts.columns[1:])
