"""Backfill checkpoints, stored next to the raw tables so that any process can resume a backfill.

A completed wave writes its results to a new folder and then publishes a small state file that
references it, so partial output from an interrupted wave is never read.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from dataclasses import asdict, dataclass, field, replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart import schemas
from aeromart.files import Folder, OwnedFolder
from aeromart.runtime import run_concurrently, create_empty_df
from aeromart.sinks.warehouse import Warehouse

CHUNK_DAYS = 31
_RESULT_SCHEMAS = {"chunks": schemas.BACKFILL_CHUNKS, "open_runs": schemas.RUN_VERDICTS}


@dataclass(frozen=True)
class BackfillRequest:
    """A request to backfill ``start`` to ``end``, split into zero-indexed chunks."""

    start: date
    end: date
    chunk_days: int = CHUNK_DAYS
    source_keys: frozenset[str] = frozenset()

    def __post_init__(self) -> None:
        if self.chunk_days < 1:
            raise ValueError("a chunk must be at least 1 day long")

    @property
    def chunk_count(self) -> int:
        return (self.end - self.start).days // self.chunk_days + 1

    @property
    def name(self) -> str:
        sources_hash = hashlib.sha1(
            json.dumps(sorted(self.source_keys)).encode()
        ).hexdigest()
        return f"{self.start}_{self.end}_{self.chunk_days}_{sources_hash[:16]}"

    def days_of(self, chunks: range) -> tuple[date, date]:
        """Return the first and last date of a range of chunks."""
        end_offset = min(
            chunks.stop * self.chunk_days - 1, (self.end - self.start).days
        )
        return self.start + timedelta(
            chunks.start * self.chunk_days
        ), self.start + timedelta(end_offset)

    def chunk_of(self, day: Column | str) -> Column:
        """Return the chunk index of ``day``, clamped to the backfill range."""
        clamped_day = F.least(F.greatest(day, F.lit(self.start)), F.lit(self.end))
        return F.floor(
            F.datediff(clamped_day, F.lit(self.start)) / self.chunk_days
        ).cast("int")

    def bounds_of(self, chunk: Column) -> dict[str, Column]:
        first_day = F.date_add(F.lit(self.start), chunk * self.chunk_days)
        last_day = F.least(F.date_add(first_day, self.chunk_days - 1), F.lit(self.end))
        return {"chunk_start": first_day, "chunk_end": last_day}


@dataclass(frozen=True)
class BackfillState:
    """Persisted backfill state. ``waves`` lists the folders of completed waves that had work."""

    backfill_id: str
    wave_chunks: int
    attempt: int = 1
    finished_chunks: int = 0
    waves: list[str] = field(default_factory=list)
    is_complete: bool = False


class BackfillCheckpoint:
    """Checkpoint of the latest backfill for a request. ``state`` is None until one has started."""

    def __init__(self, warehouse: Warehouse, request: BackfillRequest) -> None:
        self._spark = warehouse.spark
        self._folder = Folder(
            self._spark, f"{warehouse.raw_path}/backfills/{request.name}"
        )
        state_files = self._folder.matches("*.json")
        self._records, self.state = len(state_files), None
        if state_files:
            self.state = BackfillState(
                **json.loads(self._folder.read_text(state_files[-1]))
            )

    def begin(self, wave_chunks: int, restart: bool = False) -> None:
        """Resume an unfinished backfill with its original wave size, or start a new one."""
        if self.state and not (self.state.is_complete or restart):
            self._publish(replace(self.state, attempt=self.state.attempt + 1))
        else:
            self._publish(BackfillState(uuid.uuid4().hex, wave_chunks))

    def finish(self, chunks: range, /, **results: DataFrame) -> None:
        """Checkpoint a completed wave, writing its ``chunks`` and ``open_runs`` if it had work."""
        waves = self.state.waves
        if results:
            wave = OwnedFolder(self._spark, self._folder.path, f"wave-{chunks.start}")
            writes = [
                partial(_write, results[name], wave, name) for name in _RESULT_SCHEMAS
            ]
            run_concurrently(self._spark, *writes)
            waves = [*waves, wave.name]
        self._publish(replace(self.state, finished_chunks=chunks.stop, waves=waves))

    def complete(self) -> None:
        self._publish(replace(self.state, is_complete=True))

    def chunks(self) -> DataFrame:
        """Return attempt, status and row count per source for completed chunks with a response."""
        return self._read("chunks", self.state.waves)

    def open_runs(self) -> DataFrame:
        """Return the validation results of runs that extend past the last completed wave."""
        return self._read("open_runs", self.state.waves[-1:])

    def _read(self, name: str, waves: list[str]) -> DataFrame:
        if not waves:
            return create_empty_df(self._spark, _RESULT_SCHEMAS[name])
        paths = [f"{self._folder.path}/{wave}/{name}" for wave in waves]
        return self._spark.read.schema(_RESULT_SCHEMAS[name]).parquet(*paths)

    def _publish(self, state: BackfillState) -> None:
        self._folder.publish(
            f"{self._records + 1:010d}.json", json.dumps(asdict(state))
        )
        self._records, self.state = self._records + 1, state


def _write(rows: DataFrame, wave: Folder, name: str) -> None:
    schema = _RESULT_SCHEMAS[name]
    rows.select(*schema.names).to(schema).write.parquet(f"{wave.path}/{name}")
