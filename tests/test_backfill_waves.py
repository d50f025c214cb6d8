from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

import pytest

from aeromart.operators import payloads
from aeromart.plans.backfill import run_backfill
from aeromart.plans.backfill_progress import BackfillCheckpoint, BackfillRequest
from aeromart.schemas import SOURCE_SETTINGS
from aeromart.sources import landing
from tests.building import NOW, TODAY, day, element, payload

# Three chunks: 1 to 4, 5 to 8, and 9 to 10 March.
REQUEST = BackfillRequest(day("2026-03-01"), day("2026-03-10"), chunk_days=4)
LATER = NOW + timedelta(hours=1)


def _make_response(payload_id: int, first_day: int, last_day: int, **overrides) -> dict:
    days = [f"2026-03-{n:02}" for n in range(first_day, last_day + 1)]
    body = [element(f"{d} 01:00:00", station=overrides.get("station", 8)) for d in days]
    return payload(payload_id, body, days[0], days[-1], **overrides)


def test_resumes_only_incomplete_backfill_with_same_request(warehouse):
    def begin_backfill(request=REQUEST, **options):
        checkpoint = BackfillCheckpoint(warehouse, request)
        checkpoint.begin(wave_chunks=9, **options)
        return checkpoint

    def get_progress(checkpoint):
        return checkpoint.state.attempt, checkpoint.state.finished_chunks

    begin_backfill().finish(range(2))
    for overrides in (
        {"chunk_days": 3},
        {"end": TODAY},
        {"source_keys": frozenset(["a"])},
    ):
        assert get_progress(begin_backfill(replace(REQUEST, **overrides))) == (1, 0)
    assert get_progress(begin_backfill()) == (2, 2)
    assert get_progress(restarted := begin_backfill(restart=True)) == (1, 0)
    restarted.finish(range(3))
    restarted.complete()
    assert get_progress(begin_backfill()) == (1, 0)
