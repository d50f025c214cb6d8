from __future__ import annotations

import time
from urllib.error import HTTPError, URLError

import pytest

from aeromart.operators.date_ranges import with_date_range
from aeromart.plans.fetch import Fetcher
from aeromart.plans.load import load_range
from aeromart.sources.feed import Feed
from aeromart.sources.service import RetryPolicy, HttpService, ServiceError
from tests import building, made_up_service
from tests.building import day, collect_sorted

SERVICE = HttpService(made_up_service.BASE_URL, open_url=made_up_service.open_url)
NO_BACKOFF_POLICY = RetryPolicy(first_wait_seconds=0)
JANUARY = (day("2026-01-01"), day("2026-01-31"))


@pytest.fixture(scope="module")
def fetched(spark, tmp_path_factory):
    landing_dir = str(tmp_path_factory.mktemp("landing"))
    settings = building.feed(spark, []).settings
    fetcher = Fetcher(SERVICE, landing_dir, NO_BACKOFF_POLICY)
    batch = fetcher.fetch_ranges(
        with_date_range(fetcher.open_feed(settings).registry(), *JANUARY)
    )
    return batch.request_log(), landing_dir, settings


def test_failed_range_is_bisected_without_extra_padding(fetched):
    requests_df = fetched[0].filter("station_id = 8")
    columns = [
        "depth",
        "fetch_start",
        "fetch_end",
        "outcome",
        "attempts",
        "rows_returned",
    ]
    assert collect_sorted(requests_df, *columns) == [
        (0, day("2025-12-31"), day("2026-02-01"), "split", 3, None),
        (1, day("2025-12-31"), day("2026-01-15"), "split", 3, None),
        (1, day("2026-01-16"), day("2026-02-01"), "split", 3, None),
        (2, day("2025-12-31"), day("2026-01-07"), "ok", 1, 8 * 24 * 9),
        (2, day("2026-01-08"), day("2026-01-15"), "ok", 1, 8 * 24 * 9),
        (2, day("2026-01-16"), day("2026-01-23"), "ok", 1, 8 * 24 * 9),
        (2, day("2026-01-24"), day("2026-02-01"), "ok", 1, 9 * 24 * 9),
    ]


def test_client_error_is_not_retried_or_split(fetched):
    requests_df = fetched[0].filter(f"station_id = {made_up_service.RETIRED_STATION}")
    assert collect_sorted(requests_df, "outcome", "attempts", "error") == [
        ("failed", 1, "HTTP 404")
    ]


def test_landed_payloads_load_fully_and_missing_window_fails_run(
    spark, fetched, warehouse
):
    _, landing_dir, settings = fetched
    feed = Feed.from_landing(settings, landing_dir)
    runs_df = load_range(warehouse, feed, *JANUARY, dry_run=True).run_summaries
    columns = [
        "station_id",
        "status",
        "windows_requested",
        "split_events",
        "records_upserted",
    ]
    assert collect_sorted(runs_df, *columns) == [
        (4, "failed", 1, 0, 0),
        (8, "success", 7, 3, 31 * 24 * 9),
        (25, "success", 7, 3, 31 * 8),
    ]


def test_no_payloads_are_fetched_without_catalogs(spark, tmp_path):
    settings = building.feed(spark, []).settings
    with pytest.raises(ServiceError, match="catalogs"):
        Fetcher(lambda _: "<html>", str(tmp_path), NO_BACKOFF_POLICY).open_feed(
            settings
        )
    assert not (tmp_path / "payloads").exists()


def test_retries_use_exponential_backoff(monkeypatch):
    delays, responses = [], iter([None, None, "[]"])

    def flaky_service(_):
        if body := next(responses):
            return body
        raise ServiceError("busy", retriable=True)

    monkeypatch.setattr(time, "sleep", delays.append)
    assert RetryPolicy().ask(flaky_service, {}) == ("[]", None, 3)
    assert delays == [2, 4]


@pytest.mark.parametrize(
    ("failure", "retriable"),
    [
        (HTTPError("", 500, "", None, None), True),
        (HTTPError("", 429, "", None, None), False),
        (URLError("no route"), True),
        (TimeoutError(), True),
    ],
)
def test_only_server_and_network_errors_are_retriable(failure, retriable):
    def raise_failure(url, timeout):
        raise failure

    with pytest.raises(ServiceError) as exc_info:
        HttpService(made_up_service.BASE_URL, open_url=raise_failure)(
            {"endpoint": "station"}
        )
    assert exc_info.value.retriable == retriable
