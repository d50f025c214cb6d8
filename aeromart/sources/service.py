"""Monitoring service client and retry policy. Runs inside tasks and does not use Spark."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from http.client import HTTPException
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

STATIONS = "station"
INDICATORS = "indicator"
MONITORING = "monitoring"

# A request is a row with an ``endpoint`` and its parameters; a service returns the response body.
Request = Mapping[str, Any]
Service = Callable[[Request], str]


class ServiceError(Exception):
    """A failed service call. If retriable, it may succeed later or with a shorter date range."""

    def __init__(self, message: str, retriable: bool = False) -> None:
        super().__init__(message)
        self.retriable = retriable


@dataclass(frozen=True)
class HttpService:
    """Client for the JSON API at ``base_url``. Server and network errors are retriable."""

    base_url: str
    locale: str = "en"
    timeout_seconds: float = 45
    open_url: Callable = urlopen

    def url(self, request: Request) -> str:
        endpoint = request["endpoint"]
        parameters = {} if endpoint == STATIONS else {"type": request["api_type"]}
        if endpoint == MONITORING:
            parameters |= {
                "stations": request["station_id"],
                "range": f"{request['fetch_start']:%d.%m.%Y},{request['fetch_end']:%d.%m.%Y}",
                "indicators": request["indicator_ids"],
            }
        endpoint_url = f"{self.base_url.rstrip('/')}/{endpoint}/{self.locale}"
        return f"{endpoint_url}?{urlencode(parameters)}" if parameters else endpoint_url

    def __call__(self, request: Request) -> str:
        try:
            with self.open_url(
                self.url(request), timeout=self.timeout_seconds
            ) as response:
                return response.read().decode("utf-8")
        except HTTPError as error:
            raise ServiceError(
                f"HTTP {error.code}", retriable=error.code >= 500
            ) from error
        except (OSError, HTTPException) as error:
            raise ServiceError(repr(error), retriable=True) from error
        except UnicodeDecodeError as error:
            raise ServiceError("the answer is not UTF-8") from error


class FetchResult(NamedTuple):
    body: str | None
    error: ServiceError | None
    attempts: int


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings. Exponential backoff starts at ``first_wait_seconds``; 0 disables waiting."""

    attempts: int = 3
    first_wait_seconds: float = 2
    shortest_split_days: int = 7

    def __post_init__(self) -> None:
        if min(self.attempts, self.shortest_split_days) < 1:
            raise ValueError("attempts and shortest_split_days must be at least 1")

    def ask(self, service: Service, request: Request) -> FetchResult:
        """Call the service until it succeeds, hits a non-retriable error or exhausts attempts."""
        attempt = 1
        while True:
            try:
                return FetchResult(service(request), None, attempt)
            except ServiceError as error:
                if attempt == self.attempts or not error.retriable:
                    return FetchResult(None, error, attempt)
            time.sleep(self.first_wait_seconds * 2 ** (attempt - 1))
            attempt += 1
