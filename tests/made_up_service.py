"""Fake monitoring service for tests. Runs in process and opens no network connections."""

from __future__ import annotations

import io
import json
from datetime import datetime
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

from tests import building
from tests.building import AIR_IDS, POLLEN_IDS

BASE_URL = "https://monitoring.example/api"
LONGEST_RANGE_DAYS = 10
RETIRED_STATION = 4


def open_url(url: str, timeout: float) -> io.BytesIO:
    parts = urlsplit(url)
    query = dict(parse_qsl(parts.query))
    if parts.path == "/api/station/en":
        body = building.make_station_document({4: AIR_IDS, 8: AIR_IDS, 25: POLLEN_IDS})
    elif parts.path == "/api/indicator/en":
        body = building.make_indicator_document(
            POLLEN_IDS if query["type"] == "POLLEN" else AIR_IDS
        )
    else:
        body = _readings(url, query)
    return io.BytesIO(body.encode("utf-8-sig"))


def _readings(url: str, query: dict[str, str]) -> str:
    start_date, end_date = (
        datetime.strptime(text, "%d.%m.%Y") for text in query["range"].split(",")
    )
    days = (end_date - start_date).days + 1
    station = int(query["stations"])
    if station == RETIRED_STATION or days > LONGEST_RANGE_DAYS:
        raise HTTPError(
            url, 404 if station == RETIRED_STATION else 503, "refused", None, None
        )
    timestamps = building.hourly_timestamps(str(start_date), days)[
        :: 24 if query["type"] == "POLLEN" else 1
    ]
    indicator_ids = query["indicators"].split(",")
    return json.dumps(
        [
            building.element(ts, "1,5", n, station)
            for ts in timestamps
            for n in indicator_ids
        ]
    )
