"""A small set of extracts covering the edge cases that the table schemas allow.

All data is synthetic, and the malformed responses and labels are intentional.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from aeromart.schemas import CORE_MEASURES, MEASURES, NATURAL_KEY, READING_COLUMNS
from aeromart.sources.extracts import EXTRACT_SCHEMAS
from tests import building
from tests.building import (
    AIR_IDS,
    NOW,
    POLLEN_IDS,
    at,
    hourly_timestamps,
    day,
    element,
    payload,
    make_reading,
)

MAX_LONG_ID = 2**63 - 1
AIR_STATIONS = [1, 2, 3, 4, 5, -6, MAX_LONG_ID]
EDGE_CASE_VALUES = [
    None,
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -3.5,
    1e7,
    22.5,
    337.5,
    360.0,
    400.0,
]
EDGE_CASE_LABELS = [
    "PM<sub>2.5</sub>",
    "&lt;10 &amp;lt;",
    "<br/>",
    "a < b > c <",
    "<a\nb>SO₂ ",
    "Õhuniiskus %",
    "10m wind",
    "TEMP 10",
    "???",
    "",
    "😀😀",
    "ﬁne",
]
EDGE_CASE_NAMES = [
    'Say "hi", then\\',
    " padded ",
    "two\nlines",
    "a\r\nb",
    "",
    None,
    "#1",
    "Õis",
    "007",
]
RAW_VALUES = [
    "1,8",
    "3 061,5",
    "3 061",
    '"0,5"',
    "\t7.\n",
    "-",
    "N/A",
    "",
    None,
    17.0,
    4,
    "1e2",
]


def write_extracts(folder: Path, tables: dict[str, list]) -> Path:
    """Write every extract as Parquet; those missing from ``tables`` are written empty."""
    for name, schema in EXTRACT_SCHEMAS.items():
        table = building.make_arrow_table(schema, tables.get(name, []))
        pq.write_table(table, folder / f"{name}.parquet")
    return folder


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)
    measurements = _make_measurements(rng)
    first_occurrences = [
        row for row in measurements if row["local_hour_occurrence"] == 1
    ]
    return {
        "measurements": measurements,
        "legacy_measurements": [
            row
            | rng.choice([{}, {"value_numeric": 2.0}, {"indicator_code": f"old_{i}"}])
            for i, row in enumerate(rng.sample(first_occurrences, 200))
        ],
        "incoming_rows": _make_incoming_rows(rng, measurements),
        "payloads": _make_payloads(rng),
        "wide_hours": [
            {
                "station_id": station,
                "observed_at": time,
                "loaded_at": NOW - timedelta(9),
            }
            | {measure: rng.choice(EDGE_CASE_VALUES) for measure in CORE_MEASURES}
            for station in (1, 99)
            for time in hourly_timestamps("2026-03-10")
        ],
        "ingestion_audit": _make_audit_rows(rng),
        "legacy_hours": _make_legacy_hours(rng),
        **_make_catalogs(),
        **_make_config_tables(rng),
    }


def _make_measurements(rng: random.Random) -> list[dict]:
    def random_value(stop: int) -> float | None:
        return (
            rng.choice(EDGE_CASE_VALUES)
            if rng.random() < 0.08
            else rng.randrange(stop) / 2
        )

    days = [
        "1969-12-31",
        "2024-12-30",
        "2025-03-30",
        "2025-10-26",
        "2026-02-28",
        "2026-03-10",
    ]
    rows = []
    for station in [*AIR_STATIONS, 99]:
        for start in rng.sample(days, 4):
            for code in ["pm10", "wd10", "ws10", "soot", *rng.sample(MEASURES, 3)]:
                gap_rate = rng.choice([0, 0, 0.1])
                for time in hourly_timestamps(start):
                    if rng.random() >= gap_rate and (
                        time != at("2025-03-30 03:00") or station < 3
                    ):
                        rows.append(
                            make_reading(time, random_value(720), code, station=station)
                        )
    for row in (
        rng.sample(rows, 40) + [r for r in rows if r["observed_at"].hour == 3][::9]
    ):
        rows.append(row | {"local_hour_occurrence": rng.choice([2, 2, 3, 0, 70])})
    for row in rng.sample([row for row in rows if row["station_id"] == 2], 20):
        time_shift = rng.choice([timedelta(minutes=30), timedelta(microseconds=1)])
        rows.append(row | {"observed_at": row["observed_at"] + time_shift})
    for station, kind in [
        (1, "pollen"),
        (7, "pollen"),
        (8, "pollen"),
        (1, "Pollen"),
        (2, ""),
    ]:
        for offset in rng.sample(range(90), 60):
            time = at("2025-12-13") + timedelta(days=offset, hours=rng.choice([0, 12]))
            for code in ("elm", "oak"):
                rows.append(
                    make_reading(
                        time, random_value(40), code, station=station, kind=kind
                    )
                )
    for hour, name in enumerate(["Älder", "Alder", "😀lder", "￮lder"]):
        time = f"2026-03-01 0{hour}:00"
        rows.append(
            make_reading(
                time, 2.0, "alder", station=7, kind="pollen", indicator_name=name
            )
        )
    return list(
        {tuple(row[name] for name in NATURAL_KEY): row for row in rows}.values()
    )


def _make_incoming_rows(rng: random.Random, measurements: list[dict]) -> list[dict]:
    rows = []
    for row_id, row in enumerate(rng.choices(rng.sample(measurements, 150), k=400)):
        overrides = rng.choice(
            [
                {"value_numeric": rng.choice(EDGE_CASE_VALUES)},
                {"indicator_name": rng.choice(EDGE_CASE_LABELS)},
                {
                    "observed_at": row["observed_at"]
                    + timedelta(days=rng.choice([1, -3653]))
                },
                {"source_type": rng.choice(["air_quality ", "noise"])},
                {rng.choice(READING_COLUMNS): None},
            ]
        )
        received_at = NOW - timedelta(hours=rng.randrange(3))
        rows.append(row | overrides | {"row_id": row_id, "received_at": received_at})
    return rows + rng.sample(rows, 40)


def _make_payloads(rng: random.Random) -> list[dict]:
    rows = []

    def add_payload(
        body: list | str | None, start: str, end: str | None = None, **kwargs
    ) -> None:
        fetched_at = NOW - timedelta(hours=rng.randrange(1, 4), microseconds=7)
        rows.append(
            payload(len(rows) + 1, body, start, end, fetched_at=fetched_at, **kwargs)
        )

    def make_body(
        station: int, start: str, ids: list[int], shifted: bool = False
    ) -> list[dict]:
        times = hourly_timestamps(str(day(start) - timedelta(1)), 3)
        elements = [
            element(
                time + timedelta(hours=position * shifted),
                rng.choice(RAW_VALUES),
                n,
                station,
            )
            for position, n in enumerate(ids, start=1)
            for time in (times if ids[0] in AIR_IDS else times[::24])
        ]
        return elements + rng.sample(elements, 2)

    starts = [
        "2019-12-31",
        "2025-03-30",
        "2026-01-20",
        "2026-02-28",
        "2026-03-10",
        "2026-03-13",
    ]
    for station in [*AIR_STATIONS, 50, 99]:
        for start in rng.choices(starts, k=4):
            ids = [21, *rng.sample([23, 37, 66, 77], 2)]
            body = make_body(station, start, ids, shifted=rng.random() < 0.3)
            add_payload(
                body, start, station=station, batch_id=f"batch-{rng.randrange(3)}"
            )
    for station in (1, 7, 8):
        for start in starts[2:]:
            add_payload(
                make_body(station, start, [201, 203]),
                start,
                station=station,
                kind="pollen",
            )
    for subrange in [("2026-03-09", "2026-03-10"), ("2026-03-11", "2026-03-12")] * 2:
        bounds = {
            "fetch_start": day(subrange[0]),
            "fetch_end": day(subrange[1]),
            "batch_id": "split",
        }
        add_payload(
            make_body(1, "2026-03-10", [21]),
            "2026-03-10",
            "2026-03-11",
            station=1,
            **bounds,
        )
    add_payload(
        [element("2026-03-10 23:30:00", station=" +1 ")], "2026-03-10", station=1
    )
    add_payload(
        [element("2026-03-10 23:30:00", 1, 202, 1)],
        "2026-03-10",
        station=1,
        kind="pollen",
    )
    add_payload(
        "\ufeff" + json.dumps(make_body(2, "2026-03-10", [21]), indent=1),
        "2026-03-10",
        station=2,
    )
    add_payload(make_body(2, "2026-03-10", [21]), "2026-03-10", station=2, kind="")
    add_payload(make_body(1, "2026-03-10", [21]), "2026-03-15", "2026-03-05", station=1)
    add_payload([], "2026-03-11", station=1)

    valid = element("2026-03-10 01:00:00", station=3)
    invalid_fields = [
        {"station": 4},
        {"station": "3.0"},
        {"measured": "2026-02-30 00:00:00"},
    ]
    invalid_fields += [
        {"indicator": None},
        {"indicator": 9},
        {"value": "1d"},
        {"value": "1e999"},
    ]
    invalid_fields += [{"indicator": 77, "value": True}]
    bodies = [[valid, valid | fields] for fields in invalid_fields] + [
        [valid, None, 5, [valid], json.dumps(valid)]
    ]
    bodies += [
        None,
        "",
        " \n",
        "null",
        json.dumps(valid),
        json.dumps([valid])[:-3],
        "[] trailing",
    ]
    for body in bodies:
        add_payload(body, "2026-03-10", station=3)
    add_payload(
        make_body(3, "2026-01-20", [21]),
        "2026-01-20",
        station=3,
        batch_id=rows[-1]["batch_id"],
    )
    add_payload(None, "2024-01-01", "2024-04-01", station=4)
    add_payload(None, "2019-01-01", station=5)
    add_payload(None, "2026-03-01", station=50)
    return rows


def _make_catalogs() -> dict[str, list]:
    station_indicators = {
        station: [66, "x", " 21", 23, 21, None, 77, 9] for station in AIR_STATIONS
    }
    edge_case_features = [
        "withdrawn",
        {
            "id": "7",
            "properties": {"name": " ", "indicators": "[201]", "type": " POLLEN\t"},
        },
        {"id": 8, "properties": {"name": "", "indicators": [201, 203]}},
        {"id": 9, "properties": json.dumps({"name": "text, not an object"})},
        {"id": 10.5, "properties": {}},
        {"id": 11, "properties": {"name": '[old] "{mast}"', "site_code": 12}},
    ]
    station_bodies = [
        building.make_station_document({1: [1]}),
        "\ufeff" + building.make_station_document(station_indicators),
        json.dumps({"features": edge_case_features}),
        json.dumps({"features": json.dumps([{"id": 12, "properties": {}}])}),
        "[]",
        None,
    ]
    indicators = [
        {"id": str(100 + n), "name": label} for n, label in enumerate(EDGE_CASE_LABELS)
    ]
    indicator_bodies = [
        ("INDICATOR", building.make_indicator_document({21: "draft"})),
        ("INDICATOR", building.make_indicator_document(AIR_IDS | {77: "pm10"})),
        (
            "INDICATOR",
            json.dumps([*indicators, "retired", None, {"name": "no id"}, {"id": -5}]),
        ),
        ("POLLEN", building.make_indicator_document(POLLEN_IDS | {21: "ash"})),
        ("POLLEN", json.dumps({"id": 201, "name": "not a list"})),
        ("POLLEN", None),
    ]
    return {
        "station_catalogs": list(enumerate(station_bodies)),
        "indicator_catalogs": [
            (n, *document) for n, document in enumerate(indicator_bodies)
        ],
    }


def _make_config_tables(rng: random.Random) -> dict[str, list]:
    sources = [(n, "air_quality") for n in [*AIR_STATIONS, 50]] + [
        (n, "pollen") for n in (1, 7, 8)
    ]
    blocked = [
        None,
        *map(day, "2020-01-01 2026-02-28 2026-03-01 2026-03-12 2031-01-01".split()),
    ]
    station_register = [
        {
            "station_key": f"{kind}:{station}",
            "source_type": kind,
            "station_id": None if station == 5 else station,
            "station_name": EDGE_CASE_NAMES[i % len(EDGE_CASE_NAMES)],
            "city_name": ["Rivertown", 'Old "Port", East ', "Rivertown", "", None][
                i % 5
            ],
            "site_code": rng.choice(EDGE_CASE_NAMES),
            "is_default": rng.choice([" YES ", "t", "Off", "0", "?", "", None]),
        }
        for i, (station, kind) in enumerate(sources)
        if station != -6
    ]
    watermarks = {
        "legacy_incremental": "2026-01-10",
        "incremental:air_quality_station_1": "2026-01-02",
        "incremental:air_quality_station_3": "2026-02-05",
        "incremental:air_quality_station_4": "2026-03-14",
        "legacy_incremental:air_quality_station_4": "2026-02-01",
        "legacy_incremental:pollen_station_1": "2026-03-01",
        "incremental:air_quality_station_99": "2026-01-01",
    }
    return {
        "source_settings": [
            (station, kind, rng.choice([None, [], rng.choices(blocked, k=3)]))
            for station, kind in [*sources, *sources[:4], (2, "")]
        ],
        "station_register": station_register,
        "watermarks": [
            (key, day(value), NOW - timedelta(1)) for key, value in watermarks.items()
        ],
    }


def _make_audit_rows(rng: random.Random) -> list[dict]:
    rows = []
    statuses = ["success", "success", "Success"]
    for audit_id in rng.sample(range(1000), 80):
        station = rng.choice([1, 2, 3, 99, None])
        start = datetime(2019, 6, 1, 23, tzinfo=timezone.utc) + timedelta(
            rng.randrange(2600)
        )
        rows.append(
            {
                "ingestion_audit_id": audit_id,
                "batch_id": f"earlier-{audit_id // 2}",
                "source_key": station and f"air_quality_station_{station}",
                "source_type": rng.choice(["air_quality", "pollen"]),
                "station_id": station,
                "window_start": start,
                "window_end": start + timedelta(rng.randrange(-20, 200)),
                "rows_read": 2**31 - 1,
                "records_upserted": rng.randrange(99),
                "duplicate_records": 0,
                "split_events": rng.randrange(3),
                "status": "failed" if station == 3 else rng.choice(statuses),
                "created_at": NOW - timedelta(hours=rng.choice([1, 13, 37])),
            }
        )
    return rows


def _make_legacy_hours(rng: random.Random) -> list[tuple]:
    return [
        (time, time.date(), 2026, 1, 3, rng.choice(["March", "March", "March    "]))
        + (
            rng.choice([" " * 9 + "Mar"] * 2 + ["Mar", None]),
            time.day,
            time.hour,
            11,
            2,
        )
        + ("Tue", rng.choice([" " * 5 + "Tue"] * 2 + [None]))
        for time in hourly_timestamps("2026-03-10", 2)
    ]
