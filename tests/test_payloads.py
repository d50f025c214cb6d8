from __future__ import annotations

import hashlib
import json
from datetime import timedelta

from aeromart.operators import payloads, runs, wide
from tests import building
from tests.building import (
    AIR_IDS,
    at,
    hourly_timestamps,
    day,
    element,
    payload,
    collect_sorted,
)


def _judged(spark, *responses):
    return payloads.judge(
        building.payloads(spark, responses), building.indicators(spark)
    )


def _repair_elements(elements_df):
    stations_df = building.stations(elements_df.sparkSession)
    return wide.repair_staggered(wide.with_payload_flags(elements_df), stations_df)


def test_each_element_reports_only_its_first_error(spark):
    # Deliberately invalid elements: each has one fewer error than the previous one.
    bad_fields = [
        ("station", 9),
        ("measured", "2026-03-10"),
        ("indicator", "dust"),
        ("value", "1d"),
    ]
    base_element = element("2031-01-01 00:00:00", indicator=999)
    body = [
        json.dumps(base_element),
        base_element | dict(bad_fields) | {"station": None},
    ]
    body += [base_element | dict(bad_fields[start:]) for start in range(5)]
    validated_df = _judged(
        spark, payload(1, body), payload(2, "{}"), payload(3, "[1,]"), payload(4, [])
    )
    assert collect_sorted(
        payloads.errors(validated_df), "payload_id", "position", "error"
    ) == [
        (1, 1, "not_an_object"),
        (1, 2, "bad_station"),
        (1, 3, "wrong_station"),
        (1, 4, "bad_timestamp"),
        (1, 5, "bad_indicator"),
        (1, 6, "bad_number"),
        (1, 7, "unknown_indicator"),
        (2, 0, "not_a_list"),
        (3, 0, "invalid_json"),
    ]


def test_hourly_window_ends_at_2300_and_daily_window_at_midnight(spark):
    timestamps = [
        "03-12 23:00",
        "03-12 23:30",
        "03-11 23:30",
        "03-09 00:00",
        "03-14 00:00",
    ]
    window = ("2026-03-10", "2026-03-12")
    validated_df = _judged(
        spark,
        payload(1, [element(f"2026-{ts}:00") for ts in timestamps], *window),
        payload(
            2, [element("2026-03-12 23:30:00", indicator=201)], *window, kind="pollen"
        ),
    )
    dispositions = [
        value
        for *_, value in collect_sorted(
            validated_df, "payload_id", "position", "disposition"
        )
    ]
    assert dispositions == [
        "kept",
        "padding",
        "kept",
        "padding",
        "out_of_window",
        "kept",
    ]


def test_duplicates_are_numbered_per_payload_and_code_and_hashed_from_raw_text(spark):
    ts = "2025-03-30 03:00:00"
    body = [element(ts, " 1,8 "), element(ts, 2, 23), element(ts, None, indicator=77)]
    validated_df = _judged(
        spark, payload(1, body, "2025-03-30"), payload(2, body[:1], "2025-03-30")
    )

    def compute_row_hash(suffix: str) -> str:
        return hashlib.sha1(
            f"air_quality|8|2025-03-30T03:00:00|{suffix}".encode()
        ).hexdigest()

    columns = "payload_id position local_hour_occurrence value_numeric source_row_hash".split()
    assert collect_sorted(payloads.normalize(validated_df), *columns) == [
        (1, 1, 1, 1.8, compute_row_hash("pm10|1|1,8")),
        (1, 2, 1, 2.0, compute_row_hash("pm2_5|1|2")),
        (1, 3, 2, None, compute_row_hash("pm10|2|")),
        (2, 1, 1, 1.8, compute_row_hash("pm10|1|1,8")),
    ]


def test_numeric_literals_preserve_raw_text(spark):
    literals = [
        "17.0",
        "4",
        "0.0005",
        "-0.00010",
        "10.0005",
        "12345678.5",
        "1.50",
        "2e3",
        "-0",
    ]
    body = "[" + ", ".join(f'{{"value" : {literal} }}' for literal in literals) + "]"
    elements_df = payloads.explode_payloads(
        building.payloads(spark, [payload(1, body)])
    )
    assert collect_sorted(elements_df, "position", "value_text") == list(
        enumerate(literals, start=1)
    )


def test_window_coverage_combines_payloads_of_split_request(spark):
    elements = [element(ts) for ts in hourly_timestamps("2026-03-10")]
    validated_df = _judged(
        spark,
        payload(1, elements[:5], batch_id="both"),
        payload(2, elements[20:], batch_id="both"),
        payload(3, elements[1:], batch_id="late"),
        payload(4, elements[1:-1], batch_id="middle"),
        payload(5, [], batch_id="nothing"),
        payload(6, elements, batch_id="spoiled"),
        payload(7, None, "2026-03-11", batch_id="spoiled"),
    )
    assert collect_sorted(
        runs.compute_window_coverage(payloads.payload_counts(validated_df)),
        "batch_id",
        "verdict",
    ) == [
        ("both", "covered"),
        ("late", "missing_start"),
        ("middle", "missing_both"),
        ("nothing", "empty"),
    ]


def test_staggered_day_is_repaired_but_single_shifted_series_is_not_detected(spark):
    shifted = [
        element(ts + timedelta(hours=offset), ts.hour, indicator)
        for offset, indicator in enumerate(AIR_IDS, start=1)
        for ts in hourly_timestamps("2026-03-10")
    ]
    fetch_range = {"fetch_start": day("2026-03-10"), "fetch_end": day("2026-03-10")}
    unknown = element("never", "unreadable", indicator=999)
    responses = [
        payload(1, [*shifted, unknown], **fetch_range),
        payload(2, shifted[:24], **fetch_range),
    ]
    elements_df = wide.validate_known_indicators(building.payloads(spark, responses))

    flags_df = wide.detect_staggered_payloads(elements_df)
    actual = collect_sorted(flags_df, "payload_id", "distinct_times", "is_staggered")
    assert actual == [(1, 32, True), (2, 24, False)]
    repaired_df = _repair_elements(elements_df).filter("payload_id = 1")
    assert collect_sorted(
        wide.build_wide_rows(repaired_df), "observed_at", "pm10", "temp"
    ) == [(ts, ts.hour, ts.hour) for ts in hourly_timestamps("2026-03-10")]


def test_wide_rows_keep_last_element_and_latest_payload_including_nulls(spark):
    first = "2026-03-10 03:00:00"
    second = "2026-03-10 04:00:00"
    responses = [
        payload(1, [element(first, 9), element(first, None), element(second, 5)]),
        payload(2, [element(second, 7, indicator=23)]),
    ]
    elements_df = wide.validate_known_indicators(building.payloads(spark, responses))
    wide_df = wide.build_wide_rows(_repair_elements(elements_df))
    assert collect_sorted(wide_df, "observed_at", "pm10", "pm2_5") == [
        (at(first), None, None),
        (at(second), None, 7.0),
    ]


def test_long_numeric_literals_preserve_raw_text_in_hash_and_all_fields(spark):
    body = [element("2026-03-10 01:00:00", 12345678.5)]
    hash_input = b"air_quality|8|2026-03-10T01:00:00|pm10|1|12345678.5"
    hashes = collect_sorted(
        payloads.normalize(_judged(spark, payload(1, body))), "source_row_hash"
    )
    assert hashes == [(hashlib.sha1(hash_input).hexdigest(),)]
    small_values_df = building.payloads(
        spark, [payload(1, [dict.fromkeys(payloads.ELEMENT_FIELDS, 0.0005)])]
    )
    fields = [f"{name}_text" for name in payloads.ELEMENT_FIELDS]
    assert collect_sorted(payloads.explode_payloads(small_values_df), *fields) == [
        ("0.0005",) * 4
    ]


def test_malformed_bodies_are_rejected_as_invalid_json(spark):
    # Synthetic malformed input: trailing text after the array and invalid JSON numbers.
    bodies = [
        '[],"end of document":null}} junk',
        '[{"value": 01.50}]',
        '[{"value": 1.}]',
    ]
    validated_df = _judged(spark, *[payload(n, body) for n, body in enumerate(bodies)])
    assert (
        collect_sorted(payloads.errors(validated_df), "error")
        == [("invalid_json",)] * 3
    )
