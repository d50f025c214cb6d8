"""Parse response bodies into typed readings: explode, validate, trim and number occurrences.

Each step passes on one row per array element. A payload without elements keeps a single row at
position 0, which holds the error if its body is unparseable, so every payload is accounted for.

Bodies are repartitioned by ``payload_id`` before they are exploded. This distributes parsing
evenly regardless of source skew, and no later per-payload step needs another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromart.functions import json_text, keys, text
from aeromart.operators.skew import broadcast_or_salted_join
from aeromart.runtime import estimate_task_count
from aeromart.schemas import PAYLOAD_HEADER_COLUMNS, READING_COLUMNS

ELEMENT_FIELDS = ("measured", "value", "station", "indicator")
KEPT = "kept"
PADDING = "padding"
OUT_OF_WINDOW = "out_of_window"
INPUT_BYTES_PER_TASK = 8 << 20

_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Numbers that round-trip through the parser unchanged: integers, and short decimals from 0.001 up.
_STABLE_NUMBER = r"(?:0|-?[1-9][0-9]*+|-?(?!0\.000)[0-9]{1,7}+\.(?:0|[0-9]{0,7}[1-9]))"


def explode_payloads(payloads: DataFrame) -> DataFrame:
    """Return one row per element with its payload header, position and four fields as strings."""
    header_columns = _get_header_columns(payloads)
    items = F.col("items")
    return (
        _repartition_payloads(payloads)
        .withColumn("body", _quote_json_numbers())
        .withColumn("items", json_text.parse_json_objects("body", ELEMENT_FIELDS))
        .withColumn("body_error", F.when(items.isNull(), _body_error()))
        .select(
            *header_columns,
            "body_error",
            F.posexplode_outer(items).alias("index", "item"),
        )
        .selectExpr(
            *header_columns,
            "body_error",
            "coalesce(index + 1, 0) AS position",
            "item IS NOT NULL AS is_object",
            *[f"item.{name} AS {name}_text" for name in ELEMENT_FIELDS],
        )
    )


def find_unparseable_bodies(payloads: DataFrame) -> DataFrame:
    """Return an error for each payload whose body is not a JSON array."""
    # A filter would be pushed down below the shuffle and parse the bodies in the few scan tasks.
    error = F.when(json_text.json_list_length("body").isNull(), F.array(_body_error()))
    unparseable = _repartition_payloads(payloads).select(
        "payload_id", F.explode(error).alias("error")
    )
    return unparseable.withColumn(
        "message", text.message("payload %s: %s", "payload_id", "error")
    )


def _get_header_columns(payloads: DataFrame) -> list[str]:
    return [name for name in payloads.columns if name != "body"]


def _repartition_payloads(payloads: DataFrame) -> DataFrame:
    """Repartition by ``payload_id`` with an explicit partition count.

    Bodies compress so well that adaptive query execution would coalesce them into too few tasks.
    """
    return payloads.repartition(
        estimate_task_count(payloads, INPUT_BYTES_PER_TASK), "payload_id"
    )


def _quote_json_numbers() -> Column:
    """Quote numbers the parser would reformat, e.g. 12345678.5 or 0.0005, to preserve row hashes."""
    field_prefix = rf'"(?:{"|".join(ELEMENT_FIELDS)})"\s*:\s*'
    terminator = r"\s*[,}]"
    pattern = f"({field_prefix})(?!{_STABLE_NUMBER}{terminator})({_JSON_NUMBER})(?={terminator})"
    return F.regexp_replace("body", pattern, '$1"$2"')


def _body_error() -> Column:
    return F.when(json_text.is_valid_json("body"), "not_a_list").otherwise(
        "invalid_json"
    )


def parse_fields(elements: DataFrame) -> DataFrame:
    """Add a typed column for each field. ``is_invalid`` flags invalid numbers, not missing ones."""
    raw_value = F.col("raw_value")
    finite_value = text.finite_or_null(F.col("value_numeric"))
    return (
        elements.withColumns(
            {
                "reported_station": text.parse_integer(F.col("station_text")),
                "indicator_id": text.parse_integer(F.col("indicator_text")),
                "observed_at": text.parse_wall_clock(F.col("measured_text")),
                "raw_value": text.strip(F.coalesce("value_text", F.lit(""))),
            }
        )
        .withColumn("value_numeric", text.parse_number(raw_value))
        .withColumns(
            {
                "value_numeric": finite_value,
                "is_invalid": finite_value.isNull()
                & ~text.is_missing_reading(raw_value),
            }
        )
    )


def element_error_conditions() -> dict[str, Column]:
    """Map each error code of a parsed element to its condition, in order of precedence."""
    return {
        "not_an_object": F.expr("NOT is_object"),
        "bad_station": F.isnull("reported_station"),
        "wrong_station": F.expr("reported_station != station_id"),
        "bad_timestamp": F.isnull("observed_at"),
        "bad_indicator": F.isnull("indicator_id"),
        "bad_number": F.col("is_invalid"),
    }


def first_error(error_conditions: dict[str, Column]) -> Column:
    """Return the body error at position 0, otherwise the first match in ``error_conditions``."""
    error = F.when(F.col("position") == 0, F.col("body_error"))
    for error_code, condition in error_conditions.items():
        error = error.when(condition, error_code)
    return error


def error_message() -> Column:
    """Build a message with the ``error`` location and offending text; null if there is no error."""
    invalid_text = F.expr(
        """CASE WHEN error IN ('bad_station', 'wrong_station') THEN station_text
                WHEN error IN ('bad_indicator', 'unknown_indicator') THEN indicator_text
                WHEN error = 'bad_timestamp' THEN measured_text
                WHEN error = 'bad_number' THEN raw_value END"""
    )
    location = F.when(F.col("position") > 0, text.message("element %s", "position"))
    quoted = F.concat(F.lit("'"), invalid_text, F.lit("'"))
    message = F.concat_ws(
        " ", F.lit("payload"), "payload_id", location, F.lit("has"), "error", quoted
    )
    return F.when(F.isnotnull("error"), message)


def judge(payloads: DataFrame, indicators: DataFrame) -> DataFrame:
    """Parse every element, look up its indicator, and assign an ``error`` or a ``disposition``.

    The disposition is ``kept`` inside the window, ``padding`` in the rest of the fetched range
    and ``out_of_window`` beyond it. Timestamps are used as reported.
    """
    lookup = indicators.selectExpr(
        "api_type",
        "indicator_id",
        "indicator_code",
        "indicator_name",
        "true AS is_listed",
    )
    error_conditions = element_error_conditions() | {
        "unknown_indicator": F.isnull("is_listed")
    }
    disposition = (
        F.when(~_is_in_date_range("fetch_start", "fetch_end"), OUT_OF_WINDOW)
        .when(~_is_in_date_range("window_start", "window_end"), PADDING)
        .otherwise(KEPT)
    )
    elements = parse_fields(explode_payloads(payloads)).withColumn(
        "api_type", keys.api_type()
    )
    return (
        broadcast_or_salted_join(
            elements, lookup, ["api_type", "indicator_id"], ["payload_id"], "left"
        )
        .withColumn("error", first_error(error_conditions))
        .select(
            *_get_header_columns(payloads),
            "position",
            "error",
            error_message().alias("message"),
            F.when(F.expr("position > 0 AND error IS NULL"), disposition).alias(
                "disposition"
            ),
            "observed_at",
            "indicator_code",
            "indicator_name",
            "raw_value",
            "value_numeric",
        )
    )


def _is_in_date_range(first_day: str, last_day: str) -> Column:
    """Check whether ``observed_at`` is within the inclusive date range.

    Daily readings are compared by date. For hourly readings, the last day ends at exactly 23:00.
    """
    in_date_range = F.expr(
        f"CAST(observed_at AS date) BETWEEN {first_day} AND {last_day}"
    )
    within_cutoff = F.expr(
        f"observed_at <= CAST({last_day} AS timestamp_ntz) + INTERVAL 23 HOURS"
    )
    return in_date_range & (keys.is_pollen() | within_cutoff)


def number_occurrences(elements: DataFrame) -> DataFrame:
    """Number each payload's rows per timestamp and indicator code, from 1 in array order.

    This keeps both readings of the repeated autumn DST hour, while a refetch of the same hour is
    treated as a revision. Equal timestamps share a disposition, so later trimming leaves no gaps.
    """
    window_spec = Window.partitionBy(
        "payload_id", "observed_at", "indicator_code"
    ).orderBy("position")
    return elements.withColumn(
        "local_hour_occurrence", F.row_number().over(window_spec)
    )


def errors(elements: DataFrame) -> DataFrame:
    """Return every validation error that prevents a payload from loading."""
    return elements.filter("error IS NOT NULL").select(
        *PAYLOAD_HEADER_COLUMNS, "position", "error", "message"
    )


def payload_counts(elements: DataFrame) -> DataFrame:
    """Summarize each payload: error count, rows per disposition and time range of kept rows."""
    disposition = F.col("disposition")
    kept_timestamp = F.when(disposition == KEPT, F.col("observed_at"))
    return elements.groupBy(*PAYLOAD_HEADER_COLUMNS).agg(
        F.count("error").alias("error_count"),
        F.count_if(F.col("position") > 0).alias("rows_read"),
        F.count_if(disposition == OUT_OF_WINDOW).alias("trimmed_out_of_window"),
        F.count_if(disposition == PADDING).alias("trimmed_from_padding"),
        F.count(kept_timestamp).alias("rows_kept"),
        F.min(kept_timestamp).alias("first_observed_at"),
        F.max(kept_timestamp).alias("last_observed_at"),
    )


def filter_in_window(elements: DataFrame) -> DataFrame:
    """Return the elements inside their request window."""
    return elements.filter(F.col("disposition") == KEPT)


def extract_readings(numbered_elements: DataFrame) -> DataFrame:
    """Return the in-window elements as long-form readings with lineage columns."""
    return (
        filter_in_window(numbered_elements)
        .withColumn("source_row_hash", keys.row_fingerprint())
        .select("payload_id", "position", "batch_id", "fetched_at", *READING_COLUMNS)
    )


def with_payload_validity(elements: DataFrame) -> DataFrame:
    """Return errors and numbered in-window elements; ``is_sound`` flags error-free payloads."""
    error_count = F.count("error").over(Window.partitionBy("payload_id"))
    kept_or_invalid = elements.filter(f"error IS NOT NULL OR disposition = '{KEPT}'")
    return number_occurrences(kept_or_invalid).withColumn("is_sound", error_count == 0)


def normalize(elements: DataFrame) -> DataFrame:
    """Return the in-window readings of each error-free payload."""
    return extract_readings(with_payload_validity(elements).filter("is_sound"))
