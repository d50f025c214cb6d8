"""Key columns, measures and table schemas for the warehouse.

``timestamp_ntz`` columns hold local wall-clock time and are never converted between time zones.
``timestamp`` columns hold instants.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

AIR_QUALITY = "air_quality"
POLLEN = "pollen"
SOURCE_TYPES = (AIR_QUALITY, POLLEN)
SOURCE_TIME_ZONE = "Europe/Tallinn"

SOURCE_COLUMNS = ["source_type", "station_id"]
SERIES_KEY = [*SOURCE_COLUMNS, "indicator_code"]
NATURAL_KEY = [*SERIES_KEY, "observed_at", "local_hour_occurrence"]
RUN_KEY = ["batch_id", *SOURCE_COLUMNS]

# Indicator codes that are pivoted to columns in the wide tables.
CORE_MEASURES = ("so2", "no2", "co", "o3", "pm10", "pm2_5", "temp", "wd10", "ws10")
EXTRA_MEASURES = ("hum", "rain", "press", "rad")
MEASURES = CORE_MEASURES + EXTRA_MEASURES
WIND_DIRECTION = "wd10"

HOURLY_FACT = "fct_air_quality_hourly"
POLLEN_FACT = "fct_pollen_daily"

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_DATE = DateType()
_TIMESTAMP_NTZ = TimestampNTZType()
_TIMESTAMP = TimestampType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_READING_FIELDS = {
    "source_type": _STRING,
    "station_id": _LONG,
    "observed_at": _TIMESTAMP_NTZ,
    "local_hour_occurrence": _INT,
    "indicator_code": _STRING,
    "indicator_name": _STRING,
    "value_numeric": _DOUBLE,
    "source_row_hash": _STRING,
}
READING_COLUMNS = list(_READING_FIELDS)

MEASUREMENTS = _table(**_READING_FIELDS, extracted_at=_TIMESTAMP)

QUARANTINE = _table(
    **_READING_FIELDS,
    extracted_at=_TIMESTAMP,
    reason=_STRING,
    quarantined_at=_TIMESTAMP,
)

LEGACY_MEASUREMENTS = StructType(
    [field for field in MEASUREMENTS if field.name != "local_hour_occurrence"]
)

INCOMING_ROWS = _table(row_id=_LONG, received_at=_TIMESTAMP, **_READING_FIELDS)

STREAMED_FETCHES = _table(
    **{name: _READING_FIELDS[name] for name in NATURAL_KEY},
    fetched_at=_TIMESTAMP,
    payload_id=_LONG,
)

WIDE_HOURS = _table(
    station_id=_LONG,
    observed_at=_TIMESTAMP_NTZ,
    **dict.fromkeys(CORE_MEASURES, _DOUBLE),
    loaded_at=_TIMESTAMP,
)

PAYLOADS = _table(
    payload_id=_LONG,
    batch_id=_STRING,
    source_type=_STRING,
    station_id=_LONG,
    window_start=_DATE,
    window_end=_DATE,
    fetch_start=_DATE,
    fetch_end=_DATE,
    fetched_at=_TIMESTAMP,
    body=_STRING,
)
PAYLOAD_HEADER_COLUMNS = [name for name in PAYLOADS.names if name != "body"]

REJECTED_PAYLOADS = StructType(
    [*PAYLOADS, *_table(reason=_STRING, judged_under=_STRING)]
)

PAYLOAD_OUTCOMES = _table(
    payload_id=_LONG, fetched_at=_TIMESTAMP, outcome=_STRING, rows_loaded=_LONG
)

LOAD_FINDINGS = _table(
    source_key=_STRING,
    kind=_STRING,
    batch_id=_STRING,
    payload_id=_LONG,
    position=_INT,
    from_date=_DATE,
    to_date=_DATE,
    row_count=_LONG,
    message=_STRING,
    created_at=_TIMESTAMP,
)

STATION_CATALOGS = _table(document_id=_LONG, body=_STRING)

INDICATOR_CATALOGS = _table(document_id=_LONG, api_type=_STRING, body=_STRING)

STATION_REGISTER = _table(
    station_key=_STRING,
    source_type=_STRING,
    station_id=_LONG,
    station_name=_STRING,
    city_name=_STRING,
    station_type=_STRING,
    site_code=_STRING,
    is_default=_STRING,
)

WIND_SECTORS = _table(
    sector_id=_INT,
    sector_code=_STRING,
    sector_name=_STRING,
    min_degree=_DOUBLE,
    max_degree=_DOUBLE,
    wraps_around=_BOOLEAN,
)

SOURCE_SETTINGS = _table(
    station_id=_LONG, source_type=_STRING, blocked_dates=ArrayType(_DATE)
)

WATERMARKS = _table(watermark_key=_STRING, watermark_date=_DATE, updated_at=_TIMESTAMP)

INGESTION_AUDIT = _table(
    ingestion_audit_id=_LONG,
    batch_id=_STRING,
    source_key=_STRING,
    source_type=_STRING,
    station_id=_LONG,
    window_start=_TIMESTAMP,
    window_end=_TIMESTAMP,
    rows_read=_LONG,
    records_upserted=_LONG,
    duplicate_records=_LONG,
    split_events=_LONG,
    status=_STRING,
    message=_STRING,
    created_at=_TIMESTAMP,
)

RUN_VERDICTS = _table(
    batch_id=_STRING,
    source_key=_STRING,
    source_type=_STRING,
    station_id=_LONG,
    window_start=_DATE,
    window_end=_DATE,
    rows_read=_LONG,
    records_upserted=_LONG,
    duplicate_records=_LONG,
    split_events=_LONG,
    status=_STRING,
    message=_STRING,
)

BACKFILL_CHUNKS = _table(
    source_key=_STRING,
    chunk_start=_DATE,
    chunk_end=_DATE,
    attempt=_INT,
    status=_STRING,
    rows_upserted=_LONG,
)

STREAMED_RANGES = _table(source_key=_STRING, first_day=_DATE, last_day=_DATE)

SERIES_TOTALS = _table(
    **{name: _READING_FIELDS[name] for name in SERIES_KEY},
    row_count=_LONG,
    null_value_rows=_LONG,
    first_observed_at=_TIMESTAMP_NTZ,
    last_observed_at=_TIMESTAMP_NTZ,
)

_DAY_PROFILE_FIELDS = {
    "is_spring_forward_day": _BOOLEAN,
    "is_autumn_fallback_day": _BOOLEAN,
    "is_expected_dst_transition_day": _BOOLEAN,
    "measurements_in_day": _LONG,
    "distinct_clock_hours_in_day": _LONG,
    "expected_measurements_in_day": _INT,
    "expected_distinct_clock_hours_in_day": _INT,
    "is_complete_day_series": _BOOLEAN,
    "has_repeated_clock_hour": _BOOLEAN,
    "has_missing_clock_hour": _BOOLEAN,
    "has_repeated_or_skipped_clock_hour": _BOOLEAN,
    "has_unexpected_clock_pattern": _BOOLEAN,
}
DAY_PROFILE_COLUMNS = list(_DAY_PROFILE_FIELDS)

HOURLY_FACT_ROWS = _table(
    station_key=_STRING,
    indicator_key=_STRING,
    date_key=_INT,
    hour_key=_INT,
    hour_occurrence_in_day=_INT,
    slot_sequence_in_day=_LONG,
    source_type=_STRING,
    station_id=_LONG,
    observed_date=_DATE,
    observed_at=_TIMESTAMP_NTZ,
    observed_at_local=_TIMESTAMP_NTZ,
    observed_clock_hour=_INT,
    source_timezone_name=_STRING,
    indicator_code=_STRING,
    value_numeric=_DOUBLE,
    source_row_hash=_STRING,
    extracted_at=_TIMESTAMP,
    **_DAY_PROFILE_FIELDS,
)

POLLEN_FACT_ROWS = _table(
    station_key=_STRING,
    indicator_key=_STRING,
    date_key=_INT,
    source_type=_STRING,
    station_id=_LONG,
    observed_date=_DATE,
    observed_at=_TIMESTAMP_NTZ,
    indicator_code=_STRING,
    indicator_name=_STRING,
    value_numeric=_DOUBLE,
    measurements_in_day=_LONG,
    extracted_at=_TIMESTAMP,
)

INDICATOR_NAMES = _table(
    source_type=_STRING, indicator_code=_STRING, indicator_name=_STRING
)

_HOUR_FIELDS = {
    "observed_at": _TIMESTAMP_NTZ,
    "date_value": _DATE,
    "year_number": _INT,
    "quarter_number": _INT,
    "month_number": _INT,
    "month_name": _STRING,
    "month_short": _STRING,
    "day_number": _INT,
    "hour_number": _INT,
    "iso_week_number": _INT,
    "day_of_week_number": _INT,
    "day_name": _STRING,
}

DATETIME_HOURS = _table(**_HOUR_FIELDS, day_short=_STRING)

LEGACY_HOURS = _table(**_HOUR_FIELDS, weekday_short=_STRING)
