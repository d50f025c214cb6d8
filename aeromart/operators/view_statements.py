"""The star schema's eight views, defined in Spark SQL because catalogs store views as text.

The views return the same rows as their DataFrame equivalents, but read the day profiles from the
stored facts instead of recomputing them. Every join between readings includes ``observed_date``,
so filters on it are pushed down to all scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from aeromart.functions.keys import date_key_sql
from aeromart.functions.wind import Sector
from aeromart.operators.facts import SERIES_DAY_KEY
from aeromart.operators.slots import measure_sql
from aeromart.schemas import (
    AIR_QUALITY,
    CORE_MEASURES,
    EXTRA_MEASURES,
    HOURLY_FACT,
    MEASURES,
    POLLEN_FACT,
    SOURCE_TIME_ZONE,
    WIND_DIRECTION,
)

_STATION_SQL = "station_key, station.station_id, station_name, city_name"
_INDICATOR_SQL = "indicator_key, indicator.indicator_code, indicator.indicator_name"
_DATE_SQL = "observed_date, date_key, calendar.* EXCEPT (date_key, date_value)"
_SLOT_COLUMNS = "hour_key hour_occurrence_in_day slot_sequence_in_day".split()
_FLAG_COLUMNS = """
    is_expected_dst_transition_day is_complete_day_series has_repeated_or_skipped_clock_hour
    has_unexpected_clock_pattern
""".split()


def build_view_statements(
    raw: str, mart: str, sectors: Sequence[Sector]
) -> dict[str, str]:
    """Build each view's SQL over the ``raw`` and ``mart`` namespaces, in dependency order."""
    sector_cases = " ".join(
        f"WHEN {s.condition(WIND_DIRECTION)} THEN {s.sector_id}" for s in sectors
    )
    join_condition = " AND ".join(
        f"fact.{name} = reading.{name}" for name in (*SERIES_DAY_KEY, "observed_at")
    )
    return {
        "stage_measurements": f"""
            SELECT source_type, concat(source_type, ':', station_id) AS station_key,
                   concat(source_type, ':', indicator_code) AS indicator_key, station_id,
                   observed_at, observed_at AS observed_at_local, observed_date,
                   {date_key_sql("observed_date")},
                   hour(observed_at) AS observed_clock_hour, local_hour_occurrence,
                   '{SOURCE_TIME_ZONE}' AS source_timezone_name, indicator_code, indicator_name,
                   value_numeric, source_row_hash, extracted_at
            FROM `{raw}`.measurements""",
        "air_quality_profile": f"""
            SELECT fact.*, reading.indicator_name
            FROM `{mart}`.{HOURLY_FACT} AS fact
            JOIN `{raw}`.measurements AS reading
                ON {join_condition} AND hour_occurrence_in_day = local_hour_occurrence""",
        "pollen_rollup": f"SELECT * FROM `{mart}`.{POLLEN_FACT}",
        "hourly_slots": f"""
            SELECT station_key, station_id, observed_date, date_key, hour_key,
                   hour_occurrence_in_day,
                   row_number() OVER (
                       PARTITION BY station_key, observed_date, date_key
                       ORDER BY min(observed_at), hour_key, hour_occurrence_in_day
                   ) - 1L AS slot_sequence_in_day,
                   min(observed_at) AS slot_first_observed_at,
                   max(observed_at) AS slot_last_observed_at,
                   count(*) AS indicators_present_in_slot,
                   every(is_complete_day_series) AS all_loaded_indicators_have_complete_day_series,
                   any(has_repeated_or_skipped_clock_hour) AS any_indicator_has_clock_anomaly,
                   any(has_unexpected_clock_pattern) AS any_indicator_has_unexpected_clock_pattern,
                   any(is_expected_dst_transition_day) AS is_expected_dst_transition_day,
                   {", ".join(map(measure_sql, MEASURES))}
            FROM `{mart}`.{HOURLY_FACT}
            GROUP BY station_key, station_id, observed_date, date_key, hour_key,
                     hour_occurrence_in_day""",
        "air_quality_hourly": f"""
            SELECT {_STATION_SQL}, {_DATE_SQL}, {", ".join(_SLOT_COLUMNS)}, hour_number, hour_label,
                   slot_first_observed_at AS observed_at, slot_last_observed_at,
                   indicators_present_in_slot, all_loaded_indicators_have_complete_day_series,
                   any_indicator_has_clock_anomaly, any_indicator_has_unexpected_clock_pattern,
                   is_expected_dst_transition_day, {", ".join(CORE_MEASURES)},
                   sector_code AS wind_sector, sector_name AS wind_sector_name,
                   {", ".join(EXTRA_MEASURES)}
            FROM `{mart}`.hourly_slots
            LEFT JOIN `{mart}`.dim_station AS station USING (station_key)
            LEFT JOIN `{mart}`.dim_date AS calendar USING (date_key)
            LEFT JOIN `{mart}`.dim_time_hour USING (hour_key)
            LEFT JOIN `{mart}`.dim_wind_direction ON sector_id = CASE {sector_cases} END""",
        "pollen_daily": f"""
            SELECT {_STATION_SQL}, {_DATE_SQL}, {_INDICATOR_SQL}, observed_at, value_numeric,
                   measurements_in_day
            FROM `{mart}`.{POLLEN_FACT}
            LEFT JOIN `{mart}`.dim_station AS station USING (station_key)
            LEFT JOIN `{mart}`.dim_date AS calendar USING (date_key)
            LEFT JOIN `{mart}`.dim_indicator AS indicator USING (indicator_key)""",
        "measurements_long": f"""
            SELECT reading.source_type, {_STATION_SQL}, {_INDICATOR_SQL},
                   reading.* EXCEPT (source_type, station_key, indicator_key)
            FROM (
                SELECT {_long_view_columns("{}")} FROM `{mart}`.{HOURLY_FACT}
                UNION ALL
                SELECT {_long_view_columns("NULL")} FROM `{mart}`.stage_measurements
                WHERE source_type != '{AIR_QUALITY}'
            ) AS reading
            LEFT JOIN `{mart}`.dim_station AS station USING (station_key)
            LEFT JOIN `{mart}`.dim_indicator AS indicator USING (indicator_key)""",
        "measurements_long_alias": f"SELECT * FROM `{mart}`.measurements_long",
    }


def _long_view_columns(hourly_template: str) -> str:
    """Build the long view's select list. ``hourly_template`` formats air-quality-only columns."""
    slot_sql, flags_sql = (
        ", ".join(map(hourly_template.format, names))
        for names in (_SLOT_COLUMNS, _FLAG_COLUMNS)
    )
    return f"""source_type, station_key, indicator_key, observed_at, observed_date, date_key,
        {slot_sql}, observed_clock_hour, source_timezone_name, {flags_sql}, value_numeric,
        source_row_hash, extracted_at"""
