"""Builders for small test datasets. All stations, readings and responses are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aeromart import schemas
from aeromart.sources.feed import Feed

NOW = datetime(2026, 3, 12, 12, 15, tzinfo=timezone.utc)
TODAY = NOW.date()
AIR_IDS = {
    21: "pm10",
    23: "pm2_5",
    4: "co",
    3: "no2",
    1: "so2",
    6: "o3",
    37: "wd10",
    41: "ws10",
    66: "temp",
}
POLLEN_IDS = dict(
    enumerate("alder birch elm grass hazel oak pine willow".split(), start=201)
)

day = date.fromisoformat
at = datetime.fromisoformat


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_sorted(df: DataFrame, *columns: str | Column) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = zip(*[column.to_pylist() for column in selected_df.toArrow().columns])
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate_expression(
    spark: SparkSession, kind: str, inputs: Iterable, expression: Column
) -> list:
    """Evaluate an expression over column ``x`` of type ``kind``, preserving input order."""
    df = make_df(spark, f"n int, x {kind}", enumerate(inputs))
    return [value for _, value in collect_sorted(df, "n", expression)]


def hourly_timestamps(start_date: str, days: int = 1) -> list[datetime]:
    return [at(start_date) + timedelta(hours=hour) for hour in range(24 * days)]


def make_reading(
    time: datetime | str,
    value: float | None = 1.0,
    code: str = "pm10",
    *,
    station: int = 8,
    kind: str = "air_quality",
    occurrence: int = 1,
    **overrides: object,
) -> dict:
    return {
        "source_type": kind,
        "station_id": station,
        "observed_at": at(time) if isinstance(time, str) else time,
        "local_hour_occurrence": occurrence,
        "indicator_code": code,
        "indicator_name": code.upper(),
        "value_numeric": value,
        "source_row_hash": f"{kind}/{station}/{time}/{code}/{occurrence}",
        "extracted_at": NOW - timedelta(days=1),
    } | overrides


def measurements(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, schemas.MEASUREMENTS, rows)


def generate_readings(spark: SparkSession, count: int = 48_000) -> DataFrame:
    """Generate ten full days of hourly readings per station in March 2026, with SHA-1 hashes."""
    return spark.range(count, numPartitions=2).selectExpr(
        "'air_quality' AS source_type",
        "id DIV 240 AS station_id",
        "timestampadd(HOUR, id % 240, TIMESTAMP_NTZ '2026-03-01') AS observed_at",
        "1 AS local_hour_occurrence",
        "'pm10' AS indicator_code",
        "'PM10' AS indicator_name",
        "1D AS value_numeric",
        "sha1(string(id)) AS source_row_hash",
        "TIMESTAMP '2026-03-11 00:00:00Z' AS extracted_at",
    )


def element(
    time: object, value: object = "1,5", indicator: object = 21, station: object = 8
) -> dict:
    return {
        "measured": str(time),
        "value": value,
        "station": station,
        "indicator": indicator,
    }


def payload(
    payload_id: int,
    body: list | str | None,
    first: str = "2026-03-10",
    last: str | None = None,
    *,
    station: int = 8,
    kind: str = "air_quality",
    **overrides: object,
) -> dict:
    """Build a payload with a padded fetch window, in its own batch unless ``batch_id`` is given."""
    return {
        "payload_id": payload_id,
        "batch_id": f"batch-{payload_id}",
        "source_type": kind,
        "station_id": station,
        "window_start": day(first),
        "window_end": day(last or first),
        "fetch_start": day(first) - timedelta(1),
        "fetch_end": day(last or first) + timedelta(1),
        "fetched_at": NOW - timedelta(hours=6, minutes=-payload_id),
        "body": json.dumps(body) if isinstance(body, list) else body,
    } | overrides


def payloads(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, schemas.PAYLOADS, rows)


def make_station_document(indicators_by_station: dict[int, Sequence]) -> str:
    features = [
        {
            "id": station,
            "properties": {"name": f"Site {station}", "indicators": list(ids)},
        }
        for station, ids in indicators_by_station.items()
    ]
    return json.dumps({"features": features})


def make_indicator_document(codes: dict[int, str]) -> str:
    return json.dumps(
        [
            {"id": indicator_id, "formula": code.upper()}
            for indicator_id, code in codes.items()
        ]
    )


def indicators(spark: SparkSession) -> DataFrame:
    schema = "api_type string, indicator_id long, indicator_code string, indicator_name string"
    codes_by_api = {"INDICATOR": AIR_IDS | {77: "pm10"}, "POLLEN": POLLEN_IDS}
    rows = [
        (api, n, code, code.upper())
        for api in codes_by_api
        for n, code in codes_by_api[api].items()
    ]
    return make_df(spark, schema, rows)


def stations(spark: SparkSession, ids: Iterable[int] = (4, 8, 25)) -> DataFrame:
    schema = (
        "station_id long, station_name string, site_code string, indicator_ids string"
    )
    return make_df(
        spark, schema, [(n, f"Site {n}", "", ",".join(map(str, AIR_IDS))) for n in ids]
    )


def feed(
    spark: SparkSession, responses: Iterable[dict], *extra_settings: tuple
) -> Feed:
    """Build a feed for air stations 4 and 8 and pollen station 25. Station 8 blocks 2025-10-26."""
    settings = [
        (4, "air_quality"),
        (8, "air_quality", [day("2025-10-26")]),
        (25, "pollen"),
    ]
    return Feed(
        payloads(spark, responses),
        make_df(spark, schemas.SOURCE_SETTINGS, [*settings, *extra_settings]),
        stations(spark),
        indicators(spark),
    )


def register(spark: SparkSession, cities: dict[str, str | None]) -> DataFrame:
    rows = [(key, *key.split(":"), city) for key, city in cities.items()]
    typed_rows = [
        (key, kind, int(station), f"Site {station}", city)
        for key, kind, station, city in rows
    ]
    return make_df(spark, schemas.STATION_REGISTER, typed_rows)
