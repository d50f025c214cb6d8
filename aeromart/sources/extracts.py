"""Reader for a folder of Parquet extracts, with one ``NAME.parquet`` per input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeromart import schemas

EXTRACT_SCHEMAS = {
    "measurements": schemas.MEASUREMENTS,
    "payloads": schemas.PAYLOADS,
    "incoming_rows": schemas.INCOMING_ROWS,
    "legacy_measurements": schemas.LEGACY_MEASUREMENTS,
    "wide_hours": schemas.WIDE_HOURS,
    "station_catalogs": schemas.STATION_CATALOGS,
    "indicator_catalogs": schemas.INDICATOR_CATALOGS,
    "station_register": schemas.STATION_REGISTER,
    "source_settings": schemas.SOURCE_SETTINGS,
    "watermarks": schemas.WATERMARKS,
    "ingestion_audit": schemas.INGESTION_AUDIT,
    "legacy_hours": schemas.LEGACY_HOURS,
}


def read_extract(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read one extract with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(EXTRACT_SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )
