"""Station and indicator catalogs parsed from the API, and the source registry built from them."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeromart.functions import json_text, keys
from aeromart.functions.labels import clean_label, standard_code
from aeromart.functions.text import first_non_empty, message, parse_integer, strip
from aeromart.operators.merging import get_latest_per_key
from aeromart.schemas import SOURCE_COLUMNS

# Maximum date range per API request, and the padding added to each end of it.
AIR_WINDOW_DAYS = 300
POLLEN_WINDOW_DAYS = 365
PADDING_DAYS = 1

_LISTING_ORDER = ["document_id", "position"]


def build_station_catalog(
    documents: DataFrame, *, site_code_field: str = "site_code"
) -> DataFrame:
    """Return the latest well-formed listing for each station, preserving indicator id order."""
    feature = json_text.parse_nested_object("feature", ["id", "properties"])
    fields = ["name", "type", site_code_field, "indicators"]
    listings = (
        _with_features(documents)
        .select(
            "document_id", F.posexplode_outer("features").alias("position", "feature")
        )
        .withColumn("feature", feature)
        .select(
            *_LISTING_ORDER,
            parse_integer(F.col("feature.id")).alias("station_id"),
            json_text.parse_nested_object("feature.properties", fields).alias(
                "properties"
            ),
        )
        .dropna(subset=["station_id", "properties"])
    )
    properties, empty = F.col("properties"), F.lit("")
    name = first_non_empty(properties["name"], message("station_%s", "station_id"))
    indicator_ids = F.transform(
        json_text.parse_nested_list("properties.indicators"),
        lambda entry: parse_integer(entry).cast("string"),
    )
    return get_latest_per_key(listings, ["station_id"], _LISTING_ORDER).select(
        "station_id",
        strip(name).alias("station_name"),
        strip(F.coalesce(properties["type"], empty)).alias("station_type"),
        strip(F.coalesce(properties[site_code_field], empty)).alias("site_code"),
        F.concat_ws(",", indicator_ids).alias("indicator_ids"),
    )


def find_malformed_station_documents(documents: DataFrame) -> DataFrame:
    error_message = message(
        "station document %s is not an object with a features list", "document_id"
    )
    malformed = _with_features(documents).filter("features IS NULL")
    return malformed.select("document_id", error_message.alias("message"))


def _with_features(documents: DataFrame) -> DataFrame:
    parsed = documents.withColumn(
        "document", json_text.parse_json_object("body", ["features"])
    )
    return parsed.withColumn(
        "features", json_text.parse_nested_list("document.features")
    )


def build_indicator_catalog(documents: DataFrame) -> DataFrame:
    """Return the code and name from the latest listing for each API type and indicator id.

    The code is derived from the formula, falling back to the name; the name falls back to the
    formula. Multiple ids may share a code.
    """
    entries = F.posexplode(
        json_text.parse_json_objects("body", ["id", "name", "formula"])
    )
    listings = (
        documents.select("document_id", "api_type", entries.alias("position", "entry"))
        .withColumn("indicator_id", parse_integer(F.col("entry.id")))
        .dropna(subset=["indicator_id"])
    )
    name = clean_label(F.col("entry.name"))
    formula = clean_label(F.col("entry.formula"))
    fallback = message("indicator_%s", "indicator_id")
    code_window = Window.partitionBy("api_type", "indicator_code")
    return (
        get_latest_per_key(listings, ["api_type", "indicator_id"], _LISTING_ORDER)
        .select(
            "api_type",
            "indicator_id",
            standard_code(first_non_empty(formula, name, fallback)).alias(
                "indicator_code"
            ),
            first_non_empty(name, formula, fallback).alias("indicator_name"),
        )
        .withColumn("ids_with_code", F.count("*").over(code_window))
    )


def find_malformed_indicator_documents(documents: DataFrame) -> DataFrame:
    error_message = message(
        "%s document %s is not a JSON list", "api_type", "document_id"
    )
    is_malformed = json_text.json_list_length("body").isNull()
    return documents.filter(is_malformed).select(
        "document_id", error_message.alias("message")
    )


def cleaned_labels(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct label in ``column`` with its cleaned form and row count."""
    return (
        df.groupBy(F.coalesce(column, F.lit("")).alias("raw_label"))
        .agg(F.count("*").alias("row_count"))
        .select(
            "raw_label",
            clean_label(F.col("raw_label")).alias("clean_label"),
            "row_count",
        )
    )


def standardized_codes(labels: DataFrame) -> DataFrame:
    """Map each distinct cleaned label from :func:`cleaned_labels` to its indicator code."""
    code = standard_code(F.col("clean_label")).alias("indicator_code")
    return (
        labels.groupBy("clean_label")
        .agg(F.sum("row_count").alias("row_count"))
        .select("clean_label", code, "row_count")
    )


def get_configured_sources(
    settings: DataFrame, source_keys: Collection[str] | None = None
) -> DataFrame:
    """Return the distinct configured sources, optionally filtered to ``source_keys``.

    Raises ``ValueError`` if a requested key is not configured.
    """
    sources = settings.select(keys.source_key(), *SOURCE_COLUMNS).distinct()
    if not source_keys:
        return sources
    selected = sources.filter(F.col("source_key").isin(*source_keys))
    unknown_keys = set(source_keys) - {row.source_key for row in selected.collect()}
    if unknown_keys:
        raise ValueError(
            f"no source is configured under {', '.join(sorted(unknown_keys))}"
        )
    return selected


def build_source_registry(
    settings: DataFrame,
    stations: DataFrame,
    source_keys: Collection[str] | None = None,
    *,
    air_window_days: int = AIR_WINDOW_DAYS,
    pollen_window_days: int = POLLEN_WINDOW_DAYS,
) -> DataFrame:
    """Join the configured sources to the station catalog and add their request settings.

    Sources with no matching station are kept and flagged with the error ``station_not_found``.
    """
    if min(air_window_days, pollen_window_days) < 1:
        raise ValueError("a request window must be at least 1 day long")
    window_days = F.when(keys.is_pollen(), pollen_window_days).otherwise(
        air_window_days
    )
    return (
        get_configured_sources(settings, source_keys)
        .join(stations, "station_id", "left")
        .select(
            "source_key",
            *SOURCE_COLUMNS,
            keys.api_type(),
            window_days.alias("max_window_days"),
            F.lit(PADDING_DAYS).alias("padding_days"),
            "station_name",
            "site_code",
            "indicator_ids",
            F.when(F.isnull("station_name"), "station_not_found").alias("error"),
        )
    )


def find_unlisted_sources(registry: DataFrame) -> DataFrame:
    """Return an error ``message`` for each source that cannot be fetched or loaded."""
    error_message = message("%s: %s", "source_key", "error")
    return registry.filter("error IS NOT NULL").select(error_message.alias("message"))


def with_blocked_dates(sources: DataFrame, settings: DataFrame) -> DataFrame:
    """Add ``blocked_dates``, a sorted array of each source's known unsafe dates (null if none)."""
    exploded = settings.select(*SOURCE_COLUMNS, F.explode("blocked_dates").alias("day"))
    blocked_dates = exploded.groupBy(*SOURCE_COLUMNS).agg(
        F.sort_array(F.collect_set("day")).alias("blocked_dates")
    )
    return sources.join(blocked_dates, SOURCE_COLUMNS, "left")
