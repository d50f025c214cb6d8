"""Validate and deduplicate long-form rows from upstream systems (at-least-once, unordered)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.functions.row_hashes import pack_hashes, unpack_hashes
from aeromart.functions.text import message
from aeromart.operators.merging import get_latest_per_key
from aeromart.schemas import NATURAL_KEY, READING_COLUMNS

DELIVERY_ORDER = ["received_at", "row_id"]

_REQUIRED_COLUMNS = [
    name
    for name in READING_COLUMNS
    if name not in ("value_numeric", "local_hour_occurrence")
]


def filter_loadable_rows(deliveries: DataFrame) -> DataFrame:
    """Drop rows with a null required column. The value is optional; occurrence defaults to 1."""
    return deliveries.dropna(subset=_REQUIRED_COLUMNS).fillna(
        1, ["local_hour_occurrence"]
    )


def rejected_rows(deliveries: DataFrame) -> DataFrame:
    """Return the distinct invalid rows, with a ``message`` listing their null required columns."""
    null_columns = F.concat_ws(
        ", ", *[F.when(F.isnull(name), name) for name in _REQUIRED_COLUMNS]
    )
    return (
        deliveries.filter(" OR ".join(f"{name} IS NULL" for name in _REQUIRED_COLUMNS))
        .distinct()
        .withColumn("message", message("row %s lacks %s", "row_id", null_columns))
    )


def get_latest_rows(deliveries: DataFrame) -> DataFrame:
    """Return the most recently delivered loadable row for each natural key."""
    return unpack_hashes(
        get_latest_per_key(
            pack_hashes(filter_loadable_rows(deliveries)), NATURAL_KEY, DELIVERY_ORDER
        )
    )
