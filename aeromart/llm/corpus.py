"""Column helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def to_valid_utf8(text: Column | str = "text") -> Column:
    """Replace null text with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if array functions loop over it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def wrap_rows_with_key(documents: DataFrame) -> DataFrame:
    """Wrap each row in a ``row`` struct, avoiding clashes with temporary columns, and add a ``key``.

    The key distinguishes different texts with the same id. It is a struct, so null ids match in joins.
    """
    key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(to_valid_utf8()).alias("text_hash"),
    )
    return documents.select(key.alias("key"), F.struct("*").alias("row"))


def wrap_extra_columns(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, wrapping the rest in ``row`` so results cannot overwrite them."""
    extra_columns = F.struct("*").withField("text", F.lit(""))
    return documents.select("doc_id", "text", extra_columns.alias("row"))


def unwrap_rows(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Restore the original columns from ``row``, then add or overwrite the result columns."""
    if not result_columns:
        return rows.select("row.*")
    temp_col = _temp_column_name()
    fields = F.struct(*[value.alias(field) for field, value in result_columns.items()])
    return _flatten_struct(
        rows.withColumn(temp_col, fields).select("row.*", temp_col), temp_col
    )


def with_struct_fields(documents: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    temp_col = _temp_column_name()
    return _flatten_struct(documents.withColumn(temp_col, struct_col), temp_col)


def _flatten_struct(df: DataFrame, column: str) -> DataFrame:
    fields = df.schema[column].dataType.names
    return df.withColumns({field: F.col(column)[field] for field in fields}).drop(
        column
    )


def _temp_column_name() -> str:
    return f"result_{uuid.uuid4().hex}"
