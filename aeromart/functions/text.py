"""Parse loosely formatted strings into typed values. Each parser returns null for invalid input."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)
# Missing-value markers and thousands separators used by the service.
MISSING_TOKENS = ("", "-", "NA", "N/A", "null", "NULL")
THOUSANDS_SEPARATORS = " \u00a0\u202f"
# Accepted values for manually entered boolean flags.
TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
FALSE_WORDS = ("false", "f", "no", "n", "off", "0")

# Spark's casts also accept '1d', '0x1p3' or a date without a time, so validate the format first.
_INTEGER_PATTERN = r"(?U)\A\s*([+-]?[0-9]+)\s*\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_TIMESTAMP_PATTERN = r"(?U)\A\s*((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3])(?::[0-5][0-9]){2})\s*\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def ascii_lower(text: Column) -> Column:
    """Convert ASCII letters to lowercase.

    Unlike ``lower``, this avoids loading Unicode case tables, which takes seconds per executor.
    """
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    # A failed cast incurs the cost of an exception, so convert non-matching text to null first.
    return F.nullif(F.regexp_extract(text, _INTEGER_PATTERN, 1), F.lit("")).try_cast(
        "long"
    )


def parse_wall_clock(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as a timestamp without time zone."""
    return F.regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def is_missing_reading(text: Column) -> Column:
    return _strip_quotes(text).isin(*MISSING_TOKENS)


def parse_number(text: Column) -> Column:
    """Parse a double, allowing quotes, a decimal comma and spaces as thousands separators."""
    normalized = F.replace(_strip_quotes(text), F.lit(","), F.lit("."))
    for separator in THOUSANDS_SEPARATORS:
        normalized = F.replace(normalized, F.lit(separator))
    return F.when(normalized.rlike(_DECIMAL_PATTERN), normalized.try_cast("double"))


def parse_flag(text: Column) -> Column:
    normalized = ascii_lower(F.trim(text))
    return F.when(normalized.isin(*TRUE_WORDS), True).when(
        normalized.isin(*FALSE_WORDS), False
    )


def first_non_empty(*columns: Column) -> Column:
    return F.coalesce(*[F.when(text != "", text) for text in columns])


def message(template: str, *values: Column | str) -> Column:
    """Format ``template``, replacing each ``%s`` with a column cast to string."""
    columns = [F.col(value) if isinstance(value, str) else value for value in values]
    return F.format_string(template, *[column.cast("string") for column in columns])


def _strip_quotes(text: Column) -> Column:
    return F.btrim(text, F.lit('"'))
