"""Strict JSON parsing with ``from_json``. Each function takes the name of a string column.

By default, ``from_json`` accepts single quotes and ``NaN``, ignores trailing content after the
first value, coerces a single object to an array, and cannot distinguish an object from a string
containing a serialized object. These helpers add validation so that a malformed response is
never loaded as valid. One leading byte-order mark is ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# The key is random so that input cannot forge it and close the envelope early.
_SENTINEL_KEY = f"end {uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                 'columnNameOfCorruptRecord', 'corrupt')"""
_QUOTE_BEFORE_BRACKET = r'(?<!\\)"(?=[\[{]|\\u00[57][bB])'


def is_valid_json(column: str) -> Column:
    return F.expr(f"array_size({_valid_envelopes_sql(column, 'string')}) = 1")


def json_list_length(column: str) -> Column:
    """Return the length of a JSON array, or null for any other input."""
    structs_sql = _parse_json_sql(column, "array<struct<>>")
    strings_sql = _parse_json_sql(column, "array<string>")
    return F.expr(
        f"CAST(coalesce(array_size({structs_sql}), array_size({strings_sql})) AS bigint)"
    )


def parse_json_objects(column: str, fields: Sequence[str]) -> Column:
    """Parse a JSON array into structs of string fields; return null for any other input.

    Non-object elements become null structs. An array of objects is parsed once; only arrays
    containing other types fall back to element-by-element parsing.
    """
    element_schema = _string_struct_schema(fields)
    return F.expr(
        f"""coalesce(
            {_parse_json_sql(column, f"array<{element_schema}>")},
            zip_with(
                {_parse_json_sql(column, "array<string>")},
                {_parse_json_sql(_escape_leading_brackets_sql(column), "array<string>")},
                (element, marked) ->
                    if(startswith(marked, '{{'), from_json(element, '{element_schema}'), NULL)))"""
    )


def parse_json_object(column: str, fields: Sequence[str]) -> Column:
    """Parse a JSON object into a struct of string fields; return null for any other input.

    Strings that start with a bracket are prefixed with a space, at any depth. This lets
    :func:`parse_nested_object` and :func:`parse_nested_list` distinguish nested objects and
    arrays from strings that resemble them.
    """
    return F.expr(
        _parse_json_sql(
            _escape_leading_brackets_sql(column), _string_struct_schema(fields)
        )
    )


def parse_nested_object(column: str, fields: Sequence[str]) -> Column:
    """Parse a value from :func:`parse_json_object` as a struct of strings, if it is an object."""
    return F.when(
        F.col(column).startswith("{"),
        F.from_json(column, _string_struct_schema(fields)),
    )


def parse_nested_list(column: str) -> Column:
    """Parse a value from :func:`parse_json_object` as an array of strings, if it is an array."""
    return F.when(F.col(column).startswith("["), F.from_json(column, "array<string>"))


def _string_struct_schema(fields: Sequence[str]) -> str:
    return f"struct<{', '.join(f'{name}: string' for name in fields)}>"


def _escape_leading_brackets_sql(json_sql: str) -> str:
    return f"regexp_replace({json_sql}, r'{_QUOTE_BEFORE_BRACKET}', '\" ')"


def _parse_json_sql(json_sql: str, data_type: str) -> str:
    return f"get({_valid_envelopes_sql(json_sql, data_type)}, 0).content['value']"


def _valid_envelopes_sql(json_sql: str, data_type: str) -> str:
    """Build SQL that parses the input inside an envelope object ending in a sentinel key.

    The parser only reaches the sentinel if the input is complete JSON. Errors it recovers from
    are captured in the ``corrupt`` field. The result is an array containing the parsed envelope,
    or an empty array if invalid, so that the input is parsed only once.
    """
    without_bom_sql = f"if(startswith({json_sql}, '{_BYTE_ORDER_MARK}'), substr({json_sql}, 2), {json_sql})"
    wrapped_sql = f"""concat('{{"content":{{"value":', {without_bom_sql}, ',"{_SENTINEL_KEY}":null}}}}')"""
    envelope_schema = f"struct<content: map<string, {data_type}>, corrupt: string>"
    return f"""filter(
        array(from_json({wrapped_sql}, '{envelope_schema}', {_STRICT_JSON_OPTIONS})),
        read -> read.corrupt IS NULL
            AND map_keys(read.content) = array('value', '{_SENTINEL_KEY}'))"""
