"""Derive display names and stable codes from the service's free-text indicator labels.

Spark has no built-in function for HTML entity decoding or Unicode decomposition, so those two
steps run as pandas UDFs. Apply them to distinct labels rather than to every reading.
"""

from __future__ import annotations

import html
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from aeromart.functions.text import ascii_lower, strip

UNKNOWN_CODE = "unknown_indicator"
DIGIT_PREFIX = "i_"
# Alternative codes that the service uses for air temperature.
CODE_ALIASES = {"temp10": "temp", "temp_10": "temp", "temperature_at_10_m": "temp"}


@F.pandas_udf(StringType())
def _decode_entities(labels: pd.Series) -> pd.Series:
    return labels.map(html.unescape, na_action="ignore")


@F.pandas_udf(StringType())
def _normalize_nfkd(labels: pd.Series) -> pd.Series:
    return labels.map(
        lambda label: unicodedata.normalize("NFKD", label), na_action="ignore"
    )


def clean_label(label: Column) -> Column:
    """Convert a label to non-null plain text.

    HTML tags are stripped before entities are decoded, so ``&lt;10`` becomes ``<10``.
    """
    without_tags = F.regexp_replace(F.coalesce(label, F.lit("")), "<[^>]*>|[<>]", "")
    return strip(_decode_entities(without_tags))


def standard_code(label: Column) -> Column:
    """Normalize a label to a canonical lowercase ASCII code: ``SO₂`` becomes ``so2``."""
    ascii_text = F.regexp_replace(_normalize_nfkd(label), r"\P{ASCII}", "")
    tokens = F.regexp_extract_all(
        ascii_lower(F.replace(ascii_text, F.lit("%"), F.lit("pct"))),
        F.lit("[a-z0-9]+"),
        0,
    )
    code = F.regexp_replace(F.array_join(tokens, "_"), r"\A(?=[0-9])", DIGIT_PREFIX)
    aliases = {"": UNKNOWN_CODE, **CODE_ALIASES}
    lookup = F.map_from_arrays(F.lit(list(aliases)), F.lit(list(aliases.values())))
    return F.coalesce(F.try_element_at(lookup, code), code)
