from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aeromart.functions import text
from aeromart.functions.labels import clean_label, standard_code
from tests import plain_python
from tests.building import at, evaluate_expression

NUMBER_CASES = {
    "1,8": 1.8,
    "3 061": 3061.0,
    "3\N{NO-BREAK SPACE}061": 3061.0,
    "3\N{NARROW NO-BREAK SPACE}061,5": 3061.5,
    '"0,5"': 0.5,
    "5.": 5.0,
    "-.5": -0.5,
    "+1E-2": 0.01,
    **dict.fromkeys(
        ["", "-", "n/a", "1.234,5", "1d", "0x1p3", "nan", "inf", "1_000", "٣", "1\n"]
    ),
}
INTEGER_CASES = {
    "8": 8,
    " +08\t": 8,
    "\N{NO-BREAK SPACE}-8": -8,
    str(2**63 - 1): 2**63 - 1,
    **dict.fromkeys([str(2**63), "8.0", "1e2", "8 8", "", "true", "٨", None]),
}
TIMESTAMP_CASES = {
    "2025-03-30 03:00:00": at("2025-03-30 03:00"),
    " 2024-02-29 23:59:59\n": at("2024-02-29 23:59:59"),
    "2025-02-29 00:00:00": None,
    "2025-03-30": None,
    "2025-03-30T01:00:00": None,
    "2025-3-30 01:00:00": None,
    "2025-03-30 24:00:00": None,
    "2025-03-30 01:00:60": None,
    "2025-03-30 01:00:00+02:00": None,
    "0000-01-01 00:00:00": None,
}
BOOLEAN_CASES = {
    " Yes ": True,
    "T": True,
    "1": True,
    "OFF": False,
    "n": False,
    "?": None,
    None: None,
}
MISSING_VALUE_CASES = {
    "": True,
    "-": True,
    '"N/A"': True,
    "NULL": True,
    "Null": False,
    "0": False,
}
LABEL_CASES = {
    "PM<sub>2.5</sub>": "PM2.5",
    "&lt;10": "<10",
    "&amp;lt;": "&lt;",
    "a < b > c": "a  c",
    "&nbsp;x > 1 < 2": "x  1  2",
    "<br/>": "",
    None: "",
}
CODE_CASES = {
    "PM2.5": "pm2_5",
    "SO₂": "so2",
    "TEMP10": "temp",
    "Temperature at 10 m": "temp",
    "Õhuniiskus %": "ohuniiskus_pct",
    "10m wind": "i_10m_wind",
    "???": "unknown_indicator",
}


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (text.parse_number, NUMBER_CASES),
        (text.parse_integer, INTEGER_CASES),
        (text.parse_wall_clock, TIMESTAMP_CASES),
        (text.parse_flag, BOOLEAN_CASES),
        (text.is_missing_reading, MISSING_VALUE_CASES),
        (clean_label, LABEL_CASES),
        (standard_code, CODE_CASES),
    ],
)
def test_parses_and_normalizes_text(spark, function, cases):
    assert (
        dict(
            zip(
                cases, evaluate_expression(spark, "string", cases, function(F.col("x")))
            )
        )
        == cases
    )


_TEXT_FRAGMENTS = ["<b>", "&amp;", "&#x41;", *"<>&% \n_.Ü²㎍a1"]


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=8).map("".join),
        min_size=100,
    )
)
def test_label_normalization_matches_python_reference(spark, labels):
    label_and_code = F.array(clean_label(F.col("x")), standard_code(F.col("x")))
    expected = [
        [plain_python.plain_label(x), plain_python.label_code(x)] for x in labels
    ]
    assert evaluate_expression(spark, "string", labels, label_and_code) == expected
