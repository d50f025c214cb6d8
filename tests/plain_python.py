"""Pure-Python reference implementations used to verify the Spark text normalisation expressions."""

from __future__ import annotations

import html
import itertools
import unicodedata


def plain_label(label: str) -> str:
    text_parts, remaining = [], label
    while remaining:
        before, _, after = remaining.partition("<")
        text_parts.append(before.replace(">", ""))
        remaining = after.partition(">")[2] if ">" in after else after
    return html.unescape("".join(text_parts)).strip()


def label_code(label: str) -> str:
    ascii_label = "".join(
        "pct" if char == "%" else char.lower()
        for char in unicodedata.normalize("NFKD", label)
        if char.isascii()
    )
    words = [
        "".join(run)
        for is_word, run in itertools.groupby(ascii_label, str.isalnum)
        if is_word
    ]
    match "_".join(words):
        case "":
            return "unknown_indicator"
        case "temp10" | "temp_10" | "temperature_at_10_m":
            return "temp"
        case code:
            return code if code[0].isalpha() else f"i_{code}"
