"""Finding and replacing spans of a text within its row, in built-in functions alone.

A span has a ``start`` and an exclusive ``end`` in code points. The work grows with the length of
the text times the logarithm of the number of spans, however many there are.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeromart.llm.corpus import let

_BLOCK_CHARACTERS = 256

# The text from a start to an exclusive end.
SubstringFn = Callable[[Column, Column], Column]


def with_fast_substring(text: Column, body: Callable[[SubstringFn], Column]) -> Column:
    """``body(excerpt)``, where an excerpt costs its own length however deep in the text it lies.

    ``substring`` counts code points from the start each time, so the text is first cut into blocks.
    """
    size = _BLOCK_CHARACTERS

    def of_blocks(blocks: Column) -> Column:
        def excerpt(start: Column, end: Column) -> Column:
            length = F.greatest(end - start, F.lit(0))
            first = (start / size).cast("int") + 1
            count = (length / size).cast("int") + 2
            around = F.array_join(F.slice(blocks, first, count), "")
            return F.substring(around, start % size + 1, length)

        return body(excerpt)

    return let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}+"), 0), of_blocks)


def find_spans(text: Column, pattern: str) -> Column:
    """The ``start``, ``end`` and ``value`` of each match of a pattern that is never empty."""

    def place(values: Column, gaps: Column) -> Column:
        steps = F.transform(
            values, lambda value, i: F.length(value) + F.length(gaps[i])
        )
        return F.zip_with(
            values,
            running(steps, operator.add),
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    between = F.split(text, pattern)
    return let(matches, lambda values: let(between, lambda gaps: place(values, gaps)))


def replace_spans(
    text: Column, spans: Column, stand_in: Callable[[Column, Column], Column]
) -> Column:
    """The text with each span, in order of start, replaced by ``stand_in(span, length)``.

    The length is that of the part which no earlier span covers. A wholly covered span is skipped.
    """

    def rewrite(excerpt: SubstringFn, reach: Column) -> Column:
        def piece(span: Column, i: Column) -> Column:
            length = span["end"] - F.greatest(span["start"], reach[i])
            before = excerpt(reach[i], span["start"])
            return F.when(length > 0, F.concat(before, stand_in(span, length)))

        tail = excerpt(F.element_at(reach, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, piece), ""), tail)

    ends = running(F.array_prepend(spans["end"], 0), F.greatest)
    rewritten = with_fast_substring(
        text, lambda cut: let(ends, lambda reach: rewrite(cut, reach))
    )
    return F.when(F.size(spans) > 0, rewritten).otherwise(text)


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sum or maximum of an array of numbers from 0 up, by doubling strides."""

    def widen(totals: Column, power: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            totals, lambda x, i: combine(x, F.zeroifnull(F.get(totals, i - stride)))
        )

    def scan(values: Column) -> Column:
        powers = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(powers, values, widen)

    return let(numbers.cast("array<int>"), scan)
