"""Inclusive date ranges per source: request windows, gap detection and coverage.

A ranges DataFrame has one row per source, with ``from_date``, ``to_date`` and its sorted
``blocked_dates``. Ranges are never exploded into individual days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeromart.functions.clock import utc_date
from aeromart.functions.text import message
from aeromart.operators.runs import SUCCESS
from aeromart.schemas import SOURCE_COLUMNS

# Date format that the API expects in a request range.
REQUEST_DATE_FORMAT = "dd.MM.yyyy"

_BLOCKED_IN_RANGE = "coalesce(filter(blocked_dates, day -> day >= from_date AND day <= to_date), array())"
_UNBLOCKED_RANGES_SQL = f"""
    filter(
        zip_with(
            concat(array(from_date - 1), {_BLOCKED_IN_RANGE}),
            concat({_BLOCKED_IN_RANGE}, array(to_date + 1)),
            (before, after) -> named_struct('from_date', before + 1, 'to_date', after - 1)),
        stretch -> stretch.from_date <= stretch.to_date)
"""


def with_date_range(
    sources: DataFrame, from_date: date = date.min, to_date: date = date.max
) -> DataFrame:
    """Add the same date range to every source. Raise ``ValueError`` if the range is reversed."""
    if to_date < from_date:
        raise ValueError(
            f"the range ends on {to_date}, before it starts on {from_date}"
        )
    return sources.selectExpr(
        "*", f"DATE '{from_date}' from_date", f"DATE '{to_date}' to_date"
    )


def exclude_blocked_dates(ranges: DataFrame) -> DataFrame:
    """Split each source's range into contiguous subranges that exclude its blocked dates."""
    return _with_day_count(
        ranges.select("source_key", F.inline(F.expr(_UNBLOCKED_RANGES_SQL)))
    )


def build_request_windows(ranges: DataFrame) -> DataFrame:
    """Split the unblocked ranges of registered sources into windows with request parameters.

    Each request is padded beyond its window, because the API shifts rows across the boundaries.
    """
    windows = F.expr(
        f"""flatten(transform({_UNBLOCKED_RANGES_SQL}, stretch -> transform(
                sequence(0, datediff(stretch.to_date, stretch.from_date), max_window_days),
                offset -> named_struct(
                    'window_start', stretch.from_date + offset,
                    'window_end',
                    least(stretch.from_date + offset + max_window_days - 1, stretch.to_date)))))"""
    )
    range_text = F.concat_ws(
        ",",
        *[
            F.date_format(day, REQUEST_DATE_FORMAT)
            for day in ("fetch_start", "fetch_end")
        ],
    )
    return (
        ranges.select("*", F.posexplode(windows).alias("index", "window"))
        .withColumn("fetch_start", F.date_sub("window.window_start", "padding_days"))
        .withColumn("fetch_end", F.date_add("window.window_end", "padding_days"))
        .select(
            "source_key",
            F.expr("index + 1 AS window_index"),
            "window.*",
            "fetch_start",
            "fetch_end",
            range_text.alias("range_text"),
            *SOURCE_COLUMNS,
            "api_type",
            "indicator_ids",
        )
    )


def get_blocked_date_warnings(ranges: DataFrame) -> DataFrame:
    """Return a warning for each source that has blocked dates in its range."""
    warning = message("%s: skipped blocked dates %s", "source_key", "blocked_dates")
    skipped = ranges.selectExpr("source_key", f"{_BLOCKED_IN_RANGE} AS blocked_dates")
    return skipped.filter("size(blocked_dates) > 0").withColumn("message", warning)


def find_unloaded_ranges(ranges: DataFrame, audit: DataFrame) -> DataFrame:
    """Return the maximal date ranges that are neither blocked nor covered by a successful run.

    Runs may overlap, nest or repeat. They are first aggregated to one interval per start date, so
    the size of each source's sort is bounded by the number of calendar days.
    """
    loaded = (
        audit.filter(F.col("status") == SUCCESS)
        .groupBy("source_key", utc_date(F.col("window_start")).alias("first_day"))
        .agg(utc_date(F.max("window_end")).alias("last_day"))
        .join(ranges, "source_key")
        .filter("first_day <= least(last_day, to_date) AND last_day >= from_date")
        .select("source_key", "first_day", "last_day")
    )
    boundary_dates = F.expr(
        f"concat(array(from_date - 1, to_date + 1), {_BLOCKED_IN_RANGE})"
    )
    boundaries = ranges.select(
        "source_key", F.explode(boundary_dates).alias("first_day")
    )
    window_spec = Window.partitionBy("source_key").orderBy("first_day")
    prev_max_end = F.max("last_day").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = loaded.unionByName(
        boundaries.withColumn("last_day", F.col("first_day"))
    ).select(
        "source_key",
        F.date_add(prev_max_end, 1).alias("from_date"),
        F.date_sub("first_day", 1).alias("to_date"),
    )
    return _with_day_count(gaps.filter("from_date <= to_date"))


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each source's overlapping or adjacent ``first_day`` to ``last_day`` intervals.

    Aggregating to one interval per start date first bounds the sort by the number of calendar days.
    """
    window_spec = Window.partitionBy("source_key").orderBy("first_day")
    prev_max_end = F.max("last_day").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.filter("first_day <= last_day")
        .groupBy("source_key", "first_day")
        .agg(F.max("last_day").alias("last_day"))
        .withColumn("follows_gap", F.datediff("first_day", prev_max_end) > 1)
        .withColumn("stretch", F.count_if("follows_gap").over(window_spec))
        .groupBy("source_key", "stretch")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .drop("stretch")
    )


def with_covered_through(ranges: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add ``covered_through``: the end of contiguous coverage from each source's ``from_date``.

    Both intervals and blocked dates count as coverage. Null if ``from_date`` is not covered.
    """
    blocked = ranges.select("source_key", F.explode("blocked_dates").alias("first_day"))
    covered = intervals.unionByName(blocked.withColumn("last_day", F.col("first_day")))
    coverage_ends = (
        merge_intervals(covered)
        .join(ranges.select("source_key", "from_date"), "source_key")
        .filter("from_date BETWEEN first_day AND last_day")
        .selectExpr("source_key", "last_day AS covered_through")
    )
    return ranges.join(coverage_ends, "source_key", "left")


def _with_day_count(ranges: DataFrame) -> DataFrame:
    return ranges.withColumn("day_count", F.datediff("to_date", "from_date") + 1)
