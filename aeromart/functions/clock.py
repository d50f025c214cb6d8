"""Wall-clock arithmetic and daylight saving time (DST), independent of the session time zone.

Stations report local time. Clocks skip 03:00 on the last Sunday of March and repeat it on the
last Sunday of October. ``date_trunc``, ``date_format`` and ``timestampdiff`` are avoided because
they convert through the session time zone and would shift a timestamp that falls in the DST gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRANSITION_HOUR = 3
WINTER_UTC_OFFSET_HOURS = 2
SUMMER_UTC_OFFSET_HOURS = 3
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def observed_date() -> Column:
    """Return the wall-clock date of ``observed_at``."""
    return F.expr("CAST(observed_at AS date)").alias("observed_date")


def spring_forward_day(year: Column) -> Column:
    return F.next_day(F.make_date(year, F.lit(3), F.lit(24)), "SUN")


def autumn_fallback_day(year: Column) -> Column:
    return F.next_day(F.make_date(year, F.lit(10), F.lit(24)), "SUN")


def hours(count: Column | int) -> Column:
    """Return an interval of ``count`` hours."""
    return F.expr("INTERVAL 1 HOUR") * count


def midnight(day: Column) -> Column:
    """Return the wall-clock timestamp at the start of ``day``."""
    return day.cast("timestamp_ntz")


def at_hour(day: Column, hour: Column | int) -> Column:
    return midnight(day) + hours(hour)


def hour_index(time: Column) -> Column:
    """Return whole wall-clock hours since the epoch; consecutive clock hours differ by one."""
    return F.unix_date(time.cast("date")).cast("long") * 24 + F.hour(time)


def hour_start(index: Column) -> Column:
    """Convert an :func:`hour_index` to the wall-clock timestamp at the start of that hour."""
    return F.expr(_EPOCH) + hours(index)


def wall_clock_micros(time: Column) -> Column:
    """Return wall-clock microseconds since the epoch."""
    return F.call_function(
        "div", time - F.expr(_EPOCH), F.expr("INTERVAL '0.000001' SECOND")
    )


def skipped_hour(year: Column) -> Column:
    """Return the :func:`hour_index` skipped when DST starts in ``year``."""
    return F.unix_date(spring_forward_day(year)).cast("long") * 24 + TRANSITION_HOUR


def repeated_hour(year: Column) -> Column:
    """Return the :func:`hour_index` repeated when DST ends in ``year``."""
    return F.unix_date(autumn_fallback_day(year)).cast("long") * 24 + TRANSITION_HOUR


def is_skipped_hour(index: Column) -> Column:
    """Return whether an :func:`hour_index` falls in the spring DST gap."""
    return index == skipped_hour(F.year(hour_start(index)))


def real_hours_between(start: Column, end: Column) -> Column:
    """Count the clock hours strictly between two hour indexes, excluding DST gaps."""
    return (
        end
        - start
        - 1
        - (_count_skipped_hours_before(end) - _count_skipped_hours_before(start + 1))
    )


def _count_skipped_hours_before(index: Column) -> Column:
    year = F.year(hour_start(index))
    return year + (skipped_hour(year) < index).cast("int")


def hour_bit(time: Column) -> Column:
    """Return the hour's bitmask. OR the masks over a day to count distinct hours in one pass."""
    return F.call_function("shiftleft", F.lit(1), F.hour(time))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer floor division, so that timestamps before the epoch work too."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        floor_div(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def utc_day_start(day: Column) -> Column:
    return F.timestamp_micros(F.unix_date(day) * MICROS_PER_DAY)


def utc_day_end(day: Column) -> Column:
    """Return the timestamp for 23:59:59.999999 UTC on ``day``."""
    return F.timestamp_micros((F.unix_date(day) + 1) * MICROS_PER_DAY - 1)
