"""Calendar fields and English chart labels, independent of the session time zone and locale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
SEASONS = "Winter Spring Summer Autumn".split()


def _label_at(labels: Sequence[str], position: Column) -> Column:
    return F.element_at(F.split(F.lit(",".join(labels)), ","), position)


def iso_weekday(day: Column) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def month_name(month: Column) -> Column:
    return _label_at(MONTH_NAMES, month)


def month_abbreviation(month: Column) -> Column:
    return _label_at([name[:3] for name in MONTH_NAMES], month)


def day_abbreviation(weekday: Column) -> Column:
    return _label_at([name[:3] for name in DAY_NAMES], weekday)


def sortable_month(month: Column) -> Column:
    """Return a label like ``Mar``, left-padded with spaces so it sorts in calendar order."""
    return F.concat(F.repeat(F.lit(" "), 12 - month), month_abbreviation(month))


def sortable_weekday(weekday: Column) -> Column:
    """Return a label like ``Tue``, left-padded with spaces so it sorts in calendar order."""
    return F.concat(F.repeat(F.lit(" "), 7 - weekday), day_abbreviation(weekday))


def numbered_month(month: Column) -> Column:
    """Return a month label like ``03 - March``."""
    return F.concat(
        F.lpad(month.cast("string"), 2, "0"), F.lit(" - "), month_name(month)
    )


def numbered_weekday(weekday: Column) -> Column:
    """Return a weekday label like ``2 - Tue``."""
    return F.concat(weekday.cast("string"), F.lit(" - "), day_abbreviation(weekday))


def hour_label(hour: Column) -> Column:
    """Return an hour label like ``07:00``."""
    return _label_at([f"{number:02d}:00" for number in range(24)], hour + 1)


def season(month: Column) -> Column:
    """Return the meteorological season; winter is December to February."""
    return _label_at([SEASONS[number % 12 // 3] for number in range(1, 13)], month)


def date_fields(day: Column) -> dict[str, Column]:
    """Return the star schema's calendar columns, with unpadded labels."""
    month, weekday = F.month(day), iso_weekday(day)
    return {
        "year_number": F.year(day),
        "quarter_number": F.quarter(day),
        "month_number": month,
        "month_name": month_name(month),
        "month_short": month_abbreviation(month),
        "day_number": F.dayofmonth(day),
        "iso_week_number": F.weekofyear(day),
        "day_of_week_number": weekday,
        "day_name": _label_at(DAY_NAMES, weekday),
        "day_short": day_abbreviation(weekday),
    }


def datetime_fields(time: Column) -> dict[str, Column]:
    """Return the flat warehouse's calendar columns, whose short labels sort in calendar order."""
    day = time.cast("date")
    fields = date_fields(day)
    return fields | {
        "date_value": day,
        "hour_number": F.hour(time),
        "month_short": sortable_month(fields["month_number"]),
        "day_name": fields["day_short"],
        "day_short": sortable_weekday(fields["day_of_week_number"]),
    }
